"""Outbound text, printed lines and timestamp flooring."""

import pytest
from pyspark.sql import functions as F

from gaugeline.functions.text import message_body, printed_line
from gaugeline.functions.timefns import floor_in_local_hour, minute_slot

BODY_CASES = [
    (21.5, "a,21.500000,5"),
    (0.0078125, "a,0.007813,5"),
    (1e10, "a,10000000000.000000,5"),
    (-1e-9, "a,-0.000000,5"),
    (float("nan"), "a,NaN,5"),
    (float("inf"), "a,Infinity,5"),
]


def test_message_body(spark):
    df = spark.createDataFrame([(v,) for v, _ in BODY_CASES], "value double")
    got = [r.b for r in df.select(message_body(F.lit("a"), "value", F.lit(5).cast("bigint")).alias("b")).collect()]
    assert got == [b for _, b in BODY_CASES]


def test_printed_line(spark):
    df = spark.createDataFrame([("a", 21.5, 1704067207179), ("b", 3e9, 0), ("c", -1e-4, 1704067207999)], "urn string, value double, ts long")
    got = [r.l for r in df.select(printed_line("urn", "value", "ts").alias("l")).collect()]
    assert got == [
        "SensorData{urn='a', value=21.5, time=Mon Jan 01 00:00:07 UTC 2024}",
        "SensorData{urn='b', value=3.0E9, time=Thu Jan 01 00:00:00 UTC 1970}",
        "SensorData{urn='c', value=-1.0E-4, time=Mon Jan 01 00:00:07 UTC 2024}",
    ]


def test_printed_line_ignores_session_zone(spark):
    df = spark.createDataFrame([("a", 1.0, 1704067207179)], "urn string, value double, ts long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = df.select(printed_line("urn", "value", "ts").alias("l")).first().l
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got.endswith("time=Mon Jan 01 00:00:07 UTC 2024}")


FLOOR_CASES = [
    (1704070999999, "UTC", 1, 1704070980000),
    (1704070999999, "UTC", 2, 1704070920000),
    (1704070999999, "UTC", 5, 1704070800000),
    (1704070999999, "UTC", 7, 1704070800000),
    (1704070799999, "UTC", 7, 1704070560000),
    (1704070999999, "UTC", 90, 1704070800000),
    (1704070999999, "Asia/Kathmandu", 2, 1704070980000),
    (1704070999999, "Asia/Kolkata", 60, 1704069000000),
    (-1, "UTC", 5, -300000),
]


@pytest.mark.parametrize("ts,zone,n,expected", FLOOR_CASES)
def test_floor_in_local_hour(spark, ts, zone, n, expected):
    df = spark.createDataFrame([(ts,)], "ts long")
    assert df.select(floor_in_local_hour("ts", n, zone).alias("f")).first().f == expected


def test_floor_rejects_zero_width():
    with pytest.raises(ValueError):
        floor_in_local_hour("ts", 0)


def test_floor_laws_across_summer_time(spark):
    # Minutes around the St. John's change to summer time on 2025-03-09.
    start = 1741498200000
    rows = [(start + i * 37_000,) for i in range(600)]
    df = spark.createDataFrame(rows, "ts long")
    f1 = floor_in_local_hour("ts", 7, "America/St_Johns")
    out = df.select("ts", f1.alias("f")).select("ts", "f", floor_in_local_hour("f", 7, "America/St_Johns").alias("ff"))
    for r in out.collect():
        assert r.f <= r.ts and r.ts - r.f < 7 * 60_000 and r.ff == r.f


def test_minute_slot_negative(spark):
    df = spark.createDataFrame([(-1,), (0,), (59_999,)], "ts long")
    assert [r.s for r in df.select(minute_slot("ts").alias("s")).collect()] == [-60000, 0, 0]
