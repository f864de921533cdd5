"""Readings from faulty clocks and late or short deliveries, worked out by hand."""

import datetime as dt
import math

from pyspark.sql import functions as F

from gaugeline.functions.text import utc_print_time
from gaugeline.operators.fold import pairwise_average
from gaugeline.plans import archive, messages, streams
from gaugeline.plans.events import events_as_readings
from gaugeline.schema import ARCHIVED_READING, MESSAGE

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def tables(spark, tmp_path, rows):
    """Messages of (correlation_id, payload, days after the start)."""
    full = [(i, "q", c, False, p, START + dt.timedelta(days=d)) for i, (c, p, d) in enumerate(rows)]
    spark.createDataFrame(full, MESSAGE).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    return str(tmp_path)


def test_repeats_count_from_an_unparsed_first_delivery(spark, tmp_path):
    folder = tables(spark, tmp_path, [("a", "short", 0), ("a", "u,1,1000", 1), (None, "u,1,1000", 2)])
    row = messages.retransmission_report(spark, folder).first()
    assert (row.urn, row.messages, row.id_repeats, row.payload_repeats) == ("u", 2, 1, 0)


def test_extreme_device_times_do_not_stop_the_delay_jobs(spark, tmp_path):
    folder = tables(spark, tmp_path, [("a", f"u,1,{-(2**63) + 5}", 0)])
    assert messages.device_clock_offset(spark, folder).first().median_delay == 2**63 - 1
    assert messages.arrival_delay_quantiles(spark, folder).first().p50 == 2**63 - 1


def test_windows_far_from_the_present_are_kept(spark, tmp_path):
    micros = 1_741_000_000_000_000
    folder = tables(spark, tmp_path, [("a", f"u,4,{micros}", 0), ("b", f"u,8,{micros + 1}", 1), ("c", "bad", 1)])
    rows = streams.event_window_average(spark, folder).where(F.col("urn") == "u").collect()
    assert [(r.value, r.n) for r in rows] == [(6.0, 2)]


def test_redeliveries_are_known_however_late(spark, tmp_path):
    from gaugeline.streaming.incremental import dedupe_batch

    folder = tables(spark, tmp_path, [("a", "u,1,1000", 0), ("a", "u,1,1000", 20), ("b", "u,1,1000", 20)])
    rows = spark.read.parquet(folder + "/sensor_messages.parquet")
    log = str(tmp_path / "ids")
    assert dedupe_batch(rows.where("seq = 0"), 0, log).count() == 1
    assert [r.correlation_id for r in dedupe_batch(rows.where("seq > 0"), 1, log).collect()] == ["b"]


def test_short_messages_are_set_aside_by_the_window_job(spark, tmp_path):
    from gaugeline.streaming.jobs import start_window_average

    folder = tables(spark, tmp_path, [("a", "u,1,1000", 0), ("b", "short", 1)])
    results = str(tmp_path / "results")
    start_window_average(spark, folder + "/sensor_messages.parquet", results, str(tmp_path / "chk")).awaitTermination()
    assert [r.payload for r in spark.read.parquet(results + "/quarantine").collect()] == ["short"]


def test_a_missing_value_means_the_same_in_busy_groups(spark):
    rows = spark.createDataFrame([("u", i, v) for i, v in enumerate([10.0, None, 20.0, 35.0])], "urn string, seq bigint, value double")
    for hot in (1000, 2):
        assert pairwise_average(rows, ["urn"], hot_rows=hot, chunk_rows=2).first().value is None


def test_printed_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on 9 March 2025 does not exist in New York
        row = spark.range(1).select(utc_print_time(F.lit(1_741_487_400_000)).alias("t")).first()
        assert row.t == "Sun Mar 09 02:30:00 UTC 2025"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_changes_keep_not_a_number(spark, tmp_path):
    nan = float("nan")
    rows = [(i, None, "u", v, 1000 + i, START) for i, v in enumerate([1.0, nan, nan, 2.0])]
    spark.createDataFrame(rows, ARCHIVED_READING).write.parquet(str(tmp_path / "reading_archive.parquet"))
    got = {r.seq: (r.value, r.previous) for r in archive.window_apply_changes(spark, str(tmp_path)).collect()}
    assert sorted(got) == [0, 1, 3] and got[0] == (1.0, None)
    assert math.isnan(got[1][0]) and got[1][1] == 1.0 and math.isnan(got[3][1]) and got[3][0] == 2.0


def test_events_far_in_the_past_have_an_order(spark):
    rows = [(7, dt.datetime(1500, 1, 1), 1, "a", 1.0, ""), (8, dt.datetime(2024, 1, 1), 1, "a", 1.0, "")]
    events = spark.createDataFrame(rows, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string")
    first, second = events_as_readings(events).orderBy("event_id").collect()
    assert first.seq < second.seq
