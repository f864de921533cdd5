"""Approximate jobs against exact answers and their stated error bounds; text formats against Python."""

import bisect
import datetime as dt
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from gaugeline.plans import archive, messages
from gaugeline.plans.reference_sql import PARSED_MESSAGES_CTE
from gaugeline.testing.compare import duckdb_rows


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _exact(sql, folder):
    return duckdb_rows(sql, folder)[1]


def test_approx_device_slots_within_three_percent(spark, tables):
    got = messages.approx_device_slots(spark, tables).first()
    exact = messages.message_profile_counts(spark, tables).first()
    assert abs(got.devices - exact.devices) <= 0.03 * exact.devices
    assert abs(got.device_slots - exact.device_slots) <= 0.03 * exact.device_slots


def test_approx_devices_per_day_within_five_percent(spark, tables):
    sql = f"""WITH {PARSED_MESSAGES_CTE}
    SELECT CAST(arrival_time AS DATE) AS day, count(DISTINCT urn), count(*) FROM parsed GROUP BY 1"""
    exact = {d: (u, n) for d, u, n in _exact(sql, tables)}
    got = {r.day: (r.devices, r.n) for r in messages.approx_devices_per_day(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, (u, n) in exact.items():
        assert got[day][1] == n
        assert abs(got[day][0] - u) <= 0.05 * u


def _rank_ok(values, picked, q, slack):
    lo = bisect.bisect_left(values, picked) + 1
    hi = bisect.bisect_right(values, picked)
    target = q * len(values)
    return picked in values and (lo - slack <= target <= hi + slack)


def test_arrival_delay_quantiles_within_one_percent_of_rank(spark, tables):
    sql = f"""WITH {PARSED_MESSAGES_CTE}
    SELECT queue, list(epoch_us(arrival_time) // 1000 - ts_ms ORDER BY epoch_us(arrival_time) // 1000 - ts_ms) FROM parsed GROUP BY 1"""
    exact = dict(_exact(sql, tables))
    for r in messages.arrival_delay_quantiles(spark, tables).collect():
        delays = exact[r.queue]
        assert r.n == len(delays)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(delays, v, q, 0.01 * len(delays)), (r.queue, q)


def test_value_quantiles_within_one_percent_of_rank(spark, tables):
    sql = """SELECT urn, list(value ORDER BY value) FROM reading_archive WHERE isfinite(value) GROUP BY urn"""
    exact = dict(_exact(sql, tables))
    got = archive.value_quantiles_by_device(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[r.urn]
        assert r.n == len(values)
        slack = max(1.0, 0.01 * len(values))
        assert _rank_ok(values, r.median, 0.5, slack) and _rank_ok(values, r.p95, 0.95, slack)


def test_frequent_devices_thresholds(spark, tables):
    sql = f"""WITH {PARSED_MESSAGES_CTE} SELECT urn, count(*) FROM parsed GROUP BY urn"""
    counts = dict(_exact(sql, tables))
    total = sum(counts.values())
    got = {r.urn: r.readings for r in messages.frequent_devices(spark, tables).collect()}
    for urn, n in counts.items():
        if n >= 0.01 * total:
            assert urn in got and abs(got[urn] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert urn not in got


def _java_double(v: float) -> str:
    """Double.toString spelling of a double, for the values stored in the archive."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    a = abs(v)
    if 1e-3 <= a < 1e7:
        text = repr(v)
        return text if ("." in text or "e" in text) else text + ".0"
    _sign, ds, e = Decimal(repr(a)).normalize().as_tuple()
    ds = "".join(map(str, ds))
    exponent = len(ds) - 1 + e
    body = ds[0] + "." + (ds[1:] or "0")
    return ("-" if v < 0 else "") + f"{body}E{exponent}"


def test_render_and_encode_against_python(spark, tables):
    rows = {r.seq: r for r in spark.read.parquet(os.path.join(tables, "reading_archive.parquet")).collect()}
    lines = {r.seq: r.line for r in archive.render_readings(spark, tables).collect()}
    bodies = {r.seq: r.body for r in archive.encode_messages(spark, tables).collect()}
    for seq, r in rows.items():
        when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.ts_ms)
        stamp = when.strftime("%a %b %d %H:%M:%S UTC %Y")
        assert lines[seq] == f"SensorData{{urn='{r.urn}', value={_java_double(r.value)}, time={stamp}}}"
        if math.isfinite(r.value):
            fixed = Decimal(repr(r.value)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
            text = f"{fixed:f}"
            if r.value < 0 or (r.value == 0 and math.copysign(1, r.value) < 0):
                text = text if text.startswith("-") else "-" + text
        else:
            text = _java_double(r.value)
        assert bodies[seq] == f"{r.urn},{text},{r.ts_ms}", (r.value, bodies[seq])
