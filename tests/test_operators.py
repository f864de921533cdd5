"""Deduplication, watermarks, lateness, profiles and exact selection on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from gaugeline.operators.dedupe import first_per_key
from gaugeline.operators.lateness import label_lateness, lateness_status, with_watermark
from gaugeline.operators.profile import distinct_counts, slot_summary, with_slot
from gaugeline.operators.quantiles import kth_smallest


def test_first_per_key_keeps_rows_without_an_id(spark):
    rows = [(1, "m1", "x"), (2, "m2", "y"), (3, None, "z"), (4, "m1", "x"), (5, None, "z"), (6, "M1", "x")]
    df = spark.createDataFrame(rows, "seq long, correlation_id string, payload string")
    kept = sorted(r.seq for r in first_per_key(df).collect())
    assert kept == [1, 2, 3, 5, 6]
    again = sorted(r.seq for r in first_per_key(first_per_key(df)).collect())
    assert again == kept


def test_watermark_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(s, rng.choice([0, rng.randint(1, 10_000)])) for s in rng.sample(range(100_000), 3000)]
    df = spark.createDataFrame(rows, "seq long, ts_ms long")
    got = {r.seq: r.wm for r in with_watermark(df, bucket_rows=200).collect()}
    best = None
    for seq, ts in sorted(rows):
        assert got[seq] == best
        best = ts if best is None else max(best, ts)


def test_watermark_ignores_equal_order(spark):
    rows = [(1, 10), (2, 50), (2, 70), (3, 5)]
    df = spark.createDataFrame(rows, "seq long, ts_ms long")
    got = sorted((r.seq, r.ts_ms, r.wm) for r in with_watermark(df).collect())
    assert got == [(1, 10, None), (2, 50, 10), (2, 70, 10), (3, 5, 70)]


def test_lateness_rule(spark):
    # one device, 5-minute windows; wm is the largest earlier time
    t0 = 1704067200000
    rows = [(1, t0 + 10_000), (2, t0 + 600_000), (3, t0 + 5_000), (4, 0), (5, t0 + 299_999)]
    df = spark.createDataFrame(rows, "seq long, ts_ms long")
    long_ = {r.seq: r.status for r in label_lateness(df, 300_000, 864_000_000_000).collect()}
    short = {r.seq: r.status for r in label_lateness(df, 300_000, 200_000).collect()}
    assert long_ == {1: "on_time", 2: "on_time", 3: "late", 4: "dropped", 5: "late"}
    assert short == {1: "on_time", 2: "on_time", 3: "dropped", 4: "dropped", 5: "dropped"}


def test_batch_profile_example(spark):
    lines = [
        ("a", 1704067200000, 10.0), ("a", 1704067230000, 20.0), ("a", 1704067259999, 60.0),
        ("a", 1704067260000, 5.0), ("b", 1704067210000, -1.5), ("b", 1704067500000, 2.5),
    ]
    df = with_slot(spark.createDataFrame(lines, "urn string, ts_ms long, value double"))
    c = distinct_counts(df).first()
    assert (c.devices, c.slots, c.device_slots) == (2, 3, 4)
    got = {(r.urn, r.slot): r for r in slot_summary(df).collect()}
    a = got[("a", 1704067200000)]
    assert (a.n, a.value, a.minimum, a.maximum, a.total, a.variance) == (3, 30.0, 10.0, 60.0, 90.0, 700.0)
    assert got[("b", 1704067500000)].variance == 0.0 and got[("b", 1704067500000)].stddev == 0.0


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(5)
    rows = [(f"g{rng.randint(0, 6)}", rng.choice([rng.randint(-10**15, 10**15), rng.randint(-3, 3), 0])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v long")
    ranks = df.groupBy("g").agg(F.count(F.lit(1)).alias("n")).select("g", ((F.col("n") + 1) / 2).cast("bigint").alias("k"))
    got = {r.g: r.v for r in kth_smallest(df, ["g"], "v", ranks).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        assert got[g] == vals[(len(vals) + 1) // 2 - 1]


def test_lower_median_both_paths(spark):
    from gaugeline.operators.quantiles import lower_median

    rng = random.Random(9)
    rows = [(f"g{rng.randint(0, 4)}", rng.choice([rng.randint(-(2**62), 2**62), rng.randint(-5, 5)])) for _ in range(1500)]
    df = spark.createDataFrame(rows, "g string, v long")
    counts = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    for hot in (1 << 20, 100):
        got = {r.g: r.v for r in lower_median(df, ["g"], "v", counts, hot_rows=hot).collect()}
        for g in {r[0] for r in rows}:
            vals = sorted(v for gg, v in rows if gg == g)
            assert got[g] == vals[(len(vals) + 1) // 2 - 1]


def test_command_line_runs_a_job(spark, small, tmp_path):
    from gaugeline.__main__ import main

    out = str(tmp_path / "out")
    assert main(["run", "archive_profile_counts", "--tables", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_watermarks_of_many_ranges(spark, monkeypatch):
    """More ranges than the plan may hold: each is cut into parts."""
    from gaugeline.operators import lateness

    monkeypatch.setattr(lateness, "_MAX_RANGES", 4)
    seen, want, rows = None, {}, []
    for i in range(2000):
        seq, ts = i * i // 7, (i * 7919) % 1000 + i
        rows.append((seq, ts))
    for seq in sorted({s for s, _ in rows}):
        want[seq] = seen
        seen = max([t for s, t in rows if s == seq] + ([seen] if seen is not None else []))
    table = spark.createDataFrame(rows, "seq bigint, ts_ms bigint")
    marked = lateness.with_watermark(table, bucket_rows=20)
    got = marked.collect()
    assert len(got) == 2000 and all(r.wm == want[r.seq] for r in got)
    parts = table.withColumn("b", lateness._bucket(table.seq, *lateness._range_bounds(table, "seq", 20))).groupBy("b").count()
    assert parts.count() > 60 and parts.agg({"count": "max"}).first()[0] < 250  # a range holds 500
