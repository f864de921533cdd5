"""The pairwise average and the other window aggregates."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeline.operators import foldsummary as fs
from gaugeline.operators.fold import Extra, pairwise_average
from gaugeline.operators.windows import window_int_mean, window_mean, window_reduce

# Values in arrival order with the pairwise average, mean and integer mean of each.
WINDOW_CASES = [
    ([10, 20, 40], 27.5, 70 / 3, 23.0),
    ([40, 20, 10], 20.0, 70 / 3, 23.0),
    ([1, 2, 3, 4], 3.125, 2.5, 2.0),
    ([7.5], 7.5, 7.5, 7.0),
    ([1.9, 1.9, 1.9], 1.9, 1.9, 1.0),
    ([4, -0.5], 1.75, 1.75, 1.0),
    ([-0.5, 4], 1.75, 1.75, 2.0),
    ([-3, -4], -3.5, -3.5, -3.0),
    ([3e9, 3e9], 3e9, 3e9, 1073741823.0),
    ([5, float("nan"), 9], float("nan"), float("nan"), 3.0),
]


def _same(a, b, tol=0.0):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= tol


@pytest.fixture(scope="module")
def windows(spark):
    rows = []
    for g, (vals, *_rest) in enumerate(WINDOW_CASES):
        for i, v in enumerate(vals):
            # timestamps arrive out of order: the first arrival is not the earliest
            rows.append((f"g{g}", 100 * g + i, float(v), [20000, 5000, 40000, 7000][i % 4]))
    return spark.createDataFrame(rows, "urn string, seq long, value double, ts_ms long")


def test_pairwise_average(windows):
    got = {r.urn: r for r in pairwise_average(windows, ["urn"], extras=[Extra("ts_ms", "min", "ts_ms")]).collect()}
    for g, (vals, pair, _mean, _imean) in enumerate(WINDOW_CASES):
        r = got[f"g{g}"]
        assert _same(r.value, pair) and r.n == len(vals)
        assert r.ts_ms == min([20000, 5000, 40000, 7000][: len(vals)])


def test_mean_and_int_mean(windows):
    mean = {r.urn: r for r in window_mean(windows, ["urn"]).collect()}
    imean = {r.urn: r for r in window_int_mean(windows, ["urn"]).collect()}
    for g, (vals, _pair, m, im) in enumerate(WINDOW_CASES):
        assert _same(mean[f"g{g}"].value, m, 1e-12)
        assert _same(imean[f"g{g}"].value, im)
        assert mean[f"g{g}"].ts_ms == 20000 and imean[f"g{g}"].ts_ms == 20000


def test_window_reduce_associative_and_not(windows):
    plain = {r.urn: r.value for r in window_reduce(windows, ["urn"], lambda a, x: (a + x) / 2).collect()}
    for g, (_vals, pair, *_r) in enumerate(WINDOW_CASES):
        assert _same(plain[f"g{g}"], pair)
    peak = {r.urn: r.value for r in window_reduce(windows, ["urn"], F.greatest, associative=True, hot_rows=2, run_rows=1).collect()}
    for g, (vals, *_r) in enumerate(WINDOW_CASES):
        if not any(math.isnan(v) for v in vals):
            assert peak[f"g{g}"] == max(vals)


finite = st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12)


@settings(max_examples=60, deadline=None)
@given(st.lists(finite, min_size=1, max_size=3000), st.lists(st.integers(1, 2999), max_size=6))
def test_summaries_compose_exactly(values, cuts):
    cuts = sorted({c for c in cuts if c < len(values)})
    bounds = [0] + cuts + [len(values)]
    pieces = [("sum", fs.summarize(values[a:b])) for a, b in zip(bounds, bounds[1:])]
    assert fs.compose(pieces).start == fs.fold(values)


def test_constant_runs_on_rounding_fixed_points():
    for c in (21.57, 0.1, 3.3, 1e-300, -0.0):
        values = [22.0] + [c] * 5000
        for size in (7, 100, 1500):
            pieces = [("sum", fs.summarize(values[i : i + size])) for i in range(0, len(values), size)]
            assert fs.compose(pieces).start == fs.fold(values)


def _odd_groups(rng):
    """Rows of several groups with NaN, infinities, signed zeros and repeats (made up for the test)."""
    rows = []
    seq = 0
    for g in range(8):
        n = [1, 2, 3, 50, 400, 2500, 3000, 700][g]
        for _ in range(n):
            seq += rng.randint(1, 50)
            v = rng.choice([round(rng.uniform(-100, 100), 2), 21.57, 0.0, -0.0, 3e9])
            rows.append((f"d{g}" if g != 7 else "", seq, v))
    rows[10] = (rows[10][0], rows[10][1], float("nan"))
    rows[500] = (rows[500][0], rows[500][1], float("inf"))
    rows[3000] = (rows[3000][0], rows[3000][1], float("inf"))
    rows[3001] = (rows[3001][0], rows[3001][1], float("-inf"))
    return rows


@pytest.mark.parametrize("hot_rows", [1 << 17, 200, 2])
def test_hot_groups_match_the_sequential_fold(spark, hot_rows):
    rng = random.Random(7)
    rows = _odd_groups(rng)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "urn string, seq long, value double").repartition(7)
    truth = {}
    for urn in {r[0] for r in rows}:
        vals = [v for _, _, v in sorted((r for r in rows if r[0] == urn), key=lambda r: r[1])]
        truth[urn] = (fs.fold(vals), len(vals))
    got = pairwise_average(df, ["urn"], hot_rows=hot_rows, chunk_rows=16).collect()
    assert len(got) == len(truth)
    for r in got:
        value, n = truth[r.urn]
        assert r.n == n
        assert _same(r.value, value), (r.urn, r.value, value)
        if value == 0:
            assert math.copysign(1, r.value) == math.copysign(1, value)


def test_fold_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    rows = [("u", i, round(rng.uniform(0, 50), 2)) for i in range(2000)]
    df = spark.createDataFrame(rows, "urn string, seq long, value double")
    a = pairwise_average(df.repartition(1), ["urn"]).first().value
    b = pairwise_average(df.repartition(13), ["urn"]).first().value
    assert a == b == fs.fold([v for _, _, v in rows])
    assert min(v for *_, v in rows) <= a <= max(v for *_, v in rows)


@pytest.mark.parametrize("hot_rows", [1 << 20, 50, 2])
def test_running_fold_matches_the_sequential_scan(spark, hot_rows):
    from gaugeline.operators.running import running_pairwise

    rng = random.Random(11)
    rows = [(urn, 5 if urn != "" else None, seq, v) for urn, seq, v in _odd_groups(rng)]
    df = spark.createDataFrame(rows, "urn string, w long, seq long, value double").repartition(5)
    got = {r.seq: (r.urn, r.w, r.k, r.running) for r in running_pairwise(df, ["urn", "w"], hot_rows=hot_rows, run_rows=7).collect()}
    assert len(got) == len(rows)
    for urn in {r[0] for r in rows}:
        state, k = None, 0
        for u, w, seq, v in sorted((r for r in rows if r[0] == urn), key=lambda r: r[2]):
            state = v if state is None else (state + v) / 2
            k += 1
            gu, gw, gk, gv = got[seq]
            assert (gu, gw, gk) == (u, w, k)
            assert _same(gv, state), (urn, seq, gv, state)


@pytest.mark.parametrize("hot_rows", [1 << 21, 3])
def test_fold_continues_from_an_initial_accumulator(spark, hot_rows):
    rng = random.Random(5)
    rows = _odd_groups(rng)
    df = spark.createDataFrame(rows, "urn string, seq long, value double").repartition(4)
    starts = {"d1": 10.0, "d3": float("nan"), "d5": float("inf"), "d6": -2.5}
    initial = spark.createDataFrame(list(starts.items()), "urn string, acc0 double")
    got = {r.urn: r.value for r in pairwise_average(df, ["urn"], hot_rows=hot_rows, chunk_rows=16, initial=initial).collect()}
    for urn in {r[0] for r in rows}:
        vals = [v for _, _, v in sorted((r for r in rows if r[0] == urn), key=lambda r: r[1])]
        expected = fs.fold_from(starts[urn], vals) if urn in starts else fs.fold(vals)
        assert _same(got[urn], expected), (urn, got[urn], expected)


def test_int_mean_hot_groups_stream_through_one_scan(spark):
    rng = random.Random(2)
    rows = [(f"g{i % 3}", i, rng.choice([rng.uniform(-50, 50), 3e9, float("nan"), -1.5]), 100 + i) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "urn string, seq long, value double, ts_ms long")
    a = {r.urn: (r.value, r.n, r.ts_ms) for r in window_int_mean(df, ["urn"]).collect()}
    b = {r.urn: (r.value, r.n, r.ts_ms) for r in window_int_mean(df, ["urn"], hot_rows=500).collect()}
    assert a == b and len(a) == 3


def test_one_late_reading_does_not_widen_runs(spark):
    from gaugeline.operators.runs import number_runs

    rng = random.Random(12)
    # a burst of readings and one that arrives far later
    rows = [("a", seq, rng.uniform(-9, 9)) for seq in [*range(4000), 1 << 60]]
    df = spark.createDataFrame(rows, "urn string, seq long, value double").repartition(5)
    runs, _ = number_runs(df, ["urn"], ["seq"], 16, len(rows))
    sizes = runs.groupBy("_run").agg(F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).orderBy("_run").collect()
    assert max(r.n for r in sizes) <= 16 and sum(r.n for r in sizes) == len(rows)
    assert all(a.hi < b.lo for a, b in zip(sizes, sizes[1:]))
    got = pairwise_average(df, ["urn"], hot_rows=100, chunk_rows=16).first()
    assert (got.value, got.n) == (fs.fold([v for _, _, v in rows]), len(rows))


@pytest.mark.parametrize("hot_rows", [1 << 20, 2])
def test_running_fold_keeps_control_characters_in_keys(spark, hot_rows):
    from gaugeline.operators.running import running_pairwise

    names = ["a\x01b", "a\x02", "\x00", "", 'q"\\', None]
    df = spark.createDataFrame([(u, i * 10 + j, float(j)) for i, u in enumerate(names) for j in range(3)], "urn string, seq long, value double")
    got = running_pairwise(df, ["urn"], hot_rows=hot_rows, run_rows=2).orderBy("seq").collect()
    assert [(r.urn, r.k, r.running) for r in got] == [(u, k, v) for u in names for k, v in ((1, 0.0), (2, 0.5), (3, 1.25))]
