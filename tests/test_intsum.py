"""The integer mean's sum: runs summed up on their own give what reading after reading gives."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.operators.intsum import HIGH, LOW, busy_sums, int_step, summarise
from gaugeline.operators.windows import window_int_mean

READING = st.one_of(
    st.floats(-5, 5), st.integers(-9, 9).map(float), st.floats(-3e9, 3e9), st.floats(),
    st.sampled_from([0.5, -0.5, 1e-20, -1e-20, 22.999999999999996, 4294967295.5, float("nan")]),
)


@settings(max_examples=1500, deadline=None)
@given(st.lists(READING, min_size=1, max_size=12), st.one_of(st.integers(-20, 20), st.integers(LOW, HIGH)))
def test_a_run_stays_between_its_limits_and_is_exact_where_it_says_so(xs, start):
    *limits, exact_from, exact_to = summarise(np.array(xs))
    down, up = (min(high, max(low, start + shift)) for shift, low, high in (limits[:3], limits[3:]))
    real = reduce(int_step, xs, start)
    assert down <= real <= up
    assert start < exact_from or down == real
    assert start > exact_to or up == real


def _rows(seed: int, n: int = 4000):
    rng = np.random.default_rng(seed)
    kinds = {
        "room": rng.normal(21, 2, n),
        "frost": rng.normal(-8.5, 3, n),
        "mixed": rng.normal(0, 1.5, n),
        "whole": rng.integers(-50, 50, n).astype(float),
        "broken": np.where(rng.random(n) < 0.001, np.nan, rng.normal(0, 30, n)),
        "large": rng.normal(0, 9e8, n),
        "full": rng.uniform(0, 9e6, n) * np.where(np.arange(n) < n / 2, 1, -1),
        "averages": np.where(rng.random(n) < 0.01, 22.999999999999996, rng.normal(0.1, 9, n)),
    }
    return kinds, [(name, i, float(x), 1000 + i) for name, xs in kinds.items() for i, x in enumerate(xs)]


@pytest.mark.parametrize("seed", [1, 2])
def test_busy_groups_equal_the_plain_fold(spark, seed):
    kinds, rows = _rows(seed)
    df = spark.createDataFrame(rows, "urn string, seq long, value double, ts_ms long").repartition(5).cache()
    start = {"mixed": -7.0, "room": 100.0, "frost": 3.0}
    initial = spark.createDataFrame(list(start.items()), "urn string, acc0 double")
    got = {r.urn: r._total for r in busy_sums(df, ["urn"], ["seq"], "value", initial, run_rows=100).collect()}
    assert got == {name: reduce(int_step, xs.tolist(), int(start.get(name, 0))) for name, xs in kinds.items()}
    plain = {r.urn: tuple(r) for r in window_int_mean(df, ["urn"]).collect()}
    assert {r.urn: tuple(r) for r in window_int_mean(df, ["urn"], hot_rows=1000).collect()} == plain


def test_only_runs_that_may_cross_zero_are_read_again(spark):
    from gaugeline.operators.intsum import _open_runs, _summaries
    import pandas as pd

    kinds, _ = _rows(3)
    for name, few in (("room", 1), ("frost", 1), ("whole", 0)):
        frame = pd.DataFrame({"_part": name, "_at": range(4000), "_x": kinds[name]})
        runs = pd.concat(_summaries(100)(iter([frame])))
        found = pd.concat(_open_runs(iter([runs.assign(_start=0)])))
        assert found["_sum"].isna().sum() <= few
