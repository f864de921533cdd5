"""A caller's function over the readings of each window."""

from __future__ import annotations

import math

from gaugeline.operators.windows import window_apply


def test_a_function_streams_over_each_group_in_order(spark):
    def first_and_count(readings):
        first = next(readings)
        yield first.urn, first.value, 1 + sum(1 for _ in readings)

    def first_only(readings):
        yield (next(readings).seq,)

    rows = [("a", 3, 1.0), ("a", 1, None), (None, 4, 2.0), ("b", 2, math.nan), (None, 5, 7.0), ("a", 2, 5.0)]
    readings = spark.createDataFrame(rows, "urn string, seq bigint, value double")
    found = {r.urn: (r.value, r.n) for r in window_apply(readings, ["urn"], first_and_count, "urn string, value double, n bigint").collect()}
    assert found["a"] == (None, 3) and found[None] == (2.0, 2)
    assert math.isnan(found["b"][0]) and found["b"][1] == 1
    # what a function leaves unread does not reach the next group
    assert sorted(r.seq for r in window_apply(readings, ["urn"], first_only, "seq bigint").collect()) == [1, 2, 4]
