"""Refreshing stored windows, and series and merged histories, on small tables worked out by hand."""

import glob

import pytest

from gaugeline.operators.recognise import recognise_kinds
from gaugeline.operators.refresh import changes_of_load, refresh_window_averages
from gaugeline.operators.series import hourly_weighted_means, longest_unchanged_runs
from gaugeline.plans.history import merge_histories, sensor_kind_check
from gaugeline.session import scratch_dir
from gaugeline.sources.results import read_days, replace_days

READING = "seq bigint, urn string, value double, ts_ms bigint"
NAN, HOUR, DAY = float("nan"), 3_600_000, 86_400_000


def by_urn(df):
    return {r.urn: tuple(r)[1:] for r in df.collect()}


def test_loads_replace_only_the_windows_they_touch(spark):
    loads = [
        [(1, "a", 1.0, 0), (2, "a", 3.0, 10), (3, "b", 5.0, DAY), (4, "a", 9.0, 400_000)],
        [(5, "a", 4.0, 20), (6, "c", 7.0, 5)],
        [(7, "b", 1.0, DAY + 1)],
    ]
    path = scratch_dir(spark, "windows")
    load = lambda k: spark.createDataFrame(sum(loads[:k], []), READING)
    refresh_window_averages(path, load(0), spark.createDataFrame(loads[0], READING), 1)
    second = spark.createDataFrame(loads[1], READING)
    refresh_window_averages(path, load(1), second, 2)
    want = {
        ("a", 0, 3.0, 3, 2, "revised"), ("a", 300_000, 9.0, 1, 1, "kept"), ("b", DAY, 5.0, 1, 1, "kept"), ("c", 0, 7.0, 1, 0, "new"),
    }
    result = lambda k: {tuple(r) for r in changes_of_load(read_days(spark, path), k).collect()}
    assert result(2) == want
    assert len(glob.glob(f"{path}/day=1/version=*")) == 1  # the other day was not written again
    refresh_window_averages(path, load(1), second, 2)
    assert result(2) == want
    refresh_window_averages(path, load(2), spark.createDataFrame(loads[2], READING), 3)
    assert result(3) == {
        ("a", 0, 3.0, 3, 3, "kept"), ("a", 300_000, 9.0, 1, 1, "kept"), ("b", DAY, 3.0, 2, 1, "revised"), ("c", 0, 7.0, 1, 1, "kept"),
    }


def test_days_are_replaced_whole(spark):
    path, schema = scratch_dir(spark, "days"), "urn string, ts_ms bigint"
    replace_days(spark.createDataFrame([("a", 1), ("b", 2), ("a", DAY), ("old", -5), ("far", 1 << 62)], schema), path)
    replace_days(spark.createDataFrame([("a", 3)], schema), path)
    assert {tuple(r) for r in read_days(spark, path).collect()} == {("a", 3), ("a", DAY), ("far", 1 << 62)}
    replace_days(spark.createDataFrame([], schema), path)
    assert read_days(spark, path).count() == 3


def test_unchanged_runs_go_on_across_hours(spark):
    rows = {
        # three hours of one value, broken by another within the second hour
        "long": [(2.0, 10), (2.0, HOUR + 1), (3.0, HOUR + 2), (2.0, HOUR + 3), (2.0, 2 * HOUR), (2.0, 5 * HOUR)],
        "nan": [(NAN, 1), (NAN, HOUR), (1.0, HOUR + 1)],
        "zero": [(0.0, 1), (-0.0, 1), (1.0, 2), (1.0, 3)],
        "one": [(float("inf"), (1 << 63) - 1)],
        # the longest run lies between others of its hour, and equal values around it must not join
        "middle": [(1.0, 1), (5.0, 2), (4.0, 3), (4.0, 4), (4.0, 5), (5.0, 6), (4.0, 7), (4.0, HOUR), (6.0, HOUR + 1)],
    }
    flat = [(i, urn, v, t) for urn, series in rows.items() for i, (v, t) in enumerate(series)]
    found = by_urn(longest_unchanged_runs(spark.createDataFrame(flat, READING)))
    assert str(found.pop("nan")) == str((NAN, 2, 1, HOUR, 3))
    assert found == {
        "long": (2.0, 3, HOUR + 3, 5 * HOUR, 6), "zero": (0.0, 2, 1, 1, 4), "one": (float("inf"), 1, (1 << 63) - 1, (1 << 63) - 1, 1),
        "middle": (4.0, 3, 3, 5, 9),
    }


def test_values_weigh_as_long_as_they_hold(spark):
    rows = [
        (1, "a", 1.0, HOUR // 2), (2, "a", 99.0, HOUR * 3 // 4), (3, "a", 3.0, HOUR * 3 // 4),  # the later one of a time counts
        (4, "a", 5.0, HOUR * 5 // 4),
        (5, "b", 7.0, HOUR), (6, "c", 1e308, 1), (7, "c", 1e308, 2), (8, "d", 2.0, (1 << 63) - 1),
    ]
    found = {(r.urn, r.hour_start): (r.covered_ms, r.mean) for r in hourly_weighted_means(spark.createDataFrame(rows, READING)).collect()}
    last = ((1 << 63) - 1) // HOUR * HOUR
    assert found == {
        ("a", 0): (HOUR // 2, 2.0), ("a", HOUR): (HOUR, 4.5), ("a", 2 * HOUR): (HOUR // 4, 5.0), ("b", HOUR): (HOUR, 7.0),
        ("c", 0): (HOUR - 1, 1e308), ("c", HOUR): (2, 1e308), ("d", last): (HOUR - ((1 << 63) - 1 - last), 2.0),
    }


def test_equal_readings_of_several_sources_are_one(spark):
    rows = lambda *r: spark.createDataFrame(r, "urn string, ts_ms bigint, value double")
    merged = merge_histories({"x": rows(("a", 0, -0.0), ("a", 0, 0.0), ("a", 1, NAN)), "y": rows(("a", 1, NAN), ("A", 0, 0.0))})
    got = {(r.urn, r.ts_ms, str(r.value)): (r.in_x, r.in_y) for r in merged.collect()}
    assert got == {("a", 0, "0.0"): (2, 0), ("a", 1, "nan"): (1, 1), ("A", 0, "0.0"): (0, 1)}


@pytest.mark.parametrize("operator", [longest_unchanged_runs, hourly_weighted_means])
def test_empty_series(spark, operator):
    assert operator(spark.createDataFrame([], READING)).count() == 0


def test_kinds_are_recognised_by_value(spark):
    rows = [(f"{kind}{i}", kind, level + (7 * i + k) % 5) for kind, level in (("warm", 20.0), ("loud", 60.0)) for i in range(4) for k in range(30)]
    rows += [("mislabelled", "loud", 20.0 + k % 5) for k in range(30)] + [("alone", "odd", -1e9)]
    found = {r.urn: (r.kind, r.guess, r.n) for r in recognise_kinds(spark.createDataFrame(rows, "urn string, kind string, value double")).collect()}
    assert found.pop("mislabelled") == ("loud", "warm", 30)
    assert found.pop("alone") == ("odd", "loud", 1)  # the most common kind, as nothing is like it
    assert len(found) == 8 and all(guess == kind and n == 30 for kind, guess, n in found.values())
    assert recognise_kinds(spark.createDataFrame([], "urn string, kind string, value double")).count() == 0


def test_most_devices_are_what_their_name_says(spark, data_dir):
    found = sensor_kind_check(spark, f"{data_dir}/sf0.1").where("n >= 100").toPandas()
    assert len(found) > 50 and (found.kind == found.guess).mean() >= 0.9
