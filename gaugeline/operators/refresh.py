"""Keeping stored window averages up to date as readings arrive in loads.

A load only touches the windows that its readings fall in.  These are folded
again from all their readings, as the average depends on their order; all
other stored rows stay as they are.  Repeating a load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import floor_to
from ..sources.results import day_of, read_days, replace_days
from .fold import Extra, pairwise_average
from .lateness import FIVE_MINUTES_MS

#: Up to this many touched windows are broadcast to pick their readings from the history.
BROADCAST_WINDOWS = 1_000_000
WINDOW = ["urn", "window"]


def refresh_window_averages(path: str, earlier: DataFrame, fresh: DataFrame, load: int, width_ms: int = FIVE_MINUTES_MS) -> None:
    """Bring the results table at ``path`` up to date with the readings of one load.

    ``earlier`` holds the readings of all loads before, ``fresh`` those of this
    one; both have ``seq``, ``urn``, ``value`` and ``ts_ms``.  The table has a
    row for each device and window: ``urn``, ``ts_ms`` (the window's start),
    ``value``, ``n``, ``n_before`` (its readings before the load that last
    touched it) and ``load`` (the number of that load).  It is created by the
    first load, for which ``earlier`` is empty.
    """
    spark = fresh.sparkSession
    windowed = lambda df, old: df.select("seq", "urn", "value", floor_to("ts_ms", width_ms).alias("window"), F.lit(old).alias("old"))
    new, touched = windowed(fresh, 0), windowed(fresh, 0).select(WINDOW).distinct()
    picked = F.broadcast(touched) if touched.count() <= BROADCAST_WINDOWS else touched
    rows = windowed(earlier, 1).join(picked, WINDOW, "left_semi").select(new.columns).unionByName(new)
    folded = pairwise_average(rows, WINDOW, extras=[Extra("n_before", "sum", "old")])
    changed = folded.select("urn", F.col("window").alias("ts_ms"), "value", "n", "n_before", F.lit(load).alias("load"))
    if not earlier.isEmpty():
        days = F.broadcast(touched.select(day_of("window").alias("day")).distinct())
        stored = read_days(spark, path).withColumn("day", day_of("ts_ms")).join(days, "day", "left_semi").drop("day")
        kept = stored.join(touched.withColumnRenamed("window", "ts_ms"), ["urn", "ts_ms"], "left_anti")
        changed = changed.unionByName(kept)
    replace_days(changed, path)


def changes_of_load(results: DataFrame, load: int) -> DataFrame:
    """Results with what one load, the last, did to each: ``change`` is kept, new or revised."""
    own = F.col("load") == load
    change = F.when(~own, "kept").when(F.col("n_before") == 0, "new").otherwise("revised")
    before = F.when(own, F.col("n_before")).otherwise(F.col("n"))
    return results.select("urn", "ts_ms", "value", "n", before.alias("n_before"), change.alias("change"))
