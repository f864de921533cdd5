"""Batch jobs over stored readings (``reading_archive``)."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import message_body, printed_line
from ..functions.timefns import (
    HOUR_MS,
    floor_in_local_hour,
    floor_to,
    minute_slot,
    ms_to_timestamp,
    utc_hour,
)
from ..operators.dedupe import first_per_key
from ..operators.fold import Extra, pairwise_average
from ..operators.lateness import FIVE_MINUTES_MS, LATENESS_10000_DAYS_MS, label_lateness
from ..operators.profile import distinct_counts, slot_summary
from ..operators.windows import window_apply, window_int_mean, window_mean, window_reduce
from ..session import scratch_dir
from ..sources.results import read_days, replace_days
from ..sources.tables import read_archive

TEN_SECONDS_US = 10_000_000
GAP_MS = HOUR_MS
OUTLIER_MIN_N = 30
OUTLIER_SIGMAS = 3.0
BROADCAST_PROFILE_LIMIT = 2_000_000


def count_if(condition):
    """Number of rows where ``condition`` holds, as a bigint."""
    return F.sum(F.when(condition, 1).otherwise(0)).cast("bigint")


def _finite(c):
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _with_window(df: DataFrame, width_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    return df.withColumn("_wstart", floor_to("ts_ms", width_ms))


def dedupe_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings with repeated deliveries removed: first arrival per correlation ID."""
    return first_per_key(read_archive(spark, folder))


def floor_timestamp(spark: SparkSession, folder: str, minutes: int = 2, zone: str = "UTC") -> DataFrame:
    """Each stored reading's time moved back to the start of its slot of the local hour."""
    floored = floor_in_local_hour("ts_ms", minutes, zone)  # validates ``minutes`` before any read
    return read_archive(spark, folder, ["seq", "ts_ms"]).select("seq", "ts_ms", floored.alias("floored"))


def floor_timestamp_zoned(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-minute slots of the local hour in a half-hour-offset zone with summer time."""
    return floor_timestamp(spark, folder, minutes=7, zone="America/St_Johns")


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings as outbound message text ``urn,value,ts_ms`` with six decimals."""
    df = read_archive(spark, folder, ["seq", "urn", "value", "ts_ms"])
    return df.select("seq", message_body("urn", "value", "ts_ms").alias("body"))


def render_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings as printable ``SensorData{...}`` lines with a UTC calendar date."""
    df = read_archive(spark, folder, ["seq", "urn", "value", "ts_ms"])
    return df.select("seq", printed_line("urn", "value", "ts_ms").alias("line"))


def archive_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise average per device and 5-minute window, in arrival order, every row counted."""
    rows = _with_window(read_archive(spark, folder, ["seq", "urn", "value", "ts_ms"]))
    out = pairwise_average(rows, ["urn", "_wstart"], extras=[Extra("ts_ms", "min", "ts_ms")])
    return out.select("urn", ms_to_timestamp("_wstart").alias("window_start"), "value", "ts_ms", "n")


def archive_window_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Arithmetic mean per device and 5-minute window, stamped with the first arrival's time."""
    rows = _with_window(read_archive(spark, folder, ["seq", "urn", "value", "ts_ms"]))
    out = window_mean(rows, ["urn", "_wstart"])
    return out.select("urn", ms_to_timestamp("_wstart").alias("window_start"), "value", "ts_ms", "n")


def archive_window_int_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Saturating 32-bit integer mean per device and 5-minute window, in arrival order."""
    rows = _with_window(read_archive(spark, folder, ["seq", "urn", "value", "ts_ms"]))
    out = window_int_mean(rows, ["urn", "_wstart"])
    return out.select("urn", ms_to_timestamp("_wstart").alias("window_start"), "value", "ts_ms", "n")


def archive_slot_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, extremes, sum and sample variance per device and one-minute slot."""
    rows = read_archive(spark, folder, ["urn", "value", "ts_ms"]).withColumn("slot", minute_slot("ts_ms"))
    return slot_summary(rows)


def archive_profile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct devices, one-minute slots and device-slots over stored readings."""
    rows = read_archive(spark, folder, ["urn", "ts_ms"]).withColumn("slot", minute_slot("ts_ms"))
    return distinct_counts(rows)


def archive_event_window_average(
    spark: SparkSession, folder: str, lateness_ms: int = LATENESS_10000_DAYS_MS, results: str | None = None
) -> DataFrame:
    """5-minute pairwise averages recomputed from stored rows with the stream's lateness rule.

    The watermark of each row is the largest device time among earlier rows;
    rows past the allowed lateness are dropped, as the streaming job drops
    them, and the remaining rows are folded in arrival order.  In the results
    table, the recomputed days replace those stored before.
    """
    rows = read_archive(spark, folder, ["seq", "urn", "value", "ts_ms"])
    kept = label_lateness(rows, FIVE_MINUTES_MS, lateness_ms).where(F.col("status") != "dropped")
    every = rows.withColumn("window_start", floor_to("ts_ms", FIVE_MINUTES_MS))
    out = pairwise_average(kept, ["urn", "window_start"], bound=every)
    path = results or scratch_dir(spark, "event_window_average")
    replace_days(out.select("urn", F.col("window_start").alias("ts_ms"), "value", "n"), path)
    return read_days(spark, path)


def archive_arrival_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise average per device and 10-second window of arrival time, in arrival order."""
    rows = read_archive(spark, folder, ["seq", "urn", "value", "ts_ms", "arrival_time"])
    us = F.unix_micros("arrival_time")
    rows = rows.withColumn("_wstart", us - F.pmod(us, F.lit(TEN_SECONDS_US)))
    out = pairwise_average(rows, ["urn", "_wstart"], extras=[Extra("ts_ms", "min", "ts_ms")])
    return out.select("urn", F.timestamp_micros("_wstart").alias("window_start"), "value", "ts_ms", "n")


def _history(spark: SparkSession, folder: str) -> DataFrame:
    kept = first_per_key(read_archive(spark, folder, ["seq", "correlation_id", "urn", "value", "ts_ms"]))
    return kept.where(F.col("ts_ms") > 0).withColumn("hour", utc_hour("ts_ms"))


def _hour_profile(history: DataFrame) -> DataFrame:
    fv = F.when(_finite(F.col("value")), F.col("value"))
    return history.groupBy("urn", "hour").agg(
        F.count(fv).alias("n"), F.avg(fv).alias("mean"), F.stddev_samp(fv).alias("stddev")
    )


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and UTC hour of day: count, mean and sample deviation of finite values."""
    return _hour_profile(_history(spark, folder))


def slot_baseline_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings more than three deviations from their device's usual level for the hour.

    The profile has one row per device and hour.  It is broadcast when its
    size is below the limit; otherwise the join shuffles both sides and AQE
    splits the partitions of busy devices.
    """
    history = _history(spark, folder)
    profile = _hour_profile(history).where((F.col("n") >= OUTLIER_MIN_N) & (F.col("stddev") > 0))
    if profile.count() <= BROADCAST_PROFILE_LIMIT:
        profile = F.broadcast(profile)
    joined = history.where(_finite(F.col("value"))).join(profile.select("urn", "hour", "mean", "stddev"), ["urn", "hour"])
    score = (F.col("value") - F.col("mean")) / F.col("stddev")
    return joined.where(F.abs(F.col("value") - F.col("mean")) > OUTLIER_SIGMAS * F.col("stddev")).select(
        "seq", "urn", "ts_ms", "value", score.alias("score")
    )


def reading_quality_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored device: rows with NaN, infinite or zero values, zeroed or seconds-based times."""
    df = read_archive(spark, folder, ["urn", "value", "ts_ms"])
    v, t = F.col("value"), F.col("ts_ms")
    c = count_if
    return df.groupBy("urn").agg(
        F.count(F.lit(1)).alias("n"),
        c(F.isnan(v)).alias("nan_values"),
        c(F.abs(v) == F.lit(float("inf"))).alias("infinite_values"),
        c(v == 0.0).alias("zero_values"),
        c(t == 0).alias("zero_ts"),
        c(t.between(1, 99_999_999_999)).alias("early_ts"),
    )


def value_quantiles_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: number of finite values and their approximate median and 95th percentile."""
    df = read_archive(spark, folder, ["urn", "value"]).where(_finite(F.col("value")))
    q = df.groupBy("urn").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.5, 0.95], 10000).alias("_q")
    )
    return q.select("urn", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p95"))


def device_gaps(spark: SparkSession, folder: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Per device, each gap longer than ``gap_ms`` between consecutive device times.

    A gap longer than a bucket cannot lie inside one, so readings are first
    reduced to the earliest and latest time per device and bucket of
    ``gap_ms`` (pre-aggregated; a busy device adds at most one row per bucket);
    the ordered window then runs over those bucket rows only.
    """
    kept = first_per_key(read_archive(spark, folder, ["seq", "correlation_id", "urn", "ts_ms"]))
    kept = kept.where(F.col("ts_ms") > 0)
    buckets = kept.groupBy("urn", F.floor(F.col("ts_ms") / gap_ms).alias("_b")).agg(
        F.min("ts_ms").alias("_lo"), F.max("ts_ms").alias("_hi")
    )
    prev_hi = F.lag("_hi").over(Window.partitionBy("urn").orderBy("_b"))
    gaps = buckets.withColumn("gap_start", prev_hi).where(F.col("_lo") - F.col("gap_start") > gap_ms)
    return gaps.select("urn", "gap_start", F.col("_lo").alias("gap_end"), (F.col("_lo") - F.col("gap_start")).alias("gap_ms"))


def window_reduce_peak(spark: SparkSession, folder: str) -> DataFrame:
    """A caller's reducer per device and 5-minute window: here the peak value, taken in arrival order."""
    rows = _with_window(read_archive(spark, folder, ["seq", "urn", "value", "ts_ms"]))
    out = window_reduce(rows, ["urn", "_wstart"], lambda acc, x: F.greatest(acc, x), associative=True)
    return out.select("urn", F.col("_wstart").alias("window_start"), "value", "n")


_CHANGES_SCHEMA = "urn string, window_start bigint, seq bigint, ts_ms bigint, value double, previous double"


def _value_changes(readings: Iterator[tuple]) -> Iterator[tuple]:
    """Readings whose value differs from the previous reading of the window (the first always counts)."""
    previous = None
    for r in readings:
        both_nan = previous is not None and math.isnan(previous) and math.isnan(r.value)
        if r.value != previous and not both_nan:
            yield r.urn, r.window_start, r.seq, r.ts_ms, r.value, previous
        previous = r.value


def window_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """A caller's function per device and one-minute slot: here the readings that change the value."""
    rows = read_archive(spark, folder, ["seq", "urn", "value", "ts_ms"]).withColumn("window_start", minute_slot("ts_ms"))
    # stored readings always have a value, so a missing one is not-a-number
    rows = rows.withColumn("value", F.coalesce("value", F.lit(float("nan"))))
    return window_apply(rows, ["urn", "window_start"], _value_changes, _CHANGES_SCHEMA)
