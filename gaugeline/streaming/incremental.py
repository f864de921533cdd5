"""Micro-batch merge of order-dependent window aggregates (``foreachBatch``).

Each micro-batch is computed with the same DataFrame operators as the batch
jobs, then merged with the results of earlier batches:

* **Watermark.**  The largest device time of all earlier batches is kept with
  the state; inside the batch the running maximum in ``seq`` order
  continues from it, so every reading sees exactly the watermark of the
  readings before it, wherever the batch boundaries fall.
* **State.**  Every open window has one current row (:mod:`windowstate`).
  A batch reads and rewrites the days it touches, never the whole history.
* **Merge.**  Touched windows continue the fold from their previous
  accumulator with the batch's readings in ``seq`` order; new windows start
  from their first reading.  Busy windows are split either way.

A window whose end plus the allowed lateness lies below the watermark can no
longer change: readings for it are dropped and its last revision is final.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import floor_to
from ..operators.dedupe import first_per_key
from ..operators.fold import Extra, first_by, pairwise_average
from ..operators.lateness import lateness_status, with_watermark
from ..operators.running import running_pairwise, running_pairwise_from
from ..operators.windows import int_totals
from .windowstate import WindowState

_STATE_COLS = ["acc", "n", "min_ts", "first_seq", "first_ts"]
_STATE_DDL = "acc double, n long, min_ts long, first_seq long, first_ts long"


@dataclass(frozen=True)
class WindowSpec:
    """How readings are windowed and aggregated."""

    kind: str = "pairwise"  # or "mean" or "int_mean"
    window_ms: int = 300_000
    lateness_ms: int | None = 864_000_000_000  # None: nothing is dropped
    clock: str = "event"  # "event" (ts_ms) or "arrival" (arrival_time)


def window_state(spec: WindowSpec, folder: str) -> WindowState:
    """State of a window average, kept under ``folder``."""
    return WindowState(folder, _STATE_DDL, spec.window_ms, spec.lateness_ms)


def _window_start(spec: WindowSpec) -> F.Column:
    if spec.clock == "event":
        return floor_to("ts_ms", spec.window_ms)
    ms = F.unix_millis("arrival_time")
    return ms - F.pmod(ms, F.lit(spec.window_ms))


def counted_readings(batch: DataFrame, spec: WindowSpec, prior_max) -> DataFrame:
    """The batch's readings that count, with ``window_start`` (ms)."""
    rows = batch
    if spec.clock == "event" and spec.lateness_ms is not None:
        marked = with_watermark(batch)
        if prior_max is not None:
            marked = marked.withColumn("wm", F.greatest(F.col("wm"), F.lit(prior_max)))
        status = lateness_status(F.col("ts_ms"), F.col("wm"), spec.window_ms, spec.lateness_ms)
        rows = marked.where(status != "dropped").drop("wm")
    return rows.withColumn("window_start", _window_start(spec))


def _fold_pairwise(rows: DataFrame, old: DataFrame | None, bound: DataFrame | None) -> DataFrame:
    """Window accumulators for the pairwise average: new windows start from their
    first reading, touched windows continue from their stored accumulator; hot
    windows are split either way (:func:`pairwise_average`)."""
    keys = ["urn", "window_start"]
    extras = [Extra("_min_ts", "min", "ts_ms"), Extra("_first_ts", "first", "ts_ms"), Extra("_first_seq", "min", "seq")]
    initial = None if old is None else old.select(*keys, F.col("acc").alias("acc0"))
    folded = pairwise_average(rows, keys, extras=extras, bound=bound, initial=initial)
    if old is None:
        return folded.select(*keys, F.col("value").alias("acc"), "n", F.col("_min_ts").alias("min_ts"),
                             F.col("_first_seq").alias("first_seq"), F.col("_first_ts").alias("first_ts"))
    prev = old.select(*[F.col(k).alias(f"_p_{k}") for k in keys], *[F.col(c).alias(f"_p_{c}") for c in _STATE_COLS])
    cond = [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in keys]
    joined = folded.join(prev, cond, "left")
    has_old = F.col("_p_n").isNotNull()
    return joined.select(
        *keys,
        F.col("value").alias("acc"),
        (F.coalesce(F.col("_p_n"), F.lit(0)) + F.col("n")).alias("n"),
        F.least(F.col("_p_min_ts"), F.col("_min_ts")).alias("min_ts"),
        F.when(has_old, F.col("_p_first_seq")).otherwise(F.col("_first_seq")).alias("first_seq"),
        F.when(has_old, F.col("_p_first_ts")).otherwise(F.col("_first_ts")).alias("first_ts"),
    )


def _add_sums(rows: DataFrame, old: DataFrame | None) -> DataFrame:
    """Sum and count of each touched window, for the arithmetic mean; partial sums merge before the shuffle."""
    keys = ["urn", "window_start"]
    fresh = rows.groupBy(*keys).agg(
        F.sum("value").alias("acc"),
        F.count(F.lit(1)).alias("n"),
        F.min("ts_ms").alias("min_ts"),
        F.min("seq").alias("first_seq"),
        first_by("ts_ms", ["seq"]).alias("first_ts"),
    )
    if old is None:
        return fresh
    touched = old.join(fresh.select(*keys), keys, "left_semi")
    return touched.unionByName(fresh).groupBy(*keys).agg(
        F.sum("acc").alias("acc"),
        F.sum("n").alias("n"),
        F.min("min_ts").alias("min_ts"),
        F.min_by("first_ts", "first_seq").alias("first_ts"),
        F.min("first_seq").alias("first_seq"),
    )


def _fold_int_mean(rows: DataFrame, old: DataFrame | None) -> DataFrame:
    """Continue each touched window's 32-bit sum with the batch's readings in seq order."""
    keys = ["urn", "window_start"]
    fresh = [F.count(F.lit(1)).alias("_n"), F.min("ts_ms").alias("_min_ts"), F.min("seq").alias("_first_seq"),
             first_by("ts_ms", ["seq"]).alias("_first_ts")]
    initial = None if old is None else old.select(*keys, F.col("acc").alias("acc0"))
    totals = int_totals(rows, keys, fresh, initial=initial)
    acc = F.col("_total").cast("double").alias("acc")
    if old is None:
        return totals.select(*keys, acc, *[F.col(f"_{c}").alias(c) for c in _STATE_COLS[1:]])
    joined = totals.join(old.drop("acc"), keys, "left")
    return joined.select(
        *keys,
        acc,
        (F.coalesce(F.col("n"), F.lit(0)) + F.col("_n")).alias("n"),
        F.least(F.col("min_ts"), F.col("_min_ts")).alias("min_ts"),
        F.when(F.col("n").isNotNull(), F.col("first_seq")).otherwise(F.col("_first_seq")).alias("first_seq"),
        F.when(F.col("n").isNotNull(), F.col("first_ts")).otherwise(F.col("_first_ts")).alias("first_ts"),
    )


def result_value(spec: WindowSpec) -> F.Column:
    """The window's value from its accumulator: the fold itself, sum / n, or for the integer mean sum / n truncated."""
    if spec.kind == "pairwise":
        return F.col("acc")
    if spec.kind == "mean":
        return F.col("acc") / F.col("n")
    return F.expr("cast(cast(acc as bigint) div n as double)")


def merge_batch(batch: DataFrame, batch_id: int, spec: WindowSpec, state: WindowState) -> tuple[DataFrame, DataFrame | None]:
    """Fold one micro-batch into the state; return the windows it revised and those it closed (None: none can close).

    Returned columns: urn, window_start (ms), acc, n, min_ts, first_seq,
    first_ts, value.
    """
    bound = batch.withColumn("window_start", _window_start(spec))
    step = state.begin(bound, batch_id)
    rows = counted_readings(batch, spec, step.top_before).persist()
    try:
        if spec.kind == "pairwise":
            merged = _fold_pairwise(rows, step.open, bound)
        elif spec.kind == "mean":
            merged = _add_sums(rows, step.open)
        else:
            merged = _fold_int_mean(rows, step.open)
        written = state.finish(step, merged, rows)
    finally:
        rows.unpersist()
    written = written.withColumn("value", result_value(spec)).drop("day")
    closed = state.closed_to(step.top)
    final = None if closed is None else written.where(F.col("window_start") <= closed).drop("revised")
    return written.where("revised").drop("revised"), final


def dedupe_batch(batch: DataFrame, batch_id: int, ids_log: str) -> DataFrame:
    """The batch without redeliveries: first delivery per correlation ID, across batches.

    For callers that process batches themselves.  All IDs of earlier batches
    are kept in ``ids_log``, one folder per batch, however long ago they came.
    Deliveries without an ID all pass.
    """
    firsts = first_per_key(batch.where(F.col("correlation_id").isNotNull()))
    if batch_id > 0:
        earlier = batch.sparkSession.read.schema("correlation_id string, batch_id long").parquet(ids_log)
        firsts = firsts.join(earlier.where(F.col("batch_id") < batch_id), "correlation_id", "left_anti").select(*batch.columns)
    firsts.select("correlation_id").write.mode("overwrite").parquet(f"{ids_log}/batch_id={batch_id}")
    return firsts.unionByName(batch.where(F.col("correlation_id").isNull()))


def running_state(spec: WindowSpec, folder: str) -> WindowState:
    """State of a running average: its last value and count."""
    return WindowState(folder, "acc double, n long", spec.window_ms, spec.lateness_ms)


def running_batch(batch: DataFrame, batch_id: int, spec: WindowSpec, state: WindowState, target: str) -> None:
    """Write, per reading, the running pairwise average of its window after it (seq, urn, window_start, k, running).

    Windows seen by earlier batches continue from their stored accumulator and
    count; with no earlier state (a first batch or a backfill) hot windows are
    spread over many tasks (:func:`running_pairwise`).
    """
    keys = ["urn", "window_start"]
    rows = batch.withColumn("window_start", _window_start(spec))
    step = state.begin(rows, batch_id)
    if step.open is None:
        out = running_pairwise(rows, keys)
    else:
        out = running_pairwise_from(rows, keys, step.open.select(*keys, F.col("acc").alias("acc0"), F.col("n").alias("k0")))
    out.select("seq", *keys, "k", "running").write.mode("overwrite").parquet(target)
    written = batch.sparkSession.read.parquet(target)
    last = written.groupBy(*keys).agg(F.max_by(F.struct("k", "running"), "seq").alias("_l"))
    state.finish(step, last.select(*keys, F.col("_l.running").alias("acc"), F.col("_l.k").alias("n")), written)
