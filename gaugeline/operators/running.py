"""The running pairwise average: after each reading, the fold of its group so far.

Every reading gets ``k`` (its position in the group's arrival order) and
``running`` (the fold of the group's first ``k`` values).  The output has one
row per reading, so the work is a scan in arrival order:

* **Ordinary groups** are hash-partitioned by key, sorted by key and order
  within each partition, and scanned by a vectorised pandas function that
  streams through the partition (memory does not depend on group size).
* **Hot groups** (at least ``hot_rows`` readings) are cut into runs of
  at most ``run_rows`` consecutive readings (:mod:`runs`).  Every run is
  summarised exactly in parallel (:mod:`foldsummary`; a run holding NaN or
  an infinity reduces to the fixed rules of non-finite arithmetic).  One
  short ordered pass over a group's run summaries gives the state entering
  each run and the count before it, and then every run is scanned from its
  entering state in parallel.

Callers may also give an initial state per group (``acc0``, ``k0``) to
continue from earlier results, as the streaming job does.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root, ship_package
from .fold import BROADCAST_HOT_LIMIT, CHUNK_ROWS, _summarize_runs, _to_summary
from .runs import group_text, number_runs

HOT_ROWS = 1 << 22

_OUT = "seq long, _part string, k long, running double, running_nan boolean"


def _scan(batches):
    """Rows sorted by (_part, seq) with optional acc0/k0 -> (seq, _part, k, running)."""
    part = None
    acc = None
    k = 0
    for pdf in batches:
        seqs, parts, ks, vals = [], [], [], []
        has_k0 = "k0" in pdf.columns
        for p, seq, value, acc0, k0 in zip(
            pdf["_part"], pdf["seq"], pdf["value"],
            pdf["acc0"] if has_k0 else [None] * len(pdf), pdf["k0"] if has_k0 else [None] * len(pdf),
        ):
            if p != part:
                part = p
                started = k0 is not None and not (isinstance(k0, float) and math.isnan(k0))
                acc = float(acc0) if started else None
                k = int(k0) if started else 0
            x = float(value)
            acc = x if acc is None else (acc + x) / 2
            k += 1
            seqs.append(seq)
            parts.append(p)
            ks.append(k)
            vals.append(acc)
        out = pd.DataFrame({"seq": seqs, "_part": parts, "k": ks, "running": vals})
        out["running_nan"] = out["running"].isna()
        out["running"] = out["running"].fillna(0.0)
        yield out


def _scan_parts(rows: DataFrame, parts: int) -> DataFrame:
    ordered = rows.repartition(parts, "_part").sortWithinPartitions("_part", "seq")
    out = ordered.mapInPandas(_scan, _OUT)
    return out.select("seq", "_part", "k",
                      F.when(F.col("running_nan"), F.lit(float("nan"))).otherwise(F.col("running")).alias("running"))


def _apply_run(state, k_flags, summary):
    """State after a run, given the state before it (None: the run starts the group)."""
    nan, pinf, ninf = k_flags
    if nan or (pinf and ninf):
        return float("nan")
    if pinf or ninf:
        inf = float("inf") if pinf else float("-inf")
        if state is None:
            return inf
        if math.isnan(state) or (math.isinf(state) and state != inf):
            return float("nan")
        return inf
    if summary is None:
        return state
    if state is None:
        return summary.start
    return summary.apply(state)


_ENTER = T.ArrayType(T.StructType([
    T.StructField("run", T.LongType()),
    T.StructField("acc0", T.DoubleType()),
    T.StructField("acc0_nan", T.BooleanType()),
    T.StructField("started", T.BooleanType()),
    T.StructField("k0", T.LongType()),
]))


@F.pandas_udf(_ENTER)
def _entering_states(runs: pd.Series) -> pd.Series:
    out = []
    for arr in runs:
        state = None
        k = 0
        entries = []
        for item in arr:
            nan_state = state is not None and math.isnan(state)
            entries.append({"run": int(item["run"]), "acc0": 0.0 if (state is None or nan_state) else state,
                            "acc0_nan": bool(nan_state), "started": state is not None, "k0": k})
            summary = _to_summary(item["s"])
            state = _apply_run(state, (bool(item["nan"]), bool(item["pinf"]), bool(item["ninf"])), summary)
            k += int(item["n"])
        out.append(entries)
    return pd.Series(out)


def running_pairwise(rows: DataFrame, keys, order: str = "seq", value: str = "value",
                     hot_rows: int = HOT_ROWS, run_rows: int = CHUNK_ROWS) -> DataFrame:
    """``rows`` (keys, order, value) -> keys + order + k + running, one row per reading."""
    keys = list(keys)
    spark = rows.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = rows.select(*keys, order, value).withColumn("_h", F.xxhash64(*[F.col(k) for k in keys]))
    part = group_text(keys)
    hot = base.groupBy("_h").agg(F.count(F.lit(1)).alias("_cnt")).where(F.col("_cnt") >= hot_rows)
    found = hot.agg(F.count(F.lit(1)).alias("groups"), F.sum("_cnt").alias("total")).first()
    if not found["groups"]:
        prepared = base.withColumn("_part", part).withColumnRenamed(order, "seq").withColumnRenamed(value, "value")
        scanned = _scan_parts(prepared.select("_part", "seq", "value"), parts)
        return _decode_keys(scanned, rows, keys, order)
    hot = F.broadcast(hot) if found["groups"] <= BROADCAST_HOT_LIMIT else hot
    named = base.withColumnRenamed(order, "seq").withColumnRenamed(value, "value")
    hot_rows_df, _ = number_runs(named.join(hot, "_h", "left_semi"), keys, ["seq"], run_rows, found["total"])
    # the runs are read twice: for their summaries and for the scan
    checkpoint_root(spark)
    hot_rows_df = hot_rows_df.checkpoint()
    tagged = named.join(hot, "_h", "left_anti").withColumn("_run", F.lit(None).cast("bigint")).unionByName(hot_rows_df)
    tagged = tagged.withColumn("_part", F.concat_ws("\u0002", part, F.col("_run").cast("string")))
    v = F.col("value")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    runs = hot_rows_df.groupBy(*keys, "_run").agg(
        F.sort_array(F.collect_list(F.when(finite, F.struct("seq", "value")))).alias("_xs"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.isnan(v)).alias("nan"),
        F.max(v == F.lit(float("inf"))).alias("pinf"),
        F.max(v == F.lit(float("-inf"))).alias("ninf"),
    )
    runs = runs.withColumn("s", _summarize_runs(F.transform("_xs", lambda x: x["value"]))).drop("_xs")
    per_group = runs.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_run").alias("run"), "n", "nan", "pinf", "ninf", "s"))).alias("_r")
    )
    entering = per_group.select(*keys, F.explode(_entering_states("_r")).alias("_e")).select(
        *[F.col(k).alias(f"_e_{k}") for k in keys], F.col("_e.run").alias("_e_run"),
        F.when(F.col("_e.acc0_nan"), F.lit(float("nan"))).otherwise(F.col("_e.acc0")).alias("acc0"),
        F.when(F.col("_e.started"), F.col("_e.k0")).alias("k0_started"),
        F.col("_e.k0").alias("_k_before"),
    )
    # keys may be null (a reading without a window): match them null-safely
    cond = [F.col(k).eqNullSafe(F.col(f"_e_{k}")) for k in keys] + [F.col("_run") == F.col("_e_run")]
    with_start = tagged.join(entering, cond, "left")
    k0 = F.when(F.col("_run").isNull(), F.lit(None).cast("bigint")).otherwise(F.col("_k_before"))
    acc0 = F.when(F.col("k0_started").isNotNull(), F.col("acc0"))
    prepared = with_start.select("_part", "seq", "value", acc0.alias("acc0"),
                                 F.when(F.col("k0_started").isNotNull(), k0).alias("k0"))
    scanned = _scan_parts(prepared, parts)
    return _decode_keys(scanned, rows, keys, order)


def _decode_keys(scanned: DataFrame, source: DataFrame, keys, order: str) -> DataFrame:
    """Recover the key columns from ``_part``, whose text escapes control characters."""
    key = F.from_json(F.split_part("_part", F.lit("\u0002"), F.lit(1)), source.select(*keys).schema)
    return scanned.withColumn("_key", key).select(*[F.col("_key")[k].alias(k) for k in keys], F.col("seq").alias(order), "k", "running")


__all__ = ["running_pairwise"]


def running_pairwise_from(rows: DataFrame, keys, start: DataFrame, order: str = "seq", value: str = "value") -> DataFrame:
    """Continue each group's running fold from ``start`` (keys + ``acc0`` + ``k0``; absent groups start fresh).

    Used for later micro-batches of a stream, whose groups are bounded by the
    batch size.
    """
    keys = list(keys)
    spark = rows.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = group_text(keys)
    renamed = start.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "acc0", "k0")
    cond = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys]
    joined = rows.select(*keys, order, value).join(renamed, cond, "left")
    prepared = joined.select(part.alias("_part"), F.col(order).alias("seq"), F.col(value).alias("value"), "acc0", "k0")
    return _decode_keys(_scan_parts(prepared, parts), rows, keys, order)
