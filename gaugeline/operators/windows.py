"""Per-device window aggregates other than the pairwise average, and caller hooks.

* :func:`window_mean` -- arithmetic mean, stamped with the first arrival's
  timestamp.  Fully algebraic: Spark merges partial sums before the shuffle.
* :func:`window_int_mean` -- the integer mean used by the ETL jobs: a
  32-bit sum, truncated toward zero and saturated at each step (NaN resets it
  to 0), then integer division by the count.  The step is order dependent:
  ordinary groups are folded over their arrival-ordered list in the JVM, and
  groups above ``hot_rows`` are summed up in runs (:mod:`intsum`).
* :func:`window_reduce` -- a caller's two-argument reducer (a ``Column``
  lambda) applied in arrival order.  When the caller declares it
  associative, the reduction runs in two levels over runs of bounded size
  (:mod:`runs`), so a busy group is never held by one task.
* :func:`window_apply` -- a caller's Python function given every reading of one
  group, in arrival order; it may emit any number of rows.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import ship_package
from .fold import Extra, _order_struct, first_by
from .intsum import busy_sums
from .runs import group_text, number_runs

INT_MIN = -2147483648.0
INT_MAX = 2147483647.0


def window_mean(rows: DataFrame, keys, order=("seq",), value: str = "value", first_of: str = "ts_ms") -> DataFrame:
    """keys + value (mean), n and ``first_of`` at the smallest order."""
    order = list(order)
    agg = rows.groupBy(*keys).agg(
        F.avg(value).alias("value"),
        F.count(F.lit(1)).alias("n"),
        first_by(first_of, order).alias("_first"),
    )
    return agg.select(*keys, "value", "n", F.col("_first").alias(first_of))


def int_mean_step(acc: Column, x: Column) -> Column:
    """One step of the saturating 32-bit sum: truncate toward zero, clamp, NaN to 0."""
    total = F.nanvl(acc.cast("double") + x, F.lit(0.0))
    return F.greatest(F.lit(INT_MIN), F.least(F.lit(INT_MAX), total)).cast("int")


INT_MEAN_HOT_ROWS = 1 << 21


def int_totals(rows: DataFrame, keys, aggregates, order=("seq",), value: str = "value",
               hot_rows: int = INT_MEAN_HOT_ROWS, initial: DataFrame | None = None) -> DataFrame:
    """keys + ``_total`` (the saturating 32-bit sum of ``value`` in ``order``) + ``aggregates``.

    ``initial`` (keys + ``acc0``) continues the sums of the listed groups.
    Groups of at least ``hot_rows`` readings are cut into runs (:mod:`intsum`).
    """
    order, keys = list(order), list(keys)
    hot = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt")).where(F.col("_cnt") >= hot_rows)
    groups = hot.count()
    ordinary = rows
    if groups:
        few = F.broadcast(hot.select(*keys)) if groups <= 100_000 else hot.select(*keys)
        ordinary = rows.join(few, keys, "left_anti")
        busy = rows.join(few, keys, "left_semi")
    grouped = ordinary.groupBy(*keys).agg(F.sort_array(F.collect_list(_order_struct(order, value))).alias("_xs"), *aggregates)
    start = F.lit(0)
    if initial is not None:
        grouped = grouped.join(initial.select(*keys, "acc0"), keys, "left")
        start = F.coalesce("acc0", F.lit(0.0))
    total = F.aggregate("_xs", start.cast("int"), lambda acc, x: int_mean_step(acc, x["_v"])).cast("bigint")
    totals = grouped.withColumn("_total", total).drop("_xs", "acc0")
    if not groups:
        return totals
    return totals.unionByName(
        busy.groupBy(*keys).agg(*aggregates).join(busy_sums(busy, keys, order, value, initial), keys))


def window_int_mean(rows: DataFrame, keys, order=("seq",), value: str = "value", first_of: str = "ts_ms",
                    hot_rows: int = INT_MEAN_HOT_ROWS) -> DataFrame:
    """keys + value (integer mean as double), n and ``first_of`` at the smallest order."""
    order = list(order)
    aggregates = [F.count(F.lit(1)).alias("n"), first_by(first_of, order).alias("_first")]
    totals = int_totals(rows, keys, aggregates, order, value, hot_rows)
    mean = F.expr("_total div n")  # integral division truncates toward zero
    return totals.select(*keys, mean.cast("double").alias("value"), "n", F.col("_first").alias(first_of))


REDUCE_HOT_ROWS = 1 << 21
REDUCE_RUN_ROWS = 1 << 18
APPLY_BATCH_ROWS = 10_000


def window_reduce(rows: DataFrame, keys, reducer, order=("seq",), value: str = "value",
                  associative: bool = False, hot_rows: int = REDUCE_HOT_ROWS, run_rows: int = REDUCE_RUN_ROWS) -> DataFrame:
    """Fold ``value`` with ``reducer(acc, x)`` in ``order`` per group; keys + value, n.

    Groups are reduced over their arrival-ordered list.  With
    ``associative=True``, groups of at least ``hot_rows`` readings are first
    reduced in runs of at most ``run_rows`` and the partial results are reduced
    again in order, which is exact for associative reducers and keeps every
    list bounded.
    """
    order = list(order)
    keys = list(keys)

    def reduce_sorted(xs: Column) -> Column:
        return F.aggregate(
            F.slice(xs, 2, F.greatest(F.size(xs) - 1, F.lit(0))),
            F.element_at(xs, 1)["_v"],
            lambda acc, x: reducer(acc, x["_v"]),
        )

    def plain(df: DataFrame) -> DataFrame:
        agg = df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(_order_struct(order, value))).alias("_xs"), F.count(F.lit(1)).alias("n")
        )
        return agg.select(*keys, reduce_sorted(F.col("_xs")).alias("value"), "n")

    if not associative:
        return plain(rows)
    hot = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt")).where(F.col("_cnt") >= hot_rows)
    found = hot.agg(F.count(F.lit(1)).alias("groups"), F.sum("_cnt").alias("total")).first()
    if not found["groups"]:
        return plain(rows)
    hot = hot.select(*[F.col(k).alias(f"_h_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_h_{k}")) for k in keys]
    few = F.broadcast(hot) if found["groups"] <= 100_000 else hot
    ordinary = plain(rows.join(few, same, "left_anti"))
    runs, _ = number_runs(rows.join(few, same, "left_semi"), keys, [*order, value], run_rows, found["total"])
    partial = runs.groupBy(*keys, "_run").agg(
        F.sort_array(F.collect_list(_order_struct(order, value))).alias("_xs"), F.count(F.lit(1)).alias("_n")
    ).select(*keys, "_run", reduce_sorted(F.col("_xs")).alias("_r"), "_n")
    merged = partial.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_run").alias("_o0"), F.col("_r").alias("_v")))).alias("_xs"),
        F.sum("_n").alias("n"),
    )
    return ordinary.unionByName(merged.select(*keys, reduce_sorted(F.col("_xs")).alias("value"), "n"))


def window_apply(rows: DataFrame, keys, func, schema: str, order=("seq",)) -> DataFrame:
    """Call ``func(readings)`` once per group; it yields any number of output rows.

    ``readings`` iterates over the group's rows in ``order``, each a named
    tuple of the columns of ``rows``; ``func`` yields tuples in the order of
    ``schema`` (a DDL string).  A task reads its groups one after the other from
    sorted rows, so neither many small groups nor a very large one cost more
    than their rows.  Missing values are None, apart from not-a-number.
    """
    spark, order, columns = rows.sparkSession, list(order), rows.columns
    out = StructType.fromDDL(schema)
    arrow = to_arrow_schema(out)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reading = namedtuple("Reading", columns, rename=True)
        every = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        groups = groupby(every, key=itemgetter(-1))
        results = (found for _, group in groups for found in func(reading._make(row[:-1]) for row in group))
        while some := list(islice(results, APPLY_BATCH_ROWS)):
            values = zip(*some, strict=True)
            yield pa.record_batch([pa.array(v, f.type) for v, f in zip(values, arrow, strict=True)], schema=arrow)

    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = rows.withColumn("_group", group_text(keys)).repartition(parts, "_group")
    return grouped.sortWithinPartitions("_group", *order).mapInArrow(apply, out)


__all__ = ["Extra", "window_mean", "window_int_mean", "window_reduce", "window_apply", "int_mean_step", "int_totals"]
