"""The pairwise average: an arrival-order fold per group, exact and skew-safe.

Within each group the values ``x1..xn`` are taken in arrival order and folded
as ``r1 = x1, rk = (rk-1 + xk) / 2`` in IEEE double arithmetic.  The result
depends on the order, so partial results of two halves cannot be merged by the
same function, and Spark's partial aggregation does not apply directly.

Two plans are combined:

* **Ordinary groups** (below ``hot_rows`` readings) are folded in one
  aggregation: ``collect_list`` of ``(order, value)``, ``sort_array`` and the
  ``aggregate`` higher-order function, all JVM side.  Each such list holds at
  most ``hot_rows`` entries.
* **Hot groups** (a busy device, or the window every zeroed clock falls into)
  are found with a count per group hash, which Spark pre-aggregates before the
  shuffle.  Their rows are cut into runs of at most ``chunk_rows`` consecutive
  readings (:mod:`runs`), each run is summarised exactly
  (:mod:`foldsummary`), and the summaries are merged in a tree of bounded
  fan-out, so no task ever holds a whole hot group.  The set of hot group
  hashes is broadcast only after its size is checked; above the limit it is
  joined with a shuffle instead.

Non-finite values do not need the order: any NaN, or both infinities, make the
result NaN; otherwise any infinity is the result.  Only all-finite groups use
the fold.  The hot-group summaries assume no sum of two consecutive states
leaves the double range (values below about 8.9e307 in magnitude); the
ordinary path replays every IEEE step and has no such bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from . import foldsummary as fs
from .runs import number_runs

HOT_ROWS = 1 << 21
CHUNK_ROWS = 1 << 18
FANOUT_BITS = 8
BROADCAST_HOT_LIMIT = 1_000_000

_SUMMARY = T.StructType(
    [
        T.StructField("prefix", T.ArrayType(T.DoubleType())),
        T.StructField("tin", T.ArrayType(T.DoubleType())),
        T.StructField("tout", T.ArrayType(T.DoubleType())),
        T.StructField("start", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class Extra:
    """An order-free or first-by-order aggregate computed alongside the fold.

    ``kind`` is ``min``, ``max``, ``sum`` or ``first`` (value of ``column`` at the
    smallest order).
    """

    name: str
    kind: str
    column: str


def _order_struct(order, col: str | None = None) -> Column:
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    if col is not None:
        fields.append(F.col(col).alias("_v"))
    return F.struct(*fields)


def fold_pairwise(xs: Column) -> Column:
    """Pairwise fold of an array of structs with a ``_v`` field, in array order."""
    return F.aggregate(
        F.slice(xs, 2, F.greatest(F.size(xs) - 1, F.lit(0))),
        F.element_at(xs, 1)["_v"],
        lambda acc, x: (acc + x["_v"]) / 2,
    )


def first_by(col: str, order) -> Column:
    """Value of ``col`` at the smallest ``order``.

    With one order column this is ``min_by``, whose buffer is two primitives,
    so Spark keeps a hash aggregate; a struct minimum (needed for several
    order columns) would fall back to a sort-based aggregate.
    """
    order = list(order)
    if len(order) == 1:
        return F.min_by(col, order[0])
    return F.min(_order_struct(order, col))["_v"]


def _extra_exprs(extras, order):
    out = []
    for e in extras:
        if e.kind == "first":
            if len(order) == 1:
                out.append(F.min_by(e.column, order[0]).alias(e.name))
                out.append(F.min(order[0]).alias(f"{e.name}__o"))
            else:
                out.append(F.min(_order_struct(order, e.column)).alias(e.name))
        elif e.kind in ("min", "max", "sum"):
            out.append(getattr(F, e.kind)(e.column).alias(e.name))
        else:
            raise ValueError(f"unknown extra aggregate {e.kind!r}")
    return out


def _extra_merges(extras, order):
    out = []
    for e in extras:
        if e.kind == "first" and len(order) == 1:
            out.append(F.min_by(e.name, f"{e.name}__o").alias(e.name))
            out.append(F.min(f"{e.name}__o").alias(f"{e.name}__o"))
            continue
        fn = {"first": F.min, "min": F.min, "max": F.max, "sum": F.sum}[e.kind]
        out.append(fn(e.name).alias(e.name))
    return out


def _extra_finals(extras, order):
    out = []
    for e in extras:
        if e.kind == "first" and len(order) > 1:
            out.append(F.col(e.name)["_v"].alias(e.name))
        else:
            out.append(F.col(e.name).alias(e.name))
    return out


def _ordinary(rows: DataFrame, keys, order, value, extras, initial: DataFrame | None = None) -> DataFrame:
    xs = F.sort_array(F.collect_list(_order_struct(order, value)))
    agg = rows.groupBy(*keys).agg(
        xs.alias("_xs"), F.count(F.lit(1)).alias("n"), *_extra_exprs(extras, order)
    )
    folded = fold_pairwise(F.col("_xs"))
    if initial is not None:
        agg = _join_initial(agg, initial, keys)
        continued = F.aggregate("_xs", F.col("_acc0"), lambda acc, x: (acc + x["_v"]) / 2)
        folded = F.when(F.col("_has0"), continued).otherwise(folded)
    return agg.select(*keys, folded.alias("value"), "n", *_extra_finals(extras, order))


def _join_initial(df: DataFrame, initial: DataFrame, keys) -> DataFrame:
    """Attach ``_acc0`` / ``_has0`` from ``initial`` (keys + ``acc0``), matching keys null-safely."""
    renamed = initial.select(*[F.col(k).alias(f"_i_{k}") for k in keys], F.col("acc0").alias("_acc0"))
    cond = [F.col(k).eqNullSafe(F.col(f"_i_{k}")) for k in keys]
    joined = df.join(renamed, cond, "left").drop(*[f"_i_{k}" for k in keys])
    return joined.withColumn("_has0", F.col("_acc0").isNotNull() | F.isnan("_acc0"))


@F.pandas_udf(_SUMMARY)
def _summarize_runs(values: pd.Series) -> pd.DataFrame:
    rows = []
    for arr in values:
        vals = [] if arr is None else [float(v) for v in arr]
        if not vals:
            rows.append(([], [], [], None))
            continue
        s = fs.summarize(vals)
        rows.append((s.prefix, s.table_in, s.table_out, s.start))
    return pd.DataFrame(rows, columns=["prefix", "tin", "tout", "start"])


def _to_summary(d) -> fs.Summary | None:
    if d is None:
        return None
    prefix = [] if d["prefix"] is None else list(d["prefix"])
    tin = [] if d["tin"] is None else list(d["tin"])
    tout = [] if d["tout"] is None else list(d["tout"])
    if not prefix and not tin and d["start"] is None:
        return None
    return fs.Summary(prefix=prefix, table_in=tin, table_out=tout, start=d["start"])


@F.pandas_udf(_SUMMARY)
def _compose_runs(parts: pd.Series) -> pd.DataFrame:
    rows = []
    for arr in parts:
        pieces = []
        for item in arr if arr is not None else []:
            s = _to_summary(item["s"])
            if s is not None:
                pieces.append(("sum", s))
        if not pieces:
            rows.append(([], [], [], None))
            continue
        c = fs.compose(pieces)
        rows.append((c.prefix, c.table_in, c.table_out, c.start))
    return pd.DataFrame(rows, columns=["prefix", "tin", "tout", "start"])


def _finish(value_col: Column) -> Column:
    nan = F.col("_nan") | (F.col("_pinf") & F.col("_ninf"))
    return (
        F.when(nan, F.lit(float("nan")))
        .when(F.col("_pinf"), F.lit(float("inf")))
        .when(F.col("_ninf"), F.lit(float("-inf")))
        .otherwise(value_col)
    )


_APPLIED = T.StructType([T.StructField("v", T.DoubleType()), T.StructField("nan", T.BooleanType())])


@F.pandas_udf(_APPLIED)
def _continue_from(summary: pd.DataFrame, acc0: pd.Series, has0: pd.Series, nan: pd.Series, pinf: pd.Series,
                   ninf: pd.Series) -> pd.DataFrame:
    from .running import _apply_run

    out = []
    for i in range(len(acc0)):
        s = _to_summary({c: summary[c].iloc[i] for c in ("prefix", "tin", "tout", "start")})
        state = float(acc0.iloc[i]) if bool(has0.iloc[i]) else None
        r = _apply_run(state, (bool(nan.iloc[i]), bool(pinf.iloc[i]), bool(ninf.iloc[i])), s)
        r = float("nan") if r is None else r
        out.append((0.0 if math.isnan(r) else r, math.isnan(r)))
    return pd.DataFrame(out, columns=["v", "nan"])


def _hot_path(rows: DataFrame, keys, order, value, extras, levels: int, initial: DataFrame | None = None) -> DataFrame:
    v = F.col(value)
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    level1 = rows.groupBy(*keys, "_run").agg(
        F.sort_array(F.collect_list(F.when(finite, _order_struct(order, value)))).alias("_xs"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.isnan(v)).alias("_nan"),
        F.max(v == F.lit(float("inf"))).alias("_pinf"),
        F.max(v == F.lit(float("-inf"))).alias("_ninf"),
        F.max(v.isNull()).alias("_null"),
        *_extra_exprs(extras, order),
    )
    cur = level1.withColumn("_s", _summarize_runs(F.transform("_xs", lambda x: x["_v"]))).drop("_xs")
    merges = [
        F.sum("n").alias("n"),
        F.max("_nan").alias("_nan"),
        F.max("_pinf").alias("_pinf"),
        F.max("_ninf").alias("_ninf"),
        F.max("_null").alias("_null"),
        *_extra_merges(extras, order),
    ]
    for _ in range(levels - 1):
        cur = (
            cur.withColumn("_sub", F.col("_run"))
            .withColumn("_run", F.shiftright("_run", FANOUT_BITS))
            .groupBy(*keys, "_run")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("_sub").alias("r"), F.col("_s").alias("s")))).alias("_p"), *merges)
        )
        cur = cur.withColumn("_s", _compose_runs("_p")).drop("_p")
    top = cur.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_run").alias("r"), F.col("_s").alias("s")))).alias("_p"), *merges
    )
    top = top.withColumn("_s", _compose_runs("_p"))
    if initial is None:
        # as in an ordinary group, a missing value leaves the result missing
        whole = F.when(~F.col("_null"), _finish(F.col("_s")["start"]))
        return top.select(*keys, whole.alias("value"), "n", *_extra_finals(extras, order))
    top = _join_initial(top, initial, keys)
    applied = _continue_from("_s", F.coalesce("_acc0", F.lit(0.0)), "_has0", "_nan", "_pinf", "_ninf")
    top = top.withColumn("_a", applied)
    value_col = F.when(F.col("_a.nan"), F.lit(float("nan"))).otherwise(F.col("_a.v"))
    return top.select(*keys, F.when(~F.col("_null"), value_col).alias("value"), "n", *_extra_finals(extras, order))


def pairwise_average(
    rows: DataFrame,
    keys,
    order=("seq",),
    value: str = "value",
    extras=(),
    hot_rows: int = HOT_ROWS,
    chunk_rows: int = CHUNK_ROWS,
    bound=None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Fold ``value`` pairwise in ``order`` for each group of ``keys``.

    Returns ``keys + [value, n] + extras``, for any ``order`` columns.  Groups
    of ``hot_rows`` readings or more are cut into runs of at most
    ``chunk_rows``.  ``bound`` is an optional
    cheaper DataFrame with the key columns whose group sizes are at least the
    real ones (say the rows before a filter); the hot-group count runs on it
    instead of recomputing ``rows``.  ``initial`` (keys + ``acc0``) continues
    the fold of the listed groups from an earlier accumulator instead of
    starting from their first value.  Exact for every group size; see the
    module notes for the plan.
    """
    keys = list(keys)
    order = list(order)
    extras = list(extras)
    ship_package(rows.sparkSession)
    needed = list(dict.fromkeys(keys + order + [value] + [e.column for e in extras]))
    rows = rows.select(*needed)
    hashed = rows.withColumn("_h", F.xxhash64(*[F.col(k) for k in keys]))
    probe = hashed if bound is None else bound.select(F.xxhash64(*[F.col(k) for k in keys]).alias("_h"))
    counts = probe.groupBy("_h").agg(F.count(F.lit(1)).alias("_cnt"))
    hot = counts.where(F.col("_cnt") >= hot_rows)
    stats = hot.agg(F.count(F.lit(1)).alias("groups"), F.sum("_cnt").alias("total")).first()
    if not stats or not stats["groups"]:
        return _ordinary(rows, keys, order, value, extras, initial)
    if stats["groups"] <= BROADCAST_HOT_LIMIT:
        hot = F.broadcast(hot)
    flagged = hashed.join(hot.select("_h", "_cnt"), "_h", "left")
    ordinary = _ordinary(flagged.where(F.col("_cnt").isNull()), keys, order, value, extras, initial)
    runs, bits = number_runs(flagged.where(F.col("_cnt").isNotNull()), keys, [*order, value], chunk_rows, stats["total"])
    hot_result = _hot_path(runs, keys, order, value, extras, math.ceil(bits / FANOUT_BITS), initial)
    return ordinary.unionByName(hot_result)
