"""Order statistics per group: exact selection and approximate quantiles.

:func:`kth_smallest` finds, for every group, the value at a given 1-based
rank exactly, without sorting or collecting any group in one task.  It is a
radix selection over the 64-bit value in four 16-bit digits:

* each pass counts the group's candidate rows per next digit (partial
  aggregation before the shuffle, at most 65,536 rows per group after it);
* a window over those counts finds the digit holding the wanted rank and the
  rank left inside it;
* the next pass keeps only rows whose leading digits match.

Every pass reads the candidates through a join with a per-group table (one
row per group); it is broadcast when small and otherwise joined with a shuffle
that AQE splits when one group dominates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

BROADCAST_GROUPS = 200_000
_SIGN = -0x8000000000000000


def _unsigned(value: Column) -> Column:
    """Map a long to a long whose unsigned bit order is the signed order."""
    return value.bitwiseXOR(F.lit(_SIGN))


def kth_smallest(rows: DataFrame, keys, value: str, rank: DataFrame, rank_col: str = "k") -> DataFrame:
    """keys + ``value``: the ``rank_col``-th smallest ``value`` (1-based) of each group.

    ``rank`` holds one row per group with the wanted rank.  ``value`` must be a
    long column; duplicates count with their multiplicity.
    """
    keys = list(keys)
    bits = rows.select(*keys, _unsigned(F.col(value)).alias("_u"))
    state = rank.select(*keys, F.col(rank_col).cast("bigint").alias("_k"), F.lit(0).cast("bigint").alias("_prefix"))
    checkpoint_root(rows.sparkSession)
    state = state.checkpoint(eager=True)
    groups = state.count()
    for p in range(4):
        shift = 48 - 16 * p
        table = F.broadcast(state) if groups <= BROADCAST_GROUPS else state
        cand = bits.join(table, keys)
        if p > 0:
            cand = cand.where(F.shiftrightunsigned("_u", shift + 16) == F.col("_prefix"))
        digit = F.shiftrightunsigned("_u", shift).bitwiseAND(F.lit(0xFFFF))
        counts = cand.groupBy(*keys, "_k", "_prefix", digit.alias("_d")).agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
        cum = counts.withColumn("_cum", F.sum("_c").over(w))
        hit = cum.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
        state = hit.select(
            *keys,
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
            (F.shiftleft("_prefix", 16) + F.col("_d")).alias("_prefix"),
        ).checkpoint(eager=True)
    return state.select(*keys, _unsigned(F.col("_prefix")).alias(value))


HOT_GROUP_ROWS = 1 << 21


def lower_median(rows: DataFrame, keys, value: str, counts: DataFrame, n: str = "n",
                 hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """keys + ``value``: the lower median (the ceil(n/2)-th smallest) of each group.

    ``counts`` has one row per group with its size ``n``.  Groups up to
    ``hot_rows`` rows are sorted in one aggregation (a list of at most
    ``hot_rows`` values per group, exact for any 64-bit value); larger groups
    use :func:`kth_smallest`, which never holds a group in one task.
    """
    keys = list(keys)

    def in_group(df):
        xs = F.sort_array(F.collect_list(value))
        return df.groupBy(*keys).agg(F.element_at(xs, ((F.size(xs) + 1) / 2).cast("int")).alias(value))

    hot = counts.where(F.col(n) > hot_rows)
    if hot.limit(1).count() == 0:
        return in_group(rows)
    wanted = hot.select(*keys, ((F.col(n) + 1) / 2).cast("bigint").alias("k"))
    hot_keys = hot.select(*keys)
    if hot.count() <= BROADCAST_GROUPS:
        hot_keys = F.broadcast(hot_keys)
    big = kth_smallest(rows.join(hot_keys, keys), keys, value, wanted)
    small = in_group(rows.join(hot.select(*keys), keys, "left_anti"))
    return small.unionByName(big)
