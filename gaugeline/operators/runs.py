"""Cutting busy groups into runs of equal row count.

A group's rows are sorted across the cluster and counted off, so a run never
holds more than the chosen number of rows, however bursty the group's order
column is: one reading that arrives a day late does not widen anyone's run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id: partition number above, row number in these bits


def number_runs(rows: DataFrame, keys, order, run_rows: int, total: int) -> tuple[DataFrame, int]:
    """Add a long ``_run`` to ``rows``: contiguous in ``order`` within each group, at most ``run_rows`` rows each.

    ``total`` is an upper bound of the row count.  Also returns how many bits
    the run numbers take.  The numbering follows sampled range bounds: a plan
    that uses it twice must write it down in between.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [*keys, *order]
    ordered = rows.repartitionByRange(parts, *columns).sortWithinPartitions(*columns)
    bits = math.ceil(math.log2(total / run_rows + 1)) + 1
    numbered = ordered.withColumn("_at", F.monotonically_increasing_id())
    run = f"shiftleft(shiftright(_at, {_ROW_BITS}), {bits}) + (_at & {(1 << _ROW_BITS) - 1}L) div {run_rows}"
    return numbered.withColumn("_run", F.expr(run)).drop("_at"), bits + math.ceil(math.log2(parts + 1))


def group_text(keys) -> Column:
    """One string per group; different keys give different strings, whatever characters they hold."""
    return F.to_json(F.struct(*keys))
