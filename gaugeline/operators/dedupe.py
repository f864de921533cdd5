"""Removing repeated deliveries by correlation ID.

A broker redelivers a message under the same correlation ID; the first
delivery (smallest ``seq``) wins.  Rows without an ID are never merged with
each other.

The choice is one shuffle by ID and one sort: a ``row_number`` window
partitioned by the ID and ordered by ``seq`` keeps the first row.  IDs repeat
only a few times, so no partition of the window is large and map-side
combining would save nothing (an aggregate keeping the smallest row struct
would sort on both sides of the shuffle).  Rows without an ID bypass the
shuffle entirely (a null key would otherwise send all of them to one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, key: str = "correlation_id", order: str = "seq") -> DataFrame:
    """Keep each row whose ``key`` is null or first in ``order`` among rows sharing it."""
    cols = rows.columns
    with_key = rows.where(F.col(key).isNotNull())
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col(order)))
    kept = with_key.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
    without_key = rows.where(F.col(key).isNull())
    return kept.select(*cols).unionByName(without_key.select(*cols))
