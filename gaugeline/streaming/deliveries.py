"""Removing redeliveries from a message stream, with the known IDs in Spark's own state.

Every correlation ID is a key of a streaming aggregate that keeps its first
delivery.  A batch looks up and updates only the IDs that it holds, so its
cost does not grow with the number of earlier IDs, and a repeated batch gives
the same rows.  :func:`on_disk_state` keeps the state out of the executors'
memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_SPLIT = "spark.sql.files.maxPartitionBytes"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The first delivery of every correlation ID of a stream, and all without one; for update mode.

    Of several in one batch the one with the smallest ``seq`` counts.  An ID
    is new if the batch's time is the first seen with it, so the clock of the
    driver must not go back between batches.
    """
    now, row = F.current_timestamp(), F.struct(*messages.columns)
    named = messages.where("correlation_id IS NOT NULL").select("correlation_id", "seq", row.alias("row"), now.alias("at"))
    firsts = named.groupBy("correlation_id").agg(F.min_by("row", "seq").alias("first"), F.min("at").alias("since"))
    return firsts.where(F.col("since") == now).select("first.*").unionByName(messages.where("correlation_id IS NULL"))


@contextmanager
def on_disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's own setting comes back afterwards."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Streams started inside read files in splits of 32 MB, unless the session names a size.

    Readings take many times the room of their compressed messages, so a
    task of the usual 128 MB would hold more than a gigabyte of them.
    """
    if spark.conf.get(_SPLIT, None) is not None:
        yield
        return
    spark.conf.set(_SPLIT, "32m")
    try:
        yield
    finally:
        spark.conf.unset(_SPLIT)
