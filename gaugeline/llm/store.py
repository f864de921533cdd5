"""Intermediate tables and bounded training samples shared by the text jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir, table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The result has no lineage, survives lost executors, and is computed once
    however often it is used.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, table))


def bounded_sample(df: DataFrame, stratum: str, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each value of ``stratum``, chosen by a hash of ``key``.

    Strata below the limit are taken whole.  The choice is repeatable and
    spreads over the table.  ``stratum`` must hold few distinct values.
    """
    share = F.lit(1.0)
    counts = df.groupBy(stratum).count().collect()
    for row in counts:
        if row["count"] > limit:
            share = F.when(F.col(stratum) == row[0], F.lit(limit / row["count"])).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(F.col(stratum).isNotNull() & (draw < share))


#: Ids up to this many are broadcast (16 MB of keys); more are joined with a shuffle.
BROADCAST_IDS = 2_000_000


def rows_with(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` is in ``ids``, without moving the table if the ids are few.

    ``ids`` must be cheap to count, such as a stored table.
    """
    few = ids.count() <= BROADCAST_IDS
    return table.join(F.broadcast(ids) if few else ids, key, "left_semi")


def grouped_by_row(rows: DataFrame, key: str, group: str, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``search(rows)``, also where values of ``key`` are null or repeated.

    ``search`` needs unique keys and returns each with ``group``, the smallest
    key of its group, and ``kept``.  If keys are not unique, every row is
    searched under a number of its own.  Groups are then named by their
    smallest key that is not null, and one row that has it is kept.
    """
    if rows.select(F.count(F.lit(1)) == F.count_distinct(key)).first()[0]:
        return search(rows)
    others = [c for c in rows.columns if c != key]
    # stored, as the numbers would differ if they were computed again
    numbered = stored(rows.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("name"), F.struct(*others).alias("rest")), "rows")
    found = search(numbered.select(F.col("row").alias(key), "rest.*"))
    named = found.join(numbered.select(F.col("row").alias(key), "name"), key)
    order = F.struct(F.col("name").isNull(), F.col("name").alias("name"), F.col(key).alias("row"))
    first = named.groupBy(group).agg(F.min(order).alias("first"))
    renamed = {key: F.col("name"), group: F.col("first.name"), "kept": F.col(key) == F.col("first.row")}
    return named.join(first, group).select([renamed.get(c, F.col(c)).alias(c) for c in found.columns])


def fold_of(key: str, folds: int) -> F.Column:
    """Fold number of a row: CRC-32 of the key's text modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
