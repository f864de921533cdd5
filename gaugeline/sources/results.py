"""Results tables in which recomputed days replace stored ones.

A write adds complete new versions of the days it covers, and readers take the
newest version of each day.  Nothing is changed in place or deleted: a reader
never meets half a day, and a write that is repeated, or that failed and is
tried again, leaves the same contents.  Versions that no reader needs any more
can be removed from outside at any time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import DAY_MS
from ..session import scratch_dir

#: Days are numbered from 1970 to 2100; devices with wrong clocks share the first and the last one.
LAST_DAY = 47_482
FILES_PER_DAY = 16


def day_of(ts_ms: str) -> Column:
    """Number of the stored day that holds a time."""
    return F.greatest(F.lit(0), F.least(F.lit(LAST_DAY), F.floor(F.col(ts_ms) / DAY_MS))).cast("int")


def replace_days(rows: DataFrame, path: str) -> None:
    """Store ``rows`` as the whole contents of all days that their ``ts_ms`` fall in.

    Other days keep their contents.  A table that does not exist is created.
    """
    spark = rows.sparkSession
    try:
        version = spark.read.parquet(path).agg(F.max("version")).first()[0] + 1
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        version = 0
    dated = rows.withColumns({"day": day_of("ts_ms"), "version": F.lit(version)})
    # a day lies in few files, and a busy day is still written by several tasks
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(FILES_PER_DAY))
    dated.repartition("day", part).write.mode("append").partitionBy("day", "version").parquet(path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """Current contents of a table written by :func:`replace_days`."""
    every = spark.read.parquet(path)
    # one row for each day, so at most LAST_DAY + 1 rows
    newest = F.broadcast(every.groupBy("day").agg(F.max("version").alias("version")))
    return every.join(newest, ["day", "version"]).drop("day", "version")


def stored_table(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new table under the shared checkpoint folder and read it back."""
    path = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
