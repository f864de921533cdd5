"""Readers for the engine's stored inputs, with fixed schemas.

Every reader selects only the columns the caller asks for, so Spark prunes the
parquet scan to them, and leaves filtering to the caller so filters push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import ARCHIVED_READING, EXPORT_LINE, MESSAGE
from ..session import table_path

MESSAGES = "sensor_messages"
EXPORT_LINES = "export_lines"
ARCHIVE = "reading_archive"
EVENTS = "events"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has cores.

    A large input arrives as many files and row groups, so its scan is already
    parallel and is returned unchanged.  A small table stored as one row group
    would otherwise be parsed by a single task; a round-robin repartition lets
    every core work on it.  The check only plans the scan, it reads no data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _read(spark: SparkSession, folder: str, table: str, schema, columns=None) -> DataFrame:
    df = spark.read.schema(schema).parquet(table_path(folder, table))
    return spread(df.select(*columns) if columns else df)


def read_messages(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Broker deliveries: seq, queue, correlation_id, redelivered, payload, arrival_time."""
    return _read(spark, folder, MESSAGES, MESSAGE, columns)


def read_export_lines(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Lines of batch CSV files: file_name, line_no, line."""
    return _read(spark, folder, EXPORT_LINES, EXPORT_LINE, columns)


def read_archive(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Stored readings: seq, correlation_id, urn, value, ts_ms, arrival_time."""
    return _read(spark, folder, ARCHIVE, ARCHIVED_READING, columns)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """The generic ``events`` table (event_id, ts, user_id, event_type, value, props)."""
    return spark.read.parquet(table_path(folder, EVENTS))


def message_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries landed as parquet files under ``path``, read as a stream.

    The schema is fixed (a stream never infers one).  Files are picked up in
    modification order; ``files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def csv_file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of raw CSV files under ``path`` as a stream, to be numbered by :func:`number_lines`.

    Large files are read in blocks by several tasks.  Lines end at line feeds;
    a carriage return stays in its line, and a final line feed starts no empty
    line.  The file source records processed files in the checkpoint, so a
    restart does not load a file twice.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    meta = [F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block")]
    return reader.load(path).select(*meta, F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` of a batch of :func:`csv_file_stream`.

    A block's lines lie together in one partition.  So a line's number follows
    from its distance to the block's first line and from the sizes of the
    file's earlier blocks; the lines themselves are not moved.  The batch must
    be as it was read, and should be persisted.
    """
    lines = lines.withColumn("at", F.monotonically_increasing_id())
    blocks = lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # one row for each block of a file, so a few for each gigabyte
    placed = lines.join(F.broadcast(blocks.drop("n")), ["file_name", "block"])
    number = F.col("before") + F.col("at") - F.col("first") + 1
    return placed.select("file_name", number.cast("int").alias("line_no"), "line")
