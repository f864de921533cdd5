"""Sinks for streaming results, written from ``foreachBatch``.

Every sink writes a micro-batch into its own folder ``batch_id=<n>`` with
overwrite, so a batch that is retried after a failure replaces its earlier
partial output instead of adding to it.  :func:`fan_out` persists the batch
once and hands it to each sink in turn.

* :class:`TableSink` -- a results table, one folder per batch;
* :class:`PrintSink` -- printed lines (``SensorData{...}``) as text files, plus
  an optional bounded preview on the console;
* :class:`FilePublisher` -- outbound messages ``(exchange, routing_key, body)``
  as files, standing in for a broker exchange; a caller can pass any object
  with the same ``__call__(batch_df, batch_id)`` to publish elsewhere.  A
  failed write raises and fails the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import message_bytes


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


class TableSink:
    """Append each batch to a parquet table as its own overwritten partition."""

    def __init__(self, path: str, columns=None):
        self.path = path
        self.columns = columns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        df = batch.select(*self.columns) if self.columns else batch
        df.write.mode("overwrite").parquet(_batch_folder(self.path, batch_id))

    def stored(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """A written batch as the table holds it."""
        schema = batch.select(*self.columns).schema if self.columns else batch.schema
        return batch.sparkSession.read.schema(schema).parquet(_batch_folder(self.path, batch_id))


class PrintSink:
    """Write each batch's printed lines as text; optionally show a preview of ``preview`` rows."""

    def __init__(self, path: str, line_column: str = "printed", preview: int = 0):
        self.path = path
        self.line_column = line_column
        self.preview = preview

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(F.col(self.line_column).alias("value"))
        lines.write.mode("overwrite").text(_batch_folder(self.path, batch_id))
        if self.preview:
            lines.show(self.preview, truncate=False)


class FilePublisher:
    """Publish each result as one outbound message to an exchange, stored as parquet files.

    The routing key is the exchange name.  ``body`` is the UTF-8 text
    ``urn,value,ts_ms`` built from the named columns unless the batch already
    has a ``body`` column.
    """

    def __init__(self, path: str, exchange: str, urn: str = "urn", value: str = "value", ts: str = "ts_ms"):
        self.path = path
        self.exchange = exchange
        self.cols = (urn, value, ts)

    def messages(self, batch: DataFrame) -> DataFrame:
        urn, value, ts = self.cols
        body = F.col("body") if "body" in batch.columns else message_bytes(urn, value, ts)
        if dict(batch.dtypes).get("body") == "string":
            body = F.encode("body", "UTF-8")
        return batch.select(
            F.lit(self.exchange).alias("exchange"),
            F.lit(self.exchange).alias("routing_key"),
            F.col(urn).alias("urn"),
            F.col(ts).alias("ts_ms"),
            *([F.col(value).alias("value")] if value in batch.columns else []),
            body.alias("body"),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.messages(batch).write.mode("overwrite").parquet(_batch_folder(self.path, batch_id))


def fan_out(sinks):
    """A ``foreachBatch`` function sending each batch to every sink, computing it once."""
    sinks = [s for s in sinks if s is not None]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return handle


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batches a sink wrote, with their ``batch_id``."""
    return spark.read.option("basePath", path).parquet(path)


def latest_per_key(spark: SparkSession, path: str, keys) -> DataFrame:
    """The row of the latest batch for each key: the current revision of a results table."""
    df = read_batches(spark, path)
    rest = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
    return best.select(*keys, *[F.col("_r")[c].alias(c) for c in rest])
