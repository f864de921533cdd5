"""The streaming jobs run over a stored message table, as a backfill.

Each function starts the streaming job with the table as its source and an
``availableNow`` trigger, waits for it to finish, and returns the job's result
table: for revised results the latest revision per key, for appended results
every row.  Checkpoints and outputs go to a new folder under the session's
checkpoint root for every call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lateness import LATENESS_10000_DAYS_MS, LATENESS_90_MIN_MS
from ..session import scratch_dir, table_path
from ..sources.tables import MESSAGES
from ..streaming import jobs as J
from ..streaming.sinks import FilePublisher, latest_per_key, read_batches

RESULTS_EXCHANGE = "window-results"


def _source(folder: str) -> str:
    """The message table as a stream source: a glob, since a stream reads a folder or pattern."""
    path = table_path(folder, MESSAGES)
    return path[:-1] + "[" + path[-1] + "]"


def listen_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed reading of the stream, sent to the printer and the publisher, with its outbound body and printed line."""
    root = scratch_dir(spark, "listen")
    publisher = FilePublisher(f"{root}/published", RESULTS_EXCHANGE)
    J.await_all(
        J.start_listen(spark, _source(folder), f"{root}/readings", f"{root}/printed", f"{root}/cp", publisher=publisher),
        J.start_quarantine(spark, _source(folder), f"{root}/quarantine", f"{root}/cp-quarantine"),
    )
    return read_batches(spark, f"{root}/readings").drop("batch_id")


def message_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery landed unchanged in a raw table partitioned by arrival day."""
    root = scratch_dir(spark, "landing")
    J.await_all(J.start_landing(spark, _source(folder), f"{root}/raw", f"{root}/cp"))
    return spark.read.parquet(f"{root}/raw").select(
        "seq", "queue", "correlation_id", "redelivered", "payload", "arrival_time", "arrival_day"
    )


def _window_average(spark, source, root, **kw) -> DataFrame:
    J.await_all(J.start_window_average(spark, source, f"{root}/results", f"{root}/cp", **kw))
    return latest_per_key(spark, f"{root}/results/revisions", ["urn", "window_start"])


def arrival_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise average per device and 10-second window of arrival time; the latest revisions."""
    root = scratch_dir(spark, "arrival-average")
    out = _window_average(spark, _source(folder), root, window_ms=J.TEN_SECONDS_MS,
                          lateness_ms=J.ARRIVAL_SLACK_MS, time="arrival", printed=f"{root}/printed")
    return out.select("urn", "window_start", "window_end", "value", "ts_ms", "n")


def event_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise average per device and 5-minute event-time window, revised for 10,000 days."""
    root = scratch_dir(spark, "event-average")
    out = _window_average(spark, _source(folder), root, printed=f"{root}/printed")
    return out.select("urn", "window_start", "window_end", "ts_ms", "value", "n")


def event_window_average_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """The 5-minute pairwise average after broker redeliveries are removed by correlation ID."""
    root = scratch_dir(spark, "event-average-deduped")
    out = _window_average(spark, _source(folder), root, dedupe=True)
    return out.select("urn", "window_start", "window_end", "ts_ms", "value", "n")


def _published(spark, root) -> DataFrame:
    return latest_per_key(spark, f"{root}/published", ["urn", "ts_ms"])


def window_etl_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Outbound messages of the 5-minute pairwise average; the last one per device window."""
    root = scratch_dir(spark, "etl-publish")
    publisher = FilePublisher(f"{root}/published", RESULTS_EXCHANGE)
    J.await_all(J.start_window_average(spark, _source(folder), f"{root}/results", f"{root}/cp",
                                       publisher=publisher, require_sink=True))
    return _published(spark, root).select("exchange", "routing_key", "urn", "ts_ms", "body")


def window_etl_mean_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Outbound messages of the 5-minute arithmetic mean; the last one per device window."""
    root = scratch_dir(spark, "etl-mean-publish")
    publisher = FilePublisher(f"{root}/published", RESULTS_EXCHANGE)
    J.await_all(J.start_window_average(spark, _source(folder), f"{root}/results", f"{root}/cp",
                                       kind="mean", publisher=publisher, require_sink=True))
    return _published(spark, root).select("exchange", "routing_key", "urn", "ts_ms", "value", "body")


def window_etl_int_mean_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Outbound messages of the 5-minute saturating integer mean; the last one per device window."""
    root = scratch_dir(spark, "etl-int-mean-publish")
    publisher = FilePublisher(f"{root}/published", RESULTS_EXCHANGE)
    J.await_all(J.start_window_average(spark, _source(folder), f"{root}/results", f"{root}/cp",
                                       kind="int_mean", publisher=publisher, require_sink=True))
    return _published(spark, root).select("exchange", "routing_key", "urn", "ts_ms", "value", "body")


def running_pairwise_average(spark: SparkSession, folder: str) -> DataFrame:
    """For every parsed reading, the running pairwise average of its device window after it."""
    root = scratch_dir(spark, "running-average")
    J.await_all(J.start_running_average(spark, _source(folder), f"{root}/results", f"{root}/cp",
                                        lateness_ms=LATENESS_10000_DAYS_MS))
    return read_batches(spark, f"{root}/results/rows").select("seq", "urn", "window_start", "k", "running")


def event_window_average_append(spark: SparkSession, folder: str) -> DataFrame:
    """One final pairwise average per device window once closed, with a 90-minute lateness."""
    root = scratch_dir(spark, "event-average-final")
    J.await_all(J.start_final_average(spark, _source(folder), f"{root}/results", f"{root}/cp",
                                      lateness_ms=LATENESS_90_MIN_MS))
    return read_batches(spark, f"{root}/results/final").select("urn", "ts_ms", "value", "n")


def device_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's newest reading and reading count, merged from the message stream."""
    root = scratch_dir(spark, "latest-reading")
    J.await_all(J.start_latest_reading(spark, _source(folder), f"{root}/devices", f"{root}/cp"))
    snap = J.latest_snapshot(spark, f"{root}/devices")
    return snap.select("urn", "seq", "ts_ms", "value", "readings")


def publish_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed reading published as one outbound message (exchange, routing key, UTF-8 body)."""
    root = scratch_dir(spark, "publish")
    publisher = FilePublisher(f"{root}/published", RESULTS_EXCHANGE)
    J.await_all(J.start_listen(spark, _source(folder), f"{root}/readings", f"{root}/printed", f"{root}/cp",
                               publisher=publisher))
    return read_batches(spark, f"{root}/published").select("exchange", "routing_key", "body")


def print_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The printed ``SensorData{...}`` line of every parsed reading, as the printer wrote it."""
    root = scratch_dir(spark, "print")
    J.await_all(J.start_listen(spark, _source(folder), f"{root}/readings", f"{root}/printed", f"{root}/cp"))
    return spark.read.text(f"{root}/printed").select(F.col("value").alias("line"))
