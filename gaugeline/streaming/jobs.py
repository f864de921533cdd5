"""The streaming jobs.

Each job reads broker deliveries as a stream with the fixed envelope schema,
parses them, sets aside messages with too few fields, and writes its results
through ``foreachBatch`` sinks or a file sink, with a checkpoint so that a
stopped job resumes where it left off.  ``start_*`` functions return the
running :class:`StreamingQuery`; ``trigger`` defaults to processing all
available input and stopping (``availableNow``), which is how a backfill or
a scheduled run uses them.

Jobs:

* :func:`start_landing` -- land every delivery unchanged, partitioned by UTC
  arrival day (file sink, exactly once).
* :func:`start_quarantine` -- deliveries that cannot become readings.
* :func:`start_listen` -- every reading, unaggregated, to a results table, the
  printer and optionally a publisher.
* :func:`start_window_average` -- the pairwise average, the mean or
  the integer mean per device and tumbling window of event or
  arrival time, revised in update mode as late readings join.
* :func:`start_running_average` -- the revision stream: one row per reading
  with its window's running result.
* :func:`start_final_average` -- one final row per window once the watermark
  closes it (append mode).
* :func:`start_dedupe` -- redeliveries removed by correlation ID (the
  lowest-seq delivery wins; messages without an ID all pass).
* :func:`start_latest_reading` -- a per-device table of the newest reading,
  merged batch by batch into versioned snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import message_body, printed_line
from ..functions.timefns import ms_to_timestamp
from ..operators import parse as P
from ..operators.lateness import FIVE_MINUTES_MS, LATENESS_10000_DAYS_MS
from ..schema import MESSAGE
from ..sources.tables import csv_file_stream, message_stream, number_lines, spread
from . import incremental as I
from .deliveries import first_deliveries, on_disk_state, small_splits
from .sinks import FilePublisher, PrintSink, TableSink, fan_out, latest_per_key

TEN_SECONDS_MS = 10_000
ARRIVAL_SLACK_MS = 600_000




def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append", name: str | None = None):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True}))


def readings_stream(messages: DataFrame, keep=("seq", "queue", "correlation_id", "arrival_time")) -> DataFrame:
    """Parsed readings of a message stream (messages with too few fields removed)."""
    return P.parsed_readings(messages, keep=keep)


def start_landing(spark: SparkSession, source: str, target: str, checkpoint: str, trigger=None):
    """Append every delivery, unchanged, to a parquet table partitioned by ``arrival_day``."""
    msgs = message_stream(spark, source)
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), "arrival_time"))
    out = msgs.withColumn("arrival_day", day)
    return _writer(out, checkpoint, trigger).format("parquet").partitionBy("arrival_day").start(target)


def start_quarantine(spark: SparkSession, source: str, target: str, checkpoint: str, trigger=None):
    """Append deliveries with fewer than three fields, unchanged, with the reason."""
    out = P.quarantine_messages(message_stream(spark, source))
    return _writer(out, checkpoint, trigger).format("parquet").start(target)


def start_listen(spark: SparkSession, source: str, results: str, printed: str, checkpoint: str,
                 publisher=None, trigger=None):
    """Every parsed reading with its outbound body and printed line, to each sink.

    The printer and the publisher read what the results table holds, so the
    readings are worked out once and kept in no memory.
    """
    messages = message_stream(spark, source)
    table, others = TableSink(results), [sink for sink in (PrintSink(printed), publisher) if sink is not None]

    def handle(batch: DataFrame, batch_id: int) -> None:
        readings = readings_stream(spread(batch), keep=("seq", "correlation_id"))
        out = readings.select(
            "seq", "correlation_id", "urn", "value", "ts_ms",
            message_body("urn", "value", "ts_ms").alias("body"),
            printed_line("urn", "value", "ts_ms").alias("printed"),
        )
        table(out, batch_id)
        for sink in others:
            sink(table.stored(out, batch_id), batch_id)

    with small_splits(spark):
        return _writer(messages, checkpoint, trigger).foreachBatch(handle).start()


def start_window_average(spark: SparkSession, source: str, results: str, checkpoint: str, kind: str = "pairwise",
                         window_ms: int = FIVE_MINUTES_MS, lateness_ms: int = LATENESS_10000_DAYS_MS,
                         time: str = "event", printed: str | None = None, publisher=None, require_sink=False,
                         trigger=None, dedupe: bool = False,
                         files_per_trigger: int | None = None):
    """Per device and tumbling window, an aggregate revised as readings arrive.

    ``kind`` is ``pairwise``, ``mean`` or ``int_mean``.  ``time='event'`` windows device time and drops readings whose window closed
    more than ``lateness_ms`` before the watermark; ``time='arrival'`` windows
    arrival time and drops nothing.  Each batch's revised windows go to the
    results table (``ts_ms`` is the window start for event time, the smallest
    device time for arrival time), the printer and the publisher; the window
    state lives in ``<results>/_windows``.  With ``dedupe`` redeliveries are
    removed first (first delivery per correlation ID); what is left is kept in
    ``<results>/deliveries``.  Of it,
    messages with too few fields are set aside in ``<results>/quarantine``.
    """
    if require_sink and publisher is None:
        raise ValueError("this job publishes its results and needs a publisher sink")
    spec = I.WindowSpec(kind, window_ms, lateness_ms if time == "event" else None, time)
    messages = message_stream(spark, source, files_per_trigger)
    if dedupe:
        messages = first_deliveries(messages)
    state = I.window_state(spec, f"{results}/_windows")
    deliveries = TableSink(f"{results}/deliveries")
    sinks = [TableSink(f"{results}/revisions"), PrintSink(printed) if printed else None, publisher]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if dedupe:  # each use of the stream's own batch would look up its correlation IDs again
            deliveries(batch, batch_id)
            batch = deliveries.stored(batch, batch_id)
        raw = spread(batch)
        rows = readings_stream(raw, keep=("seq", "arrival_time")).persist()
        try:
            short = P.quarantine_messages(raw.drop("batch_id"))
            short.write.mode("overwrite").parquet(f"{results}/quarantine/batch_id={batch_id}")
            revised, _ = I.merge_batch(rows, batch_id, spec, state)
            out = _revision_rows(revised, spec)
            fan_out(sinks)(out, batch_id)
        finally:
            rows.unpersist()

    with on_disk_state(spark), small_splits(spark):
        return _writer(messages, checkpoint, trigger, "update" if dedupe else "append").foreachBatch(handle).start()


def _revision_rows(revised: DataFrame, spec) -> DataFrame:
    ts = F.col("window_start") if spec.clock == "event" else F.col("min_ts")
    end = F.col("window_start") + F.lit(spec.window_ms)
    return revised.select(
        "urn",
        ms_to_timestamp("window_start").alias("window_start"),
        ms_to_timestamp(end).alias("window_end"),
        ts.alias("ts_ms"), "value", "n",
    ).withColumn("printed", printed_line("urn", "value", "ts_ms"))


def current_windows(spark: SparkSession, results: str) -> DataFrame:
    """The current result of every window of a window-average job (latest revision)."""
    return latest_per_key(spark, f"{results}/revisions", ["urn", "window_start"]).drop("printed")


def start_running_average(spark: SparkSession, source: str, results: str, checkpoint: str,
                          window_ms: int = FIVE_MINUTES_MS, trigger=None, files_per_trigger: int | None = None,
                          lateness_ms: int | None = None):
    """One row per reading: its window's running aggregate after it (seq, urn, window_start, k, running).

    Each window keeps one accumulator and count between batches (in
    ``<results>/_windows``); within a batch the readings of a window are
    scanned in seq order from that accumulator.  No reading is dropped.  With
    ``lateness_ms``, a window is forgotten once it is that far behind the
    largest device time; a reading that comes even later starts it anew.
    """
    spec = I.WindowSpec("pairwise", window_ms, lateness_ms, "event")
    messages = message_stream(spark, source, files_per_trigger)
    state = I.running_state(spec, f"{results}/_windows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = readings_stream(spread(batch), keep=("seq",)).persist()
        try:
            I.running_batch(rows, batch_id, spec, state, f"{results}/rows/batch_id={batch_id}")
        finally:
            rows.unpersist()

    with small_splits(spark):
        return _writer(messages, checkpoint, trigger).foreachBatch(handle).start()


def start_final_average(spark: SparkSession, source: str, results: str, checkpoint: str, kind: str = "pairwise",
                        window_ms: int = FIVE_MINUTES_MS, lateness_ms: int = 5_400_000, trigger=None,
                        files_per_trigger: int | None = None):
    """One final row per device window (urn, ts_ms, value, n), emitted once the watermark closes it.

    Readings merge into the window state as in :func:`start_window_average`
    (late ones beyond ``lateness_ms`` are dropped); after each batch the
    windows whose end plus the lateness the watermark has passed are appended
    to ``<results>/final``.  Windows still open when the input ends stay
    unemitted, as in any append-mode stream.
    """
    spec = I.WindowSpec(kind, window_ms, lateness_ms, "event")
    messages = message_stream(spark, source, files_per_trigger)
    state = I.window_state(spec, f"{results}/_windows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = readings_stream(spread(batch)).persist()
        try:
            _, closed = I.merge_batch(rows, batch_id, spec, state)
            if closed is not None:
                closed.select("urn", F.col("window_start").alias("ts_ms"), "value", "n").write.mode("overwrite").parquet(
                    f"{results}/final/batch_id={batch_id}")
        finally:
            rows.unpersist()

    with small_splits(spark):
        return _writer(messages, checkpoint, trigger).foreachBatch(handle).start()


def start_dedupe(spark: SparkSession, source: str, target: str, checkpoint: str,
                 trigger=None):
    """Deliveries without redeliveries, one folder per batch under ``target`` (envelope schema).

    The lowest-seq delivery of each correlation ID is kept; IDs are remembered
    in the stream's state, however long ago they came.  Deliveries without an
    ID all pass.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    with on_disk_state(spark):
        return _writer(first_deliveries(message_stream(spark, source)), checkpoint, trigger, "update").foreachBatch(handle).start()


def start_csv_ingest(spark: SparkSession, source: str, target: str, checkpoint: str, trigger=None,
                     files_per_trigger: int | None = None):
    """Load new CSV files as they appear: good lines to ``<target>/readings``, bad ones to ``<target>/quarantine``.

    Lines are numbered by their position in the file.  The file source
    records every processed file in the checkpoint,
    so a file is loaded once, also across restarts; each batch overwrites its
    own ``batch_id`` folders, so a retried batch writes the same rows again.
    """
    lines = csv_file_stream(spark, source, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            numbered = number_lines(batch)
            P.ingest_csv_lines(numbered).write.mode("overwrite").parquet(f"{target}/readings/batch_id={batch_id}")
            P.quarantine_csv_lines(numbered).write.mode("overwrite").parquet(f"{target}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return _writer(lines, checkpoint, trigger).foreachBatch(handle).start()


def start_latest_reading(spark: SparkSession, source: str, table: str, checkpoint: str, trigger=None,
                         files_per_trigger: int | None = None):
    """Merge each batch into a per-device snapshot of the newest reading (largest ts_ms, then seq).

    Batch ``n`` reads snapshot ``n-1`` (the newest complete one below ``n``) and
    writes snapshot ``n`` with overwrite, so a retried batch rewrites the same
    snapshot from the same input.
    """
    messages = message_stream(spark, source, files_per_trigger)

    def merge(raw: DataFrame, batch_id: int) -> None:
        batch = readings_stream(spread(raw), keep=("seq",))
        session = batch.sparkSession
        best = batch.groupBy("urn").agg(
            F.max(F.struct("ts_ms", "seq", "value")).alias("_b"), F.count(F.lit(1)).alias("readings")
        )
        previous = latest_snapshot(session, table, before=batch_id)
        if previous is not None:
            prev = previous.select("urn", F.struct("ts_ms", "seq", "value").alias("_b"), "readings")
            best = best.unionByName(prev).groupBy("urn").agg(F.max("_b").alias("_b"), F.sum("readings").alias("readings"))
        snap = best.select("urn", F.col("_b.seq").alias("seq"), F.col("_b.ts_ms").alias("ts_ms"),
                           F.col("_b.value").alias("value"), F.col("readings").cast("bigint").alias("readings"))
        snap.write.mode("overwrite").parquet(f"{table.rstrip('/')}/snapshot={batch_id:012d}")

    return _writer(messages, checkpoint, trigger).foreachBatch(merge).start()


def latest_snapshot(spark: SparkSession, table: str, before: int | None = None):
    """The newest complete snapshot of a device table (optionally older than batch ``before``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("snapshot=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            n = int(name.split("=", 1)[1])
            if before is None or n < before:
                ids.append(n)
    if not ids:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/snapshot={max(ids):012d}")


def await_all(*queries) -> None:
    """Wait for queries started with an ``availableNow`` trigger; re-raise their failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
