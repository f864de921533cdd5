"""Batch jobs over broker deliveries (``sensor_messages``).

Each function takes ``(spark, folder)`` -- the folder holding the tables --
and returns a DataFrame; nothing is collected except single numbers that
later steps use as constants (a total, a maximum).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefns import floor_to, minute_slot, ms_to_timestamp, timestamp_to_ms, utc_date
from ..operators import parse as P
from ..operators.dedupe import first_per_key
from ..operators.lateness import (
    LATENESS_10000_DAYS_MS,
    LATENESS_90_MIN_MS,
    FIVE_MINUTES_MS,
    label_lateness,
    with_watermark,
)
from ..operators.profile import distinct_counts
from ..operators.quantiles import HOT_GROUP_ROWS, lower_median
from ..sources.results import stored_table
from ..sources.tables import read_messages

ANCIENT_BEFORE_MS = 1_577_836_800_000  # 2020-01-01T00:00:00Z


def count_if(condition):
    """Number of rows where ``condition`` holds, as a bigint."""
    return F.sum(F.when(condition, 1).otherwise(0)).cast("bigint")


def _readings(spark: SparkSession, folder: str, keep=("seq", "queue", "correlation_id", "arrival_time")) -> DataFrame:
    return P.parsed_readings(read_messages(spark, folder), keep=keep)


def _with_arrival_ms(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_ms", timestamp_to_ms("arrival_time"))


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message as a reading by the lenient rules, flagged when it has too few fields."""
    return P.parse_messages(read_messages(spark, folder))


def parse_messages_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Messages parsed strictly: one message with fewer than three fields fails the whole job."""
    return P.fail_on_short_messages(read_messages(spark, folder, ["seq", "payload"]))


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that cannot become readings, unchanged, with the reason."""
    return P.quarantine_messages(read_messages(spark, folder))


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker redeliveries removed: first delivery per correlation ID; rows without an ID kept."""
    return first_per_key(read_messages(spark, folder))


def _flag_repeats(df: DataFrame) -> DataFrame:
    """``_repeat``: an earlier row has the same non-null correlation_id (one shuffle by ID)."""
    # rows without an ID are spread by seq, so they need neither a second scan nor one common task
    alone = F.when(F.col("correlation_id").isNull(), F.col("seq"))
    first = F.min("seq").over(Window.partitionBy("correlation_id", alone))
    return df.withColumn("_repeat", F.col("correlation_id").isNotNull() & (F.col("seq") > first))


def delivery_quality_by_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue: deliveries, redelivery flags, missing IDs, ID repeats, parsed, quarantined, zero fields."""
    msgs = read_messages(spark, folder, ["seq", "queue", "correlation_id", "redelivered", "payload"])
    parsed = P.parse_messages(msgs, keep=("seq", "queue", "correlation_id", "redelivered"))
    df = _flag_repeats(parsed)
    ok = F.col("parse_error").isNull()
    return df.groupBy("queue").agg(
        F.count(F.lit(1)).alias("messages"),
        count_if(F.col("redelivered")).alias("flagged_redelivered"),
        count_if(F.col("correlation_id").isNull()).alias("missing_id"),
        count_if(F.col("_repeat")).alias("duplicate_id"),
        count_if(ok).alias("parsed"),
        count_if(~ok).alias("quarantined"),
        count_if(ok & (F.col("ts_ms") == 0)).alias("zero_ts"),
        count_if(ok & (F.col("value") == 0.0)).alias("zero_value"),
    )


def message_profile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct devices, one-minute slots and device-slots among parsed readings."""
    readings = _readings(spark, folder, keep=("seq",)).withColumn("slot", minute_slot("ts_ms"))
    return distinct_counts(readings)


def approx_device_slots(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of distinct devices and device-minutes (about 0.5 % error)."""
    readings = _readings(spark, folder, keep=("seq",))
    pair = F.xxhash64("urn", minute_slot("ts_ms"))
    return readings.agg(
        F.approx_count_distinct("urn", 0.005).cast("bigint").alias("devices"),
        F.approx_count_distinct(pair, 0.005).cast("bigint").alias("device_slots"),
    )


def approx_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC arrival day: estimated distinct devices (about 1 % error) and exact readings."""
    readings = _readings(spark, folder)
    return readings.groupBy(F.to_date(F.convert_timezone(None, F.lit("UTC"), "arrival_time")).alias("day")).agg(
        F.approx_count_distinct("urn", 0.01).cast("bigint").alias("devices"),
        F.count(F.lit(1)).alias("n"),
    )


def _delay() -> F.Column:
    """Arrival minus device time, at most the largest 64-bit number: a device time may lie at the far end of the range."""
    return F.coalesce(F.try_subtract("arrival_ms", "ts_ms"), F.lit(2**63 - 1))


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue: exact count and approximate p50/p90/p99 of arrival minus device time."""
    readings = _with_arrival_ms(_readings(spark, folder))
    delay = _delay()
    q = readings.groupBy("queue").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(delay, [0.5, 0.9, 0.99], 10000).alias("_q"),
    )
    return q.select("queue", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def frequent_devices(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of all parsed readings, with exact counts.

    Counting per device is a pre-aggregated shuffle of one row per device and
    task, so exact counts cost no more than a sketch here.
    """
    counts = _readings(spark, folder, keep=("seq",)).groupBy("urn").agg(F.count(F.lit(1)).alias("readings"))
    total = counts.agg(F.sum("readings")).first()[0] or 0
    return counts.where(F.col("readings") >= F.lit(share * total))


def device_clock_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: readings, exact lower-median delay, future-stamped and pre-2020 readings.

    When no device has more readings than one task sorts comfortably, one
    aggregation computes everything; otherwise the busy devices' medians come
    from the radix selection and are joined to the per-device counts.  Both
    read the delays several times, so messages are parsed once and stored.
    """
    delays = _with_arrival_ms(_readings(spark, folder)).withColumn("delay", _delay())
    readings = stored_table(delays.select("urn", "ts_ms", "delay"), "delays")
    counts = [
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("delay") < 0).alias("future"),
        count_if(F.col("ts_ms") < ANCIENT_BEFORE_MS).alias("ancient"),
    ]
    per_device = stored_table(readings.groupBy("urn").agg(*counts), "devices")
    if per_device.where(F.col("n") > HOT_GROUP_ROWS).limit(1).count() == 0:
        xs = F.sort_array(F.collect_list("delay"))
        one = readings.groupBy("urn").agg(*counts, F.element_at(xs, ((F.size(xs) + 1) / 2).cast("int")).alias("median_delay"))
        return one.select("urn", "n", "median_delay", "future", "ancient")
    median = lower_median(readings, ["urn"], "delay", per_device).withColumnRenamed("delay", "median_delay")
    return per_device.join(median, "urn").select("urn", "n", "median_delay", "future", "ancient")


def top_devices_by_readings(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` devices by readings after removing redeliveries, ranked without ties."""
    kept = first_per_key(read_messages(spark, folder, ["seq", "correlation_id", "payload"]))
    counts = P.parsed_readings(kept, keep=("seq",)).groupBy("urn").agg(F.count(F.lit(1)).alias("readings"))
    best = counts.orderBy(F.col("readings").desc(), F.col("urn").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("urn").asc())))
    return ranked.select(F.col("rank").cast("int"), "urn", "readings")


def queue_minute_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue and arrival minute: messages, payload bytes and quarantined messages."""
    msgs = P.with_payload_fields(read_messages(spark, folder, ["queue", "payload", "arrival_time"]))
    return msgs.groupBy("queue", F.date_trunc("minute", "arrival_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.octet_length("payload")).cast("bigint").alias("bytes"),
        F.sum(F.when(F.col("parse_error").isNotNull(), 1).otherwise(0)).cast("bigint").alias("quarantined"),
    )


def retransmission_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: parsed messages, repeats caught by correlation ID and repeated payloads missed by it."""
    msgs = read_messages(spark, folder, ["seq", "correlation_id", "payload"])
    # an ID's first delivery counts even if it is too short to be parsed
    parsed = P.parse_messages(msgs, keep=("seq", "correlation_id", "payload"))
    flagged = _flag_repeats(parsed).where(F.col("parse_error").isNull())
    per_payload = flagged.groupBy("urn", "payload").agg(
        F.count(F.lit(1)).alias("_m"),
        F.sum(F.col("_repeat").cast("int")).alias("_r"),
    )
    kept = F.col("_m") - F.col("_r")
    return per_payload.groupBy("urn").agg(
        F.sum("_m").cast("bigint").alias("messages"),
        F.sum("_r").cast("bigint").alias("id_repeats"),
        F.sum(F.greatest(kept - 1, F.lit(0))).cast("bigint").alias("payload_repeats"),
    )


def stale_devices(spark: SparkSession, folder: str, horizon_ms: int = 86_400_000) -> DataFrame:
    """Devices whose newest reading is more than ``horizon_ms`` behind the newest of the stream."""
    readings = _readings(spark, folder, keep=("seq",)).where(F.col("ts_ms") > 0)
    last = readings.groupBy("urn").agg(F.max("ts_ms").alias("last_ts"))
    newest = last.agg(F.max("last_ts")).first()[0]
    if newest is None:
        return last.select("urn", "last_ts", F.lit(None).cast("bigint").alias("behind_ms")).where(F.lit(False))
    return last.where(F.col("last_ts") < F.lit(newest - horizon_ms)).select(
        "urn", "last_ts", (F.lit(newest) - F.col("last_ts")).alias("behind_ms")
    )


def device_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and UTC day of device time, after removing redeliveries: counts and finite stats."""
    kept = first_per_key(read_messages(spark, folder, ["seq", "correlation_id", "payload"]))
    readings = P.parsed_readings(kept, keep=("seq",))
    v = F.col("value")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    fv = F.when(finite, v)
    return readings.groupBy("urn", utc_date("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(fv).alias("finite_n"),
        F.avg(fv).alias("mean"),
        F.min(fv).alias("minimum"),
        F.max(fv).alias("maximum"),
    )


def reading_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """For each parsed reading, the largest device time among earlier parsed readings."""
    readings = _readings(spark, folder, keep=("seq",))
    return with_watermark(readings).select("seq", "urn", "ts_ms", "wm")


def _late_status(spark, folder, lateness_ms, keep=("seq",)):
    readings = _readings(spark, folder, keep=keep)
    return label_lateness(readings, FIVE_MINUTES_MS, lateness_ms)


def late_data_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed reading labelled on_time / late / dropped: 5-minute windows, 10,000-day lateness."""
    return _late_status(spark, folder, LATENESS_10000_DAYS_MS).select("seq", "urn", "ts_ms", "window_start", "wm", "status")


def late_data_status_short(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed reading labelled on_time / late / dropped: 5-minute windows, 90-minute lateness."""
    return _late_status(spark, folder, LATENESS_90_MIN_MS).select("seq", "urn", "ts_ms", "window_start", "wm", "status")


def late_data_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue: readings on time, late and dropped under a 90-minute lateness."""
    labelled = _late_status(spark, folder, LATENESS_90_MIN_MS, keep=("seq", "queue"))
    status = F.col("status")
    return labelled.groupBy("queue").agg(
        count_if(status == "on_time").alias("on_time"),
        count_if(status == "late").alias("late"),
        count_if(status == "dropped").alias("dropped"),
        F.count(F.lit(1)).alias("total"),
    )


def device_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per device (the grouping every per-device aggregate is keyed by)."""
    return _readings(spark, folder, keep=("seq",)).groupBy("urn").agg(F.count(F.lit(1)).alias("readings"))
