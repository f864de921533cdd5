"""The shared ``events`` table read as delayed sensor readings.

``event_type`` is the device, ``value`` the reading and ``ts`` (wall time in
UTC) the device time.  Every tenth event (by ``event_id``) arrives two hours
late, which gives the table an arrival order with late data:
``seq = (arrival_ms - 2024-01-01T00:00Z in ms) * 1,000,000 + event_id``; rows
with equal ``seq`` are taken in value order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import HOUR_MS, floor_to, minute_slot
from ..operators.fold import pairwise_average
from ..operators.lateness import FIVE_MINUTES_MS, LATENESS_90_MIN_MS, label_lateness
from ..operators.profile import distinct_counts
from ..sources.tables import read_events

EPOCH_2024_MS = 1_704_067_200_000
DELAY_MS = 7_200_000


def events_as_readings(events: DataFrame) -> DataFrame:
    """urn, value, ts_ms, arrival_ms and seq for each event row."""
    ts_ms = F.expr("timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', cast(ts as timestamp_ntz))")
    df = events.select(
        F.col("event_id"), F.col("event_type").alias("urn"), F.col("value"), ts_ms.alias("ts_ms")
    )
    late = F.pmod(F.col("event_id"), F.lit(10)) == 0
    df = df.withColumn("arrival_ms", F.col("ts_ms") + F.when(late, F.lit(DELAY_MS)).otherwise(F.lit(0)))
    # arrival more than 292 years from 2024 takes the end of the range, in event_id order
    ms = F.greatest(F.lit(-9_200_000_000_000), F.least(F.lit(9_200_000_000_000), F.col("arrival_ms") - F.lit(EPOCH_2024_MS)))
    ms = F.when(F.col("arrival_ms").isNotNull(), ms)
    return df.withColumn("seq", ms * F.lit(1_000_000) + F.col("event_id"))


def events_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise average per event type and 5-minute window in the delayed arrival order."""
    rows = events_as_readings(read_events(spark, folder)).withColumn("_wstart", floor_to("ts_ms", FIVE_MINUTES_MS))
    out = pairwise_average(rows, ["urn", "_wstart"], order=("seq", "value"))
    return out.select("urn", F.col("_wstart").alias("ts_ms"), "value", "n")


def events_profile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct event types, one-minute slots and type-slots."""
    rows = events_as_readings(read_events(spark, folder)).withColumn("slot", minute_slot("ts_ms"))
    return distinct_counts(rows)


def events_late_status(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows on time, late and dropped under 1-hour windows and a 90-minute lateness."""
    rows = events_as_readings(read_events(spark, folder))
    labelled = label_lateness(rows, HOUR_MS, LATENESS_90_MIN_MS)
    s = F.col("status")
    return labelled.agg(
        F.sum(F.when(s == "on_time", 1).otherwise(0)).cast("bigint").alias("on_time"),
        F.sum(F.when(s == "late", 1).otherwise(0)).cast("bigint").alias("late"),
        F.sum(F.when(s == "dropped", 1).otherwise(0)).cast("bigint").alias("dropped"),
    )
