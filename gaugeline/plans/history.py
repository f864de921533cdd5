"""Batch jobs that keep and summarise the stored history of readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import SPACES
from ..functions.timefns import DAY_MS, timestamp_to_ms, utc_date
from ..operators import parse as P
from ..operators.dedupe import first_per_key
from ..operators.recognise import recognise_kinds
from ..operators.refresh import changes_of_load, refresh_window_averages
from ..operators.series import hourly_weighted_means, longest_unchanged_runs
from ..session import scratch_dir
from ..sources.results import read_days, stored_table
from ..sources.tables import read_archive, read_export_lines, read_messages

SECOND_LOAD = "2025-03-24T00:00:00Z"


def window_results_refresh(spark: SparkSession, folder: str, second_load: str = SECOND_LOAD) -> DataFrame:
    """Stored 5-minute window averages after a second load of readings, and what it did to each window."""
    rows = read_archive(spark, folder, ["seq", "urn", "value", "ts_ms", "arrival_time"])
    late = F.col("arrival_time") >= F.lit(second_load).cast("timestamp")
    first, second = rows.where(~late), rows.where(late)
    path = scratch_dir(spark, "window_results")
    refresh_window_averages(path, first.limit(0), first, load=1)
    refresh_window_averages(path, first, second, load=2)
    return changes_of_load(read_days(spark, path), load=2)


def merge_histories(sources: dict[str, DataFrame]) -> DataFrame:
    """Readings of several sources, each once, with how often every source holds it (``in_`` and its name).

    Readings are equal if device text, time and value are; not-a-number equals
    itself, and so do the two zeros.
    """
    value = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))
    tagged = [df.select("urn", "ts_ms", value.alias("value"), F.lit(name).alias("source")) for name, df in sources.items()]
    counts = [F.count_if(F.col("source") == name).alias(f"in_{name}") for name in sources]
    return reduce(DataFrame.unionByName, tagged).groupBy("urn", "ts_ms", "value").agg(*counts)


def unified_history(spark: SparkSession, folder: str) -> DataFrame:
    """One table of all readings from messages, CSV exports and the archive.

    Messages and lines that hold no reading are set aside in tables of their
    own next to it.
    """
    messages, lines = read_messages(spark, folder), read_export_lines(spark, folder)
    stored_table(P.quarantine_messages(messages), "rejected_messages")
    stored_table(P.quarantine_csv_lines(lines), "rejected_lines")
    sources = {
        "messages": P.parsed_readings(messages, keep=()),
        "exports": P.ingest_csv_lines(lines, keep=()),
        "archive": read_archive(spark, folder, ["urn", "ts_ms", "value"]),
    }
    return stored_table(merge_histories(sources), "history")


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings without redeliveries and without zeroed clocks."""
    return first_per_key(read_archive(spark, folder, ["seq", "correlation_id", "urn", "value", "ts_ms"])).where("ts_ms > 0")


def hourly_time_weighted_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's readings as an hourly series in which every value weighs as long as it held."""
    return hourly_weighted_means(_timed(spark, folder).where("NOT isnan(value) AND abs(value) < double('Infinity')"))


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's longest run of unchanged readings, to find sensors stuck on one value."""
    return longest_unchanged_runs(_timed(spark, folder))


def sensor_kind_check(spark: SparkSession, folder: str) -> DataFrame:
    """What each device measures by its name, and by its values; a difference marks a suspect name."""
    rows = first_per_key(read_archive(spark, folder, ["seq", "correlation_id", "urn", "value"]))
    rows = rows.where("contains(urn, '/') AND NOT isnan(value) AND abs(value) < double('Infinity')")
    kind = F.lower(F.btrim(F.substring_index("urn", "/", -1), F.lit(SPACES)))
    return recognise_kinds(rows.select("urn", kind.alias("kind"), "value"))


SECONDS_BELOW = 100_000_000_000
#: A clock counts as wrong from this far off, if a device has this many readings on the day.
WRONG_MS, LEAST_READINGS = 1_800_000, 5


def repaired_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings with their times put right where a device's clock is wrong.

    Times sent in seconds become milliseconds.  The fastest delivery of a
    device and day tells how far its clock is off; zeroed clocks get the time
    of arrival.
    """
    rows = first_per_key(read_archive(spark, folder)).withColumn("arrival_ms", timestamp_to_ms("arrival_time"))
    seconds = F.col("ts_ms").between(1, SECONDS_BELOW - 1)
    rows = rows.withColumn("t", F.when(seconds, F.col("ts_ms") * 1000).otherwise(F.col("ts_ms")))
    rows = rows.withColumn("day", F.floor(F.col("arrival_ms") / DAY_MS))
    # differences of extreme device times would overflow 64 bits
    off = F.col("arrival_ms").cast("decimal(21,0)") - F.col("t").cast("decimal(21,0)")
    clocks = rows.where("ts_ms > 0").groupBy("urn", "day").agg(F.min(off).alias("offset"), F.count("*").alias("timed"))
    wrong = clocks.where((F.abs("offset") >= WRONG_MS) & (F.col("timed") >= LEAST_READINGS)).select("urn", "day", "offset")
    joined = rows.join(wrong, ["urn", "day"], "left")
    zeroed, clock = F.col("ts_ms") <= 0, F.col("offset").isNotNull()
    repair = F.when(zeroed, "arrival").when(clock, "clock").when(seconds, "seconds").otherwise("none")
    moved = (F.col("t").cast("decimal(21,0)") + F.col("offset")).cast("bigint")
    repaired = F.when(zeroed, F.col("arrival_ms")).when(clock, moved).otherwise(F.col("t"))
    result = joined.select("seq", "urn", "value", "ts_ms", repaired.alias("repaired_ms"), repair.alias("repair"))
    return stored_table(result, "repaired_history")


#: From this age in days on, readings are kept in slots of this width.
TIERS = ((21, 3_600_000), (7, 300_000))
_SUMMARY = ["n", "finite_n", "mean", "minimum", "maximum"]


def thin_out(rows: DataFrame, today) -> DataFrame:
    """Summaries of device readings in slots that widen with age: ``start_ms``, ``width_ms`` and five figures.

    ``rows`` has ``urn``, ``start_ms`` and the figures of a single reading, or
    of a slot of an earlier result, which is thinned further.
    """
    # in days since 1970, as device times may lie outside the calendar
    age = F.unix_date(today) - F.floor(F.col("start_ms") / DAY_MS)
    width = F.lit(1)
    for days, ms in reversed(TIERS):
        width = F.when(age >= days, F.lit(ms)).otherwise(width)
    slots = rows.withColumn("width_ms", width.cast("bigint"))
    slots = slots.withColumn("start_ms", F.col("start_ms") - F.pmod("start_ms", "width_ms"))
    share = F.col("mean") * F.col("finite_n")
    whole = slots.groupBy("urn", "start_ms", "width_ms").agg(
        F.sum("n").alias("n"), F.sum("finite_n").alias("finite_n"), (F.sum(share) / F.sum(F.when(share.isNotNull(), F.col("finite_n")))).alias("mean"),
        F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"),
    )
    return whole.select("urn", "start_ms", "width_ms", *_SUMMARY)


def history_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history thinned out with age: single readings for a week, then 5-minute, then hourly summaries."""
    rows = first_per_key(read_archive(spark, folder))
    today = rows.agg(F.max(utc_date(timestamp_to_ms("arrival_time")))).first()[0]
    value = F.when(~F.isnan("value") & (F.abs("value") < float("inf")), F.col("value"))
    figures = [F.lit(1).alias("n"), value.isNotNull().cast("int").alias("finite_n"), *[value.alias(c) for c in _SUMMARY[2:]]]
    return stored_table(thin_out(rows.select("urn", F.col("ts_ms").alias("start_ms"), *figures), F.lit(today)), "history_tiers")
