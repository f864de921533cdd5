"""Batch jobs over broker deliveries that look at devices, places and late readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import spellings
from ..functions.timefns import HOUR_MS, floor_to
from ..operators.dedupe import first_per_key
from ..operators.fold import pairwise_average
from ..operators.lateness import FIVE_MINUTES_MS, LATENESS_10000_DAYS_MS, LATENESS_90_MIN_MS, with_watermark
from ..operators.parse import parsed_readings
from ..session import ship_package
from ..sources.results import stored_table
from ..sources.tables import read_messages

#: Up to this many rows are broadcast when readings are looked up in a table of one row per device.
BROADCAST_DEVICES = 1_000_000
#: Allowed lateness to compare: none, 5 and 90 minutes, 6 hours, 1 and 3 days, and the jobs' default.
LATENESS_CHOICES = (0, 300_000, LATENESS_90_MIN_MS, 6 * HOUR_MS, 24 * HOUR_MS, 72 * HOUR_MS, LATENESS_10000_DAYS_MS)
KINDS = ("temperature", "humidity", "luminosity", "power", "noise", "co2", "motion", "pressure")


def _small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it is small; it must be cheap to count."""
    return F.broadcast(df) if df.count() <= BROADCAST_DEVICES else df


def device_hot_window_fold(spark: SparkSession, folder: str, width_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Each device's busiest 5-minute window, zeroed clocks included, and its pairwise average."""
    rows = parsed_readings(read_messages(spark, folder, ["seq", "payload"]), keep=("seq",))
    rows = rows.select("seq", "urn", "value", floor_to("ts_ms", width_ms).alias("window_start"))
    sizes = rows.groupBy("urn", "window_start").count()
    busiest = sizes.groupBy("urn").agg(F.max_by("window_start", F.struct("count", -F.col("window_start"))).alias("window_start"))
    picked = rows.join(_small(stored_table(busiest, "busiest")), ["urn", "window_start"], "left_semi")
    return pairwise_average(stored_table(picked, "busiest_rows"), ["urn", "window_start"]).select("urn", "window_start", "n", "value")


def lateness_cost(spark: SparkSession, folder: str, choices: tuple[int, ...] = LATENESS_CHOICES) -> DataFrame:
    """Readings dropped and windows lost or thinned for each choice of the allowed lateness.

    A reading is dropped if the lateness does not exceed its delay, the time
    from the end of its window to the watermark.  A window is lost if this
    holds for its smallest delay, and thinned if only for its largest, so one
    pass answers all choices.
    """
    rows = with_watermark(parsed_readings(read_messages(spark, folder, ["seq", "payload"]), keep=("seq",)))
    exact = lambda c: F.col(c).cast("decimal(21,0)")  # extreme device times would overflow
    start = exact("ts_ms") - F.pmod("ts_ms", F.lit(FIVE_MINUTES_MS)).cast("decimal(21,0)")
    # the first reading has no watermark and is never late
    delay = F.coalesce(exact("wm") - start - (FIVE_MINUTES_MS - 1), F.lit(-1).cast("decimal(21,0)"))
    late = rows.select("urn", start.alias("start"), delay.alias("delay"))
    dropped = [F.count_if(F.col("delay") >= x).alias(f"dropped_{x}") for x in choices]
    windows = late.groupBy("urn", "start").agg(F.min("delay").alias("least"), F.max("delay").alias("most"), *dropped)
    costs = []
    for x in choices:
        lost, hit = F.col("least") >= x, F.col("most") >= x
        cost = [F.coalesce(F.sum(f"dropped_{x}"), F.lit(0)).alias("dropped"), F.count_if(lost).alias("windows_lost"), F.count_if(hit & ~lost).alias("windows_thinned")]
        costs.append(F.struct(F.lit(x).cast("bigint").alias("lateness_ms"), *cost))
    return windows.agg(F.array(*costs).alias("c")).select(F.inline("c"))


def urn_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of each device's urn, its readings, and the spelling used most."""
    ship_package(spark)
    rows = parsed_readings(read_messages(spark, folder, ["payload"]), keep=())
    urns = stored_table(spellings(rows), "urns")
    main = urns.groupBy("device").agg(F.min(F.struct(-F.col("readings"), "urn")).alias("m")).select("device", F.col("m.urn").alias("main_urn"))
    return urns.join(main, "device").select("urn", "device", "readings", "main_urn")


def place_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every kind of sensor side by side, for each place and hour.

    ``place:device/kind`` is how gateways name a sensor; other names are left
    out.  Redeliveries, zeroed clocks and values that are not finite are too.
    """
    ship_package(spark)
    first = first_per_key(read_messages(spark, folder, ["seq", "correlation_id", "payload"]))
    rows = parsed_readings(first, keep=()).where("ts_ms > 0 AND NOT isnan(value) AND abs(value) < double('Infinity')")
    # one row per urn and hour serves both the names and the means
    hour = floor_to("ts_ms", HOUR_MS).alias("hour_start")
    hours = stored_table(rows.groupBy("urn", hour).agg(F.sum("value").alias("total"), F.count("*").alias("n")), "hours")
    device = F.col("device")
    names = spellings(hours).where(device.contains(":") & device.contains("/")).select(
        "urn", "device", F.expr("left(device, length(device) - length(substring_index(device, ':', -1)) - 1)").alias("place"),
        F.substring_index("device", "/", -1).alias("kind"),
    )
    known = _small(stored_table(names.where(F.col("kind").isin(*KINDS)), "names"))
    placed = hours.join(known, "urn")
    of = lambda kind, column: F.sum(F.when(F.col("kind") == kind, F.col(column)))
    means = [(of(kind, "total") / of(kind, "n")).alias(kind) for kind in KINDS]
    return placed.groupBy("place", "hour_start").agg(F.countDistinct("device").alias("devices"), F.sum("n").alias("readings"), *means)
