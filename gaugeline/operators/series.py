"""Summaries of each device's readings as a series in device time.

Both operators first work inside single hours of a device, then put together
one short summary for each hour.  So no task needs the whole series of a busy
device, and the second step grows with the time span, not with the readings.
``rows`` have ``seq``, ``urn``, ``value`` and a positive ``ts_ms``; readings of
one time are ordered by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefns import HOUR_MS, floor_to


def longest_unchanged_runs(rows: DataFrame) -> DataFrame:
    """Each device's longest run of readings with one value, the first of several.

    Returns ``urn``, ``value``, ``n`` (readings in the run), ``run_start``,
    ``run_end`` and ``readings`` (all of the device).  Not-a-number equals
    itself, and so do the two zeros.  Gaps in time don't end a run.
    """
    inside = Window.partitionBy("urn", "hour").orderBy("ts_ms", "seq")
    level = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))
    hours = rows.select("urn", floor_to("ts_ms", HOUR_MS).alias("hour"), "ts_ms", "seq", level.alias("value"))
    turn = (F.row_number().over(inside) == 1) | ~F.col("value").eqNullSafe(F.lag("value").over(inside))
    numbered = hours.withColumn("turn", turn).withColumn("run", F.count_if("turn").over(inside))
    spans = [F.count("*").alias("n"), F.min("ts_ms").alias("start"), F.max("ts_ms").alias("end")]
    runs = numbered.groupBy("urn", "hour", "run").agg(F.first("value").alias("value"), *spans)

    # of an hour's runs, the outer ones may go on in its neighbours; of the others only the longest matters
    run = F.struct("run", "value", "n", "start", "end")
    by_hour = runs.groupBy("urn", "hour").agg(
        F.min_by(run, "run").alias("first"),
        F.max_by(run, F.struct("n", -F.col("run"))).alias("best"),
        F.max_by(run, "run").alias("last"),
        F.sum("n").alias("readings"),
    )
    outline = by_hour.select("urn", "hour", "readings", F.explode(F.array_distinct(F.array("first", "best", "last"))).alias("r"))
    outline = outline.select("urn", "hour", "r.*", F.when(F.col("r.run") == 1, F.col("readings")).alias("readings"))
    along = Window.partitionBy("urn").orderBy("hour", "run")
    begins = (F.col("run") > 1) | (F.row_number().over(along) == 1) | ~F.col("value").eqNullSafe(F.lag("value").over(along))
    joined = outline.withColumn("begins", begins).withColumn("stretch", F.count_if("begins").over(along))
    stretches = joined.groupBy("urn", "stretch").agg(
        F.first("value").alias("value"), F.sum("n").alias("n"), F.min("start").alias("run_start"),
        F.max("end").alias("run_end"), F.sum("readings").alias("readings"),
    )
    stretch = F.struct("value", "n", "run_start", "run_end")
    longest = F.max_by(stretch, F.struct("n", -F.col("stretch"))).alias("s")
    return stretches.groupBy("urn").agg(longest, F.sum("readings").alias("readings")).select("urn", "s.*", "readings")


def hourly_weighted_means(rows: DataFrame) -> DataFrame:
    """Mean of each device and hour, in which every value weighs as long as it held.

    A value holds until the device's next reading, but one hour at most.  Of
    several readings at one time the last counts.  Values must be finite.
    Returns ``urn``, ``hour_start``, ``covered_ms`` (the time in the hour in
    which a value held) and ``mean``.
    """
    inside = Window.partitionBy("urn", "hour_start").orderBy("ts_ms", "seq")
    at = F.pmod("ts_ms", F.lit(HOUR_MS))
    hours = rows.select("urn", floor_to("ts_ms", HOUR_MS).alias("hour_start"), "ts_ms", "seq", "value", at.alias("at"))
    held = hours.withColumn("held", F.coalesce(F.lead("at").over(inside), F.lit(HOUR_MS)) - F.col("at")).where("held > 0")
    # weights are parts of an hour, so that large values don't overflow
    own = held.groupBy("urn", "hour_start").agg(
        F.sum(F.col("value") * (F.col("held") / HOUR_MS)).alias("total"),
        F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("value", "at").alias("last_value"),
        F.min("value").alias("low"), F.max("value").alias("high"),
    )
    # an hour's last value goes on into the next hour, until as far into it as the reading was into its own
    following = own.where("last > 0").select(
        "urn", F.try_add("hour_start", F.lit(HOUR_MS)).alias("hour_start"), F.col("last_value").alias("old"), F.col("last").alias("until")
    )
    both = own.unionByName(following.where("hour_start IS NOT NULL"), allowMissingColumns=True)
    hour = both.groupBy("urn", "hour_start").agg(*[F.max(c).alias(c) for c in ("total", "first", "low", "high", "old", "until")])
    carried = F.coalesce(F.least("until", "first"), F.lit(0))  # least() skips nulls
    carried = F.when(F.col("until").isNull(), 0).otherwise(carried)
    hour = hour.withColumn("carried", carried).withColumn("covered_ms", F.col("carried") + HOUR_MS - F.coalesce("first", F.lit(HOUR_MS)))
    old = F.when(F.col("carried") > 0, F.col("old"))
    total = F.coalesce("total", F.lit(0.0)) + F.coalesce(old * (F.col("carried") / HOUR_MS), F.lit(0.0))
    # rounding must not move the mean out of the range of its values
    mean = F.greatest(F.least(total / (F.col("covered_ms") / HOUR_MS), F.greatest("high", old)), F.least("low", old))
    return hour.where("covered_ms > 0").select("urn", "hour_start", "covered_ms", mean.alias("mean"))
