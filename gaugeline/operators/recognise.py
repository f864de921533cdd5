"""Recognising what a device measures from its values alone.

Each kind of sensor has a profile: how its devices' values spread over coarse
bins, every device weighing the same.  A device is most likely of the kind
whose profile explains its values best (naive Bayes).  Its own values are
taken out of its own kind's profile first, so a wrong name can't confirm
itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.results import stored_table

#: Bins for each unit of log(1 + |value|), which is near linear for small values.
STEPS = 4
#: Weight of a value that a profile does not know, in devices.
UNSEEN = 0.02
#: Profiles up to this many rows are broadcast.
BROADCAST_ROWS = 1_000_000


def recognise_kinds(rows: DataFrame) -> DataFrame:
    """``urn``, ``kind``, ``guess`` and ``n`` for every device.

    ``rows`` has one reading each: ``urn``, its ``kind`` by name, and a finite
    ``value``.  A device whose values no other one has gets the most common
    kind.
    """
    place = F.round(F.signum("value") * F.log1p(F.abs("value")) * STEPS).cast("int")
    cells = stored_table(rows.groupBy("urn", "kind", place.alias("bin")).agg(F.count("*").alias("c")), "value_bins")
    devices = cells.groupBy("urn", "kind").agg(F.sum("c").alias("n"))
    cells = cells.join(devices, ["urn", "kind"]).withColumn("share", F.col("c") / F.col("n"))
    size = devices.groupBy("kind").agg(F.count("*").alias("members"))
    profile = cells.groupBy("kind", "bin").agg(F.sum("share").alias("weight")).join(size, "kind")
    profile = stored_table(profile.withColumnRenamed("kind", "guess"), "profiles")
    bins = profile.select("bin").distinct().count()
    if profile.count() <= BROADCAST_ROWS:
        profile = F.broadcast(profile)

    own = (F.col("guess") == F.col("kind")).cast("int")
    others = cells.join(profile, "bin").withColumn("others", F.col("members") - own).where("others > 0")
    # rounding may leave less than nothing of a bin that only the device itself has
    weight = F.greatest(F.col("weight") - own * F.col("share"), F.lit(0.0))
    fit = F.sum(F.col("c") * F.log1p(weight / UNSEEN)) - F.first("n") * F.log(F.first("others") + UNSEEN * bins)
    scored = others.groupBy("urn", "guess").agg(fit.alias("fit"))
    best = scored.groupBy("urn").agg(F.max_by("guess", F.struct("fit", "guess")).alias("guess"))
    common = size.agg(F.max_by("kind", F.struct("members", "kind")).alias("common"))
    found = devices.join(best, "urn", "left").join(F.broadcast(common))  # one row
    return found.select("urn", "kind", F.coalesce("guess", "common").alias("guess"), "n")
