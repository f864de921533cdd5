"""Profiles of readings per device and time slot.

* :func:`distinct_counts` -- exact numbers of distinct devices, slots and
  (device, slot) pairs, in one aggregation.  Spark plans the three distinct
  counts over one scan (an ``Expand`` node feeding a two-phase aggregate), so
  the input is read once for all three counts.
* :func:`slot_summary` -- count, mean, extremes, sum and sample variance per
  (device, slot); every statistic is algebraic, so Spark combines partial
  results before the shuffle and a busy device costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import minute_slot


def with_slot(readings: DataFrame, ts: str = "ts_ms", name: str = "slot") -> DataFrame:
    """Add the one-minute slot of ``ts``."""
    return readings.withColumn(name, minute_slot(ts))


def distinct_counts(readings: DataFrame, device: str = "urn", slot: str = "slot") -> DataFrame:
    """One row: devices, slots and device_slots, counted exactly.

    A null or empty urn counts as a device (``struct`` keeps nulls in the
    count); a reading without a device time has no slot and adds no slot or
    pair.
    """
    has_slot = F.col(slot).isNotNull()
    return readings.agg(
        F.count_distinct(F.struct(device)).alias("devices"),
        F.count_distinct(slot).alias("slots"),
        F.count_distinct(F.when(has_slot, F.struct(device, slot))).alias("device_slots"),
    )


def slot_summary(readings: DataFrame, keys=("urn", "slot"), value: str = "value") -> DataFrame:
    """Per group: n, value (mean), minimum, maximum, total, variance and stddev.

    The sample variance of a single reading is 0, as in common statistics
    libraries (Spark itself would return null).
    """
    v = F.col(value)
    agg = readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("value"),
        F.min(v).alias("minimum"),
        F.max(v).alias("maximum"),
        F.sum(v).alias("total"),
        F.var_samp(v).alias("_var"),
    )
    variance = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("_var"))
    return agg.select(
        *keys, "n", "value", "minimum", "maximum", "total",
        variance.alias("variance"), F.sqrt(variance).alias("stddev"),
    )
