"""Event-time watermarks and the lateness rule, on stored data.

A streaming job proposes as watermark the largest device time seen so far.
On a table ordered by ``seq`` that is, for each reading, the largest ``ts_ms``
among readings with a smaller ``seq`` (``wm``; null for the first).  It is a
running maximum over the whole table in arrival order, computed without a
single-partition window:

1. ``seq`` is cut into contiguous ranges of about ``bucket_rows`` rows using
   approximate quantiles (so bursts of arrivals do not overload a range).
   Beyond 4,096 ranges, each is cut further into parts of equal width, so
   their number grows with the table and not their size;
2. the maximum of each range is taken (partial aggregation) and turned into an
   exclusive prefix maximum over ranges -- a table with one row for each
   ``bucket_rows`` readings, broadcast;
3. inside each range, an ordered window gives the running maximum of earlier
   rows, and the larger of the two is ``wm``.

A reading's window then counts it ``on_time`` while the watermark has not
passed the window's last millisecond, ``late`` within the allowed lateness and
``dropped`` after it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefns import floor_to

BUCKET_ROWS = 1 << 20
LATENESS_10000_DAYS_MS = 864_000_000_000
LATENESS_90_MIN_MS = 5_400_000
FIVE_MINUTES_MS = 300_000


def _range_bucket(order: Column, bounds: list) -> Column:
    """Index of the range holding ``order``, given sorted inner boundaries.

    A balanced tree of comparisons (a binary search written as nested
    ``CASE`` expressions), so it stays inside generated JVM code.
    """
    def search(lo: int, hi: int) -> Column:
        # ranges lo..hi; range i covers [bounds[i-1], bounds[i])
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(order < F.lit(bounds[mid - 1]), search(lo, mid - 1)).otherwise(search(mid, hi))

    return search(0, len(bounds))


def with_watermark(rows: DataFrame, order: str = "seq", event: str = "ts_ms", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``wm``: the largest ``event`` among rows with a smaller ``order``.

    Rows without an order value have no place in the sequence: their ``wm`` is
    null and they do not move anyone else's.
    """
    unordered = rows.where(F.col(order).isNull()).withColumn("wm", F.lit(None).cast("bigint"))
    return _ordered_watermark(rows.where(F.col(order).isNotNull()), order, event, bucket_rows).unionByName(unordered)


_MAX_RANGES = 4096


def _range_bounds(rows: DataFrame, order: str, bucket_rows: int) -> tuple[list, int, int, int]:
    """Inner boundaries of contiguous ``order`` ranges of about ``bucket_rows`` rows, the extremes, and parts per range.

    The ranges only balance the work; any boundaries give the same result.
    One aggregation yields the count and the extremes.  Up to ``bucket_rows``
    rows per core, ranges of equal width (one per core) are cheap and good
    enough; beyond that, approximate quantiles keep bursts of arrivals from
    overloading a range.  There are at most ``_MAX_RANGES``, as the plan holds
    them all; beyond that, ranges are to be cut into parts.
    """
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    total, lo, hi = stats["n"] or 0, stats["lo"], stats["hi"]
    if not total or lo is None or lo == hi:
        return [], lo, hi, 1
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if total <= cores * bucket_rows:
        width = (hi - lo) / cores
        return sorted(set(int(lo + width * i) + 1 for i in range(1, cores))), lo, hi, 1
    ranges = min(_MAX_RANGES, math.ceil(total / bucket_rows))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(int(b) for b in rows.approxQuantile(order, probs, 1.0 / (4 * ranges))))
    return bounds, lo, hi, math.ceil(total / bucket_rows / ranges)


def _bucket(order: Column, bounds: list, lo: int, hi: int, parts: int) -> Column:
    """Number of the range that holds ``order``, or of its part of the range."""
    top = _range_bucket(order, bounds)
    if parts == 1:
        return top
    edges = F.array(*[F.lit(x).cast("bigint") for x in (lo, *bounds, hi + 1)])
    start, end = F.get(edges, top), F.get(edges, top + 1)
    part = F.floor((order - start).cast("double") / (end - start) * parts)
    return top.cast("bigint") * parts + F.least(part, F.lit(parts - 1))


def _ordered_watermark(rows: DataFrame, order: str, event: str, bucket_rows: int) -> DataFrame:
    bucketed = rows.withColumn("_bucket", _bucket(F.col(order), *_range_bounds(rows, order, bucket_rows)))
    per_range = bucketed.groupBy("_bucket").agg(F.max(event).alias("_bmax"))
    before = per_range.withColumn(
        "_prior", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", "_prior")
    inside = Window.partitionBy("_bucket").orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_within", F.max(event).over(inside))
    joined = within.join(F.broadcast(before), "_bucket", "left")
    return joined.withColumn("wm", F.greatest("_prior", "_within")).drop("_bucket", "_prior", "_within")


def lateness_status(ts_ms: Column, wm: Column, window_ms: int, lateness_ms: int) -> Column:
    """'on_time', 'late' or 'dropped' for a reading of the window holding ``ts_ms``.

    Compared in exact decimal arithmetic, so extreme device times cannot
    overflow.  A reading without a device time belongs to no window and is
    dropped.
    """
    start = ts_ms.cast("decimal(21,0)") - F.pmod(ts_ms, F.lit(window_ms).cast("bigint")).cast("decimal(21,0)")
    last = start + F.lit(window_ms - 1).cast("decimal(21,0)")
    w = wm.cast("decimal(21,0)")
    return (
        F.when(ts_ms.isNull(), F.lit("dropped"))
        .when(wm.isNull() | (w < last), F.lit("on_time"))
        .when(w < last + F.lit(lateness_ms).cast("decimal(21,0)"), F.lit("late"))
        .otherwise(F.lit("dropped"))
    )


def label_lateness(rows: DataFrame, window_ms: int = FIVE_MINUTES_MS, lateness_ms: int = LATENESS_10000_DAYS_MS,
                   order: str = "seq", event: str = "ts_ms") -> DataFrame:
    """Add ``window_start`` (ms), ``wm`` and ``status`` to readings in arrival order."""
    marked = with_watermark(rows, order, event)
    return marked.withColumn("window_start", floor_to(event, window_ms)).withColumn(
        "status", lateness_status(F.col(event), F.col("wm"), window_ms, lateness_ms)
    )
