"""Time arithmetic on epoch-millisecond columns.

Device time is carried as ``ts_ms`` (epoch milliseconds, any 64-bit value).
All window and slot bounds are computed with integer arithmetic on that
column, so they do not depend on the session time zone and never overflow a
timestamp for the odd values devices send (zeroed clocks, seconds instead of
milliseconds, junk).  A Spark timestamp is derived only for display columns
and is null outside the range Spark can represent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Range of epoch milliseconds a Spark timestamp can hold (years 0001 to 9999).
_MIN_TS_MS = -62_135_596_800_000
_MAX_TS_MS = 253_402_300_799_999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts_ms, width_ms: int) -> Column:
    """Start of the epoch-aligned, half-open bucket of ``width_ms`` holding ``ts_ms``."""
    ts = _col(ts_ms)
    return F.try_subtract(ts, F.pmod(ts, F.lit(width_ms).cast("bigint")))


def bucket_end(start_ms, width_ms: int) -> Column:
    """Exclusive end of the bucket starting at ``start_ms`` (null if it overflows)."""
    return F.try_add(_col(start_ms), F.lit(width_ms).cast("bigint"))


def minute_slot(ts_ms) -> Column:
    """``ts_ms`` floored to its minute (non-negative remainder)."""
    return floor_to(ts_ms, MINUTE_MS)


def ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds as a timestamp, or null outside Spark's timestamp range."""
    m = _col(ms)
    return F.when(m.between(_MIN_TS_MS, _MAX_TS_MS), F.timestamp_millis(m))


def timestamp_to_ms(ts) -> Column:
    """Whole epoch milliseconds of a timestamp (truncating sub-millisecond digits)."""
    return F.unix_millis(_col(ts))


def zone_offset_ms(ts_ms, zone: str) -> Column:
    """Offset of ``zone`` from UTC, in ms, in force at the instant ``ts_ms``.

    ``from_utc_timestamp`` shifts an instant by the zone's offset at that
    instant; the difference of the two instants is the offset itself, which is
    independent of the session zone.  Instants outside Spark's timestamp range
    are clamped to its ends (where only the zone's fixed offset applies).
    """
    clamped = F.least(F.greatest(_col(ts_ms), F.lit(_MIN_TS_MS + DAY_MS)), F.lit(_MAX_TS_MS - DAY_MS))
    instant = F.timestamp_millis(clamped)
    return F.unix_millis(F.from_utc_timestamp(instant, zone)) - F.unix_millis(instant)


def floor_in_local_hour(ts_ms, minutes: int = 2, zone: str = "UTC") -> Column:
    """Move ``ts_ms`` back to the start of its ``minutes``-wide slot of the local hour.

    Slots restart at every local hour: the result is
    ``ts - (ts mod 60000) - (m mod N) * 60000`` where ``m`` is the minute of the
    hour of the instant in ``zone``.  Working from the instant (never through
    wall-clock fields) keeps it defined in repeated or skipped local hours and
    guarantees ``floored <= ts``.  ``N >= 60`` floors to the local hour.
    """
    if minutes < 1:
        raise ValueError(f"slot width must be at least one minute, got {minutes}")
    ts = _col(ts_ms)
    minute_start = floor_to(ts, MINUTE_MS)
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        local_minute_index = F.floor(minute_start / MINUTE_MS)
    else:
        local_minute_index = F.floor((minute_start + zone_offset_ms(ts, zone)) / MINUTE_MS)
    local_minute = F.pmod(local_minute_index, F.lit(60))
    step = F.pmod(local_minute, F.lit(minutes)).cast("bigint")
    return minute_start - step * MINUTE_MS


def utc_date(ts_ms) -> Column:
    """UTC calendar date of an epoch-millisecond instant (arithmetic, zone free)."""
    ms = _col(ts_ms)
    days = F.floor(ms / DAY_MS).cast("int")
    in_range = ms.between(_MIN_TS_MS, _MAX_TS_MS)
    return F.when(in_range, F.date_add(F.lit("1970-01-01").cast("date"), F.when(in_range, days)))


def utc_hour(ts_ms) -> Column:
    """UTC hour of day (0-23) of an epoch-millisecond instant."""
    return F.pmod(F.floor(_col(ts_ms) / HOUR_MS), F.lit(24)).cast("int")
