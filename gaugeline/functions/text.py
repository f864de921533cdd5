"""Text forms of a reading: the outbound message and the printed line.

* Outbound message ``urn,value,ts_ms``: the value with exactly six decimals
  (``%f`` rounding half away from zero from the shortest decimal form),
  ``NaN``/``Infinity``/``-Infinity`` when not finite, and the timestamp as a
  plain integer.  Bodies are UTF-8.
* Printed line ``SensorData{urn='…', value=…, time=…}``: the value in its
  shortest round-trip form (``3.0E9``, ``21.5``) and the instant, truncated to
  the second, as ``EEE MMM dd HH:mm:ss 'UTC' yyyy`` in UTC.

Both are built from JVM string functions; the time zone is explicit, so the
output does not depend on the session's zone or locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timefns import ms_to_timestamp



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_body(urn, value, ts_ms) -> Column:
    """``urn,value,ts_ms`` with the value written to six decimals."""
    return F.format_string("%s,%f,%d", _col(urn), _col(value), _col(ts_ms))


def message_bytes(urn, value, ts_ms) -> Column:
    """The outbound message body as UTF-8 bytes."""
    return F.encode(message_body(urn, value, ts_ms), "UTF-8")


def utc_print_time(ts_ms) -> Column:
    """Calendar text of an epoch-millisecond instant in UTC, e.g. ``Mon Jan 01 00:00:07 UTC 2024``."""
    wall_clock = F.convert_timezone(None, F.lit("UTC"), ms_to_timestamp(ts_ms))
    # Formatting a wall-clock time passes through the session zone, where the hour may not exist;
    # only the date is formatted, and the hour is taken from the time's own text.
    day = F.to_date(wall_clock)
    time = F.regexp_extract(wall_clock.cast("string"), r" (\d\d:\d\d:\d\d)", 1)
    return F.concat(F.date_format(day, "EEE MMM dd "), time, F.date_format(day, " 'UTC' yyyy"))


def printed_line(urn, value, ts_ms) -> Column:
    """``SensorData{urn='<urn>', value=<v>, time=<date>}`` for one reading."""
    return F.concat(
        F.lit("SensorData{urn='"),
        _col(urn),
        F.lit("', value="),
        _col(value).cast("string"),
        F.lit(", time="),
        utc_print_time(ts_ms),
        F.lit("}"),
    )


def printed_zero_line(urn, slot_ms) -> Column:
    """The batch profile's printed row: the slot's time and a value left at zero."""
    return F.concat(
        F.lit("SensorData{urn='"),
        _col(urn),
        F.lit("', value=0.0, time="),
        utc_print_time(slot_ms),
        F.lit("}"),
    )
