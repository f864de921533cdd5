"""Column expressions that turn message and CSV text into readings.

The rules follow the JVM's number parsers, which the message format was
designed around:

* a value is read like ``Double.parseDouble``: surrounding characters up to
  U+0020 are ignored; decimal or hexadecimal notation, an exponent, an
  ``f``/``d`` suffix, ``NaN`` and ``[+-]Infinity`` are accepted.  Other
  spellings (``nan``, ``inf``, ``infinity``), empty text and anything else are
  not numbers.
* a timestamp is read like ``Long.parseLong``: ``[+-]?[0-9]+`` exactly, no
  white space, within signed 64 bits.

Spark's ``try_cast`` is more lenient than both (it trims white space and
accepts ``nan``/``inf``), so each field is first checked against the exact
grammar and only then cast.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammar of a JVM floating-point literal, after trimming (ASCII digits only).
_DEC = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_HEX = r"0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
DOUBLE_PATTERN = r"\A[+-]?(?:NaN|Infinity|(?:" + _DEC + "|" + _HEX + r")[fFdD]?)\z"
LONG_PATTERN = r"\A[+-]?[0-9]+\z"
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def strict_double(text: Column) -> Column:
    """The double a JVM parser reads from ``text``, or null when it rejects it."""
    trimmed = F.regexp_replace(text, _EDGE_CONTROL, "")
    unsuffixed = F.regexp_replace(trimmed, r"[fFdD]\z", "")
    return F.when(trimmed.rlike(DOUBLE_PATTERN), unsuffixed.try_cast("double"))


def strict_long(text: Column) -> Column:
    """The long read from ``text`` when it is ``[+-]?[0-9]+`` within 64 bits, else null."""
    return F.when(text.rlike(LONG_PATTERN), text.try_cast("bigint"))


def lenient_double(text: Column) -> Column:
    """A value field as the message parser reads it: unparseable text becomes 0.0."""
    return F.coalesce(strict_double(text), F.lit(0.0))


def lenient_long(text: Column) -> Column:
    """A timestamp field as the message parser reads it: unparseable text becomes 0."""
    return F.coalesce(strict_long(text), F.lit(0).cast("bigint"))


def split_fields(text: Column) -> Column:
    """Split at every comma after dropping trailing commas (no quoting)."""
    return F.split(F.regexp_replace(text, r",+\z", ""), ",", -1)


def strip_line_ends(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(line, "\\A\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")
