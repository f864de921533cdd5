"""Turning message and CSV text into readings (DataFrame level).

Messages carry ``urn,value,timestamp``; CSV lines carry ``urn,timestamp,value``.
Both are split at every comma with no quoting.  A message with fewer than three
fields (after trailing commas are dropped) cannot become a reading: it is
flagged with ``parse_error = 'too_few_fields'`` and can be set aside as a
quarantine table, or (strict mode) made to fail the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import lenient_double, lenient_long, split_fields, strict_double, strict_long, strip_line_ends

TOO_FEW_FIELDS = "too_few_fields"


def with_payload_fields(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_fields`` (the split payload) and ``parse_error``."""
    fields = split_fields(F.col(payload))
    return messages.withColumn("_fields", fields).withColumn(
        "parse_error", F.when(F.size("_fields") < 3, F.lit(TOO_FEW_FIELDS))
    )


def parse_messages(messages: DataFrame, keep=("seq", "queue", "correlation_id")) -> DataFrame:
    """One reading per message by the lenient rules, with a parse_error flag.

    A bad value becomes 0.0 and a bad timestamp 0; fields after the third are
    ignored; the urn is kept verbatim.  Messages with too few fields keep their
    row with null urn/value/ts_ms and ``parse_error = 'too_few_fields'``.
    """
    df = with_payload_fields(messages)
    ok = F.col("parse_error").isNull()
    f = F.col("_fields")
    return df.select(
        *keep,
        F.when(ok, F.get(f, 0)).alias("urn"),
        F.when(ok, lenient_double(F.get(f, 1))).alias("value"),
        F.when(ok, lenient_long(F.get(f, 2))).alias("ts_ms"),
        "parse_error",
    )


def parsed_readings(messages: DataFrame, keep=("seq", "queue", "correlation_id")) -> DataFrame:
    """Only the messages that become readings (urn, value, ts_ms plus ``keep``)."""
    return parse_messages(messages, keep).where(F.col("parse_error").isNull()).drop("parse_error")


def fail_on_short_messages(messages: DataFrame, keep=("seq",)) -> DataFrame:
    """Parse messages; the first message with fewer than three fields fails the job.

    ``raise_error`` runs inside the projection, so the failure surfaces on
    whichever executor meets the message and aborts the whole job.
    """
    df = with_payload_fields(messages)
    f = F.col("_fields")
    bad = F.raise_error(F.concat(F.lit("malformed message, fewer than three fields: seq="), F.col("seq").cast("string")))
    checked = df.withColumn("_check", F.when(F.col("parse_error").isNotNull(), bad))
    return checked.where(F.col("_check").isNull()).select(
        *keep,
        F.get(f, 0).alias("urn"),
        lenient_double(F.get(f, 1)).alias("value"),
        lenient_long(F.get(f, 2)).alias("ts_ms"),
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """The deliveries that cannot become readings, unchanged, with a reason."""
    cols = messages.columns
    return (
        with_payload_fields(messages)
        .where(F.col("parse_error").isNotNull())
        .select(*cols, F.col("parse_error").alias("reason"))
    )


def with_csv_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Classify CSV lines: ``_state`` is 'empty', 'good' or 'bad'; good lines get urn, ts_ms, value.

    One leading byte-order mark and one trailing carriage return are dropped;
    a line then empty is skipped.  A good line has at least three fields, an
    exact integer timestamp and a number (NaN and infinities allowed) as value.
    """
    cleaned = strip_line_ends(F.col(line))
    df = lines.withColumn("_clean", cleaned).withColumn("_fields", F.split("_clean", ",", -1))
    f = F.col("_fields")
    ts = strict_long(F.get(f, 1))
    value = strict_double(F.get(f, 2))
    state = (
        F.when(F.col("_clean") == "", F.lit("empty"))
        .when((F.size(f) >= 3) & ts.isNotNull() & value.isNotNull(), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    return (
        df.withColumn("_state", state)
        .withColumn("urn", F.when(F.col("_state") == "good", F.get(f, 0)))
        .withColumn("ts_ms", F.when(F.col("_state") == "good", ts))
        .withColumn("value", F.when(F.col("_state") == "good", value))
        .drop("_clean", "_fields")
    )


def ingest_csv_lines(lines: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """Readings from the good CSV lines (bad lines are left for the quarantine)."""
    return with_csv_fields(lines).where(F.col("_state") == "good").select(*keep, "urn", "ts_ms", "value")


def quarantine_csv_lines(lines: DataFrame, keep=("file_name", "line_no", "line")) -> DataFrame:
    """CSV lines that are neither readings nor empty, with their original text."""
    return with_csv_fields(lines).where(F.col("_state") == "bad").select(*keep)


def fail_on_bad_csv_lines(lines: DataFrame) -> DataFrame:
    """Readings from CSV lines, where a single malformed line fails the whole job."""
    df = with_csv_fields(lines)
    bad = F.raise_error(
        F.concat(F.lit("malformed CSV line: "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    )
    checked = df.withColumn("_check", F.when(F.col("_state") == "bad", bad))
    return checked.where(F.col("_check").isNull() & (F.col("_state") == "good")).select("urn", "ts_ms", "value")
