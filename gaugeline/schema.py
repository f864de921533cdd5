"""Fixed schemas of the engine's inputs and outputs.

A reading is one point of a per-device time series: the device urn (opaque
text), a double value and the device time in epoch milliseconds.  ``seq`` is
the arrival order; it decides order-dependent aggregates.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

READING = StructType(
    [
        StructField("urn", StringType()),
        StructField("value", DoubleType()),
        StructField("ts_ms", LongType()),
    ]
)

# One delivery from a broker queue, as landed by the message source.
MESSAGE = StructType(
    [
        StructField("seq", LongType()),
        StructField("queue", StringType()),
        StructField("correlation_id", StringType()),
        StructField("redelivered", BooleanType()),
        StructField("payload", StringType()),
        StructField("arrival_time", TimestampType()),
    ]
)

# One line of one batch CSV file.
EXPORT_LINE = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# A stored, already parsed reading.
ARCHIVED_READING = StructType(
    [
        StructField("seq", LongType()),
        StructField("correlation_id", StringType()),
        StructField("urn", StringType()),
        StructField("value", DoubleType()),
        StructField("ts_ms", LongType()),
        StructField("arrival_time", TimestampType()),
    ]
)

# The typed three-column CSV layout: urn, timestamp, value.
CSV_READING = StructType(
    [
        StructField("urn", StringType()),
        StructField("ts_ms", LongType()),
        StructField("value", DoubleType()),
    ]
)

# An outbound message: exchange, routing key and UTF-8 body.
OUTBOUND = StructType(
    [
        StructField("exchange", StringType()),
        StructField("routing_key", StringType()),
        StructField("body", BinaryType()),
    ]
)
