"""gaugeline: a Spark engine for IoT sensor readings.

Readings arrive as text messages from broker queues, as lines of batch CSV
exports, or as an archive of already parsed rows.  The package parses and
deduplicates them, aggregates them per device over tumbling event-time or
arrival-time windows, labels late data, profiles history by device and time
slot, and publishes results -- with the same DataFrame functions for tables
and Structured Streaming.

Layout:
  functions/  column expressions (parsing, flooring, text formats)
  operators/  DataFrame -> DataFrame building blocks (fold, dedupe, watermarks,
              profiles, quantiles, caller hooks)
  sources/    table and stream readers with fixed schemas
  plans/      the batch jobs, one function per result table
  streaming/  the streaming jobs and their sinks
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
