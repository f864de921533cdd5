"""Command line: run a batch job, the CSV batch profile, or a streaming job.

    python -m gaugeline run NAME --tables FOLDER --out PATH [--show N]
    python -m gaugeline profile CSV_PATH [--minutes 1] [--figures] [--out PATH]
    python -m gaugeline stream JOB --source PATH --out PATH --checkpoint PATH [--once] [--publish EXCHANGE]

``run`` writes the result of one batch job over the tables in FOLDER as
parquet.  ``profile`` reads headerless ``urn,timestamp,value`` CSV files
(one malformed line fails the run), prints the distinct device, slot and
device-slot counts and a line for each slot (with ``--figures``, its
statistics), and optionally writes the statistics.  ``stream`` starts a
streaming job over landed message files, or CSV files for ``csv``, and runs
until stopped (or, with ``--once``, over what is available).  The ``etl-`` jobs
need an exchange to publish to.
"""

from __future__ import annotations

import argparse
import sys
import time

from .session import build_session


def _batch_jobs():
    from .plans import archive, csv, devices, events, history, messages

    jobs = {}
    for module in (messages, archive, csv, events, devices, history):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "folder"):
                    jobs[name] = fn
    return jobs


def _profile(spark, path: str, minutes: int, figures: bool, out: str | None) -> None:
    from pyspark.sql import functions as F

    from .functions.text import printed_zero_line
    from .functions.timefns import floor_in_local_hour
    from .operators.profile import distinct_counts, slot_summary
    from .sources.csvfiles import scan_csv

    start = time.time()
    readings = scan_csv(spark, path).withColumn("slot", floor_in_local_hour("ts_ms", minutes))
    readings = readings.persist()
    counts = distinct_counts(readings).first()
    print(f"devices={counts.devices} slots={counts.slots} device_slots={counts.device_slots}")
    summary = slot_summary(readings)
    if out:
        summary.write.mode("overwrite").parquet(out)
    line = F.to_json(F.struct("*")) if figures else printed_zero_line("urn", "slot")
    for row in summary.select(line.alias("line")).toLocalIterator():
        print(row.line)
    readings.unpersist()
    print(f"elapsed_ms={int((time.time() - start) * 1000)}", file=sys.stderr)


STREAMS = (
    "landing", "quarantine", "dedupe", "listen", "event-average", "arrival-average", "running-average", "latest-reading",
    "etl-average", "etl-mean", "etl-int-mean", "csv",
)


def _start_stream(spark, job: str, source: str, out: str, checkpoint: str, once: bool, exchange: str | None):
    """Start one of ``STREAMS``; with ``exchange``, results are published to ``<out>/published`` as well."""
    from .streaming import jobs as J
    from .streaming.sinks import FilePublisher

    trigger = {"availableNow": True} if once else {"processingTime": "10 seconds"}
    publisher = FilePublisher(f"{out}/published", exchange) if exchange else None
    plain = {
        "landing": J.start_landing, "quarantine": J.start_quarantine, "dedupe": J.start_dedupe, "csv": J.start_csv_ingest,
        "running-average": J.start_running_average, "latest-reading": J.start_latest_reading,
    }
    if job in plain:
        return plain[job](spark, source, out, checkpoint, trigger=trigger)
    if job == "listen":
        return J.start_listen(spark, source, f"{out}/readings", f"{out}/printed", checkpoint, publisher=publisher, trigger=trigger)
    settings = {
        "event-average": {},
        "arrival-average": {"window_ms": J.TEN_SECONDS_MS, "time": "arrival"},
        "etl-average": {"require_sink": True},
        "etl-mean": {"require_sink": True, "kind": "mean"},
        "etl-int-mean": {"require_sink": True, "kind": "int_mean"},
    }[job]
    return J.start_window_average(
        spark, source, out, checkpoint, printed=f"{out}/printed", publisher=publisher, trigger=trigger, **settings)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="gaugeline")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one batch job over a folder of tables")
    run.add_argument("name")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--show", type=int, default=0)
    prof = sub.add_parser("profile", help="profile batch CSV files per device and slot")
    prof.add_argument("path")
    prof.add_argument("--minutes", type=int, default=1)
    prof.add_argument("--figures", action="store_true")
    prof.add_argument("--out")
    st = sub.add_parser("stream", help="start a streaming job over landed message files")
    st.add_argument("job", choices=STREAMS)
    st.add_argument("--source", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--once", action="store_true")
    st.add_argument("--publish", metavar="EXCHANGE")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "run":
        jobs = _batch_jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; known: {', '.join(sorted(jobs))}")
        df = jobs[args.name](spark, args.tables)
        df.write.mode("overwrite").parquet(args.out)
        if args.show:
            spark.read.parquet(args.out).show(args.show, truncate=False)
        return 0
    if args.command == "profile":
        _profile(spark, args.path, args.minutes, args.figures, args.out)
        return 0
    from .streaming import jobs as J

    J.await_all(_start_stream(spark, args.job, args.source, args.out, args.checkpoint, args.once, args.publish))
    return 0


if __name__ == "__main__":
    sys.exit(main())
