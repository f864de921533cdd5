"""What a stream remembers of its windows: one current row for each that is still open.

A batch reads the rows of the days it touches and writes these days anew, so
its cost depends on the open windows of those days, not on how many batches
came before.  A small record per batch holds the largest device time so far
and, for each day, the batch that wrote its current rows.

A window closes when the largest device time passes its end by the allowed
lateness; the rows of the batch that closes it are the last to hold it.
Batch ``n`` reads only what the record of batch ``n - 1`` names and writes
folders of its own, so a batch that is repeated after a failure does the same
again.  Replaced rows are deleted one batch later, if this run of the stream
wrote them; those of earlier runs stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import DAY_MS

#: Day of windows before 1970, after 2100 or without a start: faulty clocks can't make a folder each.
OTHER_DAYS = -1
KEYS = ["urn", "window_start"]


def window_day() -> Column:
    """The number of a window's UTC day since 1970."""
    start = F.col("window_start")
    plausible = start.between(0, 47_482 * DAY_MS)
    return F.when(plausible, F.floor(start / F.lit(DAY_MS)).cast("int")).otherwise(F.lit(OTHER_DAYS))


def without(rows: DataFrame, others: DataFrame) -> DataFrame:
    """``rows`` of windows that ``others`` has none of."""
    found = others.select(*[F.col(k).alias(f"_o_{k}") for k in KEYS]).distinct()
    return rows.join(found, [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in KEYS], "left_anti")


@dataclass
class Step:
    """One batch: what was known before it, the days it rewrites, and the windows open in them (None: none)."""

    batch_id: int
    known: dict[int, int]
    top_before: int | None
    top: int | None
    days: set[int]
    open: DataFrame | None


@dataclass
class WindowState:
    """State under ``folder`` with the given ``columns`` per window; ``lateness_ms`` None: windows never close."""

    folder: str
    columns: str
    window_ms: int
    lateness_ms: int | None
    _made: set[tuple[int, int]] = field(default_factory=set)
    _replaced: set[tuple[int, int]] = field(default_factory=set)

    def closed_to(self, top: int | None) -> int | None:
        """Windows that start at or before this time are closed once ``top`` is the largest device time."""
        if top is None or self.lateness_ms is None:
            return None
        return top - self.lateness_ms - self.window_ms + 1

    def begin(self, batch: DataFrame, batch_id: int) -> Step:
        """Look up the windows that ``batch`` (with ``ts_ms`` and ``window_start``) may change or close."""
        spark = batch.sparkSession
        before, known = self._record(spark, batch_id - 1)
        found = batch.groupBy(window_day().alias("day")).agg(F.max("ts_ms").alias("top")).collect()
        top = max([t for t in (before, *(r.top for r in found)) if t is not None], default=None)
        closed, closed_before = self.closed_to(top), self.closed_to(before)
        days = {r.day for r in found}
        if closed != closed_before:
            days |= {d for d in known if d == OTHER_DAYS or d * DAY_MS <= closed}
        paths = [self._day(known[d], d) for d in sorted(days) if d in known]
        rows = None
        if paths:
            rows = spark.read.schema(f"urn string, window_start long, {self.columns}").parquet(*paths)
            if closed_before is not None:
                rows = rows.where(F.col("window_start") > closed_before)
        return Step(batch_id, known, before, top, days, rows)

    def finish(self, step: Step, changed: DataFrame, readings: DataFrame) -> DataFrame:
        """Store the windows ``changed`` by ``readings`` with the others of their days; return all, with ``revised``.

        Windows that this batch closes are among the returned rows for the last time.
        """
        spark = changed.sparkSession
        names = [*KEYS, *(c.split()[0] for c in self.columns.split(", "))]
        rows = changed.select(*names, F.lit(True).alias("revised"))
        if step.open is not None:
            kept = without(step.open, readings)
            rows = rows.unionByName(kept.select(*names, F.lit(False).alias("revised")))
        target = f"{self.folder}/rows/batch_id={step.batch_id}"
        new = not self._exists(spark, target)
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # few files per day when a batch touches many days, many tasks when it touches one
        buckets = max(1, parts // max(1, len(step.days)))
        spread = rows.withColumn("day", window_day()).repartition(parts, "day", F.pmod(F.xxhash64("urn"), F.lit(buckets)))
        spread.write.mode("overwrite").partitionBy("day").parquet(target)
        written = {d for d in step.days if self._exists(spark, self._day(step.batch_id, d))}
        closed = self.closed_to(step.top)
        known = {d: b for d, b in step.known.items() if d not in step.days} | {d: step.batch_id for d in written}
        if closed is not None:
            known = {d: b for d, b in known.items() if d == OTHER_DAYS or (d + 1) * DAY_MS - 1 > closed}
        record = spark.createDataFrame([(step.top, known)], "top long, days map<int, long>")
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/known/batch_id={step.batch_id}")
        if new:
            self._made |= {(d, step.batch_id) for d in written}
        self._delete_replaced(spark, known)
        return spark.read.schema(f"urn string, window_start long, {self.columns}, revised boolean, day int").parquet(target)

    def open_windows(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The windows still open after batch ``batch_id``, with their current rows."""
        top, known = self._record(spark, batch_id)
        if not known:
            return None
        paths = [self._day(b, d) for d, b in known.items()]
        rows = spark.read.schema(f"urn string, window_start long, {self.columns}").parquet(*paths)
        closed = self.closed_to(top)
        return rows if closed is None else rows.where(F.col("window_start") > closed)

    def _day(self, batch_id: int, day: int) -> str:
        return f"{self.folder}/rows/batch_id={batch_id}/day={day}"

    def _record(self, spark: SparkSession, batch_id: int) -> tuple[int | None, dict[int, int]]:
        if batch_id < 0:
            return None, {}
        row = spark.read.schema("top long, days map<int, long>").parquet(f"{self.folder}/known/batch_id={batch_id}").first()
        return row.top, row.days

    def _delete_replaced(self, spark: SparkSession, known: dict[int, int]) -> None:
        """Delete what the previous batch replaced: no repetition of this batch or a later one reads it."""
        for day, batch_id in self._replaced:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._day(batch_id, day))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._made -= self._replaced
        self._replaced = self._made - set(known.items())

    @staticmethod
    def _exists(spark: SparkSession, folder: str) -> bool:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
