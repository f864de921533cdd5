"""The integer mean's 32-bit sum for groups of any size.

A reading ``x`` changes the sum ``s`` to ``s + x``, cut toward zero and kept
within 32 bits; NaN sets it to 0.  Cutting rounds down above zero and up below
it, so what a run of readings does depends on the sum before it.  Two
functions enclose it, though, one that always rounds down and one that always
rounds up, and both are a shift kept between two limits.  They are exact
wherever the sum keeps its sign, and equal if all readings are whole numbers.

So a busy group takes three steps:

1. tasks sum up runs of bounded length as these two functions, in parallel;
2. the summaries are followed in order from the group's first sum, as the
   smallest and the largest sum possible, which marks the runs that these
   functions leave open: those in which the sum may cross zero;
3. where there are such runs, the summaries are followed once more, now with
   the readings of the marked runs in their place.

No task holds more than one run of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, ship_package
from .runs import group_text

LOW, HIGH = -(2**31), 2**31 - 1
RUN_ROWS = 10_000
#: Readings from here on fill the sum whatever it was.
_FILLS = 2.0**32
#: Readings closer to a whole number may be rounded to it when they are added to a large sum.
_NEAR_WHOLE = 2.0**-20

_LIMITS = ["down_shift", "down_low", "down_high", "up_shift", "up_low", "up_high", "exact_from", "exact_to"]


def int_step(s: int, x: float) -> int:
    """The sum after one reading."""
    total = s + x
    if math.isnan(total):
        return 0
    return math.trunc(max(float(LOW), min(float(HIGH), total)))


def _clamp(s: int, shift: int, low: int, high: int) -> int:
    return min(high, max(low, s + shift))


def _shifts(steps: np.ndarray) -> tuple[int, int, int]:
    """Whole-number steps, each kept within 32 bits, as one shift between two limits."""
    path = np.cumsum(steps)
    least, most = min(0, int(path.min())), max(0, int(path.max()))
    shift = int(path[-1])
    if most - least <= HIGH - LOW:
        return shift, LOW + shift - least, HIGH + shift - most
    low, high = LOW, HIGH
    for step in steps.tolist():
        low, high = _clamp(low, step, LOW, HIGH), _clamp(high, step, LOW, HIGH)
    return shift, low, high


def summarise(xs: np.ndarray) -> tuple[int, ...]:
    """What the readings ``xs`` do to any sum: both enclosing functions, and where they are exact.

    Rounding down is exact for sums of at least ``exact_from``, rounding up
    for sums of at most ``exact_to``.
    """
    fills = np.flatnonzero(~(np.abs(xs) < _FILLS))
    if len(fills):
        s = 0
        for x in xs[fills[-1]:].tolist():
            s = int_step(s, x)
        return 0, s, s, 0, s, s, LOW, HIGH
    down, up = np.floor(xs), np.ceil(xs)
    near = (down != up) & (np.minimum(xs - down, up - xs) < _NEAR_WHOLE)
    down, up = down.astype(np.int64), up.astype(np.int64)
    limits = (*_shifts(down), *_shifts(up))
    if (down == up).all():
        return *limits, LOW, HIGH
    exact_from, exact_to = HIGH + 1, LOW - 1
    if not near.any():
        # a sum that the upper limit has held back must not fall below zero either, and the reverse
        path = np.cumsum(down)
        if (np.maximum(np.maximum.accumulate(path), 0) - path <= HIGH).all():
            exact_from = -int(path.min())
        path = np.cumsum(up)
        if (path - np.minimum(np.minimum.accumulate(path), 0) <= -LOW).all():
            exact_to = -int(path.max())
    return *limits, exact_from, exact_to


def _summaries(run_rows: int):
    """Rows in order -> one summary for each run of a group, with the run's readings."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = batch["_part"].to_numpy()
            at, xs = batch["_at"].to_numpy(), batch["_x"].to_numpy(dtype=float)
            edges = np.flatnonzero(parts[1:] != parts[:-1]) + 1
            starts = [0, *edges.tolist(), len(parts)]
            cuts = [(i, min(i + run_rows, end)) for start, end in zip(starts, starts[1:]) for i in range(start, end, run_rows)]
            out = [(parts[i], at[i], *summarise(xs[i:j]), xs[i:j]) for i, j in cuts]
            yield pd.DataFrame(out, columns=["_part", "_at", *_LIMITS, "_xs"])

    return scan


def _open_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Summaries in order -> the runs that need their readings (no sum), and each group's last sum where it is certain."""
    part, least, most = None, 0, 0
    for batch in batches:
        out = []
        for name, at, start, *run in batch[["_part", "_at", "_start", *_LIMITS]].itertuples(index=False, name=None):
            if name != part:
                if part is not None and least == most:
                    out.append((part, None, least))
                part, least, most = name, start, start
            down, up, exact_from, exact_to = run[:3], run[3:6], run[6], run[7]
            if least >= exact_from:
                up = down
            elif most <= exact_to:
                down = up
            least, most = _clamp(least, *down), _clamp(most, *up)
            if down != up and least != most:
                out.append((name, at, None))
        yield _sums(out)
    if part is not None and least == most:
        yield _sums([(part, None, least)])


def _sums(rows: list) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["_part", "_at", "_sum"]).astype({"_at": "Int64", "_sum": "Int64"})


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Summaries in order, marked runs as single readings -> each group's last sum."""
    part, s = None, 0
    for batch in batches:
        out = []
        for name, start, single, x, *run in batch[["_part", "_start", "_single", "_x", *_LIMITS]].itertuples(index=False, name=None):
            if name != part:
                if part is not None:
                    out.append((part, None, s))
                part, s = name, start
            if single:
                s = int_step(s, x)
            else:
                s = _clamp(s, *(run[3:6] if s <= run[7] and s < run[6] else run[:3]))
        yield _sums(out)
    if part is not None:
        yield _sums([(part, None, s)])


def busy_sums(rows: DataFrame, keys, order, value: str, initial: DataFrame | None = None,
              run_rows: int = RUN_ROWS) -> DataFrame:
    """``keys`` and ``_total``: the sum of each group after all its readings in ``order``.

    ``initial`` (``keys`` and ``acc0``) holds the sums that groups start from; others start from 0.
    """
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [*keys, *order, value]
    ordered = rows.select(*columns).repartitionByRange(parts, *columns).sortWithinPartitions(*columns)
    numbered = ordered.select(group_text(keys).alias("_part"), F.monotonically_increasing_id().alias("_at"),
                              F.col(value).alias("_x"))
    limits = ", ".join(f"{c} long" for c in _LIMITS)
    # written down: the numbering follows sampled bounds, and the runs are read up to three times
    runs = numbered.mapInPandas(_summaries(run_rows), f"_part string, _at long, {limits}, _xs array<double>").checkpoint()
    if initial is None:
        runs = runs.withColumn("_start", F.lit(0).cast("long"))
    else:
        first = initial.select(group_text(keys).alias("_part"), F.col("acc0").cast("long").alias("_start"))
        runs = runs.join(first, "_part", "left").withColumn("_start", F.coalesce("_start", F.lit(0).cast("long")))

    def in_order(df: DataFrame, *by: str) -> DataFrame:
        return df.repartition(parts, "_part").sortWithinPartitions("_part", *by)

    schema = "_part string, _at long, _sum long"
    found = in_order(runs.drop("_xs"), "_at").mapInPandas(_open_runs, schema).checkpoint()
    marked = found.where(F.col("_sum").isNull()).select("_part", "_at", F.lit(True).alias("_single"))
    sums = found.where(F.col("_sum").isNotNull())
    if not marked.isEmpty():
        unsure = runs.join(sums, "_part", "left_anti").join(marked, ["_part", "_at"], "left")
        readings = F.when(F.col("_single"), F.col("_xs"))
        single = unsure.select("_part", "_at", "_start", F.coalesce("_single", F.lit(False)).alias("_single"), *_LIMITS,
                               F.posexplode_outer(readings).alias("_pos", "_x"))
        sums = sums.unionByName(in_order(single, "_at", "_pos").mapInPandas(_follow, schema))
    names = rows.select(*keys).distinct().withColumn("_part", group_text(keys))
    return names.join(sums, "_part").select(*keys, F.col("_sum").alias("_total"))
