"""Quality rules with thresholds that adapt to each language and source.

Fixed base rules catch texts that are too short or mostly repetition.  The
other signals are judged against fences taken from mergeable quantile
sketches of each language and source, so a source with unusual but regular
texts is not rejected for its style.  Sketches of small groups are replaced
by their language's, and those of small languages by the whole table's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .store import stored
from .texthash import code_points, runs, shingles, span_hashes

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = ", ".join(f"{c} bigint" for c in COUNTS)
WINDOW = 5

#: Signals compared with their group's fences, per word so that long texts are not penalised.
SIGNALS = {
    "symbol_rate": "try_divide(n_symbols, n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "dup_line_rate": "try_divide(n_dup_lines, n_words)",
    "repeat_rate": "try_divide(n_repeat_words, n_words)",
}


@dataclass(frozen=True)
class Settings:
    least_words: int = 10
    most_repeated_percent: int = 20
    #: Groups with fewer documents use the sketch of the next larger group.
    least_documents: int = 200
    #: Distance from the quartiles, in widths between the outer and the middle quantile.
    reach: float = 4.0
    #: Smallest width for each signal, so that a constant signal has no zero-width fence.
    floors: tuple[float, ...] = (0.05, 0.5, 0.02, 0.05)


def count_text(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and words in repeated five-word windows."""
    if not text:
        return 0, 0, 0, 0, 0
    codes = code_points(text)
    starts, ends = runs((codes != 32) & ((codes < 9) | (codes > 13)))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    repeated = 0
    if len(starts) >= WINDOW:
        windows = shingles(span_hashes(codes, starts, ends), WINDOW)
        _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[place] > 1)
        cover = np.zeros(len(starts) + 1, np.int64)
        np.add.at(cover, again, 1)
        np.add.at(cover, again + WINDOW, -1)
        repeated = int((np.cumsum(cover)[:-1] > 0).sum())
    return len(starts), int((ends - starts).sum()), symbols, len(lines) - len(set(lines)), repeated


def text_counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([count_text(t) for t in batch], columns=list(COUNTS))


def fences(measured: DataFrame, settings: Settings) -> DataFrame:
    """Lower and upper fence of every signal for each language and source.

    One sketch per group is built in a single pass; larger groups merge the
    sketches of their parts.
    """
    sketch = {s: F.kll_sketch_agg_double(s, F.lit(400)) for s in SIGNALS}
    merge = {s: F.kll_merge_agg_double(s, F.lit(400)) for s in SIGNALS}
    count = F.count("*").alias("documents")
    groups = stored(measured.groupBy("lang", "source").agg(count, *[sketch[s].alias(s) for s in SIGNALS]), "sketches")
    total = F.sum("documents").alias("documents")
    by_lang = groups.groupBy("lang").agg(total, *[merge[s].alias(s) for s in SIGNALS])
    overall = groups.agg(total, *[merge[s].alias(s) for s in SIGNALS])

    def named(df: DataFrame, tag: str) -> DataFrame:
        return df.select(*[c for c in ("lang", "source") if c in df.columns], F.struct("documents", *SIGNALS).alias(tag))

    own, wide, widest = named(groups, "own"), named(by_lang, "wide"), named(overall, "widest")
    joined = own.alias("o").join(wide.alias("w"), F.col("o.lang").eqNullSafe(F.col("w.lang")), "left")
    joined = joined.select("o.lang", "o.source", "own", "wide").join(F.broadcast(widest), how="left")
    large = lambda tag: F.col(f"{tag}.documents") >= settings.least_documents
    base = joined.select(
        "lang", "source", F.when(large("own"), F.col("own")).when(large("wide"), F.col("wide")).otherwise(F.col("widest")).alias("k")
    )
    columns = []
    for signal, floor in zip(SIGNALS, settings.floors, strict=True):
        at = lambda q, s=signal: F.kll_sketch_get_quantile_double(F.col(f"k.{s}"), F.lit(q))
        low, middle, high = at(0.1), at(0.5), at(0.9)
        columns += [
            (low - settings.reach * F.greatest(middle - low, F.lit(floor))).alias(f"{signal}_low"),
            (high + settings.reach * F.greatest(high - middle, F.lit(floor))).alias(f"{signal}_high"),
        ]
    return base.select("lang", "source", *columns)


def judge_quality(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``doc_id``, the five counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    Null ``lang`` and ``source`` values form groups of their own.  A null or
    empty text has no words and fails the base rules.  Other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    counted = docs.select("doc_id", "lang", "source", F.pandas_udf(text_counts, SCHEMA)("text").alias("c"))
    failed = (F.col("n_words") < settings.least_words) | (
        100 * F.col("n_repeat_words") > settings.most_repeated_percent * F.col("n_words")
    )
    counted = counted.select("doc_id", "lang", "source", "c.*").withColumn("base_failed", failed)
    counted = stored(counted, "counts")
    measured = counted.where("NOT base_failed").select("lang", "source", *[F.expr(v).alias(k) for k, v in SIGNALS.items()])
    # one row for each language and source; Spark broadcasts it only if it is small
    limits = stored(fences(measured, settings), "fences").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    inside = F.lit(True)
    for name, signal in SIGNALS.items():
        inside &= F.expr(signal).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    return counted.join(limits, same, "left").select("doc_id", *COUNTS, "base_failed", kept.alias("kept"))
