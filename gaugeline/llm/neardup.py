"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Texts are weighted sets of five-word shingles; their similarity is the
probability Jaccard index, which ignores a text's length.  Signatures come
from Poisson processes: the shingles' arrivals are generated in order of time
and stop once they can no longer change the signature.

Equal texts are one class, so copies cost nothing.  Texts that share a band
are linked in two passes, and neither lists the pairs of a group:

1. each text is compared with the first text of its band group;
2. texts still apart from their group's main component are compared with all
   other components of the group, block by block; a block returns no more
   links than connect its texts.

Every link is verified on the whole texts.  Signatures only rule out pairs
that are four standard errors below the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .components import components
from .store import grouped_by_row, rows_with, stored
from .texthash import mix, shingles, words


@dataclass(frozen=True)
class Settings:
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 24
    rows: int = 6
    #: Groups are compared in blocks of this many texts.
    block: int = 500
    #: Signatures may understate a pair's similarity by this much (four standard errors).
    slack: float = 0.14


def weighted_shingles(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and how often each occurs."""
    return np.unique(shingles(words(text), size), return_counts=True)


def signature(items: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """ProbMinHash signature of a non-empty weighted set.

    Each item has a Poisson process whose rate is its weight; every arrival
    hits a random component, and a component keeps the item that hit it first.
    Items whose last arrival lies beyond every component's first hit stop.
    """
    first, owner = np.full(length, np.inf), np.zeros(length, np.uint64)
    time, drawn, last = np.zeros(len(items)), 0, np.inf
    while len(items):
        count = max(1, min(64, length * 8 // len(items)))
        turn = np.arange(drawn + 1, drawn + count + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
        bits = mix(items[:, None] + turn)
        # the upper 40 bits give the waiting time, the lower 24 the component
        gaps = np.log(((bits >> np.uint64(24)).astype(np.float64) + 0.5) * 2.0**-40) / -weights[:, None]
        gaps[:, 0] += time
        arrivals = np.cumsum(gaps, axis=1) if count > 1 else gaps
        row, column = np.nonzero(arrivals < last)
        when = arrivals[row, column]
        hit = ((bits[row, column] & np.uint64(0xFFFFFF)) * np.uint64(length) >> np.uint64(24)).astype(np.int64)
        np.minimum.at(first, hit, when)
        won = when == first[hit]
        owner[hit[won]] = items[row[won]]
        last, time = first.max(), arrivals[:, -1]
        active = time < last
        items, weights, time = items[active], weights[active], time[active]
        drawn += count
    return owner


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard index of two weighted sets.

    The sum over shared items d of 1 / sum over items e of max(a_e / a_d, b_e / b_d).
    """
    _, own, other = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(own):
        return 0.0
    wa, wb = a[1][own].astype(float), b[1][other].astype(float)
    only_a, only_b = a[1].sum() - wa.sum(), b[1].sum() - wb.sum()
    ratio = wa / wb
    order = np.argsort(ratio, kind="stable")
    wa, wb, ratio = wa[order], wb[order], ratio[order]
    # items with a larger ratio take a's side of the maximum, the others b's
    above = wa.sum() - np.cumsum(wa) + wa
    below = np.cumsum(wb) - wb
    return float((1 / ((above + only_a) / wa + (below + only_b) / wb)).sum())


def sketch(texts: DataFrame, settings: Settings) -> DataFrame:
    """``(id, h1, h2, bands array<bigint>, marks binary)`` of every text.

    ``h1`` and ``h2`` pass through.  ``marks`` holds one byte of each signature
    component.  A text without words has no bands.  Texts are unpacked one by
    one, so a task holds those of a batch once.
    """
    bands, rows, size = settings.bands, settings.rows, settings.shingle_words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            found, marks = [], []
            for text in batch["text"]:
                items, times = weighted_shingles(text.as_py(), size)
                own = signature(items, times, bands * rows)
                band = shingles_of_rows(own.reshape(bands, rows), salt) if len(items) else own[:0]
                found.append(band.view(np.int64))
                marks.append((own >> np.uint64(40)).astype(np.uint8).tobytes())
            columns = [batch["id"], batch["h1"], batch["h2"], pa.array(found, pa.list_(pa.int64())), pa.array(marks, pa.binary())]
            yield pa.record_batch(columns, names=["id", "h1", "h2", "bands", "marks"])

    schema = "id bigint, h1 bigint, h2 bigint, bands array<bigint>, marks binary"
    return texts.select("id", "h1", "h2", "text").mapInArrow(run, schema)


def shingles_of_rows(parts: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """One hash for each band from its signature components and its number."""
    total = salt
    for column in parts.T:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total


def verified(pairs: DataFrame, texts: DataFrame, settings: Settings) -> DataFrame:
    """The pairs ``(a, b)`` whose whole texts are similar enough."""
    size, least = settings.shingle_words, settings.similarity
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(batch["b"].to_pylist(), batch["text_a"], batch["text_b"], strict=True):
                if b != last:
                    last, other = b, weighted_shingles(text_b.as_py(), size)
                keep.append(probability_jaccard(weighted_shingles(text_a.as_py(), size), other) >= least)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").mapInArrow(check, "a bigint, b bigint")


def _dealt(members: DataFrame, block: int) -> DataFrame:
    """Deal each band group to blocks in which texts of different components meet.

    ``members`` has ``band``, ``id`` and ``component``.  Groups with one
    component are left out.  Every text is a target in its own block; texts
    outside the main component are also probes, sent to all target blocks.
    """
    main = members.groupBy("band").agg(
        F.min("component").alias("main"), F.max("component").alias("_far"), F.count("*").alias("n")
    )
    rows = members.join(main.where("main <> _far").drop("_far"), "band")
    outer = rows.where("component <> main").groupBy("band").agg(F.count("*").alias("k"))
    rows = rows.join(outer, "band")
    rows = rows.withColumns({f"{c}_blocks": F.ceil(F.col(c) / block).cast("int") for c in ("n", "k")})

    def placed(df: DataFrame, probe: bool) -> DataFrame:
        own, other = ("k", "n") if probe else ("n", "k")
        spots = {own: F.pmod(F.hash("id"), F.col(f"{own}_blocks")), other: F.explode(F.expr(f"sequence(0, {other}_blocks - 1)"))}
        return df.select(*members.columns, F.lit(probe).alias("probe"), spots["n"].alias("t"), spots["k"].alias("p"))

    return placed(rows, False).unionByName(placed(rows.where("component <> main"), True))


def _alike(marks: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Estimated similarity from one-byte marks, which agree by chance once in 256."""
    return ((marks == mark).mean(axis=1) - 1 / 256) * 256 / 255


def similar_to(one: tuple, others: list[tuple], least: float) -> np.ndarray:
    """Which of ``others`` reach the similarity with ``one``."""
    sizes = np.array([len(x[0]) for x in others])
    flat = np.concatenate([x[0] for x in others])
    at = np.minimum(np.searchsorted(one[0], flat), len(one[0]) - 1)
    shared = np.add.reduceat((one[0][at] == flat).astype(np.int64), np.cumsum(sizes) - sizes)
    similar = shared / (len(one[0]) + sizes - shared) >= least
    # without repeated shingles this is the probability Jaccard index already
    once = one[1].max() == 1
    for i, other in enumerate(others):
        if not once or other[1].max() > 1:
            similar[i] = probability_jaccard(one, other) >= least
    return similar


def _across(members: DataFrame, texts: DataFrame, settings: Settings) -> DataFrame:
    """Links between the components of each band group.

    ``members`` has (band, id, marks, component).  Only texts whose marks
    leave a partner possible are fetched and compared.
    """
    cut, least, size = settings.similarity - settings.slack, settings.similarity, settings.shingle_words

    def possible(batch: pd.DataFrame) -> pd.DataFrame:
        probe, group = batch["probe"].to_numpy(), batch["component"].to_numpy()
        marks = np.frombuffer(b"".join(batch["marks"]), np.uint8).reshape(len(batch), -1)
        goals, met = np.flatnonzero(~probe), np.zeros(len(batch), bool)
        for i in np.flatnonzero(probe):
            near = goals[(group[goals] != group[i]) & (_alike(marks[goals], marks[i]) >= cut)]
            met[near] = True
            met[i] |= len(near) > 0
        return batch.loc[met, ["band", "id"]]

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        probe, ids = batch["probe"].to_numpy(), batch["id"].to_numpy()
        marks = np.frombuffer(b"".join(batch["marks"]), np.uint8).reshape(len(batch), -1)
        sets = [weighted_shingles(t, size) for t in batch["text"]]
        _, part = np.unique(batch["component"].to_numpy(), return_inverse=True)
        goals, label, found = np.flatnonzero(~probe), np.arange(part.max() + 1), []
        for i in np.flatnonzero(probe):
            near = goals[(label[part[goals]] != label[part[i]]) & (_alike(marks[goals], marks[i]) >= cut)]
            if len(near):
                near = near[similar_to(sets[i], [sets[j] for j in near], least)]
            joined, first = np.unique(label[part[near]], return_index=True)
            found += [(ids[i], ids[j]) for j in near[first]]
            label[np.isin(label, joined)] = label[part[i]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    rows = stored(members, "apart")
    block = ["band", "t", "p"]
    left = _dealt(rows, settings.block).groupBy(block).applyInPandas(possible, "band bigint, id bigint").distinct()
    rows = rows.join(stored(left, "possible"), ["band", "id"]).join(texts, "id")
    return _dealt(stored(rows, "compared"), settings.block).groupBy(block).applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Group of every document: ``(doc_id, group_id, kept)``.

    A group is named by its smallest ``doc_id``, which is the one kept.  Equal
    texts, empty ones included, are in one group.  A null text, and a text
    without words that equals no other, is a group of its own.  Where a
    ``doc_id`` is null or repeated, each of its rows counts as a document
    (:func:`grouped_by_row`).  Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    return grouped_by_row(docs.select("doc_id", "text"), "doc_id", "group_id", lambda rows: _groups(rows, settings))


def _groups(docs: DataFrame, settings: Settings) -> DataFrame:
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("text IS NOT NULL")
    prints = {"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(7), "text")}
    every = stored(sketch(texts.withColumns(prints), settings), "sketches")
    classes = stored(every.groupBy("h1", "h2").agg(F.min("id").alias("id")), "classes")
    members = every.select(F.col("id").alias("doc_id"), "h1", "h2").join(classes, ["h1", "h2"]).select("doc_id", "id")
    sketches = every.join(classes.select("id"), "id", "left_semi")

    rows = sketches.select("id", F.explode("bands").alias("band"))
    groups = rows.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stored(rows.join(groups, "band"), "shared")
    alike = stored(shared.select("id").distinct(), "alike")
    texts = stored(rows_with(texts, alike, "id"), "texts")
    marks = sketches.select("id", "marks").join(alike, "id")
    pairs = shared.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    links = stored(verified(pairs, texts, settings), "links")
    found = components(links)
    placed = marks.join(found, "id", "left").select("id", "marks", F.coalesce("component_id", "id").alias("component"))
    apart = shared.select("band", "id").join(placed, "id")
    found = components(links.unionByName(stored(_across(apart, texts, settings), "links")))
    grouped = members.join(found, "id", "left").select("doc_id", F.coalesce("component_id", "id").alias("group_id"))
    alone = docs.where("text IS NULL").select("doc_id", F.col("doc_id").alias("group_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("group_id"))
