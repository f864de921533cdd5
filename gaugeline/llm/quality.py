"""Document quality by random-indexing word vectors and a small calibrated network.

Every word has a fixed sparse random index vector.  Its word vector is the sum
of the index vectors of its neighbours over the whole corpus, added up by
Spark.  A document is the mean and the spread of its words' vectors; a
two-layer network turns that into a probability, scaled by a temperature
fitted on documents it was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .store import bounded_sample
from .texthash import mix, tokens


@dataclass(frozen=True)
class Settings:
    #: Words are hashed to this many vectors of this many dimensions.
    buckets: int = 8192
    dimensions: int = 32
    #: At most about this many labelled documents of each label are used for fitting.
    sample: int = 6000
    hidden: int = 32
    rounds: int = 60
    #: Documents below this score are rejected by a filter; the highest that keeps 99 % of clean documents.
    cutoff: float = 0.2


def _index(word: np.ndarray, dimensions: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two non-zero places of each word's index vector, with their signs."""
    bits = mix(word ^ np.uint64(0x5851F42D4C957F2D)).astype(np.int64)
    return [((bits >> s & 0xFFFF) % dimensions, 1.0 - 2.0 * (bits >> (s + 16) & 1)) for s in (0, 24)]


def word_vectors(docs: DataFrame, settings: Settings = Settings()) -> np.ndarray:
    """Vectors of all word buckets from the neighbours of every word in ``docs``.

    Each task adds up its own texts in one table of fixed size; Spark sums the
    tables by bucket.  Rows are scaled to length one.
    """
    ship_package(docs.sparkSession)
    size, dims = settings.buckets, settings.dimensions
    names = [f"v{i}" for i in range(dims)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * dims)

        def add(parts: list[np.ndarray]) -> None:
            if not parts:
                return
            word = np.concatenate(parts)
            text = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
            cell = (word % np.uint64(size)).astype(np.int64) * dims
            for place, sign in _index(word, dims):
                for step in (1, 2):
                    near = text[step:] == text[:-step]
                    for own, other in ((slice(step, None), slice(None, -step)), (slice(None, -step), slice(step, None))):
                        at = (cell[own] + place[other])[near]
                        total[:] += np.bincount(at, weights=sign[other][near], minlength=size * dims)

        waiting, held = [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(tokens(text.as_py()))
                held += len(waiting[-1])
                if held > 500_000:
                    add(waiting)
                    waiting, held = [], 0
        add(waiting)
        table = total.reshape(size, dims)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch([*map(pa.array, table[used].T), pa.array(used)], names=[*names, "bucket"])

    schema = ", ".join(f"{n} double" for n in names) + ", bucket bigint"
    parts = docs.select("text").where("text IS NOT NULL").mapInArrow(add_up, schema)
    summed = parts.groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    vectors = np.zeros((size, dims), np.float32)
    if summed.num_rows:
        vectors[summed["bucket"].to_numpy()] = np.column_stack([summed[n].to_numpy() for n in names])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of a text; zeros for a text without words."""
    word = tokens(text) if text else ()
    if not len(word):
        return np.zeros(2 * vectors.shape[1], np.float32)
    bucket, times = np.unique(word % np.uint64(len(vectors)), return_counts=True)
    own, share = vectors[bucket.astype(np.int64)], (times / len(word)).astype(np.float32)
    mean = share @ own
    return np.concatenate((mean, np.sqrt(np.maximum(share @ own**2 - mean**2, 0))))


@dataclass
class Network:
    shift: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.shift) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, settings: Settings, prior: float | None = None) -> Network:
    """Train by Adam on four fifths of the rows and fit the temperature on the rest.

    ``prior`` is the share of label 1 in the population, where the sample's
    own share differs.  With one label only, every text gets that label's
    share (0.5 without any rows).
    """
    width, mean = x.shape[1], float(y.mean()) if len(y) else 0.5
    prior = mean if prior is None else prior
    none = np.zeros((width, 1)), np.zeros(1), np.zeros(1), float(np.log((prior + 1e-3) / (1 - prior + 1e-3)))
    if len(np.unique(y)) < 2 or len(y) < 10:
        return Network(np.zeros(width), np.ones(width), none)
    rng = np.random.default_rng(7)
    order = rng.permutation(len(y))
    rest, own = order[: len(y) // 5], order[len(y) // 5 :]
    weight = np.where(y == 1, prior / mean, (1 - prior) / (1 - mean))
    net = Network(x[own].mean(axis=0), x[own].std(axis=0) + 1e-3, none)
    parts = [rng.normal(0, np.sqrt(2 / width), (width, settings.hidden)), np.zeros(settings.hidden)]
    parts += [rng.normal(0, np.sqrt(1 / settings.hidden), settings.hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    scaled, step = (x - net.shift) / net.scale, 0
    for _ in range(settings.rounds):
        rng.shuffle(own)
        for at in range(0, len(own), 128):
            rows = own[at : at + 128]
            inner = np.maximum(scaled[rows] @ parts[0] + parts[1], 0)
            guess = 1 / (1 + np.exp(-np.clip(inner @ parts[2] + parts[3], -30, 30)))
            miss = (guess - y[rows]) * weight[rows] / len(rows)
            back = np.outer(miss, parts[2]) * (inner > 0)
            slopes = [scaled[rows].T @ back + 1e-4 * parts[0], back.sum(axis=0), inner.T @ miss, miss.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                parts[i] -= 0.003 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    net.layers = parts[0], parts[1], parts[2], float(parts[3][0])
    raw, choices = net.raw(x[rest]), np.geomspace(0.25, 8, 41)
    loss = [np.mean(weight[rest] * np.logaddexp(0, np.where(y[rest] == 1, -raw, raw) / t)) for t in choices]
    net.temperature = float(choices[int(np.argmin(loss))])
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def fit_quality(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> QualityModel:
    """Word vectors from all of ``docs``, the network from a bounded sample of labelled ones.

    Null texts and null labels are left out.
    """
    vectors = word_vectors(docs, settings)
    marks = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = {r[0]: r[1] for r in marks.groupBy("quality").count().collect()}
    # a bounded sample, so the documents stay where they are
    chosen = bounded_sample(marks, "quality", "doc_id", settings.sample)
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pooled(t.as_py(), vectors) for t in batch["text"]]
            yield pa.record_batch([pa.array(found, pa.list_(pa.float32())), batch["quality"].cast(pa.int32())], names=["x", "y"])

    table = rows.mapInArrow(extract, "x array<float>, y int").toArrow()
    x = np.array([r.values.to_numpy() for r in table["x"]], np.float64).reshape(-1, 2 * settings.dimensions)
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return QualityModel(vectors, fit_network(x, table["y"].to_numpy().astype(int), settings, prior))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of ``docs`` with ``score``, the probability of good quality.

    Null and empty texts are scored as texts without words.  A column named
    ``score`` is replaced; all others are kept.
    """
    ship_package(docs.sparkSession)
    vectors, network = model.vectors, model.network

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [pooled(t.as_py(), vectors) for t in batch]
            yield pa.array(network.probability(np.array(found)) if found else [], pa.float64())

    return docs.withColumn("score", score("text"))
