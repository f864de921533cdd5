"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

One weight vector is shared by all grades and ordered thresholds separate
them: ``P(grade >= k) = sigmoid(w.x - threshold_k)``.  The expected severity
is the sum of these probabilities.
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
from .texthash import WORD, character_classes, code_points, runs, span_hashes

STEM = 4


@dataclass(frozen=True)
class Settings:
    #: At most about this many labelled documents of each label are used for fitting.
    sample: int = 6000
    #: A feature must occur in this many sampled documents.
    least_documents: int = 3
    #: Its share of toxic documents must differ from the average by this many standard errors.
    least_signal: float = 3.0
    penalty: float = 1e-4
    rounds: int = 400
    #: Documents at or above this expected severity are toxic.
    cutoff: float = 0.5


def features(text: str) -> np.ndarray:
    """Distinct hashes of the lower-cased words and of the first letters of longer words."""
    codes = code_points(text.lower())
    starts, ends = runs(character_classes()[codes] == WORD)
    long = starts[ends - starts > STEM]
    stems = span_hashes(codes, long, long + STEM) ^ np.uint64(1)
    return np.unique(np.concatenate((span_hashes(codes, starts, ends), stems))).view(np.int64)


def severity_grades(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, width: int) -> np.ndarray:
    """Grades from toxic marks: 0 for clean, 1 to 3 by the number of telling features.

    A feature is telling if at least 95 in 100 of its documents are toxic and
    it occurs in five or more.  Toxic documents are cut into thirds.
    """
    seen = np.bincount(columns, minlength=width)
    bad = np.bincount(columns, weights=toxic[rows], minlength=width)
    telling = (seen >= 5) & (bad >= 0.95 * seen)
    found = np.bincount(rows, weights=telling[columns], minlength=len(toxic))
    grades = np.where(toxic > 0, 1, 0)
    if toxic.any():
        low, high = np.quantile(found[toxic > 0], [1 / 3, 2 / 3])
        grades += (toxic > 0) * ((found > low).astype(int) + (found > high))
    return grades


@dataclass
class OrdinalModel:
    keys: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade from 1 up."""
        return 1 / (1 + np.exp(-np.clip(score[:, None] - self.thresholds, -30, 30)))

    def score(self, text: str) -> float:
        if not len(self.keys):
            return 0.0
        own = features(text)
        at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
        return float(self.weights[at[self.keys[at] == own]].sum())


def fit_ordinal(found: list[np.ndarray], labels: np.ndarray, settings: Settings, graded: bool = False) -> OrdinalModel:
    """Fit shared weights and ordered thresholds by proximal gradient steps with adaptive rates.

    ``labels`` are toxic marks (0 or 1) or, if ``graded``, ready grades from 0.
    With no rows, or one label only, the model gives every text grade 0.
    """
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    flat = np.concatenate(found) if found else np.zeros(0, np.int64)
    keys, columns, seen = np.unique(flat, return_inverse=True, return_counts=True)
    mean = labels.astype(bool).mean() if len(labels) else 0.0
    bad = np.bincount(columns, weights=labels.astype(bool)[rows], minlength=len(keys))
    signal = np.abs(bad - seen * mean) / np.sqrt(seen * max(mean * (1 - mean), 1e-9))
    often = (seen >= settings.least_documents) & (signal >= settings.least_signal)
    place = np.cumsum(often) - 1
    used = often[columns]
    rows, columns, keys = rows[used], place[columns[used]], keys[often]
    if len(np.unique(labels)) < 2 or not len(keys):
        return OrdinalModel(np.zeros(0, np.int64), np.zeros(0), np.array([30.0]))
    grades = labels if graded else severity_grades(rows, columns, labels, len(keys))
    top = int(grades.max())
    reached = (grades[:, None] >= np.arange(1, top + 1)).astype(float)
    n = len(labels)
    # clean and toxic documents weigh the same in total, so the cutoff does not depend on their shares
    weight = np.where(labels > 0, 0.5 / mean, 0.5 / (1 - mean)) / n
    share = np.clip(weight @ reached, 1e-3, 1 - 1e-3)
    limits = np.maximum.accumulate(-np.log(share / (1 - share)) + np.arange(top) * 1e-3)
    weights, energy = np.zeros(len(keys)), np.full(len(keys), 1e-8)
    for _ in range(settings.rounds):
        score = np.bincount(rows, weights=weights[columns], minlength=n)
        chance = 1 / (1 + np.exp(-np.clip(score[:, None] - limits, -30, 30)))
        miss = (chance - reached) * weight[:, None]
        slope = np.bincount(columns, weights=miss.sum(axis=1)[rows], minlength=len(keys))
        energy += slope**2
        pace = 0.1 / np.sqrt(energy)
        weights -= pace * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * settings.penalty, 0)
        limits = np.maximum.accumulate(limits + 2.0 * miss.sum(axis=0))
    kept = weights != 0
    return OrdinalModel(keys[kept], weights[kept], limits)


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> OrdinalModel:
    """Fit on a bounded sample of the labelled documents.

    Rows with a null text or label are left out.
    """
    ship_package(docs.sparkSession)
    marks = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # a bounded sample, so the documents stay where they are
    chosen = bounded_sample(marks, "toxic", "doc_id", settings.sample)
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch["text"]]
            yield pa.record_batch([pa.array(found, pa.list_(pa.int64())), batch["toxic"].cast(pa.int32())], names=["found", "toxic"])

    table = rows.mapInArrow(extract, "found array<bigint>, toxic int").toArrow()
    found = [x.values.to_numpy() for x in table["found"]]
    return fit_ordinal(found, table["toxic"].to_numpy().astype(int), settings)


def grade_toxicity(docs: DataFrame, model: OrdinalModel, settings: Settings = Settings()) -> DataFrame:
    """Every row of ``docs`` with ``severity``, ``grade`` and ``toxic``.

    ``severity`` is the expected grade, ``grade`` the highest grade that is
    likelier than not.  A null or empty text has severity 0.  Columns of these
    three names are replaced; all others are kept.
    """
    ship_package(docs.sparkSession)
    plain = docs.drop("severity", "grade", "toxic")
    cutoff = settings.cutoff

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array((model.score(t) if t else -30.0 for t in (x.as_py() for x in batch)), pa.float64())

    reach = [1 / (1 + F.exp(float(x) - F.col("grade"))) for x in model.thresholds]
    # "grade" holds the model's score until the grade is known
    graded = plain.withColumn("grade", score("text")).withColumn("severity", sum(reach[1:], reach[0]))
    likely = sum([(x >= 0.5).cast("int") for x in reach[1:]], (reach[0] >= 0.5).cast("int"))
    return graded.withColumn("grade", likely).withColumn("toxic", F.col("severity") >= cutoff)
