"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed one- to three-character sequences.  The
weights are learned one document at a time by following the regularised
leader with elastic-net penalties, and the probabilities are calibrated by a
temperature fitted on documents left out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .store import bounded_sample
from .texthash import WORD, character_classes, code_points

UNDETERMINED = "und"


@dataclass(frozen=True)
class Settings:
    #: Character sequences are hashed to this many features (a power of two).
    features: int = 1 << 15
    #: At most about this many documents of each language are used for fitting.
    sample: int = 1500
    passes: int = 3
    rate: float = 0.3
    lasso: float = 0.02
    ridge: float = 0.1


def grams(text: str, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed sequences of one to three lower-cased letters and their logarithmic counts."""
    codes = code_points(text.lower()).copy()
    codes[character_classes()[codes] != WORD] = 32
    codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
    codes = codes[np.append((codes[1:] != 32) | (codes[:-1] != 32), True)]
    one, two, three = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D)
    single = codes * one
    pair = single[:-1] ^ (codes[1:] * two + np.uint32(1))
    triple = pair[:-1] ^ (codes[2:] * three + np.uint32(2))
    total = np.concatenate((single, pair * three, triple * two))
    counts = np.bincount(total >> np.uint32(32 - features.bit_length() + 1), minlength=features)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), (1 + np.log(counts[found])).astype(np.float32)


def rarity(docs: DataFrame, settings: Settings) -> np.ndarray:
    """Inverse document frequency of every feature over all of ``docs``."""
    size = settings.features

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(size + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[grams(text, size)[0]] += 1
            rows += len(batch)
        seen[size] = rows
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": used, "n": seen[used]})

    counts = docs.select("text").mapInPandas(count, "feature bigint, n bigint")
    table = counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(size + 1)
    seen[table["feature"].to_numpy()] = table["n"].to_numpy()
    return np.log((seen[size] + 1) / (seen[:size] + 1)) + 1


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def raw(self, found: np.ndarray, tf: np.ndarray) -> np.ndarray:
        value = tf * self.idf[found]
        return value @ self.weights[found] / np.linalg.norm(value)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list, labels: np.ndarray, model: LanguageModel, settings: Settings) -> np.ndarray:
    """Weights after ``passes`` over the rows; many are exactly zero."""
    shape = model.weights.shape
    gradient, energy = np.zeros(shape), np.zeros(shape)
    order = np.random.default_rng(11).permutation(len(rows))

    def solved(g: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(g) * settings.lasso - g
        return np.where(np.abs(g) <= settings.lasso, 0, shrunk / (np.sqrt(n) / settings.rate + settings.ridge))

    for _ in range(settings.passes):
        for i in order:
            found, value = rows[i]
            g, n = gradient[found], energy[found]
            w = solved(g, n)
            miss = _softmax(value @ w)
            miss[labels[i]] -= 1
            slope = value[:, None] * miss
            more = n + slope**2
            gradient[found] = g + slope - (np.sqrt(more) - np.sqrt(n)) / settings.rate * w
            energy[found] = more
    return solved(gradient, energy)


def fit_language(docs: DataFrame, settings: Settings = Settings()) -> LanguageModel:
    """Learn from the rows of ``docs`` that have both ``text`` and ``lang``.

    Document frequencies cover all these rows; the weights are fitted on a
    bounded sample of them.  Without any rows every text is undetermined.
    """
    ship_package(docs.sparkSession)
    size = settings.features
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    idf = rarity(known, settings)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [grams(t, size) for t in batch["text"]]
            yield pd.DataFrame({"f": [x[0] for x in found], "tf": [x[1] for x in found], "lang": batch["lang"]})

    chosen = bounded_sample(known, "lang", "doc_id", settings.sample).select("text", "lang")
    table = chosen.mapInPandas(extract, "f array<int>, tf array<float>, lang string").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    model = LanguageModel(languages, idf, np.zeros((size, len(languages))))
    if not languages:
        return model
    labels = np.array([languages.index(x) for x in table["lang"].to_pylist()])
    rows = []
    for f, tf in zip(table["f"], table["tf"], strict=True):
        found = f.values.to_numpy()
        value = tf.values.to_numpy() * idf[found]
        rows.append((found, value / np.linalg.norm(value)))
    held = np.arange(len(rows)) % 5 == 4
    train = np.flatnonzero(~held)
    model.weights = follow_the_leader([rows[i] for i in train], labels[train], model, settings)
    if held.any():
        raw = np.array([v @ model.weights[f] for f, v in (rows[i] for i in np.flatnonzero(held))])
        choices = np.geomspace(0.05, 5, 41)
        at = np.arange(len(raw)), labels[held]
        model.temperature = float(min(choices, key=lambda t: -np.log(_softmax(raw / t)[at] + 1e-12).mean()))
    return model


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and its probability ``score``.

    A text that is null or has no letter is ``und`` with score 0.  Columns of
    these two names are replaced; all others are kept.
    """
    ship_package(docs.sparkSession)
    size = model.weights.shape[0]

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = []
            for text in batch:
                if not model.languages or not text:
                    out.append((UNDETERMINED, 0.0))
                    continue
                chance = _softmax(model.raw(*grams(text, size)) / model.temperature)
                best = int(chance.argmax())
                out.append((model.languages[best], float(chance[best])))
            yield pd.DataFrame(out, columns=["lang", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guess = docs.drop("lang_pred", "score").withColumn("score", predict("text"))
    return guess.withColumns(
        {
            "lang_pred": F.when(letters, F.col("score.lang")).otherwise(F.lit(UNDETERMINED)),
            "score": F.when(letters, F.col("score.score")).otherwise(F.lit(0.0)),
        }
    )
