"""Collocations against plain counting of every phrase."""

import cProfile
import pickle
import re
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import phrasecount
from gaugeline.llm.collocations import collocations
from gaugeline.llm.phrasecount import Spelling, _slice, _slices

DOCS = "text string, lang string, n int, score string, phrase string"


def brute_force(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: p.split(" ") for p, n in f.items() if n >= least and " " in p}
        around = Counter()
        for p, w in phrases.items():
            for a in range(len(w)):
                for b in range(a + 2, len(w) + 1):
                    if b - a < len(w):
                        part = " ".join(w[a:b])
                        around[part] = max(around[part], f[p])
        scored = []
        for p, w in phrases.items():
            if 100 * around[p] >= 80 * f[p]:
                continue
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])], k) for k in range(1, len(w))]
            score, _, left, right = min((2_000_000 * f[p] // (a + b), k, a, b) for a, b, k in cuts)
            scored.append((-score, -f[p], p.encode(), p, left, right))
        for rank, (score, n, _, p, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, p, -n, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    words = ["The", "the", "cat", "é", "sat", "on", "Ä", "ä", "mat.", "a,b", " x", "!", "\n", "\t", "of", "far", "\U0001f600", "low"]
    weights = np.arange(len(words), 0, -1.0) ** 2
    texts = [" ".join(rng.choice(words, rng.integers(0, 40), p=weights / weights.sum())) for _ in range(400)]
    texts = [t + " in the long run" * (i % 5 == 0) for i, t in enumerate(texts)]
    rows = [(t, (None, "en", "en", "en", "fr", "und")[i % 6]) for i, t in enumerate(texts)]
    return [*rows, (None, "en"), ("", None), ("over and over " * 20_000, "en"), ("rare words", "xx")]


def test_matches_plain_counting(spark, rows, monkeypatch):
    """Also where the longest text is cut into slices."""
    monkeypatch.setattr(phrasecount, "SLICE_CHARS", 5000)
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], DOCS).repartition(5)
    found = sorted(map(tuple, collocations(docs, least=12, best=50).collect()))
    assert found == brute_force(rows, 12, 50)


def test_phrases_that_the_sample_misses_are_found(spark, rows, monkeypatch):
    """The sample proposes nothing, so every length needs another pass."""
    monkeypatch.setattr(phrasecount, "SAMPLE", 0.0)
    found = sorted(map(tuple, collocations(spark.createDataFrame(rows, "text string, lang string"), least=12, best=50).collect()))
    assert found == brute_force(rows, 12, 50)


def test_no_phrase_sets_are_left_on_disk(spark, rows, monkeypatch):
    monkeypatch.setattr(phrasecount, "SAMPLE", 0.0)
    kept = lambda: sum(p.stat().st_size for p in Path(spark.sparkContext._temp_dir).rglob("*") if p.is_file())
    before = kept()
    collocations(spark.createDataFrame(rows, "text string, lang string"), least=12)
    assert kept() - before < 1 << 20 and len(pickle.dumps(phrasecount.PhraseSet())) < 1 << 20


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_long_batches_are_unpacked_in_parts():
    batch = pa.record_batch({"text": ["word " * 1000] * 4000, "lang": ["en"] * 4000})
    tracemalloc.start()
    try:
        assert sum(len(texts) for texts, _ in _slices(batch)) == 4000
        assert tracemalloc.get_traced_memory()[1] < 5_000_000
    finally:
        tracemalloc.stop()


def test_phrases_are_spelled_many_at_once():
    words = [f"é{i}" for i in range(5000)]
    part, spelling, profile = _slice(["\t ".join(words)], [0], np.ones(1, np.uint64)), Spelling(), cProfile.Profile()
    profile.runcall(spelling.learn, part, 2, np.arange(4999), ["fr"])
    assert sum(entry.callcount for entry in profile.getstats()) < 1000
    langs, phrases = spelling.look_up(part.keys[1][[4998, 0]])
    assert langs.to_pylist() == ["fr", "fr"] and phrases.to_pylist() == ["é4998 é4999", "é0 é1"]
