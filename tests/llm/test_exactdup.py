"""Exact duplicates against brute force, with odd rows and with hashes weak enough to collide."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeline.llm import golomb
from gaugeline.llm.exactdup import exact_duplicates


@pytest.mark.parametrize("span", [1, 7, 1000, 1 << 40, 1 << 62])
def test_codes_read_back(span):
    rng = np.random.default_rng(1)
    for n in (0, 1, 5, 3000):
        values = np.unique(rng.integers(0, span, n))
        assert (golomb.decode(golomb.encode(values, span), len(values), span) == values).all()


def test_codes_are_short():
    values = np.unique(np.random.default_rng(1).integers(0, 10_000 << 16, 10_000))
    assert len(golomb.encode(values, 10_000 << 16)) * 8 < 18.5 * len(values)


def brute_force(rows):
    """(doc_id, keep_id, size, digest) of every row."""
    texts = [re.sub(r"[ \t-\r]+", " ", t or "") for _, t in rows]
    groups = {}
    for (doc, _), text in zip(rows, texts, strict=True):
        groups.setdefault(text, []).append(doc)
    first = {t: min((d for d in ids if d is not None), default=None) for t, ids in groups.items()}
    return sorted(((d, first[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for (d, _), t in zip(rows, texts, strict=True)), key=str)


@pytest.fixture(scope="module")
def odd_rows():
    rng = np.random.default_rng(5)
    words = ["a", "b", "c", "é", "\t", "\n ", " ", "\x0b"]
    rows = [(int(i), " ".join(rng.choice(words, rng.integers(0, 4)))) for i in rng.permutation(600)]
    long = "word " * 200_000
    return rows + [(1000 - i, "the same text") for i in range(300)] + [
        (2000, None), (2001, ""), (2002, " "), (2003, long), (2004, long + "x"), (2005, long.replace(" ", "\r\n")),
        (None, "the same text"), (None, "only here"), (None, "twice"), (None, "twice"), (2006, "again"), (2006, "again"),
    ]


def test_matches_brute_force(spark, odd_rows):
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in odd_rows], "doc_id bigint, text string, digest string, row int, size int")
    found = exact_duplicates(docs.repartition(7)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == brute_force(odd_rows)
    kept = [r.text_sha256 for r in found if r.kept]
    assert len(kept) == len(set(kept)) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_colliding_hashes_do_not_join_texts(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, "doc_id bigint, text string")
    found = exact_duplicates(docs, digest=lambda text: F.substring(F.sha2(text, 256), 1, 1), fingerprint=lambda text: F.shiftleft(F.length(text).cast("bigint"), 60))
    want = sorted((r[:3] for r in brute_force(odd_rows)), key=str)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found.collect()), key=str) == want


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
