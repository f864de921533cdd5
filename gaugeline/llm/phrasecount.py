"""Exact counts of all frequent phrases, by sampling and a closing border (Toivonen's method).

A sample of the documents proposes phrases.  A pass over all documents then
counts the proposals, and their border: every phrase that is not proposed
although its first and its last words, one fewer, are.  A phrase can only be
frequent if those parts are.  So if no phrase of the border is frequent, none
was missed; otherwise the frequent ones join the proposals, and another pass
counts these and the border that they add.

Each task holds the proposals as a bitmap of fixed size, however many there
are.  A phrase that only seems to be proposed is counted all the same, so the
bitmap's size affects speed but no result.  Proposals are counted by their
words and language; border phrases by a hash, which can only overstate them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .store import stored
from .texthash import code_points, mix, runs, span_hashes

LONGEST = 4
#: Share of the documents in the sample, and the share of the threshold that counts there.
SAMPLE, LOWERED = 0.2, 0.5
#: Documents are worked on in slices of about this many characters.
SLICE_CHARS = 1 << 18
#: Keys that a task gathers before it adds them up.
HELD_KEYS = 1 << 20
#: The same for proposals, whose words are held as well.
HELD_PROPOSALS = 1 << 19
#: Rows whose texts a task unpacks together.
ROWS_AT_ONCE = 256
_MAP_BITS = 27
_BLOCK_BITS = 20

COUNTS = "key bigint, lang string, phrase string, n bigint"
_COUNTS = pa.schema([("key", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
_ENDS = re.compile(r"[.,;:!?\n-\r]")
WORD, SPACE, CUT = range(3)
#: Kind of each ASCII character; all others belong to words.
_KINDS = np.array([CUT if _ENDS.match(chr(i)) else SPACE if chr(i) in " \t" else WORD for i in range(128)], np.uint8)


class PhraseSet:
    """A bitmap of phrase keys; it may hold more than was put in, never less."""

    def __init__(self, blocks: dict[int, bytes] | None = None):
        self.bits = np.zeros(1 << _MAP_BITS - 3, np.uint8)
        size = 1 << _BLOCK_BITS - 3
        for block, data in (blocks or {}).items():
            self.bits[block * size : (block + 1) * size] = np.frombuffer(data, np.uint8)

    def __getstate__(self) -> bytes:
        return zlib.compress(self.bits, 1)

    def __setstate__(self, packed: bytes) -> None:
        self.bits = np.frombuffer(zlib.decompress(packed), np.uint8)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64((1 << _MAP_BITS) - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrase_set(keys: DataFrame) -> PhraseSet:
    """Bitmap of the ``key`` column, put together by Spark; the driver gets its 16 MB at most."""
    at = F.col("key").bitwiseAND((1 << _MAP_BITS) - 1)

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << _BLOCK_BITS, np.uint8)
        bits[rows["at"].to_numpy() & ((1 << _BLOCK_BITS) - 1)] = 1
        return pd.DataFrame({"block": [rows["at"].iloc[0] >> _BLOCK_BITS], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    places = keys.select(at.alias("at")).distinct()
    blocks = places.groupBy(F.shiftright("at", _BLOCK_BITS)).applyInPandas(block, "block bigint, bits binary")
    return PhraseSet({r.block: r.bits for r in blocks.collect()})


@dataclass
class Slice:
    """Words of some documents, with a key for every phrase of up to four words."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Language of each word, as a number.
    lang: np.ndarray
    #: ``keys[k]`` and ``whole[k]``: key of the k + 1 words from each word on, and whether they lie in one piece.
    keys: list[np.ndarray]
    whole: list[np.ndarray]

    @cached_property
    def _joined(self) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all words, each followed by one space, and where those spaces are."""
        codes, kept = np.append(self.codes, np.uint32(0)), np.zeros(len(self.codes) + 2, np.int8)
        codes[self.ends] = ord(" ")
        kept[self.starts] = 1
        kept[self.ends + 1] -= 1
        flat = codes[np.cumsum(kept[:-1], dtype=np.int8) == 1]
        data = np.frombuffer(flat.tobytes().decode("utf-32-le").encode(), np.uint8)
        return data, np.flatnonzero(data == ord(" "))

    def phrases(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that begin at the given words."""
        data, spaces = self._joined
        first = np.where(at > 0, spaces[at - 1] + 1, 0)
        ends = np.cumsum(np.append(0, spaces[at + length - 1] - first))
        place = np.repeat(first - ends[:-1], np.diff(ends)) + np.arange(ends[-1])
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[place]))


def _slice(texts: list[str], langs: list[int], seeds: np.ndarray) -> Slice:
    """Hash the words and phrases of some texts; ``langs`` numbers their languages, ``seeds`` has a key for each."""
    codes = code_points("\n".join(texts))
    codes = codes + np.uint32(32) * ((codes >= ord("A")) & (codes <= ord("Z")))
    lengths = np.array([len(t) + 1 for t in texts])
    kinds = _KINDS[np.minimum(codes, 127)]
    starts, ends = runs(kinds == WORD)
    piece = np.cumsum(kinds == CUT, dtype=np.int32)[starts]
    lang = np.array(langs)[np.searchsorted(np.cumsum(lengths), starts, side="right")]
    words = span_hashes(codes, starts, ends)
    keys, whole, total = [], [], seeds[lang]
    for k in range(min(LONGEST, len(words))):
        n = len(words) - k
        total = mix(total[:n] * np.uint64(0x9E3779B97F4A7C15) + words[k:])
        keys.append(total)
        whole.append(piece[:n] == piece[k:])
    return Slice(codes, starts, ends, lang, keys, whole)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[list[str], list[str]]]:
    """Texts and languages in slices of about ``SLICE_CHARS``; longer texts are cut where a piece ends."""
    texts, langs, size = [], [], 0
    # a few rows at a time, or all texts of a batch would be held twice
    few = (batch.slice(at, ROWS_AT_ONCE) for at in range(0, len(batch), ROWS_AT_ONCE))
    rows = (row for part in few for row in zip(part.column("text").to_pylist(), part.column("lang").to_pylist(), strict=True))
    for text, lang in rows:
        at = 0
        while at < len(text):
            end = len(text)
            if end - at > SLICE_CHARS and (found := _ENDS.search(text, at + SLICE_CHARS)):
                end = found.end()
            texts.append(text[at:end])
            langs.append(lang)
            size += end - at
            at = end
            if size >= SLICE_CHARS:
                yield texts, langs
                texts, langs, size = [], [], 0
    if texts:
        yield texts, langs


class Spelling:
    """Language and words of keys, copied from the text about once for each key."""

    def __init__(self):
        self.keys, self.langs, self.phrases = [], [], []
        self.recent = np.zeros(1 << 18, np.uint64)

    def learn(self, s: Slice, length: int, at: np.ndarray, names: list[str]) -> None:
        """Spell the phrases of ``length`` words that begin at the given words."""
        keys = s.keys[length - 1][at]
        slots = (keys >> np.uint64(40)) & np.uint64(len(self.recent) - 1)
        new = self.recent[slots] != keys
        keys, first = np.unique(keys[new], return_index=True)
        if len(keys):
            at = at[new][first]
            self.keys.append(keys)
            self.langs.append(pa.array(names).take(pa.array(s.lang[at])))
            self.phrases.append(s.phrases(at, length))
            self.recent[(keys >> np.uint64(40)) & np.uint64(len(self.recent) - 1)] = keys

    def look_up(self, keys: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Languages and phrases of keys that were learnt."""
        known, first = np.unique(np.concatenate(self.keys), return_index=True)
        at = pa.array(first[np.searchsorted(known, keys)])
        return pa.concat_arrays(self.langs).take(at), pa.concat_arrays(self.phrases).take(at)


class Tally:
    """Counts of keys, added up whenever many have been gathered."""

    def __init__(self):
        self.held, self.size = [], 0

    def add(self, keys: np.ndarray) -> None:
        self.held.append(keys)
        self.size += len(keys)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.held]), return_counts=True)
        self.held, self.size = [], 0
        return keys, counts


def _parts_in(s: Slice, k: int, inside: list[np.ndarray]) -> np.ndarray:
    """Phrases of ``k + 1`` words whose first and last ``k`` words are in a set; a word has no parts."""
    return s.whole[k] if k == 0 else s.whole[k] & inside[k - 1][:-1] & inside[k - 1][1:]


def _count_pass(docs: DataFrame, known_set: Broadcast | None, set_before: Broadcast | None) -> DataFrame:
    """One pass over the documents: ``COUNTS`` with a phrase for proposals, without one for the border.

    ``set_before`` is the set of the pass before; what that pass counted is
    left out.  Without ``known_set`` every phrase is counted by its hash.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = (s and s.value for s in (known_set, set_before))
        border, proposed, spelling, words = Tally(), Tally(), Spelling(), Counter()

        def told(final: bool) -> Iterator[pa.RecordBatch]:
            nonlocal spelling
            if border.size and (final or border.size > HELD_KEYS):
                keys, counts = border.take()
                if known is None:  # proposals may be incomplete, so leave out what is rare here
                    keys, counts = keys[counts > 1], counts[counts > 1]
                none = pa.nulls(len(keys), pa.string())
                yield pa.record_batch([pa.array(keys.view(np.int64)), none, none, pa.array(counts)], schema=_COUNTS)
            if proposed.size and (final or proposed.size > HELD_PROPOSALS):
                keys, counts = proposed.take()
                lang, phrase = spelling.look_up(keys)
                spelling = Spelling()
                yield pa.record_batch([pa.array(keys.view(np.int64)), lang, phrase, pa.array(counts)], schema=_COUNTS)

        for batch in batches:
            for texts, langs in _slices(batch):
                names = sorted(set(langs))
                seeds = np.array([span_hashes(c := code_points(x), np.array([0]), np.array([len(c)]))[0] for x in names], np.uint64)
                s = _slice(texts, [names.index(x) for x in langs], seeds)
                if known is None:
                    for keys, whole in zip(s.keys, s.whole, strict=True):
                        border.add(keys[whole])
                    yield from told(False)
                    continue
                words.update(dict(zip(names, np.bincount(s.lang, minlength=len(names)).tolist(), strict=True)))
                inside = [known.has(keys) & whole for keys, whole in zip(s.keys, s.whole, strict=True)]
                earlier = before and [before.has(keys) & whole for keys, whole in zip(s.keys, s.whole, strict=True)]
                for k, keys in enumerate(s.keys):
                    mine, edge = inside[k], _parts_in(s, k, inside) & ~inside[k]
                    if before:
                        mine, edge = mine & ~earlier[k], edge & ~_parts_in(s, k, earlier)
                    border.add(keys[edge])
                    at = np.flatnonzero(mine)
                    proposed.add(keys[at])
                    spelling.learn(s, k + 1, at, names)
                yield from told(False)
        yield from told(True)
        if not before:
            yield pa.record_batch([[0] * len(words), list(words), [""] * len(words), list(words.values())], schema=_COUNTS)

    ship_package(docs.sparkSession)
    return docs.mapInArrow(count, COUNTS).groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, words, n)`` of every phrase of 1 to 4 words that occurs ``least`` times or more in its language.

    ``docs`` has ``text`` and ``lang``, neither null.  Words are runs of other
    characters than spaces and tabs, A to Z in lower case; a phrase does not
    cross punctuation or the end of a line.  Words are joined by one space.
    The phrase of no words occurs as often as the language has words.
    """
    draw = F.pmod(F.xxhash64("text"), F.lit(1000)) < int(1000 * SAMPLE)
    lowered = max(2, int(least * SAMPLE * LOWERED))
    proposals = stored(_count_pass(docs.where(draw), None, None).where(F.col("n") >= lowered).select("key"), "proposals")
    share = docs.sparkSession.sparkContext.broadcast
    found, before, known = None, None, share(phrase_set(proposals))
    while True:
        counts = stored(_count_pass(docs, known, before).where(F.col("n") >= least), "phrases")
        if before:  # every machine would keep its copy on disk
            before.destroy()
        frequent = counts.where("phrase IS NOT NULL")
        found = frequent if found is None else found.unionByName(frequent)
        missed = counts.where("phrase IS NULL").select("key")
        if not missed.limit(1).count():
            known.destroy()
            break
        proposals = proposals.unionByName(missed)
        before, known = known, share(phrase_set(proposals))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return found.select("lang", "phrase", words.alias("words"), "n")
