"""Best-fit packing of tokenised documents into training sequences.

Pieces of equal length are interchangeable, so the packing is planned on the
histogram of lengths, which has at most ``capacity`` entries whatever the size
of the corpus.  The plan says which bins the pieces of a length go to; every
piece then finds its bin by its rank among the pieces of its length.  Ranks
come from counts of small blocks, so one very common length needs no sort in
one task.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .store import stored
from .wordwise import binary_array, encode_by_word, text_slices

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = PIECES + ", sequence_id bigint, offset bigint"
#: A space before or after which a text can't be cut without changing its tokens.
JOINED_SPACE = r" (?:[\s\x0b\x1c-\x1f\x{85}\pZ]|\z)"
#: How a byte-level vocabulary writes a space.
SPACE = "Ġ"
_LETTER, _MARK = (np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in (string.ascii_letters.encode(), b".,;:!?\n"))
WORDS_AT_ONCE = 20_000
BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold: tokens, documents, and squared piece lengths (the cost of attention)."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    #: Weight of each residual when bins are compared.
    weights: tuple[float, float, float] = (1.0, 0.05, 0.2)

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], np.int64)


def _word_starts(data: np.ndarray) -> np.ndarray:
    found = data == ord(" ")
    found[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    return found


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes; each distinct word of many texts is encoded once.

    A byte-level BPE never merges across the start of a space-led word, nor a
    letter with a punctuation mark after it, so texts are cut at both.
    Space-led words are encoded together: the only token of such a word that
    begins with a space is its first.  Texts with runs of white space around a
    space are encoded whole.  Strings of special tokens are ordinary text
    unless ``control`` is set; texts that hold them are then encoded whole too.
    """

    def __init__(self, path: str, control: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not control
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([JOINED_SPACE, *(special if control else [])])
        vocabulary = self.tokenizer.get_vocab()
        self.leads = np.zeros(max(vocabulary.values()) + 1, bool)
        self.leads[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, none of which has a space after its start."""
        led = pc.starts_with(words, " ")
        ids, sizes = [], []
        joined, others = words.filter(led), words.filter(pc.invert(led))
        blocks = pa.array([*range(0, len(joined), WORDS_AT_ONCE), len(joined)], pa.int32())
        for block in pc.binary_join(pa.ListArray.from_arrays(blocks, joined), ""):
            ids += self._encode([block.as_py()])
            sizes.append(np.diff(np.flatnonzero(self.leads[ids[-1]]), append=len(ids[-1])))
        for at in range(0, len(others), WORDS_AT_ONCE):
            found = self._encode(others[at : at + WORDS_AT_ONCE].to_pylist())
            ids += found
            sizes.append(np.array([len(x) for x in found]))
        ends = 4 * np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int64)
        encoded = binary_array(ends, np.concatenate([np.zeros(0, "<u4"), *ids]))
        led = led.to_numpy(zero_copy_only=False)
        return encoded.take(pa.array(np.where(led, np.cumsum(led), len(joined) + np.cumsum(~led)) - 1))

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; a null text has none."""
        texts = texts.cast(pa.string()).fill_null("")
        uncut = pc.match_substring_regex(texts, self.uncut)
        whole = iter(self._encode(texts.filter(uncut).to_pylist()))
        ids, places = encode_by_word(pc.if_else(uncut, "", texts), _word_starts, self._encode_words)
        places = places.tolist()
        return [next(whole).tobytes() if w else bytes(ids[a:b]) for w, a, b in zip(uncut.to_pylist(), places, places[1:])]


@cache
def worker_encoder(path: str, control: bool) -> WordEncoder:
    """This process's encoder, which is read once for all its tasks."""
    return WordEncoder(path, control)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, control: bool = False) -> DataFrame:
    """Tokenise every document and cut the ones longer than ``capacity``.

    A null text is empty and still gives its end token.  The first piece takes
    the remainder, every other piece is full.  Returns ``PIECES``.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = worker_encoder(tokenizer, control), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for row, ids in enumerate(ids + end for part in text_slices(batch.column("text")) for ids in encode(part)):
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    stop = start + ((n - start) % capacity or capacity)
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, piece = stop, piece + 1
            row, piece, *others = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column("doc_id").take(pa.array(row)), piece.astype(np.int32), *others]
            yield pa.record_batch([pa.array(c) for c in columns], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def plan_bins(counts: dict[int, int], limit: Capacity) -> np.ndarray:
    """Best-fit-decreasing plan for a histogram of piece lengths.

    Rows are ``(length, first rank, bin, pieces in each bin, offset)``: from
    that rank on, pieces of the length fill consecutive bins starting at
    ``bin``.  Groups of bins with equal contents stay together.  Of the groups
    that can take a piece under every limit, the one with the smallest
    weighted residual norm afterwards is used first.
    """
    total = limit.vector()
    scale = np.array(limit.weights) / total
    left, size, first = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    plan, next_bin = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        if (need > total).any():
            raise ValueError(f"a piece of {length} tokens does not fit into an empty sequence")
        rest, rank = counts[length], 0
        norms = np.linalg.norm((left - need) * scale, axis=1)
        fitting = np.flatnonzero((left >= need).all(axis=1))
        for g in fitting[np.argsort(norms[fitting], kind="stable")]:
            if not rest:
                break
            each = int((left[g] // need).min())
            bins = min(int(size[g]), -(-rest // each))
            placed = min(rest, bins * each)
            plan.append((length, rank, first[g], each, limit.tokens - left[g][0]))
            full, odd = divmod(placed, each)
            groups = [(full, each), (1 if odd else 0, odd), (int(size[g]) - bins, 0)]
            at, before = int(first[g]), left[g].copy()
            kept = False
            for n, used in groups:
                if n:
                    if kept:
                        left = np.vstack([left, before - used * need])
                        size, first = np.append(size, n), np.append(first, at)
                    else:
                        left[g], size[g], first[g], kept = before - used * need, n, at, True
                    at += n
            rest, rank = rest - placed, rank + placed
        if rest:
            each = int((total // need).min())
            plan.append((length, rank, next_bin, each, 0))
            full, odd = divmod(rest, each)
            for n, used in ((full, each), (1 if odd else 0, odd)):
                if n:
                    left = np.vstack([left, total - used * need])
                    size, first = np.append(size, n), np.append(first, next_bin)
                    next_bin += n
        open_bins = left[:, 0] > 0
        left, size, first = left[open_bins], size[open_bins], first[open_bins]
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, limit: Capacity) -> DataFrame:
    """Place every piece: ``PIECES`` plus ``sequence_id`` and ``offset``."""
    pieces = stored(pieces, "pieces")
    ship_package(pieces.sparkSession)
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = plan_bins(counts, limit)
    # one row for each length, so at most limit.tokens rows
    blocks = pieces.groupBy("length").agg((F.count("*") / BLOCK_ROWS + 1).cast("long").alias("blocks"))
    dealt = pieces.join(F.broadcast(blocks), "length")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), "blocks")).drop("blocks")
    sizes = dealt.groupBy("length", "block").count()
    before = stored(
        sizes.selectExpr(
            "length", "block", "sum(count) OVER (PARTITION BY length ORDER BY block) - count AS block_start"
        ),
        "blocks",
    )
    ranked = dealt.join(before, ["length", "block"])

    def place(keys: tuple, rows: pa.Table) -> pa.Table:
        length = keys[0].as_py()
        own = plan[plan[:, 0] == length]
        rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        rank = rows["block_start"].to_numpy() + np.arange(len(rows))
        step = own[np.searchsorted(own[:, 1], rank, side="right") - 1]
        bins, slot = np.divmod(rank - step[:, 1], step[:, 3])
        placed = rows.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        placed = placed.append_column("sequence_id", pa.array(step[:, 2] + bins))
        return placed.append_column("offset", pa.array(step[:, 4] + slot * length))

    return ranked.groupBy("length", "block").applyInArrow(place, PLACED)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 2, limit: Capacity = Capacity(), control: bool = False
) -> DataFrame:
    """Pack whole documents into as few sequences as best fit finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  An
    empty or null text is one end token.  Repeated rows are packed like any
    others.  An empty table gives an empty result.  With ``control``, strings
    of special tokens in a text become these tokens.
    """
    return pack(cut_documents(docs, tokenizer, end_id, limit.tokens, control), limit)
