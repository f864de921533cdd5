"""SentencePiece encoding and decoding.

A text is cut into words before each run of spaces, where no piece can cross.
The pieces found in a word form a lattice, and a fold over its positions keeps
the best path to each.  Tasks fold the distinct words of many texts at once, so
texts are never moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .texthash import code_points
from .wordwise import binary_array, encode_by_word, joined_values, text_slices

SPACE = "▁"
#: Words that are encoded at once, and rows that are decoded at once.
BLOCK, ROWS = 10_000, 1000
#: A code that no character has, and an odd factor for hashes.
GAP, BASE = 0x110000, np.uint64(0x9E3779B97F4A7C15)


def read_pieces(model: str) -> list[tuple[str, int, float]]:
    """``(piece, id, score)`` of every ordinary piece of a model file, then the 256 byte pieces.

    A file whose scores are merge ranks gets log probabilities instead, which
    fall with the logarithm of the rank.
    """
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=model)
    every = range(sp.get_piece_size())
    plain = [i for i in every if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
    scores = {i: sp.get_score(i) for i in plain}
    if all(s == int(s) for s in scores.values()):
        order = sorted(plain, key=lambda i: (-scores[i], i))
        scores = {i: -math.log(n + 10) for n, i in enumerate(order)}
    return [(sp.id_to_piece(i), i, scores[i]) for i in plain] + [(sp.id_to_piece(i), i, 0.0) for i in every if sp.is_byte(i)]


def hashed(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hashes of every run of 1, 2, ... ``longest`` code points."""
    codes, total = codes.astype(np.uint64), np.zeros(len(codes) + 1, np.uint64)
    for n in range(min(longest, len(codes))):
        total = (total[:-1] + codes[n:]) * BASE
        yield total


def piece_hashes(pieces: list[str]) -> np.ndarray:
    """What ``hashed`` gives for the whole of each piece."""
    size = np.array([len(p) for p in pieces])
    total = np.zeros(len(pieces), np.uint64)
    for n in set(size.tolist()):
        same = np.flatnonzero(size == n)
        for codes in code_points("".join(pieces[i] for i in same)).astype(np.uint64).reshape(-1, n).T:
            total[same] = (total[same] + codes) * BASE
    return total


def _word_starts(data: np.ndarray) -> np.ndarray:
    found = data == ord(" ")
    found[1:] &= data[:-1] != ord(" ")
    return found


class WordEncoder:
    """Best paths through the lattices of words, many words at a time.

    A character without a piece of its own becomes its UTF-8 bytes, at a score
    below every piece's.  Of equally good paths the one with the longer last
    piece wins.
    """

    def __init__(self, pieces: list[tuple[str, int, float]]):
        plain = [(p.replace(SPACE, " "), i, s) for p, i, s in pieces if not is_byte(p)]
        self.longest = max(len(p) for p, _, _ in plain)
        keys = piece_hashes([p for p, _, _ in plain])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[keys >> np.uint64(44)] = True
        # after the pieces: a character spelled in bytes, and no edge
        self.spelled, self.none = len(plain), len(plain) + 1
        self.ids = np.array([plain[i][1] for i in order] + [0, 0], np.int32)
        scores = [plain[i][2] for i in order]
        self.scores = np.array([*scores, min(scores) - 10, -np.inf])
        self.first_byte = min(i for p, i, _ in pieces if is_byte(p))

    def edges(self, codes: np.ndarray) -> np.ndarray:
        """The piece that ends before each code point, for every length from the longest to one."""
        found = np.full((len(codes) + 1, self.longest), self.none, np.int32)
        found[1:, -1] = self.spelled
        for n, spans in enumerate(hashed(codes, self.longest), 1):
            start = np.flatnonzero(self.likely[spans >> np.uint64(44)])
            own = spans[start]
            at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
            same = self.keys[at] == own
            found[start[same] + n, -n] = at[same]
        return found

    def paths(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words' best paths in a row, and how many each word has."""
        size = pc.utf8_length(words).to_numpy().astype(np.int64)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "|")[0].as_py()
        # a gap that no piece crosses stands before each word, and room for the longest piece before the first
        codes = np.concatenate((np.full(self.longest, GAP, np.uint32), code_points("|" + joined)))
        begin = self.longest + np.cumsum(size + 1) - size
        codes[begin - 1] = GAP
        edges = self.edges(codes)
        best, step = np.full(len(codes) + 1, -np.inf), np.zeros(len(codes) + 1, np.int64)
        best[begin] = 0
        before = np.lib.stride_tricks.sliding_window_view(best, self.longest)
        order = np.argsort(-size, kind="stable")
        active = np.searchsorted(-size[order], -np.arange(size.max() + 1), "right")
        for n in range(1, len(active)):
            end = begin[order[: active[n]]] + n
            total = before[end - self.longest] + self.scores[edges[end]]
            step[end] = total.argmax(axis=1)
            best[end] = total.max(axis=1)
        taken, first, end = np.full(len(codes) + 1, self.none), begin, begin + size
        while len(end):
            taken[end] = edges[end, step[end]]
            end = end - self.longest + step[end]
            first, end = first[end > first], end[end > first]
        ends = np.flatnonzero(taken != self.none)
        spelled = taken[ends] == self.spelled
        chars = codes[ends[spelled] - 1]
        width = np.ones(len(ends), np.int64)
        width[spelled] += (chars > 0x7F).astype(int) + (chars > 0x7FF) + (chars > 0xFFFF)
        ids = np.repeat(self.ids[taken[ends]], width)
        spelling = chars.tobytes().decode("utf-32-le").encode()
        ids[np.repeat(spelled, width)] = np.frombuffer(spelling, np.uint8).astype(np.int32) + self.first_byte
        return ids, np.diff(np.cumsum(width)[np.searchsorted(ends, begin + size, "right") - 1], prepend=0)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of each word, as 32-bit numbers."""
        found = [self.paths(words[i : i + BLOCK]) for i in range(0, len(words), BLOCK)]
        ids, sizes = zip((np.zeros(0, np.int32), np.zeros(1, np.int64)), *found)
        return binary_array(4 * np.cumsum(np.concatenate(sizes)), np.concatenate(ids))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; null and empty texts have none."""
        led = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        ids, ends = encode_by_word(pc.if_else(pc.equal(led, " "), "", led).fill_null(""), _word_starts, self.encode_words)
        return pa.ListArray.from_arrays(pa.array(ends // 4, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


def is_byte(piece: str) -> bool:
    return len(piece) == 6 and piece.startswith("<0x")


def encode_texts(docs: DataFrame, pieces: list[tuple[str, int, float]]) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs``.

    Null and empty texts have no ids.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = WordEncoder(pieces)
        for batch in texts:
            yield from map(own, text_slices(batch))

    return docs.select("doc_id", encode("text").alias("ids"))


def decode_ids(encoded: DataFrame, pieces: list[tuple[str, int, float]]) -> DataFrame:
    """Every row of ``encoded`` with ``decoded``, the text its ``ids`` stand for."""
    ship_package(encoded.sparkSession)
    raw = {i: bytes([int(p[3:5], 16)]) if is_byte(p) else p.replace(SPACE, " ").encode() for p, i, _ in pieces}
    every = [raw.get(i) for i in range(max(raw) + 1)]

    @F.arrow_udf("string")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = pa.array(every, pa.large_binary())
        for rows in (batch[i : i + ROWS] for batch in ids for i in range(0, len(batch), ROWS)):
            found = spelled.take(rows.flatten())
            if found.null_count:
                raise ValueError("an id stands for no piece")
            data, places = joined_values(found, np.append(0, np.cumsum(rows.value_lengths().to_numpy())))
            places = places.tolist()
            yield pa.array([str(data[a:b], "utf-8", "replace")[1:] for a, b in zip(places, places[1:])], pa.string())

    return encoded.withColumn("decoded", decode("ids"))
