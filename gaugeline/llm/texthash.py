"""Vectorised hashing of words and word runs, used inside Spark tasks.

A text becomes an array of code points; words are runs of one character
class.  All words of a text are hashed at once with a polynomial prefix sum
modulo 2**64, so the cost is a few array operations per text.
"""

from __future__ import annotations

from functools import cache

import numpy as np

SPACE, WORD, SYMBOL = 0, 1, 2
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@cache
def character_classes() -> np.ndarray:
    """Class of every code point: white space, letter or digit, or symbol."""
    # one character at a time: a list of all takes 100 MB
    codes = range(0x110000)
    classes = np.full(len(codes), SYMBOL, np.uint8)
    classes[np.fromiter(map(str.isalnum, map(chr, codes)), bool, len(codes))] = WORD
    classes[np.fromiter(map(str.isspace, map(chr, codes)), bool, len(codes))] = SPACE
    return classes


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        size = max(n, 1 << 14)
        for i, base in enumerate((_BASE, _UNBASE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``[start, end)`` of the code points."""
    power, inverse = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def words(text: str) -> np.ndarray:
    """Hashes of the lower-cased words (runs of letters and digits), in order."""
    codes = code_points(text.lower())
    return span_hashes(codes, *runs(character_classes()[codes] == WORD))


def tokens(text: str) -> np.ndarray:
    """Hashes of words and of runs of symbols, in order and in their own case."""
    codes = code_points(text)
    if not len(codes):
        return np.zeros(0, np.uint64)
    kind = character_classes()[codes]
    cuts = np.flatnonzero(np.diff(kind)) + 1
    starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(codes)]))
    seen = kind[starts] != SPACE
    return span_hashes(codes, starts[seen], ends[seen])


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one shingle."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i : i + len(total)]
    return mix(total)
