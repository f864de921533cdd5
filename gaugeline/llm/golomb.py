"""Golomb-Rice codes of sorted whole numbers, with quotients and remainders kept apart.

The gaps between sorted hashes are close to geometrically distributed, for
which this code is nearly the shortest.  Quotients are written in unary and
remainders in a fixed number of bits, each in a stream of its own, so both
directions are a few array operations.
"""

from __future__ import annotations

import numpy as np


def _remainder_bits(count: int, span: int) -> int:
    """Bits of the remainder for ``count`` values spread over ``[0, span)``."""
    return max(0, int(np.log2(max(1.0, 0.69 * span / max(1, count)))))


def encode(values: np.ndarray, span: int) -> bytes:
    """Code of distinct ascending values in ``[0, span)``; ``span`` is below 2**63."""
    bits = _remainder_bits(len(values), span)
    gaps = np.diff(values.astype(np.int64), prepend=np.int64(-1)) - 1
    ends = np.cumsum((gaps >> bits) + 1) - 1
    unary = np.zeros(ends[-1] + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    rest = (gaps[:, None] >> np.arange(bits)) & 1
    return np.packbits(np.concatenate([rest.astype(np.uint8).ravel(), unary])).tobytes()


def decode(code: bytes, count: int, span: int) -> np.ndarray:
    """The ``count`` values that :func:`encode` was given."""
    bits = _remainder_bits(count, span)
    stream = np.unpackbits(np.frombuffer(code, np.uint8))
    rest = stream[: count * bits].reshape(count, bits).astype(np.int64) @ (np.int64(1) << np.arange(bits, dtype=np.int64))
    ends = np.flatnonzero(stream[count * bits :])[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    return np.cumsum((quotients << bits) + rest + 1) - 1
