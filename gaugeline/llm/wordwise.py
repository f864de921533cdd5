"""Encoding of many texts word by word, where each distinct word is encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes.
SLICE_BYTES = 1 << 24


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about ``SLICE_BYTES``."""
    part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def binary_array(ends: np.ndarray, data: np.ndarray) -> pa.Array:
    """Binary values that lie one after the other in ``data``; ``ends`` begins with 0."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])


def joined_values(values: pa.Array, at: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """All binary values in a row, and the places in it where the values numbered ``at`` begin."""
    return memoryview(values.buffers()[2] or b""), np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)[at]


def encode_by_word(
    texts: pa.Array, starts: Callable[[np.ndarray], np.ndarray], encode: Callable[[pa.Array], pa.Array]
) -> tuple[memoryview, np.ndarray]:
    """The encoded words of all texts in a row, and the place where each text begins, then the end.

    ``starts`` marks the bytes where words begin, besides the start of each
    text.  ``encode`` gets distinct words and returns their ``binary_array``.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    cut = np.append(starts(data), True)
    cut[ends - ends[0]] = True
    cuts = np.flatnonzero(cut).astype(np.int32)
    words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
    return joined_values(encode(words.dictionary).take(words.indices), np.searchsorted(cuts, ends - ends[0]))
