"""Texts cut into words at ASCII white space, for a whole Arrow batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts as one array of bytes, and the number of the first word of each text (and of the end).

    A null text has no words. With `lower`, A to Z become small letters.
    """
    texts = pc.fill_null(texts, "").cast(pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    if lower:
        data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    ends = np.cumsum(inside, dtype=np.int32)
    limits = np.append(ends[starts] - 1, ends[-1:] if len(data) else 0).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(limits), pa.py_buffer(data[inside])])
    return words, np.searchsorted(starts, offsets)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` neighbours of `values`, their order included."""
    count = max(len(values) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for step in range(width):
        hashes = (hashes ^ values[step : step + count].astype(np.uint64)) * np.uint64(0x9FB21C651E98DF25)
        hashes ^= hashes >> np.uint64(29)
    return hashes
