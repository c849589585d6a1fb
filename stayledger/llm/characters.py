"""Texts as arrays of code points, for counting character sequences without a loop per character."""

from __future__ import annotations

from functools import cache

import numpy as np


@cache
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or zero if it is no letter."""
    table = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        if (character := chr(point)).isalpha():
            lower = character.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, a line break after each, and where each begins (and the last one ends)."""
    sizes = np.fromiter((len(text or "") + 1 for text in texts), np.int64, len(texts))
    joined = "\n".join(text or "" for text in texts) + "\n" * bool(texts)
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), np.concatenate([[0], np.cumsum(sizes)])


def trigram_buckets(points: np.ndarray, bits: int) -> np.ndarray:
    """Hash of each point with its neighbours, in 2**bits buckets."""
    points = points.astype(np.uint32)
    mixed = points * np.uint32(0x9E3779B1)
    mixed[1:] += points[:-1] * np.uint32(0x85EBCA77)
    mixed[:-1] += points[1:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - bits)
