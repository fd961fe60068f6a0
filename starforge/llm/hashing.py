"""Hashes of words and word runs, for functions that run on whole texts in Python."""

from __future__ import annotations

import numpy as np
import xxhash

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """Words between white space (space, tab to carriage return), A-Z lowered if asked."""
    data = (text or "").encode("utf-8", "replace")
    return (data.translate(_LOWER) if lower else data).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` values, of which there may be none.

    Two neighbouring or overlapping runs give one of up to twice their length.
    """
    if len(values) < length:
        return np.zeros(0, np.uint64)
    out, width = values, 1
    while width < length:
        step = min(width, length - width)
        out = (out[:-step] ^ (out[:-step] >> np.uint64(29))) * _MIX[0] + out[step:]
        width += step
    out = (out ^ (out >> np.uint64(32))) * _MIX[1]
    return out ^ (out >> np.uint64(29))
