"""Distinct word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stratiform.llm.arrow_text import runs, text_bytes
from stratiform.llm.words import BLOCK_BYTES, mix64, words_of

SHINGLE_WORDS = 5

_PLACE = np.random.default_rng(18).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every row.

    A row with fewer than ``words`` words has its whole word sequence as its only shingle; a null text
    or one without words has none.
    """
    data, offsets = text_bytes(column)
    found: list[np.ndarray] = []
    for first, end in runs(offsets, BLOCK_BYTES):
        at = offsets[first : end + 1]
        there = words_of(data[at[0] : at[-1]], at - at[0])
        hashes = there.hashes
        windows = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for place in range(words):
            windows += hashes[place : place + len(windows)] * _PLACE[place]
        windows = mix64(windows)
        for a, b in zip(there.rows[:-1].tolist(), there.rows[1:].tolist(), strict=True):
            if b - a >= words:
                found.append(np.unique(windows[a : b - words + 1]))
            elif b > a:
                short = (hashes[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                found.append(mix64(np.array([short], np.uint64)))
            else:
                found.append(np.zeros(0, np.uint64))
    return found
