"""Word hashes of whole texts, computed on the UTF-8 bytes of many rows at once.

Words are runs of characters other than space and the controls 0x09-0x0D, with A-Z in lower case. A
running polynomial sum over the bytes gives every word's 64-bit hash from two positions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stratiform.llm.arrow_text import runs

BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for every i below ``size`` or more."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        table = np.full(max(size, BLOCK_BYTES), base, np.uint64)
        table[0] = 1
        known = _powers[base] = np.multiply.accumulate(table)
    return known


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass(frozen=True)
class Words:
    """Hash and byte span of every word, and each row's first word (one more than rows)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def _block_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of one block; words end at the given offsets."""
    size = len(data)
    solid = ~_SEPARATOR[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | edge[1:size]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:size]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power_table(_BASE, size)[:size], out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), size)
    return mix64((sums[ends] - sums[starts]) * inverse[starts]), starts, ends


def _cuts(data: np.ndarray) -> list[int]:
    """Where to cut a long row into blocks, each ending at a separator."""
    cuts = [0]
    while cuts[-1] < len(data):
        end = cuts[-1] + BLOCK_BYTES
        while end < len(data):
            first = max(cuts[-1], end - BLOCK_BYTES)
            gaps = np.flatnonzero(_SEPARATOR[data[first:end]])
            if len(gaps):
                end = first + int(gaps[-1]) + 1
                break
            end += BLOCK_BYTES
        cuts.append(min(end, len(data)))
    return cuts


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of rows that lie in ``data`` between successive ``offsets``, which start at 0."""
    parts = []
    for first, end in runs(offsets, BLOCK_BYTES):
        low, high = int(offsets[first]), int(offsets[end])
        cuts = [0, high - low] if high - low <= BLOCK_BYTES else _cuts(data[low:high])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                inner = offsets[first : end + 1] - low if len(cuts) == 2 else np.array([0, b - a])
                hashes, starts, ends = _block_words(data[low + a : low + b], inner)
                parts.append((hashes, starts + low + a, ends + low + a))
    if not parts:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    hashes, starts, ends = (np.concatenate(column) for column in zip(*parts, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))
