"""Hashed words and word shingles of whole texts, computed on Arrow buffers.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Every word becomes one 64-bit
hash without a Python object per word, so a task reads its texts at memory
speed.  Texts are taken in slices of bounded size; a single text longer than
a slice is taken alone and whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_RANDOM = np.random.default_rng(20240501)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_VALUE[65:91] = _VALUE[97:123]
_VALUE[_WHITE] = 0
_BASE = 0x9E3779B97F4A7C15
_STEPS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse, grown as texts need them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES)
            self.up, self.down = (self._row(base, size) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _row(base: int, n: int) -> np.ndarray:
        row = np.full(n, base, np.uint64)
        row[0] = 1
        return np.cumprod(row, dtype=np.uint64)


_POWERS = _Powers()


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row borders) for runs of rows of about SLICE_BYTES.

    A NULL text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, side="right")) - 1)
        yield row, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_hashes(raw: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of every row, in order: their hashes, and where each row's words begin (one more at the end)."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(borders), np.int64)
    white = _WHITE[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[borders] = True
    starts = np.flatnonzero(~white & (np.concatenate(([True], white[:-1])) | cut[:-1]))
    ends = np.flatnonzero(~white & (np.concatenate((white[1:], [True])) | cut[1:]))
    up, down = _POWERS.upto(len(raw))
    total = np.cumsum(_VALUE[raw] * up, dtype=np.uint64)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    hashes = mix((total[ends] - before) * down[starts])
    return hashes, np.searchsorted(starts, borders)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each row's distinct shingles of ``width`` words: (first row, sorted hashes of the rows in turn, borders).

    A row with fewer words has its whole word sequence as its only shingle; a
    row without words has none.
    """
    for first, raw, borders in text_slices(texts):
        words, at = word_hashes(raw, borders)
        sums = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            sums += words[k : len(words) - width + 1 + k] * _STEPS[k]
        sums = mix(sums)
        sets = []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= width:
                s = np.sort(sums[a : b - width + 1])
                sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
            elif b > a:
                short = (words[a:b] * _STEPS[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                sets.append(mix(np.array([short], np.uint64)))
            else:
                sets.append(words[:0])
        yield first, np.concatenate(sets), np.cumsum([0, *map(len, sets)])
