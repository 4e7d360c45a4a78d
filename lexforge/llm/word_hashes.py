"""Hashes of words and word windows, computed over whole batches of text at once.

A word is a run of bytes other than ASCII white space.  Its hash is a polynomial of
its bytes modulo 2**64, mixed so that all bits depend on all bytes; a window's hash
is a polynomial of its words' hashes, mixed likewise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SLICE_BYTES = 256 << 10


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Word hashes of some documents: those of document i are hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray | None = None  # each word's first byte

    def positions(self) -> np.ndarray:
        """Each word's place in its document."""
        return np.arange(len(self.hashes)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))

    def documents(self) -> np.ndarray:
        """Each word's document."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, size: int) -> np.ndarray:
        """Hash of the window that starts at each word; short by size - 1 at the end.

        Windows that reach into the next document are to be left out by the caller."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        total, factor = np.zeros(n, np.uint64), powers(_WORD, size)
        for i in range(size):
            total += self.hashes[i:i + n] * factor[i]
        return mixed(total)

    def starts_whole(self, size: int) -> np.ndarray:
        """For each window of ``windows``: whether it lies within one document."""
        n = max(0, len(self.hashes) - size + 1)
        return self.positions()[:n] + size <= np.repeat(np.diff(self.bounds), np.diff(self.bounds))[:n]


def _of_bytes(data: np.ndarray, starts: np.ndarray, lower: bool) -> Words:
    """``data`` holds the documents that begin at ``starts`` one after the other."""
    space = _IS_SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    first[starts[starts < len(data)]] = ~space[starts[starts < len(data)]]
    begins = np.flatnonzero(first)
    bounds = np.searchsorted(begins, np.append(starts, len(data)))
    if not len(begins):
        return Words(np.empty(0, np.uint64), bounds, begins)
    used = np.flatnonzero(~space)
    at = np.searchsorted(used, begins)
    sizes = np.diff(np.append(at, len(used)))
    place = np.arange(len(used)) - np.repeat(at, sizes)
    letters = (_LOWER[data[used]] if lower else data[used]).astype(np.uint64) + np.uint64(1)
    terms = letters * powers(_STEP, int(sizes.max()))[place]
    return Words(mixed(np.add.reduceat(terms, at)), bounds, begins)


def word_hashes(texts: pa.Array, lower: bool = False) -> Words:
    """Hashes of all words of ``texts``; NULL has none.  ``lower`` folds A-Z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)
    parts, start = [], 0
    while start < len(texts):  # as much as fits a processor's cache, in whole documents
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        part = _of_bytes(data[offsets[start]:offsets[end]], offsets[start:end] - offsets[start], lower)
        part.begins = part.begins + (offsets[start] - offsets[0])
        parts.append(part)
        start = end
    if not parts:
        return Words(np.empty(0, np.uint64), np.zeros(1, np.int64), np.empty(0, np.int64))
    shifts = np.cumsum([0] + [len(p.hashes) for p in parts])
    bounds = np.concatenate([p.bounds[:-1] + shift for p, shift in zip(parts, shifts)] + [shifts[-1:]])
    return Words(np.concatenate([p.hashes for p in parts]), bounds, np.concatenate([p.begins for p in parts]))


def text_slices(batches: Iterator[pa.RecordBatch], column: int, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``limit`` bytes of text, to bound working memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(int(start), int(end - start))
