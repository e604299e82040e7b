"""Texts as flat arrays: words and their hashes for many documents at once.

Tasks get texts as Arrow arrays, whose bytes already lie in one buffer. The
helpers here cut that buffer into words and hash them with a few passes of
numpy over it, instead of a Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text taken at a time; one longer text is taken whole.
SLICE_BYTES = 2_000_000
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but letters; bytes of other scripts count as letters.
NOT_LETTER = np.array([not (chr(b).isalpha() or b >= 0x80) for b in range(256)])
LOWER_ASCII = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def returns_memory(work: Callable) -> Callable:
    """`work` on Arrow batches, then freed memory goes back to the system.

    Python workers are used again by later tasks; without this, each would
    keep as much memory as its hungriest task ever took.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it, others don't
        if trim:
            trim(0)
    return task


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an array of non-null texts into runs of rows: first, last, their bytes and each row's bounds."""
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw, first = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words:
    """The words of a run of texts: start, end and row of each."""

    _powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, raw: np.ndarray, bounds: np.ndarray, separator: np.ndarray = WHITE):
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = ~separator[raw]
        new_text = np.zeros(len(raw) + 1, bool)
        new_text[bounds] = True
        edge = inside[1:] & (~inside[:-1] | new_text)
        self.starts = np.flatnonzero(edge[:len(raw)])
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
        self.bounds = np.searchsorted(self.starts, bounds)  # words of row i: bounds[i] to bounds[i + 1]
        self.rows = np.repeat(np.arange(len(bounds) - 1), np.diff(self.bounds))
        self.raw = raw

    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Sums of byte values times powers of a base, so that any stretch can be hashed; and the inverse powers."""
        n = len(self.raw) + 1
        if len(Words._powers[0]) < n:
            grow = lambda base: np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n + n // 4, base, np.uint64)]))
            Words._powers = grow(np.uint64(_BASE)), grow(np.uint64(_INVERSE))
        sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_VALUES[self.raw] * Words._powers[0][:n - 1], out=sums[1:])
        return sums, Words._powers[1]

    def hashes(self) -> np.ndarray:
        sums, inverse = self._sums()
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def prefix_hashes(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hashes of the first `sizes` bytes of the chosen words, unlike those of whole words."""
        sums, inverse = self._sums()
        start = self.starts[words]
        return mix((sums[start + sizes] - sums[start]) * inverse[start] + np.uint64(1))


def ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n words in a row within each text, and each text's bounds among them.

    A text of fewer words, but at least one, counts as a single n-gram of all its words.
    """
    counts = np.diff(bounds)
    grams = np.maximum(counts - n + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(grams)])
    first = np.repeat(bounds[:-1] - ends[:-1], grams) + np.arange(ends[-1])
    out, last = np.zeros(len(first), np.uint64), np.repeat(bounds[1:], grams)
    for i in range(n):
        at = first + i
        word = hashes[np.minimum(at, len(hashes) - 1)] if len(hashes) else out
        out = out * np.uint64(_BASE) + np.where(at < last, word, np.uint64(0))
    return mix(out), ends
