"""Words of whole texts as NumPy arrays: positions, 64-bit hashes and hashes of word windows.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts are read straight from Arrow's
buffers, about a megabyte at a time, so memory does not grow with a batch.
Hashes are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer text needs more."""

    up = _powers(_BASE, 1)
    down = _powers(_BASE_INVERSE, 1)

    @classmethod
    def get(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            cls.up, cls.down = _powers(_BASE, count), _powers(_BASE_INVERSE, count)
        return cls.up[:count], cls.down[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive texts.

    data holds the texts' UTF-8 bytes one after another. Text i is
    data[text_at[i]:text_at[i + 1]] and has the words first[i] to
    first[i + 1] - 1; word j is data[start[j]:end[j]].
    """

    data: np.ndarray
    text_at: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash per word; with lower, A-Z count as a-z."""
        table = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
        return Runs(table[self.data]).hash(self.start, self.end)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


class Runs:
    """Hashes of any runs of a sequence of 64-bit values, in constant time each."""

    def __init__(self, values: np.ndarray):
        self.up, self.down = _Powers.get(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.up[:-1], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash per run values[start:end]; equal runs have equal hashes wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive values; shorter by size - 1 than its input."""
    start = np.arange(max(0, len(hashes) - size + 1))
    return Runs(hashes).hash(start, start + size)


def byte_runs(words: Words) -> Runs:
    """Hashes of any byte ranges of the texts, white space included."""
    return Runs(_BYTE_VALUES[words.data])


def _split(data: np.ndarray, text_at: np.ndarray) -> Words:
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[text_at] = True
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    start = np.flatnonzero(inside & (edge[:-1] | ~before[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return Words(data, text_at, np.searchsorted(start, text_at), start, end)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, words) over runs of texts of about chunk_bytes; null counts as empty.

    A longer text forms a run of its own, so that no text is ever cut.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        yield row, stop, _split(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop
