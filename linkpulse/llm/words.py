"""Vectorised word splitting inside Arrow tasks.

Spark hands a task its rows as Arrow batches. The helpers here cut a batch
into slices of bounded text size and find, for all texts of a slice at once,
where each word starts and ends and a 64-bit hash of its bytes. Texts are
UTF-8, so a class of ASCII characters is a class of bytes, and every byte of a
longer character lies above 0x7F.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

# Bytes that end a word: the six ASCII white space characters.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
# Bytes that are neither an ASCII digit or letter nor part of a longer character.
MARKS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """Words of the texts of a slice, in order."""

    data: np.ndarray     # bytes of all texts, one after another
    start: np.ndarray    # first byte of each word in data
    end: np.ndarray      # byte after the last of each word
    first: np.ndarray    # number of words before each text, and in all (one entry more than texts)
    offsets: np.ndarray  # first byte of each text in data, and the size of data

    def rows(self) -> np.ndarray:
        """Index of the text each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def text(self, i: int) -> str:
        return self.data[self.start[i]:self.end[i]].tobytes().decode()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES, most: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows of the batches in order, cut so that a slice holds about ``size`` bytes of text, or one longer text.

    With ``most``, no slice has more rows than that.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(raw_texts(batch.column(column))[1][1:] - raw_texts(batch.column(column))[1][:-1])
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            to = min(to, at + (most or to))
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()  # the Python worker lives on after its task


def rows_with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``text`` beside the struct ``row`` that holds them, without a copy."""
    for batch in batches:
        row = batch.column("row")
        yield pa.RecordBatch.from_arrays([row.field("doc_id"), row.field("text"), row], ["doc_id", "text", "row"])


def raw_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and where each text starts in them; null counts as empty."""
    column = pa.array(column.fill_null(""), pa.large_string()) if column.null_count else column.cast(pa.large_string())
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return values[offsets[0]:offsets[-1]], offsets - offsets[0]


@cache
def _byte_table(separators: bytes) -> np.ndarray:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


@cache
def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def split_words(column: pa.Array, separators: bytes = BLANKS, lower: bool = False) -> Words:
    """Maximal runs of bytes outside ``separators``; ``lower`` turns A-Z to a-z first."""
    data, offsets = raw_texts(column)
    if lower:
        data = _lower_table()[data]
    inside = _byte_table(separators)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]  # a word never runs on into the next text
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


_FACTOR = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        both = []
        for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        if size > 4 * SLICE_BYTES:  # one very long text: not kept
            return both[0], both[1]
        _POWERS[:] = both
    return _POWERS[0], _POWERS[1]


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_byte_values()[words.data] * up[:len(words.data)], out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * down[words.start])


def gather(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes begin[0], begin[0]+1, ... (length[0] of them), then those of the next run, and so on."""
    before = np.cumsum(length) - length
    return np.repeat(begin - before, length) + np.arange(int(length.sum()))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive 64-bit values."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:len(values) - size + 1])


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive bytes."""
    return window_hashes(_byte_values()[data], size)
