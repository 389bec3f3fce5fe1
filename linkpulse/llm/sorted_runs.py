"""Sorted runs of byte strings: front coding, and merging without comparing known prefixes again."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


_ZSTD = pa.Codec("zstd", compression_level=3)


class Run(NamedTuple):
    """Distinct strings in order, and how many first bytes each shares with the one before."""

    strings: Sequence[bytes]
    shared: Sequence[int]


def first_difference(a: bytes, b: bytes, known: int = 0) -> int:
    """How many first bytes ``a`` and ``b`` share; the first ``known`` are known to be equal."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def neighbours_shared(strings: Sequence[bytes]) -> list[int]:
    """What each string of a sorted sequence shares with the one before; 0 for the first."""
    return [0, *map(first_difference, strings, strings[1:])] if strings else []


def pack(numbers: np.ndarray) -> bytes:
    """64-bit integers, compressed byte by byte: most of their upper bytes are alike."""
    return _ZSTD.compress(np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes(), asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    data = np.frombuffer(_ZSTD.decompress(packed, 8 * n, asbytes=True), np.uint8)
    return np.ascontiguousarray(data.reshape(8, -1).T).view(np.int64).ravel()


def front_code(run: Run) -> tuple[bytes, bytes, bytes]:
    """Shared lengths, remaining lengths, and the remaining bytes of all strings, compressed; the first one is whole."""
    shared = np.array([0, *run.shared[1:]][:len(run.strings)], np.int32)
    tails = [s[n:] for s, n in zip(run.strings, shared.tolist())]
    return shared.tobytes(), np.fromiter(map(len, tails), np.int32, len(tails)).tobytes(), _ZSTD.compress(b"".join(tails), asbytes=True)


def decode(shared: bytes, lengths: bytes, tails: bytes) -> Run:
    """The run that :func:`front_code` packed."""
    strings, last, at = [], b"", 0
    common, sizes = np.frombuffer(shared, np.int32).tolist(), np.frombuffer(lengths, np.int32).tolist()
    tails = _ZSTD.decompress(tails, sum(sizes), asbytes=True)
    for n, size in zip(common, sizes):
        last = last[:n] + tails[at:at + size]
        strings.append(last)
        at += size
    return Run(strings, common)


def merge(runs: Sequence[Run]) -> Iterator[tuple[int, int, int]]:
    """All strings of the runs in order, as run, index in it, and bytes shared with the string before.

    A loser tree picks the next string. Every string in it carries how much it
    shares with the last one that came out. Of two strings the one that shares
    more comes first; only if both share equally much are bytes compared, from
    there on. Equal strings of different runs come one after another.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    head = [0] * len(runs)
    tree: list[tuple[int, int]] = [(-1, -1)] * leaves  # loser of each match: shared bytes (-1: run is used up), run

    def match(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        left, right = runs[a[1]].strings[head[a[1]]], runs[b[1]].strings[head[b[1]]]
        n = first_difference(left, right, a[0])
        return (a, (n, b[1])) if left[n:n + 1] <= right[n:n + 1] else (b, (n, a[1]))

    entries = [(0, i) if i < len(runs) and runs[i].strings else (-1, i) for i in range(leaves)]
    node = leaves
    while node > 1:
        node //= 2
        played = [match(entries[2 * i], entries[2 * i + 1]) for i in range(node)]
        tree[node:2 * node] = [loser for _, loser in played]
        entries = [winner for winner, _ in played]
    best = entries[0]
    while best[0] >= 0:
        shared, run = best
        yield run, head[run], shared
        head[run] += 1
        best = (runs[run].shared[head[run]], run) if head[run] < len(runs[run].strings) else (-1, run)
        node = (leaves + run) // 2
        while node:
            if best[0] <= tree[node][0]:
                best, tree[node] = match(best, tree[node])
            node //= 2
