"""Whole groups of sorted rows, many at a time, inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """First row of each run of rows that are equal in all ``columns``."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(changed)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches, dealt anew so that rows equal in ``keys`` stay together.

    The last run of a batch waits for the next one, so memory holds a batch
    and the longest run.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(run_starts(*[batch.column(k).to_numpy(zero_copy_only=False) for k in keys])[-1])
        same = waiting and all(waiting[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if last == 0 and (same or not waiting):
            waiting.append(batch)
            continue
        if same or last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
        else:
            yield pa.Table.from_batches(waiting)
        waiting = [batch.slice(last)]
    if waiting:
        yield pa.Table.from_batches(waiting)
