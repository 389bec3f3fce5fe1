"""Integer vectors from columns of numbers, packed for work on whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LIMIT = 2.0 ** 40  # larger components would not keep sums and products exact


def integer_vectors(column: pa.Array, scale: int, shift: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix ``floor(scale * x) + shift`` of a list column's usable vectors, one length at a time.

    Left out are vectors that are null or empty, and those that hold a null, a
    non-finite number or a component of 2**40 or more after scaling.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float)
        values = np.floor(scale * flat.reshape(-1, size))
        usable = (np.abs(values) < LIMIT).all(axis=1)  # false for nan, too
        if usable.any():
            yield rows[usable], values[usable].astype(np.int64) + shift
