"""Whitening of vectors, with equal vectors counted instead of repeated.

Equal vectors become one row with their number as its weight. The covariance
is the weighted sum of the centred vectors' products, one matrix product per
batch, and each distinct vector is whitened once before the rows get theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.staging import hot_keys, join_beside_hot, staged
from linkpulse.llm.vectors import integer_vectors


class Fit(NamedTuple):
    """What whitening needs to know of all vectors of one length."""

    n: int                  # rows
    sums: np.ndarray        # exact sum of each dimension
    axes: np.ndarray        # unit eigenvectors of the covariance, one per column, largest eigenvalue first
    values: np.ndarray      # their eigenvalues
    total: float            # trace of the covariance

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n


def _by_size(batches: Iterator[pa.RecordBatch], column: str, kind: type) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, weights and matrix of the packed vectors of each batch."""
    for batch in batches:
        packed = batch.column(column)
        sizes = packed.cast(pa.large_binary()).to_pylist()
        lengths = np.fromiter(map(len, sizes), int, len(sizes)) // 8
        weights = batch.column("weight").to_numpy()
        for size in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == size)
            yield size, weights[rows], np.frombuffer(b"".join(sizes[i] for i in rows), kind).reshape(-1, size)


def _totals(vectors: DataFrame, column: str, kind: type, rows_of: Callable, whole: bool = False) -> dict[int, tuple[int, np.ndarray]]:
    """Number of rows and summed matrix ``rows_of(size, weights, matrix)`` of all vectors, by their length;
    ``whole`` if its entries are integers.

    Each task adds up its own; the lines of the matrices are then added up by
    line, so what reaches the driver depends on the vectors' length alone.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for size, weights, x in _by_size(batches, column, kind):
            old = sums.get(size, [0, 0])
            sums[size] = [old[0] + int(weights.sum()), old[1] + rows_of(size, weights, x)]
        for size, (n, lines) in sums.items():
            yield pa.RecordBatch.from_pydict({"size": [size] * len(lines), "line": list(range(len(lines))),
                                              "n": [n] * len(lines), "part": [line.tobytes() for line in lines]})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(p, dtype) for p in parts["part"]], axis=0)
        return pd.DataFrame({"size": [parts["size"].iloc[0]], "line": [parts["line"].iloc[0]], "n": [parts["n"].sum()],
                             "part": [total.astype(dtype).tobytes()]})

    schema, dtype = "size bigint, line bigint, n bigint, part binary", np.int64 if whole else np.float64
    lines = vectors.mapInArrow(add, schema).groupBy("size", "line").applyInPandas(merge, schema).collect()
    found: dict[int, list] = {}
    for row in sorted(lines, key=lambda r: r["line"]):
        found.setdefault(row["size"], [row["n"], []])[1].append(np.frombuffer(row["part"], dtype))
    return {size: (n, np.array(rows)) for size, (n, rows) in found.items()}


def _fit(distinct: DataFrame, components: int) -> dict[int, Fit]:
    sums = {size: (n, s[0]) for size, (n, s) in
            _totals(distinct, "x", np.int64, lambda _, w, x: (w @ x)[None, :], whole=True).items()}

    def products(size: int, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        n, s = sums[size]
        centred = (n * x - s) / n
        return (centred * weights[:, None]).T @ centred

    fits = {}
    for size, (n, matrix) in _totals(distinct, "x", np.int64, products).items():
        values, axes = np.linalg.eigh(matrix / n)
        values, axes = values[::-1], axes[:, ::-1]
        varied = values > values[0] * size * np.finfo(float).eps  # the rest is constant and cannot be whitened
        kept = np.flatnonzero(varied)[:components]
        fits[size] = Fit(n, sums[size][1], axes[:, kept], values[kept], float(np.trace(matrix / n)))
    return fits


def _identity_error(whitened: DataFrame) -> float:
    """Largest difference between the covariance of whitened vectors and the identity."""
    (n, sums), = _totals(whitened, "y", np.float64, lambda _, w, y: (w @ y)[None, :]).values()
    mean = sums[0] / n

    def products(size: int, weights: np.ndarray, y: np.ndarray) -> np.ndarray:
        return ((y - mean) * weights[:, None]).T @ (y - mean)

    (n, matrix), = _totals(whitened, "y", np.float64, products).values()
    return float(np.abs(matrix / n - np.eye(len(matrix))).max())


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Decorrelated components of unit variance for every vector.

    ``vectors`` needs ``vec_id`` and ``embedding`` (numbers); other columns are
    left out. Components x first become the integers ``floor(scale * x) + shift``, so
    equal vectors can be counted and sums are exact. Vectors that are null or
    empty, or hold a null, a non-finite or a huge number, take no part. All others
    count in the fit, repeated ones each time. Vectors of different lengths are
    fitted apart. An id may be null or repeated: each row gets its own result.
    Directions in which all vectors agree have no component. An empty table gives no rows.

    Returns a row for each vector and component: ``vec_id``, ``component`` (1 for the
    largest variance), ``n`` (vectors in the fit), ``deviation`` (sum of ``(n * x - sum)**2``
    over the dimensions, null beyond 64 bits), ``whitened``, ``explained`` (share of the
    total variance) and ``identity_error`` (largest difference between the covariance
    of all results and the identity).
    """
    spark = vectors.sparkSession
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in integer_vectors(batch.column("embedding"), scale, shift):
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)),
                                                  pa.array([v.tobytes() for v in x])], ["vec_id", "x"])

    packed = staged(vectors.select("vec_id", "embedding").mapInArrow(pack, f"vec_id {id_type}, x binary"), "integer_vectors")
    distinct = staged(packed.groupBy("x").agg(F.count("*").alias("weight")), "distinct_vectors")
    fits = _fit(distinct, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, weights, x in _by_size(batches, "x", np.int64):
            fit = fits[size]
            apart = fit.n * x - fit.sums
            exact = np.abs(apart.astype(float)).max(initial=0) ** 2 * size < 2.0 ** 62
            squares = (apart ** 2).sum(axis=1).tolist() if exact else [
                s if s < 1 << 63 else None for s in (apart.astype(object) ** 2).sum(axis=1)]
            y = fit.centred(x) @ fit.axes / np.sqrt(fit.values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([v.tobytes() for v in x]), pa.array(weights), pa.array(squares, pa.int64()),
                 pa.array([v.tobytes() for v in y]), pa.array(list(y), pa.list_(pa.float64()))],
                ["x", "weight", "deviation", "y", "parts"])

    whitened = staged(distinct.mapInArrow(project, "x binary, weight bigint, deviation bigint, y binary, parts array<double>"),
                      "whitened_vectors")
    errors = {size: _identity_error(whitened.where(F.octet_length("x") == 8 * size)) for size, f in fits.items() if len(f.values)}
    facts = [(size, i + 1, fit.n, float(v) / fit.total, errors[size])
             for size, fit in fits.items() for i, v in enumerate(fit.values)]
    facts = F.broadcast(spark.createDataFrame(facts, "size int, component int, n bigint, explained double, identity_error double"))

    # A vector that makes up much of the table is looked up in memory, so its rows stay where they are.
    hot = hot_keys(whitened, "x", "weight", sum(f.n for f in fits.values()))
    joined = join_beside_hot(packed, whitened.drop("weight", "y"), "x", hot)
    each = joined.select("vec_id", (F.octet_length("x") / 8).cast("int").alias("size"), "deviation",
                         F.posexplode("parts").alias("at", "whitened")).withColumn("component", F.col("at") + 1)
    return each.join(facts, ["size", "component"]).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
