"""Exact top-k search by inner product, reading sorted lists without random access.

Every component of the vectors is a list sorted by value. For a query, each
list is read from the end where it contributes most. What is still unread in
a list lies between its last read value and its far end, so each vector has a
lower and an upper bound on its score. Reading stops when no other vector can
reach the k-th best lower bound, and the scores of those left are resolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 512
FIRST_READ = 1 / 8


def _blocks(vectors: DataFrame, prefix: str, rows: int, scale: int) -> DataFrame:
    """Vectors of one length as rows of integer matrices; rows with nulls or non-finite numbers are left out."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                ids, lists = batch.column(0).slice(at, rows), batch.column(1).slice(at, rows)
                sizes = lists.value_lengths().fill_null(0).to_numpy()
                for size in np.unique(sizes[sizes > 0]).tolist():
                    same = np.flatnonzero(sizes == size)
                    values = lists.take(pa.array(same)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
                    whole = np.isfinite(values).all(axis=1)
                    if whole.any():
                        matrix = np.floor(scale * values[whole]).astype(np.int64)
                        own = ids.take(pa.array(same[whole])).to_numpy().astype(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([size]), pa.array([own.tobytes()]), pa.array([matrix.tobytes()])], names)

    names = ["size", f"{prefix}_ids", f"{prefix}_values"]
    return vectors.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(
        pack, f"size bigint, {prefix}_ids binary, {prefix}_values binary")


def best_in_block(values: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query id, vector ids and scores of the ``k`` best other vectors of a block, and of all that tie with the last."""
    n, size = values.shape
    order = np.argsort(values, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    lists = np.take_along_axis(values, order, axis=0).astype(float)
    exact = values.astype(float)
    rounding = size * np.abs(exact).max() * np.abs(queries).max() * 2.0 ** -50
    open_, read = np.arange(len(queries)), max(k + 1, int(n * FIRST_READ))
    while len(open_):
        read = min(read, n)
        up, down = np.maximum(queries[open_], 0).T.astype(float), np.minimum(queries[open_], 0).T.astype(float)
        high, low = rank >= n - read, rank < read
        upper = np.where(high, exact, lists[n - read]) @ up + np.where(low, exact, lists[read - 1]) @ down + rounding
        lower = np.where(high, exact, lists[0]) @ up + np.where(low, exact, lists[-1]) @ down - rounding
        own = ids[:, None] == query_ids[open_]
        upper[own], lower[own] = -np.inf, -np.inf
        reach = np.partition(lower, n - k, axis=0)[n - k] if n > k else np.full(len(open_), -np.inf)
        able = (upper >= reach) & ~own
        done = (able.sum(axis=0) <= 4 * k) | (read == n)
        for column in np.flatnonzero(done):
            left = np.flatnonzero(able[:, column])
            yield int(query_ids[open_[column]]), ids[left], values[left] @ queries[open_[column]]
        open_, read = open_[~done], 2 * read


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest inner product with each query.

    Both tables need ``vec_id`` (a unique integer) and ``embedding`` (numbers);
    other columns are left out. Components become ``floor(scale * x)``, so scores are
    exact integers. A query is not its own answer, ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` others gets them all. Vectors
    that are null or empty, hold a null or a non-finite number, or have no id take no part,
    and only vectors of one length are compared. Empty tables give no rows.

    Queries and vectors meet in blocks, each pair of blocks once. The queries
    are copied to every part of the vectors.
    """
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = _blocks(vectors, "vec", BLOCK_ROWS, scale).withColumn("part", F.pmod(F.xxhash64("vec_ids"), F.lit(parts)))
    right = _blocks(queries, "query", QUERY_ROWS, scale).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("vec_ids", "query_ids"))
                values, asked = (np.frombuffer(row[c], np.int64).reshape(-1, row["size"]) for c in ("vec_values", "query_values"))
                found = []
                for query, near, score in best_in_block(values, ids, asked, query_ids, k):
                    best = np.lexsort((near, -score))[:k]
                    found.append((np.full(len(best), query), near[best], score[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "vec_id", "score"])

    best = left.join(right, ["size", "part"]).mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
