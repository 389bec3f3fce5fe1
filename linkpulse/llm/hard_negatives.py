"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are kept by dimension in blocks. For each anchor a block is read one
dimension after another, those where the anchor is largest first. What the unread
dimensions can still add lies between bounds known from each dimension's least and
greatest value in the block, so most rows are ruled out before their scores are known.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.staging import staged
from linkpulse.llm.vectors import integer_vectors

BLOCK_ROWS = 8192
ANCHOR_ROWS = 512
DIMENSIONS_READ = 8  # between two looks at the bounds


def _blocks(vectors: DataFrame, scale: int, rows: int) -> DataFrame:
    """``size, ids, labels, columns, known``: blocks of rows, their vectors stored by dimension.

    ``known`` holds the array column of that name, of one length in all rows.
    """
    names = ["size", "ids", "labels", "columns", "known"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                for usable, x in integer_vectors(part.column("embedding"), scale):
                    ids, labels, known = (part.column(c).take(pa.array(usable)) for c in ("vec_id", "label", "known"))
                    own = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in (ids, labels, known.flatten())]
                    cells = x.shape[1], own[0], own[1], np.ascontiguousarray(x.T), own[2]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([c if isinstance(c, int) else c.tobytes()]) for c in cells], names)

    return vectors.select("vec_id", "label", "embedding", "known").mapInArrow(
        pack, "size bigint, ids binary, labels binary, columns binary, known binary")


def scan(columns: np.ndarray, anchor: np.ndarray, rows: np.ndarray,
         able: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that ``able`` lets through to the end, and their exact scores.

    ``able(low, high)`` gets bounds on the scores of the rows left and says which may still qualify.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * columns.min(axis=1), anchor * columns.max(axis=1)], axis=0)[:, order]
    unread = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)
    score = np.zeros(len(rows), np.int64)
    for at in range(0, len(order), DIMENSIONS_READ):
        now = order[at:at + DIMENSIONS_READ]
        score = score + anchor[now] @ columns[now][:, rows]
        low, high = unread[:, min(at + DIMENSIONS_READ, len(order))]
        left = able(score + low, score + high)
        rows, score = rows[left], score[left]
    return rows, score


def _threshold(low: np.ndarray, k: int) -> float:
    """What a row must reach to be among the ``k`` best, given that others have at least the scores ``low``."""
    return np.partition(low, len(low) - k)[len(low) - k] if len(low) >= k else -np.inf


def _best(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Rows that may be among the ``k`` with the highest scores, or tie with them."""
    return lambda low, high: high >= _threshold(low, k)


def _best_within(windows: list[tuple[int, int]], k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Rows that may be among the ``k`` best of any of the ``windows`` of scores, ends included."""
    def able(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        left = np.zeros(len(low), bool)
        for least, most in windows:
            sure = low[(low >= least) & (high <= most)]
            left |= (high >= max(least, _threshold(sure, k))) & (low <= most)
        return left
    return able


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _meet(blocks: DataFrame, anchors: DataFrame, search: Callable, columns: str) -> DataFrame:
    """``anchor_id`` and ``columns``: what ``search`` finds for every anchor in every block.

    Blocks and anchors are dealt to the rows and columns of a grid, one task for
    each cell. Anchors are copied more often, since there are fewer of them.
    """
    cells = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    across = max(1, round((cells / 50) ** 0.5))
    down = max(1, cells // across)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    asked = anchors.select("size", *[F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "columns", "known")])
    left = dealt(blocks.drop("known"), "down", down, "across", across)
    right = dealt(asked.withColumn("ids", F.col("anchor_ids")), "across", across, "down", down).drop("ids")
    names = ["anchor_id", *[c.split()[0] for c in columns.split(", ")]]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cell = {c: batch.column(c)[i].as_buffer() for c in batch.schema.names if c != "size"}
                cell = {c: np.frombuffer(b, np.int64) for c, b in cell.items()}
                ids, labels, columns = cell["ids"], cell["labels"], cell["columns"].reshape(-1, len(cell["ids"]))
                asked = cell["anchor_ids"]
                vectors = cell["anchor_columns"].reshape(-1, len(asked)).T
                known = cell["anchor_known"].reshape(len(asked), -1)
                found = []
                for j, anchor in enumerate(asked):
                    same = labels == cell["anchor_labels"][j]
                    for part in search(ids, same, columns, int(anchor), vectors[j], known[j]):
                        found.append((np.full(len(part[-1]), anchor), *part))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    return left.join(right, ["size", "down", "across"]).select(
        *blocks.drop("known", "size").columns, *asked.drop("size").columns).mapInArrow(find, f"anchor_id bigint, {columns}")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   between: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels whose score is near the positive's.

    Both tables need ``vec_id`` (a unique integer), ``label`` (an integer) and
    ``embedding`` (numbers); other columns are left out. Anchors are rows of
    ``vectors``. A score is the inner product of the integers ``floor(scale * x)``. An
    anchor's positives are the ``positives`` other rows of its label with the highest scores,
    its negatives the first ``negatives`` rows of other labels whose score lies
    ``between`` these percentages of the positive's, ends included. Ties go to the
    smaller id. All rows there are come if they are fewer. Rows whose id or
    label is null, or whose vector is null or empty or holds a null, a non-finite or a
    huge number, take no part. Only vectors of one length are compared. Empty tables give no rows.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    none = F.array().cast("array<bigint>")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    blocks = staged(_blocks(vectors.where(usable).withColumn("known", none), scale, BLOCK_ROWS), "vector_blocks")
    anchors = anchors.where(usable).select("vec_id", "label", "embedding")

    def same_label(ids, same, columns, anchor, vector, known):
        rows, scores = scan(columns, vector, np.flatnonzero(same & (ids != anchor)), _best(positives))
        yield _first(ids[rows], scores, positives)

    near = _meet(blocks, _blocks(anchors.withColumn("known", none), scale, ANCHOR_ROWS), same_label,
                 "positive_id bigint, positive_score bigint")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = staged(near.withColumn("at", F.row_number().over(order)).where(F.col("at") <= positives), "positives")

    # The positives' scores, in order; an anchor with fewer gets the last one again.
    scores = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("at", "positive_score"))).alias("s"))
    scores = scores.select(F.col("anchor_id").alias("vec_id"), F.transform(
        F.sequence(F.lit(1), F.lit(positives)), lambda i: F.col("s")[F.least(i, F.size("s")) - 1]["positive_score"]).alias("known"))
    least, most = between

    def other_label(ids, same, columns, anchor, vector, known):
        windows = [(-(-least * s // 100), most * s // 100) for s in known.tolist()]
        rows, scores = scan(columns, vector, np.flatnonzero(~same), _best_within(windows, negatives))
        for at, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            best = _first(ids[rows[inside]], scores[inside], negatives)
            yield np.full(len(best[0]), at + 1, np.int32), *best

    far = _meet(blocks, _blocks(anchors.join(scores, "vec_id"), scale, ANCHOR_ROWS), other_label,
                "at int, negative_id bigint, negative_score bigint")
    order = Window.partitionBy("anchor_id", "at").orderBy(F.desc("negative_score"), "negative_id")
    best = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return best.join(near, ["anchor_id", "at"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
