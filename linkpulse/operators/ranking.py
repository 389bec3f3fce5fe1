"""Top-k operators: global top-k, top-k per group, and top-k as of every step.

Ordering everywhere is by a value descending, then by a key ascending, which
for strings is code-point order (Spark compares UTF-8 bytes, which preserves
code-point order). Ties therefore never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_K = 10
# Steps per block of the prefix top-k fold. A block is folded in one pandas
# group holding at most (k + 1) rows per step, whatever the data volume, and
# the carry-in of each block is computed recursively over blocks of blocks.
# 4096 five-second batches is about 5.7 hours; two levels cover 2.6 years.
DEFAULT_BLOCK = 4096


def top_k(df: DataFrame, value: str, key: str, k: int = DEFAULT_K, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``value`` (ties by ``key`` ascending), numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every partition keeps
    its own top ``k`` and only those reach the final merge, so no global sort
    or shuffle of the input happens.
    """
    best = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    return best.withColumn(
        rank_col, F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc())).cast("int")
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    key: str,
    k: int,
    rank_col: str = "rank",
    extra_order: Sequence[Column] = (),
) -> DataFrame:
    """Top ``k`` rows of every group by ``value`` desc, then ``extra_order``, then ``key`` asc.

    A ``row_number() <= k`` filter lets Spark insert a partial WindowGroupLimit
    before the shuffle, so each map task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), *extra_order, F.col(key).asc())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


# ---------------------------------------------------------------------------
# Prefix top-k ("board as of every step")
# ---------------------------------------------------------------------------
#
# Rows (step, key, value) hold values that never decrease over steps for a key
# (running totals). The board at step s is the top k keys by their latest
# value among rows with step <= s. Because the top k of per-key maxima is a
# mergeable summary (a key outside the top k of both parts cannot enter the
# top k of their union), the board at s is the top k over
#   * the board at the end of the previous block (the carry-in), and
#   * the rows of s's own block up to s,
# and each block only needs its own top k per step. Carry-ins are the same
# problem one level up, with blocks as steps, so the recursion ends after
# log_BLOCK(span) levels.

_KIND_CARRY, _KIND_ROW, _KIND_MARK = 0, 1, 2

_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("block", T.LongType()),
        T.StructField("step", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)


def _fold_block(k: int, inclusive: bool):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        block = int(pdf["block"].iloc[0])
        kind = pdf["kind"].to_numpy()
        steps = pdf["step"].to_numpy()
        keys = pdf["key"].to_numpy()
        values = pdf["value"].to_numpy()

        state: dict[str, int] = {}
        for key, value in zip(keys[kind == _KIND_CARRY].tolist(), values[kind == _KIND_CARRY].tolist()):
            if value > state.get(key, -1):
                state[key] = value
        board = sorted(state.items(), key=lambda kv: (-kv[1], kv[0]))[:k]

        rows = kind == _KIND_ROW
        order = np.argsort(steps[rows], kind="stable")
        row_steps = steps[rows][order].tolist()
        row_keys = keys[rows][order].tolist()
        row_values = values[rows][order].tolist()
        marks = set(steps[kind == _KIND_MARK].tolist())

        out_step: list[int] = []
        out_rank: list[int] = []
        out_key: list[str] = []
        out_value: list[int] = []

        def emit(step: int) -> None:
            out_step.extend([step] * len(board))
            out_rank.extend(range(1, len(board) + 1))
            out_key.extend(kv[0] for kv in board)
            out_value.extend(kv[1] for kv in board)

        i, n = 0, len(row_steps)
        for step in sorted(marks.union(row_steps)):
            if not inclusive and step in marks:
                emit(step)
            if i < n and row_steps[i] == step:
                merged = dict(board)
                while i < n and row_steps[i] == step:
                    if row_values[i] > merged.get(row_keys[i], -1):
                        merged[row_keys[i]] = row_values[i]
                    i += 1
                board = sorted(merged.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
            if inclusive and step in marks:
                emit(step)
        return pd.DataFrame(
            {
                "block": np.full(len(out_step), block, dtype="int64"),
                "step": np.asarray(out_step, dtype="int64"),
                "rank": np.asarray(out_rank, dtype="int32"),
                "key": pd.Series(out_key, dtype="object"),
                "value": np.asarray(out_value, dtype="int64"),
            }
        )

    return fold


def _bounds(steps: DataFrame) -> tuple[int | None, int | None]:
    row = steps.agg(F.min("step").alias("lo"), F.max("step").alias("hi")).first()
    return row["lo"], row["hi"]


def _prefix(rows: DataFrame, marks: DataFrame, k: int, block: int, inclusive: bool, lo: int, hi: int) -> DataFrame:
    """Board for every mark step. ``rows``: (step, key, value); ``marks``: (step)."""
    blk = F.floor(F.col("step") / F.lit(block)).cast("bigint")
    # Only each step's own top k can matter at that step.
    cand = top_k_per_group(rows, ["step"], "value", "key", k, rank_col="_r").drop("_r")
    cand = cand.withColumn("block", blk)
    marks = marks.select("step").distinct().withColumn("block", blk)

    parts = [
        cand.select("block", F.lit(_KIND_ROW).alias("kind"), "step", "key", "value"),
        marks.select("block", F.lit(_KIND_MARK).alias("kind"), "step", F.lit(None).cast("string").alias("key"),
                     F.lit(None).cast("bigint").alias("value")),
    ]
    if lo // block != hi // block:
        # Summaries of whole blocks, then the exclusive board over earlier blocks.
        summary = cand.groupBy("block", "key").agg(F.max("value").alias("value"))
        carry = _prefix(
            summary.select(F.col("block").alias("step"), "key", "value"),
            marks.select(F.col("block").alias("step")),
            k,
            block,
            inclusive=False,
            lo=lo // block,
            hi=hi // block,
        )
        parts.append(
            carry.select(F.col("step").alias("block"), F.lit(_KIND_CARRY).alias("kind"),
                         F.lit(None).cast("bigint").alias("step"), "key", "value")
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    folded = union.groupBy("block").applyInPandas(_fold_block(k, inclusive), schema=_FOLD_SCHEMA)
    return folded.select("step", "rank", "key", "value")


def prefix_top_k(
    rows: DataFrame,
    steps: DataFrame,
    k: int = DEFAULT_K,
    block: int = DEFAULT_BLOCK,
    initial: DataFrame | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Top ``k`` keys as of every step listed in ``steps``.

    ``rows``: ``(step long, key string, value long)`` where a key's value never
    decreases with the step (a running total). ``steps``: ``(step long)``, the
    steps to report, which may include steps without rows. ``initial``:
    optional ``(key, value)`` board in force before the first step (the board
    left by earlier input). ``bounds``: the smallest and largest step, when
    the caller already knows them. Returns ``(step, rank, key, value)`` with
    rank 1..k, ordered by value desc then key asc; steps before the first row
    have no output.
    """
    lo, hi = bounds if bounds is not None else _bounds(steps)
    if lo is None:
        return rows.sparkSession.createDataFrame([], "step long, rank int, key string, value long")
    lo, hi = int(lo), int(hi)
    if initial is not None:
        rows = rows.unionByName(initial.select(F.lit(lo - 1).cast("bigint").alias("step"), "key", "value"))
        lo -= 1
    return _prefix(rows, steps, k, block, inclusive=True, lo=lo, hi=hi)


def sequence_number(df: DataFrame, order: Sequence[str], block: Column, name: str = "seq") -> DataFrame:
    """Add ``name``: 1-based position of each row in the global ``order``, without a global window.

    ``block`` must never decrease along ``order`` (for example a time column
    truncated to the day). Rows are numbered inside each block, and each block
    is offset by the sizes of the blocks before it, from a list with one row
    per block.
    """
    framed = df.withColumn("_blk", block)
    local = framed.withColumn("_local", F.row_number().over(Window.partitionBy("_blk").orderBy(*order)))
    sizes = framed.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(offsets, "_blk")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_blk", "_local", "_offset")
