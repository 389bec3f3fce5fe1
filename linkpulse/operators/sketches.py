"""Frequent items in bounded memory (Misra-Gries summaries).

Each task folds its rows, one Arrow batch at a time, into at most
``counters`` (key, count) pairs; the per-task summaries are then merged with
one more reduction. The most frequent keys stay even if nothing is left of
their counts, so evenly spread keys still fill the summary. Misra-Gries summaries are mergeable: every estimate is an
underestimate by at most ``N / (counters + 1)`` for ``N`` rows in total, and
any key with more than that many occurrences is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries reduction: keep the largest counts, less the (counters+1)-th largest one."""
    if len(counts) <= counters:
        return counts
    largest = counts.nlargest(counters + 1)
    return largest.iloc[:-1] - largest.iloc[-1]


def _summarize(key: str, counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[key].value_counts(dropna=True)
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), counters)
        yield pd.DataFrame({"key": pd.Series(summary.index, dtype=object), "count": summary.values.astype("int64")})

    return run


def frequent_items(df: DataFrame, key: str, counters: int = 2000) -> DataFrame:
    """``(key, estimate)``: Misra-Gries heavy hitters of column ``key``.

    ``estimate`` never exceeds the true count and falls short by at most
    ``N / (counters + 1)`` for ``N`` input rows.
    """
    per_task = df.select(F.col(key).cast("string").alias(key)).mapInPandas(
        _summarize(key, counters), schema="key string, count long"
    )
    merged = per_task.groupBy("key").agg(F.sum("count").alias("count"))
    # The merged summaries may hold up to tasks * counters keys; one more cut
    # at the (counters+1)-th largest count keeps the same error bound.
    ranked = merged.orderBy(F.col("count").desc(), F.col("key")).limit(counters + 1)
    whole = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("key")))
    cut = F.when(F.count(F.lit(1)).over(whole) > counters, F.min("count").over(whole)).otherwise(F.lit(0))
    return (
        ranked.withColumn("cut", cut)
        .withColumn("place", place)
        .where(F.col("place") <= counters)
        .select("key", (F.col("count") - F.col("cut")).alias("estimate"))
    )
