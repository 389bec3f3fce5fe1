"""Intermediate tables in the shared checkpoint folder, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.session import job_dir


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: what follows starts from files that every executor
    can read, so a lost executor costs only its own running tasks. ``options`` go to the Parquet writer.
    """
    path = job_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has no more: those whose hashed key is lowest.

    The share kept falls as the table grows, so the sample stays bounded if keys
    are unique and not null. The same keys give the same sample, however the
    table is partitioned.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(rows / total * (1 << 40)))


def sampled_texts(df: DataFrame, rows: int, size: int) -> DataFrame:
    """About ``rows`` different rows of ``df``, of about ``size`` bytes of ``text`` in all: those whose hashed text is lowest.

    Ids play no part, so missing and shared ones do no harm, and copies count
    once. Left out are null texts and any that alone has more than ``size`` bytes.
    """
    length = F.octet_length("text")
    df = df.where(length <= size)
    total = df.agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n"), F.avg(length).alias("mean")).first()
    share = min(rows, size / max(total["mean"] or 0, 1)) / max(total["n"], 1)
    if share < 1:
        df = df.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < int(share * (1 << 40)))
    return df.distinct()


def broadcast_if_small(df: DataFrame, name: str, rows: int = 100_000) -> DataFrame:
    """``df`` from staged files, marked for broadcast if it has at most ``rows`` rows; else joins shuffle it."""
    df = staged(df, name)
    return F.broadcast(df) if df.count() <= rows else df


HOT_SHARE = 1000


def hot_keys(counts: DataFrame, key: str, times: str, total: int) -> DataFrame:
    """Keys that stand in more than one of ``HOT_SHARE`` of all ``total`` rows: fewer than ``HOT_SHARE`` of them."""
    return F.broadcast(counts.where(F.col(times) * HOT_SHARE > total).select(key))


def join_beside_hot(rows: DataFrame, table: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``rows`` joined with ``table`` (one row per key) without gathering the rows of a hot key in one task."""
    return rows.join(F.broadcast(table.join(hot, key)), key).unionByName(rows.join(hot, key, "left_anti").join(table, key))
