"""Output tables written one slice at a time, so a rerun replaces instead of duplicating.

A table is a folder of Parquet partitions ``<column>=<value>`` (an epoch of a
stream, a version of a lookup, a day of a load). Writing a slice overwrites
exactly its own folder through Spark's committer, so a replayed micro-batch
or a reloaded day leaves the table as if it had run once. Readers discover
the partitions and filter on the partition column, which Spark prunes at
listing time.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def slice_path(table_dir: str, column: str, value) -> str:
    return os.path.join(table_dir, f"{column}={value}")


def write_slice(df: DataFrame, table_dir: str, column: str, value) -> None:
    """Replace the slice ``column=value`` of the table with ``df`` (empty frames write an empty slice)."""
    df.write.mode("overwrite").parquet(slice_path(table_dir, column, value))


def read_slices(spark: SparkSession, table_dir: str, schema: T.StructType | str, column: str,
                column_type: str = "bigint") -> DataFrame:
    """All slices of the table with the partition ``column``; an empty frame when none exists yet."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    part_type = spark.createDataFrame([], f"{column} {column_type}").schema.fields[0]
    full = T.StructType(list(schema.fields) + [part_type])
    try:
        return spark.read.schema(full).parquet(table_dir)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def slice_values(spark: SparkSession, table_dir: str, column: str, column_type: str = "bigint") -> list:
    """Partition values present in the table, ascending (a short list: one value per slice)."""
    try:
        parts = spark.read.parquet(table_dir).select(F.col(column).cast(column_type)).distinct().collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise
    return sorted(r[0] for r in parts)


def write_partitions(df: DataFrame, table_dir: str, column: str) -> None:
    """Replace those slices of the table for which ``df`` has rows; ``df`` may read from the table.

    The new files take the place of the old ones only when all are written.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(table_dir)


def _one_per_key(log: DataFrame, keys: list[str], order: str, pick: Callable[[Column], Column]) -> DataFrame:
    others = [c for c in log.columns if c not in keys]
    best = log.groupBy(*keys).agg(pick(F.struct(order, *[c for c in others if c != order])).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in others])


def latest_per_key(log: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` per key of a log of updates."""
    return _one_per_key(log, keys, order, F.max)


def first_per_key(log: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the least ``order`` per key."""
    return _one_per_key(log, keys, order, F.min)


def read_epoch(spark: SparkSession, table_dir: str, schema: T.StructType | str, epoch: int) -> DataFrame:
    """The slice of one epoch, read by its path; empty before the first epoch, an error if it is missing later."""
    if epoch < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(slice_path(table_dir, "epoch", epoch))
