"""Readers for the landed tables the jobs work on.

Every reader takes the folder that holds the tables and returns a lazy
DataFrame, so Catalyst can prune columns and push filters into the Parquet
scan. Nothing is read eagerly and no schema is inferred from the data beyond
the Parquet footer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED_LINES = "feed_lines"
RELAY_LINES = "relay_lines"
REDIRECTS = "redirects"
EMBED_REPLIES = "embed_replies"
BOARD_UPDATES = "board_updates"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw post feed: ``line_id, received_at, value`` (one JSON post per line, dirt included)."""
    return read_table(spark, base_dir, FEED_LINES).select("line_id", "received_at", "value")


def read_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines as relayed to the counter: ``seq, received_at, line``."""
    return read_table(spark, base_dir, RELAY_LINES).select("seq", "received_at", "line")


def read_redirects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log of redirect fetches: ``url, fetched_at, status, location``."""
    return read_table(spark, base_dir, REDIRECTS).select("url", "fetched_at", "status", "location")


def read_embed_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log of embed service calls: ``request_url, fetched_at, status, body``."""
    return read_table(spark, base_dir, EMBED_REPLIES).select("request_url", "fetched_at", "status", "body")


def read_board_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaderboard payloads received by the web server: ``update_id, received_at, body``."""
    return read_table(spark, base_dir, BOARD_UPDATES).select("update_id", "received_at", "body")
