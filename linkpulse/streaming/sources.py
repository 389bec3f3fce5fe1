"""Streaming sources and the streaming form of the link occurrences.

Landed files are read with a fixed schema (never inferred) and
``maxFilesPerTrigger``, so a backlog is consumed in bounded micro-batches in
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.posts import LINE_FIELDS, parse_feed
from linkpulse.functions.timecols import batch_id
from linkpulse.operators.links import DEFAULT_TRACKED, Tracked, counted_posts, link_occurrences, with_line

FEED_SCHEMA = "line_id bigint, received_at timestamp, value string"
RELAY_SCHEMA = "seq bigint, received_at timestamp, line string"
BOARD_UPDATE_SCHEMA = "update_id bigint, received_at timestamp, body string"

# Key that carries "this batch had input" through the per-link state; tokens
# are never empty, so it cannot collide with a link.
BATCH_MARK = ""


def read_stream(spark: SparkSession, source_dir: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def feed_occurrences(feed: DataFrame, tracked: Tracked = DEFAULT_TRACKED) -> DataFrame:
    """``(batch_id, url)`` for every counted link occurrence of a feed, plus one
    ``BATCH_MARK`` row per input row so that batches without links are seen."""
    posts = counted_posts(parse_feed(feed, fields=LINE_FIELDS), tracked.languages, tracked.keywords)
    occ = link_occurrences(with_line(posts), keep=("received_at",), marker=tracked.marker)
    links = occ.select(batch_id(F.col("received_at")).alias("batch_id"), "url")
    marks = feed.select(batch_id(F.col("received_at")).alias("batch_id"), F.lit(BATCH_MARK).alias("url"))
    return links.unionByName(marks)


def relay_occurrences(lines: DataFrame) -> DataFrame:
    """``(batch_id, url)`` for every link token of relayed lines, plus one mark per line."""
    occ = link_occurrences(lines, "line", keep=("received_at",))
    links = occ.select(batch_id(F.col("received_at")).alias("batch_id"), "url")
    marks = lines.select(batch_id(F.col("received_at")).alias("batch_id"), F.lit(BATCH_MARK).alias("url"))
    return links.unionByName(marks)
