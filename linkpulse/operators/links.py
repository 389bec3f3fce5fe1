"""From usable posts to counted link occurrences, totals and boards."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.posts import usable_posts
from linkpulse.functions.text import (
    DEFAULT_KEYWORDS,
    DEFAULT_LANGUAGES,
    LINK_MARKER,
    compose_line,
    in_languages,
    link_tokens,
    mentions_keyword,
    tokens,
)
from linkpulse.functions.timecols import batch_id
from linkpulse.operators.ranking import DEFAULT_K, prefix_top_k


class Tracked(NamedTuple):
    """Which posts and links count: feed languages (None for all), keywords, and what a link contains."""

    languages: Iterable[str] | None = DEFAULT_LANGUAGES
    keywords: Iterable[str] = DEFAULT_KEYWORDS
    marker: str = LINK_MARKER


DEFAULT_TRACKED = Tracked()


def counted_posts(
    parsed: DataFrame,
    languages: Iterable[str] | None = DEFAULT_LANGUAGES,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Usable posts in a tracked language that mention a tracked keyword.

    ``languages=None`` keeps every language.
    """
    posts = usable_posts(parsed)
    if languages is not None:
        posts = posts.where(in_languages(F.col("lang"), languages))
    return posts.where(mentions_keyword(F.col("text"), keywords))


def with_line(posts: DataFrame) -> DataFrame:
    """Add ``line``: the text line the counter receives for each post."""
    return posts.withColumn("line", compose_line(F.col("text"), F.col("video_url")))


def link_mentions(posts: DataFrame, keep: Iterable[str] = ("line_id", "received_at"), marker: str = LINK_MARKER) -> DataFrame:
    """One row per link occurrence in each post's line, with its 1-based token position.

    ``position`` counts every non-empty token of the line, links or not.
    """
    lines = with_line(posts)
    exploded = lines.select(*keep, F.posexplode(tokens(F.col("line"))).alias("pos", "url"))
    return exploded.where(F.col("url").contains(marker)).select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), "url"
    )


def link_occurrences(lines: DataFrame, line_col: str = "line", keep: Iterable[str] = (), marker: str = LINK_MARKER) -> DataFrame:
    """One row per link token of ``line_col``; the cheaper path when positions are not needed."""
    return lines.select(*keep, F.explode(link_tokens(F.col(line_col), marker)).alias("url"))


def mention_counts(mentions: DataFrame, key: str = "url", name: str = "mentions") -> DataFrame:
    """Occurrences per link; a partial aggregate before the shuffle absorbs hot links."""
    return mentions.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_history(mentions: DataFrame, ts_col: str = "received_at") -> DataFrame:
    """``(batch_id, url, mentions)``: a link's running total after each batch that mentions it.

    Occurrences are first counted per (batch, link), so the running-sum window
    over a link holds at most one row per batch, however hot the link is.
    """
    per_batch = (
        mentions.withColumn("batch_id", batch_id(F.col(ts_col)))
        .groupBy("batch_id", "url")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    running = Window.partitionBy("url").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select("batch_id", "url", F.sum("n").over(running).cast("bigint").alias("mentions"))


def board_history(
    history: DataFrame,
    batches: DataFrame,
    k: int = DEFAULT_K,
    initial: DataFrame | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """``(batch_id, rank, url, mentions)``: the top ``k`` links by all-time total as of every batch.

    ``history`` is :func:`count_history` output and ``batches`` lists every
    batch to report (``batch_id``), including batches without any link, whose
    board repeats the previous one. Links idle in a batch keep their totals.
    ``initial`` is the ``(url, mentions)`` board left by earlier batches, if any.
    """
    boards = prefix_top_k(
        history.select(F.col("batch_id").alias("step"), F.col("url").alias("key"), F.col("mentions").alias("value")),
        batches.select(F.col("batch_id").alias("step")),
        k,
        initial=None if initial is None else initial.select(F.col("url").alias("key"), F.col("mentions").alias("value")),
        bounds=bounds,
    )
    return boards.select(
        F.col("step").alias("batch_id"), "rank", F.col("key").alias("url"), F.col("value").alias("mentions")
    )


def feed_batches(feed: DataFrame, ts_col: str = "received_at") -> DataFrame:
    """Every batch holding at least one feed row, of any status."""
    return feed.select(batch_id(F.col(ts_col)).alias("batch_id")).distinct()


def first_appearance(boards: DataFrame) -> DataFrame:
    """``(url, first_batch, first_rank)``: where each link first appeared on a board."""
    first = boards.groupBy("url").agg(F.min(F.struct("batch_id", "rank")).alias("f"))
    return first.select("url", F.col("f.batch_id").alias("first_batch"), F.col("f.rank").alias("first_rank"))


def videos_payload(urls, label: str = "videos") -> "F.Column":
    """JSON text ``{label: [...]}`` of an array column of links."""
    return F.to_json(F.struct(urls.alias(label)))


def board_payloads(boards: DataFrame, batches: DataFrame, label: str = "videos") -> DataFrame:
    """``(batch_id, payload)`` for every listed batch; an empty board gives ``{label: []}``."""
    per_batch = boards.groupBy("batch_id").agg(F.array_sort(F.collect_list(F.struct("rank", "url"))).alias("b"))
    joined = batches.select("batch_id").join(per_batch, "batch_id", "left")
    urls = F.coalesce(F.transform(F.col("b"), lambda x: x["url"]), F.array().cast("array<string>"))
    return joined.select("batch_id", videos_payload(urls, label).alias("payload"))
