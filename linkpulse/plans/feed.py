"""Jobs over the raw post feed: parsing, filtering, link counting and boards.

Each public function takes a SparkSession and the folder holding the tables
and returns a lazy DataFrame. The ``*_of`` helpers take DataFrames instead, so
the same logic runs over any feed (a table, a slice, a micro-batch).
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.posts import LINE_FIELDS, OK, parse_feed, usable_posts
from linkpulse.functions.text import DEFAULT_KEYWORDS, DEFAULT_LANGUAGES, in_languages, mentions_keyword
from linkpulse.operators.links import (
    DEFAULT_TRACKED,
    Tracked,
    board_history,
    board_payloads,
    count_history,
    counted_posts,
    feed_batches,
    first_appearance,
    link_mentions,
    link_occurrences,
    mention_counts,
    with_line,
)
from linkpulse.operators.ranking import DEFAULT_K, top_k
from linkpulse.session import job_dir
from linkpulse.sources.tables import read_feed


def parsed_feed(spark: SparkSession, base_dir: str, fields: Iterable[str] = LINE_FIELDS) -> DataFrame:
    """The feed with each line's status and ``fields``."""
    return parse_feed(read_feed(spark, base_dir), fields=fields)


# --- parsing and quarantine -------------------------------------------------


def feed_status_of(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("posts"))


def feed_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines per parse outcome (ok, malformed, missing_field, bad_type)."""
    return feed_status_of(parsed_feed(spark, base_dir, ()))


def feed_rejects_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") != F.lit(OK)).select(
        "line_id", "received_at", F.col("status").alias("reason"), "value"
    )


def feed_rejects(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write every line that is not a usable post (raw value and reason) to a quarantine table, and read it back.

    ``table_dir`` names the table to replace; by default each run writes a new one.
    """
    out = table_dir or job_dir(spark, "quarantine")
    feed_rejects_of(parsed_feed(spark, base_dir, ())).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def posts_unwrapped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable posts with reposts unwrapped: text and engagement of the effective post."""
    columns = ("post_id", "is_repost", "text", "favorite_count", "retweet_count")
    return usable_posts(parsed_feed(spark, base_dir, columns)).select("line_id", *columns)


def media_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """First photo link and first video link of every usable post."""
    return usable_posts(parsed_feed(spark, base_dir, ("photo_url", "video_url"))).select("line_id", "photo_url", "video_url")


def language_filter(spark: SparkSession, base_dir: str, languages: Iterable[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Usable posts whose outer feed language is in ``languages`` (exact match)."""
    posts = usable_posts(parsed_feed(spark, base_dir, ("lang",)))
    return posts.where(in_languages(F.col("lang"), languages)).select("line_id", "lang")


def keyword_filter(spark: SparkSession, base_dir: str, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Usable posts whose effective text mentions a tracked keyword."""
    posts = usable_posts(parsed_feed(spark, base_dir, ("text",)))
    return posts.where(mentions_keyword(F.col("text"), keywords)).select("line_id", "text")


def post_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable post as the text line the counter receives."""
    return with_line(usable_posts(parsed_feed(spark, base_dir))).select("line_id", "line")


# --- counting ---------------------------------------------------------------


def feed_mentions_of(parsed: DataFrame, keep: Iterable[str] = ("line_id", "received_at")) -> DataFrame:
    """Counted link occurrences (English sports posts) with token positions."""
    return link_mentions(counted_posts(parsed), keep=keep)


def feed_occurrences_of(parsed: DataFrame, keep: Iterable[str] = ("line_id", "received_at"),
                        tracked: Tracked = DEFAULT_TRACKED) -> DataFrame:
    """Counted link occurrences without positions (cheaper when only counts are needed)."""
    posts = counted_posts(parsed, tracked.languages, tracked.keywords)
    return link_occurrences(with_line(posts), keep=keep, marker=tracked.marker)


def link_mentions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every counted link occurrence: line, arrival time, token position and link."""
    return feed_mentions_of(parsed_feed(spark, base_dir))


def link_counts(spark: SparkSession, base_dir: str, table_name: str | None = "link_counts",
                tracked: Tracked = DEFAULT_TRACKED) -> DataFrame:
    """Mentions per link; also registered as a temporary SQL view ``table_name``."""
    counts = mention_counts(feed_occurrences_of(parsed_feed(spark, base_dir), (), tracked))
    if table_name:
        counts.createOrReplaceTempView(table_name)
    return counts


def top_links_of(parsed: DataFrame, k: int = DEFAULT_K, tracked: Tracked = DEFAULT_TRACKED) -> DataFrame:
    counts = mention_counts(feed_occurrences_of(parsed, (), tracked))
    return top_k(counts, "mentions", "url", k).select("rank", "url", "mentions")


def top_links(spark: SparkSession, base_dir: str, k: int = DEFAULT_K, tracked: Tracked = DEFAULT_TRACKED) -> DataFrame:
    """The ``k`` links mentioned most over the whole feed, by default in English sports posts."""
    return top_links_of(parsed_feed(spark, base_dir), k, tracked)


# --- history over 5-second batches ------------------------------------------


def count_history_of(parsed: DataFrame, tracked: Tracked = DEFAULT_TRACKED) -> DataFrame:
    return count_history(feed_occurrences_of(parsed, ("received_at",), tracked))


def count_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each link's running total after every 5-second batch that mentions it."""
    return count_history_of(parsed_feed(spark, base_dir))


def leaderboard_history_of(feed: DataFrame, parsed: DataFrame, k: int = DEFAULT_K,
                           tracked: Tracked = DEFAULT_TRACKED) -> DataFrame:
    return board_history(count_history_of(parsed, tracked), feed_batches(feed), k)


def leaderboard_history(spark: SparkSession, base_dir: str, k: int = DEFAULT_K,
                        tracked: Tracked = DEFAULT_TRACKED) -> DataFrame:
    """Top ``k`` links by all-time total as of every 5-second batch with feed input."""
    feed = read_feed(spark, base_dir)
    return leaderboard_history_of(feed, parse_feed(feed, fields=LINE_FIELDS), k, tracked)


def highlights(spark: SparkSession, base_dir: str, k: int = DEFAULT_K, tracked: Tracked = DEFAULT_TRACKED) -> DataFrame:
    """Every link that was ever on a board, with the batch and rank where it first appeared."""
    return first_appearance(leaderboard_history(spark, base_dir, k, tracked))


def leaderboard_payloads(spark: SparkSession, base_dir: str, k: int = DEFAULT_K,
                         tracked: Tracked = DEFAULT_TRACKED) -> DataFrame:
    """Each batch's board as the ``{"videos": [...]}`` document the counter publishes."""
    feed = read_feed(spark, base_dir)
    boards = leaderboard_history_of(feed, parse_feed(feed, fields=LINE_FIELDS), k, tracked)
    return board_payloads(boards, feed_batches(feed))


# --- reference SQL (DuckDB, over tables registered under their names) -------
#
# Each constant restates one job's result in plain SQL on top of the parsed
# views of feed_views.sql; tests compare the Spark job with it.

FEED_VIEWS_SQL = (Path(__file__).with_name("feed_views.sql")).read_text()

FEED_STATUS_SQL = FEED_VIEWS_SQL + "SELECT status, count(*) AS posts FROM posts GROUP BY status"

FEED_REJECTS_SQL = FEED_VIEWS_SQL + (
    "SELECT line_id, received_at, status AS reason, value FROM posts WHERE status <> 'ok'"
)

POSTS_UNWRAPPED_SQL = FEED_VIEWS_SQL + (
    "SELECT line_id, post_id, is_repost, text, favorite_count, retweet_count FROM posts WHERE status = 'ok'"
)

MEDIA_LINKS_SQL = FEED_VIEWS_SQL + "SELECT line_id, photo_url, video_url FROM posts WHERE status = 'ok'"

LANGUAGE_FILTER_SQL = FEED_VIEWS_SQL + "SELECT line_id, lang FROM posts WHERE status = 'ok' AND lang = 'en'"

KEYWORD_FILTER_SQL = FEED_VIEWS_SQL + "SELECT line_id, text FROM ok_posts WHERE sports"

POST_LINES_SQL = FEED_VIEWS_SQL + "SELECT line_id, line FROM ok_posts"

LINK_MENTIONS_SQL = FEED_VIEWS_SQL + "SELECT line_id, received_at, position, url FROM mentions"

LINK_COUNTS_SQL = FEED_VIEWS_SQL + "SELECT url, count(*) AS mentions FROM mentions GROUP BY url"

TOP_LINKS_SQL = FEED_VIEWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, url) AS INTEGER) AS rank, url, mentions
FROM (SELECT url, count(*) AS mentions FROM mentions GROUP BY url)
QUALIFY rank <= 10
"""

_HISTORY_SQL = """,
per_batch AS (SELECT batch_id, url, count(*) AS n FROM mentions GROUP BY batch_id, url),
history AS (
    SELECT batch_id, url,
           CAST(sum(n) OVER (PARTITION BY url ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS mentions
    FROM per_batch
),
batches AS (SELECT DISTINCT epoch_us(received_at) // 5000000 AS batch_id FROM feed_lines),
grid AS (SELECT b.batch_id, u.url FROM batches b, (SELECT DISTINCT url FROM history) u),
totals AS (
    SELECT g.batch_id, g.url, h.mentions
    FROM grid g ASOF JOIN history h ON g.url = h.url AND g.batch_id >= h.batch_id
),
boards AS (
    SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY mentions DESC, url) AS INTEGER) AS rank,
           url, mentions
    FROM totals
    QUALIFY rank <= 10
),
highlight_rows AS (
    SELECT url, arg_min(batch_id, (batch_id, rank)) AS first_batch, arg_min(rank, (batch_id, rank)) AS first_rank
    FROM boards GROUP BY url
)
"""

BOARD_VIEWS_SQL = FEED_VIEWS_SQL + _HISTORY_SQL

COUNT_HISTORY_SQL = BOARD_VIEWS_SQL + "SELECT batch_id, url, mentions FROM history"

LEADERBOARD_HISTORY_SQL = BOARD_VIEWS_SQL + "SELECT batch_id, rank, url, mentions FROM boards"

HIGHLIGHTS_SQL = BOARD_VIEWS_SQL + "SELECT url, first_batch, first_rank FROM highlight_rows"

LEADERBOARD_PAYLOADS_SQL = BOARD_VIEWS_SQL + """
SELECT b.batch_id,
       '{"videos":' || coalesce(CAST(to_json(list(x.url ORDER BY x.rank) FILTER (WHERE x.url IS NOT NULL)) AS VARCHAR), '[]') || '}'
           AS payload
FROM batches b LEFT JOIN boards x USING (batch_id)
GROUP BY b.batch_id
"""

REFERENCE_SQL = {
    "feed_status": FEED_STATUS_SQL,
    "feed_rejects": FEED_REJECTS_SQL,
    "posts_unwrapped": POSTS_UNWRAPPED_SQL,
    "media_links": MEDIA_LINKS_SQL,
    "language_filter": LANGUAGE_FILTER_SQL,
    "keyword_filter": KEYWORD_FILTER_SQL,
    "post_lines": POST_LINES_SQL,
    "link_mentions": LINK_MENTIONS_SQL,
    "link_counts": LINK_COUNTS_SQL,
    "top_links": TOP_LINKS_SQL,
    "count_history": COUNT_HISTORY_SQL,
    "leaderboard_history": LEADERBOARD_HISTORY_SQL,
    "highlights": HIGHLIGHTS_SQL,
    "leaderboard_payloads": LEADERBOARD_PAYLOADS_SQL,
}
