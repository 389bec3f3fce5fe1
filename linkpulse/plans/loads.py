"""Jobs that persist tables: the day-partitioned posts table, the collector's
text lines, daily merges into all-time link totals, and latest-outcome
lookups over the fetch logs.

Every write replaces exactly the slices it produces (a day, a version), so
rerunning a job or reloading a day never duplicates rows. The feed is parsed
once per load: usable rows and quarantined rows go to one day-partitioned
table whose ``status`` column tells them apart, and the two readers below
present them as the posts table and the quarantine.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.posts import LINE_FIELDS, OK, parse_feed
from linkpulse.functions.text import (
    DEFAULT_KEYWORDS,
    DEFAULT_LANGUAGES,
    compose_line,
    in_languages,
    link_tokens,
    mentions_keyword,
)
from linkpulse.functions.timecols import day_of
from linkpulse.operators.links import DEFAULT_TRACKED, Tracked, counted_posts, link_occurrences, with_line
from linkpulse.operators.parts import read_slices, slice_values, write_partitions, write_slice
from linkpulse.operators.resolve import latest_fetches, latest_replies, with_embed_html
from linkpulse.plans.enrich import LOOKUP_VIEWS_SQL
from linkpulse.plans.feed import FEED_VIEWS_SQL, feed_occurrences_of
from linkpulse.session import job_dir
from linkpulse.sources.tables import read_feed

POST_TABLE_COLUMNS = (
    "line_id", "received_at", "day", "post_id", "is_repost", "lang", "user_id", "text",
    "favorite_count", "retweet_count", "photo_url", "video_url",
)


# --- posts table -------------------------------------------------------------


def load_posts(feed: DataFrame, table_dir: str) -> None:
    """Parse ``feed`` once and write every row under its UTC day: usable posts
    with their flat columns, other rows with their raw value and reason.
    Ids that delete notices name are kept for :func:`withdraw_deleted`."""
    parsed = parse_feed(feed).withColumn("day", day_of(F.col("received_at")))
    ok = F.col("status") == F.lit(OK)
    rows = parsed.select(
        "line_id", "received_at", "day", "status",
        *[F.when(ok, F.col(c)).alias(c) for c in POST_TABLE_COLUMNS if c not in ("line_id", "received_at", "day")],
        F.when(~ok, F.col("value")).alias("value"),
        F.when(ok, F.col("original_id")).alias("original_id"),
        "deleted_id",
        F.lit(None).cast("array<string>").alias("withdrawn_links"),
    )
    write_partitions(rows, table_dir, "day")


def read_posts_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The usable posts of a loaded table."""
    t = spark.read.parquet(table_dir)
    return t.where(F.col("status") == F.lit(OK)).select(*POST_TABLE_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantined rows of a loaded table: ``line_id, received_at, reason, value``."""
    t = spark.read.parquet(table_dir)
    return t.where(~F.col("status").isin(OK, WITHDRAWN)).select("line_id", "received_at", F.col("status").alias("reason"), "value")


def posts_table_load(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the feed into a day-partitioned posts table (with quarantine) and read the posts back."""
    out = table_dir or job_dir(spark, "posts")
    load_posts(read_feed(spark, base_dir), out)
    return read_posts_table(spark, out)


# --- deleted posts -----------------------------------------------------------

WITHDRAWN = "withdrawn"
# Status of a withdrawn line: nothing is left of the post but the links it was counted for.


def withdraw_deleted(spark: SparkSession, table_dir: str, tracked: Tracked = DEFAULT_TRACKED) -> list:
    """Remove posts named by delete notices, and their reposts, from a loaded posts table; returns the days rewritten.

    Notices count for posts that arrived earlier or later. A removed line keeps
    its id and its counted links, so totals can be corrected and the days that hold no
    such line stay as they are. A run that stops in between is simply repeated.
    """
    table = spark.read.parquet(table_dir)
    notices = table.where(F.col("deleted_id").isNotNull()).select("deleted_id").distinct()
    posts = table.where(F.col("status") == F.lit(OK))
    hit = posts.select("line_id", "day", F.explode(F.array("post_id", "original_id")).alias("deleted_id")).join(
        notices, "deleted_id", "left_semi").select("line_id", "day").distinct().checkpoint()
    days = [r["day"] for r in hit.select("day").distinct().orderBy("day").collect()]
    if days:
        rows = table.where(F.col("day").isin(days)).join(hit.select("line_id", F.lit(True).alias("_hit")), "line_id", "left")
        counted = F.lit(True) if tracked.languages is None else in_languages(F.col("lang"), tracked.languages)
        links = F.when(counted & mentions_keyword(F.col("text"), tracked.keywords),
                       link_tokens(compose_line(F.col("text"), F.col("video_url")), tracked.marker))
        kept = ("line_id", "received_at", "day", "deleted_id")
        new = {"status": F.lit(WITHDRAWN), "withdrawn_links": links}
        gone = [F.when(F.col("_hit"), new.get(c, F.lit(None))).otherwise(F.col(c)).alias(c) for c in table.columns if c not in kept]
        write_partitions(rows.select(*kept, *gone), table_dir, "day")
    return days


def count_posts_links(spark: SparkSession, table_dir: str, totals_dir: str, days: Iterable | None = None,
                      tracked: Tracked = DEFAULT_TRACKED) -> None:
    """Write ``(url, mentions, withdrawn)`` for each day of a loaded posts table, or only for ``days``."""
    table = spark.read.parquet(table_dir)
    if days is not None:
        table = table.where(F.col("day").isin(list(days)))
    posts = counted_posts(table.where(F.col("status") == F.lit(OK)), tracked.languages, tracked.keywords)
    now = link_occurrences(with_line(posts), keep=("day",), marker=tracked.marker).withColumn("gone", F.lit(0))
    gone = table.select("day", F.explode("withdrawn_links").alias("url")).withColumn("gone", F.lit(1))
    counts = now.unionByName(gone).groupBy("day", "url").agg(
        F.sum(1 - F.col("gone")).alias("mentions"), F.sum("gone").alias("withdrawn"))
    write_partitions(counts, totals_dir, "day")


def deleted_post_purge(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Withdraw deleted posts and their reposts from the posts table, and give each link's mentions that stay and that went.

    The totals are kept by day. After the withdrawal, only those of days that lost a post are counted again.
    """
    out = table_dir or job_dir(spark, "purged_posts")
    posts, totals = f"{out}/posts", f"{out}/totals"
    load_posts(read_feed(spark, base_dir), posts)
    count_posts_links(spark, posts, totals)
    days = withdraw_deleted(spark, posts)
    if days:
        count_posts_links(spark, posts, totals, days)
    stored = read_slices(spark, totals, "url string, mentions bigint, withdrawn bigint", "day", "date")
    return stored.groupBy("url").agg(F.sum("mentions").alias("mentions"), F.sum("withdrawn").alias("withdrawn"))


# --- collector: feed to text lines ------------------------------------------


def collect_lines(
    feed: DataFrame,
    table_dir: str,
    languages: Iterable[str] = DEFAULT_LANGUAGES,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
) -> None:
    """Write the text lines of English sports posts, and quarantined rows, under their day.

    The feed is read against one fixed post schema and parsed once.
    """
    parsed = parse_feed(feed, fields=LINE_FIELDS).withColumn("day", day_of(F.col("received_at")))
    ok = F.col("status") == F.lit(OK)
    kept = ok & in_languages(F.col("lang"), languages) & mentions_keyword(F.col("text"), keywords)
    rows = parsed.where(kept | ~ok).select(
        "line_id", "received_at", "day", "status",
        F.when(ok, compose_line(F.col("text"), F.col("video_url"))).alias("line"),
        F.when(~ok, F.col("value")).alias("value"),
    )
    # A row without a status for every day of the feed, so that a day of which nothing is kept is replaced too.
    days = feed.select(day_of(F.col("received_at")).alias("day")).distinct()
    write_partitions(rows.unionByName(days, allowMissingColumns=True), table_dir, "day")


def read_lines_table(spark: SparkSession, table_dir: str) -> DataFrame:
    t = spark.read.parquet(table_dir)
    return t.where(F.col("status") == F.lit(OK)).select("line_id", "received_at", "line")


def feed_to_lines(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Collector job: text lines for the counter from English sports posts; bad lines quarantined."""
    out = table_dir or job_dir(spark, "lines")
    collect_lines(read_feed(spark, base_dir), out)
    return read_lines_table(spark, out)


# --- all-time link totals merged day by day ---------------------------------

TOTALS_SCHEMA = "url string, mentions bigint"


def daily_link_counts(occurrences: DataFrame) -> DataFrame:
    """``(day, url, mentions)`` from link occurrences with ``received_at``."""
    return occurrences.groupBy(day_of(F.col("received_at")).alias("day"), "url").agg(F.count(F.lit(1)).alias("mentions"))


def merge_day(spark: SparkSession, day_counts: DataFrame, totals_dir: str, day) -> bool:
    """Add one day's ``(url, mentions)`` to the totals table; False when the day was merged already.

    Days can be merged in any order. Each is a slice of its own, so a merge
    writes that day's links only, and merging a day again changes nothing.
    """
    if day in slice_values(spark, totals_dir, "day", "date"):
        return False
    write_slice(day_counts.select("url", "mentions"), totals_dir, "day", day)
    return True


def read_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """``(url, mentions, last_day)`` over all merged days."""
    return read_slices(spark, totals_dir, TOTALS_SCHEMA, "day", "date").groupBy("url").agg(
        F.sum("mentions").alias("mentions"), F.max("day").alias("last_day"))


def link_totals_merge(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge each day's link counts, in date order, into a persisted all-time totals table."""
    out = table_dir or job_dir(spark, "totals")
    daily = daily_link_counts(feed_occurrences_of(parse_feed(read_feed(spark, base_dir), fields=LINE_FIELDS), keep=("received_at",)))
    daily = daily.checkpoint()
    days = [r["day"] for r in daily.select("day").distinct().orderBy("day").collect()]
    for day in days:
        merge_day(spark, daily.where(F.col("day") == F.lit(day)).select("url", "mentions"), out, day)
    return read_totals(spark, out)


# --- latest-outcome lookups over fetch logs ----------------------------------

FETCH_SCHEMA = "url string, fetched_at timestamp, status int, location string"
REPLY_SCHEMA = "request_url string, fetched_at timestamp, status int, body string"


def _next(versions: list[int], wanted: int) -> int:
    """``wanted``, or the number after the latest version if that is greater: readers take the latest one."""
    return max([wanted, *(v + 1 for v in versions[-1:])])


def merge_fetches(spark: SparkSession, log_slice: DataFrame, lookup_dir: str, version: int) -> None:
    """Upsert a slice of the redirect log into the lookup; the result is version ``version``, or a later one if that exists.

    The deciding row is an order-independent choice, so slices can be merged
    in any order and any number of times.
    """
    versions = slice_values(spark, lookup_dir, "version")
    base = read_slices(spark, lookup_dir, FETCH_SCHEMA, "version")
    current = base.where(F.col("version") == F.lit(versions[-1])).drop("version") if versions else base.drop("version")
    merged = latest_fetches(current.unionByName(log_slice.select("url", "fetched_at", "status", "location")))
    write_slice(merged, lookup_dir, "version", _next(versions, version))


def merge_replies(spark: SparkSession, log_slice: DataFrame, lookup_dir: str, version: int) -> None:
    """Upsert a slice of the embed log into the lookup; the result is version ``version``, or a later one if that exists."""
    versions = slice_values(spark, lookup_dir, "version")
    base = read_slices(spark, lookup_dir, REPLY_SCHEMA, "version")
    current = base.where(F.col("version") == F.lit(versions[-1])).drop("version") if versions else base.drop("version")
    merged = latest_replies(current.unionByName(log_slice.select("request_url", "fetched_at", "status", "body")))
    write_slice(merged, lookup_dir, "version", _next(versions, version))


def read_lookup(spark: SparkSession, lookup_dir: str, schema: str) -> DataFrame:
    versions = slice_values(spark, lookup_dir, "version")
    base = read_slices(spark, lookup_dir, schema, "version")
    if not versions:
        return base.drop("version")
    return base.where(F.col("version") == F.lit(versions[-1])).drop("version")


def read_fetch_lookup(spark: SparkSession, lookup_dir: str) -> DataFrame:
    """``(url, fetched_at, status, location)``: the latest fetch outcome per URL."""
    return read_lookup(spark, lookup_dir, FETCH_SCHEMA)


def read_reply_lookup(spark: SparkSession, lookup_dir: str) -> DataFrame:
    """``(request_url, fetched_at, status, body, html)``: the latest embed reply per request."""
    return with_embed_html(read_lookup(spark, lookup_dir, REPLY_SCHEMA)).drop("html_issue")


# --- reference SQL (DuckDB, over tables registered under their names) -------

_DAY = "CAST(received_at AT TIME ZONE 'UTC' AS DATE)"

POSTS_TABLE_LOAD_SQL = FEED_VIEWS_SQL + f"""
SELECT line_id, received_at, {_DAY} AS day, post_id, is_repost, lang, user_id, text,
       favorite_count, retweet_count, photo_url, video_url
FROM posts WHERE status = 'ok'
"""

FEED_TO_LINES_SQL = FEED_VIEWS_SQL + "SELECT line_id, received_at, line FROM counted"

LINK_TOTALS_MERGE_SQL = FEED_VIEWS_SQL + f"""
SELECT url, count(*) AS mentions, max({_DAY}) AS last_day FROM mentions GROUP BY url
"""

REDIRECT_LATEST_SQL = """
SELECT url, fetched_at, status, location FROM redirects
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, status IS NULL, location IS NULL,
                                                  location, status) = 1
"""

EMBED_LATEST_SQL = "WITH unused AS (SELECT 1)" + LOOKUP_VIEWS_SQL + """
SELECT l.request_url, l.fetched_at, l.status, l.body, r.html
FROM latest_reply l JOIN replies r USING (request_url)
"""

REFERENCE_SQL = {
    "posts_table_load": POSTS_TABLE_LOAD_SQL,
    "feed_to_lines": FEED_TO_LINES_SQL,
    "link_totals_merge": LINK_TOTALS_MERGE_SQL,
}
