"""Analytics over the parsed feed: deliveries, lateness, hourly and daily link
activity, per-league and per-language views, engagement and sharers.

Every aggregation groups on a key after a partial (map-side) aggregate, so a
hot link or a prolific account is pre-summed in each task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkpulse.functions.posts import BAD_TYPE, LINE_FIELDS, MALFORMED, MISSING_FIELD, OK, parse_feed, usable_posts
from linkpulse.functions.text import DEFAULT_KEYWORDS, link_tokens, matched_keywords
from linkpulse.functions.timecols import day_of, hour_of
from linkpulse.operators.links import (
    counted_posts,
    feed_batches,
    link_occurrences,
    mention_counts,
    with_line,
)
from linkpulse.operators.ranking import prefix_top_k, top_k, top_k_per_group
from linkpulse.operators.sketches import frequent_items
from linkpulse.plans.feed import (
    BOARD_VIEWS_SQL,
    FEED_VIEWS_SQL,
    feed_occurrences_of,
    leaderboard_history_of,
    parsed_feed,
)
from linkpulse.sources.tables import read_feed

_US_PER_SECOND = 1_000_000
_LATE_AFTER_US = 10 * 60 * _US_PER_SECOND
# Quiet time that ends a burst of mentions of one link.
DEFAULT_BURST_GAP_MINUTES = 30


def _n() -> F.Column:
    return F.count(F.lit(1))


# --- deliveries -------------------------------------------------------------


def feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post id: its first delivery and how many times it was delivered."""
    posts = usable_posts(parsed_feed(spark, base_dir, ("post_id",))).where(F.col("post_id").isNotNull())
    first = posts.groupBy("post_id").agg(F.min(F.struct("received_at", "line_id")).alias("f"), _n().alias("deliveries"))
    return first.select("post_id", "f.line_id", "f.received_at", "deliveries")


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines delivered more than once, byte for byte, with first/last arrival.

    Lines are grouped by their SHA-256 digest and length instead of the text
    itself: nearly every line is distinct, so grouping on the text would
    shuffle the whole feed, while the digest shuffles 40 bytes per line.
    """
    feed = read_feed(spark, base_dir)
    digest = F.struct(F.unhex(F.sha2(F.col("value"), 256)).alias("sha"), F.octet_length("value").alias("len"))
    groups = feed.groupBy(digest.alias("digest")).agg(
        F.min("line_id").alias("first_line_id"),
        _n().alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return groups.where(F.col("copies") >= 2).select("first_line_id", "copies", "first_received_at", "last_received_at")


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival hour: usable posts, posts over 10 minutes late, and the largest lag."""
    posts = usable_posts(parsed_feed(spark, base_dir, ("created_ms",))).where(F.col("created_ms").isNotNull())
    lag_us = F.unix_micros("received_at") - F.col("created_ms") * F.lit(1000)
    return (
        posts.select(hour_of(F.col("received_at")).alias("hour"), lag_us.alias("lag_us"))
        .groupBy("hour")
        .agg(
            _n().alias("lines"),
            F.count(F.when(F.col("lag_us") > F.lit(_LATE_AFTER_US), True)).alias("late"),
            (F.max("lag_us") / F.lit(float(_US_PER_SECOND))).alias("max_lag_seconds"),
        )
    )


def hourly_feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival hour: lines received and how many end in each parse outcome."""
    parsed = parsed_feed(spark, base_dir, ())

    def with_status(s: str) -> F.Column:
        return F.count(F.when(F.col("status") == F.lit(s), True)).alias(s)

    return (
        parsed.select(hour_of(F.col("received_at")).alias("hour"), "status")
        .groupBy("hour")
        .agg(_n().alias("lines"), with_status(OK), with_status(MALFORMED), with_status(MISSING_FIELD), with_status(BAD_TYPE))
    )


def language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable posts per outer feed language (as given), and how many are reposts."""
    posts = usable_posts(parsed_feed(spark, base_dir, ("lang", "is_repost")))
    return posts.groupBy("lang").agg(_n().alias("lines"), F.count(F.when(F.col("is_repost"), True)).alias("reposts"))


def repost_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per original post: times reposted and by how many distinct accounts."""
    posts = usable_posts(parsed_feed(spark, base_dir, ("is_repost", "original_id", "user_id"))).where(
        F.col("is_repost") & F.col("original_id").isNotNull())
    return posts.groupBy(F.col("original_id")).agg(_n().alias("reposts"), F.countDistinct("user_id").alias("reposters"))


# --- link activity over time ------------------------------------------------


def _occurrences(spark: SparkSession, base_dir: str, keep=("line_id", "received_at")) -> DataFrame:
    return feed_occurrences_of(parsed_feed(spark, base_dir, LINE_FIELDS + tuple(keep)), keep=keep)


def hourly_link_counts_of(occ: DataFrame) -> DataFrame:
    return occ.groupBy(hour_of(F.col("received_at")).alias("hour"), "url").agg(_n().alias("mentions"))


def hourly_link_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per link and UTC arrival hour."""
    return hourly_link_counts_of(_occurrences(spark, base_dir, keep=("received_at",)))


def daily_top_links(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned links of each UTC day."""
    occ = _occurrences(spark, base_dir, keep=("received_at",))
    daily = occ.groupBy(day_of(F.col("received_at")).alias("day"), "url").agg(_n().alias("mentions"))
    return top_k_per_group(daily, ["day"], "mentions", "url", k).select("day", "rank", "url", "mentions")


def link_lifespans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each link's first and last arrival time and total mentions."""
    occ = _occurrences(spark, base_dir, keep=("received_at",))
    return occ.groupBy("url").agg(
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"), _n().alias("mentions")
    )


def hourly_new_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour: links mentioned for the first time, and all mentions in that hour.

    Both answers come from one (link, hour) aggregate: a link's first hour is
    its smallest hour, and an hour's mentions are the sum over its links.
    """
    hourly = hourly_link_counts_of(_occurrences(spark, base_dir, keep=("received_at",)))
    w = Window.partitionBy("url")
    marked = hourly.withColumn("is_first", F.col("hour") == F.min("hour").over(w))
    per_hour = marked.groupBy("hour").agg(
        F.count(F.when(F.col("is_first"), True)).alias("new_links"), F.sum("mentions").cast("bigint").alias("mentions")
    )
    return per_hour.where(F.col("new_links") > 0).select("hour", "new_links", "mentions")


def rising_links(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per hour, the ``k`` links whose mentions grew most over the previous hour.

    The previous hour's count comes from a window over the link's hourly
    counts (at most one row per hour), not from a self-join.
    """
    hourly = hourly_link_counts_of(_occurrences(spark, base_dir, keep=("received_at",)))
    w = Window.partitionBy("url").orderBy("hour")
    prev_hour = F.lag("hour").over(w)
    prev = F.when(prev_hour == F.col("hour") - F.expr("INTERVAL 1 HOUR"), F.lag("mentions").over(w)).otherwise(F.lit(0))
    grown = hourly.withColumn("growth", F.col("mentions") - prev).where(F.col("growth") > 0)
    ranked = top_k_per_group(grown, ["hour"], "growth", "url", k, extra_order=[F.col("mentions").desc()])
    return ranked.select("hour", "rank", "url", "mentions", F.col("growth").cast("bigint").alias("growth"))


def link_bursts(spark: SparkSession, base_dir: str, gap_minutes: int = DEFAULT_BURST_GAP_MINUTES) -> DataFrame:
    """Each link's mentions split into bursts separated by quiet gaps longer than ``gap_minutes``.

    Occurrences are first summarized per (link, gap-wide time bucket): two
    occurrences in one bucket are less than a gap apart, so a bucket never
    straddles a burst boundary. The per-link window then runs over at most one
    row per bucket, however hot the link, instead of over every occurrence.
    """
    gap_us = gap_minutes * 60 * _US_PER_SECOND
    occ = _occurrences(spark, base_dir, keep=("received_at",)).withColumn("us", F.unix_micros("received_at"))
    buckets = occ.groupBy("url", F.floor(F.col("us") / F.lit(gap_us)).alias("bucket")).agg(
        F.min("us").alias("lo"), F.max("us").alias("hi"), _n().alias("n")
    )
    w = Window.partitionBy("url").orderBy("lo")
    starts = buckets.withColumn(
        "new_burst", F.coalesce((F.col("lo") - F.lag("hi").over(w)) > F.lit(gap_us), F.lit(True)).cast("int")
    ).withColumn("burst", F.sum("new_burst").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    bursts = starts.groupBy("url", "burst").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("mentions"))
    return bursts.select(
        "url",
        F.timestamp_micros("lo").alias("burst_start"),
        F.timestamp_micros("hi").alias("burst_end"),
        F.col("mentions").cast("bigint").alias("mentions"),
    )


# --- per-link engagement and sharers ----------------------------------------


def _line_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """(url, line_id, n, post_id, user_id, favorite_count, retweet_count): occurrences per line."""
    occ = _occurrences(spark, base_dir, keep=("line_id", "post_id", "user_id", "favorite_count", "retweet_count"))
    return occ.groupBy("url", "line_id").agg(
        _n().alias("n"),
        F.first("post_id").alias("post_id"),
        F.first("user_id").alias("user_id"),
        F.first("favorite_count").alias("favorite_count"),
        F.first("retweet_count").alias("retweet_count"),
    )


def link_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per link: mentions, lines, and the summed favorites and reposts of those lines."""
    per_line = _line_links(spark, base_dir)
    return per_line.groupBy("url").agg(
        F.sum("n").cast("bigint").alias("mentions"),
        _n().alias("lines"),
        F.sum(F.coalesce("favorite_count", F.lit(0))).cast("bigint").alias("favorites"),
        F.sum(F.coalesce("retweet_count", F.lit(0))).cast("bigint").alias("reposts"),
    )


def distinct_sharers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per link: distinct accounts that shared it (outer account of a repost), and mentions."""
    per_line = _line_links(spark, base_dir)
    return per_line.groupBy("url").agg(F.countDistinct("user_id").alias("sharers"), F.sum("n").cast("bigint").alias("mentions"))


def posts_per_link(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per link: distinct post ids, distinct lines and mentions, so redeliveries count once."""
    per_line = _line_links(spark, base_dir)
    return per_line.groupBy("url").agg(
        F.countDistinct("post_id").alias("posts"), _n().alias("lines"), F.sum("n").cast("bigint").alias("mentions")
    )


def top_sharers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts whose posts carry the most counted link mentions."""
    occ = _occurrences(spark, base_dir, keep=("line_id", "user_id")).where(F.col("user_id").isNotNull())
    per_line = occ.groupBy("user_id", "line_id").agg(_n().alias("n"))
    per_user = per_line.groupBy("user_id").agg(F.sum("n").cast("bigint").alias("mentions"), _n().alias("lines"))
    return top_k(per_user, "mentions", "user_id", k).select("rank", "user_id", "mentions", "lines")


def sharer_concentration(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """Per link: how much of its mentions come from its ``top`` most active accounts.

    A link pushed by a few prolific posters has a share near 1; one shared
    widely has a small share. Mentions without an account id count in the
    total but belong to no account. Counts are pre-summed per (link, account)
    before ranking, so a hot link ranks one row per account.
    """
    occ = _occurrences(spark, base_dir, keep=("user_id",))
    per_user = occ.groupBy("url", "user_id").agg(_n().alias("n"))
    totals = per_user.groupBy("url").agg(F.sum("n").cast("bigint").alias("mentions"), F.count("user_id").alias("sharers"))
    # Accounts first (the id-less row last), so the ``top`` kept rows are real
    # accounts whenever the link has that many; the limit runs partially
    # before the shuffle, so a hot link sends at most ``top`` rows per task.
    order = Window.partitionBy("url").orderBy(F.col("user_id").isNull(), F.col("n").desc(), F.col("user_id"))
    leaders = per_user.withColumn("r", F.row_number().over(order)).where(F.col("r") <= top)
    lead = leaders.groupBy("url").agg(
        F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("top_mentions")
    )
    out = totals.join(lead, "url")
    return out.select("url", "mentions", "sharers", "top_mentions", (F.col("top_mentions") / F.col("mentions")).alias("top_share"))


def hourly_language_boards(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` links per feed language and UTC hour, any language kept (null language is one group)."""
    posts = with_line(counted_posts(parsed_feed(spark, base_dir), languages=None))
    occ = link_occurrences(posts, keep=("lang", "received_at"))
    counts = occ.groupBy("lang", hour_of(F.col("received_at")).alias("hour"), "url").agg(_n().alias("mentions"))
    ranked = top_k_per_group(counts, ["lang", "hour"], "mentions", "url", k)
    return ranked.select("lang", "hour", "rank", "url", "mentions")


# --- per league and per language --------------------------------------------


def _league_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = with_line(counted_posts(parsed_feed(spark, base_dir)))
    return posts.select("line_id", "line", F.explode(matched_keywords(F.col("text"), DEFAULT_KEYWORDS)).alias("keyword"))


def league_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tracked keyword: counted lines matching it and the link mentions in them."""
    lines = _league_lines(spark, base_dir)
    return lines.groupBy("keyword").agg(
        _n().alias("lines"), F.sum(F.size(link_tokens(F.col("line")))).cast("bigint").alias("mentions")
    )


def league_top_links(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most mentioned links within each league keyword."""
    occ = link_occurrences(_league_lines(spark, base_dir), keep=("keyword",))
    counts = occ.groupBy("keyword", "url").agg(_n().alias("mentions"))
    return top_k_per_group(counts, ["keyword"], "mentions", "url", k).select("keyword", "rank", "url", "mentions")


def language_top_links(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most mentioned links per feed language, any language kept."""
    posts = with_line(counted_posts(parsed_feed(spark, base_dir), languages=None))
    counts = link_occurrences(posts, keep=("lang",)).groupBy("lang", "url").agg(_n().alias("mentions"))
    return top_k_per_group(counts, ["lang"], "mentions", "url", k).select("lang", "rank", "url", "mentions")


# --- board views ------------------------------------------------------------


def _boards(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    feed = read_feed(spark, base_dir)
    return leaderboard_history_of(feed, parse_feed(feed, fields=LINE_FIELDS)), feed_batches(feed)


def highlight_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per link ever on the board: batches on it, best rank, first and last batch."""
    boards, _ = _boards(spark, base_dir)
    return boards.groupBy("url").agg(
        _n().alias("batches"),
        F.min("rank").alias("best_rank"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )


def leaderboard_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links entering or leaving the board between consecutive batches."""
    boards, batches = _boards(spark, base_dir)
    return board_changes(boards, batches)


def board_changes(boards: DataFrame, batches: DataFrame) -> DataFrame:
    """Enter/leave events between consecutive listed batches.

    A link enters at batch b when its previous board batch is not b's
    predecessor in the batch list, and leaves at the successor of its board
    batch when it is not on that successor's board. Both tests run in a window
    per link, which holds at most one row per batch.
    """
    seq = batch_neighbours(batches)
    on = boards.select("batch_id", "url").join(seq, "batch_id")
    w = Window.partitionBy("url").orderBy("batch_id")
    marked = on.withColumn("prev_on", F.lag("batch_id").over(w)).withColumn("next_on", F.lead("batch_id").over(w))
    enters = marked.where(F.col("prev_on").isNull() | (F.col("prev_on") != F.col("prev_batch"))).select(
        "batch_id", "url", F.lit("enter").alias("change")
    )
    leaves = marked.where(
        F.col("next_batch").isNotNull() & (F.col("next_on").isNull() | (F.col("next_on") != F.col("next_batch")))
    ).select(F.col("next_batch").alias("batch_id"), "url", F.lit("leave").alias("change"))
    return enters.unionByName(leaves)


def batch_neighbours(batches: DataFrame, block: int = 4096) -> DataFrame:
    """``(batch_id, prev_batch, next_batch)`` over the sorted batch list, without a global window.

    Neighbours are found inside fixed ranges of ids; the first and last batch
    of a range take their outer neighbour from the per-range minima and maxima,
    a list with one row per range.
    """
    b = batches.select("batch_id").distinct().withColumn("blk", F.floor(F.col("batch_id") / F.lit(block)))
    w = Window.partitionBy("blk").orderBy("batch_id")
    local = b.withColumn("prev_batch", F.lag("batch_id").over(w)).withColumn("next_batch", F.lead("batch_id").over(w))
    ranges = b.groupBy("blk").agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi"))
    rw = Window.orderBy("blk")
    ranges = ranges.withColumn("prev_hi", F.lag("hi").over(rw)).withColumn("next_lo", F.lead("lo").over(rw))
    joined = local.join(ranges.select("blk", "prev_hi", "next_lo"), "blk")
    return joined.select(
        "batch_id",
        F.coalesce("prev_batch", "prev_hi").alias("prev_batch"),
        F.coalesce("next_batch", "next_lo").alias("next_batch"),
    )


# --- approximate answers in bounded memory ----------------------------------


def approx_distinct_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct counted links (HyperLogLog sketch, about 1% error)."""
    occ = _occurrences(spark, base_dir, keep=())
    return occ.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("url", 14)), F.lit(0)).cast("double").alias("distinct_links"))


def approx_distinct_sharers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct sharing accounts per link, one bounded HyperLogLog sketch per link."""
    occ = _occurrences(spark, base_dir, keep=("user_id",))
    per_url = occ.groupBy("url").agg(F.hll_sketch_agg("user_id", 12).alias("s"), F.count("user_id").alias("with_id"))
    est = F.when(F.col("with_id") == 0, F.lit(0.0)).otherwise(F.hll_sketch_estimate("s").cast("double"))
    return per_url.select("url", est.alias("sharers"))


def approx_mention_quantiles(spark: SparkSession, base_dir: str, qs=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Quantiles of per-link mention totals from a mergeable KLL sketch."""
    counts = mention_counts(_occurrences(spark, base_dir, keep=()))
    sketch = counts.agg(F.kll_sketch_agg_bigint("mentions", 8000).alias("s"), F.count(F.lit(1)).alias("n"))
    per_q = [
        F.struct(F.lit(float(q)).alias("q"), F.kll_sketch_get_quantile_bigint("s", F.lit(float(q))).alias("value"))
        for q in qs
    ]
    return sketch.where(F.col("n") > 0).select(F.inline(F.array(*per_q)))


def approx_top_links(spark: SparkSession, base_dir: str, k: int = 10, counters: int = 2000) -> DataFrame:
    """The ``k`` most mentioned links from a Misra-Gries summary of ``counters`` entries per task.

    Estimates fall short of the true counts by at most mentions / (counters + 1).
    """
    occ = _occurrences(spark, base_dir, keep=())
    heavy = frequent_items(occ, "url", counters)
    return heavy.orderBy(F.col("estimate").desc(), F.col("key")).limit(k).select(
        F.col("key").alias("url"), F.col("estimate").cast("bigint").alias("estimate")
    )


# --- forecasting -------------------------------------------------------------

# Each hour further back counts 0.9 times as much. Decayed history names next
# hour's leaders better than the last hour's board does.
FORECAST_DECAY = 0.9

_SPAN_HOURS = 4096    # weights inside a span stay far below the largest double
_LOG_STEPS = 1 << 36  # logarithms are ranked as whole numbers of this many steps each


def decayed_history_of(hourly: DataFrame, decay: float = FORECAST_DECAY) -> DataFrame:
    """``(step, url, total)``: each link's decayed mentions after every hour that mentions it, as a rising number.

    ``step`` counts hours since 1970. A mention weighs ``decay`` times as much as
    one an hour later, so with weights that grow with time instead of shrinking,
    a total never falls while a link is idle, and links keep their order. ``total``
    is the logarithm of that sum in steps of ``1 / _LOG_STEPS``. Sums run inside
    spans of ``_SPAN_HOURS``; of earlier spans only the last one weighs enough to
    change a total that holds a newer mention.
    """
    rate = -math.log(decay)
    hours = hourly.select((F.unix_timestamp("hour") / 3600).cast("bigint").alias("step"), "url", "mentions").withColumn(
        "span", F.floor(F.col("step") / _SPAN_HOURS))
    into = F.col("step") - F.col("span") * _SPAN_HOURS
    own = F.sum(F.col("mentions") * F.exp(rate * into)).over(
        Window.partitionBy("url", "span").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = F.sum(F.col("mentions") * F.exp(rate * (into - _SPAN_HOURS))).over(
        Window.partitionBy("url").orderBy("span").rangeBetween(-1, -1))
    total = F.log(own + F.coalesce(earlier, F.lit(0.0))) + rate * _SPAN_HOURS * F.col("span")
    return hours.select("step", "url", F.round(total * _LOG_STEPS).cast("bigint").alias("total"))


def hourly_forecast_of(hourly: DataFrame, k: int = 10, decay: float = FORECAST_DECAY) -> DataFrame:
    """``(hour, rank, url, score, actual_rank)``: predicted board for each hour after an observed hour.

    The score of a link for an hour is the exponentially decayed sum of all its
    earlier mentions, however old. ``hourly`` is read several times.
    """
    history = decayed_history_of(hourly, decay)
    boards = prefix_top_k(history.select("step", F.col("url").alias("key"), F.col("total").alias("value")),
                          history.select("step").distinct(), k)
    forecast = boards.select(
        F.timestamp_seconds((F.col("step") + 1) * 3600).alias("hour"), "rank", F.col("key").alias("url"),
        F.exp(F.col("value") / _LOG_STEPS + math.log(decay) * F.col("step")).alias("score"))
    actual = top_k_per_group(hourly, ["hour"], "mentions", "url", k, rank_col="actual_rank").select("hour", "url", "actual_rank")
    return forecast.join(actual, ["hour", "url"], "left").select("hour", "rank", "url", "score", "actual_rank")


def trend_forecast(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Predicted top ``k`` links of each next hour from the decayed mentions of the hours before.

    Output ``hour, rank, url, score, actual_rank``: the forecast for ``hour``
    made from earlier hours only, and the rank the link really reached in that
    hour's mentions (null when it was not in that hour's top ``k``).
    """
    hourly = hourly_link_counts_of(_occurrences(spark, base_dir, keep=("received_at",)))
    return hourly_forecast_of(hourly.checkpoint(), k)


def forecast_hit_rate(forecast: DataFrame) -> DataFrame:
    """Share of forecast rows whose link really made that hour's top ``k``, per hour and overall."""
    return forecast.agg(
        F.count(F.lit(1)).alias("predicted"),
        F.count("actual_rank").alias("hits"),
        (F.count("actual_rank") / F.count(F.lit(1))).alias("hit_rate"),
    )


# --- reference SQL (DuckDB, over tables registered under their names) -------

_H = "time_bucket(INTERVAL 1 HOUR, received_at)"

FEED_DEDUP_SQL = FEED_VIEWS_SQL + """
SELECT post_id, arg_min(line_id, (received_at, line_id)) AS line_id, min(received_at) AS received_at,
       count(*) AS deliveries
FROM posts WHERE status = 'ok' AND post_id IS NOT NULL GROUP BY post_id
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT min(line_id) AS first_line_id, count(*) AS copies, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM feed_lines GROUP BY value HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = FEED_VIEWS_SQL + f"""
SELECT {_H} AS hour, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(received_at) - created_ms * 1000 > 600000000) AS late,
       max(epoch_us(received_at) - created_ms * 1000) / 1e6 AS max_lag_seconds
FROM posts WHERE status = 'ok' AND created_ms IS NOT NULL GROUP BY ALL
"""

HOURLY_FEED_HEALTH_SQL = FEED_VIEWS_SQL + f"""
SELECT {_H} AS hour, count(*) AS lines,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'missing_field') AS missing_field,
       count(*) FILTER (WHERE status = 'bad_type') AS bad_type
FROM posts GROUP BY ALL
"""

LANGUAGE_MIX_SQL = FEED_VIEWS_SQL + """
SELECT lang, count(*) AS lines, count(*) FILTER (WHERE is_repost) AS reposts
FROM posts WHERE status = 'ok' GROUP BY lang
"""

REPOST_COUNTS_SQL = FEED_VIEWS_SQL + """
SELECT original_id, count(*) AS reposts, count(DISTINCT user_id) AS reposters
FROM posts WHERE status = 'ok' AND is_repost AND original_id IS NOT NULL GROUP BY original_id
"""

HOURLY_LINK_COUNTS_SQL = FEED_VIEWS_SQL + f"SELECT {_H} AS hour, url, count(*) AS mentions FROM mentions GROUP BY ALL"

DAILY_TOP_LINKS_SQL = FEED_VIEWS_SQL + """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY mentions DESC, url) AS INTEGER) AS rank, url, mentions
FROM (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, url, count(*) AS mentions FROM mentions GROUP BY ALL)
QUALIFY rank <= 10
"""

LINK_LIFESPANS_SQL = FEED_VIEWS_SQL + """
SELECT url, min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS mentions
FROM mentions GROUP BY url
"""

HOURLY_NEW_LINKS_SQL = FEED_VIEWS_SQL + f""",
firsts AS (SELECT url, time_bucket(INTERVAL 1 HOUR, min(received_at)) AS hour FROM mentions GROUP BY url),
new_links AS (SELECT hour, count(*) AS new_links FROM firsts GROUP BY hour),
per_hour AS (SELECT {_H} AS hour, count(*) AS mentions FROM mentions GROUP BY ALL)
SELECT n.hour, n.new_links, p.mentions FROM new_links n JOIN per_hour p USING (hour)
"""

RISING_LINKS_SQL = FEED_VIEWS_SQL + f""",
hourly AS (SELECT {_H} AS hour, url, count(*) AS mentions FROM mentions GROUP BY ALL),
grown AS (
    SELECT h.hour, h.url, h.mentions, h.mentions - coalesce(p.mentions, 0) AS growth
    FROM hourly h LEFT JOIN hourly p ON p.url = h.url AND p.hour = h.hour - INTERVAL 1 HOUR
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY growth DESC, mentions DESC, url) AS INTEGER) AS rank,
       url, mentions, growth
FROM grown WHERE growth > 0
QUALIFY rank <= 5
"""

LINK_BURSTS_SQL = FEED_VIEWS_SQL + """,
marked AS (
    SELECT url, received_at,
           CASE WHEN lag(received_at) OVER (PARTITION BY url ORDER BY received_at) IS NULL
                  OR received_at - lag(received_at) OVER (PARTITION BY url ORDER BY received_at) > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS new_burst
    FROM mentions
),
numbered AS (
    SELECT *, sum(new_burst) OVER (PARTITION BY url ORDER BY received_at, new_burst DESC
                                   ROWS UNBOUNDED PRECEDING) AS burst
    FROM marked
)
SELECT url, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS mentions
FROM numbered GROUP BY url, burst
"""

_PER_LINE_SQL = """,
per_line AS (
    SELECT m.url, m.line_id, count(*) AS n, any_value(m.post_id) AS post_id, any_value(m.user_id) AS user_id,
           any_value(c.favorite_count) AS favorite_count, any_value(c.retweet_count) AS retweet_count
    FROM mentions m JOIN counted c USING (line_id)
    GROUP BY m.url, m.line_id
)
"""

LINK_ENGAGEMENT_SQL = FEED_VIEWS_SQL + _PER_LINE_SQL + """
SELECT url, CAST(sum(n) AS BIGINT) AS mentions, count(*) AS lines,
       CAST(sum(coalesce(favorite_count, 0)) AS BIGINT) AS favorites,
       CAST(sum(coalesce(retweet_count, 0)) AS BIGINT) AS reposts
FROM per_line GROUP BY url
"""

DISTINCT_SHARERS_SQL = FEED_VIEWS_SQL + """
SELECT url, count(DISTINCT user_id) AS sharers, count(*) AS mentions FROM mentions GROUP BY url
"""

POSTS_PER_LINK_SQL = FEED_VIEWS_SQL + """
SELECT url, count(DISTINCT post_id) AS posts, count(DISTINCT line_id) AS lines, count(*) AS mentions
FROM mentions GROUP BY url
"""

TOP_SHARERS_SQL = FEED_VIEWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, user_id) AS INTEGER) AS rank, user_id, mentions, lines
FROM (SELECT user_id, count(*) AS mentions, count(DISTINCT line_id) AS lines
      FROM mentions WHERE user_id IS NOT NULL GROUP BY user_id)
QUALIFY rank <= 10
"""

_LEAGUE_SQL = """,
keywords(keyword, pattern) AS (VALUES
    ('nba', '[nN][bB][aA]'), ('mlb', '[mM][lL][bB]'), ('nfl', '[nN][fF][lL]'),
    ('nhl', '[nN][hH][lL]'), ('mls', '[mM][lL][sS]'), ('sctop10', '[sS][cC][tT][oO][pP]10')),
league_lines AS (
    SELECT c.line_id, k.keyword FROM counted c, keywords k
    WHERE regexp_matches(c.text, '(^|[^A-Za-z0-9_])' || k.pattern || '($|[^A-Za-z0-9_])')
)
"""

LEAGUE_MENTIONS_SQL = FEED_VIEWS_SQL + _LEAGUE_SQL + """
SELECT l.keyword, count(DISTINCT l.line_id) AS lines, count(m.url) AS mentions
FROM league_lines l LEFT JOIN mentions m USING (line_id)
GROUP BY l.keyword
"""

LEAGUE_TOP_LINKS_SQL = FEED_VIEWS_SQL + _LEAGUE_SQL + """
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY mentions DESC, url) AS INTEGER) AS rank,
       url, mentions
FROM (SELECT l.keyword, m.url, count(*) AS mentions FROM league_lines l JOIN mentions m USING (line_id) GROUP BY ALL)
QUALIFY rank <= 5
"""

LANGUAGE_TOP_LINKS_SQL = FEED_VIEWS_SQL + """,
any_lang AS (
    SELECT lang, list_filter(string_split_regex(line, '[ \\r\\n]'), lambda x: x <> '') AS toks
    FROM ok_posts WHERE sports
),
occ AS (SELECT lang, unnest(toks) AS url FROM any_lang)
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY mentions DESC, url) AS INTEGER) AS rank, url, mentions
FROM (SELECT lang, url, count(*) AS mentions FROM occ WHERE strpos(url, 'https') > 0 GROUP BY ALL)
QUALIFY rank <= 5
"""

HIGHLIGHT_TENURE_SQL = BOARD_VIEWS_SQL + """
SELECT url, count(*) AS batches, min(rank) AS best_rank, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM boards GROUP BY url
"""

LEADERBOARD_CHANGES_SQL = BOARD_VIEWS_SQL + """,
seq AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS prev_batch FROM batches),
enters AS (
    SELECT b.batch_id, b.url FROM boards b JOIN seq s USING (batch_id)
    WHERE NOT EXISTS (SELECT 1 FROM boards p WHERE p.batch_id = s.prev_batch AND p.url = b.url)
),
leaves AS (
    SELECT s.batch_id, p.url FROM seq s JOIN boards p ON p.batch_id = s.prev_batch
    WHERE NOT EXISTS (SELECT 1 FROM boards b WHERE b.batch_id = s.batch_id AND b.url = p.url)
)
SELECT batch_id, url, 'enter' AS change FROM enters
UNION ALL
SELECT batch_id, url, 'leave' AS change FROM leaves
"""

SHARER_CONCENTRATION_SQL = FEED_VIEWS_SQL + """,
per_user AS (SELECT url, user_id, count(*) AS n FROM mentions GROUP BY ALL),
totals AS (SELECT url, CAST(sum(n) AS BIGINT) AS mentions, count(user_id) AS sharers FROM per_user GROUP BY url),
leaders AS (
    SELECT url, CAST(sum(n) AS BIGINT) AS top_mentions FROM (
        SELECT url, n FROM per_user WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY n DESC, user_id) <= 5)
    GROUP BY url
)
SELECT t.url, t.mentions, t.sharers, CAST(coalesce(l.top_mentions, 0) AS BIGINT) AS top_mentions,
       coalesce(l.top_mentions, 0) / t.mentions AS top_share
FROM totals t LEFT JOIN leaders l USING (url)
"""

HOURLY_LANGUAGE_BOARDS_SQL = FEED_VIEWS_SQL + f""",
any_lang AS (
    SELECT lang, received_at, list_filter(string_split_regex(line, '[ \\r\\n]'), lambda x: x <> '') AS toks
    FROM ok_posts WHERE sports
),
occ AS (SELECT lang, received_at, unnest(toks) AS url FROM any_lang)
SELECT lang, hour, CAST(row_number() OVER (PARTITION BY lang, hour ORDER BY mentions DESC, url) AS INTEGER) AS rank,
       url, mentions
FROM (SELECT lang, {_H} AS hour, url, count(*) AS mentions FROM occ WHERE strpos(url, 'https') > 0 GROUP BY ALL)
QUALIFY rank <= 10
"""

REFERENCE_SQL = {
    "sharer_concentration": SHARER_CONCENTRATION_SQL,
    "hourly_language_boards": HOURLY_LANGUAGE_BOARDS_SQL,
    "feed_dedup": FEED_DEDUP_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "hourly_feed_health": HOURLY_FEED_HEALTH_SQL,
    "language_mix": LANGUAGE_MIX_SQL,
    "repost_counts": REPOST_COUNTS_SQL,
    "hourly_link_counts": HOURLY_LINK_COUNTS_SQL,
    "daily_top_links": DAILY_TOP_LINKS_SQL,
    "link_lifespans": LINK_LIFESPANS_SQL,
    "hourly_new_links": HOURLY_NEW_LINKS_SQL,
    "rising_links": RISING_LINKS_SQL,
    "link_bursts": LINK_BURSTS_SQL,
    "link_engagement": LINK_ENGAGEMENT_SQL,
    "distinct_sharers": DISTINCT_SHARERS_SQL,
    "posts_per_link": POSTS_PER_LINK_SQL,
    "top_sharers": TOP_SHARERS_SQL,
    "league_mentions": LEAGUE_MENTIONS_SQL,
    "league_top_links": LEAGUE_TOP_LINKS_SQL,
    "language_top_links": LANGUAGE_TOP_LINKS_SQL,
    "highlight_tenure": HIGHLIGHT_TENURE_SQL,
    "leaderboard_changes": LEADERBOARD_CHANGES_SQL,
}
