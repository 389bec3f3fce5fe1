"""Enrichment jobs: resolve counted links through the stored redirect log, key
them for the embed service, and attach the stored embed HTML.

No URL is fetched: both lookups are stored logs (``redirects``,
``embed_replies``) reduced to one deciding row per key and joined, so
enrichment is a handful of equi-joins instead of one network call per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkpulse.functions.timecols import BATCH_SECONDS, batch_id, day_of
from linkpulse.operators.history import deciding_by_day, follow_redirects_by_day, overlapping
from linkpulse.operators.links import board_history, feed_batches, first_appearance, mention_counts
from linkpulse.operators.ranking import top_k, top_k_per_group
from linkpulse.operators.resolve import (
    EMBED_ENDPOINT,
    EMBED_OPTIONS,
    embed_payload,
    embed_request_url,
    follow_redirects,
    latest_fetches,
    latest_replies,
    post_url,
    with_embed_html,
)
from linkpulse.plans.feed import BOARD_VIEWS_SQL, FEED_VIEWS_SQL, feed_occurrences_of, leaderboard_history_of
from linkpulse.functions.posts import LINE_FIELDS, parse_feed
from linkpulse.sources.tables import read_embed_replies, read_feed, read_redirects


def _link_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = parse_feed(read_feed(spark, base_dir), fields=LINE_FIELDS)
    return mention_counts(feed_occurrences_of(parsed, keep=()))


def resolve_links(links: DataFrame, redirects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(url, *keep, final_url, hops, reason, failed_at)`` for ``links(url, *keep)``, one row per url."""
    return follow_redirects(links.select("url", *keep), latest_fetches(redirects), keep=keep)


def key_requests(resolved: DataFrame, keep: tuple[str, ...] = (), unresolved: bool = False,
                 endpoint: str = EMBED_ENDPOINT, options: str = EMBED_OPTIONS) -> DataFrame:
    """``(url, *keep, post_url, request_url)`` for every resolved link, asking ``endpoint`` with ``options``.

    With ``unresolved=True`` links without a final page stay, with null keys.
    """
    rows = resolved if unresolved else resolved.where(F.col("final_url").isNotNull())
    post = F.when(F.col("final_url").isNotNull(), post_url(F.col("final_url")))
    return rows.select("url", *keep, post.alias("post_url"), embed_request_url(post, endpoint, options).alias("request_url"))


def attach_embeds(requests: DataFrame, replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(url, *keep, post_url, request_url, html, html_issue)``: the deciding reply's HTML per request.

    ``html_issue`` is ``no_reply`` when no reply exists for the request.
    """
    lookup = latest_replies(replies).select("request_url", "body", F.lit(True).alias("_r"))
    joined = with_embed_html(requests.join(lookup, "request_url", "left"))  # only bodies that were asked for are parsed
    issue = F.when(F.col("_r").isNull(), F.lit("no_reply")).otherwise(F.col("html_issue"))
    return joined.select("url", *keep, "post_url", "request_url", "html", issue.alias("html_issue"))


def _resolved(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return resolve_links(_link_counts(spark, base_dir), read_redirects(spark, base_dir), keep)


def _embeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return attach_embeds(key_requests(_resolved(spark, base_dir)), read_embed_replies(spark, base_dir))


def resolved_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each counted link followed through stored redirects to its final page (at most 10 hops)."""
    return _resolved(spark, base_dir).select("url", "final_url", "hops")


def redirect_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why counted links cannot be resolved: unfetched, failed or too many hops, and where."""
    failed = _resolved(spark, base_dir, keep=("mentions",)).where(F.col("final_url").isNull())
    return failed.select("url", "mentions", "reason", "failed_at")


def embed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post URL and embed lookup key of every resolved link."""
    return key_requests(_resolved(spark, base_dir))


def link_embeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embed HTML of every resolved link, and the ``{"html": ...}`` payload served for it."""
    return _embeds(spark, base_dir).select("url", "html", embed_payload(F.col("html")).alias("payload"))


def embed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved links without embed HTML, and why."""
    return _embeds(spark, base_dir).where(F.col("html").isNull()).select(
        "url", "request_url", F.col("html_issue").alias("reason")
    )


def resolved_post_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per post page, merging short links that lead to the same post."""
    keyed = key_requests(_resolved(spark, base_dir, keep=("mentions",)), keep=("mentions",))
    return keyed.groupBy("post_url").agg(F.sum("mentions").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("links"))


def resolved_top_posts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned post pages after merging link aliases."""
    return top_k(resolved_post_counts(spark, base_dir), "mentions", "post_url", k).select(
        "rank", "post_url", "mentions", "links"
    )


def alias_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final pages reached by two or more distinct links, with those links sorted."""
    ok = _resolved(spark, base_dir).where(F.col("final_url").isNotNull())
    groups = ok.groupBy("final_url").agg(F.count(F.lit(1)).alias("links"), F.array_sort(F.collect_list("url")).alias("urls"))
    return groups.where(F.col("links") >= 2)


def resolved_leaderboard_history(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` post pages by all-time mentions as of every 5-second batch, short links merged.

    Mentions are counted per (batch, link) once. Every URL of the redirect
    log is mapped to its post page (a link missing from the log cannot
    resolve anyway), so the feed is read and parsed once. The counts are
    summed per (batch, page) and the pages ranked as of every batch like the
    link board.
    """
    feed = read_feed(spark, base_dir)
    occ = feed_occurrences_of(parse_feed(feed, fields=LINE_FIELDS), keep=("received_at",))
    per_batch = occ.groupBy(batch_id(F.col("received_at")).alias("batch_id"), "url").agg(F.count(F.lit(1)).alias("n"))
    redirects = read_redirects(spark, base_dir)
    logged = redirects.select("url").distinct()
    pages = key_requests(resolve_links(logged, redirects)).select("url", "post_url")
    per_page = per_batch.join(pages, "url").groupBy("batch_id", "post_url").agg(F.sum("n").alias("n"))
    running = Window.partitionBy("post_url").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = per_page.select("batch_id", F.col("post_url").alias("url"), F.sum("n").over(running).cast("bigint").alias("mentions"))
    boards = board_history(history, feed_batches(feed), k)
    return boards.select("batch_id", "rank", F.col("url").alias("post_url"), "mentions")


# --- highlights of the feed board, enriched ----------------------------------

_FIRST = ("first_batch", "first_rank")


def _highlights(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_feed(spark, base_dir)
    return first_appearance(leaderboard_history_of(feed, parse_feed(feed, fields=LINE_FIELDS)))


def enrich_links(links: DataFrame, redirects: DataFrame, replies: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Every link with its final page and embed HTML (nulls where it has none), ``keep`` columns carried."""
    resolved = resolve_links(links, redirects, keep=keep)
    keyed = key_requests(resolved, keep=keep + ("final_url",), unresolved=True)
    return attach_embeds(keyed, replies, keep=keep + ("final_url",))


def _highlight_embeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_links(_highlights(spark, base_dir), read_redirects(spark, base_dir),
                        read_embed_replies(spark, base_dir), _FIRST)


def distinct_embeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct embed HTML once, credited to the earliest highlight giving it."""
    with_html = _highlight_embeds(spark, base_dir).where(F.col("html").isNotNull())
    best = with_html.groupBy("html").agg(F.min(F.struct("first_batch", "first_rank", "url")).alias("b"))
    return best.select("html", "b.url", "b.first_batch", "b.first_rank")


def unembedded_highlights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highlights that cannot be shown: unresolved, or resolved without embed HTML."""
    missing = _highlight_embeds(spark, base_dir).where(F.col("html").isNull())
    reason = F.when(F.col("final_url").isNull(), F.lit("unresolved")).otherwise(F.lit("no_html"))
    return missing.select("url", "first_batch", "first_rank", reason.alias("reason"))


# --- coverage over time --------------------------------------------------------

COVERAGE = ("embedded", "unfetched", "fetch_failed", "too_many_hops", "no_reply", "reply_failed", "not_json", "not_object", "no_html")


def embed_coverage(links: DataFrame, redirects: DataFrame, replies: DataFrame, days: DataFrame) -> DataFrame:
    """``(day, links, embedded, ...)``: at the end of each day, how many links could be shown and why the others could not.

    ``links`` has ``(url, since)``, the day from which a link counts, and ``days`` the ``day`` column to report.
    Each link's state is a few intervals of days. A state adds one where it starts
    and takes one away where it ends, so the counts are running sums over the days.
    """
    fetches = deciding_by_day(redirects, "url", latest_fetches).drop("fetched_at").checkpoint()
    pages = follow_redirects_by_day(links, fetches)
    bodies = deciding_by_day(replies, "request_url", latest_replies)
    html = with_embed_html(bodies).select("request_url", "since", "until", "found", "html_issue")
    asked = pages.withColumn("request_url", embed_request_url(post_url(F.col("final_url")))).drop("final_url")
    found = overlapping(asked, html, "request_url", "request_url")
    state = (
        F.when(F.col("reason") == "failed", F.lit("fetch_failed"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~F.coalesce("found", F.lit(False)), F.lit("no_reply"))
        .when(F.col("html_issue") == "failed", F.lit("reply_failed"))
        .otherwise(F.coalesce("html_issue", F.lit("embedded")))
    )
    changes = found.select(state.alias("state"), F.inline(F.array(
        F.struct(F.col("since").alias("on"), F.lit(1).alias("n")), F.struct(F.col("until").alias("on"), F.lit(-1).alias("n")))))
    per_day = changes.groupBy("on").agg(*[F.sum(F.when(F.col("state") == s, F.col("n")).otherwise(0)).alias(s) for s in COVERAGE])
    marks = per_day.unionByName(days.select(F.unix_date("day").alias("on"), "day"), allowMissingColumns=True)
    so_far = Window.orderBy("on").rangeBetween(Window.unboundedPreceding, Window.currentRow)  # a few rows per day
    totals = [F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast("bigint").alias(s) for s in COVERAGE]
    counted = marks.select("day", *totals).where(F.col("day").isNotNull())
    return counted.select("day", sum((F.col(s) for s in COVERAGE), F.lit(0)).cast("bigint").alias("links"), *COVERAGE)


def embed_coverage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day by day, how many links that reached the board have embed HTML, and why the rest do not."""
    first = F.floor(F.col("first_batch") * BATCH_SECONDS / 86400).cast("int")
    links = _highlights(spark, base_dir).select("url", first.alias("since"))
    days = read_feed(spark, base_dir).select(day_of(F.col("received_at")).alias("day")).distinct()
    return embed_coverage(links, read_redirects(spark, base_dir), read_embed_replies(spark, base_dir), days)


def daily_clip_digest(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each day's ``k`` most shared posts with their embed HTML; links to one post are merged, and equal HTML shows once."""
    occurrences = feed_occurrences_of(parse_feed(read_feed(spark, base_dir), fields=LINE_FIELDS), keep=("received_at",))
    counts = occurrences.groupBy(day_of(F.col("received_at")).alias("day"), "url").agg(F.count("*").alias("n"))
    redirects = read_redirects(spark, base_dir)
    pages = key_requests(resolve_links(redirects.select("url").distinct(), redirects)).select("url", "post_url", "request_url")
    posts = counts.join(pages, "url").groupBy("day", "post_url", "request_url").agg(F.sum("n").alias("mentions"))
    shown = attach_embeds(posts.withColumn("url", F.col("post_url")), read_embed_replies(spark, base_dir), keep=("day", "mentions"))
    ahead = F.struct((-F.col("mentions")).alias("less"), "post_url")
    best = shown.where(F.col("html").isNotNull()).groupBy("day", "html").agg(F.min(ahead).alias("b")).select(
        "day", "b.post_url", (-F.col("b.less")).alias("mentions"), "html")
    return top_k_per_group(best, ["day"], "mentions", "post_url", k).select("day", "rank", "post_url", "mentions", "html")


# --- reference SQL (DuckDB, over tables registered under their names) -------

# Deciding fetch per URL and deciding reply per request, with HTML extracted
# from replies whose body is one JSON object.
LOOKUP_VIEWS_SQL = """,
latest_fetch AS (
    SELECT url, fetched_at, status, location FROM redirects
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, status IS NULL, location IS NULL,
                                                      location, status) = 1
),
latest_reply AS (
    SELECT request_url, fetched_at, status, body FROM embed_replies
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC, body IS NULL, body,
                                                              status IS NULL, status) = 1
),
reply_docs AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j FROM latest_reply
),
replies AS (
    SELECT d.request_url, d.body,
           CASE WHEN d.body IS NULL THEN 'failed'
                WHEN d.j IS NULL THEN 'not_json'
                WHEN json_type(d.j) <> 'OBJECT' THEN 'not_object'
                WHEN coalesce(json_type(d.j, '$.html'), '') <> 'VARCHAR' THEN 'no_html' END AS issue,
           CASE WHEN d.j IS NOT NULL AND json_type(d.j) = 'OBJECT'
                     AND json_type(d.j, '$.html') = 'VARCHAR' THEN json_extract_string(d.j, '$.html') END AS html
    FROM reply_docs d
)
"""


def _resolution_sql(links_view: str) -> str:
    """Resolution, post URL, request key and HTML for the distinct urls of ``links_view``."""
    return f""",
walk AS (
    WITH RECURSIVE w(url, cur, hops) AS (
        SELECT DISTINCT url, url, 0 FROM {links_view}
        UNION ALL
        SELECT w.url, l.location, w.hops + 1 FROM w JOIN latest_fetch l ON l.url = w.cur
        WHERE l.status IS NOT NULL AND l.location IS NOT NULL AND w.hops < 10
    )
    SELECT * FROM w
),
ends AS (
    SELECT w.url, w.cur, w.hops, l.url IS NOT NULL AS found, l.status, l.location
    FROM walk w LEFT JOIN latest_fetch l ON l.url = w.cur
    QUALIFY row_number() OVER (PARTITION BY w.url ORDER BY w.hops DESC) = 1
),
resolved AS (
    SELECT url,
           CASE WHEN found AND status IS NOT NULL AND location IS NULL THEN cur END AS final_url,
           CASE WHEN found AND status IS NOT NULL AND location IS NULL THEN CAST(hops AS INTEGER) END AS hops,
           CASE WHEN NOT found THEN 'unfetched' WHEN status IS NULL THEN 'failed'
                WHEN location IS NOT NULL THEN 'too_many_hops' END AS reason,
           CASE WHEN NOT (found AND status IS NOT NULL AND location IS NULL) THEN cur END AS failed_at
    FROM ends
),
requests AS (
    SELECT url, substring(final_url, 1, greatest(length(final_url) - 8, 0)) AS post_url
    FROM resolved WHERE final_url IS NOT NULL
),
keyed AS (
    SELECT url, post_url,
           'https://embed.example/oembed?url=' || post_url || '&hide_thread=true&maxwidth=400' AS request_url
    FROM requests
),
embedded AS (
    SELECT k.url, k.post_url, k.request_url, r.html, CASE WHEN r.request_url IS NULL THEN 'no_reply' ELSE r.issue END AS issue
    FROM keyed k LEFT JOIN replies r USING (request_url)
)
"""


_COUNTS_SQL = ", link_totals AS (SELECT url, count(*) AS mentions FROM mentions GROUP BY url)"
_LINK_ENRICH_SQL = FEED_VIEWS_SQL + _COUNTS_SQL + LOOKUP_VIEWS_SQL + _resolution_sql("link_totals")
_HIGHLIGHT_ENRICH_SQL = BOARD_VIEWS_SQL + LOOKUP_VIEWS_SQL + _resolution_sql("highlight_rows")

RESOLVED_LINKS_SQL = _LINK_ENRICH_SQL + "SELECT url, final_url, hops FROM resolved"

REDIRECT_FAILURES_SQL = _LINK_ENRICH_SQL + """
SELECT r.url, t.mentions, r.reason, r.failed_at FROM resolved r JOIN link_totals t USING (url)
WHERE r.final_url IS NULL
"""

EMBED_REQUESTS_SQL = _LINK_ENRICH_SQL + "SELECT url, post_url, request_url FROM keyed"

LINK_EMBEDS_SQL = _LINK_ENRICH_SQL + """
SELECT url, html, CASE WHEN html IS NULL THEN '{}' ELSE CAST(json_object('html', html) AS VARCHAR) END AS payload
FROM embedded
"""

EMBED_REJECTS_SQL = _LINK_ENRICH_SQL + "SELECT url, request_url, issue AS reason FROM embedded WHERE html IS NULL"

RESOLVED_POST_COUNTS_SQL = _LINK_ENRICH_SQL + """
SELECT k.post_url, CAST(sum(t.mentions) AS BIGINT) AS mentions, count(*) AS links
FROM keyed k JOIN link_totals t USING (url) GROUP BY k.post_url
"""

RESOLVED_TOP_POSTS_SQL = _LINK_ENRICH_SQL + """
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, post_url) AS INTEGER) AS rank, post_url, mentions, links
FROM (SELECT k.post_url, CAST(sum(t.mentions) AS BIGINT) AS mentions, count(*) AS links
      FROM keyed k JOIN link_totals t USING (url) GROUP BY k.post_url)
QUALIFY rank <= 10
"""

ALIAS_GROUPS_SQL = _LINK_ENRICH_SQL + """
SELECT final_url, count(*) AS links, list_sort(list(url)) AS urls
FROM resolved WHERE final_url IS NOT NULL GROUP BY final_url HAVING count(*) >= 2
"""

DISTINCT_EMBEDS_SQL = _HIGHLIGHT_ENRICH_SQL + """
SELECT e.html, arg_min(h.url, (h.first_batch, h.first_rank)) AS url,
       min(h.first_batch) AS first_batch,
       arg_min(h.first_rank, (h.first_batch, h.first_rank)) AS first_rank
FROM highlight_rows h JOIN embedded e USING (url) WHERE e.html IS NOT NULL GROUP BY e.html
"""

UNEMBEDDED_HIGHLIGHTS_SQL = _HIGHLIGHT_ENRICH_SQL + """
SELECT h.url, h.first_batch, h.first_rank,
       CASE WHEN r.final_url IS NULL THEN 'unresolved' ELSE 'no_html' END AS reason
FROM highlight_rows h LEFT JOIN resolved r USING (url) LEFT JOIN embedded e USING (url)
WHERE e.html IS NULL
"""

RESOLVED_LEADERBOARD_HISTORY_SQL = _LINK_ENRICH_SQL + """,
page_batches AS (
    SELECT m.batch_id, k.post_url, count(*) AS n FROM mentions m JOIN keyed k USING (url) GROUP BY ALL
),
page_history AS (
    SELECT batch_id, post_url,
           CAST(sum(n) OVER (PARTITION BY post_url ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS mentions
    FROM page_batches
),
all_batches AS (SELECT DISTINCT epoch_us(received_at) // 5000000 AS batch_id FROM feed_lines),
page_grid AS (SELECT b.batch_id, p.post_url FROM all_batches b, (SELECT DISTINCT post_url FROM page_history) p),
page_totals AS (
    SELECT g.batch_id, g.post_url, h.mentions
    FROM page_grid g ASOF JOIN page_history h ON g.post_url = h.post_url AND g.batch_id >= h.batch_id
)
SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY mentions DESC, post_url) AS INTEGER) AS rank,
       post_url, mentions
FROM page_totals
QUALIFY rank <= 10
"""

REFERENCE_SQL = {
    "resolved_leaderboard_history": RESOLVED_LEADERBOARD_HISTORY_SQL,
    "resolved_links": RESOLVED_LINKS_SQL,
    "redirect_failures": REDIRECT_FAILURES_SQL,
    "embed_requests": EMBED_REQUESTS_SQL,
    "link_embeds": LINK_EMBEDS_SQL,
    "embed_rejects": EMBED_REJECTS_SQL,
    "resolved_post_counts": RESOLVED_POST_COUNTS_SQL,
    "resolved_top_posts": RESOLVED_TOP_POSTS_SQL,
    "alias_groups": ALIAS_GROUPS_SQL,
    "distinct_embeds": DISTINCT_EMBEDS_SQL,
    "unembedded_highlights": UNEMBEDDED_HIGHLIGHTS_SQL,
}
