"""Server-side jobs over received leaderboard payloads: validate them,
remember every link ever received (the highlights), list them, and turn them
into distinct embeds through the stored redirect and embed logs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkpulse.functions.jsondoc import as_string, is_array, kind, with_member
from linkpulse.functions.timecols import day_of
from linkpulse.operators.links import videos_payload
from linkpulse.operators.parts import first_per_key, read_slices, write_partitions
from linkpulse.operators.ranking import sequence_number
from linkpulse.operators.resolve import (
    EMBED_ENDPOINT,
    EMBED_OPTIONS,
    embed_request_url,
    latest_replies,
    post_url,
    with_embed_html,
)
from linkpulse.plans.enrich import LOOKUP_VIEWS_SQL, _resolution_sql, attach_embeds, key_requests, resolve_links
from linkpulse.session import job_dir
from linkpulse.sources.tables import read_board_updates, read_embed_replies, read_redirects

RECEIVED_SCHEMA = "update_id bigint, received_at timestamp, reason string, body string"
LINKS_SCHEMA = "url string, first struct<received_at:timestamp,update_id:bigint,position:int>"


def checked_updates(updates: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a usable payload) and ``videos`` (the array as VARIANTs).

    Reasons, first that applies: ``malformed`` (not JSON, empty included),
    ``not_object``, ``no_videos`` (member missing or null), ``bad_videos``
    (neither an array nor null).
    """
    docs = with_member(updates, "body", "videos")
    vids = F.col("member")
    reason = (
        F.when(F.col("form").isNull(), F.lit("malformed"))
        .when(F.col("form") != F.lit("object"), F.lit("not_object"))
        .when(vids.isNull() | (kind(vids) == F.lit("VOID")), F.lit("no_videos"))
        .when(~is_array(vids), F.lit("bad_videos"))
    )
    return docs.select(
        *updates.columns,
        reason.alias("reason"),
        F.when(reason.isNull(), F.try_variant_get(vids, "$", "array<variant>")).alias("videos"),
    )


def board_update_rejects_of(updates: DataFrame) -> DataFrame:
    return checked_updates(updates).where(F.col("reason").isNotNull()).select("update_id", "received_at", "reason", "body")


def board_update_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaderboard payloads the server cannot use, with the reason and the raw body."""
    return board_update_rejects_of(read_board_updates(spark, base_dir))


def received_links(updates: DataFrame) -> DataFrame:
    """``(update_id, received_at, position, url)``: every string element of every usable payload."""
    ok = checked_updates(updates).where(F.col("reason").isNull())
    elems = ok.select("update_id", "received_at", F.posexplode("videos").alias("pos", "v"))
    return elems.select(
        "update_id", "received_at", (F.col("pos") + 1).cast("int").alias("position"), as_string(F.col("v")).alias("url")
    ).where(F.col("url").isNotNull())


def accumulate_highlights(updates: DataFrame) -> DataFrame:
    """``(url, first_update_id, first_received_at, first_position, seen_order)``.

    Payloads are taken in order of arrival, then update id. A link is
    remembered at its first occurrence; ``seen_order`` numbers all links by
    (first payload, first position).
    """
    links = received_links(updates)
    return _numbered(links.groupBy("url").agg(F.min(F.struct("received_at", "update_id", "position")).alias("f")))


def _numbered(first: DataFrame) -> DataFrame:
    flat = first.select(
        "url",
        F.col("f.update_id").alias("first_update_id"),
        F.col("f.received_at").alias("first_received_at"),
        F.col("f.position").alias("first_position"),
    )
    return sequence_number(
        flat,
        ["first_received_at", "first_update_id", "first_position"],
        day_of(F.col("first_received_at")),
        name="seen_order",
    )


def merge_highlights(updates: DataFrame, table_dir: str) -> None:
    """Add received payloads to the persisted highlights table, which keeps the links of earlier runs.

    The table has a slice for each UTC day, with the first occurrence of every
    link on that day, and a list of the day's payloads with what is wrong with
    invalid ones. Only the days of ``updates`` are written. Both are merged by
    rules that do not depend on order, so days can come late, in parts or again.
    """
    spark = updates.sparkSession
    day = day_of(F.col("received_at")).alias("day")
    days = [r["day"] for r in updates.select(day).distinct().collect()]

    def merge(new: DataFrame, name: str, schema: str, order: str) -> None:
        path = f"{table_dir.rstrip('/')}/{name}"
        old = read_slices(spark, path, schema, "day", "date").where(F.col("day").isin(days))
        write_partitions(first_per_key(old.unionByName(new), ["day", new.columns[0]], order), path, "day")

    body = F.when(F.col("reason").isNotNull(), F.col("body")).alias("body")
    merge(checked_updates(updates).select("update_id", "received_at", "reason", body, day), "received", RECEIVED_SCHEMA, "received_at")
    first = F.struct("received_at", "update_id", "position").alias("first")
    merge(received_links(updates).select("url", first, day), "links", LINKS_SCHEMA, "first")


def read_stored_highlights(spark: SparkSession, table_dir: str) -> DataFrame:
    """All links of the persisted table in first-seen order (:func:`accumulate_highlights`)."""
    links = read_slices(spark, f"{table_dir.rstrip('/')}/links", LINKS_SCHEMA, "day", "date")
    return _numbered(links.groupBy("url").agg(F.min("first").alias("f")))


def _received(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_slices(spark, f"{table_dir.rstrip('/')}/received", RECEIVED_SCHEMA, "day", "date")


def read_stored_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Invalid payloads of the persisted table, with the reason and the raw body."""
    return _received(spark, table_dir).where(F.col("reason").isNotNull()).select("update_id", "received_at", "reason", "body")


def highlight_additions(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(day, updates, rejected, new_links, total_links)``: what each merged day added to the highlights."""
    days = _received(spark, table_dir).groupBy("day").agg(F.count("*").alias("updates"), F.count("reason").alias("rejected"))
    new = read_stored_highlights(spark, table_dir).groupBy(day_of(F.col("first_received_at")).alias("day")).agg(
        F.count("*").alias("new_links"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    counted = days.join(new, "day", "left").withColumn("new_links", F.coalesce("new_links", F.lit(0).cast("bigint")))
    return counted.withColumn("total_links", F.sum("new_links").over(so_far))


def highlight_daily_merge(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the received payloads into the persisted highlights, one UTC day after another, and report each day."""
    out = table_dir or job_dir(spark, "highlights")
    updates = read_board_updates(spark, base_dir)
    day = day_of(F.col("received_at"))
    for row in updates.select(day.alias("day")).distinct().orderBy("day").collect():
        merge_highlights(updates.where(day == F.lit(row["day"])), out)
    return highlight_additions(spark, out)


def highlight_accumulation(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every link ever received in a leaderboard payload, in first-seen order, persisted and read back."""
    out = table_dir or job_dir(spark, "highlights")
    merge_highlights(read_board_updates(spark, base_dir), out)
    return read_stored_highlights(spark, out)


def _highlights(spark: SparkSession, base_dir: str) -> DataFrame:
    return accumulate_highlights(read_board_updates(spark, base_dir))


def listing_of(highlights: DataFrame) -> DataFrame:
    """One row: all highlight links as ``{"videos": [...]}`` in first-seen order, and their count."""
    agg = highlights.agg(F.array_sort(F.collect_list(F.struct("seen_order", "url"))).alias("h"), F.count(F.lit(1)).alias("n"))
    return agg.select(videos_payload(F.transform("h", lambda x: x["url"])).alias("videos"), "n")


def highlight_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All remembered links as one ``{"videos": [...]}`` document, in first-seen order."""
    return listing_of(_highlights(spark, base_dir))


EMBED_OPTION_STRINGS = (EMBED_OPTIONS, "&hide_thread=true&maxwidth=550")


def lookup_fetch_queue(spark: SparkSession, base_dir: str, endpoint: str = EMBED_ENDPOINT,
                       options: Iterable[str] = EMBED_OPTION_STRINGS) -> DataFrame:
    """``(kind, request_url, waiting, first_seen)``: each page and embed lookup still to be fetched before all
    remembered links can be shown, with the number of links waiting for it and the earliest of them.

    A page is missing where following redirects stopped at a URL without an
    answer. A resolved link needs an embed lookup for each of ``options`` that
    has no HTML yet. Links that redirect too often need nothing.
    """
    links = _highlights(spark, base_dir).select("url", "seen_order")
    resolved = resolve_links(links, read_redirects(spark, base_dir), keep=("seen_order",))
    wanted = F.when(F.col("final_url").isNotNull(), F.array(*[
        F.struct(F.lit("embed").alias("kind"), embed_request_url(post_url(F.col("final_url")), endpoint, o).alias("request_url"))
        for o in options])).when(F.col("reason").isin("unfetched", "failed"), F.array(
            F.struct(F.lit("page").alias("kind"), F.col("failed_at").alias("request_url"))))
    queue = resolved.select("seen_order", F.inline(wanted)).groupBy("kind", "request_url").agg(
        F.count("*").alias("waiting"), F.min("seen_order").alias("first_seen"))
    replies = latest_replies(read_embed_replies(spark, base_dir)).select("request_url", "body")
    open_ = with_embed_html(queue.join(replies, "request_url", "left"))
    return open_.where((F.col("kind") == "page") | F.col("html").isNull()).select("kind", "request_url", "waiting", "first_seen")


def highlight_embeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct embed HTML of the remembered links, each credited to its earliest highlight."""
    hl = _highlights(spark, base_dir).select("url", "seen_order")
    resolved = resolve_links(hl, read_redirects(spark, base_dir), keep=("seen_order",))
    embeds = attach_embeds(key_requests(resolved, keep=("seen_order",)), read_embed_replies(spark, base_dir),
                           keep=("seen_order",))
    with_html = embeds.where(F.col("html").isNotNull())
    best = with_html.groupBy("html").agg(F.min(F.struct("seen_order", "url")).alias("b"))
    return best.select("html", "b.url", "b.seen_order")


# --- reference SQL (DuckDB, over tables registered under their names) -------

BOARD_UPDATE_VIEWS_SQL = """
WITH
docs AS (
    SELECT update_id, received_at, body, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM board_updates
),
checked AS (
    SELECT d.update_id, d.received_at, d.body, d.j,
           CASE WHEN d.j IS NULL THEN 'malformed'
                WHEN json_type(d.j) <> 'OBJECT' THEN 'not_object'
                WHEN json_type(d.j, '$.videos') IS NULL OR json_type(d.j, '$.videos') = 'NULL' THEN 'no_videos'
                WHEN json_type(d.j, '$.videos') <> 'ARRAY' THEN 'bad_videos' END AS reason
    FROM docs d
),
elements AS (
    SELECT update_id, received_at, CAST(unnest(generate_series(1, len(v))) AS INTEGER) AS position, unnest(v) AS e
    FROM (SELECT update_id, received_at, CAST(json_extract(j, '$.videos') AS JSON[]) AS v FROM checked WHERE reason IS NULL)
),
links AS (
    SELECT update_id, received_at, position, json_extract_string(e, '$') AS url FROM elements
    WHERE json_type(e) = 'VARCHAR'
),
board_highlights AS (
    SELECT url, arg_min(update_id, (received_at, update_id, position)) AS first_update_id,
           min(received_at) AS first_received_at,
           arg_min(position, (received_at, update_id, position)) AS first_position
    FROM links GROUP BY url
),
ordered_highlights AS (
    SELECT *, row_number() OVER (ORDER BY first_received_at, first_update_id, first_position) AS seen_order
    FROM board_highlights
)
"""

BOARD_UPDATE_REJECTS_SQL = BOARD_UPDATE_VIEWS_SQL + (
    "SELECT update_id, received_at, reason, body FROM checked WHERE reason IS NOT NULL"
)

HIGHLIGHT_ACCUMULATION_SQL = BOARD_UPDATE_VIEWS_SQL + (
    "SELECT url, first_update_id, first_received_at, first_position, seen_order FROM ordered_highlights"
)

HIGHLIGHT_LISTING_SQL = BOARD_UPDATE_VIEWS_SQL + """
SELECT '{"videos":' || coalesce(CAST(to_json(list(url ORDER BY seen_order)) AS VARCHAR), '[]') || '}' AS videos,
       count(*) AS n
FROM ordered_highlights
"""

HIGHLIGHT_EMBEDS_SQL = (
    BOARD_UPDATE_VIEWS_SQL
    + LOOKUP_VIEWS_SQL
    + _resolution_sql("ordered_highlights")
    + """
SELECT e.html, arg_min(h.url, h.seen_order) AS url, min(h.seen_order) AS seen_order
FROM ordered_highlights h JOIN embedded e USING (url) WHERE e.html IS NOT NULL GROUP BY e.html
"""
)

REFERENCE_SQL = {
    "board_update_rejects": BOARD_UPDATE_REJECTS_SQL,
    "highlight_accumulation": HIGHLIGHT_ACCUMULATION_SQL,
    "highlight_listing": HIGHLIGHT_LISTING_SQL,
    "highlight_embeds": HIGHLIGHT_EMBEDS_SQL,
}
