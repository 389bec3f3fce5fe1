"""Latest-outcome lookups and redirect following over stored fetch logs.

Fetch logs hold repeated, retried and conflicting rows. A URL's *deciding*
row is chosen by a total order, so picking it is an ordinary aggregate
(``min`` of a struct) that Spark pre-aggregates before the shuffle, and merging
logs in slices in any order gives the same result as one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.jsondoc import as_string, with_member

# Redirects followed at most before a link counts as unresolvable.
MAX_HOPS = 10
# Embed lookup key: endpoint, post URL, options; nothing is URL-encoded.
EMBED_ENDPOINT = "https://embed.example/oembed"
EMBED_OPTIONS = "&hide_thread=true&maxwidth=400"
# Characters trimmed from a final page to get the post URL ('/video/1' or '/photo/1').
POST_SUFFIX_LENGTH = 8


def _pick(df: DataFrame, key: str, order: list[Column], fields: list[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f) for f in fields])
    best = df.groupBy(key).agg(F.min(packed).alias("_b"))
    return best.select(key, *[F.col(f"_b.{f}").alias(f) for f in fields])


def latest_fetches(redirects: DataFrame) -> DataFrame:
    """``(url, fetched_at, status, location)``: each URL's deciding fetch.

    Greatest ``fetched_at``; among ties a non-null status, then a non-null
    location, then the smallest location, then the smallest status.
    """
    order = [
        -F.unix_micros("fetched_at"),
        F.col("status").isNull(),
        F.col("location").isNull(),
        F.col("location"),
        F.col("status"),
    ]
    return _pick(redirects, "url", order, ["fetched_at", "status", "location"])


def latest_replies(replies: DataFrame) -> DataFrame:
    """``(request_url, fetched_at, status, body)``: each request's deciding embed reply.

    Greatest ``fetched_at``; among ties a non-null body, then the smallest
    body, then the smallest status.
    """
    order = [-F.unix_micros("fetched_at"), F.col("body").isNull(), F.col("body"), F.col("status").isNull(), F.col("status")]
    return _pick(replies, "request_url", order, ["fetched_at", "status", "body"])


def with_embed_html(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``html`` (the body's top-level string member ``html``) and ``html_issue``.

    ``html_issue`` is NULL when html was found, else ``failed`` (null body),
    ``not_json``, ``not_object`` or ``no_html``.
    """
    docs = with_member(replies, body_col, "html")
    html = as_string(F.col("member"))
    issue = (
        F.when(F.col(body_col).isNull(), F.lit("failed"))
        .when(F.col("form").isNull(), F.lit("not_json"))
        .when(F.col("form") != F.lit("object"), F.lit("not_object"))
        .when(html.isNull(), F.lit("no_html"))
    )
    return docs.select(*replies.columns, html.alias("html"), issue.alias("html_issue"))


def follow_redirects(
    links: DataFrame,
    fetches: DataFrame,
    max_hops: int = MAX_HOPS,
    settle_after: int = 3,
    keep: tuple[str, ...] = (),
    trace: bool = False,
) -> DataFrame:
    """Follow each link through the deciding fetches.

    ``links``: ``(url, *keep)``, one row per url. ``fetches``: :func:`latest_fetches`
    output. Returns ``(url, *keep, final_url, hops, reason, failed_at)``: the
    ``keep`` columns ride along, so callers need not join the links back. The
    final page and
    redirects followed, or a NULL final page with ``reason`` ``unfetched`` (no
    fetch row), ``failed`` (null status) or ``too_many_hops`` (more than
    ``max_hops`` redirects, loops included) and the URL where following stopped.
    With ``trace``, ``visited`` lists every URL looked up on the way.

    The plan is one linear chain of ``max_hops + 1`` left equi-joins with the
    lookup; the lookup side is the same subplan each time, so its exchange (or
    broadcast) is built once and reused. Links that already stopped stay in
    the chain keyed by their own (unique) link and never match again, so the
    hash partitioning stays even however many links share a final page. After
    ``settle_after`` lookups, when most links have reached their page, the
    finished ones leave the chain once, so later hops shuffle only the links
    still moving; the shared prefix is reused, not recomputed.
    """
    state, lookup = _departing(links.select("url", *keep), trace), _lookup(fetches)
    settled = None
    for hop in range(max_hops + 1):
        state = _next_hop(state, lookup, hop, max_hops)
        if hop + 1 == settle_after and hop < max_hops:
            settled = state.where(F.col("outcome").isNotNull())
            state = state.where(F.col("outcome").isNull())
    if settled is not None:
        state = settled.unionByName(state)
    return _arrived(state)


@contextmanager
def followed_redirects(links: DataFrame, fetches: DataFrame, max_hops: int = MAX_HOPS, trace: bool = False) -> Iterator[DataFrame]:
    """:func:`follow_redirects` for a few links, one hop at a time until all have stopped.

    Each hop is a small job of its own, so short chains cost little. All columns
    of ``links`` are carried. The result is cached, and freed when the block ends.
    """
    state, lookup = _departing(links, trace), _lookup(fetches).persist()
    cached = [lookup]
    try:
        for hop in range(max_hops + 1):
            state = _next_hop(state, lookup, hop, max_hops).persist()
            cached.append(state)
            if state.where(F.col("outcome").isNull()).isEmpty():
                break
        yield _arrived(state)
    finally:
        for frame in cached:
            frame.unpersist()


def _lookup(fetches: DataFrame) -> DataFrame:
    return fetches.select(F.col("url").alias("_at"), F.col("status").alias("_status"), F.col("location").alias("_next"),
                          F.lit(True).alias("_found"))


def _departing(links: DataFrame, trace: bool) -> DataFrame:
    """Links before the first lookup: where they are, redirects so far, how and where they stopped."""
    none = F.lit(None).cast("string")
    return links.select("*", F.col("url").alias("cur"), F.lit(0).alias("hops"), none.alias("outcome"), none.alias("stop"),
                        *[F.array("url").alias("visited")] * trace)


def _next_hop(state: DataFrame, lookup: DataFrame, hop: int, max_hops: int) -> DataFrame:
    """Look up every link that has not stopped yet, and move it on or note why it stops."""
    moving = F.col("outcome").isNull()
    outcome = (
        F.when(~moving, F.col("outcome"))
        .when(F.col("_found").isNull(), F.lit("unfetched"))
        .when(F.col("_status").isNull(), F.lit("failed"))
        .when(F.col("_next").isNull(), F.lit("final"))
        .when(F.lit(hop) >= F.lit(max_hops), F.lit("too_many_hops"))
    )
    step = state.join(lookup, (F.col("cur") == F.col("_at")) & moving, "left").withColumn("_o", outcome)
    goes_on = F.col("_o").isNull()
    new = {
        "cur": F.when(goes_on, F.col("_next")).otherwise(F.col("url")),
        "hops": F.when(goes_on, F.col("hops") + 1).otherwise(F.col("hops")),
        "outcome": F.col("_o"),
        "stop": F.when(moving & ~goes_on, F.col("cur")).otherwise(F.col("stop")),
        "visited": F.when(goes_on, F.array_append("visited", F.col("_next"))).otherwise(F.col("visited")),
    }
    return step.select(*[new.get(c, F.col(c)).alias(c) for c in state.columns])


def _arrived(state: DataFrame) -> DataFrame:
    final = F.col("outcome") == F.lit("final")
    carried = [c for c in state.columns if c not in ("cur", "hops", "outcome", "stop")]
    return state.select(
        *carried,
        F.when(final, F.col("stop")).alias("final_url"),
        F.when(final, F.col("hops")).cast("int").alias("hops"),
        F.when(~final, F.col("outcome")).alias("reason"),
        F.when(~final, F.col("stop")).alias("failed_at"),
    )


# Media suffixes a post page may end with; removed by the suffix-only trim.
MEDIA_SUFFIXES = ("/video/1", "/photo/1")


def post_url(final_url: Column, suffix_length: int = POST_SUFFIX_LENGTH, suffix_only: bool = False) -> Column:
    """The post page of a final page.

    By default the last ``suffix_length`` characters (code points) are cut
    unconditionally ('' when shorter), which suits ``/video/1`` and
    ``/photo/1``. With ``suffix_only=True`` only one of :data:`MEDIA_SUFFIXES`
    is removed and other pages are left whole.
    """
    if suffix_only:
        out = final_url
        for suffix in reversed(MEDIA_SUFFIXES):
            cut = F.left(final_url, F.length(final_url) - F.lit(len(suffix)))
            out = F.when(final_url.endswith(suffix), cut).otherwise(out)
        return out
    return F.left(final_url, F.greatest(F.length(final_url) - F.lit(suffix_length), F.lit(0)))


def embed_request_url(post: Column, endpoint: str = EMBED_ENDPOINT, options: str = EMBED_OPTIONS,
                      encode: bool = False) -> Column:
    """Embed lookup key: endpoint, ``?url=``, the post URL (URL-encoded when ``encode``), then options."""
    return F.concat(F.lit(f"{endpoint}?url="), F.url_encode(post) if encode else post, F.lit(options))


def embed_payload(html: Column) -> Column:
    """``{"html": ...}`` as JSON text, or ``{}`` when there is no HTML."""
    return F.when(html.isNull(), F.lit("{}")).otherwise(F.to_json(F.struct(html.alias("html"))))
