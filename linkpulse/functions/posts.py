"""Parsing raw feed lines into flat post columns.

A feed line is normally one JSON post. Reposts wrap the original post in
``retweeted_status``; the *effective post* is that inner object when it is a
non-empty object, else the outer one. Every field of a repost comes from the
inner post, with no fallback to outer fields; only ``lang``, ``id``,
``user.id`` and ``timestamp_ms`` are read from the outer object.

Each line gets a ``status``, the first that applies:

* ``malformed``     - not exactly one JSON value (blank, truncated, trailing
  content) or an object with a repeated key at any depth;
* ``missing_field`` - the effective post is not an object or lacks one of
  ``text``, ``favorite_count``, ``retweet_count`` (a JSON null counts as present);
* ``bad_type``      - ``text`` is not a string, or
  ``extended_entities.media[0].url`` exists and is not a string (null included);
* ``ok``            - a usable post.

``deleted_id`` is the id that a delete notice withdraws (``delete.status.id``).

The line is parsed once into a VARIANT (which keeps "missing" and "JSON null"
apart and rejects repeated keys). The parse and the fields read from it are
emitted through generators, so that Catalyst cannot copy them into every later
filter and projection: each is computed once per row, and only those a job names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.jsondoc import as_string, built_once, is_whole, kind, with_document

OK = "ok"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"
STATUSES = (OK, MALFORMED, MISSING_FIELD, BAD_TYPE)

# Post columns added by parse_feed, in order.
POST_COLUMNS = (
    "status",
    "post_id",
    "is_repost",
    "lang",
    "user_id",
    "created_ms",
    "original_id",
    "text",
    "favorite_count",
    "retweet_count",
    "photo_url",
    "video_url",
    "deleted_id",
)

# What link counting needs besides the status.
LINE_FIELDS = ("lang", "text", "video_url")

_WRAPPED = "_doc"
# Largest epoch-millisecond value whose microseconds fit a 64-bit timestamp.
MAX_EPOCH_MS = (2**63 - 1) // 1000


def _get(path: str) -> Column:
    """Variant at ``path`` of the wrapped document; SQL NULL when the path is missing."""
    return F.try_variant_get(F.col(_WRAPPED), path, "variant")


def _effective(field: str) -> Column:
    """Variant of the effective post's ``field``."""
    return F.when(F.col("is_repost"), _get(f"$[0].retweeted_status.{field}")).otherwise(_get(f"$[0].{field}"))


def _as_long(v: Column) -> Column:
    """The variant's value when it holds a JSON integer that fits 64 bits, else NULL."""
    return F.when(kind(v) == F.lit("BIGINT"), F.try_variant_get(v, "$", "bigint"))


def _created_ms(text: Column) -> Column:
    """Trusted only as decimal digits whose instant fits a timestamp (its microseconds fit 64 bits)."""
    ms = text.try_cast("bigint")
    return F.when(text.rlike(r"\A[0-9]+\z") & (ms <= F.lit(MAX_EPOCH_MS)), ms)


def parse_feed(feed: DataFrame, value_col: str = "value", fields: Iterable[str] = POST_COLUMNS) -> DataFrame:
    """Add ``status`` and the chosen ``fields`` of :data:`POST_COLUMNS` to every feed row.

    All input columns pass through unchanged. Columns other than ``status``
    are filled for every row where they can be read, whatever the status;
    callers keep ``status == 'ok'`` for usable posts. Fields that a job does
    not name are not read from the line, so name only what it needs.
    """
    wanted = [c for c in POST_COLUMNS if c == "status" or c in set(fields)]
    whole = is_whole(_WRAPPED, value_col)
    wrapper = F.size(F.try_variant_get(_get("$[0].retweeted_status"), "$", "map<string,variant>")) > 0
    base = built_once(with_document(feed, value_col, _WRAPPED),
                      whole.alias("_whole"), (whole & F.coalesce(wrapper, F.lit(False))).alias("is_repost"))
    base = built_once(base, _effective("text").alias("_text"), _effective("favorite_count").alias("_favorites"),
                      _effective("retweet_count").alias("_reposts"),
                      _effective("extended_entities.media[0].url").alias("_video"))
    text, favorites, reposts, video = (F.col(c) for c in ("_text", "_favorites", "_reposts", "_video"))
    built = {
        "status": F.when(~F.col("_whole"), F.lit(MALFORMED))
        .when(text.isNull() | favorites.isNull() | reposts.isNull(), F.lit(MISSING_FIELD))
        .when((kind(text) != F.lit("STRING")) | (video.isNotNull() & (kind(video) != F.lit("STRING"))), F.lit(BAD_TYPE))
        .otherwise(F.lit(OK)),
        "post_id": _as_long(_get("$[0].id")),
        "is_repost": F.col("is_repost"),
        "lang": as_string(_get("$[0].lang")),
        "user_id": _as_long(_get("$[0].user.id")),
        "created_ms": _created_ms(as_string(_get("$[0].timestamp_ms"))),
        "original_id": F.when(F.col("is_repost"), _as_long(_get("$[0].retweeted_status.id"))),
        "text": as_string(text),
        "favorite_count": _as_long(favorites),
        "retweet_count": _as_long(reposts),
        "photo_url": as_string(_effective("entities.media[0].url")),
        "video_url": as_string(video),
        "deleted_id": _as_long(_get("$[0].delete.status.id")),
    }
    post = built_once(base, F.struct(*[built[c].alias(c) for c in wanted]).alias("_post"))
    return post.select(*[F.col(c) for c in feed.columns], *[F.col(f"_post.{c}").alias(c) for c in wanted])


def usable_posts(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_feed` output whose status is ``ok``."""
    return parsed.where(F.col("status") == F.lit(OK))
