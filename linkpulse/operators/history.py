"""Lookups over time: what a fetch log said on each day, for all days in one pass.

A log row decides from its own day until a newer one takes its place, so each
key's rows become intervals of days that follow one another without a gap. Joining
intervals cuts them where the answer changes; there is no run per day.
Days are numbers of days since 1970, and an interval ends before its last day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.timecols import day_of
from linkpulse.operators.resolve import MAX_HOPS

FIRST_DAY, LAST_DAY = -(2**31), 2**31 - 1


def deciding_by_day(log: DataFrame, key: str, latest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(key, since, until, found, ...)``: each key's deciding row and the days on which it decides.

    ``latest`` picks the deciding row of each ``key`` and returns its columns. The
    days before a key's first row form an interval with ``found`` false.
    """
    day = F.unix_date(day_of(F.col("fetched_at")))
    per_day = latest(log.withColumn(key, F.struct(key, day.alias("since"))))
    others = [c for c in per_day.columns if c != key]
    rows = per_day.select(f"{key}.*", *others)
    order = Window.partitionBy(key).orderBy("since")
    until = F.coalesce(F.lead("since").over(order), F.lit(LAST_DAY))
    rows = rows.withColumn("until", until).withColumn("first", F.row_number().over(order) == 1)
    own = F.struct("since", "until", F.lit(True).alias("found"))
    before = F.struct(F.lit(FIRST_DAY).alias("since"), F.col("since").alias("until"), F.lit(False).alias("found"))
    spans = rows.withColumn("span", F.explode(F.when(F.col("first"), F.array(before, own)).otherwise(F.array(own))))
    return spans.select(key, "span.*", *[F.when(F.col("span.found"), F.col(c)).alias(c) for c in others])


def overlapping(rows: DataFrame, lookup: DataFrame, at: str, key: str) -> DataFrame:
    """Left join on ``at = key`` and common days; ``since`` and ``until`` shrink to those."""
    there = lookup.withColumnsRenamed({"since": "_since", "until": "_until", key: "_key"})
    met = rows.join(there, (F.col(at) == F.col("_key")) & (F.col("since") < F.col("_until")) & (F.col("_since") < F.col("until")), "left")
    return met.withColumns({"since": F.greatest("since", "_since"), "until": F.least("until", "_until")}).drop("_since", "_until", "_key")


def follow_redirects_by_day(links: DataFrame, fetches: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """``(url, since, until, final_url, reason)``: where each link led, and on which days.

    ``links`` has ``(url, since)``, one row per url and the day from which it matters,
    ``fetches`` is :func:`deciding_by_day` of the redirect log. ``reason`` says why there is no final
    page: ``unfetched``, ``failed`` or ``too_many_hops``.
    """
    state = links.select("url", "since", F.lit(LAST_DAY).alias("until"), F.col("url").alias("at"))
    ended = None
    for hop in range(max_hops + 1):
        reason = (
            F.when(~F.coalesce("found", F.lit(False)), F.lit("unfetched"))
            .when(F.col("status").isNull(), F.lit("failed"))
            .when(F.col("location").isNotNull() & F.lit(hop == max_hops), F.lit("too_many_hops"))
        )
        step = overlapping(state, fetches, "at", "url").withColumn("reason", reason)
        done = step.where(F.col("reason").isNotNull() | F.col("location").isNull()).select(
            "url", "since", "until", F.when(F.col("reason").isNull(), F.col("at")).alias("final_url"), "reason")
        ended = done if ended is None else ended.unionByName(done)
        state = step.where(F.col("reason").isNull() & F.col("location").isNotNull()).select(
            "url", "since", "until", F.col("location").alias("at"))
    return ended
