"""Every batch job that has reference SQL returns exactly what the SQL returns."""

import pytest

import helpers
from linkpulse.plans import board, enrich, feed, feed_analytics, loads, relay

JOBS = {
    "feed_status": feed.feed_status,
    "feed_rejects": feed.feed_rejects,
    "posts_unwrapped": feed.posts_unwrapped,
    "media_links": feed.media_links,
    "language_filter": feed.language_filter,
    "keyword_filter": feed.keyword_filter,
    "post_lines": feed.post_lines,
    "link_mentions": feed.link_mentions_query,
    "link_counts": feed.link_counts,
    "top_links": feed.top_links,
    "count_history": feed.count_history_query,
    "leaderboard_history": feed.leaderboard_history,
    "highlights": feed.highlights,
    "leaderboard_payloads": feed.leaderboard_payloads,
    "feed_dedup": feed_analytics.feed_dedup,
    "duplicate_deliveries": feed_analytics.duplicate_deliveries,
    "late_arrivals": feed_analytics.late_arrivals,
    "hourly_feed_health": feed_analytics.hourly_feed_health,
    "language_mix": feed_analytics.language_mix,
    "repost_counts": feed_analytics.repost_counts,
    "hourly_link_counts": feed_analytics.hourly_link_counts,
    "daily_top_links": feed_analytics.daily_top_links,
    "link_lifespans": feed_analytics.link_lifespans,
    "hourly_new_links": feed_analytics.hourly_new_links,
    "rising_links": feed_analytics.rising_links,
    "link_bursts": feed_analytics.link_bursts,
    "link_engagement": feed_analytics.link_engagement,
    "distinct_sharers": feed_analytics.distinct_sharers,
    "posts_per_link": feed_analytics.posts_per_link,
    "top_sharers": feed_analytics.top_sharers,
    "league_mentions": feed_analytics.league_mentions,
    "league_top_links": feed_analytics.league_top_links,
    "language_top_links": feed_analytics.language_top_links,
    "highlight_tenure": feed_analytics.highlight_tenure,
    "leaderboard_changes": feed_analytics.leaderboard_changes,
    "sharer_concentration": feed_analytics.sharer_concentration,
    "hourly_language_boards": feed_analytics.hourly_language_boards,
    "resolved_links": enrich.resolved_links,
    "resolved_leaderboard_history": enrich.resolved_leaderboard_history,
    "redirect_failures": enrich.redirect_failures,
    "embed_requests": enrich.embed_requests,
    "link_embeds": enrich.link_embeds,
    "embed_rejects": enrich.embed_rejects,
    "resolved_post_counts": enrich.resolved_post_counts,
    "resolved_top_posts": enrich.resolved_top_posts,
    "alias_groups": enrich.alias_groups,
    "distinct_embeds": enrich.distinct_embeds,
    "unembedded_highlights": enrich.unembedded_highlights,
    "board_update_rejects": board.board_update_rejects,
    "highlight_accumulation": board.highlight_accumulation,
    "highlight_listing": board.highlight_listing,
    "highlight_embeds": board.highlight_embeds,
    "line_tokens": relay.line_tokens,
    "relay_link_counts": relay.relay_link_counts,
    "relay_top_links": relay.relay_top_links,
    "posts_table_load": loads.posts_table_load,
    "feed_to_lines": loads.feed_to_lines,
    "link_totals_merge": loads.link_totals_merge,
}

SQL = {
    **feed.REFERENCE_SQL,
    **feed_analytics.REFERENCE_SQL,
    **enrich.REFERENCE_SQL,
    **board.REFERENCE_SQL,
    **relay.REFERENCE_SQL,
    **loads.REFERENCE_SQL,
}


def test_every_reference_has_a_job():
    assert set(SQL) == set(JOBS)


# The dirty copy exercises nulls, repeated rows and keys; the smallest scale
# exercises the clean path.
@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, name, scale):
    base = helpers.data_dir(scale)
    got = JOBS[name](spark, base)
    cols = got.columns
    want = helpers.rows_of(helpers.duckdb_frame(base, SQL[name]), cols)
    problems = helpers.diff(helpers.spark_rows(got, cols), want)
    assert not problems, problems
