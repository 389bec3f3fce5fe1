"""Physical plans: the feed is parsed once, no Python runs per row, nothing is crossed."""

import re

import pytest

import helpers
from linkpulse.plans import enrich, feed, feed_analytics
from test_reference_sql import JOBS


def plan(df):
    """The physical plan after running ``df`` (the adaptive plan's final form)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("Initial Plan")[0]


def test_feed_is_parsed_once(spark):
    text = plan(feed.top_links(spark, helpers.data_dir("sf0.001")))
    assert text.count("parseJson") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_reach_the_scan_and_columns_are_pruned(spark):
    text = plan(feed_analytics.duplicate_deliveries(spark, helpers.data_dir("sf0.001")))
    assert "ReadSchema: struct<line_id:bigint,received_at:timestamp,value:string>" in text


def test_no_cross_products(spark):
    base = helpers.data_dir("sf0.001")
    for df in [feed.leaderboard_history(spark, base), enrich.distinct_embeds(spark, base),
               feed_analytics.trend_forecast(spark, base), feed_analytics.leaderboard_changes(spark, base)]:
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_top_k_does_not_sort_globally(spark):
    text = plan(feed.top_links(spark, helpers.data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"posts_table_load", "feed_to_lines", "link_totals_merge"}))
def test_each_job_parses_the_feed_at_most_once(spark, name):
    text = plan(JOBS[name](spark, helpers.data_dir("sf0.001")))
    assert len(re.findall(r"parseJson\(concat\(\[, value", text)) <= 1


def test_filters_do_not_read_fields_again(spark):
    text = plan(feed.link_counts(spark, helpers.data_dir("sf0.001")))
    filters = [line for line in text.splitlines() if " Filter " in line]
    assert filters and not any("variant_get" in line for line in filters)
    assert "$[0].lang" in text and "$[0].entities" not in text and "timestamp_ms" not in text
