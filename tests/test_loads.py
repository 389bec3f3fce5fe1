"""Persisted jobs: reloading days, re-merging days and merging slices in any order."""

import helpers
from pyspark.sql import functions as F

from linkpulse.plans import loads
from linkpulse.sources.tables import read_embed_replies, read_feed, read_redirects

BASE = "odd"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reloading_a_day_replaces_it(spark, tmp_path):
    out = str(tmp_path / "posts")
    feed = read_feed(spark, helpers.data_dir(BASE))
    loads.load_posts(feed, out)
    first = rows(loads.read_posts_table(spark, out))
    first_q = rows(loads.read_quarantine(spark, out))
    day = loads.read_posts_table(spark, out).select("day").first()["day"]
    loads.load_posts(feed.where(F.to_date("received_at") == F.lit(day)), out)
    assert rows(loads.read_posts_table(spark, out)) == first
    assert rows(loads.read_quarantine(spark, out)) == first_q


def test_re_merging_a_day_is_a_no_op(spark, tmp_path):
    out = str(tmp_path / "totals")
    counts = spark.createDataFrame([("a", 2), ("b", 1)], "url string, mentions long")
    import datetime as dt

    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert loads.merge_day(spark, counts, out, d1)
    assert loads.merge_day(spark, counts.where("url = 'a'"), out, d2)
    before = rows(loads.read_totals(spark, out))
    assert not loads.merge_day(spark, counts, out, d2)
    assert not loads.merge_day(spark, counts, out, d1)
    assert rows(loads.read_totals(spark, out)) == before == [("a", 4, d2), ("b", 1, d1)]


def test_days_merge_in_any_order(spark, tmp_path):
    import datetime as dt

    out = str(tmp_path / "totals")
    counts = spark.createDataFrame([("a", 1)], "url string, mentions long")
    days = [dt.date(2026, 3, d) for d in (1, 3, 2)]
    assert all(loads.merge_day(spark, counts, out, d) for d in days)
    assert rows(loads.read_totals(spark, out)) == [("a", 3, days[1])]


def test_slice_merged_under_an_earlier_version_is_read(spark, tmp_path):
    out = str(tmp_path / "fetches")
    schema = "url string, fetched_at timestamp, status int, location string"
    at = F.timestamp_seconds(F.lit(0))
    one, two = (spark.range(1).select(F.lit(u).alias("url"), at.alias("fetched_at"), F.lit(200).alias("status"),
                                      F.lit(None).cast("string").alias("location")) for u in ("a", "b"))
    assert one.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    loads.merge_fetches(spark, one, out, 5)
    loads.merge_fetches(spark, two, out, 2)
    assert [r.url for r in loads.read_fetch_lookup(spark, out).orderBy("url").collect()] == ["a", "b"]


def test_a_day_without_lines_is_replaced(spark, tmp_path):
    out = str(tmp_path / "lines")
    feed = read_feed(spark, helpers.data_dir(BASE))
    loads.collect_lines(feed, out)
    assert loads.read_lines_table(spark, out).count()
    loads.collect_lines(feed, out, keywords=("nosuchleague",))
    assert not loads.read_lines_table(spark, out).count()


def test_lookup_merge_order_does_not_matter(spark, tmp_path):
    log = read_redirects(spark, helpers.data_dir(BASE))
    parts = [log.where(F.pmod(F.hash("url", "fetched_at"), F.lit(3)) == i) for i in range(3)]
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    for v, p in enumerate(parts):
        loads.merge_fetches(spark, p, a, v)
    for v, p in enumerate(reversed(parts + parts[:1])):
        loads.merge_fetches(spark, p, b, v)
    assert rows(loads.read_fetch_lookup(spark, a)) == rows(loads.read_fetch_lookup(spark, b))


def test_reply_lookup_matches_reference(spark, tmp_path):
    out = str(tmp_path / "replies")
    loads.merge_replies(spark, read_embed_replies(spark, helpers.data_dir(BASE)), out, 0)
    got = loads.read_reply_lookup(spark, out)
    cols = got.columns
    want = helpers.rows_of(helpers.duckdb_frame(helpers.data_dir(BASE), loads.EMBED_LATEST_SQL), cols)
    assert not helpers.diff(helpers.spark_rows(got, cols), want)
