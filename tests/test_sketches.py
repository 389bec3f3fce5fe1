"""Approximate jobs stay within their stated error against exact answers."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import helpers
from pyspark.sql import functions as F

from linkpulse.operators.sketches import frequent_items
from linkpulse.plans import feed_analytics
from linkpulse.plans.feed import FEED_VIEWS_SQL

BASE = "sf0.01"


def exact(sql):
    return helpers.duckdb_frame(helpers.data_dir(BASE), FEED_VIEWS_SQL + sql)


def test_frequent_items_error_bound(spark):
    rnd = random.Random(7)
    keys = ["hot"] * 3000 + [f"k{rnd.randint(0, 400)}" for _ in range(7000)] + [f"rare{i}" for i in range(2000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(8)
    counters = 50
    got = {r.key: r.estimate for r in frequent_items(df, "key", counters).collect()}
    truth = {}
    for k in keys:
        truth[k] = truth.get(k, 0) + 1
    bound = len(keys) / (counters + 1)
    for k, est in got.items():
        assert truth[k] - bound <= est <= truth[k]
    for k, n in truth.items():
        if n > bound:
            assert k in got


def test_evenly_spread_keys_still_give_items(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    got = frequent_items(df, "key", 100).collect()
    assert len(got) == 100
    assert all(0 <= r.estimate <= 1 for r in got)


def test_approx_top_links(spark):
    got = {r.url: r.estimate for r in feed_analytics.approx_top_links(spark, helpers.data_dir(BASE)).collect()}
    counts = exact("SELECT url, count(*) AS m FROM mentions GROUP BY url")
    m = dict(zip(counts["url"], counts["m"]))
    n = sum(m.values())
    e = 0.001 * n
    ordered = sorted(m.values(), reverse=True)
    m10 = ordered[9] if len(ordered) >= 10 else 0
    assert len(got) == min(10, len(m))
    for url, est in got.items():
        assert abs(est - m[url]) <= e
        assert m[url] >= m10 - 2 * e
    for url, c in m.items():
        if c > m10 + 2 * e:
            assert url in got


def test_approx_distinct_links(spark):
    got = feed_analytics.approx_distinct_links(spark, helpers.data_dir(BASE)).first()["distinct_links"]
    truth = exact("SELECT count(DISTINCT url) AS n FROM mentions")["n"][0]
    assert abs(got - truth) <= 0.05 * truth


def test_approx_distinct_sharers(spark):
    got = {r.url: r.sharers for r in feed_analytics.approx_distinct_sharers(spark, helpers.data_dir(BASE)).collect()}
    truth = exact("SELECT url, count(DISTINCT user_id) AS s FROM mentions GROUP BY url")
    t = dict(zip(truth["url"], truth["s"]))
    assert set(got) == set(t)
    for url, s in t.items():
        assert (got[url] == 0) if s == 0 else abs(got[url] - s) <= 0.1 * s


def test_approx_quantiles(spark):
    got = {r.q: r.value for r in feed_analytics.approx_mention_quantiles(spark, helpers.data_dir(BASE)).collect()}
    values = sorted(exact("SELECT count(*) AS m FROM mentions GROUP BY url")["m"])
    n = len(values)
    for q, v in got.items():
        target = math.ceil(q * n)
        slack = max(1, 0.001 * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(r - target) <= slack for r in ranks), (q, v)


def test_forecast_beats_last_hours_board(spark):
    from pyspark.sql import functions as F

    from linkpulse.operators.ranking import top_k_per_group

    base = helpers.data_dir(BASE)
    fc = feed_analytics.trend_forecast(spark, base)
    rows = fc.collect()
    assert rows and all(1 <= r["rank"] <= 10 for r in rows)
    model = feed_analytics.forecast_hit_rate(fc).first()["hit_rate"]
    # Held-out check against the naive forecast "next hour looks like this hour".
    hourly = feed_analytics.hourly_link_counts(spark, base)
    actual = top_k_per_group(hourly, ["hour"], "mentions", "url", 10, rank_col="actual_rank").select("hour", "url", "actual_rank")
    naive = top_k_per_group(hourly, ["hour"], "mentions", "url", 10).select(
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), "url")
    baseline = naive.join(actual, ["hour", "url"], "left").agg(
        (F.count("actual_rank") / F.count(F.lit(1))).alias("r")).first()["r"]
    assert model > baseline


def test_forecast_counts_all_earlier_mentions(spark):
    # Hours since the first one; long gaps, a link that was strong a year ago, and ties.
    start = datetime(2021, 3, 1, tzinfo=timezone.utc)
    rows = [(0, "old", 900), (1, "b", 2), (1, "a", 2), (3, "b", 1), (40, "c", 3), (4000, "b", 1), (4100, "a", 1), (4101, "c", 1),
            (9000, "late", 1), (9001, "b", 5), (9060, "a", 4), (9061, "a", 1)]
    hourly = spark.createDataFrame([(start + timedelta(hours=h), u, n) for h, u, n in rows], "hour timestamp, url string, mentions long")
    found = feed_analytics.hourly_forecast_of(hourly, 3).withColumn("at", (F.unix_timestamp("hour") - int(start.timestamp())) / 3600)
    got = {(int(r["at"]), r["rank"]): r for r in found.collect()}
    expected = {}
    for hour in {h for h, _, _ in rows}:
        score = Counter()
        for h, url, n in rows:
            if h <= hour:
                score[url] += n * 0.9 ** (hour - h)
        for rank, (url, value) in enumerate(sorted(score.items(), key=lambda s: (-s[1], s[0]))[:3], 1):
            expected[hour + 1, rank] = url, value
    assert {k: r["url"] for k, r in got.items()} == {k: url for k, (url, _) in expected.items()}
    assert all(math.isclose(got[k]["score"], value, rel_tol=1e-6) for k, (_, value) in expected.items())
    assert got[2, 1]["actual_rank"] is None and got[9001, 1]["actual_rank"] is None and got[9061, 1]["actual_rank"] == 1
