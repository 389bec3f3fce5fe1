"""Parse outcomes, effective-post fields and counted tokens on hand-made edge cases."""

import json

import pytest

from linkpulse.functions.posts import parse_feed
from linkpulse.operators.links import Tracked, link_mentions
from linkpulse.plans.feed import feed_rejects, top_links_of

# Made-up feed lines for the test, one per case: reposts, missing and null
# fields, media variants, separators, case, non-ASCII and broken JSON.
CASES = [
    ('{"text":"nba dunk https://s.example/a","favorite_count":1,"retweet_count":0}', "ok", ["https://s.example/a"]),
    ('{"text":"nba https://s.example/a","favorite_count":1,"retweet_count":0,"extended_entities":{"media":[{"url":"https://s.example/a"}]}}',
     "ok", ["https://s.example/a", "https://s.example/a"]),
    ('{"text":"RT https://s.example/x","favorite_count":1,"retweet_count":0,"retweeted_status":{"text":"mlb https://s.example/b","favorite_count":1,"retweet_count":0,"extended_entities":{"media":[{"url":"https://s.example/c"}]}}}',
     "ok", ["https://s.example/b", "https://s.example/c"]),
    ('{"text":"https://s.example/b","favorite_count":1,"retweet_count":0,"retweeted_status":{}}', "ok", ["https://s.example/b"]),
    ('{"text":"https://s.example/b","favorite_count":1,"retweet_count":0,"retweeted_status":null}', "ok", ["https://s.example/b"]),
    ('{"text":"https://s.example/x","favorite_count":1,"retweet_count":0,"retweeted_status":{"id":1}}', "missing_field", []),
    ('{"text":"RT","favorite_count":1,"retweet_count":0,"extended_entities":{"media":[{"url":"https://s.example/x"}]},"retweeted_status":{"text":"nfl","favorite_count":1,"retweet_count":0}}',
     "ok", []),
    ('{"text":"https://s.example/x","retweet_count":0}', "missing_field", []),
    ('{"text":"https://s.example/c","favorite_count":null,"retweet_count":0}', "ok", ["https://s.example/c"]),
    ('{"text":"nhl","favorite_count":1,"retweet_count":0,"extended_entities":{"media":[]}}', "ok", []),
    ('{"text":"https://s.example/x","favorite_count":1,"retweet_count":0,"extended_entities":{"media":[{"url":null}]}}', "bad_type", []),
    ('{"text":"mls","favorite_count":1,"retweet_count":0,"entities":{"media":[{"url":"https://s.example/x"}]}}', "ok", []),
    ('{"text":"nba","favorite_count":1,"retweet_count":0,"extended_entities":{"media":[{"url":"https://s.example/d"},{"url":"https://s.example/x"}]}}',
     "ok", ["https://s.example/d"]),
    ('{"text":"https://s.example/a\\nhttps://s.example/d\\r\\nq\\thttps://s.example/e","favorite_count":1,"retweet_count":0}',
     "ok", ["https://s.example/a", "https://s.example/d", "q\thttps://s.example/e"]),
    ('{"text":"https://s.example/a, HTTPS://S.EXAMPLE/A http://s.example/a https","favorite_count":1,"retweet_count":0}',
     "ok", ["https://s.example/a,", "https"]),
    ('{"text":"caf\\u00e9 https://s.example/f","favorite_count":1,"retweet_count":0}', "ok", ["https://s.example/f"]),
    ('{"text":null,"favorite_count":1,"retweet_count":0}', "bad_type", []),
    ('{"text":5,"favorite_count":1,"retweet_count":0}', "bad_type", []),
    ('{"limit":{"track":1}}', "missing_field", []),
    ('{"text":"nba', "malformed", []),
    ("", "malformed", []),
    ("   \r", "malformed", []),
    ('{"text":"nba","favorite_count":1,"retweet_count":0},0]', "malformed", []),
    ('{"text":"a","text":"b","favorite_count":1,"retweet_count":0}', "malformed", []),
    ('{"text":"a","favorite_count":1,"retweet_count":0,"user":{"id":1,"id":2}}', "malformed", []),
    ('{"text":"a https://s.example/g","favorite_count":1,"retweet_count":0} trailing', "malformed", []),
    ('{"text":"a https://s.example/g","favorite_count":1,"retweet_count":0}\r', "ok", ["https://s.example/g"]),
    ("[1,2]", "missing_field", []),
    ("null", "missing_field", []),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, v) for i, (v, _, _) in enumerate(CASES)]
    feed = spark.createDataFrame(rows, "line_id long, value string").selectExpr(
        "line_id", "timestamp'2026-03-01 00:00:00' AS received_at", "value"
    )
    return parse_feed(feed).cache()


def test_statuses(parsed):
    got = {r.line_id: r.status for r in parsed.select("line_id", "status").collect()}
    assert got == {i: status for i, (_, status, _) in enumerate(CASES)}


def test_counted_tokens_without_filters(parsed):
    ok = parsed.where("status = 'ok'")
    mentions = link_mentions(ok, keep=("line_id",)).collect()
    got: dict[int, list[str]] = {}
    for r in sorted(mentions, key=lambda r: (r.line_id, r.position)):
        got.setdefault(r.line_id, []).append(r.url)
    for i, (_, status, tokens) in enumerate(CASES):
        assert got.get(i, []) == tokens, (i, CASES[i][0])


def test_photo_link_is_extracted_but_not_counted(parsed):
    row = parsed.where("line_id = 11").first()
    assert row.photo_url == "https://s.example/x"
    assert row.video_url is None


def test_integers_only_counters(spark):
    # Made-up posts: counters as a decimal, a string, a float and a huge integer.
    values = [
        '{"text":"t","favorite_count":5.0,"retweet_count":"7"}',
        '{"text":"t","favorite_count":1e3,"retweet_count":123456789012345678901234}',
        '{"text":"t","favorite_count":9223372036854775807,"retweet_count":-4}',
    ]
    feed = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    rows = {r.line_id: r for r in parse_feed(feed).collect()}
    assert (rows[0].favorite_count, rows[0].retweet_count) == (None, None)
    assert (rows[1].favorite_count, rows[1].retweet_count) == (None, None)
    assert (rows[2].favorite_count, rows[2].retweet_count) == (9223372036854775807, -4)
    assert all(r.status == "ok" for r in rows.values())


def test_keyword_boundaries(spark):
    from pyspark.sql import functions as F

    from linkpulse.functions.text import mentions_keyword

    texts = ["#NBA", "@nfl", "Mlb!", "go nba", "nba_12", "unbanked", "mlbb", "SCTOP10", "sctop100", "x\nnhl\n"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.m for r in df.select("text", mentions_keyword(F.col("text")).alias("m")).collect()}
    assert got == {"#NBA": True, "@nfl": True, "Mlb!": True, "go nba": True, "nba_12": False, "unbanked": False,
                   "mlbb": False, "SCTOP10": True, "sctop100": False, "x\nnhl\n": True}


def test_cases_are_valid_json_where_expected():
    assert json.loads(CASES[0][0])["text"].startswith("nba")


def test_creation_time_needs_a_representable_digit_string(spark):
    # Made-up posts: timestamp_ms as digits, too many digits, not digits, a number.
    values = [
        '{"text":"t","favorite_count":1,"retweet_count":0,"timestamp_ms":"1772323860079"}',
        '{"text":"t","favorite_count":1,"retweet_count":0,"timestamp_ms":"99999999999999999999"}',
        '{"text":"t","favorite_count":1,"retweet_count":0,"timestamp_ms":"17723e3"}',
        '{"text":"t","favorite_count":1,"retweet_count":0,"timestamp_ms":1772323860079}',
        '{"text":"t","favorite_count":1,"retweet_count":0,"timestamp_ms":"1772323860079\\n"}',
    ]
    feed = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    got = {r.line_id: r.created_ms for r in parse_feed(feed).collect()}
    assert got == {0: 1772323860079, 1: None, 2: None, 3: None, 4: None}


def test_post_url_options(spark):
    from pyspark.sql import functions as F

    from linkpulse.operators.resolve import embed_request_url, post_url

    pages = ["https://posts.example/a/status/1/video/1", "https://posts.example/a/status/2/photo/1",
             "https://news.example/story", "short", "https://posts.example/é/status/3/video/1"]
    df = spark.createDataFrame([(p,) for p in pages], "final string")
    rows = df.select(
        post_url(F.col("final")).alias("cut"),
        post_url(F.col("final"), suffix_only=True).alias("suffix"),
        embed_request_url(post_url(F.col("final")), encode=True).alias("encoded"),
    ).collect()
    assert [r.cut for r in rows] == ["https://posts.example/a/status/1", "https://posts.example/a/status/2",
                                     "https://news.examp", "", "https://posts.example/é/status/3"]
    assert [r.suffix for r in rows] == ["https://posts.example/a/status/1", "https://posts.example/a/status/2",
                                        "https://news.example/story", "short", "https://posts.example/é/status/3"]
    assert rows[0].encoded == ("https://embed.example/oembed?url=https%3A%2F%2Fposts.example%2Fa%2Fstatus%2F1"
                               "&hide_thread=true&maxwidth=400")


def test_counts_follow_the_chosen_languages_keywords_and_marker(spark):
    # Made-up posts for the test.
    posts = [("en", "nba https://s.example/a"), ("es", "golf https://s.example/b https://t.example/c"), ("en", "golf https://s.example/d")]
    feed = spark.createDataFrame(
        [(i, '{"text":"%s","favorite_count":1,"retweet_count":0,"lang":"%s"}' % (t, x)) for i, (x, t) in enumerate(posts)],
        "line_id long, value string").selectExpr("line_id", "timestamp_seconds(0) AS received_at", "value")
    chosen = Tracked(languages=["es"], keywords=["golf"], marker="s.example")
    assert [r.url for r in top_links_of(parse_feed(feed), tracked=chosen).collect()] == ["https://s.example/b"]
    assert [r.url for r in top_links_of(parse_feed(feed)).collect()] == ["https://s.example/a"]


def test_rejects_are_kept_in_the_given_folder(spark, tmp_path):
    # Made-up feed lines for the test.
    base, table = str(tmp_path), str(tmp_path / "quarantine")
    feed = spark.createDataFrame([(1, '{"text":'), (2, '{"text":"a","favorite_count":1,"retweet_count":0}')], "line_id long, value string")
    feed.selectExpr("line_id", "timestamp_seconds(0) AS received_at", "value").write.parquet(f"{base}/feed_lines.parquet")
    for _ in range(2):  # a second run replaces the first one's rows
        assert [(r.line_id, r.reason) for r in feed_rejects(spark, base, table).collect()] == [(1, "malformed")]
    assert spark.read.parquet(table).count() == 1
