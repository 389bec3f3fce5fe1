"""Jobs that keep tables right as inputs grow: expected rows are written by hand, all posts and pages are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from linkpulse.plans import board, enrich, loads
from linkpulse.streaming.sources import BOARD_UPDATE_SCHEMA

DAY = dt.timedelta(days=1)
T = dt.datetime(2026, 3, 1, 12)
PAGE = "https://posts.example/a/status/{}/video/1"
REQUEST = "https://embed.example/oembed?url=https://posts.example/a/status/{}&hide_thread=true&maxwidth=400"
FETCHES = "url string, fetched_at timestamp, status int, location string"
REPLIES = "request_url string, fetched_at timestamp, status int, body string"


def post(post_id, text, wraps=None, **more):
    body = {"id": post_id, "text": text, "lang": "en", "favorite_count": 0, "retweet_count": 0, **more}
    return json.dumps(body | ({"retweeted_status": wraps} if wraps else {}))


def original(post_id, text):
    return {"id": post_id, "text": text, "favorite_count": 0, "retweet_count": 0}


def notice(post_id):
    return json.dumps({"delete": {"status": {"id": post_id, "user_id": 1}}})


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def save(spark, folder, name, data, schema):
    spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")


def test_deleted_posts_are_withdrawn(spark, tmp_path):
    lines = [
        (T, notice(2)),                                                   # before its post arrives
        (T, post(1, "nba https://t.example/a https://t.example/a")),
        (T + DAY, post(2, "nba https://t.example/a https://t.example/b")),
        (T + DAY, post(2, "nba https://t.example/a https://t.example/b")),  # delivered again
        (T + DAY, post(3, "RT nba", original(2, "nba https://t.example/b"))),
        (T + 2 * DAY, post(4, "RT nba", original(5, "nba https://t.example/c"))),
        (T + 2 * DAY, post(5, "nba https://t.example/c")),
        (T + 2 * DAY, notice(4)), (T + 2 * DAY, notice(4)),               # a repost goes, its original stays
        (T + 3 * DAY, notice("5")), (T + 3 * DAY, '{"delete":{"status":{"id":5}'),
        (T + 3 * DAY, post(6, "nba https://t.example/d")),
    ]
    save(spark, tmp_path, "feed_lines", [(i, t, v) for i, (t, v) in enumerate(lines)],
         "line_id long, received_at timestamp, value string")
    out = str(tmp_path / "tables")
    want = [("https://t.example/a", 2, 2), ("https://t.example/b", 0, 3), ("https://t.example/c", 1, 1), ("https://t.example/d", 1, 0)]
    assert rows(loads.deleted_post_purge(spark, str(tmp_path), out)) == want
    assert sorted(r.line_id for r in loads.read_posts_table(spark, f"{out}/posts").collect()) == [1, 6, 11]
    assert loads.withdraw_deleted(spark, f"{out}/posts") == []  # nothing is left to withdraw
    # A later notice rewrites only the day of its post.
    late = spark.createDataFrame([(99, T + 9 * DAY, notice(6))], "line_id long, received_at timestamp, value string")
    loads.load_posts(late, f"{out}/posts")
    assert loads.withdraw_deleted(spark, f"{out}/posts") == [(T + 3 * DAY).date()]


def test_coverage_on_each_day(spark):
    links = spark.createDataFrame([(u, (T - dt.datetime(1970, 1, 1)).days + d) for u, d in
                                   [("s1", 0), ("s2", 0), ("s3", 1), ("never", 2), ("loop", 0)]], "url string, since int")
    fetches = [
        ("s1", T, 301, PAGE.format(1)), (PAGE.format(1), T + DAY, 200, None),
        ("s2", T - 5 * DAY, 301, "mid"), ("mid", T, None, None), ("mid", T + 2 * DAY, 301, PAGE.format(2)),
        (PAGE.format(2), T, 200, None), ("s3", T, 200, None), ("loop", T, 301, "loop"), ("loop", T, 301, "loop"),
    ]
    replies = [
        (REQUEST.format(1), T, 200, '{"html":"one"}'), (REQUEST.format(1), T + 3 * DAY, 200, '{"html":null}'),
        (REQUEST.format(2), T + 2 * DAY, 200, "<p>"),
    ]
    days = spark.createDataFrame([((T + i * DAY).date(),) for i in (0, 1, 2, 3)], "day date")
    got = enrich.embed_coverage(links, spark.createDataFrame(fetches, FETCHES), spark.createDataFrame(replies, REPLIES), days)
    states = [{k: v for k, v in r.asDict().items() if v and k != "day"} for r in got.orderBy("day").collect()]
    assert states == [
        {"links": 3, "unfetched": 1, "fetch_failed": 1, "too_many_hops": 1},
        {"links": 4, "embedded": 1, "fetch_failed": 1, "too_many_hops": 1, "no_reply": 1},
        {"links": 5, "embedded": 1, "not_json": 1, "unfetched": 1, "too_many_hops": 1, "no_reply": 1},
        {"links": 5, "no_html": 1, "not_json": 1, "unfetched": 1, "too_many_hops": 1, "no_reply": 1},
    ]


def payloads(spark):
    bodies = [(0, '{"videos":["a","b"]}'), (0, "{"), (1, '{"videos":["b","c"]}'), (1, '{"videos":["b","c"]}'), (3, '{"videos":["a","d",1]}'), (3, "[]")]
    return spark.createDataFrame([(i, T + d * DAY, b) for i, (d, b) in enumerate(bodies)], BOARD_UPDATE_SCHEMA)


def test_highlights_merge_by_day_in_any_order(spark, tmp_path):
    updates, first = payloads(spark), T.date()
    for i, order in enumerate([(0, 1, 3), (3, 0, 1, 0, 3)]):
        out = str(tmp_path / str(i))
        for day in order:
            board.merge_highlights(updates.where(F.to_date("received_at") == F.lit(first + day * DAY)), out)
        assert rows(board.highlight_additions(spark, out)) == [
            (first, 2, 1, 2, 2), (first + DAY, 2, 0, 1, 3), (first + 3 * DAY, 2, 1, 1, 4)]
        assert rows(board.read_stored_highlights(spark, out)) == rows(board.accumulate_highlights(updates))
        assert rows(board.read_stored_rejects(spark, out)) == rows(board.board_update_rejects_of(updates))
    # Newer payloads leave the links of earlier runs in the table.
    newer = spark.createDataFrame([(9, T + 9 * DAY, '{"videos":["z"]}')], BOARD_UPDATE_SCHEMA)
    board.merge_highlights(newer, out)
    assert [r.url for r in board.read_stored_highlights(spark, out).orderBy("seen_order").collect()] == ["a", "b", "c", "d", "z"]


def test_what_is_still_to_fetch(spark, tmp_path):
    save(spark, tmp_path, "board_updates", [(1, T, '{"videos":["s1","s2","s3","loop","new"]}')], BOARD_UPDATE_SCHEMA)
    save(spark, tmp_path, "redirects", [("s1", T, 301, PAGE.format(1)), ("s2", T, 301, PAGE.format(1)), (PAGE.format(1), T, 200, None),
                                        ("s3", T, 301, "gone"), ("gone", T, None, None), ("loop", T, 301, "loop")], FETCHES)
    save(spark, tmp_path, "embed_replies", [(REQUEST.format(1), T, 200, '{"html":"one"}')], REPLIES)
    wide = REQUEST.format(1).replace("400", "550")
    assert rows(board.lookup_fetch_queue(spark, str(tmp_path))) == [("embed", wide, 2, 1), ("page", "gone", 1, 3), ("page", "new", 1, 5)]


def test_daily_digest_merges_links_and_equal_html(spark, tmp_path):
    lines = [(0, "p1"), (0, "p1"), (0, "q1"), (0, "p2"), (0, "p3"), (0, "none"), (1, "p3")]
    save(spark, tmp_path, "feed_lines", [(i, T + d * DAY, post(i, f"nba https://t.example/{u}")) for i, (d, u) in enumerate(lines)],
         "line_id long, received_at timestamp, value string")
    pages = {"p1": 1, "q1": 1, "p2": 2, "p3": 3}
    save(spark, tmp_path, "redirects", [(f"https://t.example/{u}", T, 301, PAGE.format(n)) for u, n in pages.items()]
         + [(PAGE.format(n), T, 200, None) for n in (1, 2, 3)], FETCHES)
    save(spark, tmp_path, "embed_replies", [(REQUEST.format(n), T, 200, json.dumps({"html": h})) for n, h in [(1, "x"), (2, "x"), (3, "y")]], REPLIES)
    where = "https://posts.example/a/status/{}"
    assert rows(enrich.daily_clip_digest(spark, str(tmp_path))) == [
        (T.date(), 1, where.format(1), 3, "x"), (T.date(), 2, where.format(3), 1, "y"), ((T + DAY).date(), 1, where.format(3), 1, "y")]
