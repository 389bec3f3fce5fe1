"""The live embed list and custom boards on made-up posts and pages: order of inputs, restarts, replays, shell."""

import itertools
import json

import pytest

from linkpulse.streaming import embed_list
from linkpulse.streaming.__main__ import main
from linkpulse.streaming.custom_boards import Board
from linkpulse.streaming.sources import FEED_SCHEMA, feed_occurrences, read_stream
from test_lifecycle import FETCHES, PAGE, REPLIES, REQUEST, T, DAY, post

ONCE = {"availableNow": True}
SCHEMAS = {"feed": FEED_SCHEMA, "redirects": FETCHES, "replies": REPLIES}
INPUTS = {
    "feed": [[(1, T, post(1, "nba https://t.example/a")), (2, T, post(2, "nba https://t.example/b"))],
             [(3, T + DAY, post(3, "nba https://t.example/c https://t.example/d"))]],
    # a and b share a page, c is retried, d stays unknown.
    "redirects": [[("https://t.example/a", T, 301, PAGE.format(1)), (PAGE.format(1), T, 200, None), ("https://t.example/c", T, None, None)],
                  [("https://t.example/b", T, 301, "hop"), ("hop", T, 301, PAGE.format(1)),
                   ("https://t.example/c", T + DAY, 301, PAGE.format(3)), (PAGE.format(3), T, 200, None)]],
    # The later reply for page 3 has no HTML.
    "replies": [[(REQUEST.format(3), T + DAY, 200, "{}")],
                [(REQUEST.format(3), T, 200, '{"html":"old"}'), (REQUEST.format(1), T, 200, '{"html":"one"}')]],
}
WANTED = [("a", PAGE.format(1), "one", True), ("b", PAGE.format(1), "one", False), ("c", PAGE.format(3), None, False), ("d", None, None, False)]


@pytest.mark.parametrize("order", [("feed", "redirects", "replies"), ("replies", "redirects", "feed")])
def test_embed_list_in_any_order_of_inputs(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(embed_list, "SUM_EVERY", 3)
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}")

    def run():
        streams = [read_stream(spark, f"{tmp_path}/{name}", schema) for name, schema in SCHEMAS.items()]
        embed_list.start_embed_list(feed_occurrences(streams[0]), *streams[1:], f"{tmp_path}/out", f"{tmp_path}/checkpoint",
                                    trigger=ONCE).awaitTermination()

    for name, part in itertools.product(order, (0, 1)):
        spark.createDataFrame(INPUTS[name][part], SCHEMAS[name]).write.mode("append").parquet(f"{tmp_path}/{name}")
        run()  # each part meets a stream that starts again
    for _ in range(2):  # finishing twice changes nothing
        embed_list.finish_embed_list(spark, f"{tmp_path}/out")
        got = embed_list.read_embed_list(spark, f"{tmp_path}/out").orderBy("first_batch", "first_rank").collect()
        assert [(r.url[-1], r.final_url, r.html, r.shown) for r in got] == WANTED


def test_only_stale_entries_are_resolved(spark, tmp_path, monkeypatch):
    resolved, follow = [], embed_list.followed_redirects

    def followed(links, *args, **kwargs):
        resolved.append([r.url for r in links.collect()])
        return follow(links, *args, **kwargs)

    monkeypatch.setattr(embed_list, "followed_redirects", followed)
    sink = embed_list.EmbedListSink(f"{tmp_path}/out")
    schema = "batch_id long, url string, mentions long, input string, fetched_at timestamp, status int, location string, body string"
    epochs = [
        [(1, "a", 1, "feed"), (1, "", None, "feed"), (2, "", None, "feed")],
        [(3, "", None, "feed"), (None, "elsewhere", None, "redirects", T, 200)],  # no entry waits for this page
        [(None, "a", None, "redirects", T, 301, "page"), (None, "page", None, "redirects", T, 200)],
        [],
    ]
    for epoch, rows in enumerate(epochs):
        sink(spark.createDataFrame([row + (None,) * (8 - len(row)) for row in rows], schema), epoch)
    embed_list.finish_embed_list(spark, f"{tmp_path}/out")  # interval 3 brings no highlight
    assert resolved == [["a"], ["a"]]
    assert [(r.url, r.final_url) for r in embed_list.read_embed_list(spark, f"{tmp_path}/out").collect()] == [("a", "page")]


def test_changes_are_summed_up(spark, tmp_path):
    log = embed_list.ChangeLog(f"{tmp_path}/log", FETCHES, embed_list.latest_fetches, sum_every=3)
    for epoch in [0, 1, 2, 2, 3, 4]:  # epoch 2 is replayed
        log.write(spark.createDataFrame([("same", T + epoch * DAY, 200, None), (f"u{epoch}", T, 200, None)], FETCHES), epoch)
    got = {r.url: r.fetched_at for r in log.read(spark, 4).collect()}
    assert got == {"same": T + 4 * DAY, **{f"u{e}": T for e in range(5)}}
    assert {r.url for r in log.read(spark, 2).collect()} == {"same", "u0", "u1", "u2"}


def test_boards_from_the_shell(spark, tmp_path, capsys):
    assert Board.from_text("plain: nba, nfl; en, en-gb; http://") == Board("plain", ["nba", "nfl"], ["en", "en-gb"], "http://")
    assert Board.from_text("all: nba") == Board("all", ["nba"])
    with pytest.raises(ValueError):
        Board.from_text("nothing to count:")
    feed = [(1, T, post(1, "nba https://t.example/a")), (2, T, post(2, "nfl https://t.example/b", lang="es"))]
    spark.createDataFrame(feed, FEED_SCHEMA).write.parquet(f"{tmp_path}/feed")
    run = [f"{tmp_path}/feed", f"{tmp_path}/out", "--board", "hoops: nba; en", "--board", "any: nba, nfl", "--seconds", "60", "--once"]
    assert main(run) == 0
    assert [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")] == [
        {"hoops": ["https://t.example/a"]}, {"any": ["https://t.example/a", "https://t.example/b"]}]
    spark.createDataFrame([(3, T + DAY, post(3, "nba https://t.example/c"))], FEED_SCHEMA).write.mode("append").parquet(f"{tmp_path}/feed")
    assert main(run) == 0  # goes on from the checkpoint
    assert [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")] == [
        {"hoops": ["https://t.example/a", "https://t.example/c"]},
        {"any": ["https://t.example/a", "https://t.example/b", "https://t.example/c"]}]
