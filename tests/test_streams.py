"""Streaming jobs over small landed files: restart, replay, idle batches and publishing."""

import os
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkpulse.streaming import boards, feed_streams
from linkpulse.streaming.boards import BoardSink, link_history_stream
from linkpulse.streaming.sources import RELAY_SCHEMA, read_stream, relay_occurrences

ONCE = {"availableNow": True}
T0 = 1_772_323_200  # 2026-03-01 00:00:00 UTC, a multiple of 5 seconds


def link(letter):
    return f"https://s.example/{letter}"


def land(folder, index, lines, second):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "seq": pa.array(range(index * 100, index * 100 + len(lines)), pa.int64()),
        "received_at": pa.array([(T0 + second) * 1_000_000] * len(lines), pa.timestamp("us", tz="UTC")),
        "line": pa.array(lines, pa.string()),
    })
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_000_000 + index, 1_000_000 + index))


def run(spark, source, out, ckpt, publish=None, k=2):
    q = boards.start_board_stream(relay_occurrences(read_stream(spark, source, RELAY_SCHEMA, 1)), out, ckpt,
                                  k=k, publish=publish, trigger=ONCE)
    q.awaitTermination()
    assert q.exception() is None


# Made-up relay lines, one file per 5-second batch: occurrences count, idle links
# keep ranking, a batch without links repeats the board, and after a restart a
# tie goes to the smaller link.
BATCHES = [
    [f"{link('a')} {link('a')} {link('b')}"],
    [f"{link('c')} {link('c')} {link('c')}"],
    ["nba None"],
    [f"{link('b')} {link('b')} {link('d')}"],
]
EXPECTED = {
    0: [(link("a"), 2), (link("b"), 1)],
    1: [(link("c"), 3), (link("a"), 2)],
    2: [(link("c"), 3), (link("a"), 2)],
    3: [(link("b"), 3), (link("c"), 3)],
}


def boards_by_batch(df):
    got = {}
    for r in df.orderBy("batch_id", "rank").collect():
        got.setdefault(r.batch_id - T0 // 5, []).append((r.url, r.mentions))
    return got


def test_board_stream_with_restart_and_publish(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    delivered = []

    def publish(batch, payload):
        if batch - T0 // 5 == 1:
            raise RuntimeError("made-up delivery failure for the test")
        delivered.append((batch - T0 // 5, payload))

    for i, lines in enumerate(BATCHES[:3]):
        land(source, i, lines, 5 * i)
    run(spark, source, out, ckpt, publish)
    land(source, 3, BATCHES[3], 15)
    run(spark, source, out, ckpt, publish)
    assert [b for b, _ in delivered] == [0, 2]  # the newest interval may still get lines
    boards.finish_boards(spark, out, k=2, publish=publish)
    boards.finish_boards(spark, out, k=2, publish=publish)  # has nothing left to do

    assert boards_by_batch(boards.read_boards(spark, out)) == EXPECTED
    hl = [(r.url, r.first_batch - T0 // 5, r.first_rank) for r in boards.read_highlights(spark, out).collect()]
    assert hl == [(link("a"), 0, 1), (link("b"), 0, 2), (link("c"), 1, 1)]
    assert [b for b, _ in delivered] == [0, 2, 3]
    assert delivered[-1][1] == '{"videos":["https://s.example/b","https://s.example/c"]}'


def test_interval_in_two_files_gives_one_board(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    delivered = []

    def publish(batch, payload):
        delivered.append(batch - T0 // 5)

    # Made-up lines: halfway through the first interval, x and y lead; they are on no full board.
    land(source, 0, [f"{link('x')} {link('y')}"], 0)
    run(spark, source, out, ckpt, publish)
    land(source, 1, [" ".join(map(link, "aabb"))], 4)
    land(source, 2, [link("c")], 5)
    run(spark, source, out, ckpt, publish)
    boards.finish_boards(spark, out, k=2, publish=publish)
    land(source, 3, [" ".join(map(link, "ccc"))], 6)  # late: its interval has been published
    run(spark, source, out, ckpt, publish)
    land(source, 4, [link("a")], 10)
    run(spark, source, out, ckpt, publish)
    boards.finish_boards(spark, out, k=2, publish=publish)
    assert delivered == [0, 1, 2]
    assert boards_by_batch(boards.read_boards(spark, out)) == {
        0: [(link("a"), 2), (link("b"), 2)], 1: [(link("a"), 2), (link("b"), 2)], 2: [(link("c"), 4), (link("a"), 3)]}
    assert [r.url for r in boards.read_highlights(spark, out).collect()] == [link("a"), link("b"), link("c")]


def test_missing_state_is_an_error(spark, tmp_path):
    history = spark.createDataFrame([(1, link("a"), 1)], "batch_id long, url string, mentions long")
    with pytest.raises(RuntimeError, match="epoch 4"):
        BoardSink(str(tmp_path / "out"))(history, 5)


def test_replayed_epoch_changes_nothing(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, lines in enumerate(BATCHES):
        land(source, i, lines, 5 * i)
    run(spark, source, out, ckpt)
    boards.finish_boards(spark, out, k=2)
    before_boards = sorted(map(tuple, boards.read_boards(spark, out).collect()))
    before_hl = sorted(map(tuple, boards.read_highlights(spark, out).collect()))

    # Replay the last epoch's micro-batch by hand through the same sink: the
    # history rows the state store emitted for batch 3 (b reaches 3, d 1).
    b3 = T0 // 5 + 3
    history = spark.createDataFrame(
        [(b3, link("b"), 3), (b3, link("d"), 1), (b3, "", None)], "batch_id long, url string, mentions long"
    )
    BoardSink(out, k=2)(history, 3)
    boards.finish_boards(spark, out, k=2)
    assert sorted(map(tuple, boards.read_boards(spark, out).collect())) == before_boards
    assert sorted(map(tuple, boards.read_highlights(spark, out).collect())) == before_hl


def test_running_totals_of_links_and_intervals():
    # Made-up occurrences: one has no time, and an interval's counts come in two parts.
    batch = pa.RecordBatch.from_pydict({"url": ["a", "a", "a", "b"], "batch_id": pa.array([7, 5, 5, None], pa.int64())})
    counts = pa.Table.from_batches(boards._pre_count(iter([batch])))
    assert sorted(zip(*counts.to_pydict().values())) == [("a", 5, 2), ("a", 7, 1)]
    state = SimpleNamespace(exists=True, get=(3,), update=lambda new: kept.append(new))
    parts, kept = [counts.to_pandas(), counts.to_pandas()], []
    [totals] = boards._running_totals(("a",), iter(parts), state)
    assert totals.values.tolist() == [[5, "a", 7], [7, "a", 9]] and kept == [(9,)]
    [marks] = boards._running_totals(("",), iter(parts), state)
    assert marks.batch_id.tolist() == [5, 7] and marks.mentions.isna().all() and len(kept) == 1
    assert list(boards._running_totals(("a",), iter([counts.to_pandas()[:0]]), state)) == []


def test_history_stream_is_defined_on_streams(spark, tmp_path):
    source = str(tmp_path / "in")
    land(source, 0, BATCHES[0], 0)
    stream = read_stream(spark, source, RELAY_SCHEMA, 1)
    assert link_history_stream(relay_occurrences(stream)).isStreaming


@pytest.mark.parametrize("files", [1, 3])
def test_link_counts_do_not_depend_on_batching(spark, tmp_path, files):
    feed_schema = "line_id bigint, received_at timestamp, value string"
    # Made-up posts for the test.
    posts = [
        '{"text":"nba https://s.example/a","favorite_count":1,"retweet_count":0,"lang":"en"}',
        '{"text":"NFL https://s.example/a https://s.example/b","favorite_count":1,"retweet_count":0,"lang":"en"}',
        '{"text":"nba https://s.example/c","favorite_count":1,"retweet_count":0,"lang":"es"}',
        '{"text":"mlb https://s.example/b","favorite_count":1,"retweet_count":0,"lang":"en"}',
        '{"text":"nba',
    ]
    src = str(tmp_path / "feed")
    os.makedirs(src)
    per = max(1, len(posts) // files)
    for i in range(0, len(posts), per):
        chunk = posts[i:i + per]
        table = pa.table({
            "line_id": pa.array(range(i, i + len(chunk)), pa.int64()),
            "received_at": pa.array([(T0 + i) * 1_000_000] * len(chunk), pa.timestamp("us", tz="UTC")),
            "value": pa.array(chunk, pa.string()),
        })
        path = os.path.join(src, f"p{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = feed_streams.start_link_counts(read_stream(spark, src, feed_schema, 1), out, ckpt, trigger=ONCE)
    q.awaitTermination()
    got = {r.url: r.mentions for r in feed_streams.read_link_counts(spark, out).collect()}
    assert got == {link("a"): 2, link("b"): 2}


def test_quarantine_stream_keeps_each_reject_once(spark, tmp_path):
    feed_schema = "line_id bigint, received_at timestamp, value string"
    # Made-up feed lines for the test: usable posts and broken ones.
    batches = [
        ['{"text":"nba https://s.example/a","favorite_count":1,"retweet_count":0,"lang":"en"}', '{"text":"nba'],
        ["", '{"limit":{"track":1}}', '{"text":5,"favorite_count":1,"retweet_count":0}'],
    ]
    src = str(tmp_path / "feed")
    os.makedirs(src)
    line = 0
    for i, values in enumerate(batches):
        table = pa.table({
            "line_id": pa.array(range(line, line + len(values)), pa.int64()),
            "received_at": pa.array([(T0 + 5 * i) * 1_000_000] * len(values), pa.timestamp("us", tz="UTC")),
            "value": pa.array(values, pa.string()),
        })
        line += len(values)
        path = os.path.join(src, f"p{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    out, ckpt = str(tmp_path / "rejects"), str(tmp_path / "ckpt")
    q = feed_streams.start_quarantine(read_stream(spark, src, feed_schema, 1), out, ckpt, trigger=ONCE)
    q.awaitTermination()
    got = sorted((r.line_id, r.reason) for r in feed_streams.read_quarantine(spark, out).collect())
    assert got == [(1, "malformed"), (2, "malformed"), (3, "missing_field"), (4, "bad_type")]
    # Writing an epoch again (a replay) replaces that epoch's slice.
    from linkpulse.operators.parts import write_slice
    from linkpulse.plans.feed import feed_rejects_of
    from linkpulse.functions.posts import parse_feed

    second = spark.read.schema(feed_schema).parquet(os.path.join(src, "p1.parquet"))
    write_slice(feed_rejects_of(parse_feed(second)), out, "epoch", 1)
    again = sorted((r.line_id, r.reason) for r in feed_streams.read_quarantine(spark, out).collect())
    assert again == got


def test_raise_policy_fails_the_micro_batch(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(source, 0, BATCHES[0], 0)
    land(source, 1, BATCHES[1], 5)

    def publish(batch, payload):
        raise RuntimeError("made-up delivery failure for the test")

    q = boards.start_board_stream(relay_occurrences(read_stream(spark, source, RELAY_SCHEMA, 1)), out, ckpt,
                                  k=2, publish=publish, trigger=ONCE, on_publish_error="raise")
    with pytest.raises(Exception):
        q.awaitTermination()


def test_empty_micro_batch_keeps_the_board(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(source, 0, BATCHES[0], 0)
    land(source, 1, [], 5)
    land(source, 2, BATCHES[1], 5)
    run(spark, source, out, ckpt)
    boards.finish_boards(spark, out, k=2)
    got = boards_by_batch(boards.read_boards(spark, out))
    assert got == {0: EXPECTED[0], 1: EXPECTED[1]}


@pytest.mark.parametrize("cuts", [[0, 5], [0, 1, 2, 3, 4, 5], [0, 3, 5]])  # the last one splits an interval
def test_late_posts_are_dropped_however_the_input_is_cut(spark, tmp_path, cuts):
    # Made-up posts: seconds of arrival, minutes of creation, and a link each.
    posts = [(0, 0, "a"), (5, 90, "a"), (10, 0, "b"), (10, 200, "c"), (15, 95, "b")]
    rows = [(i, T0 + s, '{"text":"nba %s","favorite_count":1,"retweet_count":0,"lang":"en","timestamp_ms":"%d"}'
             % (link(x), (T0 + 60 * m) * 1000)) for i, (s, m, x) in enumerate(posts)]
    feed = spark.createDataFrame(rows, "line_id long, t long, value string").selectExpr(
        "line_id", "timestamp_seconds(t) AS received_at", "value")
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for a, b in zip(cuts, cuts[1:]):
        feed.where(f"line_id >= {a} and line_id < {b}").write.mode("append").parquet(source)
        stream = read_stream(spark, source, "line_id bigint, received_at timestamp, value string")
        feed_streams.start_windowed_counts(stream, out, ckpt, trigger=ONCE).awaitTermination()
    got = {(int(r.window_start.timestamp()) - T0, r.url, r.mentions) for r in feed_streams.read_windowed_counts(spark, out).collect()}
    assert got == {(0, link("a"), 1), (5400, link("a"), 1), (12000, link("c"), 1)}
