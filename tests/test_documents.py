"""Embed and board bodies: what counts as JSON, and repeated keys, of which the last counts. All bodies are made up."""

import datetime as dt

import pytest

from linkpulse.operators.resolve import with_embed_html
from linkpulse.plans.board import accumulate_highlights, checked_updates

T = dt.datetime(2026, 3, 1)

REPLIES = [
    ('{"html":"a"}', "a", None),
    ('{"html":"a","html":"b"}', "b", None),
    ('{"x":{"k":1,"k":2},"html":"h"}', "h", None),
    ('{"html":"a","html":{"k":1}}', None, "no_html"),
    ('{"html":5,"html":6}', None, "no_html"),
    ('[{"k":1,"k":2}]', None, "not_object"),
    ('"{x"', None, "not_object"),
    ('{"html":"a","html":"b"', None, "not_json"),
    ('{"html":"a","html":"b"} {}', None, "not_json"),
    ("{'html':'a','html':'b'}", None, "not_json"),
    ("", None, "not_json"),
    (None, None, "failed"),
]

UPDATES = [
    ('{"videos":["x"],"videos":["a",null,7,"b"]}', None),
    ('{"seen":{"k":1,"k":2},"videos":["b","c"]}', None),
    ('{"videos":1,"videos":null}', "no_videos"),
    ('{"videos":[],"videos":"d"}', "bad_videos"),
    ('[1,{"k":1,"k":2}]', "not_object"),
    ('{"videos":["d"],"videos":["d"]', "malformed"),
]


@pytest.mark.parametrize("body,html,issue", REPLIES)
def test_embed_html(spark, body, html, issue):
    row = with_embed_html(spark.createDataFrame([(body,)], "body string")).first()
    assert (row.html, row.html_issue) == (html, issue)


def test_board_payloads(spark):
    rows = [(i, T, body) for i, (body, _) in enumerate(UPDATES)]
    updates = spark.createDataFrame(rows, "update_id long, received_at timestamp, body string")
    assert [r.reason for r in checked_updates(updates).orderBy("update_id").collect()] == [reason for _, reason in UPDATES]
    seen = accumulate_highlights(updates).orderBy("seen_order").collect()
    assert [(r.url, r.first_update_id, r.first_position, r.seen_order) for r in seen] == [
        ("a", 0, 1, 1), ("b", 0, 4, 2), ("c", 1, 2, 3)]
