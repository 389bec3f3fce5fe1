"""Redirect following against a plain-Python walk over made-up fetch logs."""

import datetime as dt
import random

from linkpulse.operators.resolve import follow_redirects, latest_fetches

T = dt.datetime(2026, 3, 1)


def deciding(rows):
    """Latest fetch; ties: non-null status, non-null location, smallest location, smallest status."""
    best = {}
    for url, at, status, loc in rows:
        key = (-at.timestamp(), status is None, loc is None, loc or "", status if status is not None else -1)
        if url not in best or key < best[url][0]:
            best[url] = (key, status, loc)
    return {u: (s, l) for u, (_, s, l) in best.items()}


def walk(link, lookup, max_hops=10):
    cur, hops = link, 0
    while True:
        if cur not in lookup:
            return (None, None, "unfetched", cur)
        status, loc = lookup[cur]
        if status is None:
            return (None, None, "failed", cur)
        if loc is None:
            return (cur, hops, None, None)
        if hops == max_hops:
            return (None, None, "too_many_hops", cur)
        cur, hops = loc, hops + 1


def test_matches_python_walk(spark):
    rnd = random.Random(11)
    urls = [f"u{i}" for i in range(60)]
    rows = []
    for u in urls:
        for _ in range(rnd.randint(0, 3)):
            status = rnd.choice([301, 301, 200, 404, None])
            loc = rnd.choice(urls + [None, None]) if status in (301, None) else None
            rows.append((u, T + dt.timedelta(minutes=rnd.randint(0, 3)), status, loc))
    # A chain longer than ten hops, a self loop, and a retried fetch (503 then 301).
    chain = [f"c{i}" for i in range(13)]
    rows += [(a, T, 301, b) for a, b in zip(chain, chain[1:])] + [(chain[-1], T, 200, None)]
    rows += [("loop", T, 301, "loop"), ("retry", T, 503, None), ("retry", T + dt.timedelta(hours=1), 301, "c10")]
    rows += [(r[0], r[1], r[2], r[3]) for r in rows[:5]]  # exact repeats
    links = sorted(set(urls[:40] + ["c0", "c1", "c2", "loop", "retry", "never"]))

    df = spark.createDataFrame(rows, "url string, fetched_at timestamp, status int, location string")
    got = {
        r.url: (r.final_url, r.hops, r.reason, r.failed_at)
        for r in follow_redirects(spark.createDataFrame([(u,) for u in links], "url string"), latest_fetches(df)).collect()
    }
    lookup = deciding(rows)
    assert got == {u: walk(u, lookup) for u in links}
    assert got["c0"][2] == "too_many_hops" and got["c0"][3] == "c10"
    assert got["c2"] == ("c12", 10, None, None)
    assert got["loop"][2] == "too_many_hops"
    assert got["retry"] == ("c12", 3, None, None)
    assert got["never"] == (None, None, "unfetched", "never")
