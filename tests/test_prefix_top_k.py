"""The blocked prefix top-k equals a brute-force board at every step."""

import random

import pytest

from linkpulse.operators.ranking import prefix_top_k


def brute_force(rows, steps, k, initial=()):
    out = []
    for s in sorted(set(steps)):
        latest = dict(initial)
        for step, key, value in rows:
            if step <= s and value > latest.get(key, -1):
                latest[key] = value
        board = sorted(latest.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out.extend((s, r, key, v) for r, (key, v) in enumerate(board, start=1))
    return sorted(out)


def running_totals(seed, n_steps, n_keys, hot):
    rnd = random.Random(seed)
    totals, rows, steps = {}, [], []
    step = 0
    for _ in range(n_steps):
        step += rnd.choice([1, 1, 2, 7])
        steps.append(step)
        if rnd.random() < 0.2:
            continue  # a step with input but no mentions
        for _ in range(rnd.randint(1, 4)):
            key = "hot" if rnd.random() < hot else f"u{rnd.randint(0, n_keys)}"
            totals[key] = totals.get(key, 0) + rnd.randint(1, 3)
            rows.append((step, key, totals[key]))
    latest = {}
    for step, key, value in rows:
        latest[(step, key)] = max(value, latest.get((step, key), 0))
    return [(s, k, v) for (s, k), v in latest.items()], steps


@pytest.mark.parametrize("seed,block,k", [(1, 4, 3), (2, 3, 2), (3, 1024, 10), (4, 2, 5)])
def test_matches_brute_force(spark, seed, block, k):
    rows, steps = running_totals(seed, 120, 30, hot=0.3)
    rdf = spark.createDataFrame(rows, "step long, key string, value long")
    sdf = spark.createDataFrame([(s,) for s in steps], "step long")
    got = sorted(tuple(r) for r in prefix_top_k(rdf, sdf, k=k, block=block).collect())
    assert got == brute_force(rows, steps, k)


def test_initial_board_is_carried(spark):
    rows = [(10, "a", 1), (12, "b", 5)]
    steps = [10, 11, 12]
    initial = [("z", 3), ("y", 2)]
    rdf = spark.createDataFrame(rows, "step long, key string, value long")
    sdf = spark.createDataFrame([(s,) for s in steps], "step long")
    idf = spark.createDataFrame(initial, "key string, value long")
    got = sorted(tuple(r) for r in prefix_top_k(rdf, sdf, k=2, block=2, initial=idf).collect())
    assert got == brute_force(rows, steps, 2, initial)


def test_no_steps_gives_no_rows(spark):
    rdf = spark.createDataFrame([], "step long, key string, value long")
    sdf = spark.createDataFrame([], "step long")
    assert prefix_top_k(rdf, sdf).count() == 0
