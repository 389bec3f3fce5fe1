"""Distributed numbering helpers against plain sorted lists."""

import random

from pyspark.sql import functions as F

from linkpulse.operators.ranking import sequence_number
from linkpulse.plans.feed_analytics import batch_neighbours


def test_sequence_number_matches_sorted_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), rnd.randint(0, 1000), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    got = {(r.a, r.b, r.c): r.seq for r in sequence_number(df, ["a", "b", "c"], F.floor(F.col("a") / 7)).collect()}
    expected = {key: i for i, key in enumerate(sorted(rows), start=1)}
    assert got == expected


def test_batch_neighbours_cross_block_edges(spark):
    rnd = random.Random(5)
    ids = sorted(set(rnd.randint(0, 20000) for _ in range(800)))
    df = spark.createDataFrame([(b,) for b in ids], "batch_id long")
    got = {r.batch_id: (r.prev_batch, r.next_batch) for r in batch_neighbours(df, block=64).collect()}
    expected = {b: (ids[i - 1] if i else None, ids[i + 1] if i + 1 < len(ids) else None) for i, b in enumerate(ids)}
    assert got == expected
