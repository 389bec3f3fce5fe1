"""Whitening and hard negatives against brute-force versions, on small made-up vectors with odd rows."""

import math
import random

import numpy as np
import pytest

from linkpulse.llm import hard_negatives as mining
from linkpulse.llm.hard_negatives import hard_negatives
from linkpulse.llm.whitening import whiten

SCHEMA = "vec_id long, label int, embedding array<double>, n string, size int"
ODD = [None, [], [None] * 6, [0.1, float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6, [1e300] * 6]


def table(spark, vectors, labels=None, first=0):
    rows = [(first + i, labels[i] if labels else 0, v, "x", 9) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def noise(rnd, n, size=6):
    return [[rnd.gauss(0, 1) * (1 + d) + rnd.random() for d in range(size)] for _ in range(n)]


def test_whitened_components(spark):
    rnd = random.Random(4)
    vectors = noise(rnd, 60)
    vectors += [vectors[0]] * 25 + [vectors[1]]
    got = whiten(table(spark, [*vectors, *ODD]), components=4).collect()
    x = np.floor(64 * np.array(vectors)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    sums = [int(s) for s in x.sum(axis=0)]
    assert len(got) == 4 * len(vectors) and {r.n for r in got} == {len(vectors)}
    by_row = {(r.vec_id, r.component): r for r in got}
    signs = {}
    for i, row in enumerate(x):
        deviation = sum((len(x) * int(v) - s) ** 2 for v, s in zip(row, sums))
        for c in range(1, 5):
            r = by_row[i, c]
            want = centred[i] @ axes[:, -c] / math.sqrt(values[-c])
            sign = signs.setdefault(c, math.copysign(1, want * r.whitened))
            assert r.deviation == deviation and r.whitened * sign == pytest.approx(want, abs=1e-9)
            assert r.explained == pytest.approx(values[-c] / values.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance_and_with_two_lengths(spark):
    rnd = random.Random(5)
    flat = [[1.0, 2.0, 3.0]] * 5
    got = whiten(table(spark, noise(rnd, 30, 4) + noise(rnd, 20, 2) + flat)).collect()
    assert sorted({(r.component, r.n) for r in got}) == [(1, 20), (1, 30), (2, 20), (2, 30), (3, 30), (4, 30)]
    assert whiten(table(spark, ODD)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def brute(vectors, labels, anchors):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in enumerate(vectors)
              if v and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in v) and labels[i] is not None}
    rows = set()
    for a in anchors:
        if a not in usable:
            continue
        score = {i: sum(x * y for x, y in zip(usable[a], v)) for i, v in usable.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            rows |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:3], 1)}
    return rows


@pytest.mark.parametrize("block", [7, 8192])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    rnd = random.Random(6)
    vectors = noise(rnd, 90)
    vectors += [vectors[3]] * 12 + [[0.0] * 6] * 3 + ODD
    labels = [rnd.randrange(3) for _ in vectors]
    labels[5], labels[7] = None, 8  # one row without a label, one without others of its label
    rows = table(spark, vectors, labels)
    anchors = [i for i in range(len(vectors)) if i % 5 == 0 or i in (3, 7)]
    got = hard_negatives(rows, rows.where(rows.vec_id.isin(anchors)))
    want = brute(vectors, labels, anchors)
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives(rows.limit(0), rows.limit(0)).count() == 0
