"""Merging of sorted runs, and removal of repeated bytes against a brute-force version, on made-up texts."""

import random
from collections import Counter

import pytest

from linkpulse.llm import shared_bytes
from linkpulse.llm.shared_bytes import remove_shared_bytes
from linkpulse.llm.sorted_runs import Run, decode, first_difference, front_code, merge, neighbours_shared


def test_merged_runs_are_in_order_and_know_what_neighbours_share():
    rnd = random.Random(1)
    for n in [0, 1, 2, 3, 5, 8, 13]:
        runs = []
        for _ in range(n):
            strings = sorted({bytes(rnd.choices(b"ab\x00", k=rnd.randrange(7))) for _ in range(rnd.randrange(30))})
            run = Run(strings, neighbours_shared(strings))
            runs.append(decode(*front_code(run)))
            assert (runs[-1].strings, runs[-1].shared) == (strings, run.shared)
        out = list(merge(runs))
        merged = [runs[r].strings[i] for r, i, _ in out]
        assert merged == sorted(s for r in runs for s in r.strings)
        assert [shared for *_, shared in out] == [first_difference(a, b) for a, b in zip([b"", *merged], merged)]


def brute(texts, window):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if times[d[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans


@pytest.mark.parametrize("window,small", [(12, False), (40, True), (200, False)])
def test_repeated_bytes(spark, documents, monkeypatch, window, small):
    if small:  # many runs and parts
        monkeypatch.setattr(shared_bytes, "RUN_BYTES", 3000)
        monkeypatch.setattr(shared_bytes, "PART_STRINGS", 5)
    rnd = random.Random(2)
    words = "the of and é to in is was ñandú foo bar qux".split()

    def prose(n):
        return " ".join(rnd.choice(words) + str(rnd.randrange(3)) for _ in range(n))

    passages = [prose(n) for n in (4, 8, 9, 10, 12, 40, 60, 80)]
    texts = [" ".join(prose(rnd.randrange(15)) if rnd.random() < .5 else rnd.choice(passages)[rnd.randrange(9):]
                      for _ in range(rnd.randrange(9))) for _ in range(60)]
    texts += [None, "", "x", "é" * 150, "ab " * 400, texts[3], texts[3], "\n".join([passages[-1]] * 3), "a\x00" * 30, "a\x00" * 30 + "b"]
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_shared_bytes(documents(texts), window).collect()}
    for i, want in enumerate(brute(texts, window)):
        assert got[i] == want, (i, texts[i])


def test_rows_without_an_id_and_empty_tables(spark):
    text = "one text that is long enough " * 2
    docs = spark.createDataFrame([(None, text), (None, text), (7, text[3:] + "!"), (7, "other words")], "doc_id long, text string")
    got = remove_shared_bytes(docs, 30).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [(0, 58, 58), (0, 58, 58), (7, 11, 0), (7, 56, 55)]
    assert remove_shared_bytes(docs.limit(0), 30).count() == 0


def test_texts_are_compressed_before_joins_shuffle_them(documents, monkeypatch):
    given, search = [], shared_bytes.longest_shared
    monkeypatch.setattr(shared_bytes, "longest_shared", lambda texts, *rest: given.append(texts) or search(texts, *rest))
    texts = [f"{i} " + " ".join(f"word {n % 9} of the text" for n in range(200)) for i in range(9)]
    remove_shared_bytes(documents(texts), 40)
    assert len(given) == 2
    for table in given:
        data = [c for c, kind in table.dtypes if kind in ("string", "binary")]
        sizes = table.selectExpr(*(f"sum(octet_length({c}))" for c in data)).first()
        assert 0 < sum(sizes) < sum(map(len, texts)) / 2
