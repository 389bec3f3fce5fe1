"""Operators on texts against brute-force versions, on small made-up texts with odd rows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from linkpulse.llm import simhash, substrings
from linkpulse.llm.components import connected_components
from linkpulse.llm.contamination import contamination, near_matches
from linkpulse.llm.simhash import near_duplicates
from linkpulse.llm.substrings import remove_repeats
from linkpulse.llm.words import MARKS, split_words, word_hashes

ODD = [None, "", "  \n ", "One", "é  ñandú\u00a0x\ty", "A b " * 300]


def prose(rnd, n, words=60):
    return " ".join(rnd.choice("the of and to in is was Foo bar baz qux quux corge, grault. garply".split()) + str(rnd.randint(0, 3))
                    for _ in range(n))


def test_words_and_hashes():
    texts = [*ODD, "x1-Y2 é!É", "ends", "starts"]
    words = split_words(pa.array(texts), MARKS, lower=True)
    got = [[words.text(j) for j in range(a, b)] for a, b in zip(words.first, words.first[1:])]
    low = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    assert got == [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t) for t in low]
    flat = [w for t in got for w in t]
    assert len(set(word_hashes(words).tolist())) == len(set(flat))


def test_benchmark_passages(spark, documents):
    rnd = random.Random(3)
    items = [prose(rnd, 20), prose(rnd, 14), "Only Four words here", "", None]
    texts = [*ODD, prose(rnd, 80), "x " + items[0].upper() + " y", " ".join(items[1].split()[:12]), items[1] + " " + prose(rnd, 400),
             "only four, words here", items[0], items[0]]
    got = {r.doc_id: r for r in contamination(documents(texts), spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string")).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        words, hit, found = word.findall((text or "").lower()), set(), set()
        for k, item in enumerate(items):
            own = word.findall((item or "").lower())
            size = min(13, len(own))
            windows = {tuple(own[j:j + size]) for j in range(len(own) - size + 1)} if own else set()
            for j in range(len(words) - size + 1):
                if tuple(words[j:j + size]) in windows:
                    hit.update(range(j, j + size))
                    found.add(str(k))
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(words), len(hit), sorted(found)), text
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_passages_with_a_word_put_in_are_near(spark, documents):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    texts = [item.replace("zeta", "zeta extra"), item, "alpha nu kappa"]
    found = near_matches(documents(texts), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, "7"), (1, "7")}


@pytest.mark.parametrize("elsewhere", ["unrelated words", "zeta alone"])
def test_passages_with_a_changed_word_are_near(spark, documents, elsewhere):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    found = near_matches(documents([item.replace("zeta", "other"), elsewhere, "alpha nu kappa"]),
                         spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, "7")}


@pytest.mark.parametrize("bucket", [20_000, 2])
def test_repeated_passages(spark, documents, monkeypatch, bucket):
    monkeypatch.setattr(substrings, "BUCKET_ROWS", bucket)
    rnd = random.Random(5)
    shared = prose(rnd, 40)
    texts = [*ODD, shared, prose(rnd, 30) + " " + shared, shared.replace(" ", "\n") + " " + prose(rnd, 50), prose(rnd, 200)]
    got = {r.doc_id: r for r in remove_repeats(documents(texts), window=10).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    times = Counter(tuple(w[i:i + 10]) for w in words for i in range(len(w) - 9))
    for i, own in enumerate(words):
        gone = {j + k for j in range(len(own) - 9) if times[tuple(own[j:j + 10])] > 1 for k in range(10)}
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert got[i].text == " ".join(w for j, w in enumerate(own) if j not in gone)


def test_buckets_are_limited_by_their_windows(documents, monkeypatch):
    # Made-up texts of one repeated word: few strings, but hundreds of windows in each.
    sorted_runs, bucketed = [], substrings._bucketed
    monkeypatch.setattr(substrings, "BUCKET_ROWS", 100)
    monkeypatch.setattr(substrings, "_bucketed", lambda docs, runs, window: sorted_runs.append(runs) or bucketed(docs, runs, window))
    shared = prose(random.Random(7), 12)
    got = {r.doc_id: r for r in remove_repeats(documents(["no " * 300, "no " * 200 + "end", shared, shared]), window=10).collect()}
    assert [(got[i].n_words, got[i].n_removed) for i in range(4)] == [(300, 300), (201, 200), (12, 12), (12, 12)]
    windows = sorted_runs[0].selectExpr("inline(runs)").groupBy("minimiser").sum("n").collect()
    assert windows and max(r[1] for r in windows) <= 100


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(documents):
    rnd = random.Random(9)
    base = prose(rnd, 300).split()
    copies = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 300, 12)]
    texts = [*ODD, " ".join(base), *copies, prose(rnd, 100), " ".join(base).upper()]
    got = {r.doc_id: r for r in near_duplicates(documents(texts)).collect()}
    values = [fingerprint(t) for t in texts]
    assert [got[i].fingerprint % 2 ** 64 for i in range(len(texts))] == values
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (values[i] ^ values[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [got[i].component for i in range(len(texts))] == group


@pytest.mark.parametrize("rows", [1000, 5])
def test_all_links_within_three_bits_are_found(spark, monkeypatch, rows):
    monkeypatch.setattr(simhash, "LIST_ROWS", rows)
    rnd = random.Random(1)
    values = [rnd.getrandbits(64) for _ in range(20)]
    for _ in range(200):
        values.append(rnd.choice(values) ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 4))))
    values = list(dict.fromkeys(values))
    nodes = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in enumerate(values)], "node long, fingerprint long")
    got = {r.node: r.component for r in connected_components(simhash._linked(nodes, 3)).collect()}
    near = np.bitwise_count(np.array(values, np.uint64)[:, None] ^ np.array(values, np.uint64)) <= 3
    group = np.arange(len(values))
    for _ in values:
        group = np.where(near, group, len(values)).min(axis=1)
    assert [got.get(i, i) for i in range(len(values))] == group.tolist()


def test_empty_tables(spark, documents):
    none = documents(["x"]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    assert not contamination(none, items).count()
    assert contamination(documents(["a b"]), items).first().n_hit == 0
    assert not remove_repeats(none).count()
    assert not near_duplicates(none).count()


def test_rows_with_missing_and_shared_ids(spark):
    # Every row is a document of its own, whatever its id.
    shared = prose(random.Random(11), 15)
    texts = [(None, shared), (None, "other words"), (4, shared + " end"), (4, "short"), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    items = spark.createDataFrame([(1, shared)], "item_id long, text string")
    hits = contamination(docs, items)
    n = len(re.findall("[a-z0-9]+", shared.lower()))
    assert Counter((r.doc_id, r.n_words, r.n_hit) for r in hits.collect()) == Counter(
        [(None, n, n), (None, 2, 0), (4, n + 1, n), (4, 1, 0), (4, 0, 0)])
    assert {r.doc_id for r in near_matches(docs, items).collect()} == {None, 4}


@pytest.mark.parametrize("bucket", [20_000, 2])
def test_repeats_in_rows_with_missing_and_shared_ids(spark, monkeypatch, bucket):
    monkeypatch.setattr(substrings, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(substrings, "BATCH_ROWS", 4)
    shared = prose(random.Random(11), 15)
    texts = [(None, shared), (None, "other words"), (4, shared + " end"), (4, "short"), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    kept = remove_repeats(docs, window=10).collect()
    size = len(shared.split())
    assert Counter((r.doc_id, r.text, r.n_removed) for r in kept) == Counter(
        [(None, "", size), (None, "other words", 0), (4, "end", size), (4, "short", 0), (4, "", 0)])
