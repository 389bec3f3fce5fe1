"""Toxic spans and document scores by a linear-chain conditional random field.

Documents are labelled as a whole, so token labels come first: words and word
beginnings that occur in more toxic documents than chance explains, but hardly
in others, mark toxic tokens. The field then learns from these labelled tokens, with weights
for words, their beginnings and the step from one label to the next. Forward and
backward passes give each word's probability of being toxic; a document
scores as high as its worst word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.llm.runs import run_starts
from linkpulse.llm.staging import hashed_sample, sampled_texts, staged
from linkpulse.llm.words import MARKS, Words, gather, mix, rows_with_text, split_words, text_slices, word_hashes

SAMPLE_DOCUMENTS = 800   # toxic ones, and twice as many others
SAMPLE_BYTES = 32 << 20   # of text to learn from, reached only if documents are long or share ids
BEGINNINGS = (4, 5)       # bytes
RARE_IN_CLEAN = 0.02      # documents without the label may hold a toxic word this often, compared with those with it
CHANCE = 0.05             # that any harmless word of the sample passes for a toxic one
SEGMENT_WORDS = 50
ROUNDS = 40


class Field(NamedTuple):
    """Weights of the label ``toxic`` against ``other``."""

    names: np.ndarray     # hashed features with a weight, sorted
    features: np.ndarray  # their weights, and a last one of 0 for all other features
    bias: float
    steps: np.ndarray     # log weight of a step from one label (row) to the next (column); 0 is ``other``


def word_features(words: Words) -> np.ndarray:
    """Hashed features of each word: the word and its first bytes, one column each."""
    columns = []
    for kind, size in enumerate((None, *BEGINNINGS)):
        cut = words if size is None else words._replace(end=np.minimum(words.end, words.start + size))
        columns.append(word_hashes(cut) * np.uint64(2 * kind + 1))
    return np.stack(columns, axis=1)


def _places(names: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Place of each feature in the sorted ``names``; the number of names for those not in it."""
    at = np.searchsorted(names, features)
    known = np.append(names, np.uint64(0))[at] == features
    return np.where(known & (at < len(names)), at, len(names))


def _odds(emit: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of ``toxic`` from the words up to each one, and from those after it.

    ``first`` holds where each sequence starts, and the number of all words.
    All sequences advance together, longest first.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    (oo, ot), (to, tt) = np.exp(steps)
    ahead, back = emit.copy(), np.ones(len(emit))
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(1, longest + 1), side="right")  # sequences of at least so many words
    for t in range(1, longest):
        at = begin[:active[t]] + t
        before = ahead[at - 1]
        ahead[at] *= (ot + before * tt) / (oo + before * to)
    for t in range(longest - 2, -1, -1):
        at = begin[:active[t + 1]] + t
        after = emit[at + 1] * back[at + 1]
        back[at] = (to + tt * after) / (oo + ot * after)
    return ahead, back


def _toxic_features(features: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features that are in significantly many toxic documents and absent from nearly all clean ones.

    Toxic documents with the same words on both sides of a feature count once
    for it, so near copies add little. The test bounds the binomial tail, and
    allows for the number of features frequent enough to pass it at all.
    """
    names, index = np.unique(features, return_inverse=True)
    index = index.reshape(features.shape)
    n = len(names)
    pairs = np.unique(doc[:, None] * n + index)
    bad = toxic[pairs // n]
    expected = bad.mean()
    if expected in (0, 1):
        return names[:0]
    clean, found = np.bincount(pairs[~bad] % n, minlength=n), np.bincount(pairs[bad] % n, minlength=n)
    rare = clean / max(1, (~toxic).sum()) <= RARE_IN_CLEAN * found / max(1, toxic.sum())
    rows = np.flatnonzero(toxic[doc])
    around = mix(features[rows - 1, :1] + mix(features[(rows + 1) % len(doc), :1])) ^ names[index[rows]]
    _, first = np.unique(around, return_index=True)
    found = np.minimum(found, np.bincount(index[rows].ravel()[first], minlength=n))
    total = np.maximum(found + clean, 1)
    share = np.clip(found / total, 1e-12, 1 - 1e-12)
    surprise = total * (share * np.log(share / expected) + (1 - share) * np.log((1 - share) / (1 - expected)))
    most = -np.log(expected) * np.sort(total)[::-1]
    tests = max(1, np.count_nonzero(most >= np.log(np.arange(1, n + 1) / CHANCE)))
    return names[rare & (share > expected) & (surprise >= np.log(tests / CHANCE))]


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Field:
    """Learn from about ``sample`` toxic documents and twice as many others, picked by hashed ``doc_id``.

    ``labels`` needs ``doc_id`` and ``toxic`` (1 or 0; other values are left
    out, and so are labels without an id). A label counts for every text with its
    id. Without a toxic document, or without another one, nothing is toxic.
    """
    key = labels.where("doc_id is not null").select("doc_id", "toxic").distinct()
    some = hashed_sample(key.where("toxic = 1"), F.col("doc_id"), sample).union(
        hashed_sample(key.where("toxic = 0"), F.col("doc_id"), 2 * sample))
    found = staged(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic"), "labelled_texts")
    rows = sampled_texts(found, 4 * sample, SAMPLE_BYTES).toArrow()
    toxic = rows.column("toxic").to_numpy() == 1
    parts = [split_words(part.column("text"), MARKS, lower=True) for part in text_slices(iter(rows.to_batches()))]
    features = np.concatenate([np.zeros((0, len(BEGINNINGS) + 1), np.uint64), *map(word_features, parts)])
    size = np.concatenate([np.zeros(0, np.int64), *(np.diff(words.first) for words in parts)])
    doc = np.repeat(np.arange(len(size)), size)
    able = np.isin(features, _toxic_features(features, doc, toxic)).any(axis=1) if len(doc) else np.zeros(0, bool)
    marked = toxic[doc] & able
    names = np.unique(features[marked])
    n = len(names)
    field = Field(names, np.zeros(n + 1), -4.0, np.zeros((2, 2)))
    if not n:
        return field._replace(bias=-30.0)
    cut = np.unique(np.concatenate([[0], np.cumsum(size), np.arange(0, len(doc), SEGMENT_WORDS)]))
    size = np.diff(cut)
    number = np.arange(len(size))
    features = _places(names, features)
    kept = np.logical_or.reduceat((features < n).any(axis=1), cut[:-1]) | (number % 5 == 0)
    at, size = gather(cut[:-1][kept], size[kept]), size[kept]
    features, truth, first = features[at], marked[at].astype(float), np.append(0, np.cumsum(size))
    inner = np.delete(np.arange(len(at)), first[1:] - 1)  # words with another one after them
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[inner].astype(int), truth[inner + 1].astype(int)), 1)
    slopes = [np.full(n + 1, 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    for _ in range(ROUNDS):  # AdaGrad over the whole sample
        emit = np.exp(np.clip(field.features[features].sum(axis=1) + field.bias, -30, 30))
        ahead, back = _odds(emit, first, field.steps)
        odds = ahead * back
        miss = truth - odds / (1 + odds)
        later = emit[inner + 1] * back[inner + 1]
        pair = np.exp(field.steps)[:, :, None] * np.stack([np.ones(len(inner)), ahead[inner]])[:, None] * np.stack([np.ones(len(inner)), later])
        moves = [sum(np.bincount(f, miss, n + 1) for f in features.T) - 0.01 * field.features, miss.sum(),
                 seen - (pair / pair.sum(axis=(0, 1))).sum(axis=2) - 0.01 * field.steps]
        moves[0][n] = 0
        slopes = [s + m ** 2 for s, m in zip(slopes, moves)]
        field = Field(names, *[w + m / np.sqrt(s) for w, m, s in zip(field[1:], moves, slopes)])
    return field


def tag(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id, score, spans`` of every whole text, and ``row`` with all columns as given.

    ``docs`` needs ``doc_id`` and ``text``. ``score``
    (0 to 1) is the highest probability of a word being toxic; ``spans`` lists
    ``start`` and ``end`` (code points, end exclusive) of runs of words that are
    more likely toxic than not. Texts without words, null ones included, score
    0. Repeated rows are scored as often as they occur.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(rows_with_text(batches)):
            words = split_words(rows.column("text"), MARKS, lower=True)
            emit = np.exp(np.clip(field.features[_places(field.names, word_features(words))].sum(axis=1) + field.bias, -30, 30))
            ahead, back = _odds(emit, words.first, field.steps)
            likely = 1 - 1 / (1 + ahead * back)
            best = np.zeros(rows.num_rows)
            full = np.flatnonzero(np.diff(words.first))
            if len(full):
                best[full] = np.maximum.reduceat(likely, words.first[full])
            doc = words.rows()
            bad = np.flatnonzero(likely >= 0.5)
            runs = run_starts(bad - np.arange(len(bad)), doc[bad])
            last = np.append(runs[1:], len(bad))[:len(runs)] - 1
            points = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))  # code points before each byte
            of = doc[bad[runs]]
            spans = pa.StructArray.from_arrays(
                [pa.array(points[at] - points[words.offsets[of]]) for at in (words.start[bad[runs]], words.end[bad[last]])],
                ["start", "end"])
            cuts = np.searchsorted(of, np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(best), pa.ListArray.from_arrays(pa.array(cuts), spans), rows.column("row")],
                ["doc_id", "score", "spans", "row"])

    given = docs.select(F.struct("*").alias("row"))
    return given.mapInArrow(score, T.StructType([
        docs.schema["doc_id"], T.StructField("score", T.DoubleType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "end")]))),
        given.schema["row"]]))
