"""Language of a text by the nearest of several centroids per language.

A text is a vector of hashed groups of three bytes, weighted by frequency in
the text and rarity in the corpus, and scaled to length one. Each language is
represented by a few cluster centres, since its texts differ in kind. The
centre with the highest cosine names the language; a text farther from it than
the texts it was made of is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.words import MARKS, _byte_table, _lower_table, raw_texts, text_slices

GRAMS = 1 << 13
SAMPLE_TEXTS = 400   # of each language
CLUSTERS = 4
SLICE_TEXTS = 256     # counted together, in about 50 MB
UNKNOWN = "und"


class Centres(NamedTuple):
    """Cluster centres of all languages."""

    langs: list[str]      # language of each centre
    vectors: np.ndarray   # one centre a row, of length one
    reach: np.ndarray     # lowest cosine of a text that belongs to the centre
    rarity: np.ndarray    # weight of each group of bytes


def _counts(column: pa.Array) -> np.ndarray:
    """How often each text has each hashed group of three bytes; all but letters count as blanks."""
    data, offsets = raw_texts(column)
    letters = _byte_table(MARKS)[data] & ((data < 48) | (data > 57))
    data = np.where(letters, _lower_table()[data], 32).astype(np.uint32)
    if len(data) < 3:
        return np.zeros((len(column), GRAMS), np.float32)
    gram = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(19)
    doc = np.repeat(np.arange(len(column)), np.diff(offsets))[:-2]
    inside = (np.arange(len(gram)) + 2 < offsets[1:][doc]) & (letters[:-2] | letters[1:-1] | letters[2:])
    return np.bincount(doc[inside] * GRAMS + gram[inside], minlength=len(column) * GRAMS).reshape(-1, GRAMS).astype(np.float32)


def _vectors(column: pa.Array, rarity: np.ndarray) -> np.ndarray:
    values = np.log1p(_counts(column)) * rarity
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)


def _rarity(docs: DataFrame) -> np.ndarray:
    """Logarithm of all documents over those with a group of bytes, counted over all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, holding = 0, np.zeros(GRAMS, np.int64)
        for rows in text_slices(batches, most=SLICE_TEXTS):
            texts += rows.num_rows
            holding += (_counts(rows.column("text")) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, GRAMS)), pa.array(np.append(texts, holding))], ["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    total = np.ones(GRAMS + 1)
    total[rows.column("gram").to_numpy() + 1] += rows.column("n").to_numpy()
    return np.log(total[0] / total[1:]).clip(0.01).astype(np.float32)


def train(docs: DataFrame, sample: int = SAMPLE_TEXTS, clusters: int = CLUSTERS) -> Centres:
    """Learn from ``text`` and ``lang`` of ``docs``; rows without either are left out.

    Rarity is counted over all rows. Centres are clustered in one task per
    language, from about ``sample`` texts each, picked by hashed text.
    """
    known = docs.select("text", "lang").where("text is not null and lang is not null")
    rarity = _rarity(known)

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        rows = pa.record_batch({"text": pa.array(texts["text"].sort_values(), pa.string())})
        points = np.concatenate([_vectors(part.column("text"), rarity) for part in text_slices(iter([rows]), most=SLICE_TEXTS)])
        centres = [points.mean(axis=0)]
        while len(centres) < min(clusters, len(points)):
            nearest = np.max(points @ np.stack(centres).T / np.linalg.norm(centres, axis=1), axis=1)
            centres.append(points[nearest.argmin()])
        centres = np.stack(centres)
        for _ in range(10):
            own = (points @ centres.T).argmax(axis=1)
            centres = np.stack([points[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        cosine = points @ centres.T
        own = cosine.argmax(axis=1)
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centre": [c.astype("<f4").tobytes() for c in centres],
                             "reach": [float(cosine[own == i, i].min()) if (own == i).any() else 1.0 for i in range(len(centres))]})

    total = known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n"))  # copies add no text to learn from
    some = known.join(F.broadcast(total), "lang").where(  # one row per language
        F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.lit(sample) / F.col("n") * (1 << 40)).select("text", "lang").distinct()
    rows = some.groupBy("lang").applyInPandas(cluster, "lang string, centre binary, reach double").orderBy("lang", "reach").collect()
    return Centres([r.lang for r in rows], np.array([np.frombuffer(r.centre, "<f4") for r in rows]).reshape(-1, GRAMS),
                   np.array([r.reach for r in rows]), rarity)


def identify(docs: DataFrame, centres: Centres) -> DataFrame:
    """``doc_id, lang, nearest, score`` of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. ``nearest`` is
    the language of the nearest centre and ``score`` its cosine (0 to 1). ``lang``
    is the same, or ``und`` if the text lies outside the centre's reach. Both are
    ``und``, with score 0, for texts that are null or have no letter, and if
    nothing was learned. Repeated rows are judged as often as they occur.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, most=SLICE_TEXTS):
            texts = rows.column("text")
            written = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()])
            if centres.langs:
                cosine = _vectors(texts, centres.rarity) @ centres.vectors.T
                best = cosine.argmax(axis=1)
                score = np.where(written, cosine.max(axis=1).clip(0, 1), 0).astype(float)
                nearest = np.where(written, np.array(centres.langs, object)[best], UNKNOWN)
                lang = np.where(score >= centres.reach[best], nearest, UNKNOWN)
            else:
                score, lang = np.zeros(rows.num_rows), np.full(rows.num_rows, UNKNOWN, object)
                nearest = lang
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(lang, pa.string()), pa.array(nearest, pa.string()), pa.array(score)],
                ["doc_id", "lang", "nearest", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {key}, lang string, nearest string, score double")
