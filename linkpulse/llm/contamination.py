"""Benchmark passages in training documents, found with a positional inverted index.

The index stores, for each term and document, the positions of the term, for
all terms that occur in the benchmark. A passage is looked up from its rarest
terms: each list is shifted by the term's place in the passage, so that where
the passage starts the shifted lists agree. Only places where the rarest
terms agree are compared with the lists of all other terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.runs import run_starts
from linkpulse.llm.staging import broadcast_if_small, staged
from linkpulse.llm.words import MARKS, split_words, text_slices, word_hashes

FILTER_BITS = 20
RAREST = 3


def benchmark_terms(benchmark: DataFrame) -> DataFrame:
    """``item, item_id, n, i, term``: every word of every distinct item text, with its place and the text's length."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            words = split_words(rows.column("text"), MARKS, lower=True)
            size = np.diff(words.first)
            of = pa.array(words.rows())
            yield pa.RecordBatch.from_arrays(
                [rows.column("item").take(of), rows.column("item_id").take(of), pa.array(np.repeat(size, size)),
                 pa.array(np.arange(len(words.start)) - np.repeat(words.first[:-1], size)),
                 pa.array(word_hashes(words).view(np.int64))], ["item", "item_id", "n", "i", "term"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    return items.withColumn("item", F.xxhash64("item_id", "text")).mapInArrow(
        split, "item bigint, item_id string, n bigint, i bigint, term bigint")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term, row, positions`` of the words of ``docs`` that occur among ``terms``.

    ``row`` numbers the documents, since their ids may be missing or shared. A
    posting without a term holds a document's ``doc_id`` and number of words. Tasks
    drop most other words with a bit map of fixed size over hashed terms.
    """
    used = terms.select(F.shiftrightunsigned("term", 64 - FILTER_BITS).alias("b")).distinct().toArrow()
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[used.column("b").to_numpy()] = True
    packed = np.packbits(wanted)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).view(bool)
        row = TaskContext.get().partitionId() << 33
        for rows in text_slices(batches):
            words = split_words(rows.column("text"), MARKS, lower=True)
            term = word_hashes(words)
            kept = np.flatnonzero(wanted[term >> np.uint64(64 - FILTER_BITS)])
            doc, term = words.rows()[kept], term[kept]
            order = np.lexsort((term, doc))
            kept, doc, term = kept[order], doc[order], term[order]
            first = run_starts(doc, term)
            n = rows.num_rows
            at = np.concatenate([first, np.arange(len(kept), len(kept) + n + 1)])
            values = np.concatenate([kept - words.first[doc], np.diff(words.first)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(term[first].view(np.int64)), pa.nulls(n, pa.int64())]),
                 pa.array(row + np.concatenate([doc[first], np.arange(n)])),
                 pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values)),
                 pa.concat_arrays([pa.nulls(len(first), rows.column("doc_id").type), rows.column("doc_id")])],
                ["term", "row", "positions", "doc_id"])
            row += n

    key = docs.schema["doc_id"].dataType.simpleString()
    return staged(docs.select("doc_id", "text").mapInArrow(post, f"term bigint, row bigint, positions array<int>, doc_id {key}"),
                  "postings")


def candidates(index: DataFrame, terms: DataFrame, window: int, slack: int = 0) -> DataFrame:
    """``row, item, place`` where the rarest terms of some window of an item line up.

    ``place`` is the position in the document at which the item's first word
    would be. With ``slack``, terms may be up to that many words off, words that no
    document has are passed over, and one term more is looked up, of which any
    one may be missing.
    """
    most = RAREST + (slack > 0)
    there = F.filter("w", lambda t: t["df"] > 0)
    enough = F.size(there) >= (F.least(F.size("w"), F.lit(RAREST)) if slack else F.size("w"))
    counts = index.where("term is not null").groupBy("term").agg(F.sum(F.size("positions")).alias("df"))
    ahead = Window.partitionBy("item").orderBy("i").rowsBetween(0, window - 1)
    rarest = broadcast_if_small(
        terms.join(counts, "term", "left").withColumn("w", F.collect_list(F.struct(F.coalesce("df", F.lit(0)).alias("df"),
                                                                                   "i", "term")).over(ahead))
        .where((F.size("w") == F.least("n", F.lit(window))) & enough)
        .select("item", F.slice(F.array_sort(there), 1, most).alias("w")).distinct()
        .select("item", F.xxhash64("w").alias("lists"), F.least(F.size("w"), F.lit(RAREST)).alias("needed"), F.inline("w"))
        .select("item", "lists", "needed", "i", "term"), "rarest_terms")
    found = index.join(rarest, "term").select("row", "item", "lists", "needed", "i", F.explode("positions").alias("p"))
    place = F.col("p") - F.col("i")
    if not slack:
        found = found.withColumn("near", place)
    else:  # two places at most ``slack`` apart share one of two neighbouring boxes
        box = F.floor(place / (slack + 1))
        found = found.withColumn("near", F.explode(F.array(box, box + 1)))
    return found.groupBy("row", "item", "lists", "needed", "near").agg(
        F.count_distinct("i").alias("lines"), F.min(place).alias("place")) \
        .where("lines >= needed").select("row", "item", "place").distinct()


def phrase_hits(index: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """``row, item_id, position`` of every document word inside an occurrence of ``window`` consecutive item words."""
    found = candidates(index, terms, window).join(terms, "item").select(
        "row", "item", "item_id", "n", "place", "i", "term", (F.col("place") + F.col("i")).alias("position"))
    same = found.join(index, ["row", "term"]).where(F.array_contains("positions", F.col("position").cast("int"))) \
        .select("row", "item", "item_id", "n", "place", "i", "position").distinct()
    line = Window.partitionBy("row", "item", "place")
    runs = same.withColumn("run", F.col("i") - F.row_number().over(line.orderBy("i")))
    sized = runs.withColumn("size", F.count("*").over(Window.partitionBy("row", "item", "place", "run")))
    return sized.where(F.col("size") >= F.least("n", F.lit(window))).select("row", "item_id", "position")


def near_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13, slack: int = 3) -> DataFrame:
    """``doc_id, item_id, position``: places where the rarest terms of a window stand close together.

    All but one of a window's rarest terms are at most ``slack`` words off their places,
    so passages with a few words put in, left out or changed are found as well.
    """
    terms = staged(benchmark_terms(benchmark), "benchmark_terms")
    index = build_index(docs, terms)
    found = candidates(index, terms, window, slack).join(index.where("term is null").select("row", "doc_id"), "row")
    return found.join(terms.select("item", "item_id").distinct(), "item").select(
        "doc_id", "item_id", F.greatest("place", F.lit(0)).alias("position")).distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """How much of each document is benchmark text.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are left out. Words are runs of ASCII letters and
    digits and of other characters, without regard to the case of A-Z. An item
    shorter than ``window`` words counts as one window; null and empty texts
    have no words. An item without an id counts, but is not listed. Every row is
    judged by itself, also if its ``doc_id`` is null or stands in other rows too.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurrence), ``items`` (ids found, sorted as strings) and
    ``contaminated`` (whether hits make up ``share`` of the words).
    """
    terms = staged(benchmark_terms(benchmark), "benchmark_terms")
    index = build_index(docs, terms)
    hits = phrase_hits(index, terms, window).groupBy("row").agg(
        F.count_distinct("position").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    rows = index.where("term is null").select("row", "doc_id", F.col("positions")[0].cast("bigint").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return rows.join(hits, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.lit(share).cast("decimal(10,6)") * F.col("n_words"))).alias("contaminated"))
