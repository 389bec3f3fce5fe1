"""Exact removal of passages that occur more than once, by super-k-mers.

A window is a fixed number of consecutive words. Its minimiser is the least
hashed group of a few words inside it, so equal windows have equal minimisers.
Consecutive windows mostly share theirs and travel together as one string to
the minimiser's bucket, where sorting the windows counts them. A minimiser
that stands at one place in the corpus cannot belong to a repeated window, so only
strings of repeated minimisers travel at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.runs import run_starts, whole_runs
from linkpulse.llm.staging import broadcast_if_small, staged
from linkpulse.llm.words import gather, split_words, text_slices, window_hashes, word_hashes

GROUP_WORDS = 8
DIGEST_BYTES = 20       # two different windows with one digest do not occur in practice
BATCH_ROWS = 1 << 16    # of digests sent to Spark at once
BUCKET_ROWS = 280_000   # windows sorted together, about 100 MB; more are counted by digest


def minimiser_runs(texts: DataFrame, window: int) -> DataFrame:
    """``row, start, n, minimiser, places``: runs of ``n`` windows from word ``start`` on that share one minimiser.

    ``places`` counts where in the run the minimiser stands. Two equal windows
    have it at two places, be they in one run or in two.
    """
    group = min(GROUP_WORDS, window)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            words = split_words(rows.column("text"))
            value = window_hashes(word_hashes(words), group)
            least, width, full = np.arange(len(value)), 1, window - group + 1
            while width < full:
                step = min(width, full - width)
                left, right = least[:-step], least[step:]
                least, width = np.where(value[right] < value[left], right, left), width + step
            size = np.maximum(np.diff(words.first) - window + 1, 0)
            at = gather(words.first[:-1], size)
            doc = np.repeat(np.arange(rows.num_rows), size)
            least = least[at]
            first = run_starts(value[least], doc)
            moved = np.zeros(len(at), np.int32)
            moved[run_starts(least)] = 1
            yield pa.RecordBatch.from_arrays(
                [rows.column("row").take(pa.array(doc[first])), pa.array((at - words.first[doc])[first].astype(np.int32)),
                 pa.array(np.diff(np.append(first, len(at))).astype(np.int32)), pa.array(value[least[first]].view(np.int64)),
                 pa.array(np.diff(np.append(0, np.cumsum(moved))[np.append(first, len(at))]).astype(np.int32))],
                ["row", "start", "n", "minimiser", "places"])

    return texts.select("row", "text").mapInArrow(split, "row bigint, start int, n int, minimiser bigint, places int")


def _bucketed(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """``row, start, end`` of words covered by repeated windows, counted in the buckets of their minimisers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            out = []
            for row, text, runs in zip(*(rows.column(c).to_pylist() for c in ("row", "text", "runs"))):
                words = text.encode().split() if runs and text else []  # on bytes: the six ASCII blanks only
                out += [(r["minimiser"], row, r["start"], r["n"], b" ".join(words[r["start"]:r["start"] + r["n"] + window - 1]))
                        for r in runs or []]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), packed.types)], names=packed.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["minimiser"]):
            out = []
            rows = zip(*(table.column(c).to_pylist() for c in packed.names))
            for _, bucket in groupby(rows, key=lambda r: r[0]):
                windows = []
                for _, row, start, n, text in bucket:
                    cuts = [0, *accumulate(len(w) + 1 for w in text.split(b" "))]
                    windows += [(text[cuts[i]:cuts[i + window] - 1], row, start + i) for i in range(n)]
                windows.sort()
                for a, b in zip([(None,), *windows], windows):
                    if a[0] == b[0]:
                        out += [a[1:], b[1:]]
            merged: list[list] = []
            for row, start in sorted(set(out)):
                if merged and merged[-1][0] == row and start <= merged[-1][2]:
                    merged[-1][2] = start + window
                else:
                    merged.append([row, start, start + window])
            if merged:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*merged), found.types)], names=found.names)

    packed = pa.schema([("minimiser", pa.int64()), ("row", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("words", pa.binary())])
    found = pa.schema([("row", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
    return texts.join(runs, "row", "left").mapInArrow(
        pack, "minimiser bigint, row bigint, start int, n int, words binary") \
        .repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(count, "row bigint, start int, end int")


def _counted(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """The same for very common minimisers: one row per window, counted by a digest of its words and joined back."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            digests, owners, starts = [], [], []
            for row, text, runs in zip(*(rows.column(c).to_pylist() for c in ("row", "text", "common"))):
                words = text.encode().split() if runs else []
                cuts, text = [0, *accumulate(len(w) + 1 for w in words)], memoryview(b" ".join(words))
                for i in (i for r in runs or [] for i in range(r["start"], r["start"] + r["n"])):
                    digests.append(blake2b(text[cuts[i]:cuts[i + window] - 1], digest_size=DIGEST_BYTES).digest())
                    owners.append(row)
                    starts.append(i)
                    if len(starts) == BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((digests, owners, starts), each.types)],
                                                         names=each.names)
                        digests, owners, starts = [], [], []
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((digests, owners, starts), each.types)], names=each.names)

    each = pa.schema([("digest", pa.binary()), ("row", pa.int64()), ("start", pa.int32())])
    found = texts.join(runs, "row", "left").mapInArrow(windows, "digest binary, row bigint, start int")
    repeated = found.groupBy("digest").agg(F.count("*").alias("times")).where("times > 1")
    repeated = broadcast_if_small(repeated.drop("times"), "repeated_windows")  # one window may make up most rows
    return found.join(repeated, "digest").select("row", "start", (F.col("start") + window).alias("end"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Drop every word covered by a window whose words also occur, in a row, anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Ids may be
    missing or shared, since every row counts as a document of its own. Words are separated by ASCII white space. All occurrences go,
    the first one too, and windows are judged on the texts as given. Texts of
    fewer than ``window`` words stay as they are; a null text has no words. A
    row given twice repeats itself and loses all its windows.

    Returns a row per row of ``docs``: ``doc_id``, ``text`` (kept words joined by
    one space), ``n_words`` and ``n_removed``.
    """
    texts = staged(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered_texts", compression="zstd")
    runs = staged(minimiser_runs(texts, window), "minimiser_runs")
    times = runs.groupBy("minimiser").agg(F.sum("places").alias("places"), F.sum("n").alias("windows")).where("places > 1").drop("places")
    run = F.struct("start", "n", "minimiser")
    common = F.col("windows") > BUCKET_ROWS
    lists = staged(runs.join(times, "minimiser").groupBy("row").agg(
        F.collect_set(F.when(~common, run)).alias("runs"), F.collect_set(F.when(common, run)).alias("common")), "repeated_runs")
    # All joins take texts whole and from the left, so that Spark shuffles them once.
    covered = _bucketed(texts, lists, window)
    if not lists.where(F.size("common") > 0).isEmpty():
        covered = covered.union(_counted(texts, lists, window))
    spans = covered.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            texts, sizes, gone = [], [], []
            for text, spans in zip(rows.column("text").to_pylist(), rows.column("spans").to_pylist()):
                words = (text or "").encode().split()
                kept, at = [], 0
                for span in sorted(spans or [], key=lambda s: (s["start"], s["end"])):
                    kept += words[at:span["start"]]
                    at = max(at, span["end"])
                kept += words[at:]
                texts.append(b" ".join(kept).decode())
                sizes.append(len(words))
                gone.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(texts), pa.array(sizes), pa.array(gone)],
                                             ["doc_id", "text", "n_words", "n_removed"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "row", "left").mapInArrow(keep, f"doc_id {key}, text string, n_words bigint, n_removed bigint")
