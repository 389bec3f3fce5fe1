"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints of 64 bits that differ in at most three bits share at least five
of their eight bytes, each in its position. An inverted index over single
positional bytes would have 2048 lists, each of which grows with the corpus.
Here a list stands for four positional bytes at once: the fourteen groups of
four positions below are chosen so that any five positions contain a whole
group, so every such pair still meets in a list. For pairs that meet, the
shared bytes are tallied, pairs with fewer than five are dropped, and the
rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.components import connected_components
from linkpulse.llm.runs import run_starts, whole_runs
from linkpulse.llm.staging import staged
from linkpulse.llm.words import gather, rows_with_text, text_slices

# Every three of the eight positions lie in exactly one group, and the positions outside a group are a group too.
# Hence the group around the three positions that may differ has its counterpart among the other five.
POSITIONS = [g for g in combinations(range(8), 4) if g[0] ^ g[1] ^ g[2] ^ g[3] == 0]
LIST_ROWS = 1000
PAIRS_AT_ONCE = 1 << 19


def simhash(text: str | None, shingle: int) -> int:
    """Majority of each bit over the XXH64 hashes (seed 42) of all shingles of ``shingle`` words; 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes: A-Z and the six ASCII blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = ends[min(shingle, len(words)) - 1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())),
                         np.uint64, len(last))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, whole: bool = False) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a bigint) of every whole text; if ``whole``, also ``row`` with all columns as given."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(rows_with_text(batches) if whole else batches):
            values = [simhash(t, shingle) for t in rows.column("text").to_pylist()]
            columns = {"doc_id": rows.column("doc_id"), "fingerprint": pa.array(values, pa.int64())}
            if whole:
                columns["row"] = rows.column("row")
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    given = docs.select(F.struct("*").alias("row")) if whole else docs.select("doc_id", "text")
    row = f", row {given.schema['row'].dataType.simpleString()}" if whole else ""
    return given.mapInArrow(compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint{row}")


def _linked(nodes: DataFrame, bits: int) -> DataFrame:
    """Edges ``a, b`` that join all ``node`` whose fingerprints are within ``bits`` bits.

    A list sends a star for each group of linked fingerprints, not every pair.
    A list of more than LIST_ROWS rows is cut into parts, and every two parts
    meet in a task of their own.
    """
    shared = 8 - bits

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, ["positions", "bytes", "parts"]):
            first = run_starts(*[rows.column(k).to_numpy() for k in ("positions", "bytes", "parts")])
            end = np.repeat(np.append(first[1:], rows.num_rows), np.diff(np.append(first, rows.num_rows)))
            value, node = rows.column("fingerprint").to_numpy(), rows.column("node").to_numpy()
            later = end - np.arange(len(end)) - 1  # rows after this one in its list
            done = np.append(0, np.cumsum(later))
            links, at = [], 0
            while at < len(later):
                to = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS_AT_ONCE, side="right")) - 1)
                a = np.repeat(np.arange(at, to), later[at:to])
                b = gather(np.arange(at, to) + 1, later[at:to])
                differ = value[a] ^ value[b]
                tally = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
                near = np.flatnonzero(tally >= shared)
                near = near[np.bitwise_count(differ[near].view(np.uint64)) <= bits]
                links.append((a[near], b[near]))
                at = to
            a, b = (np.concatenate(x) for x in zip(*links))
            root = np.arange(len(value))
            while True:  # the first row of each group of linked ones
                before = root.copy()
                np.minimum.at(root, b, root[a])
                np.minimum.at(root, a, root[b])
                root = root[root]
                if (root == before).all():
                    break
            other = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(node[root[other]])], ["a", "b"])

    masks = [int.from_bytes(bytes(255 * (p in g) for p in range(8)), "little", signed=True) for g in POSITIONS]
    postings = nodes.select("node", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(masks)])).alias("k")).select("node", "fingerprint", "k.*")
    lists = postings.groupBy("positions", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    cut = F.ceil(F.col("n") / LIST_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), cut).cast("int")
    meets = F.explode(F.transform(F.sequence(F.lit(0), cut - 1), lambda j: F.least(own, j) * cut + F.greatest(own, j)))
    return postings.join(lists, ["positions", "bytes"]).select("positions", "bytes", meets.alias("parts"), "fingerprint", "node") \
        .repartition("positions", "bytes", "parts").sortWithinPartitions("positions", "bytes", "parts") \
        .mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component`` of every document.

    ``docs`` needs ``doc_id`` (an integer, not null) and ``text``; other columns
    are left out. Documents are linked if their fingerprints differ in at most
    ``bits`` (up to 3) bits, and ``component`` is the smallest ``doc_id`` reachable
    over links. Texts without words, null ones included, have fingerprint 0
    and are linked like any other. An empty table gives an empty result.
    """
    if not 0 <= bits <= 3:
        raise ValueError("bits must lie between 0 and 3")
    marked = staged(fingerprints(docs, shingle), "simhash")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    reached = connected_components(_linked(nodes, bits))
    groups = nodes.join(reached, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component")


def first_of_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row, with all columns as given, of each group that :func:`near_duplicates` would form.

    It is the one with the smallest ``doc_id``. Rows may share a ``doc_id`` or
    have none; those without one come last, and of equal ones any single row stays.
    """
    marked = staged(fingerprints(docs, shingle, whole=True).withColumn("line", F.monotonically_increasing_id()), "simhash_rows")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "line")
    nodes = marked.groupBy("fingerprint").agg(F.min("line").alias("node"), F.min(order).alias("first"))
    reached = connected_components(_linked(nodes.select("node", "fingerprint"), bits))
    first = nodes.join(reached, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
    return marked.join(first.select("first.line"), "line", "left_semi").select("row.*")
