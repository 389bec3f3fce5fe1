"""Concatenate and cut: all documents' token ids in a row, cut into sequences of one length.

The first pass encodes every document, stores its ids and its start within
its partition, and sums the tokens of each partition. Prefix sums over those
totals, one number a partition, give every partition its place in the whole.
The second pass cuts each document where a sequence ends. Only the last
sequence can be short, and no document moves between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.staging import staged
from linkpulse.llm.tokens import encoder
from linkpulse.llm.words import text_slices


def binary_column(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value per run of ``values`` between consecutive ``starts``."""
    at = pa.py_buffer((starts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, at, pa.py_buffer(np.ascontiguousarray(values))])


def partition_starts(df: DataFrame, part: str, tokens: str) -> DataFrame:
    """``part, part_start``: the tokens of all partitions before each; one row per partition."""
    totals = df.groupBy(part).agg(F.sum(tokens).alias("_total"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("part_start"))


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.
    ``tokenizer`` is a tokenizer file's content. Each document's ids end with
    ``end_id``; a null or empty text has that id alone. Repeated rows are
    packed as often as they occur, and an empty table gives no pieces.

    Returns a row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` (little-endian unsigned 32-bit integers). The rows
    of a sequence, by offset, are its boundary records.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for rows in text_slices(batches):
            ids, starts = encoder(tokenizer).encode(rows.column("text"), end_id)
            n = rows.num_rows
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.full(n, part, np.int32)), pa.array(total + starts[:-1]),
                 pa.array(np.diff(starts)), pa.array(np.full(n, ids.itemsize, np.int32)), binary_column(ids, starts)],
                ["doc_id", "part", "part_offset", "doc_tokens", "width", "ids"])
            total += int(starts[-1])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            first = rows.column("place").to_numpy()
            size = rows.column("doc_tokens").to_numpy()
            pieces = (first + size - 1) // length - first // length + 1
            of = np.repeat(np.arange(len(first)), pieces)
            step = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(first[of], (first[of] // length + step) * length)
            end = np.minimum(first[of] + size[of], (first[of] // length + step + 1) * length)
            width = rows.column("width")[0].as_py()
            ids = np.frombuffer(b"".join(rows.column("ids").to_pylist()), f"<u{width}").astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(of)), pa.array(begin - first[of]), pa.array(end - begin),
                 pa.array(size[of]), pa.array(begin // length), pa.array(begin % length),
                 binary_column(ids, np.append(0, np.cumsum(end - begin)))],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    coded = staged(docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {key}, part int, part_offset bigint, doc_tokens bigint, width int, ids binary"), "packing")
    starts = F.broadcast(partition_starts(coded, "part", "doc_tokens"))  # one row per partition
    placed = coded.join(starts, "part").select(
        "doc_id", (F.col("part_start") + F.col("part_offset")).alias("place"), "doc_tokens", "width", "ids")
    return placed.mapInArrow(cut, f"doc_id {key}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
                                  "offset bigint, ids binary")


def sequences(pieces: DataFrame, length: int = 1024, pad_id: int = 0) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``ids`` (as in the pieces) and ``boundaries``.

    ``boundaries`` lists ``offset``, ``doc_id`` and ``start`` of every piece. A
    short last sequence is filled up with ``pad_id``, unless its length is a
    power of two.
    """
    rows = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "ids"))).alias("rows"),
        F.sum("length").alias("n"))
    missing = F.when(F.bit_count("n") == 1, 0).otherwise(length - F.col("n"))
    pad = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), missing.cast("int")))
    joined = F.aggregate("rows", F.lit(b""), lambda ids, row: F.concat(ids, row["ids"]))
    return rows.select("sequence_id", F.concat(joined, pad).alias("ids"),
                       F.transform("rows", lambda r: F.struct(r["offset"], r["doc_id"], r["start"])).alias("boundaries"))
