"""Token ids on disk: one zstandard frame per document, all sharing one dictionary.

Short documents compress badly on their own. A dictionary trained on
serialized id arrays holds what they have in common, so each document is
compressed separately and can be read without its neighbours.

A store is a folder of two Parquet tables, so any file system that Spark
reaches can hold it:

* ``dictionary``: one row with the dictionary, its SHA-256 and the width of an id in bytes.
* ``blocks``: rows in ascending order of document. ``payload`` holds the frames
  of consecutive documents; ``index`` holds each one's id, first byte, size in
  bytes, first id and number of ids. ``dictionary_sha256`` names what the frames need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linkpulse.llm.packing import binary_column, partition_starts
from linkpulse.llm.staging import sampled_texts
from linkpulse.llm.tokens import encoder
from linkpulse.llm.words import text_slices

SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int = 0, sample: int = SAMPLE_DOCUMENTS,
                     size: int = DICTIONARY_BYTES) -> tuple[bytes, int]:
    """A dictionary of at most ``size`` bytes from about ``sample`` whole documents, and the width of an id.

    The documents have about ``SAMPLE_BYTES`` of text in all, whatever their ids. The result is
    empty bytes if there is too little to learn from; frames then stand alone.
    """
    texts = [r.text for r in sampled_texts(docs.select("text"), sample, SAMPLE_BYTES).collect()]
    coder, samples = encoder(tokenizer), []
    for rows in text_slices(iter([pa.record_batch({"text": pa.array(texts, pa.string())})])):
        ids, starts = coder.encode(rows.column("text"), end_id)
        samples += [ids[a:b].tobytes() for a, b in zip(starts, starts[1:])]
    width = np.dtype(coder.dtype).itemsize
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=8).as_bytes(), width
    except zstandard.ZstdError:
        return b"", width


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, level: int = 3,
                      sample: int = SAMPLE_DOCUMENTS) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the ids as a store in the new folder ``path``.

    ``end_id`` follows each document's ids, so a null or empty text is stored
    as that id alone. Repeated rows and ids are stored as often as they occur, documents
    without an id before all others; other columns are left out. An empty table gives a store without documents.
    """
    spark = docs.sparkSession
    learned, width = train_dictionary(docs, tokenizer, end_id, sample)
    digest = hashlib.sha256(learned).hexdigest()
    spark.createDataFrame([(digest, bytearray(learned), width)], "sha256 string, dictionary binary, width int") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        shared = zstandard.ZstdCompressionDict(learned) if learned else None
        if shared:
            shared.precompute_compress(level=level)
        packer = zstandard.ZstdCompressor(level=level, dict_data=shared)
        for rows in text_slices(batches):
            ids, starts = encoder(tokenizer).encode(rows.column("text"), end_id)
            raw = memoryview(ids.tobytes())
            frames = [packer.compress(raw[a * width:b * width]) for a, b in zip(starts, starts[1:])]
            sizes = np.fromiter(map(len, frames), np.int64, len(frames))
            index = pa.StructArray.from_arrays(
                [rows.column("doc_id"), pa.array(np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(starts[:-1]),
                 pa.array(np.diff(starts))], ["doc_id", "first_byte", "bytes", "start", "n_tokens"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([total]), pa.array([int(starts[-1])]), pa.array([digest]),
                 index.field(0)[:1], index.field(0)[-1:],
                 pa.ListArray.from_arrays(pa.array([0, len(frames)], pa.int32()), index), pa.array([b"".join(frames)])],
                ["part", "part_offset", "n_tokens", "dictionary_sha256", "first_doc", "last_doc", "index", "payload"])
            total += int(starts[-1])

    key = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        compress, f"part int, part_offset bigint, n_tokens bigint, dictionary_sha256 string, first_doc {key}, "
                  f"last_doc {key}, "
                  f"index array<struct<doc_id:{key},first_byte:bigint,bytes:bigint,start:bigint,n_tokens:bigint>>, "
                  "payload binary").write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_store(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all stored documents, or of those in ``doc_ids``.

    ``start`` counts the ids of all documents before it in the store; ``ids``
    are little-endian unsigned 32-bit integers. For single documents, Spark
    skips blocks by their first and last id and only the frames asked for are
    decompressed.
    """
    sha256, learned, width = spark.read.parquet(f"{path}/dictionary").first()
    learned = bytes(learned)
    if hashlib.sha256(learned).hexdigest() != sha256:
        raise ValueError(f"the dictionary in {path} is damaged")

    wanted = None if doc_ids is None else frozenset(doc_ids)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(learned) if learned else None)
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary_sha256"] != sha256:
                    raise ValueError("a block needs another dictionary")
                payload = memoryview(block["payload"])
                index = [d for d in block["index"] if wanted is None or d["doc_id"] in wanted]
                raw = b"".join(unpacker.decompress(payload[d["first_byte"]:d["first_byte"] + d["bytes"]]) for d in index)
                ids = np.frombuffer(raw, f"<u{width}").astype("<u4")
                size = np.array([d["n_tokens"] for d in index], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d["doc_id"] for d in index], key),
                     pa.array([block["block_start"] + d["start"] for d in index], pa.int64()), pa.array(size),
                     binary_column(ids, np.append(0, np.cumsum(size)))],
                    ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["first_doc"].dataType
    key = to_arrow_type(kind)
    starts = F.broadcast(partition_starts(blocks, "part", "n_tokens"))  # one row per partition
    if wanted is not None:
        blocks = blocks.where(reduce(Column.__or__, ((F.col("first_doc").isNull() | (F.col("first_doc") <= i)) & (F.col("last_doc") >= i)
                                                     for i in wanted), F.lit(False)))
    return blocks.join(starts, "part").select(
        (F.col("part_start") + F.col("part_offset")).alias("block_start"), "dictionary_sha256", "index", "payload",
    ).mapInArrow(expand, f"doc_id {kind.simpleString()}, start bigint, n_tokens bigint, ids binary")
