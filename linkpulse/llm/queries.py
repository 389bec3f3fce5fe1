"""Queries over the text tables: each applies one operator to whole tables and sums up its result.

Every function takes ``(spark, base_dir)``; ``base_dir`` holds the tables
``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.contamination import contamination
from linkpulse.llm.hard_negatives import hard_negatives
from linkpulse.llm.inner_products import top_inner_products
from linkpulse.llm import language, toxicity, url_filter
from linkpulse.llm.packing import pack
from linkpulse.llm.personal_data import KINDS, find_personal_data
from linkpulse.llm.shared_bytes import remove_shared_bytes
from linkpulse.llm.simhash import near_duplicates
from linkpulse.llm.substrings import remove_repeats
from linkpulse.llm.token_store import read_token_store, write_token_store
from linkpulse.llm.tokens import read_tokenizer
from linkpulse.llm.whitening import whiten
from linkpulse.session import job_dir
from linkpulse.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the words of each document that repeat 13 or more consecutive words of a benchmark item."""
    found = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids as a compressed store, read it back and give a checksum per document."""
    path = job_dir(spark, "token_store")
    write_token_store(read_table(spark, base_dir, "documents"), path, read_tokenizer())
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece, with a checksum of its ids."""
    pieces = pack(read_table(spark, base_dir, "documents"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents whose 3-word SimHash fingerprints are linked by differences of up to 3 bits."""
    groups = near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def repeats_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove from every document the words of 35-word passages that occur more than once in the corpus."""
    kept = remove_repeats(read_table(spark, base_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shared_bytes_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove from every document the strings of 200 bytes that occur more than once in the corpus."""
    kept = remove_shared_bytes(read_table(spark, base_dir, "documents"), window=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every fiftieth vector, the five other vectors with the highest integer inner product."""
    vectors = read_table(spark, base_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 32 whitened components of every vector."""
    return whiten(read_table(spark, base_dir, "embeddings"), components=32)


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector. Every seventh label is moved on by one, to stand for wrong labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, base_dir, "embeddings").withColumn("label", label)
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))


def _remainder(divisor: int) -> Column:
    """Remainder of a hash of ``doc_id``, which deals documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's toxicity, learned from four of five labelled documents."""
    docs = read_table(spark, base_dir, "documents")
    field = toxicity.train(docs, read_table(spark, base_dir, "labels").where(_remainder(5) != 0))
    return toxicity.tag(docs, field).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("spans").alias("n_spans"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name every document's language, learned from three of four documents."""
    docs = read_table(spark, base_dir, "documents")
    centres = language.train(docs.where(_remainder(4) != 2))
    found = language.identify(docs, centres)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), F.col("nearest").alias("lang_pred"), "score",
                        (F.col("lang") != F.col("nearest")).alias("rejected"))


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block the address of every page, by rules first and by its words otherwise."""
    return url_filter.judge(read_table(spark, base_dir, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """List where personal data stands in every document: fixed forms, and what their contexts reveal."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("bigint")

    counts = [number(i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined("fixed"), 256).alias("base_sha256"), joined("spans").alias("spans"))
