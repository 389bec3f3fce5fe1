"""Turn the table ``documents`` into packed token sequences, one stage after another.

Every stage gets what its predecessor kept, as Parquet, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm import toxicity
from linkpulse.llm.contamination import contamination
from linkpulse.llm.packing import pack
from linkpulse.llm.personal_data import find_personal_data, redact
from linkpulse.llm.simhash import first_of_near_duplicates
from linkpulse.llm.staging import broadcast_if_small, staged
from linkpulse.llm.tokens import read_tokenizer
from linkpulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents in which no word is more likely toxic than not."""
    field = toxicity.train(docs, read_table(spark, base_dir, "labels"))
    return toxicity.tag(docs, field).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any if none has an id."""
    return first_of_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages.

    Each text is judged by itself, under its hash, since ids may be missing or shared.
    """
    key = F.xxhash64("text")
    found = contamination(docs.select(key.alias("doc_id"), "text"), read_table(spark, base_dir, "benchmark")) \
        .where("contaminated").select(F.col("doc_id").alias("text_key"))
    return docs.join(broadcast_if_small(found, "contaminated"), key == F.col("text_key"), "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    masked = redact(find_personal_data(docs))
    new = {"text": F.col("masked"), "n_chars": F.when(F.col("row.text").isNotNull(), F.length("masked")).cast("bigint")}
    return masked.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of all documents that fill sequences of 1024 tokens."""
    return pack(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next starts."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
