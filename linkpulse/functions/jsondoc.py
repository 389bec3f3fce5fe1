"""Strict JSON documents as VARIANT columns.

``try_parse_json`` rejects repeated keys but stops after the first JSON value
and ignores whatever follows it. Parsing ``[text,hash]`` instead, with a hash of
the text, and demanding an array of exactly two elements ending in that hash
rejects trailing content and blank text with the same single parse. A text
cannot close the array early and supply its own hash. Paths into the document then start at
``$[0]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrapped(text: Column) -> Column:
    """The VARIANT of ``[text,hash]``; NULL when it does not parse at all."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def holds_one_value(doc: Column, text: Column) -> Column:
    """True when ``doc`` is :func:`wrapped` of a ``text`` that is exactly one JSON value."""
    return (
        doc.isNotNull()
        & F.coalesce(F.try_variant_get(doc, "$[1]", "bigint") == F.xxhash64(text), F.lit(False))
        & F.try_variant_get(doc, "$[2]", "variant").isNull()
    )


def built_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add ``columns``, each computed once per row however often later steps use it.

    They are emitted through a generator, which Catalyst neither copies into
    later expressions nor pushes filters below.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def with_document(df: DataFrame, text_col: str, doc_col: str) -> DataFrame:
    """Add ``doc_col``: the wrapped VARIANT of ``text_col`` (NULL when it does not parse at all), parsed once per row."""
    return built_once(df, wrapped(F.col(text_col)).alias(doc_col))


def at(doc_col: str, path: str) -> Column:
    """Variant at ``path`` (relative to the document, starting with ``.`` or ``[``); NULL when missing."""
    return F.try_variant_get(F.col(doc_col), f"$[0]{path}", "variant")


def is_whole(doc_col: str, text_col: str) -> Column:
    """True when the text in ``text_col`` was exactly one JSON value."""
    return holds_one_value(F.col(doc_col), F.col(text_col))


def kind(v: Column) -> Column:
    """The variant's type name as ``schema_of_variant`` reports it (STRING, BIGINT, OBJECT<...>, ...)."""
    return F.schema_of_variant(v)


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY<"), F.lit(False))


def as_string(v: Column) -> Column:
    """Text of a JSON string; NULL for any other JSON type."""
    return F.when(kind(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


# Spark's JSON functions accept more than JSON unless told otherwise.
_STRICT = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false", "allowNonNumericNumbers": "false"}


def with_member(df: DataFrame, text_col: str, member: str) -> DataFrame:
    """Add ``form`` and ``member`` for the JSON in ``text_col``, in which keys may repeat.

    ``form`` is ``object`` or ``other``, and NULL when the text is not exactly
    one JSON value. ``member`` is that top-level member of an object as a
    VARIANT; of repeated ones the last counts. Only texts that the strict
    parser turns down are read again. There, a member reads as missing if
    its own value holds an object with a repeated key.
    """
    text, mark = F.col(text_col), F.xxhash64(text_col).cast("string")
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", _STRICT)
    docs = built_once(with_document(df, text_col, "_json"), is_whole("_json", text_col).alias("_whole"))
    docs = built_once(docs, F.when(text.isNotNull() & ~F.col("_whole"), parts).alias("_parts"))
    repeats = F.coalesce((F.size("_parts") == 2) & (F.col("_parts")[1] == mark), F.lit(False))
    starts = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    return built_once(
        docs,
        F.when(F.col("_whole") | repeats, F.when(starts, F.lit("object")).otherwise(F.lit("other"))).alias("form"),
        F.when(F.col("_whole"), at("_json", f".{member}"))
        .when(repeats, F.from_json(text, f"struct<{member}:variant>", _STRICT)[member]).alias("member"),
    ).drop("_json", "_whole", "_parts")
