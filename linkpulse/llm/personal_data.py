"""Personal data in texts: fixed forms, and more found from the words before them.

E-mail addresses, IP addresses, card numbers and phone numbers have forms that
expressions recognise. These are the seeds. The words before a seed are a
pattern. Whatever else could be an identifier of some kind, by a loose check of
its signs and digits, is a candidate. Patterns that introduce nearly only known
identifiers among all that could be of a kind are trusted, and the candidates
they introduce are taken for identifiers too, which in turn supports further
patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.staging import broadcast_if_small, staged
from linkpulse.llm.words import rows_with_text, text_slices

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_KNOWN = 5      # different known identifiers a trusted pattern introduces
TRUSTED = 0.9        # and their least share of all it introduces

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# An @ between other characters, or six digits with at most one sign between each two.
HINT = re.compile(r"[0-9@](?:(?<=[^\s@]@)(?=[^\s@])|(?<=[0-9])(?:[^\s0-9]?[0-9]){5})")
OPENING = "(<[\"'"
REST_OF_WORD = re.compile(r"\S*")
# What could be of a kind, however it is written. A number may span several words; single digits after a blank are not part of it.
LOOSE = {
    1: re.compile(r"[0-9](?<!\w[0-9])[0-9]*(?:\.[0-9]+){3}(?![\w.]*\w)"),
    2: re.compile(r"[0-9](?<!\w[0-9])(?:[ -]?[0-9]){11,18}(?!\w)"),
    3: re.compile(r"[0-9](?<!\w[0-9])(?:(?:[./-]|[ ()]{1,2}(?=[0-9]{2}))?[0-9]){6,14}(?!\w)"),
}
COLONS = re.compile(r":[0-9A-Fa-f]{0,4}:")
LONG_ADDRESS = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
SPAN = "struct<start:int,kind:int,end:int>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` (code points) of everything in one of the fixed forms, in order."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:  # from each @ outwards, so that long runs of letters are read once
        start, domain = at, DOMAIN.match(text, at)
        while domain and start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if len(m[0]) >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _hinted_words(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of words with an @ or six digits, closing marks left out; each word is read once."""
    done = 0
    while hint := HINT.search(text, done):
        start = hint.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        done = REST_OF_WORD.match(text, hint.end()).end()
        yield start, start + len(text[start:done].rstrip(".,;:!?)\"'"))


def _loose_forms(text: str) -> Iterator[list[tuple[int, int, int]]]:
    """``start, kind, end`` of all that could be an identifier, in order within each list."""
    if "@" in text:
        words = ((b - len(text[a:b].lstrip(OPENING)), a + len(text[a:b].rstrip(">]"))) for a, b in _hinted_words(text))
        yield [(a, 0, b) for a, b in words if "@" in text[a:b]]
    for kind, form in LOOSE.items():
        found = []
        for m in form.finditer(text):
            start = m.start()
            while kind == 3 and start and text[start - 1] in "+(" and m.start() - start < 2:
                start -= 1
            found.append((start, kind, m.end()))
        yield found
    if COLONS.search(text):
        yield [(m.start(), 1, m.end()) for m in LONG_ADDRESS.finditer(text)
               if len(m[0]) > 2 and ("::" in m[0] or m[0].count(":") == 7)]


def _mentions(text: str, known: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Known identifiers, and what else could be one, with the words that introduce them."""
    others = []
    for found in _loose_forms(text):
        at = 0
        for start, kind, end in found:
            while at < len(known) and known[at][2] <= start:
                at += 1
            if at == len(known) or known[at][0] >= end:
                others.append((start, kind, end))
    for i, (start, kind, end) in enumerate([*known, *others]):
        before = text[max(0, start - 60):start].rstrip(OPENING).lower().split()[-2:]
        yield {"start": start, "kind": kind, "end": end, "known": i < len(known), "value": text[start:end][:100],
               "patterns": [" ".join(before[-n:]) for n in (1, 2) if len(before) >= n]}


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """``pattern, kind``: words that introduce known identifiers nearly always, among all that could be of this kind.

    Patterns and values form a graph; trust passes along it for a few rounds.
    Each value counts once for a pattern, however often it is repeated.
    """
    links = staged(mentions.select(F.explode("patterns").alias("pattern"), "kind", "value", "known")
                   .groupBy("pattern", "kind", "value").agg(F.max("known").alias("known")), "pattern_values")
    for _ in range(ROUNDS):
        counts = links.groupBy("pattern", "kind").agg(F.count_if("known").alias("n"), F.count("*").alias("total"))
        trusted = counts.where((F.col("n") >= LEAST_KNOWN) & (F.col("n") >= TRUSTED * F.col("total"))).select("pattern", "kind")
        trusted = broadcast_if_small(trusted, "trusted_patterns")
        found = links.where("not known").join(trusted, ["pattern", "kind"]).select("kind", "value").distinct()
        found = broadcast_if_small(found.withColumn("found", F.lit(True)), "found_values")
        if found.isEmpty():
            break
        links = staged(links.join(found, ["kind", "value"], "left").select(
            "pattern", "kind", "value", (F.col("known") | F.coalesce("found", F.lit(False))).alias("known")), "pattern_values")
    return trusted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, fixed, spans, row`` of every whole text.

    ``docs`` needs ``doc_id``, which may be null or shared, and ``text``; ``row`` has
    all columns as given. ``fixed`` lists what has one of the fixed forms, ``spans`` that
    and what trusted patterns add: ``start``, ``kind`` (its place in ``KINDS``) and ``end``
    in code points, by start. Forms of different kinds may overlap. A null text
    counts as empty.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(rows_with_text(batches)):
            fixed, mentions = [], []
            for text in rows.column("text").to_pylist():
                known = fixed_forms(text or "")
                fixed.append([{"start": s, "kind": k, "end": e} for s, k, e in known])
                mentions.append(list(_mentions(text or "", known)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(fixed, span), pa.array(mentions, mention), rows.column("row")],
                ["doc_id", "fixed", "mentions", "row"])

    span = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")]))
    mention = pa.list_(pa.struct([*[(n, pa.int32()) for n in ("start", "kind", "end")], ("known", pa.bool_()),
                                  ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))
    given = docs.select(F.struct("*").alias("row"))
    kind = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), "row": given.schema["row"].dataType.simpleString()}
    scanned = staged(given.mapInArrow(
        scan, f"doc_id {kind['doc_id']}, fixed array<{SPAN}>, mentions array<struct<start:int,kind:int,end:int,known:boolean,"
              f"value:string,patterns:array<string>>>, row {kind['row']}")
        .withColumn("line", F.monotonically_increasing_id()), "personal_data")
    mentions = scanned.select("line", F.inline("mentions"))
    unknown = mentions.where("not known").select("line", "start", "kind", "end", F.explode("patterns").alias("pattern"))
    more = unknown.join(trusted_patterns(mentions), ["pattern", "kind"]).groupBy("line", "start").agg(
        F.max(F.struct("end", "kind")).alias("longest")).select("line", "start", "longest.*")
    more = broadcast_if_small(more.groupBy("line").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("more")), "found_spans")
    return scanned.join(more, "line", "left").select(
        "doc_id", "fixed", F.array_sort(F.concat("fixed", F.coalesce("more", F.array().cast(f"array<{SPAN}>")))).alias("spans"), "row")


def _masked(text: str | None, spans: list[dict]) -> str | None:
    if not spans or text is None:
        return text
    parts, at = [], 0
    for s in spans:
        if s["start"] >= at:
            parts += [text[at:s["start"]], f"[{KINDS[s['kind']]}]"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])


def redact(found: DataFrame) -> DataFrame:
    """``row, masked`` for each row of :func:`find_personal_data`.

    ``masked`` is the text with every span replaced by its kind in brackets; of
    overlapping spans, the first names the kind. A null text stays null.
    """
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (pa.RecordBatch.from_arrays([b.column("row").field("text"), b.column("spans"), b.column("row")],
                                            ["text", "spans", "row"]) for b in batches)
        for rows in text_slices(texts):
            masked = map(_masked, rows.column("text").to_pylist(), rows.column("spans").to_pylist())
            yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(masked, pa.string())], ["row", "masked"])

    row = found.schema["row"].dataType.simpleString()
    return found.select("row", "spans").mapInArrow(mask, f"row {row}, masked string")
