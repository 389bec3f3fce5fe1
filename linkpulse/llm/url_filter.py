"""Allow or block addresses by rules, and by the words in them where no rule fits.

Host names run words together. The likeliest split, by how often each word
occurs in the pages, recovers them. A multinomial naive Bayes model over the
words of host and path learns from the addresses that rules decide and judges
the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.staging import staged

LONGEST_WORD = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is null or has no ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.coalesce(F.translate(found[0], UPPER, LOWER), F.lit("")), F.coalesce(found[1], F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host, then path) that fits: its host or a subdomain, and a path that starts with its own."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n``: occurrences of each word of a-z over all of ``texts.html``."""
    words = texts.select(F.explode(F.split(F.translate("html", UPPER, LOWER), "[^a-z]+")).alias("word"))
    return words.where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))


def likeliest_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Viterbi over the unigram model; an unknown word costs more the longer it is."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end], 0)
            chance = math.log(n / total) if n else -math.log(10 * total) - 3 * (end - start)
            ways.append((best[start][0] + chance, start))
        best.append(max(ways))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def segment_hosts(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``host, words`` of distinct hosts, without the last label.

    Only counts of words that occur inside a name are joined to it, so no task
    needs the whole vocabulary.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    labels = F.split("host", r"\.")
    names = hosts.select("host", F.posexplode(F.split(F.array_join(F.slice(labels, 1, F.greatest(F.size(labels) - 1, F.lit(0))), "-"), "-"))
                         .alias("place", "name")).where("name <> ''")
    distinct = names.select("name").distinct()
    starts = distinct.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    parts = starts.select("name", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1)),
        lambda n: F.substring("name", F.col("start"), n))).alias("word")).distinct()
    known = parts.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            names = rows.column("name").to_pylist()
            words = [likeliest_split(name, {k["word"]: k["n"] for k in known or []}, total)
                     for name, known in zip(names, rows.column("known").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    segmented = distinct.join(known, "name", "left").mapInArrow(split, "name string, words array<string>")
    return names.join(segmented, "name").groupBy("host").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("place", "words"))), lambda p: p["words"])).alias("words"))


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are left out.
    ``rules`` maps rules such as ``example.com/en/`` to ``allow`` or ``block``. ``verdict`` is the
    longest fitting rule's; without one it is ``block`` if ``score``, the log odds
    of ``block``, is above 0. Numbers in paths count as one word. An address without
    words scores as the classes are distributed. If rules decide no address, all
    others are allowed. Repeated rows are judged as often as they occur.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    urls = staged(urls.withColumn("ruled", verdicts[F.col("rule")]), "addresses")
    words = segment_hosts(urls.select("host").distinct(), word_counts(pages))
    path_words = F.filter(F.split(F.regexp_replace(F.translate("path", UPPER, LOWER), "[0-9]+", "#"), "[^a-z#]+"), lambda w: w != "")
    tokens = urls.join(words, "host", "left").select("page_id", "host", "path", "rule", "ruled", F.concat(
        F.transform(F.coalesce("words", F.array().cast("array<string>")), lambda w: F.concat(F.lit("host:"), w)),
        F.transform(path_words, lambda w: F.concat(F.lit("path:"), w))).alias("tokens"))
    tokens = staged(tokens, "address_words")

    blocked = (F.col("ruled") == "block").cast("bigint")
    learned = tokens.where("ruled is not null").select(blocked.alias("b"), F.explode("tokens").alias("token")).groupBy("token").agg(
        F.sum("b").alias("block"), F.sum(1 - F.col("b")).alias("allow"))
    sums = learned.agg(F.coalesce(F.sum("block"), F.lit(0)), F.coalesce(F.sum("allow"), F.lit(0)), F.count("*")).first()
    classes = tokens.where("ruled is not null").agg(F.coalesce(F.sum(blocked), F.lit(0)), F.count("*")).first()
    prior = math.log((classes[0] + 1) / (classes[1] - classes[0] + 1)) if classes[1] else -1.0
    weights = learned.select("token", (F.log((F.col("block") + 1) / (sums[0] + sums[2])) - F.log(
        (F.col("allow") + 1) / (sums[1] + sums[2]))).alias("weight"))
    distinct = tokens.where("ruled is null").select("tokens").distinct()
    scores = distinct.select("tokens", F.explode("tokens").alias("token")).join(weights, "token").groupBy("tokens").agg(
        F.sum("weight").alias("weight"))
    score = F.lit(prior) + F.coalesce("weight", F.lit(0.0))
    return tokens.join(scores, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", F.when(score > 0, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("ruled").isNull(), score).alias("score"))
