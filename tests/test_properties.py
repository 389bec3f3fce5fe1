"""Property checks: the Spark tokenizer and keyword test against plain-Python versions."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkpulse.functions.text import DEFAULT_KEYWORDS, link_tokens, mentions_keyword, tokens

# Characters that matter to tokenizing and keyword boundaries, plus non-ASCII
# letters whose case folding differs outside ASCII.
ALPHABET = list(" \r\n\tab_1,.#@:/") + ["https", "http", "HTTPS", "nba", "NBA", "Mlb", "sctop10", "ſ", "é", "😀"]
texts = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join), min_size=1, max_size=60)


def py_tokens(text):
    return [t for t in re.split(r"[ \r\n]", text) if t]


KEYWORD_RE = re.compile(r"(?<![A-Za-z0-9_])(?:" + "|".join(DEFAULT_KEYWORDS) + r")(?![A-Za-z0-9_])", re.IGNORECASE | re.ASCII)


@settings(max_examples=8, deadline=None)
@given(texts)
def test_tokens_and_links_match_python(spark, sample):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(sample)], "i int, line string")
    rows = df.select("i", tokens(F.col("line")).alias("t"), link_tokens(F.col("line")).alias("l")).collect()
    for r in rows:
        expected = py_tokens(sample[r.i])
        assert list(r.t) == expected
        assert list(r.l) == [t for t in expected if "https" in t]


@settings(max_examples=8, deadline=None)
@given(texts)
def test_keyword_test_matches_python(spark, sample):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(sample)], "i int, text string")
    rows = df.select("i", mentions_keyword(F.col("text")).alias("m")).collect()
    for r in rows:
        assert r.m == bool(KEYWORD_RE.search(sample[r.i])), sample[r.i]
