"""Jobs over the relayed text lines (text, a space, then a video link or ``None``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.text import tokens
from linkpulse.operators.links import link_occurrences, mention_counts
from linkpulse.operators.ranking import top_k
from linkpulse.sources.tables import read_relay


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all relayed lines (split on space, CR, LF)."""
    lines = read_relay(spark, base_dir)
    toks = lines.select(F.explode(tokens(F.col("line"))).alias("token"))
    return mention_counts(toks, key="token", name="occurrences")


def relay_link_counts_of(lines: DataFrame) -> DataFrame:
    return mention_counts(link_occurrences(lines, "line"))


def relay_link_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per link token in the relayed lines."""
    return relay_link_counts_of(read_relay(spark, base_dir))


def relay_top_links(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned links in the relayed lines."""
    return top_k(relay_link_counts(spark, base_dir), "mentions", "url", k).select("rank", "url", "mentions")


# --- reference SQL (DuckDB, over tables registered under their names) -------

RELAY_VIEWS_SQL = """
WITH relay_tokens AS (
    SELECT unnest(list_filter(string_split_regex(line, '[ \\r\\n]'), lambda x: x <> '')) AS token FROM relay_lines
)
"""

LINE_TOKENS_SQL = RELAY_VIEWS_SQL + "SELECT token, count(*) AS occurrences FROM relay_tokens GROUP BY token"

RELAY_LINK_COUNTS_SQL = RELAY_VIEWS_SQL + (
    "SELECT token AS url, count(*) AS mentions FROM relay_tokens WHERE strpos(token, 'https') > 0 GROUP BY token"
)

RELAY_TOP_LINKS_SQL = RELAY_VIEWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, url) AS INTEGER) AS rank, url, mentions
FROM (SELECT token AS url, count(*) AS mentions FROM relay_tokens WHERE strpos(token, 'https') > 0 GROUP BY token)
QUALIFY rank <= 10
"""

REFERENCE_SQL = {
    "line_tokens": LINE_TOKENS_SQL,
    "relay_link_counts": RELAY_LINK_COUNTS_SQL,
    "relay_top_links": RELAY_TOP_LINKS_SQL,
}
