"""Column expressions for post text: keyword and language tests, line
composition and link tokens.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tracked league keywords: the default topic of the feed.
DEFAULT_KEYWORDS = ("nba", "mlb", "nfl", "nhl", "mls", "sctop10")
# Feed languages kept by default.
DEFAULT_LANGUAGES = ("en",)
# A token is a link when it contains this marker (case-sensitive).
LINK_MARKER = "https"
# Tokens are separated by these single characters only; tabs do not split.
TOKEN_SEPARATORS = "[ \\r\\n]"
# Written in place of a missing video link when a post becomes a text line.
NO_VIDEO = "None"
# Characters that may not touch a keyword match on either side.
_WORD_CHAR = "A-Za-z0-9_"


def keyword_pattern(keyword: str) -> str:
    """Java regex matching ``keyword`` case-insensitively, not next to an ASCII word character."""
    return f"(?i)(?<![{_WORD_CHAR}]){re.escape(keyword)}(?![{_WORD_CHAR}])"


def keywords_pattern(keywords: Iterable[str] = DEFAULT_KEYWORDS) -> str:
    """One alternation over all keywords, so a line is scanned once."""
    alts = "|".join(re.escape(k) for k in keywords)
    return f"(?i)(?<![{_WORD_CHAR}])(?:{alts})(?![{_WORD_CHAR}])"


def mentions_keyword(text: Column, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> Column:
    """True when ``text`` mentions any tracked keyword (NULL text gives false)."""
    return F.coalesce(text.rlike(keywords_pattern(keywords)), F.lit(False))


def matched_keywords(text: Column, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> Column:
    """Array of the keywords (lower case, each once, in the given order) that ``text`` mentions."""
    kws = list(keywords)
    return F.filter(
        F.array(*[F.when(text.rlike(keyword_pattern(k)), F.lit(k.lower())) for k in kws]),
        lambda x: x.isNotNull(),
    )


def in_languages(lang: Column, languages: Iterable[str] = DEFAULT_LANGUAGES) -> Column:
    """Exact, case-sensitive language test; NULL or missing language fails."""
    return F.coalesce(lang.isin(list(languages)), F.lit(False))


def compose_line(text: Column, video_url: Column) -> Column:
    """The text line the counter receives: text, one space, then the video link or ``None``."""
    return F.concat(text, F.lit(" "), F.coalesce(video_url, F.lit(NO_VIDEO)))


def tokens(line: Column) -> Column:
    """Non-empty tokens of ``line`` split on space, CR and LF, in order."""
    return F.filter(F.split(line, TOKEN_SEPARATORS, -1), lambda t: t != F.lit(""))


def link_tokens(line: Column, marker: str = LINK_MARKER) -> Column:
    """Tokens of ``line`` that contain the link marker, in order, punctuation kept."""
    return F.filter(F.split(line, TOKEN_SEPARATORS, -1), lambda t: t.contains(marker))


def is_link(token: Column, marker: str = LINK_MARKER) -> Column:
    return token.contains(marker)
