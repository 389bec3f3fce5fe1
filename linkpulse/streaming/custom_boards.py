"""Several live boards from one feed stream, each with its own keywords, languages, link marker and label.

The feed is parsed once. Every board that wants a post adds its label to the
post's links, and totals are kept per label and link, so boards share the
stream and its checkpoint but no counts. Each board then has its own tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse.functions.posts import LINE_FIELDS, parse_feed, usable_posts
from linkpulse.functions.text import LINK_MARKER, in_languages, link_tokens, mentions_keyword
from linkpulse.functions.timecols import BATCH_SECONDS, batch_id
from linkpulse.operators.links import with_line
from linkpulse.operators.ranking import DEFAULT_K
from linkpulse.streaming.boards import BoardSink, link_history_stream, read_boards
from linkpulse.streaming.sources import BATCH_MARK

# Between a board's label and a link; links never hold a line feed.
_BETWEEN = "\n"

# Called with a board's label, the interval and the payload {label: [links]}.
LabelledPublisher = Callable[[str, int, str], None]


class Board(NamedTuple):
    """A board's label and what it counts; ``languages=None`` keeps every language."""

    label: str
    keywords: Sequence[str]
    languages: Sequence[str] | None = None
    marker: str = LINK_MARKER

    @classmethod
    def from_text(cls, text: str) -> Board:
        """Read ``label: keyword, ...; language, ...; marker``; the last two may be left out."""
        label, colon, rest = text.partition(":")
        parts = [p.strip() for p in rest.split(";", 2)]
        lists = [[w.strip() for w in p.split(",") if w.strip()] for p in parts[:2]]
        if not (label.strip() and colon and lists[0]):
            raise ValueError(f"not a board: {text!r}; expected 'label: keywords; languages; marker'")
        return cls(label.strip(), lists[0], lists[1] or None if len(lists) > 1 else None,
                   parts[2] if len(parts) > 2 and parts[2] else LINK_MARKER)


def board_occurrences(feed: DataFrame, boards: Sequence[Board], seconds: int = BATCH_SECONDS) -> DataFrame:
    """``(batch_id, url)`` for every link that a board counts, the board's label before it, and a mark per feed row."""
    posts = with_line(usable_posts(parse_feed(feed, fields=LINE_FIELDS)))
    interval = batch_id(F.col("received_at"), seconds).alias("batch_id")

    def counted(board: Board) -> F.Column:
        wanted = mentions_keyword(F.col("text"), board.keywords)
        if board.languages is not None:
            wanted &= in_languages(F.col("lang"), board.languages)
        links = link_tokens(F.col("line"), board.marker)
        return F.when(wanted, F.transform(links, lambda t: F.concat(F.lit(board.label + _BETWEEN), t))).otherwise(F.array())

    links = posts.select(interval, F.explode(F.concat(*map(counted, boards))).alias("url"))
    return links.unionByName(feed.select(interval, F.lit(BATCH_MARK).alias("url")))


def _sink(out_dir: str, label: str, k: int, publish: LabelledPublisher | None) -> BoardSink:
    own = None if publish is None else lambda batch, payload: publish(label, batch, payload)
    return BoardSink(_board_dir(out_dir, label), k, own, label=label)


def _board_dir(out_dir: str, label: str) -> str:
    return f"{out_dir.rstrip('/')}/{quote(label, safe='')}"


def start_custom_boards(feed: DataFrame, boards: Sequence[Board], out_dir: str, checkpoint_dir: str,
                        seconds: int = BATCH_SECONDS, k: int = DEFAULT_K, publish: LabelledPublisher | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the stream of all ``boards`` over intervals of ``seconds``.

    ``publish`` gets each board once per interval. When no more input will
    come, stop the stream and call :func:`finish_custom_boards`. A checkpoint belongs to
    one interval length; a board added later starts from zero.
    """
    if len({b.label for b in boards}) < len(boards) or any(_BETWEEN in b.label for b in boards):
        raise ValueError("boards need labels of their own, each on one line")
    sinks = {b.label: _sink(out_dir, b.label, k, publish) for b in boards}

    def fold(history: DataFrame, epoch: int) -> None:
        history = history.persist()
        try:
            for label, sink in sinks.items():
                prefix = label + _BETWEEN
                own = F.when(F.col("url").startswith(prefix), F.substr("url", F.lit(len(prefix) + 1))).otherwise(F.lit(BATCH_MARK))
                sink(history.where(F.col("url").startswith(prefix) | (F.col("url") == BATCH_MARK)).withColumn("url", own), epoch)
        finally:
            history.unpersist()

    return (
        link_history_stream(board_occurrences(feed, boards, seconds))
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": f"{seconds} seconds"}))
        .start()
    )


def finish_custom_boards(spark: SparkSession, boards: Sequence[Board], out_dir: str, k: int = DEFAULT_K,
                         publish: LabelledPublisher | None = None) -> None:
    """Publish the newest interval of each board, which the stream holds back."""
    for board in boards:
        _sink(out_dir, board.label, k, publish).finish(spark)


def read_custom_boards(spark: SparkSession, boards: Sequence[Board], out_dir: str) -> DataFrame:
    """``(board, batch_id, rank, url, mentions)`` of all published intervals."""
    tables = [read_boards(spark, _board_dir(out_dir, b.label)).select(F.lit(b.label).alias("board"), "*") for b in boards]
    return reduce(DataFrame.unionByName, tables)
