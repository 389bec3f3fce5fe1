"""The embed list of all highlights as a stream, kept up to date while the feed and both fetch logs grow.

One query reads all three inputs, so one checkpoint and one epoch number cover
them. In each epoch

1. link totals become boards and highlights (:class:`BoardSink`);
2. new log rows join the persisted lookups;
3. the list is updated where it must be. Every entry names the URLs it depends
   on: each page on the way to its final page, and its embed request. New log rows
   thus find the entries that wait for them, and only those and new highlights are
   resolved again.

Every table is a log of what each epoch changed, with the sum of all earlier epochs
written now and then, so a reader opens a few slices however long the stream has run.
A replayed epoch starts from what the epoch before it left and writes its own slices again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse.operators.parts import latest_per_key, slice_path, write_slice
from linkpulse.operators.ranking import DEFAULT_K
from linkpulse.operators.resolve import followed_redirects, latest_fetches, latest_replies
from linkpulse.plans.enrich import attach_embeds, key_requests
from linkpulse.streaming.boards import BoardSink, Publisher, link_history_stream, read_highlights

FETCH_SCHEMA = "url string, fetched_at timestamp, status int, location string"
REPLY_SCHEMA = "request_url string, fetched_at timestamp, status int, body string"
ENTRY_SCHEMA = ("url string, first_batch bigint, first_rank int, final_url string, html string, "
                "depends_on array<string>, epoch bigint")
# Epochs between two slices that hold everything so far.
SUM_EVERY = 20


class ChangeLog:
    """A table of the latest row per key, written as one slice of changes per epoch.

    ``latest`` reduces any rows of the table to one per key, whatever their order.
    """

    def __init__(self, table_dir: str, schema: str, latest: Callable[[DataFrame], DataFrame], sum_every: int = SUM_EVERY):
        self.table_dir = table_dir
        self.schema = schema
        self.latest = latest
        self.sum_every = sum_every

    def changes(self, spark: SparkSession, epoch: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(slice_path(f"{self.table_dir}/changes", "epoch", epoch))

    def read(self, spark: SparkSession, epoch: int) -> DataFrame:
        """The table as ``epoch`` left it; empty before the first one."""
        if epoch < 0:
            return spark.createDataFrame([], self.schema)
        summed = (epoch + 1) // self.sum_every * self.sum_every - 1
        paths = [slice_path(f"{self.table_dir}/changes", "epoch", e) for e in range(summed + 1, epoch + 1)]
        if summed >= 0:
            paths.append(slice_path(f"{self.table_dir}/sums", "epoch", summed))
        return self.latest(spark.read.schema(self.schema).parquet(*paths))

    def write(self, rows: DataFrame, epoch: int) -> None:
        write_slice(self.latest(rows), f"{self.table_dir}/changes", "epoch", epoch)
        if (epoch + 1) % self.sum_every == 0:
            spark = rows.sparkSession
            so_far = self.read(spark, epoch - 1).unionByName(self.changes(spark, epoch))
            write_slice(self.latest(so_far), f"{self.table_dir}/sums", "epoch", epoch)


def _tables(out_dir: str) -> tuple[ChangeLog, ChangeLog, ChangeLog]:
    return (ChangeLog(f"{out_dir}/fetches", FETCH_SCHEMA, latest_fetches),
            ChangeLog(f"{out_dir}/replies", REPLY_SCHEMA, latest_replies),
            ChangeLog(f"{out_dir}/entries", ENTRY_SCHEMA, lambda rows: latest_per_key(rows, ["url"], "epoch")))


class EmbedListSink:
    """``foreachBatch`` function over the rows of :func:`embed_list_input`."""

    def __init__(self, out_dir: str, k: int = DEFAULT_K, publish: Publisher | None = None):
        self.out_dir = out_dir.rstrip("/")
        self.boards = BoardSink(f"{self.out_dir}/boards", k, publish)
        self.fetches, self.replies, self.entries = _tables(self.out_dir)

    def __call__(self, rows: DataFrame, epoch: int) -> None:
        rows = rows.persist()
        try:
            self.boards(rows.where("input = 'feed'").select("batch_id", "url", "mentions"), epoch)
            self.fetches.write(rows.where("input = 'redirects'").select("url", "fetched_at", "status", "location"), epoch)
            replies = rows.where("input = 'replies'").select(F.col("url").alias("request_url"), "fetched_at", "status", "body")
            self.replies.write(replies, epoch)
            self.update(rows.sparkSession, epoch)
        finally:
            rows.unpersist()

    def update(self, spark: SparkSession, epoch: int) -> None:
        """Resolve new highlights, and those that depend on what ``epoch`` brought."""
        links = ("url", "first_batch", "first_rank")
        changed = self.fetches.changes(spark, epoch).select(F.col("url").alias("key")).union(
            self.replies.changes(spark, epoch).select("request_url")).withColumn("changed", F.lit(True))
        # A new highlight has no entry yet, so it has no key.
        waiting = self.listed(spark, epoch - 1).select(*links, F.explode_outer("depends_on").alias("key"))
        stale = waiting.join(changed, "key", "left").where(F.col("key").isNull() | F.col("changed")).select(*links).distinct().persist()
        try:
            if stale.isEmpty():  # as in most epochs of a live stream; the logs need not be read
                self.entries.write(spark.createDataFrame([], ENTRY_SCHEMA), epoch)
                return
            carried = ("first_batch", "first_rank", "final_url", "visited")
            keys = F.array_compact(F.array_append("visited", F.col("request_url")))
            with followed_redirects(stale, self.fetches.read(spark, epoch), trace=True) as resolved:
                asked = key_requests(resolved, keep=carried, unresolved=True)
                found = attach_embeds(asked, self.replies.read(spark, epoch), keep=carried)
                self.entries.write(found.select(*links, "final_url", "html", keys.alias("depends_on"),
                                                F.lit(epoch).cast("bigint").alias("epoch")), epoch)
        finally:
            stale.unpersist()

    def listed(self, spark: SparkSession, epoch: int) -> DataFrame:
        """Every highlight with what its entry of ``epoch`` depends on, null where there is none yet."""
        entries = self.entries.read(spark, epoch).select("url", "depends_on")
        return read_highlights(spark, f"{self.out_dir}/boards").join(entries, "url", "left")


def embed_list_input(occurrences: DataFrame, redirects: DataFrame, replies: DataFrame) -> DataFrame:
    """All three streams as one: link totals, redirect fetches and embed replies."""
    totals = link_history_stream(occurrences).withColumn("input", F.lit("feed"))
    fetches = redirects.select("url", "fetched_at", "status", "location", F.lit("redirects").alias("input"))
    answers = replies.select(F.col("request_url").alias("url"), "fetched_at", "status", "body", F.lit("replies").alias("input"))
    return totals.unionByName(fetches, allowMissingColumns=True).unionByName(answers, allowMissingColumns=True)


def start_embed_list(
    occurrences: DataFrame,
    redirects: DataFrame,
    replies: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    k: int = DEFAULT_K,
    publish: Publisher | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream; ``redirects`` and ``replies`` may bring their rows in any order and repeatedly.

    When no more input will come, stop it and call :func:`finish_embed_list`.
    """
    rows = embed_list_input(occurrences, redirects, replies)
    return (
        rows.writeStream.foreachBatch(EmbedListSink(out_dir, k, publish))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def finish_embed_list(spark: SparkSession, out_dir: str, k: int = DEFAULT_K, publish: Publisher | None = None) -> None:
    """Publish the newest interval, which the stream holds back, and add its highlights to the list."""
    sink = EmbedListSink(out_dir, k, publish)
    epoch = sink.boards.last_epoch(spark)
    if epoch is not None:
        sink.boards.finish(spark)
        if not sink.listed(spark, epoch).where(F.col("depends_on").isNull()).isEmpty():
            sink.update(spark, epoch)


def read_embed_list(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(url, first_batch, first_rank, final_url, html, shown)`` for every highlight.

    Of links with the same HTML only the earliest one is shown.
    """
    out_dir = out_dir.rstrip("/")
    epoch = BoardSink(f"{out_dir}/boards").last_epoch(spark)
    entries = _tables(out_dir)[2].read(spark, -1 if epoch is None else epoch)
    same = Window.partitionBy("html").orderBy("first_batch", "first_rank")
    shown = F.col("html").isNotNull() & (F.row_number().over(same) == 1)
    return entries.select("url", "first_batch", "first_rank", "final_url", "html", shown.alias("shown"))
