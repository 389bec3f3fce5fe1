"""Other streaming jobs over the feed and the received boards.

Outputs are written by ``foreachBatch`` as slices named by the epoch, so a
replayed micro-batch overwrites its own output; tables of updates are read
back as the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse.functions.posts import LINE_FIELDS, OK, parse_feed
from linkpulse.operators.links import counted_posts, link_occurrences, with_line
from linkpulse.operators.parts import latest_per_key, read_epoch, read_slices, write_slice
from linkpulse.operators.ranking import sequence_number
from linkpulse.functions.timecols import batch_id, day_of
from linkpulse.plans.board import board_update_rejects_of, received_links
from linkpulse.plans.feed import feed_rejects_of

LIVE = {"processingTime": "5 seconds"}
LATEST_SCHEMA = "batch_id bigint, latest_ms bigint"


def _start(df: DataFrame, sink, checkpoint_dir: str, trigger: dict | None, output_mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or LIVE))
        .start()
    )


def _slice_writer(out_dir: str):
    def write(df: DataFrame, epoch_id: int) -> None:
        write_slice(df, out_dir, "epoch", epoch_id)

    return write


# --- running link totals ----------------------------------------------------


def start_link_counts(feed: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """All-time mentions per link over a streaming feed.

    A streaming aggregation in ``update`` mode: the state store keeps every
    link's total (pre-aggregated per task before the shuffle), and each epoch
    writes only the links whose totals changed.
    """
    occ = link_occurrences(with_line(counted_posts(parse_feed(feed, fields=LINE_FIELDS))))
    counts = occ.groupBy("url").agg(F.count(F.lit(1)).alias("mentions"))
    return _start(counts, _slice_writer(out_dir), checkpoint_dir, trigger, "update")


def read_link_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    log = read_slices(spark, out_dir, "url string, mentions bigint", "epoch")
    return latest_per_key(log, ["url"], "epoch").drop("epoch")


# --- event-time windows with a watermark -------------------------------------


class WindowSink:
    """``foreachBatch`` function that counts mentions per window and leaves out what came too late.

    The watermark of an arrival interval is the latest event time of all
    earlier intervals minus ``delay_ms``, whatever micro-batch they came in. The
    last interval's latest event time and that of all before it are
    handed from epoch to epoch, so an interval may be split between two.
    """

    def __init__(self, out_dir: str, window_ms: int, delay_ms: int):
        self.out_dir = out_dir.rstrip("/")
        self.window_ms = window_ms
        self.delay_ms = delay_ms

    def __call__(self, occurrences: DataFrame, epoch_id: int) -> None:
        spark = occurrences.sparkSession
        start = F.col("created_ms") - F.pmod("created_ms", F.lit(self.window_ms))
        counts = occurrences.groupBy("batch_id", start.alias("start_ms"), "url").agg(
            F.count("*").alias("n"), F.max("created_ms").alias("latest_ms")).persist()
        try:
            carried = read_epoch(spark, f"{self.out_dir}/latest", LATEST_SCHEMA, epoch_id - 1)
            latest = counts.select("batch_id", "latest_ms").union(carried).groupBy("batch_id").agg(
                F.max("latest_ms").alias("latest_ms"))
            earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per interval
            marks = latest.select("batch_id", (F.max("latest_ms").over(earlier) - self.delay_ms).alias("watermark"))
            end = F.col("start_ms") + self.window_ms
            kept = counts.join(marks, "batch_id").where(F.col("watermark").isNull() | (end > F.col("watermark")))
            write_slice(kept.groupBy(F.timestamp_millis("start_ms").alias("window_start"),
                                     F.timestamp_millis(end).alias("window_end"), "url").agg(F.sum("n").alias("mentions")),
                        f"{self.out_dir}/counts", "epoch", epoch_id)
            newest = latest.agg(F.max("batch_id")).first()[0]
            carry = latest.groupBy((F.col("batch_id") == F.lit(newest)).alias("newest")).agg(
                F.max("batch_id").alias("batch_id"), F.max("latest_ms").alias("latest_ms")).drop("newest")
            write_slice(carry, f"{self.out_dir}/latest", "epoch", epoch_id)
        finally:
            counts.unpersist()


def start_windowed_counts(
    feed: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    window_minutes: int = 10,
    delay_minutes: int = 60,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Mentions per link and event-time window, dropping occurrences that arrive too late.

    Event time is the post's ``timestamp_ms``. An occurrence is dropped if its
    window ended at or before the watermark of the 5-second interval it arrived in
    (:class:`WindowSink`). The result does not depend on how the input is cut into micro-batches.
    """
    parsed = parse_feed(feed, fields=("created_ms", *LINE_FIELDS)).where(F.col("created_ms").isNotNull())
    occ = link_occurrences(with_line(counted_posts(parsed)), keep=("received_at", "created_ms"))
    timed = occ.select(batch_id(F.col("received_at")).alias("batch_id"), "created_ms", "url")
    return _start(timed, WindowSink(out_dir, window_minutes * 60_000, delay_minutes * 60_000), checkpoint_dir, trigger)


def read_windowed_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "window_start timestamp, window_end timestamp, url string, mentions bigint"
    parts = read_slices(spark, f"{out_dir.rstrip('/')}/counts", schema, "epoch")
    return parts.groupBy("window_start", "window_end", "url").agg(F.sum("mentions").alias("mentions"))


# --- first delivery of each post -----------------------------------------------


def start_dedup(feed: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the first delivery of each post id (arrival time, then line id), however long ago it was.

    The first delivery of every id lives in the checkpointed state store. A
    repeated delivery writes the first one again, which the reader merges.
    """
    posts = parse_feed(feed, fields=("post_id",)).where((F.col("status") == F.lit(OK)) & F.col("post_id").isNotNull())
    firsts = posts.groupBy("post_id").agg(F.min(F.struct("received_at", "line_id")).alias("first"))
    return _start(firsts.select("post_id", "first.line_id", "first.received_at"), _slice_writer(out_dir), checkpoint_dir,
                  trigger, "update")


def read_first_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    log = read_slices(spark, out_dir, "post_id bigint, line_id bigint, received_at timestamp", "epoch")
    firsts = log.groupBy("post_id").agg(F.min(F.struct("received_at", "line_id")).alias("first"))
    return firsts.select("post_id", "first.line_id", "first.received_at")


# --- parse status and quarantine ----------------------------------------------


def start_status_counts(feed: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Running number of feed lines per parse status."""
    counts = parse_feed(feed, fields=()).groupBy("status").agg(F.count(F.lit(1)).alias("posts"))
    return _start(counts, _slice_writer(out_dir), checkpoint_dir, trigger, "update")


def read_status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    log = read_slices(spark, out_dir, "status string, posts bigint", "epoch")
    return latest_per_key(log, ["status"], "epoch").drop("epoch")


def start_quarantine(feed: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's rejected lines (raw value and reason) as that epoch's slice."""
    return _start(feed_rejects_of(parse_feed(feed, fields=())), _slice_writer(out_dir), checkpoint_dir, trigger)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "line_id bigint, received_at timestamp, reason string, value string"
    return read_slices(spark, out_dir, schema, "epoch").drop("epoch")


# --- server: received boards into persisted highlights ------------------------

HIGHLIGHT_SCHEMA = "url string, first_update_id bigint, first_received_at timestamp, first_position int, seen_order bigint"
REJECT_SCHEMA = "update_id bigint, received_at timestamp, reason string, body string"


class HighlightSink:
    """``foreachBatch`` function folding received payloads into the highlights table.

    Links already remembered by an earlier epoch are skipped with an
    anti-join; the new ones are numbered after all earlier highlights. Invalid
    payloads are set aside with their reason.
    """

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def __call__(self, updates: DataFrame, epoch_id: int) -> None:
        spark = updates.sparkSession
        updates = updates.persist()
        out = None
        try:
            write_slice(board_update_rejects_of(updates), f"{self.out_dir}/rejects", "epoch", epoch_id)
            # Every highlight up to the previous epoch, read by path (no listing).
            earlier = read_epoch(spark, f"{self.out_dir}/seen", "url string, seen_order bigint", epoch_id - 1)
            offset = earlier.agg(F.coalesce(F.max("seen_order"), F.lit(0)).alias("o")).first()["o"]
            links = received_links(updates)
            first = links.groupBy("url").agg(F.min(F.struct("received_at", "update_id", "position")).alias("f"))
            new = first.join(earlier.select("url"), "url", "left_anti").select(
                "url",
                F.col("f.update_id").alias("first_update_id"),
                F.col("f.received_at").alias("first_received_at"),
                F.col("f.position").alias("first_position"),
            )
            numbered = sequence_number(
                new, ["first_received_at", "first_update_id", "first_position"], day_of(F.col("first_received_at")), "local"
            )
            out = numbered.select(
                "url", "first_update_id", "first_received_at", "first_position",
                (F.col("local") + F.lit(int(offset))).cast("bigint").alias("seen_order"),
            )
            out = out.persist()
            write_slice(out, f"{self.out_dir}/highlights", "epoch", epoch_id)
            write_slice(earlier.unionByName(out.select("url", "seen_order")), f"{self.out_dir}/seen", "epoch", epoch_id)
        finally:
            if out is not None:
                out.unpersist()
            updates.unpersist()


def start_highlight_accumulation(updates: DataFrame, out_dir: str, checkpoint_dir: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Server job as a stream: remember every link received in a board payload."""
    return _start(updates, HighlightSink(out_dir), checkpoint_dir, trigger)


def read_stream_highlights(spark: SparkSession, out_dir: str) -> DataFrame:
    hl = read_slices(spark, f"{out_dir.rstrip('/')}/highlights", HIGHLIGHT_SCHEMA, "epoch").drop("epoch")
    return hl.orderBy("seen_order")


def read_board_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_slices(spark, f"{out_dir.rstrip('/')}/rejects", REJECT_SCHEMA, "epoch").drop("epoch")
