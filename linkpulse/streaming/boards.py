"""The counter as a stream: all-time link totals, a top-k board per 5-second
batch, persisted highlights and a published ``{"videos": [...]}`` payload.

Plan of one micro-batch:

1. ``(batch_id, url)`` occurrences are pre-counted inside each task
   (``mapInArrow``), so a hot link sends one row per task and batch through
   the shuffle instead of one per mention.
2. ``groupBy(url).applyInPandasWithState`` adds them to the link's all-time
   total kept in the checkpointed state store and emits the running total
   after each batch that mentions the link (the count history). Totals never
   expire; a restart resumes them from the checkpoint.
3. ``foreachBatch`` turns that history into a board for every finished
   interval with the exact prefix top-k. The newest interval may still get
   lines, so it is held back until a later one arrives or the input ends
   (:func:`finish_boards`). Each interval's board is thus final, written once
   and published once, however its lines are spread over micro-batches.
4. What is held back and the last board are kept in two slots that take turns.
   Boards and highlights are slices named by their first interval, which a
   replayed micro-batch replaces with the same content.

Lines that arrive after their interval was published count from the oldest
unpublished interval on.

A live job uses ``trigger(processingTime="5 seconds")``; a backlog is
replayed with ``availableNow`` in micro-batches of any size, with the same result.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from linkpulse.operators.links import board_history, board_payloads, first_appearance
from linkpulse.operators.parts import read_slices, write_slice
from linkpulse.operators.ranking import DEFAULT_K
from linkpulse.streaming.sources import BATCH_MARK

log = logging.getLogger(__name__)

Publisher = Callable[[int, str], None]

BOARD_SCHEMA = "batch_id bigint, rank int, url string, mentions bigint"
STATE_SCHEMA = "epoch bigint, published bigint, batch_id bigint, url string, mentions bigint"
HISTORY_SCHEMA = "batch_id bigint, url string, mentions bigint"
HIGHLIGHT_SCHEMA = "url string, first_batch bigint, first_rank int"


def _pre_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known = pa.Table.from_batches([batch]).drop_null()  # lines without a time belong to no interval
        counts = known.group_by(["url", "batch_id"], use_threads=False).aggregate([([], "count_all")])
        yield from counts.select(["url", "batch_id", "count_all"]).rename_columns(["url", "batch_id", "n"]).to_batches()


def _running_totals(key, pdfs: Iterator[pd.DataFrame], state):
    """A call per link and micro-batch, mostly with a row or two: plain numbers cost less there than pandas operations."""
    url = key[0]
    per_batch: Counter[int] = Counter()
    for pdf in pdfs:
        for batch, n in zip(pdf["batch_id"].tolist(), pdf["n"].tolist()):
            per_batch[batch] += n
    if not per_batch:
        return
    batches = sorted(per_batch)
    if url == BATCH_MARK:
        totals = pd.Series([None] * len(batches), dtype="Int64")
    else:
        before = state.get[0] if state.exists else 0
        totals = list(accumulate((per_batch[b] for b in batches), initial=before))[1:]
        state.update((totals[-1],))
    yield pd.DataFrame({"batch_id": batches, "url": url, "mentions": totals})


def link_history_stream(occurrences: DataFrame) -> DataFrame:
    """Streaming ``(batch_id, url, mentions)``: each link's running total after each batch
    that mentions it, plus ``BATCH_MARK`` rows (null mentions) for every batch with input."""
    pre = occurrences.select("url", "batch_id").mapInArrow(_pre_count, "url string, batch_id bigint, n bigint")
    return pre.groupBy("url").applyInPandasWithState(
        _running_totals,
        outputStructType="batch_id bigint, url string, mentions bigint",
        stateStructType="total bigint",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


class BoardSink:
    """``foreachBatch`` function that folds each micro-batch's history into boards."""

    def __init__(self, out_dir: str, k: int = DEFAULT_K, publish: Publisher | None = None,
                 on_publish_error: str = "log", label: str = "videos"):
        if on_publish_error not in ("log", "raise"):
            raise ValueError("on_publish_error must be 'log' or 'raise'")
        self.out_dir = out_dir.rstrip("/")
        self.k = k
        self.publish = publish
        self.on_publish_error = on_publish_error
        self.label = label

    def __call__(self, history: DataFrame, epoch_id: int) -> None:
        published, held = self._recall(history.sparkSession, epoch_id - 1)
        self._fold(held.unionByName(history.select(held.columns)), published, epoch_id, ended=False)

    def finish(self, spark: SparkSession) -> None:
        """Publish the interval still held back, now that the stream has ended."""
        epoch = self.last_epoch(spark)
        if epoch is not None:
            published, held = self._recall(spark, epoch)
            self._fold(held, published, epoch, ended=True)

    def last_epoch(self, spark: SparkSession) -> int | None:
        """The newest epoch whose boards are complete; None before the first one."""
        return self._states(spark).agg(F.max("epoch")).first()[0]

    def _states(self, spark: SparkSession) -> DataFrame:
        return read_slices(spark, f"{self.out_dir}/state", STATE_SCHEMA, "slot", "string")

    def _recall(self, spark: SparkSession, epoch: int) -> tuple[int, DataFrame]:
        """The last published interval and the history rows kept after ``epoch``."""
        if epoch < 0:
            return -1, spark.createDataFrame([], HISTORY_SCHEMA)
        states = self._states(spark)
        head = states.where(F.col("url").isNull() & (F.col("epoch") == epoch)).orderBy(F.desc("slot")).first()
        if head is None:
            raise RuntimeError(f"{self.out_dir}/state holds nothing of epoch {epoch}; the boards cannot go on from there")
        return head["published"], states.where(F.col("url").isNotNull() & (F.col("slot") == head["slot"])).select(
            "batch_id", "url", "mentions")

    def _fold(self, rows: DataFrame, published: int, epoch: int, ended: bool) -> None:
        """Publish all finished intervals of ``rows`` and keep the rest for the next epoch."""
        spark = rows.sparkSession
        rows = rows.persist()
        cached = [rows]
        try:
            first, last = rows.where(F.col("batch_id") > published).agg(F.min("batch_id"), F.max("batch_id")).first()
            if first is not None:
                # Totals only grow, so the greatest one of an interval is its last.
                rows = rows.groupBy(F.greatest("batch_id", F.lit(first)).alias("batch_id"), "url").agg(
                    F.max("mentions").alias("mentions")).persist()
                cached.append(rows)
                done = rows if ended else rows.where(F.col("batch_id") < last)
                newest = done.agg(F.max("batch_id")).first()[0]
                if newest is not None:
                    boards = self._publish(done, first, newest)
                    cached.append(boards)
                    published = newest
                    rows = rows.where(F.col("batch_id") > newest).unionByName(
                        boards.where(F.col("batch_id") == newest).select("batch_id", "url", "mentions"))
            head = spark.createDataFrame([(None, None, None)], HISTORY_SCHEMA)
            write_slice(head.unionByName(rows).select(F.lit(epoch).cast("bigint").alias("epoch"),
                                                      F.lit(published).cast("bigint").alias("published"), "*"),
                        f"{self.out_dir}/state", "slot", "ended" if ended else epoch % 2)
        finally:
            for frame in cached:
                frame.unpersist()

    def _publish(self, rows: DataFrame, first: int, last: int) -> DataFrame:
        """Write and publish the boards of the intervals from ``first`` to ``last``; returns them persisted."""
        marks = rows.select("batch_id").distinct()
        boards = board_history(rows.where(F.col("url") != BATCH_MARK), marks, self.k, bounds=(first, last)).persist()
        write_slice(boards, f"{self.out_dir}/boards", "since", first)
        earlier = read_slices(rows.sparkSession, f"{self.out_dir}/highlights", HIGHLIGHT_SCHEMA, "since").where(
            F.col("since") < first)
        new = first_appearance(boards).join(earlier.select("url"), "url", "left_anti").persist()
        if not new.isEmpty():
            write_slice(new, f"{self.out_dir}/highlights", "since", first)
        new.unpersist()
        if self.publish is not None:
            for row in board_payloads(boards, marks, self.label).orderBy("batch_id").toLocalIterator():
                try:
                    self.publish(int(row["batch_id"]), row["payload"])
                except Exception:
                    if self.on_publish_error == "raise":
                        raise
                    log.exception("publishing the board of batch %s failed; counting goes on", row["batch_id"])
        return boards


def start_board_stream(
    occurrences: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    k: int = DEFAULT_K,
    publish: Publisher | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    on_publish_error: str = "log",
) -> StreamingQuery:
    """Start the board stream over streaming ``(batch_id, url)`` occurrences.

    ``trigger`` defaults to ``{"processingTime": "5 seconds"}``; pass
    ``{"availableNow": True}`` to replay a backlog and stop, then call
    :func:`finish_boards` if no more input will come. ``publish``
    receives each batch's id and ``{"videos": [...]}`` payload; a failing call
    is logged and counting goes on, or fails the micro-batch (to be retried
    from the checkpoint) with ``on_publish_error="raise"``. Table writes
    always fail the micro-batch on error.
    """
    writer = (
        link_history_stream(occurrences)
        .writeStream.foreachBatch(BoardSink(out_dir, k, publish, on_publish_error))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def finish_boards(spark: SparkSession, out_dir: str, k: int = DEFAULT_K, publish: Publisher | None = None,
                  on_publish_error: str = "log") -> None:
    """Publish the newest interval, which a board stream holds back, after the stream has stopped for want of input.

    A stream that later starts again from its checkpoint goes on from there.
    """
    BoardSink(out_dir, k, publish, on_publish_error).finish(spark)


def read_boards(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every published interval's board: ``batch_id, rank, url, mentions``."""
    return read_slices(spark, f"{out_dir.rstrip('/')}/boards", BOARD_SCHEMA, "since").drop("since")


def read_highlights(spark: SparkSession, out_dir: str) -> DataFrame:
    """The persisted highlights, in first-seen order: ``url, first_batch, first_rank``."""
    hl = read_slices(spark, f"{out_dir.rstrip('/')}/highlights", HIGHLIGHT_SCHEMA, "since").drop("since")
    return hl.orderBy("first_batch", "first_rank")
