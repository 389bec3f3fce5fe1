"""Exact removal of byte strings that occur more than once, by sorting suffixes.

Not every suffix is sorted. Each window of the given length holds an anchor: the
group of ``GRAM`` bytes with the least hash. Equal windows have equal anchors, so only
suffixes that start at repeated anchors are sorted, and likewise the bytes
before each anchor, read backwards. What an anchor shares with its neighbours in both
orders settles nearly all windows around it. The few left open, where the
longest matches on either side may come from different places, are sorted
themselves, together with all windows that hold the same anchor at the same place.
Only whole windows count there, so a cryptographic digest stands for each.

Each task sorts its strings into runs, drops repeats within a run and sends the
runs front-coded, cut at common splitters. The tasks that get the parts merge them.

The texts are shuffled three times, so each is compressed once, before the first.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.runs import run_starts, whole_runs
from linkpulse.llm.sorted_runs import Run, decode, first_difference, front_code, merge, neighbours_shared, pack, unpack
from linkpulse.llm.staging import hashed_sample, hot_keys, join_beside_hot, staged
from linkpulse.llm.words import SLICE_BYTES, gram_hashes, raw_texts, text_slices

GRAM = 32
DIGEST = 20               # bytes; two different windows with one digest do not occur in practice
RUN_BYTES = 96 << 20      # memory of the strings sorted at once in a task, about
PART_STRINGS = 50_000     # strings merged at once, about
SAMPLE_TEXTS = 2_000      # texts, and strings of each, from which the splitters are taken
SAMPLE_STRINGS = 8


def gram_size(window: int) -> int:
    return min(GRAM, -(-window // 4))


Cut = Callable[[bytes, list[int]], Iterable[tuple[int, bytes]]]
_RANK_BITS = 31            # a place in a text fits in as many
_FOUND = "row bigint, mark bigint, shared int"


def _packed_texts(docs: DataFrame) -> DataFrame:
    """``row, doc_id, size, packed``: the texts numbered, each with its bytes compressed by itself."""
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            texts = rows.column("text").fill_null("").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("doc_id"), pa.array(map(len, texts), pa.int32()),
                 pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())], ["row", "doc_id", "size", "packed"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        compress, f"row bigint, doc_id {key}, size int, packed binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``SLICE_BYTES`` of text, or one longer text, with the bytes as ``text``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        first = run_starts(np.cumsum(batch.column("size").to_numpy(), dtype=np.int64) // SLICE_BYTES)
        for start, end in zip(first, [*first[1:], batch.num_rows]):
            rows = batch.slice(start, end - start)
            texts = [pa.decompress(p, n, "zstd", asbytes=True)
                     for p, n in zip(rows.column("packed").to_pylist(), rows.column("size").to_pylist())]
            yield rows.append_column("text", pa.array(texts, pa.binary()))
    pa.default_memory_pool().release_unused()  # the Python worker lives on after its task


def _rank(gram: int) -> int:
    """The first bits of a hash stored as a signed number; the least one in a window is its anchor."""
    return (gram & ((1 << 64) - 1)) >> _RANK_BITS


def _anchors(texts: DataFrame, window: int) -> DataFrame:
    """``row, at, gram``: where each anchor starts, and its hash."""
    gram = gram_size(window)
    span = window - gram + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _unpacked(batches):
            data, offsets = raw_texts(rows.column("text"))
            if len(data) < window:
                continue
            value = gram_hashes(data, gram)
            # The least rank and place over every span: of equal ranks the first one counts.
            bits = np.uint64(_RANK_BITS)
            key = np.full(-(-len(value) // span) * span, np.iinfo(np.uint64).max)
            key[:len(value)] = (value >> bits << bits) | np.arange(len(value), dtype=np.uint64)
            blocks = key.reshape(-1, span)
            since = np.minimum.accumulate(blocks, axis=1).ravel()
            until = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
            least = np.minimum(until[:len(value) - span + 1], since[span - 1:len(value)]) & np.uint64((1 << _RANK_BITS) - 1)
            at = least[run_starts(least)].astype(np.int64)
            doc = np.searchsorted(offsets, at, side="right") - 1
            inside = (at + gram <= offsets[doc + 1]) & (offsets[doc + 1] - offsets[doc] >= window)
            at, doc = at[inside], doc[inside]
            yield pa.RecordBatch.from_arrays(
                [rows.column("row").take(pa.array(doc)), pa.array((at - offsets[doc]).astype(np.int32)),
                 pa.array(value[at].view(np.int64))], ["row", "at", "gram"])

    return texts.mapInArrow(find, "row bigint, at int, gram bigint")


def _splitters(texts: DataFrame, marks: DataFrame, cut: Cut) -> list[bytes]:
    """Strings that cut the order of all strings into parts of similar size, from a bounded sample."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _unpacked(batches):
            for text, own in zip(rows.column("text").to_pylist(), rows.column("marks").to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array([s[:64] for _, s in cut(text, own)], pa.binary())], ["string"])

    some = hashed_sample(marks, F.col("row"), SAMPLE_TEXTS).select(
        "row", F.slice(F.shuffle("marks", F.lit(7)), 1, SAMPLE_STRINGS).alias("marks"))
    strings = sorted(r[0] for r in texts.join(F.broadcast(some), "row").mapInArrow(first, "string binary").collect())
    total = marks.agg(F.sum(F.size("marks"))).first()[0] or 0
    parts = min(len(strings), total // PART_STRINGS + int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return sorted({bytes(strings[i * len(strings) // parts]) for i in range(1, parts)})


class _Strings:
    """The strings of a run while it grows, each held once, and the rows that have met an equal string in it."""

    def __init__(self) -> None:
        self.first: dict[bytes, tuple[int, int] | None] = {}  # row and mark of a string that came once; else None
        self.met: list[tuple[int, int, int]] = []
        self.size = 0

    def add(self, string: bytes, row: int, mark: int) -> None:
        if string not in self.first:
            self.first[string] = row, mark
            self.size += len(string) + 200
            return
        before = self.first[string]
        if before is not None:
            self.met.append((*before, len(string)))
            self.first[string] = None
        self.met.append((row, mark, len(string)))
        self.size += 100

    def packed(self, splitters: list[bytes]) -> Iterator[dict]:
        """The run in order, cut at the splitters, and what needs no further search (parts below 0)."""
        met = np.array([m for m in self.met if m[0] >= 0], np.int64).reshape(-1, 3)
        if len(met):
            yield {"part": -1 - int(met[0, 0] % 4096), "n": len(met), "shared": pack(met[:, 2]), "lengths": b"", "tails": b"",
                   "rows": pack(met[:, 0]), "marks": pack(met[:, 1])}
        distinct = sorted(self.first)
        owners = np.array([self.first[s] or (-1, 0) for s in distinct], np.int64).reshape(-1, 2)
        shared = neighbours_shared(distinct)
        cuts = [0, *(bisect_left(distinct, s) for s in splitters), len(distinct)]
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                coded = front_code(Run(distinct[a:b], shared[a:b]))
                yield {"part": part, "n": b - a, **dict(zip(("shared", "lengths", "tails"), coded)),
                       "rows": pack(owners[a:b, 0]), "marks": pack(owners[a:b, 1])}


def longest_shared(texts: DataFrame, marks: DataFrame, cut: Cut) -> DataFrame:
    """``row, mark, shared``: how many first bytes each string shares with any other one.

    ``texts`` has ``row``, ``size`` and ``packed``, ``marks`` an array ``marks`` for each row, and
    ``cut(text, marks)`` gives the strings with their marks. A mark may come twice; the greater number counts.
    Strings with a mark below 0 are there for the others and get no row.
    """
    splitters = _splitters(texts, marks, cut)
    schema = pa.schema([("part", pa.int32()), ("n", pa.int32()), *[(c, pa.binary()) for c in ("shared", "lengths", "tails", "rows", "marks")]])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = _Strings()
        for rows in _unpacked(batches):
            for row, text, own in zip(*(rows.column(c).to_pylist() for c in ("row", "text", "marks"))):
                for mark, string in cut(text, own):
                    run.add(string, row if mark >= 0 else -1, mark)
                    if run.size > RUN_BYTES:
                        yield pa.RecordBatch.from_pylist(list(run.packed(splitters)), schema)
                        run = _Strings()
        if run.size:
            yield pa.RecordBatch.from_pylist(list(run.packed(splitters)), schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["part"]):
            parts = table.to_pylist()
            first = run_starts(table.column("part").to_numpy())
            for start, end in zip(first, [*first[1:], len(parts)]):
                packed = parts[start:end]
                if packed[0]["part"] < 0:
                    for run in packed:
                        own = [unpack(run[c], run["n"]) for c in ("rows", "marks", "shared")]
                        own[2] = own[2].astype(np.int32)
                        none = [pa.nulls(len(own[0]), t) for t in (pa.int32(), pa.binary())]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, own), *none], names)
                    continue
                runs = [decode(p["shared"], p["lengths"], p["tails"]) for p in packed]
                order = np.array(list(merge(runs)), np.int64)
                own = [np.concatenate([unpack(p[c], p["n"]) for p in packed]) for c in ("rows", "marks")]
                before = np.cumsum([0, *[len(r.strings) for r in runs]])
                row, mark = (c[before[order[:, 0]] + order[:, 1]] for c in own)
                best = np.maximum(order[:, 2], np.append(order[1:, 2], 0))
                edge = [None] * len(row)
                for i in (0, -1):
                    edge[i] = runs[order[i, 0]].strings[order[i, 1]]
                kept = np.flatnonzero((row >= 0) | [e is not None for e in edge])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[kept]), pa.array(mark[kept]), pa.array(best[kept].astype(np.int32)),
                     pa.array([packed[0]["part"]] * len(kept), pa.int32()), pa.array([edge[i] for i in kept], pa.binary())], names)

    names = ["row", "mark", "shared", "part", "edge"]
    # In order of the rows, a task that runs again forms the same runs.
    runs = texts.join(marks, "row").select("row", "size", "packed", "marks").sortWithinPartitions("row").mapInArrow(
        sort, "part int, n int, shared binary, lengths binary, tails binary, rows binary, marks binary")
    merged = staged(runs.repartition(len(splitters) + 1, "part").sortWithinPartitions("part")
                    .mapInArrow(join, f"{_FOUND}, part int, edge binary"), "merged_runs")
    # The last string of each part and the first of the next are neighbours, too: two strings for each part.
    edges = sorted(merged.where("edge is not null").select("part", "edge", "row", "mark").collect())
    across = [(r, m, first_difference(bytes(a.edge), bytes(b.edge)))
              for a, b in zip(edges, edges[1:]) if a.part != b.part for r, m in ((a.row, a.mark), (b.row, b.mark))]
    return merged.select("row", "mark", "shared").union(
        texts.sparkSession.createDataFrame(across, _FOUND)).where("row >= 0")


def _pairs(column: pa.Array) -> Iterator[tuple[list, list]]:
    """The two fields of each row's list of structs."""
    first, second = (field.to_pylist() for field in column.flatten().flatten())
    ends = np.cumsum(column.value_lengths().to_numpy()).tolist()
    for a, b in zip([0, *ends], ends):
        yield first[a:b], second[a:b]


def _joined(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same numbers as sorted intervals (ends included) that do not touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(intervals):
        if out and a <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def judge(found: Iterable[tuple[int, int]], grams: dict[int, int], window: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
    """Starts of repeated windows as intervals, and each window still open: its anchor, the offset in it, and its start.

    ``found`` holds marks (twice the anchor's place, plus 1 for the bytes before
    it) and shared lengths, ``grams`` the hash at each anchor's place.
    """
    after: dict[int, int] = {}
    before: dict[int, int] = {}
    for mark, shared in found:
        side = before if mark & 1 else after
        side[mark >> 1] = max(shared, side.get(mark >> 1, 0))
    gram = gram_size(window)
    sure, maybe = [], []
    for at, right in after.items():
        end, left = at + gram, before.get(at, 0)
        if right >= window:
            sure.append((at, at + right - window))
        if left >= window:
            sure.append((end - left, end - window))
        low, high = end - min(left, window), at + min(right - window, 0)
        if low <= high:
            maybe.append((low, high))
    sure = _joined(sure)
    places = sorted(grams)
    still, i = [], 0
    for a, b in _joined(maybe):
        while a <= b:
            while i < len(sure) and sure[i][1] < a:
                i += 1
            start, end = sure[i] if i < len(sure) else (b + 1, b)
            for at in range(a, min(start, b + 1)):
                inside = places[bisect_left(places, at):bisect_left(places, at + window - gram + 1)]
                anchor = min(inside, key=lambda p: (_rank(grams[p]), p))
                still.append((grams[anchor], anchor - at, at))
            a = max(a, end + 1) if start <= b else b + 1
    return sure, still


def remove_shared_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Drop every byte covered by a string of ``window`` bytes that also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Texts are
    UTF-8 bytes, and a null text is empty. All occurrences go, the first one too,
    whether they overlap or not, and strings are judged on the texts as given.
    Matches never run from one text into another. Ids may be null or repeated: each row stands for itself, so a
    text of ``window`` bytes or more that is given twice loses everything.

    Returns a row per row of ``docs``: ``doc_id``, ``kept`` (remaining bytes; a
    cut may fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed stretches).
    """
    gram = gram_size(window)
    texts = staged(_packed_texts(docs), "packed_texts", compression="zstd")
    long_texts = texts.where(F.col("size") >= window).select("row", "size", "packed")
    anchors = staged(_anchors(long_texts, window), "anchors", compression="zstd")
    times = staged(anchors.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1"), "repeated_grams")
    hot = hot_keys(times, "gram", "times", anchors.count())
    anchors = staged(join_beside_hot(anchors, times.select("gram"), "gram", hot).groupBy("row").agg(F.collect_list(F.struct("at", "gram")).alias("anchors")),
                     "repeated_anchors")
    reach = 2 * window - gram + 1  # as far as the next anchor, and a window on

    def around(text: bytes, places: list[int]) -> Iterator[tuple[int, bytes]]:
        for at in places:  # the two orders are kept apart by their first byte
            yield 2 * at, b">" + text[at:at + reach]
            yield 2 * at + 1, b"<" + text[max(0, at + gram - reach):at + gram][::-1]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, still = [], []
            for (marks, shared), (at, grams) in zip(_pairs(batch.column("found")), _pairs(batch.column("anchors"))):
                sure, rest = judge(zip(marks, shared), dict(zip(at, grams)), window)
                spans.append([{"start": a, "end": b + window} for a, b in sure])
                still.append([{"gram": g, "offset": o, "start": a} for g, o, a in rest])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(spans, types[0]), pa.array(still, types[1])],
                                             ["row", "spans", "open"])

    types = [pa.list_(pa.struct(fields)) for fields in (
        [("start", pa.int32()), ("end", pa.int32())], [("gram", pa.int64()), ("offset", pa.int32()), ("start", pa.int32())])]
    found = longest_shared(long_texts, anchors.select("row", F.col("anchors.at").alias("marks")), around)
    settled = staged(found.groupBy("row").agg(F.collect_list(F.struct("mark", F.col("shared") - 1)).alias("found")).join(anchors, "row")
                     .mapInArrow(settle, "row bigint, spans array<struct<start:int,end:int>>, open array<struct<gram:bigint,offset:int,start:int>>"),
                     "settled_windows")
    # An open window is compared with all windows that have the same anchor at the same place.
    offsets = settled.select(F.inline("open")).groupBy("gram").agg(F.collect_set("offset").alias("offsets"))
    alike = join_beside_hot(anchors.select("row", F.inline("anchors")), offsets, "gram", hot).groupBy("row").agg(
        F.array_distinct(F.flatten(F.collect_list(F.transform("offsets", lambda o: F.col("at") - o)))).alias("starts"))
    # Of those, windows known to be repeated only serve the others: their marks are below 0. The rest cannot be repeated.
    def known(start: Column) -> Column:
        return F.exists("spans", lambda s: (s["start"] <= start) & (start + window <= s["end"]))

    alike = alike.join(settled.select("row", "spans", F.col("open.start").alias("open")), "row").select("row", F.concat(
        "open", F.transform(F.filter("starts", known), lambda start: -1 - start)).alias("marks")).where(F.size("marks") > 0)

    def windows(text: bytes, marks: list[int]) -> Iterator[tuple[int, bytes]]:
        for mark in marks:
            at = mark if mark >= 0 else -1 - mark
            if at + window <= len(text):
                yield mark, blake2b(text[at:at + window], digest_size=DIGEST).digest()

    rest = longest_shared(long_texts, staged(alike, "open_windows"), windows)
    start = F.col("mark").cast("int")
    spans = settled.select("row", F.inline("spans")).union(
        rest.where(F.col("shared") == DIGEST).select("row", start, start + window)).groupBy("row").agg(
            F.collect_list(F.struct("start", "end")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _unpacked(batches):
            kept, facts = [], []
            for data, own in zip(rows.column("text").to_pylist(), rows.column("spans").to_pylist()):
                gone = _joined([(s["start"], s["end"] - 1) for s in own or []])
                edges = [0, *(e for a, b in gone for e in (a, b + 1)), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                facts.append((len(data), len(data) - len(kept[-1]), len(gone)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(kept, pa.binary()), *map(pa.array, zip(*facts))],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "row", "left").select("doc_id", "size", "packed", "spans").mapInArrow(
        keep, f"doc_id {key}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
