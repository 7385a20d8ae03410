"""Remove passages that an earlier document already has, by ranking a sample of its windows.

A suffix array sorts text positions by ever longer prefixes: positions are
ranked, then pairs of ranks at growing offsets are ranked, and those that have
become unique drop out. Doing so for every byte would shuffle many times the
corpus, so only sampled positions are ranked, and only up to ``length`` bytes:

1. Every window of ``length`` bytes has an anchor, its 16-byte string with the
   smallest hash. Equal windows have their anchor at the same place, and
   neighbouring windows mostly share one, so a run of about 18 windows needs one row.
2. Runs with the same anchor meet and are ranked by all their bytes (pairs of ranks at the run's
   two ends). A run that an earlier document has too is removed as a whole.
3. Where different runs share their anchor and the bytes on one side of it, a part of them may be
   equal: a passage starts or ends there. Up to nine neighbouring windows share a core. One row
   carries the core's rank and the eight bytes on either side of it, and so stands for them all:
   each window is the core and eight of these bytes. Only one copy of each run takes part.

The result is the same as comparing every window with every other. Rows are
keyed by content, and no text is held by more than its own task. Each step sends one
row for a run, or the texts once, whatever the size of the corpus, and Spark drops a
step's shuffle files when its result is stored, so disk use grows with the texts and no faster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vellum.llm import bitmaps
from vellum.session import run_folder

ANCHOR = 16
PIECE = 1 << 18
PLACE_BITS = 20
REACH = 8  # bytes on either side of a core; REACH + 1 windows share it
HALF_BITS = 16  # of the rank of the bytes on one side of an anchor
FILTER_BITS = range(27, 30)  # 16 to 64 MB
M1, M2, M3 = (np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD))


def _mix(*ranks: np.ndarray) -> np.ndarray:
    """The rank of several ranks side by side: a 64-bit hash of them in order."""
    out = ranks[0] * M1
    for rank in ranks[1:]:
        out ^= out >> np.uint64(32)
        out = (out + rank) * M2
    out ^= out >> np.uint64(29)
    out *= M3
    return out ^ (out >> np.uint64(32))


class Runs:
    """Runs of windows with a common anchor in several texts laid end to end."""

    def __init__(self, data: bytes, length: int):
        n = len(data)
        padded = np.frombuffer(data + bytes(ANCHOR + 8), np.uint8)
        words = np.empty(n + 8, np.uint64)
        for shift in range(8):
            part = padded[shift : shift + (n + 8 - shift + 7) // 8 * 8]
            words[shift::8] = part[: len(part) // 8 * 8].view(np.uint64)[: len(words[shift::8])]
        self.words = words  # the 8 bytes from each position on
        self.ranks = _mix(words[:n], words[8:])  # of the ANCHOR bytes from each position on
        self.length = length
        self.bins = np.arange(0, length - ANCHOR + 1, REACH + 1)  # nearest distance to the anchor of the windows that share a core
        self.upper = len(self.bins) // 2  # windows of these bins have more bytes before the anchor, those of the others after it

    def find(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """All runs of the texts from ``starts`` to ``ends``."""
        n, length = len(self.ranks), self.length
        span = length - ANCHOR + 1  # anchors to choose from in a window
        low = (self.ranks >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(n, dtype=np.uint64)
        width = 1
        while width * 2 <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if span > width:
            low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
        last = np.repeat(ends - length, ends - starts)
        windows = np.flatnonzero(np.arange(n) <= last)
        anchors = (low[windows] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        new = np.flatnonzero(np.diff(anchors, prepend=-1))
        self.take(windows[new], np.diff(np.append(new, len(windows))), anchors[new], np.searchsorted(ends, windows[new], side="right"))

    def take(self, first: np.ndarray, count: np.ndarray, anchor: np.ndarray, text: np.ndarray) -> None:
        """Runs that are known: first window, number of windows, place of the anchor, number of the text."""
        self.first, self.count, self.anchor, self.text = first, count, anchor, text

    def keys(self) -> np.ndarray:
        """Ranks of the anchor (high 32 bits) and of the bytes before and after it. Every window holds the
        anchor and the bytes before or after it, so runs that differ in both have no window in common."""
        before = min(self.bins[self.upper], ANCHOR)
        after = min(self.length - ANCHOR - self.bins[self.upper] + 1, ANCHOR)
        left = self.ranks[np.maximum(self.anchor - before, 0)] >> np.uint64(64 - HALF_BITS)
        right = self.ranks[np.minimum(self.anchor + after, len(self.ranks) - 1)] >> np.uint64(64 - HALF_BITS)
        anchor = self.ranks[self.anchor] >> np.uint64(2 * HALF_BITS) << np.uint64(2 * HALF_BITS)
        return (anchor | left << np.uint64(HALF_BITS) | right).view(np.int64)

    def windows(self, at: np.ndarray) -> np.ndarray:
        """Ranks of whole windows."""
        steps = [*range(0, self.length - ANCHOR, ANCHOR), self.length - ANCHOR]
        return _mix(*(self.ranks[at + s] for s in steps))

    def contents(self) -> np.ndarray:
        """Ranks of whole runs: their first and last window cover them."""
        last = self.first + self.count - 1
        return _mix(self.windows(self.first), self.windows(last), self.count.astype(np.uint64)).view(np.int64)

    def cores(self) -> tuple[np.ndarray, np.ndarray]:
        """For each run and bin of windows by their distance to the anchor: the rank of the bytes that all
        windows of the bin share, and the windows that the run has, one bit each from the left."""
        nearest = (self.anchor - self.first - self.count + 1)[:, None]
        furthest = (self.anchor - self.first)[:, None]
        low, high = self.bins, self.bins + REACH
        left, right = high - np.minimum(furthest, high), high - np.maximum(nearest, low)
        has = np.where(left <= right, (2 << np.maximum(right, 0)) - (1 << np.minimum(left, REACH)), 0)
        at = np.where(has > 0, self.anchor[:, None] - low, 0)
        size = self.length - REACH
        steps = (*range(0, size - ANCHOR, ANCHOR), size - ANCHOR)
        return _mix(*(self.ranks[np.minimum(at + s, len(self.ranks) - 1)] for s in steps)).view(np.int64), has

    def sides(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes before and after the cores of bins whose leftmost window is at ``start``, which may lie before the text."""
        missing = np.maximum(-start, 0).astype(np.uint64) * np.uint64(8)
        before = self.words[np.maximum(start, 0)] << missing
        return before.view(np.int64), self.words[start + self.length].view(np.int64)


def _text_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[Runs, np.ndarray, np.ndarray]]:
    """(runs, doc_id of each text, place of each text's piece in its document) for texts laid end to end in pieces.

    A third column lists the runs to take, as ``_place`` gives them with two bits for the halves; else all are found.
    """
    ids, offsets, parts, listed, size = [], [], [], [], 0

    def laid() -> tuple[Runs, np.ndarray, np.ndarray]:
        ends = np.cumsum([len(p) for p in parts])
        starts = np.concatenate(([0], ends[:-1]))
        runs, places = Runs(b"".join(parts), length), np.array(offsets, np.int64) - starts
        if listed:
            text, known = np.repeat(np.arange(len(parts)), [len(x) for x in listed]), np.concatenate(listed)
            code, before = np.divmod(known >> 2, 1 << length.bit_length())
            first = code // length - places[text]
            runs.take(first, code % length + 1, first + before, text)
            runs.halves = known & 3
        else:
            runs.find(starts, ends)
        return runs, np.array(ids, np.int64), places

    for batch in batches:
        known = batch.column(2) if batch.num_columns > 2 else None
        for row, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()))):
            data = text.as_py() or b""
            if doc_id is None:
                continue
            if known is not None:
                codes = np.sort(known[row].values.to_numpy())  # by place
                code = codes >> 2 + length.bit_length()
                first = code // length
                inside = first + code % length + length <= len(data)  # rows with one doc_id may have texts of other lengths
                codes, first = codes[inside], first[inside]
            for at in range(0, max(len(data) - length + 1, 0), PIECE):
                part = data[at : at + PIECE + length - 1]  # each window lies in one piece
                if known is not None:
                    listed.append(codes[slice(*np.searchsorted(first, (at, at + PIECE)))])
                ids.append(doc_id)
                offsets.append(at)
                parts.append(part)
                size += len(part)
                if size >= PIECE:
                    yield laid()
                    ids, offsets, parts, listed, size = [], [], [], [], 0
    if parts:
        yield laid()


@contextmanager
def _lean(spark: SparkSession, rows: int = 500):
    """Hand texts to Python a few at a time, as Spark's default of 10,000 whole texts weighs on both sides,
    and let Spark drop the shuffle files of each query when it ends, so those of all steps don't add up."""
    size, clean = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = {size: spark.conf.get(size), clean: spark.conf.get(clean, "false")}
    spark.conf.set(size, min(int(before[size]), rows) if int(before[size]) > 0 else rows)
    spark.conf.set(clean, "true")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _so_far(*keys: str) -> WindowSpec:
    """Rows with the same keys up to the current one, by doc_id; a common key needs no group held in memory."""
    return Window.partitionBy(*keys).orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _place(start: np.ndarray, runs: Runs) -> np.ndarray:
    """Where runs are: start * length + windows - 1, then the distance from the first window to the anchor."""
    return (start * runs.length + runs.count - 1 << runs.length.bit_length()) + runs.anchor - runs.first


def _differ(*keys: str) -> Column:
    """Whether runs with the same keys have different contents."""
    same = Window.partitionBy(*keys)
    return F.min("content").over(same) < F.max("content").over(same)


def _texts_with(texts: DataFrame, lists: DataFrame, bitmap_bits: int) -> tuple[DataFrame, DataFrame]:
    """Texts whose doc_id may be in ``lists``, to be joined with them, and the others, which need no shuffle."""
    listed = texts.sparkSession.sparkContext.broadcast(bitmaps.build(lists, F.xxhash64("doc_id"), bitmap_bits))

    def pick(found: bool) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(bitmaps.holds(listed.value, batch.column(0).to_numpy()) == found)).select([1, 2])

        return texts.select(F.coalesce(F.xxhash64("doc_id"), F.lit(0)).alias("key"), "doc_id", "text").mapInArrow(
            scan, "doc_id long, text string"
        )

    return pick(True), pick(False)


def repeated_ranges(texts: DataFrame, length: int, bitmap_bits: int) -> DataFrame:
    """(doc_id, code): runs of windows that an earlier document has; code is start * length + windows - 1."""
    spark = texts.sparkSession
    folder = run_folder(spark, "repeats")

    def all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, ids, offsets in _text_runs(batches, length):
            place = _place(runs.first + offsets[runs.text], runs)
            yield _batch(key=runs.keys(), content=runs.contents(), doc_id=ids[runs.text], place=place)

    anchor = F.shiftright("key", 2 * HALF_BITS)
    half = F.lit((1 << HALF_BITS) - 1).cast("long")
    runs = texts.mapInArrow(all_runs, "key long, content long, doc_id long, place long").repartition(anchor)
    runs = runs.withColumn("anchor", anchor)
    met = Window.partitionBy("anchor").orderBy("content", "doc_id")
    so_far, whole = (met.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, Window.unboundedFollowing))
    newest = F.bitwise_not("doc_id")  # falls as doc_id grows; contents come in order, so the greatest so far is the row's own
    runs = runs.withColumns({
        "repeated": F.max(F.struct("content", newest.alias("newest"))).over(so_far)["newest"] > newest,
        "others": F.first("content").over(whole) < F.last("content").over(whole),
    }).where("repeated or others")
    runs = runs.withColumns({
        "before": F.shiftright("key", HALF_BITS).bitwiseAND(half), "after": F.col("key").bitwiseAND(half),
    })
    halves = F.when(_differ("anchor", "after"), 1).otherwise(0) + F.when(_differ("anchor", "before"), 2).otherwise(0)
    runs.select("doc_id", "place", F.when(F.col("repeated"), 0).otherwise(halves).alias("halves"), "repeated").where(
        "repeated or halves > 0"
    ).select("doc_id", F.shiftleft("place", 2).bitwiseOR(F.col("halves").cast("long")).alias("known")).write.parquet(f"{folder}/runs")
    known = spark.read.schema("doc_id long, known long").parquet(f"{folder}/runs")
    whole_runs = known.where("known & 3 = 0").select("doc_id", F.shiftright("known", 2 + length.bit_length()).alias("code"))
    # one copy of each run is left, to be compared with the runs that differ from it around the same anchor
    partial = known.where("known & 3 > 0")
    lists = partial.groupBy("doc_id").agg(F.array_distinct(F.collect_list("known")).alias("known"))

    def edge_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, ids, offsets in _text_runs(batches, length):
            ranks, has = runs.cores()
            shared = 1 + (np.arange(len(runs.bins)) >= runs.upper)  # the half that windows of a bin must share
            run, bin_ = np.nonzero((has > 0) & (runs.halves[:, None] & shared > 0))
            start, text = runs.anchor[run] - runs.bins[bin_] - REACH, runs.text[run]
            before, after = runs.sides(start)
            place = (start + offsets[text] + REACH << REACH + 1) + has[run, bin_]
            yield _batch(core=ranks[run, bin_], before=before, after=after, doc_id=ids[text], place=place)

    at_edge = _texts_with(texts, partial, bitmap_bits)[0].join(lists, "doc_id").select("doc_id", "text", "known")
    bins = at_edge.mapInArrow(edge_bins, "core long, before long, after long, doc_id long, place long").repartition("core")
    bins = bins.withColumn("gone", F.lit(0).cast("long"))
    for number in range(REACH + 1):  # the bins' windows from the left; all are compared where the core's rows lie
        left = F.shiftrightunsigned("before", 8 * number) if number < REACH else F.lit(0).cast("long")
        right = F.shiftleft("after", 64 - 8 * number) if number else F.lit(0).cast("long")
        bit = F.lit(1 << number).cast("long")
        own = F.when(F.col("place").bitwiseAND(bit) > 0, F.col("doc_id"))
        repeated = F.min(own).over(_so_far("core", "beside")) < own
        bins = bins.withColumn("beside", left.bitwiseOR(right)).withColumn(
            "gone", F.col("gone").bitwiseOR(F.when(repeated, bit).otherwise(F.lit(0).cast("long")))
        )
    start = F.shiftright("place", REACH + 1) - REACH

    def span(number: int) -> Column:
        """Code of the repeated windows from ``number`` on, if a run of them starts there."""
        rest = F.shiftright("gone", number)
        windows = F.bit_count(rest.bitwiseAND(F.bitwise_not(rest + 1)))
        before = F.shiftright("gone", number - 1).bitwiseAND(F.lit(1)) if number else F.lit(0)
        return F.when((windows > 0) & (before == 0), (start + number) * length + windows - 1)

    single = bins.where("gone > 0").select("doc_id", F.explode(F.array_compact(F.array(*map(span, range(REACH + 1))))).alias("code"))
    return whole_runs.unionByName(single)


def filter_bits(n_bytes: int) -> int:
    """Size of the filters for ``n_bytes`` of text, about a bit for every 8 bytes: a full filter would spare nothing."""
    return min(max((n_bytes // 8).bit_length(), FILTER_BITS[0]), FILTER_BITS[-1])


def remove_repeats(documents: DataFrame, length: int = 50, bitmap_bits: int | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document, as UTF-8 bytes; a null text counts as empty.

    A byte is removed when a string of ``length`` bytes that covers it also starts in a document
    with a smaller doc_id. Strings are those of the input, overlaps count, and no string crosses
    documents. Repeated rows of one doc_id never remove each other. ``length`` is 32 or more.
    Filters of 2 ** ``bitmap_bits`` bits spare texts that share nothing; by default they grow with the texts.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if bitmap_bits is None:
        bitmap_bits = filter_bits(texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0)
    stored = f"{run_folder(spark, 'repeats')}/ranges"
    with _lean(spark):
        repeated_ranges(texts, length, bitmap_bits).groupBy("doc_id").agg(
            F.sort_array(F.collect_list("code")).alias("codes")
        ).write.parquet(stored)
        ranges = spark.read.schema("doc_id long, codes array<long>").parquet(stored)
        touched, untouched = _texts_with(texts, ranges, bitmap_bits)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, codes in zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                data = text.as_py() or b""
                parts, at, gone, runs = [], 0, 0, 0
                for code in codes or ():
                    start, more = divmod(code, length)
                    end = start + more + length
                    if start > at or not runs:
                        parts.append(data[at:start])
                        runs += 1
                        at = start
                    gone += max(end - at, 0)
                    at = max(at, end)
                parts.append(data[at:])
                sizes.append(len(data))
                removed.append(gone)
                spans.append(runs)
                kept.append(b"".join(parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    changed = touched.join(ranges, "doc_id", "left").select("doc_id", "text", "codes").mapInArrow(cut, schema)
    whole = F.coalesce("text", F.lit("")).cast("binary")
    none = F.lit(0).cast("long")
    same = untouched.select(
        "doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), whole.alias("kept")
    )
    return changed.unionByName(same)
