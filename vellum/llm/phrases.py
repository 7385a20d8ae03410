"""Mine phrases whose words belong together, per language, with exact counts.

A phrase can only be frequent if the phrases inside it are (the Apriori rule),
so candidates are found word by word: tasks hash the phrases whose two shorter
parts passed, Spark sums the hashes' counts, and a filter of the frequent
hashes decides what the next length looks at. Hashes only choose candidates:
two phrases that share one make a candidate too many, never a wrong count.

Candidates are then counted exactly, in one pass over the texts. The most frequent
of them, up to ``shard_bytes``, become a double-array trie over bytes, broadcast
to the tasks: byte b leads from state s to ``base[s] + b`` if ``check`` names s
there. Numpy moves the states of all word starts of a block of text forward
together, one byte a step, and counts the states that end a candidate. What the
trie does not hold is counted block by block, added up within the task and sent as
text. Spark sums the counts of all tasks, so neither the trie nor the number of passes grows with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm import bitmaps
from vellum.session import run_folder

MARK = b"\xff"  # ends a piece; no UTF-8 text holds this byte
LANG_END = b"\xfe"  # nor this one, which parts a language from a phrase in the tries
BREAKS = b".,;:!?\n\v\f\r"
FOLD = bytes(MARK[0] if b in BREAKS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
FILTER_BITS = 28  # at most 32 MB a filter; a larger corpus fills it up, which lets more candidates pass
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
WIDE = 8
KEY_BYTES = 32  # longer phrases, language included, stay out of the trie
PARTS_A_TASK = 8


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, bytes]]:
    """(language, text): about ``size`` bytes of folded text in one language, cut between pieces.

    Words are parted by single spaces and each piece ends with ``MARK``.
    """
    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            text = text.translate(FOLD)
            while b"  " in text:
                text = text.replace(b"  ", b" ")
            start = 0
            while len(text) - start > size:
                end = text.rfind(MARK, start, start + size) + 1 or text.find(MARK, start + size) + 1 or len(text)
                yield lang, text[start:end] + MARK
                start = end
            waiting.setdefault(lang, []).append(text[start:])
            sizes[lang] = sizes.get(lang, 0) + len(text) - start
            if sizes[lang] > size:
                yield lang, MARK.join(waiting.pop(lang)) + MARK
                sizes[lang] = 0
        for lang, texts in waiting.items():
            yield lang, MARK.join(texts) + MARK


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


class _Words:
    """Where the words of a block start and end, and hashes of its phrases."""

    def __init__(self, lang: str, block: bytes):
        text = np.frombuffer(block, np.uint8)
        gap = (text == 32) | (text == MARK[0])
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        self.start, self.end = edges[::2], edges[1::2]
        pieces = np.flatnonzero(text == MARK[0])
        piece = np.searchsorted(pieces, self.start)
        self.joined = piece[:-1] == piece[1:]
        # sums of byte * FACTOR^position, shifted back to each word's start, are the words' hashes
        powers = np.full(len(text) + 1, FACTOR, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text + np.uint64(1)) * powers[:-1], out=sums[1:])
        powers.fill(INVERSE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        seed = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
        self.hashes = _mixed((sums[self.end] - sums[self.start]) * powers[self.start] ^ np.uint64(seed))

    def phrases(self, filters: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(first word, hash) of phrases of 1, 2, ... words; each length keeps to phrases whose parts pass ``filters``."""
        at, keys = np.arange(len(self.start)), self.hashes
        yield at, keys.view(np.int64)
        for longer, known in enumerate(filters, 1):
            passed = bitmaps.holds(known, keys.view(np.int64))
            alive = np.zeros(len(self.start), bool)
            alive[at[passed]] = True
            before = np.zeros(len(self.start), np.uint64)
            before[at] = keys
            at = np.flatnonzero(alive[:-1] & alive[1:] & self.joined)
            at = at[at + longer < len(self.start)]
            keys = _mixed(before[at] * np.uint64(FACTOR) + self.hashes[at + longer])
            yield at, keys.view(np.int64)


class Trie:
    """A double-array trie of byte strings: ``number[s]`` is the string that ends in state s, or -1."""

    def __init__(self, strings: Sequence[bytes]):
        text = np.frombuffer(b"".join(strings), np.uint8)
        size = np.array([len(s) for s in strings], np.int64)
        start = np.cumsum(size) - size
        self.base = np.zeros(1024, np.int32)
        self.check = np.full(1024, -1, np.int32)
        self.check[0] = -2  # the root's own place
        self.used = 1
        state = np.zeros(len(strings), np.int64)
        draw = np.random.default_rng(0)
        for depth in range(size.max(initial=0)):
            going = np.flatnonzero(size > depth)
            byte = text[start[going] + depth]
            self._place(np.unique(state[going] << 8 | byte), draw)
            state[going] = self.base[state[going]] + byte
        self.number = np.full(len(self.base), -1, np.int32)
        self.number[state] = np.arange(len(strings))

    def _place(self, edges: np.ndarray, draw: np.random.Generator) -> None:
        """Find each parent of ``edges`` (state and byte) a base whose places are free for all its bytes."""
        self.used += len(edges)
        parents, count = np.unique(edges >> 8, return_counts=True)
        wide = parents[count >= WIDE]  # these get 256 new places each, whose gaps others fill
        self.base[wide] = len(self.base) + 256 * np.arange(len(wide))
        self._grow(max(len(self.base) + 256 * (len(wide) + 1), 3 * self.used + 512))
        settled = np.repeat(count >= WIDE, count)
        while len(edges):
            places = self.base[edges[settled] >> 8] + (edges[settled] & 255)
            self.check[places] = edges[settled] >> 8
            edges = edges[~settled]
            if not len(edges):
                break
            parents, first, count = np.unique(edges >> 8, return_index=True, return_counts=True)
            base = np.repeat(draw.integers(1, len(self.base) - 256, len(parents)), count)
            places = base + (edges & 255)
            won = np.zeros(len(edges), bool)
            won[np.unique(places, return_index=True)[1]] = True  # two parents may want one place
            settled = np.repeat(np.logical_and.reduceat(won & (self.check[places] == -1), first), count)
            self.base[edges[settled] >> 8] = base[settled]

    def _grow(self, size: int) -> None:
        more = max(size - len(self.base), 0)
        self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
        self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])

    def after(self, string: bytes) -> int:
        """The state that ``string`` leads to, or -1."""
        state = 0
        for byte in string:
            following = int(self.base[state]) + byte
            if self.check[following] != state:
                return -1
            state = following
        return state

    def count(self, text: np.ndarray, start: np.ndarray, gap: np.ndarray, root: int) -> tuple[np.ndarray, ...]:
        """(number of a string, words in it less one, index in ``start``) wherever one begins there and ends at a gap."""
        at, state, word = start, np.full(len(start), root, np.int64), np.arange(len(start))
        longer, found = np.zeros(len(start), np.int64), [np.zeros((3, 0), np.int64)]
        while len(at):
            state_next = self.base[state] + text[at]
            kept = self.check[state_next] == state
            at, state, word, longer = at[kept] + 1, state_next[kept], word[kept], longer[kept]
            ended = np.flatnonzero(gap[at])
            number = self.number[state[ended]]
            found.append(np.stack([number, longer[ended], word[ended]])[:, number >= 0])
            longer[ended] += 1
        return tuple(np.concatenate(found, axis=1))


def _frequent_hashes(texts: DataFrame, filters: Broadcast, least: int, block_bytes: int) -> DataFrame:
    """Hashes (key, n) that phrases one word longer than the last filter's share at least ``least`` times."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches, block_bytes):
            *_, (_, keys) = _Words(lang, block).phrases(filters.value)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(keys, return_counts=True)], ["key", "n"])

    counted = texts.mapInArrow(hashes, "key long, n long").groupBy("key")
    return counted.agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _cut_out(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.StringArray:
    """The parts of UTF-8 ``text`` from each ``start`` to its ``end``."""
    offsets = np.zeros(len(start) + 1, np.int32)
    np.cumsum(end - start, out=offsets[1:])
    parts = text[np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(parts))


def _tally(block: bytes, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """(phrases, counts): the phrases from ``start`` to ``end``, those with one hash together if all their bytes are equal."""
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    size, like = end - start, start[first][group]
    same = size == (end - start)[first][group]
    eight = np.ndarray(len(block) + 1, "<u8", block + bytes(8), strides=(1,))  # the 8 bytes from each position on
    left, at = np.flatnonzero(same), 0
    while len(left):
        spare = np.maximum(8 - (size[left] - at), 0).astype(np.uint64) * np.uint64(8)
        equal = (eight[start[left] + at] ^ eight[like[left] + at]) << spare == 0
        same[left[~equal]] = False
        at += 8
        left = left[equal & (size[left] > at)]
    apart = np.flatnonzero(~same)  # counted one by one
    shown = np.concatenate([first, apart])
    counts = np.concatenate([np.bincount(group[same], minlength=len(first)), np.ones(len(apart), np.int64)])
    return _cut_out(np.frombuffer(block, np.uint8), start[shown], end[shown]), counts


def _added_up(parts: Iterator[tuple[str, pa.Array, np.ndarray]], most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n) of ``parts``, equal phrases added up; a language's sums leave when it has over ``most`` of them."""
    sums: dict[str, pa.Table] = {}
    waiting: dict[str, list[pa.Table]] = {}

    def add_up(lang: str) -> None:
        parts = pa.concat_tables([*([sums[lang]] if lang in sums else []), *waiting.pop(lang)])
        sums[lang] = parts.group_by("phrase", use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def leave(lang: str) -> list[pa.RecordBatch]:
        out = sums.pop(lang)
        return out.add_column(0, "lang", pa.repeat(pa.scalar(lang, pa.string()), len(out))).to_batches(1 << 16)

    for lang, phrases, counts in parts:
        waiting.setdefault(lang, []).append(pa.table({"phrase": phrases, "n": pa.array(counts, pa.int64())}))
        if sum(map(len, waiting[lang])) > max(len(sums.get(lang, ())), most // 8):  # each sum is gone over a few times only
            add_up(lang)
            if len(sums[lang]) > most:
                yield from leave(lang)
    for lang in list(waiting):
        add_up(lang)
    for lang in list(sums):
        yield from leave(lang)


def _named(texts: DataFrame, filters: Broadcast, block_bytes: int) -> DataFrame:
    """The distinct phrases (lang, phrase) whose hashes pass ``filters``, which are by number of words."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.zeros(0, np.int64)
        for lang, block in _blocks(batches, block_bytes):
            words, text = _Words(lang, block), np.frombuffer(block, np.uint8)
            for longer, ((at, keys), known) in enumerate(zip(words.phrases(filters.value), filters.value)):
                passed = bitmaps.holds(known, keys)
                at, (keys, first) = at[passed], np.unique(keys[passed], return_index=True)
                new = ~np.isin(keys, told)
                told = np.concatenate([told, keys[new]])
                at = at[first[new]]
                phrases = _cut_out(text, words.start[at], words.end[at + longer])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), phrases], ["lang", "phrase"])

    return texts.mapInArrow(names, "lang string, phrase string").distinct()


def count_phrases(
    documents: DataFrame, longest: int = 4, least: int = 30, shard_bytes: int = 1 << 22, block_bytes: int = 1 << 22
) -> DataFrame:
    """(lang, phrase, words, n): every phrase of up to ``longest`` words that occurs ``least`` times or more in its language.

    Letters A-Z are lower-cased. Texts are split at . , ; : ! ? and line breaks
    into pieces, and these at blanks into words; phrases keep to a piece, and
    overlapping ones all count. A null language is ``und``; null texts are empty.
    Tasks work through blocks of about ``block_bytes``; a longer piece stays whole.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "phrases")
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")
    ).where("text is not null")
    filters: list[np.ndarray] = []
    levels: list[DataFrame] = []
    total = 0
    for words in range(1, longest + 1):
        with_shorter = spark.sparkContext.broadcast(filters)
        _frequent_hashes(texts, with_shorter, least, block_bytes).write.parquet(f"{folder}/hashes{words}")
        with_shorter.destroy()
        levels.append(spark.read.schema("key long, n long").parquet(f"{folder}/hashes{words}"))
        size = levels[-1].count()
        total += size
        filters.append(bitmaps.build(levels[-1], F.col("key"), min(max((128 * size).bit_length(), 16), FILTER_BITS)))

    room = shard_bytes // KEY_BYTES
    often = 0
    if total > room:
        share = F.percentile_approx("n", 1 - room / total, 100_000)
        often = reduce(DataFrame.unionByName, levels).agg(share).first()[0]
    bits = max((128 * room).bit_length(), 16)
    common = spark.sparkContext.broadcast([bitmaps.build(level.where(F.col("n") > often), F.col("key"), bits) for level in levels])
    short = F.octet_length("phrase") + F.octet_length("lang") < KEY_BYTES
    held = _named(texts, common, block_bytes).where(short).toArrow()
    common.destroy()
    strings = [f"{a}".encode() + LANG_END + b.encode() for a, b in zip(held["lang"].to_pylist(), held["phrase"].to_pylist())]
    sent = [spark.sparkContext.broadcast(x) for x in (Trie(strings), held.combine_chunks(), filters)]
    trie, names, known = sent

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.zeros(names.value.num_rows, np.int64)

        def others() -> Iterator[tuple[str, pa.Array, np.ndarray]]:
            for lang, block in _blocks(batches, block_bytes):
                words, text = _Words(lang, block), np.frombuffer(block, np.uint8)
                in_trie = np.zeros((longest, len(words.start)), bool)
                root = trie.value.after(lang.encode() + LANG_END)
                if root >= 0:
                    gap = (text == 32) | (text == MARK[0])
                    number, longer, word = trie.value.count(text, words.start, gap, root)
                    np.add(numbers, np.bincount(number, minlength=len(numbers)), out=numbers)
                    in_trie[longer, word] = True
                for longer, ((at, keys), passing) in enumerate(zip(words.phrases(known.value), known.value)):
                    rest = bitmaps.holds(passing, keys) & ~in_trie[longer, at]
                    at = at[rest]
                    yield lang, *_tally(block, words.start[at], words.end[at + longer], keys[rest])

        yield from _added_up(others())
        met = pa.array(np.flatnonzero(numbers))
        for part in names.value.take(met).append_column("n", pa.array(numbers).take(met)).to_batches():
            yield part

    # a phrase costs a row in every task that meets it, so a task goes through several parts of the texts
    tasks = max(texts.rdd.getNumPartitions() // PARTS_A_TASK, spark.sparkContext.defaultParallelism)
    texts.coalesce(tasks).mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least
    ).write.parquet(f"{folder}/counts")
    for value in sent:
        value.destroy()
    counted = spark.read.schema("lang string, phrase string, n long").parquet(f"{folder}/counts")
    return counted.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "n")


def mine_phrases(
    documents: DataFrame, longest: int = 4, least: int = 30, absorbed: int = 80, top: int = 2000, **settings
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases whose words belong together most.

    A phrase that occurs ``a`` times is cut in two after each of its words; its
    parts occur ``l`` and ``r`` times, and the cut with the lowest score, the whole
    part of 2,000,000 a / (l + r), counts (the earliest of equal ones). Phrases
    inside a longer one that occurs at least ``absorbed`` percent as often are
    left out. ``n`` is the number of words in the language. Ties go to the more
    frequent phrase, then by the phrase's bytes. See ``count_phrases`` for how
    texts are read.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "collocations")
    count_phrases(documents, longest, least, **settings).write.parquet(folder)
    counted = spark.read.schema("lang string, phrase string, words int, n long").parquet(folder)
    word = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
    sizes = documents.groupBy(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")).agg(
        F.sum(F.regexp_count(F.col("text").cast("string"), F.lit(word)).cast("long")).alias("n")
    )

    candidates = counted.where("words > 1").withColumnRenamed("n", "a")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumn(
        "first", F.expr("substring_index(phrase, ' ', cut)")
    )
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    parts = counted.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    scored = (
        cuts.join(parts.select("lang", F.col("part").alias("first"), F.col("part_n").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("part").alias("rest"), F.col("part_n").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * a div (l + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    )

    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), "
        "i -> array_join(slice(split(phrase, ' '), i, k), ' '))))"
    )
    around = candidates.where("words > 2").select("lang", "a", F.explode(inner).alias("phrase"))
    held = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = (
        scored.join(held, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))
        .select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
