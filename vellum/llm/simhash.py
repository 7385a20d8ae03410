"""Near-duplicate documents by SimHash: fingerprints, a trie self-join in Hamming space, and groups.

A fingerprint has 64 bits; a bit is set when more than half of the document's
shingle hashes set it. Near copies differ in few bits. All pairs of distinct
fingerprints within ``max_bits`` are found exactly:

* The 64 bits are cut into ``max_bits + 2`` blocks. Two fingerprints within
  ``max_bits`` agree on at least two whole blocks, so each fingerprint is sent
  once per pair of blocks to the trie that reads those two blocks first, and
  partners meet below one node of it (about 21 bits deep for 4 bits).
* Below that node a binary trie is joined with itself: pairs of nodes go down
  together, differing bits add up, and a pair over the budget is dropped with
  everything below it.
* Groups only need a spanning forest, so a pair of subtrees whose fingerprints
  are all in one group already is skipped. A dense cloud of near copies thus
  costs about its size, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.operators.linkage import connected_components
from vellum.session import run_folder

BITS = 64
HASH_SEED = 42
CHUNK = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """Unsigned fingerprint of one UTF-8 text; 0 when it has no words.

    A-Z are lower-cased and words end at ASCII white space, which is what
    ``bytes.lower`` and ``bytes.split`` do.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    over_half = np.packbits(set_bits * 2 > len(starts), bitorder="little")
    return int(over_half.view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp) for every row of ``documents``; fp holds the 64 bits as a signed long. A null text has no words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.array([simhash(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, fp long"
    )


def _blocks(count: int) -> list[tuple[int, int]]:
    """(shift, width) of ``count`` blocks that cover the 64 bits from the top."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(BITS - hi, hi - lo) for lo, hi in zip(edges, edges[1:])]


def _path(fp: Column, order: list[tuple[int, int]]) -> Column:
    """The fingerprint's bits read block by block in ``order``."""
    path = F.lit(0).cast("long")
    for shift, width in order:
        block = F.shiftrightunsigned(fp, shift).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        path = F.shiftleft(path, width).bitwiseOR(block)
    return path


def _forest_root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def trie_links(paths: np.ndarray, roots: np.ndarray, depth: int, max_bits: int) -> list[tuple[int, int]]:
    """Join the tries below ``roots`` with themselves; positions of linked fingerprints, a spanning forest of them.

    ``paths`` are distinct and sorted inside each root; ``roots`` holds the first
    position of each root, and its end. Fingerprints under one root agree on their first ``depth`` bits.
    """
    n = len(paths)
    parent = np.arange(n)
    links: list[tuple[int, int]] = []
    splits: dict[int, np.ndarray] = {}
    lo, hi = roots[:-1], roots[1:]
    many = hi - lo > 1
    start = np.stack([lo[many], hi[many], lo[many], hi[many], np.zeros(many.sum(), np.int64)])
    stack = [(depth, start)] if start.shape[1] else []
    grown = True
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > CHUNK:
            stack += [(level, pairs[:, CHUNK:]), (level, pairs[:, :CHUNK])]
            continue
        if grown:  # labels of the groups so far, and where they change along the sorted paths
            while not np.array_equal(parent, up := parent[parent]):
                parent = up
            changes = np.concatenate(([0], np.cumsum(parent[1:] != parent[:-1])))
            grown = False
        a, a_end, b, b_end, bits = pairs
        done = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (parent[a] == parent[b])
        a, a_end, b, b_end, bits = pairs = pairs[:, ~done]
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(paths[x] ^ paths[y]) <= max_bits
        for i, j in zip(x[near].tolist(), y[near].tolist()):
            p, q = _forest_root(parent, i), _forest_root(parent, j)
            if p != q:
                parent[max(p, q)] = min(p, q)
                links.append((i, j))
                grown = True
        a, a_end, b, b_end, bits = pairs[:, ~leaves]
        if not len(a):
            continue
        if level not in splits:
            zero = (paths >> np.uint64(BITS - 1 - level)) & np.uint64(1) == 0
            splits[level] = np.concatenate(([0], np.cumsum(zero)))
        zeros = splits[level]
        a_mid, b_mid = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
        own = a == b
        down = [
            np.stack([a, a_mid, b, b_mid, bits]),
            np.stack([a_mid, a_end, b_mid, b_end, bits]),
            np.stack([a, a_mid, b_mid, b_end, bits + 1]),
            np.stack([a_mid, a_end, b, b_mid, bits + 1])[:, ~own],
        ]
        below = np.concatenate(down, axis=1)
        keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        keep &= (below[0] != below[2]) | (below[1] - below[0] > 1)
        if keep.any():
            stack.append((level + 1, below[:, keep]))
    return links


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(name_a, name_b): links between the ``rep`` ids of distinct fingerprints (fp, rep) that join all within ``max_bits``."""
    blocks = _blocks(max_bits + 2)
    tries = []
    for number, pair in enumerate(combinations(blocks, 2)):
        order = [*pair, *(b for b in blocks if b not in pair)]
        tries.append((number, sum(width for _, width in pair), _path(F.col("fp"), order)))
    depths = {number: depth for number, depth, _ in tries}
    nodes = F.array(
        *(
            F.struct(
                F.lit(number).alias("trie"), F.shiftrightunsigned(path, BITS - depth).alias("node"), path.alias("path")
            )
            for number, depth, path in tries
        )
    )
    rows = prints.select("rep", F.inline(nodes)).repartition("trie", "node").sortWithinPartitions("trie", "node", "path")

    def joined(batch: pa.Table) -> pa.RecordBatch:
        trie, node, rep = (batch.column(c).to_numpy() for c in ("trie", "node", "rep"))
        paths = batch.column("path").to_numpy().view(np.uint64)
        new = np.flatnonzero((trie[1:] != trie[:-1]) | (node[1:] != node[:-1])) + 1
        starts = np.concatenate(([0], new))
        ends = np.concatenate((new, [len(trie)]))
        found: list[tuple[int, int]] = []
        for depth in sorted(set(depths.values())):  # tries whose first two blocks have the same width go down together
            at = np.flatnonzero((np.array([depths[t] for t in trie[starts].tolist()]) == depth) & (ends - starts > 1))
            if not len(at):
                continue
            take = np.concatenate([np.arange(s, e) for s, e in zip(starts[at].tolist(), ends[at].tolist())])
            roots = np.concatenate(([0], np.cumsum(ends[at] - starts[at])))
            found += [(take[i], take[j]) for i, j in trie_links(paths[take], roots, depth, max_bits)]
        i, j = np.array(found, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(rep[i]), pa.array(rep[j])], ["name_a", "name_b"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: list[pa.RecordBatch] = []  # the last node seen, which the next batch may continue
        for batch in batches:
            if not batch.num_rows:
                continue
            trie, node = (batch.column(c).to_numpy() for c in (1, 2))
            last = np.flatnonzero((trie != trie[-1]) | (node != node[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            same = open_rows and (open_rows[0].column(1)[0], open_rows[0].column(2)[0]) == (
                batch.column(1)[0],
                batch.column(2)[0],
            )
            if cut or not same:
                whole = [*open_rows, batch.slice(0, cut)]
                open_rows = []
                if sum(b.num_rows for b in whole):
                    yield joined(pa.Table.from_batches(whole).combine_chunks())
            open_rows.append(batch.slice(cut))
        if open_rows:
            yield joined(pa.Table.from_batches(open_rows).combine_chunks())

    return rows.mapInArrow(scan, "name_a long, name_b long")


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document: its group under links of ``max_bits`` or fewer bits.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest
    doc_id reachable over links, itself included. Texts without words (null,
    empty, blank) have the zero fingerprint and link like any other. Repeated
    rows each get a row; other columns of ``documents`` are not read. Rows without
    a doc_id get their fingerprint and no component_id, and link nothing.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near_duplicates")
    fingerprints(documents, shingle).write.parquet(f"{folder}/prints")
    prints = spark.read.schema("doc_id long, fp long").parquet(f"{folder}/prints")
    firsts = prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("rep"))
    groups = connected_components(fingerprint_links(firsts, max_bits), f"{folder}/groups")
    named = firsts.join(groups, F.col("rep") == F.col("name"), "left").select(
        "fp", F.coalesce("comp", "rep").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return prints.join(named, "fp", "left").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), component)


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Repeated rows of one doc_id leave one row. Rows without a doc_id cannot be
    named by a group; they all stay.
    """
    known = documents.where(F.col("doc_id").isNotNull())
    groups = near_duplicate_groups(known, shingle, max_bits)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    same = Window.partitionBy("doc_id").orderBy("doc_id")
    return (
        known.join(kept, "doc_id", "left_semi")
        .withColumn("__before", F.lag("doc_id").over(same))
        .where(F.col("__before").isNull())
        .select(documents.columns)
        .unionByName(documents.where(F.col("doc_id").isNull()))
    )
