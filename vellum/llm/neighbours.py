"""Approximate nearest neighbours by inner product, over robust-pruned directed graphs.

Distinct vectors are dealt to shards of bounded size, whose members differ in
length by a factor of less than two. Each shard builds a graph:
a greedy search from the entry point proposes neighbours for every vector, and
pruning drops a candidate when a kept neighbour is nearer to it by the factor
``alpha``, which keeps edges in different directions. Queries stream through
each shard's task and search its graph with a beam; the shards' best are merged.

A coordinate that lifts all vectors of a shard to the same length turns the
largest inner product into the nearest point, so one graph serves both. On
vectors without any clusters, such as random ones of many dimensions, a beam
misses much; there the shards can be searched whole instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import run_folder

AT_ONCE = 256
EXPAND = 4


class PrunedGraph:
    """Neighbour lists over ``points``, all of the same length; -1 fills unused places."""

    def __init__(self, points: np.ndarray, degree: int = 32, beam: int = 64, alpha: float = 1.2, seed: int = 3):
        self.points, self.degree, self.alpha = points, degree, alpha
        n = len(points)
        self.square = float((points[0] ** 2).sum()) if n else 0.0
        self.edges = np.full((n, degree), -1, np.int64)
        self.entry = int((points @ points.mean(axis=0)).argmax()) if n else 0
        order = np.random.default_rng(seed).permutation(n)
        order = np.concatenate(([self.entry], order[order != self.entry])) if n else order
        at = 1
        while at < n:  # each batch searches the graph of those before it
            batch = order[at : at + min(at, AT_ONCE)]
            found, _ = self.search(points[batch], beam)
            self._link(batch, found)
            at += len(batch)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(positions, inner products) of each query's ``beam`` nearest found, nearest first; -1 where there are fewer."""
        q, n = len(queries), len(self.points)
        rows = np.arange(q)[:, None]
        seen = np.zeros((q, n + 1), bool)
        seen[:, [self.entry, n]] = True  # the last column stands for unused places
        near = np.full((q, beam), -1, np.int64)
        score = np.full((q, beam), -np.inf, np.float32)
        near[:, 0], score[:, 0] = self.entry, queries @ self.points[self.entry]
        fresh = near >= 0
        while fresh.any():
            turn = np.argsort(~fresh, axis=1, kind="stable")[:, :EXPAND]
            chosen = np.where(fresh[rows, turn], near[rows, turn], -1)
            fresh[rows, turn] = False
            reached = np.where(chosen[:, :, None] >= 0, self.edges[chosen], -1).reshape(q, -1)
            reached[seen[rows, reached]] = -1
            reached.sort(axis=1)
            reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = -1
            seen[rows, reached] = True
            value = np.full(reached.shape, -np.inf, np.float32)
            at, place = np.nonzero(reached >= 0)
            value[at, place] = np.einsum("ij,ij->i", self.points[reached[at, place]], queries[at])
            all_near, all_score = np.hstack([near, reached]), np.hstack([score, value])
            best = np.argsort(-all_score, axis=1, kind="stable")[:, :beam]
            near, score = all_near[rows, best], all_score[rows, best]
            fresh = np.hstack([fresh, reached >= 0])[rows, best]
        return near, score

    def _prune(self, centres: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to ``degree`` of each centre's candidates: the nearest, unless a kept one is nearer to it by ``alpha``."""
        rows = np.arange(len(centres))
        vectors = self.points[candidates]
        apart = 2 * (self.square - np.einsum("qcd,qd->qc", vectors, self.points[centres]))
        apart[(candidates < 0) | (candidates == centres[:, None])] = np.inf
        kept = np.full((len(centres), self.degree), -1, np.int64)
        left = apart.copy()
        for place in range(self.degree):
            pick = left.argmin(axis=1)
            live = np.isfinite(left[rows, pick])
            if not live.any():
                break
            kept[live, place] = candidates[rows, pick][live]
            between = 2 * (self.square - np.einsum("qcd,qd->qc", vectors, vectors[rows, pick]))
            left[self.alpha**2 * between <= apart] = np.inf
            left[rows, pick] = np.inf
        return kept

    def _link(self, batch: np.ndarray, found: np.ndarray) -> None:
        self.edges[batch] = self._prune(batch, found)
        source, place = np.nonzero(self.edges[batch] >= 0)
        ends = self.edges[batch][source, place]
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], batch[source[order]]
        centres, first, count = np.unique(ends, return_index=True, return_counts=True)
        by_count = np.argsort(count, kind="stable")
        for some in np.array_split(by_count, max(1, len(by_count) // AT_ONCE)):
            if not len(some):
                continue
            width = int(count[some].max())
            offers = first[some][:, None] + np.arange(width)
            new = np.where(np.arange(width) < count[some][:, None], starts[np.minimum(offers, len(starts) - 1)], -1)
            joined = np.hstack([self.edges[centres[some]], new])
            full = (joined >= 0).sum(axis=1) > self.degree
            packed = -np.sort(-joined, axis=1)[:, : self.degree]
            if full.any():
                packed[full] = self._prune(centres[some][full], joined[full])
            self.edges[centres[some]] = packed


def _lifted(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(initial=0.0)  # squares of very large or small numbers would leave the range of doubles
    squares = (scaled**2).sum(axis=1)
    extra = np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0.0))
    return np.hstack([scaled, extra[:, None]]).astype(np.float32)


def _searched(graph: PrunedGraph, queries: np.ndarray, beam: int) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return graph.search(np.hstack([scaled, np.zeros((len(queries), 1))]).astype(np.float32), beam)[0]


def _with_band(vectors: DataFrame) -> DataFrame:
    """Adds ``band``, the same for lengths that differ by a factor of less than two; lengths near 1 share one."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / F.col("top")) * (x / F.col("top")))
    return (
        vectors.withColumn("top", F.array_max(F.transform("vector", F.abs)))
        .withColumn("band", F.floor(F.log2("top") + F.log2(squares) / 2 + 0.5))
        .drop("top")
    )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    shard_rows: int = 16_384,
    beam: int = 160,
    exact: bool = False,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of ``embeddings`` nearest to each of ``queries``, itself left out.

    Both have vec_id and embedding. Nearness is the inner product, in double precision; ties go to
    the smaller vec_id. Null and zero vectors and those with null or non-finite components take no
    part; vectors meet only others of their length. Equal vectors share one place in the graph,
    which holds their ``k + 1`` smallest ids. ``beam`` must be above ``k``. ``exact`` compares every
    query with every vector of each shard, in blocks, instead of searching its graph.
    """
    spark = embeddings.sparkSession
    folder = run_folder(spark, "neighbours")

    def usable(vectors: DataFrame) -> DataFrame:
        whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return (
            vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))
            .withColumn("size", F.size("vector"))
        )

    same = Window.partitionBy("vector").orderBy("vec_id")
    held = usable(embeddings).withColumn("place", F.dense_rank().over(same)).where(F.col("place") <= k + 1)
    _with_band(held.groupBy("size", "vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    before = Window.orderBy("size", "band").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each size and band
    points.groupBy("size", "band").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards")).withColumn(
        "first", F.coalesce(F.sum("shards").over(before), F.lit(0)).cast("int")
    ).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    shards = groups.agg(F.coalesce(F.sum("shards"), F.lit(0))).head()[0]
    shard = F.col("first") + F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int")
    held = points.join(groups, ["size", "band"]).select("size", shard.alias("shard"), F.lit(0).alias("asks"), "vector", "ids")
    asked = usable(queries).dropDuplicates(["vec_id"]).join(groups, "size").select(
        "size",
        F.explode(F.sequence("first", F.col("first") + F.col("shards") - 1)).alias("shard"),
        F.lit(1).alias("asks"),
        "vector",
        F.array("vec_id").alias("ids"),
    )
    rows = held.unionByName(asked).repartitionById(max(shards, 1), F.col("shard")).sortWithinPartitions("size", "shard", "asks")
    schema = "query_id long, vec_id long, score double"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, graph, vectors, ids = None, [], None, None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in range(3)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                size, shard, asks = keys[:, a].tolist()
                if key != (size, shard):
                    key, waiting, vectors = (size, shard), [], None
                part = batch.slice(a, b - a)
                flat = part.column(3).flatten().to_numpy().reshape(-1, size)
                if not asks:
                    waiting.append((flat, part.column(4).to_pylist()))
                    continue
                if not waiting:
                    continue
                if vectors is None:
                    vectors = np.concatenate([v for v, _ in waiting])
                    ids = [i for _, some in waiting for i in some]
                    graph = None if exact else PrunedGraph(_lifted(vectors))
                for at in range(0, len(flat), AT_ONCE):
                    block = flat[at : at + AT_ONCE]
                    asking = part.column(4).slice(at, AT_ONCE).flatten().to_pylist()
                    if exact:
                        near = np.broadcast_to(np.arange(len(vectors)), (len(block), len(vectors)))
                        scores_of = block @ vectors.T
                    else:
                        near = _searched(graph, block, beam)
                        scores_of = np.einsum("qbd,qd->qb", vectors[near], block)
                        scores_of[near < 0] = -np.inf
                    out: list[tuple[int, int, float]] = []
                    for query, places, scores in zip(asking, near, scores_of):
                        best = np.argsort(-scores, kind="stable")[: k + 1]
                        found = [(-s, i) for p, s in zip(places[best].tolist(), scores[best].tolist()) if p >= 0 for i in ids[p] if i != query]
                        out += [(query, i, -s) for s, i in sorted(found)[:k]]
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        rows.mapInArrow(scan, schema)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
