"""Centroid clustering in whole numbers: vectors go to the nearest of k centroids, which then move to the mean of theirs.

A vector x is nearer to centroid i than to j when it lies on i's side of the
plane halfway between them, that is when 2 x . (c_j - c_i) <= |c_j|^2 - |c_i|^2.
The normals and thresholds of all pairs are made once a round. Each vector then
plays a tournament: the leader so far meets the next centroid, one sign test
decides, and a zero keeps the leader, whose number is smaller. After k - 1 tests
the winner is known, and only its distance is worked out.

Every number is a whole one, so results do not depend on how the rows are
spread. Tasks send sums, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.session import run_folder

SCALE = 1024
LARGEST = 2**53  # components are held to this; a distance between such vectors no longer fits 64 bits
PLAIN = 2**20  # below this, every product and sum of a test is exact in a double, up to 1024 components
WHOLE = pa.decimal128(38, 0)


as_integers = np.vectorize(int, otypes=[object])


def _vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of whole numbers: doubles where these are exact, Python's integers otherwise."""
    numbers = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    return as_integers(numbers) if len(numbers) and np.abs(numbers).max() >= PLAIN else numbers


class Tournament:
    """Nearest centroids by sign tests on the planes between each two of them."""

    def __init__(self, centroids: list[list[int]], plain: bool = True):
        plain = plain and max(abs(x) for c in centroids for x in c) < PLAIN
        self.centroids = np.array(centroids, np.float64 if plain else object)
        self.normals = 2 * (self.centroids[None, :, :] - self.centroids[:, None, :])
        lengths = (self.centroids**2).sum(axis=1)
        self.thresholds = lengths[None, :] - lengths[:, None]

    def winners(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid (the smaller number if two are as near) and squared distance."""
        if not len(vectors):
            return np.zeros(0, np.int64), np.zeros(0)
        if vectors.dtype != self.centroids.dtype:
            return Tournament(as_integers(self.centroids).tolist(), plain=False).winners(as_integers(vectors))
        leader = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = (vectors * self.normals[leader, rival]).sum(axis=1) - self.thresholds[leader, rival]
            leader[side > 0] = rival
        return leader, ((vectors - self.centroids[leader]) ** 2).sum(axis=1)


def _integers(numbers: np.ndarray) -> list[int]:
    return [int(x) for x in numbers]


def _totals(vectors: DataFrame, centroids: list[list[int]]) -> dict[int, list[int]]:
    """Per cluster with vectors: the sum of each component, then the number of vectors and the sum of distances."""
    tournament, dimensions = Tournament(centroids), len(centroids[0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), dimensions + 2), object)
        for batch in batches:
            numbers = _vectors(batch["numbers"], dimensions)
            cluster, distance = tournament.winners(numbers)
            for c in np.unique(cluster):
                own = cluster == c
                sums[c] += _integers(numbers[own].sum(axis=0)) + [int(own.sum()), sum(_integers(distance[own]))]
        used = np.flatnonzero(sums[:, dimensions])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(used, dimensions + 2), pa.int32()),
                pa.array(np.tile(np.arange(dimensions + 2), len(used)), pa.int32()),
                pa.array(_integers(sums[used].ravel()), WHOLE),
            ],
            ["cluster", "part", "amount"],
        )

    parts = vectors.select("numbers").mapInArrow(add_up, "cluster int, part int, amount decimal(38,0)")
    totals: dict[int, list[int]] = {}
    for cluster, part, amount in parts.groupBy("cluster", "part").agg(F.sum("amount")).collect():
        totals.setdefault(cluster, [0] * (dimensions + 2))[part] = int(amount)
    return totals


def cluster_vectors(embeddings: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256), one row per clustered vector.

    Vectors of ``embedding`` with exactly ``dimensions`` components, none null or
    non-finite, take part; each component x counts as floor(1024 x). The first
    centroids are the ``k`` vectors whose ``<seed>:<vec_id>`` has the smallest
    SHA-256 (all, if fewer; rows without a vec_id come last). In each round every
    centroid moves to the floor of its vectors' mean; one without vectors stays.
    ``distance`` is squared, ``cluster_inertia`` and ``inertia`` are its sums; a
    number past 64 bits is null. Repeated rows are vectors of their own, and an
    empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    numbers = F.transform(
        F.col("embedding"),
        lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(x.cast("double") * SCALE).cast("double"))),
    )
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    folder = run_folder(spark, "centroids")
    embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("numbers")).write.parquet(folder)
    vectors = spark.read.schema("vec_id long, numbers array<double>").parquet(folder)

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "numbers").limit(k).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = [_integers(row.numbers) for row in first]
    for _ in range(rounds):
        for cluster, (*sums, count, _) in _totals(vectors, centroids).items():
            centroids[cluster] = [total // count for total in sums]

    tournament = Tournament(centroids)
    inertia = {cluster: total[-1] for cluster, total in _totals(vectors, centroids).items()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def long(number: int) -> int | None:
        return number if number < 2**63 else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_cluster = [long(inertia.get(c, 0)) for c in range(len(centroids))]
        for batch in batches:
            cluster, distance = tournament.winners(_vectors(batch["numbers"], dimensions))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"],
                    pa.array(cluster, pa.int32()),
                    pa.array([long(d) for d in _integers(distance)], pa.int64()),
                    pa.array(of_cluster, pa.int64()).take(pa.array(cluster)),
                    pa.array([long(sum(inertia.values()))] * len(cluster), pa.int64()),
                    pa.array(digests).take(pa.array(cluster)),
                ],
                schema=pa.schema(
                    [
                        ("vec_id", pa.int64()),
                        ("cluster", pa.int32()),
                        ("distance", pa.int64()),
                        ("cluster_inertia", pa.int64()),
                        ("inertia", pa.int64()),
                        ("centroid_sha256", pa.string()),
                    ]
                ),
            )

    return vectors.mapInArrow(assign, schema)
