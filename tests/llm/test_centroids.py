"""Clusters equal those of a plain k-means in whole numbers."""

import hashlib
import math
import random

from vellum.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, numbers int"


def _plain(rows, k, rounds, seed, dimensions):
    kept = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    digest = lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()
    centres = [v for i, v in sorted(kept, key=lambda r: (r[0] is None, digest(r[0]), r[1]))[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min(range(len(centres)), key=lambda c: (far(v, centres[c]), c)) for _, v in kept]
    for _ in range(rounds):
        of = assign()
        for c in set(of):
            own = [v for (_, v), o in zip(kept, of) if o == c]
            centres[c] = [sum(x) // len(own) for x in zip(*own)]
    of = assign()
    distances = [far(v, centres[c]) for (_, v), c in zip(kept, of)]
    long = lambda n: n if n < 2**63 else None
    return [
        (i, c, long(d), long(sum(e for e, o in zip(distances, of) if o == c)), long(sum(distances)),
         hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
        for (i, _), c, d in zip(kept, of, distances)
    ]


def _check(spark, vectors, k=5, rounds=4, dimensions=6):
    rows = [v if isinstance(v, tuple) else (i, v) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA).repartition(3)
    got = centroids.cluster_vectors(table, k=k, rounds=rounds, seed=3, dimensions=dimensions).collect()
    order = lambda r: tuple((x is None, x) for x in r)
    stored = [(r.vec_id, r.embedding) for r in table.collect()]  # as floats
    assert sorted(map(tuple, got), key=order) == sorted(_plain(stored, k, rounds, 3, dimensions), key=order)
    return got


def test_same_clusters_as_plain_rounds(spark):
    draw = random.Random(5)
    spread = [[draw.gauss(i % 4, 0.3) for _ in range(6)] for i in range(300)]
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, (None, [0.5] * 6)]
    assert len(_check(spark, spread + odd + spread[:20])) == 322


def test_ties_go_to_the_smaller_centroid(spark):
    grid = [[float(i % 3), float(i // 3 % 3), 0.0, 0.0, 0.0, 0.0] for i in range(54)]
    _check(spark, grid, k=8, rounds=10)


def test_large_numbers_stay_exact(spark):
    draw = random.Random(7)
    _check(spark, [[draw.uniform(-1, 1) * 10 ** draw.randrange(6) for _ in range(6)] for _ in range(60)])
    _check(spark, [[1.0] * 6, [-3.0e7] * 6, [2.5e12] * 6, [1.5] * 6], k=2)


def test_few_and_no_vectors(spark):
    _check(spark, [[1.0] * 6, [2.0] * 6])
    assert _check(spark, [None]) == []
