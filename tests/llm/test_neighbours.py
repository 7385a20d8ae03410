"""Recall of the graph search against all inner products, ties and unusable vectors."""

import numpy as np

from vellum.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, shard string"


def test_recall_and_scores(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 24)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    got = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20, shard_rows=1000).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
        assert abs(exact[r.query_id, r.vec_id] - r.score) < 1e-9
    hits = sum(len({v for _, v, _ in rows} & set(np.argsort(-exact[q])[:20].tolist())) for q, rows in found.items())
    assert len(found) == 150 and hits >= 0.9 * 150 * 20
    for rows in found.values():
        assert sorted(rows) == [(i + 1, v, s) for i, (_, v, s) in enumerate(sorted(rows, key=lambda r: (-r[2], r[1])))]


def test_ties_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0], None) for i in range(30)] + [
        (40, None, "x"), (41, [0.0, 0.0], "x"), (42, [None, 1.0], "x"), (43, [nan, 1.0], "x"), (44, [inf, 1.0], "x"), (45, [2.0, 1.0], "x"),
        (46, [1.0, 2.0, 3.0], "x"), (47, [], "x"),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest_neighbours(table, table, k=3, beam=8).collect()
    best = {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in {r.query_id for r in got}}
    assert set(best) == {*range(30), 45}
    assert best[0] == [45, 1, 2] and best[29] == [45, 0, 1] and best[45] == [0, 1, 2]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def _recall(spark, vectors, **settings):
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, shard string")
    got = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20, **settings).collect()
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    return np.mean([r.vec_id in np.argsort(-exact[r.query_id])[:20] for r in got]), len(got)


def test_recall_on_vectors_of_very_different_lengths(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 10_000
    vectors[8::9] *= 1e-200
    recall, found = _recall(spark, vectors, shard_rows=1500)
    assert found == 150 * 20 and recall >= 0.9


def test_exact_search_misses_nothing(spark):
    vectors = np.random.default_rng(3).normal(size=(2000, 64))
    assert _recall(spark, vectors, shard_rows=700, exact=True) == (1.0, 100 * 20)


def test_repeated_rows_push_out_no_equal_vector(spark):
    table = spark.createDataFrame([(1, [1.0], "x")] * 25 + [(2, [1.0], "x"), (3, [0.5], "x")], SCHEMA)
    got = nearest_neighbours(table, table.where("vec_id = 3"), k=2, beam=8).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 0.5), (2, 0.5)]
