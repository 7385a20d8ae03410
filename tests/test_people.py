"""Name pairs and name clusters against brute force, and the tables built on them."""

import itertools
import random

import pandas as pd
from pyspark.sql import functions as F

from vellum.operators.jaro import jaro_similarity, similar_pairs
from vellum.operators.linkage import _cluster_component, complete_linkage
from vellum.plans import jobs
from vellum.plans.people import People
from vellum.plans.catalog import Catalog
from vellum.sources.raw import Harvest

CUT = 0.2


def plain_jaro(a, b):
    """Jaro similarity written straight from its definition, scanning the whole match window."""
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(la, lb) // 2 - 1
    taken = [False] * lb
    a_hits = []
    for i, ch in enumerate(a):
        for j in range(max(0, i - window), min(lb - 1, i + window) + 1):
            if not taken[j] and b[j] == ch:
                taken[j] = True
                a_hits.append(ch)
                break
    m = len(a_hits)
    if m == 0:
        return 0.0
    b_hits = [b[j] for j in range(lb) if taken[j]]
    t = sum(x != y for x, y in zip(a_hits, b_hits)) / 2
    return (m / la + m / lb + (m - t) / m) / 3


def _close(a, b):
    return round(1.0 - plain_jaro(a, b), 9) <= CUT


def test_fast_jaro_equals_plain_jaro():
    # made-up strings with repeats, transpositions, accents and very different lengths
    words = ["MARTHA", "MARHTA", "DIXON", "DICKSONX", "abcabcabc", "cbacba", "Müller", "Mueller", "a", "aa", "", "x" * 30 + "y"]
    for a, b in itertools.product(words, repeat=2):
        assert jaro_similarity(a, b) == plain_jaro(a, b), (a, b)


def _brute_pairs(names):
    return {(a, b) for a, b in itertools.combinations(sorted(names), 2) if _close(a, b)}


def _brute_linkage(names_in_order):
    """Greedy complete linkage over all names; ties go to the pair with the earliest-seen members."""
    clusters = [[n] for n in names_in_order]
    dist = {}

    def d(x, y):
        return max(round(1.0 - plain_jaro(a, b), 9) for a in x for b in y)

    while True:
        best = None
        for i, j in itertools.combinations(range(len(clusters)), 2):
            dij = d(clusters[i], clusters[j])
            if dij <= CUT and (best is None or dij < best[0]):
                best = (dij, i, j)
        if best is None:
            break
        _, i, j = best
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    return {n: c[0] for c in clusters for n in c}


def _names(spark, folder):
    cat = Catalog(Harvest(spark, folder))
    people = People(cat)
    firsts = (
        people.mentions.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("ord").alias("first_seen"))
    )
    ordered = [r.name for r in firsts.orderBy("first_seen", "name").collect()]
    return firsts, ordered


def test_similar_pairs_equal_brute_force(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        got = jobs.similar_name_pairs(spark, folder)
        assert got.columns == ["name_a", "name_b", "distance"]
        rows = got.collect()
        names = [r.name for r in Catalog(Harvest(spark, folder)).author_mentions.select("name").distinct().collect() if r.name]
        assert {(r.name_a, r.name_b) for r in rows} == _brute_pairs(names)
        assert len(rows) == len({(r.name_a, r.name_b) for r in rows})


def test_pairs_of_made_up_spellings(spark):
    # made-up spellings: initials, a missing comma, a typo, upper case, an accent, empty text
    names = ["Szabo, Anna", "Szabó, Anna", "Szabo Anna", "SZABO, ANNA", "Szabo, A.", "Szbao, Anna", "Kim, Lee", "", "K"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {(r.name_a, r.name_b) for r in similar_pairs(df, "name", CUT).collect()}
    assert got == _brute_pairs([n for n in names if n])


def _check_clusters(result, ordered):
    consolidated = dict(result)
    assert set(consolidated) == set(ordered)
    members = {}
    for n, c in consolidated.items():
        members.setdefault(c, []).append(n)
    rank = {n: i for i, n in enumerate(ordered)}
    for c, group in members.items():
        assert min(group, key=rank.get) == c
        for a, b in itertools.combinations(group, 2):
            assert _close(a, b), (a, b)
    groups = list(members.values())
    for x, y in itertools.combinations(groups, 2):
        assert not all(_close(a, b) for a in x for b in y), (x, y)


def test_pairs_meet_and_are_scored_in_many_tasks(spark):
    names = spark.createDataFrame([(f"Name {a}{b}",) for a in "abcdef" for b in "uvwxyz"], "name string")
    pairs = similar_pairs(names, "name")
    assert pairs.count() > 0
    plan = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ArrowEvalPython") == 1  # scored once, after pairs that meet more than once are merged
    assert plan.index("ArrowEvalPython") < plan.index("HashAggregate") < plan.index("Join")
    assert plan.count("REPARTITION_BY_NUM") == 3  # scoring and both sides of the join


def test_clusters_equal_brute_force(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        firsts, ordered = _names(spark, folder)
        pairs = similar_pairs(firsts, "name", CUT)
        result = [(r.name, r.consolidated) for r in complete_linkage(firsts, pairs).collect()]
        _check_clusters(result, ordered)
        assert dict(result) == _brute_linkage(ordered)


def test_round_based_path_gives_a_valid_clustering(spark, small_dir):
    firsts, ordered = _names(spark, small_dir)
    pairs = similar_pairs(firsts, "name", CUT)
    result = [(r.name, r.consolidated) for r in complete_linkage(firsts, pairs, max_component=1).collect()]
    _check_clusters(result, ordered)


def test_many_names_with_few_pairs_take_one_pass(spark, monkeypatch):
    monkeypatch.setattr("vellum.operators.linkage.linkage_rounds", None)
    names = spark.range(1500).selectExpr("format_string('n%04d', id) AS name", "id AS first_seen")
    pairs = names.where("first_seen > 0").selectExpr("'n0000' AS name_a", "name AS name_b", "0.1D AS distance")
    merged = {r.name: r.consolidated for r in complete_linkage(names, pairs).collect()}
    assert len(merged) == 1500 and {n: c for n, c in merged.items() if n != c} == {"n0001": "n0000"}


def test_author_tables_are_consistent(spark, odd_dir):
    authors = jobs.authors_table(spark, odd_dir)
    clusters = jobs.author_name_clusters(spark, odd_dir)
    assert authors.select("auth_id").distinct().count() == authors.count()
    assert sorted(r.name for r in authors.collect()) == sorted(
        r.consolidated for r in clusters.select("consolidated").distinct().collect()
    )
    ids = sorted(r.auth_id for r in authors.collect())
    assert ids == list(range(1, len(ids) + 1))
    uploads = jobs.file_uploads_table(spark, odd_dir)
    assert uploads.join(authors, "auth_id", "left_anti").count() == 0


def test_connected_components_match_union_find(spark):
    import random
    import tempfile

    from vellum.operators.linkage import connected_components

    # made-up graphs: a long chain in shuffled name order, a star, a cycle and scattered pairs
    rng = random.Random(5)
    chain = [f"c{i:03d}" for i in range(60)]
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    edges += [("s00", f"s{i:02d}") for i in range(1, 20)]
    cycle = [f"r{i}" for i in range(12)]
    edges += list(zip(cycle, cycle[1:] + cycle[:1]))
    edges += [(f"p{i}a", f"p{i}b") for i in range(10)]
    edges = [(a, b) if a < b else (b, a) for a, b in edges]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for n in {x for e in edges for x in e}:
        root = find(n)
        expected[n] = min(m for m in parent if find(m) == root)
    df = spark.createDataFrame(edges, "name_a string, name_b string")
    got = {r.name: r.comp for r in connected_components(df, tempfile.mkdtemp(prefix="cc-")).collect()}
    assert got == expected


def _greedy_merges(n, close):
    """Merge the closest pair again and again, looking at every pair each time; ties go to the earliest-seen pair."""
    groups = {i: [i] for i in range(n)}
    while True:
        found = [
            (max(close.get((min(a, b), max(a, b)), 9) for a in groups[i] for b in groups[j]), i, j)
            for i, j in itertools.combinations(sorted(groups), 2)
        ]
        d, i, j = min(found, default=(9, 0, 0))
        if d == 9:
            return {f"n{m}": f"n{i}" for i, g in groups.items() for m in g}
        groups[i] += groups.pop(j)


def test_component_clusters_equal_greedy_merging_with_many_ties():
    rng = random.Random(5)
    for n in (2, 3, 9, 16, 24):
        for share in (0.3, 0.8, 1.0):
            close = {(i, i + 1): 0.1 for i in range(n - 1)}
            close |= {p: rng.choice((0.05, 0.1, 0.15)) for p in itertools.combinations(range(n), 2) if rng.random() < share}
            rows = pd.DataFrame(
                [(f"n{a}", f"n{b}", d, a, b) for (a, b), d in close.items()],
                columns=["name_a", "name_b", "distance", "seen_a", "seen_b"],
            )
            got = _cluster_component(rows)
            assert dict(zip(got["name"], got["consolidated"])) == _greedy_merges(n, close)
