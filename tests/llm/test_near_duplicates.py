"""Fingerprints and groups against comparing every pair."""

import random
import re

import numpy as np
import xxhash
from rows import ODD, documents, words

from vellum.llm import simhash


def _fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 4]) for i in range(max(len(found) - 3, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, max_bits=4):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                low = min(group[a], group[b])
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and (group[a], group[b]) != (low, low):
                    group[a] = group[b] = low
                    changed = True
    return group


def test_groups_equal_brute_force(spark):
    base = words(1, 300)
    near = [base.replace(base.split()[k], "changed", 1) for k in range(0, 40, 4)]
    docs = documents(spark, [*ODD, base, *near, *(words(s, 40) for s in range(2, 20)), base.upper()])
    expected = {r.doc_id: _fingerprint(r.text) for r in docs.collect()}
    groups = _groups(expected)
    got = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (format(p, "016x"), groups[i]) for i, p in expected.items()
    }
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_trie_join_finds_every_group_of_a_dense_cloud():
    random.seed(4)
    centre = random.getrandbits(44)
    cloud = {centre ^ sum(1 << b for b in random.sample(range(44), random.randint(0, 4))) for _ in range(1500)}
    paths = np.array(sorted(cloud | {random.getrandbits(44) for _ in range(500)}), np.uint64)
    links = simhash.trie_links(paths, np.array([0, len(paths)]), 20, 4)
    assert len(links) < len(paths)
    group = {i: i for i in range(len(paths))}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in links:
        assert int(paths[i] ^ paths[j]).bit_count() <= 4
        group[max(root(i), root(j))] = min(root(i), root(j))
    for i in range(len(paths)):
        for j in np.flatnonzero(np.bitwise_count(paths ^ paths[i]) <= 4):
            assert root(i) == root(int(j))


def test_empty_table_and_missing_ids(spark):
    assert simhash.near_duplicate_groups(documents(spark, []).limit(0)).count() == 0
    docs = documents(spark, [(None, "a b c"), (None, "d"), (1, "a b c"), (1, "a b c")])
    assert sorted((r.doc_id or 0) for r in simhash.drop_near_duplicates(docs).collect()) == [0, 0, 1]
    rows = simhash.near_duplicate_groups(docs).collect()
    found = sorted(((r.doc_id or 0, r.fingerprint, r.component_id) for r in rows), key=lambda r: r[:2])
    first, second = (format(_fingerprint(t), "016x") for t in ("a b c", "d"))
    assert found == sorted([(0, first, None), (0, second, None), (1, first, 1), (1, first, 1)], key=lambda r: r[:2])
