"""Shards share out the bytes, keep equal texts together and number their rows."""

import zlib
from collections import defaultdict

from rows import ODD, documents, words

from vellum.llm import sharding


def _shards(spark, texts, **settings):
    docs = documents(spark, texts).repartition(5)
    got = sharding.shard_documents(docs, **settings).collect()
    text = lambda t: (t or "").encode()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (r.doc_id or -1, len(text(r.text)) + 1, zlib.crc32(text(r.text))) for r in docs.collect()
    )
    slots, loads, places = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        places[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in places.values())
    return loads


def test_near_equal_bytes(spark):
    loads = _shards(spark, [words(i, 5 + i * 37 % 400) for i in range(900)] + ODD[:7])
    assert len(loads) == 8 and max(loads.values()) - min(loads.values()) < 0.002 * sum(loads.values())


def test_small_groups_in_bundles(spark):
    loads = _shards(spark, [words(i, 5 + i % 7) for i in range(900)], shards=4, parts=16)
    assert len(loads) == 4 and max(loads.values()) - min(loads.values()) < 0.03 * sum(loads.values())


def test_a_group_with_a_third_of_all_rows(spark):
    loads = _shards(spark, [words(i, 40) for i in range(200)] + [words(7, 40)] * 100)
    hot = max(loads, key=loads.get)
    others = [n for s, n in loads.items() if s != hot]
    assert loads[hot] > 0.3 * sum(loads.values()) and max(others) - min(others) < 500


def test_rows_without_doc_id_and_odd_texts(spark):
    _shards(spark, [(None, "a"), (None, "b"), (3, "a"), (3, None), (4, "")] + [(9, t) for t in ODD])
    assert sharding.shard_documents(documents(spark, [])).count() == 0


def test_largest_first():
    chosen = sharding.schedule([(1, 3), (2, 3), (3, 2), (4, 2), (5, 2)], 2)
    assert chosen == {1: 0, 2: 1, 3: 0, 4: 1, 5: 0}
