"""Phrases and their counts equal those of a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from rows import ODD, documents

from vellum.llm import phrases


def _plain_counts(rows, longest=4):
    counts = defaultdict(Counter)
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts["und" if lang is None else lang][tuple(words[i : i + size])] += 1
    return counts


def _plain(rows, least, top, absorbed=80):
    out = []
    for lang, counts in _plain_counts(rows).items():
        total = sum(c for p, c in counts.items() if len(p) == 1)
        found = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        inside = defaultdict(int)
        for p, c in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], c)
        ranked = []
        for p, a in found.items():
            if 100 * inside[p] >= absorbed * a and inside[p]:
                continue
            cut = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-cut[0], -a, " ".join(p).encode(), counts[p[: cut[1]]], counts[p[cut[1] :]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total, -score))
    return out


def _texts(seed, count):
    draw = random.Random(seed)
    vocabulary = ["The", "new", "York", "a", "of", "é x", "日本", "Σ", "i", "\x00", "O'k", "x-y", "in"]
    fixed = ["new York city", "in the  end\tof", "a b c d e"]
    out = []
    for _ in range(count):
        parts = [draw.choice(vocabulary) if draw.random() < 0.8 else draw.choice(fixed) for _ in range(draw.randrange(60))]
        out.append("".join(p + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; ", "  "]) for p in parts))
    return out


@pytest.mark.parametrize("least, top, sizes", [(5, 2000, {}), (12, 7, {"block_bytes": 700, "shard_bytes": 600})])
def test_same_as_plain_counts(spark, least, top, sizes):
    texts = _texts(1, 300) + ODD
    docs = documents(spark, texts).repartition(4)
    docs = docs.withColumn("lang", docs.doc_id.cast("string").substr(-1, 1)).replace({"0": None, "1": "", "3": "2", "4": "2", "5": "2"}, subset="lang")
    rows = [(r.lang, r.text) for r in docs.collect()]
    got = phrases.mine_phrases(docs, least=least, top=top, **sizes).collect()
    assert sorted(map(tuple, got)) == sorted(_plain(rows, least, top))


def test_nothing_frequent(spark):
    assert phrases.mine_phrases(documents(spark, ODD)).count() == 0
    assert phrases.mine_phrases(documents(spark, [])).count() == 0


def test_passes_do_not_grow_with_the_candidates(spark, monkeypatch):
    built, build = [], phrases.Trie.__init__

    def noted(trie, strings):
        built.append(sum(map(len, strings)))
        build(trie, strings)

    monkeypatch.setattr(phrases.Trie, "__init__", noted)
    docs = documents(spark, _texts(3, 200))
    counted = {(r.lang, r.phrase): r.n for r in phrases.count_phrases(docs, least=3, shard_bytes=600).collect()}
    expected = {(lang, " ".join(p)): n for lang, c in _plain_counts([(r.lang, r.text) for r in docs.collect()]).items() for p, n in c.items()}
    assert counted == {key: n for key, n in expected.items() if n >= 3}
    assert len(built) == 1 and built[0] <= 600


def test_phrases_that_share_a_hash_count_apart():
    block = b"new york new yard new york a new york\xff"
    start, end = np.array([0, 9, 18, 29, 27]), np.array([8, 17, 26, 37, 28])
    texts, counts = phrases._tally(block, start, end, np.zeros(5, np.int64))
    assert sorted(zip(texts.to_pylist(), counts.tolist())) == [("a", 1), ("new yard", 1), ("new york", 3)]


def test_a_task_sends_each_phrase_once():
    parts = [("en", pa.array([f"p{i % 50}" for i in range(60)]), np.ones(60, np.int64)), ("de", pa.array(["p1"]), np.array([7]))] * 40
    rows = [tuple(r.values()) for b in phrases._added_up(iter(parts)) for r in b.to_pylist()]
    assert sorted(rows) == sorted([("de", "p1", 280)] + [("en", f"p{i}", 80 if i < 10 else 40) for i in range(50)])
    several = [r for b in phrases._added_up(iter(parts), most=16) for r in b.to_pylist()]
    assert len(several) > len(rows) and sum(r["n"] for r in several) == sum(r[2] for r in rows)


def test_trie_holds_what_it_was_given():
    draw = random.Random(2)
    strings = sorted({bytes(draw.randrange(256) for _ in range(draw.randrange(1, 6))) for _ in range(5000)})
    trie = phrases.Trie(strings)
    assert [int(trie.number[trie.after(s)]) for s in strings] == list(range(len(strings)))
    known = set(strings)
    for _ in range(5000):
        s = bytes(draw.randrange(256) for _ in range(draw.randrange(1, 5)))
        state = trie.after(s)
        assert (state >= 0 and trie.number[state] >= 0) == (s in known)
