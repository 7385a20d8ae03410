"""Merkle fingerprints: equality, likeness and where texts differ."""

import hashlib

from pyspark.sql import functions as F
from rows import ODD, documents, words

from vellum.llm import merkle


def test_edits_are_told_from_other_texts(spark):
    texts = [*ODD, *("\n".join(words(s * 9 + p, 12) for p in range(6)) for s in range(12))]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in merkle.compare_with_edits(docs).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(t or "" for t in texts):
        third, after = len(text) // 3, (texts[i - 1] or "")
        edited = text[: len(text) - third] + after[:third]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1
        if i > len(ODD):
            assert 0.5 < got[i].near_edited < 0.9 and got[i].near_next < 0.1
    assert got[5].fingerprint == got[6].fingerprint and got[6].near_next == 1
    assert got[0].fingerprint == got[1].fingerprint
    assert merkle.compare_with_edits(docs.limit(0)).count() == 0


def test_differing_branches_name_the_paragraphs(spark):
    old = "One two.\nThree four, five.\n\nSix."
    rows = spark.createDataFrame([(old, old.replace("five", "5")), (old, old), (old, old + " ")], "a string, b string")
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    got = rows.select(merkle.edited_paragraphs(a, b), a == b).collect()
    assert [tuple(r) for r in got] == [([1], False), ([], True), ([2], False)]


def test_repeated_ids_count_once(spark):
    assert merkle.compare_with_edits(documents(spark, [(1, "b"), (1, "a"), (None, "c")])).count() == 1


def test_equal_roots_mean_equal_texts(spark):
    pairs = [("a\n\nb", "a\n \nb"), ("a\x01b", "ab"), ("a b", "a b")]
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    got = spark.createDataFrame(pairs, "a string, b string").select(a == b, merkle.likeness(a, b) == 1).collect()
    assert [tuple(r) for r in got] == [(False, False), (False, False), (True, True)]
