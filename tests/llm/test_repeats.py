"""Removed passages against comparing every string of the given length."""

import time
from pathlib import Path

from rows import ODD, documents, words

from vellum.llm import repeats


def _expected(texts, length=50):
    first, out = {}, {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if first.setdefault(data[at : at + length], doc_id) < doc_id:
                gone[at : at + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_equals_brute_force(spark):
    shared, other = words(3, 30), words(4, 12)
    texts = [
        *ODD[:-1], "y" * 300, "y" * 120 + "é" * 60, shared, f"before {shared} after", f"{other}\n{shared[5:80]}{other}", shared[:49],
        f"{shared[:50]}!", f"?{shared[30:90]}", f"{other} {other}", "é" * 30 + other, *(words(s, 60) for s in range(5, 12)),
        f"{words(5, 60)[:200]} edited {words(5, 60)[207:]}", f"{words(6, 60)[40:140]}{words(7, 60)[10:75]}",
    ]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == _expected(dict(enumerate(texts)))


def test_texts_longer_than_a_piece(spark):
    long = words(8, 60_000, vocabulary=100_000)
    assert len(long) > repeats.PIECE
    got = {r.doc_id: r.n_removed for r in repeats.remove_repeats(documents(spark, [long[1000:], long, long[-70:]])).collect()}
    assert got == {0: 0, 1: len(long) - 1000, 2: 70}


def test_empty_table_and_repeated_rows(spark):
    assert repeats.remove_repeats(documents(spark, []).limit(0)).count() == 0
    again = documents(spark, [(5, words(1, 40)), (5, words(1, 40))])
    assert [r.n_removed for r in repeats.remove_repeats(again).collect()] == [0, 0]


def test_filters_grow_with_the_texts_up_to_a_limit():
    assert [repeats.filter_bits(n) for n in (0, 10**9, 3 * 10**9, 10**12)] == [27, 27, 29, 29]


def _shuffled(spark):
    """Size of each shuffle file that is there now."""
    found = {}
    for folder in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs():
        for path in Path(folder.getPath()).glob("*/shuffle_*.data"):
            if path.exists():
                found[path.name] = path.stat().st_size
    return found


def test_steps_leave_no_shuffle_files_behind(spark):
    texts = [f"{words(seed, 300, vocabulary=100_000)} {words(seed // 2, 20)}" for seed in range(1000, 1400)]
    before = _shuffled(spark)
    kept = repeats.remove_repeats(documents(spark, texts))
    until = time.time() + 20
    while (left := sum(n for name, n in _shuffled(spark).items() if name not in before)) > sum(map(len, texts)) / 4 and time.time() < until:
        time.sleep(0.2)
    assert left <= sum(map(len, texts)) / 4
    assert kept.where("n_removed > 0").count() >= 200


def test_rows_of_one_document_with_texts_of_other_lengths(spark):
    shared, end = words(1, 40), words(2, 40)
    rows = [(1, f"{shared} and {end}"), (5, f"{end} or {shared[3:]}"), (5, words(3, 12))]
    got = {r.n_bytes: r.n_removed for r in repeats.remove_repeats(documents(spark, rows)).where("doc_id = 5").collect()}
    assert len(got) == 2 and got[len(rows[1][1])] == _expected(dict(rows[:2]))[5][1] > 400
