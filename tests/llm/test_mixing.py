"""Sources meet their targets exactly, and shards share out all that is taken."""

from rows import ODD, documents, words

from vellum.llm import mixing


def _targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        share = left / max(sum(weight[s] for s in names if s not in capped), 1e-9)
        over = {s for s in names if s not in capped and weight[s] * share > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else weight[s] * share for s in names}
        capped |= over


def test_targets_and_taken_words(spark):
    texts = [words(i, 20 + i * 13 % 90) for i in range(300)] + ODD
    sources = [None if i % 11 == 0 else "tiny" if i == 5 else f"é{i % 4}" for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    got = mixing.mix_report(docs).collect()
    assert [(r.doc_id, r.size) for r in sorted(got)] == [(i, len((t or "").split())) for i, t in enumerate(texts)]
    sizes, taken = {}, {}
    for r in got:
        sizes[sources[r.doc_id]] = sizes.get(sources[r.doc_id], 0) + r.size
        taken[sources[r.doc_id]] = taken.get(sources[r.doc_id], 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size
    targets = _targets(sizes)
    for r in got:
        assert r.source_size == sizes[sources[r.doc_id]] and abs(r.target - targets[sources[r.doc_id]]) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(mixing.mix_report(docs).collect()) == sorted(got)


def test_shards_and_texts(spark):
    docs = documents(spark, [words(i, 50) for i in range(200)])
    rows, taken = mixing.mix_sources(docs, shard_words=1500)
    shards = {r.shard: r["sum(words)"] for r in taken.groupBy("shard").sum("words").collect()}
    assert len(shards) == 8 and max(shards.values()) < 3 * min(shards.values())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - 10_000) <= 3


def test_empty_table(spark):
    assert mixing.mix_report(documents(spark, []).limit(0)).count() == 0
    assert mixing.mixed_documents(documents(spark, [None, ""])).count() == 0


def test_rows_without_doc_id_take_part(spark):
    docs = documents(spark, [(None if i % 4 == 0 else i, words(i, 50)) for i in range(200)])
    mixed = mixing.mixed_documents(docs).collect()
    assert abs(sum(len(r.text.split()) for r in mixed) - 10_000) <= 3
    assert len({r.text for r in mixed if r.doc_id is None}) > 20
