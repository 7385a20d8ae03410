"""Disguised insults are restored and scored; made-up words stand in for insults."""

from rows import ODD, documents, words

from vellum.llm import toxicity


def _corpus(spark):
    texts = [f"{words(i, 30)} grobnik {words(i + 500, 10)} velting" if i % 4 == 0 else words(i, 40) for i in range(400)]
    texts += ["you gr0bn1k", "such a v3lt!ng", "grrrobnik", "g r o b n i k", words(7, 30), *ODD]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_held_out_accuracy_and_disguises(spark):
    docs, labels = _corpus(spark)
    got = {r.doc_id: r for r in toxicity.toxicity_report(docs, labels).collect()}
    assert len(got) == docs.count()
    held = [i for i in range(400) if got[i].held_out]
    assert held and all(got[i].predicted == (i % 4 == 0) for i in held)
    assert [got[i].predicted for i in range(400, 405)] == [1, 1, 1, 1, 0]
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(not r.predicted for r in got.values())


def test_labels_of_one_class_or_none(spark):
    docs, labels = _corpus(spark)
    assert toxicity.toxicity_report(docs, labels.limit(0)).where("predicted = 1").isEmpty()
    assert toxicity.toxicity_report(docs, labels.where("toxic = 1")).where("predicted = 0").isEmpty()
    assert toxicity.toxicity_report(docs.limit(0), labels).count() == 0


def test_words_of_signs_and_set_apart_signs(spark):
    trigrams = toxicity.letter_trigrams(documents(spark, ["a boil, the grobnik and a boil"] * 50))
    reader = toxicity.Reader(trigrams)
    assert reader.read("8011") == ["=boil/1"]
    assert "=grobnik/1" in reader.read("you g r 0 b n 1 k !")
    assert reader.read("4159460738 5147") == []
