"""Secret findings on made-up credentials and look-alikes."""

import hashlib

from rows import ODD, documents, words

from vellum.llm import secrets


def _key(i):
    return hashlib.sha1(str(i).encode()).hexdigest()  # invented, no real credential


def test_forest_generalises_from_known_formats(spark):
    texts = [f'{words(i, 20)}\ntoken = "{_key(i)}" {words(i + 1, 20)}' for i in range(40)]
    texts += [f"{words(i, 20)} number {4_000_000_000_000_000 + i * 7919} {words(i, 9)}" for i in range(40)]
    texts += [f"{words(50, 9)} use {_key(99)} for it", *ODD]
    docs = documents(spark, texts, ["s"] * len(texts))
    found = {r.doc_id: r for r in secrets.scan_secrets(docs).collect()}
    assert all(found[i].is_secret and texts[i][found[i].start :].startswith(found[i].candidate) for i in range(40))
    assert not any(found[i].is_secret for i in range(40, 80))
    assert found[80].is_secret  # no name beside it says so
    clean = {r.doc_id: r for r in secrets.redact_secrets(docs).collect()}
    assert clean[3].text == texts[3].replace(_key(3), "[SECRET]") and clean[3].n_chars == len(clean[3].text)
    assert [clean[i].text for i in (45, 81, 82)] == [texts[45], None, ""]
    assert len(clean) == len(texts)


def test_without_labels_nothing_is_a_secret(spark):
    docs = documents(spark, ["Abcdefgh1234567890xyz in a text", None])
    assert [r.is_secret for r in secrets.scan_secrets(docs).collect()] == [False]
    assert secrets.redact_secrets(docs).count() == 2
    assert secrets.scan_secrets(docs.limit(0)).count() == 0


def test_own_labels_decide(spark):
    docs = documents(spark, [f"see Build{_key(i)[:20]} here" for i in range(10)])
    labelled = secrets.find_candidates(docs).selectExpr("*", "1 AS label")
    assert all(r.is_secret for r in secrets.scan_secrets(docs, labelled).collect())


def test_rates_count_all_labelled_findings(spark, monkeypatch):
    docs = documents(spark, [f'{words(i, 5)} token = "{_key(i)}" and {4_000_000_000_000_000 + i * 7919} more' for i in range(60)])
    counted, rates = [], secrets._with_rates
    monkeypatch.setattr(secrets, "_with_rates", lambda found, marked: counted.append((found.count(), marked.count())) or rates(found, marked))
    numbers = secrets.find_candidates(docs).where("candidate rlike '^[0-9]+$'").count()
    assert secrets.scan_secrets(docs, train_rows=20).count() == 60 + numbers
    assert counted == [(20, 60 + numbers), (60 + numbers, 60 + numbers)]


def test_short_values_and_every_place(spark):
    texts = [f'{words(i, 9)} token = "{_key(i)}" and {4_000_000_000_000_000 + i * 7919} more' for i in range(40)]
    # invented passwords
    texts += ['set password: "Tr0ub4dor&3" now', f"first {_key(70)} é\U0001F600 then token = {_key(70)}.", "password='a b$1' or xTr0ub4dor"]
    docs = documents(spark, texts, ["s"] * len(texts))
    places = {}
    for r in secrets.find_candidates(docs).where("doc_id >= 40").orderBy("doc_id", "start").collect():
        assert texts[r.doc_id][r.start :].startswith(r.candidate) and texts[r.doc_id][: r.start].endswith(r.before)
        places.setdefault(r.doc_id, []).append((r.candidate, r.before.split()[-1]))
    assert places == {
        40: [("Tr0ub4dor&3", '"')],
        41: [(_key(70), "first"), (_key(70), "=")],
        42: [("a b$1", "password='")],
    }
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[40] == 'set password: "[SECRET]" now' and _key(70) not in clean[41]
    assert clean[42] == "password='[SECRET]' or xTr0ub4dor"


def test_places_in_a_text_with_very_many_candidates(spark):
    text = "\u00e9 " + " ".join(f'"Quoted{i}" plain' for i in range(3000)) + " \x01 end"
    rows = secrets.find_candidates(documents(spark, [text])).orderBy("start").collect()
    assert [r.candidate for r in rows] == [f"Quoted{i}" for i in range(3000)]
    for r in rows:
        end = r.start + len(r.candidate)
        assert text[r.start : end] == r.candidate
        assert r.before == text[max(r.start - 40, 0) : r.start] and r.after == text[end : end + 40].replace("\x01", " ")
