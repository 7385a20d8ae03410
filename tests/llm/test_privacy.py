"""Pattern spans against plain regular expressions, and terms that reveal an entity; all data is made up."""

import random
import re

from rows import ODD, documents, words

from vellum.llm import privacy


def _plain(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out


def test_spans_equal_plain_patterns():
    random.seed(2)
    fixed = ["a@b.c@d.e", "@a.b x@@y.z q@w", "1.2.3.4.5.6.7.8", "999.1.1.1.1", "4111 1111-1111 1111", "+1 (23) 456-78.90 +1", "00001.2.3.4"]
    for text in fixed + ["".join(random.choices("ab@.. -+0123456789()", k=60)) for _ in range(3000)]:
        assert privacy.protected_spans(text) == _plain(text), text


def test_revealing_terms_are_protected_everywhere(spark):
    texts = [f"{words(i, 12)} Quillfeather quill@mail.example {words(i + 90, 12)}" for i in range(6)]
    texts += [f"{words(40, 9)} said Quillfeather", f"{words(41, 30)}", "write to other@mail.example", *ODD]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in privacy.find_private_spans(docs).collect()}
    assert len(got) == len(texts)
    at = texts[6].index("Quillfeather")
    assert got[6].n_email == 0 and got[6].spans == f"term:{at}:{at + 12}"
    assert got[0].spans.startswith("email:") and "term:" in got[0].spans
    assert got[7].spans == "" and got[8].spans == "email:9:27"
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert clean[8] == "write to [EMAIL]" and "Quillfeather" not in clean[6] and clean[9] is None
    assert privacy.find_private_spans(docs.limit(0)).count() == 0


def test_names_seen_once_and_short_names_are_protected(spark):
    common = [f"The {words(i, 20)} and Monday {words(i + 50, 9)}" for i in range(8)]
    texts = [
        f"{words(70, 15)} Ana Quill ana@mail.example on Monday. The {words(71, 15)}",
        f"{words(72, 15)} said Quill {words(73, 5)}",
        f"{words(74, 15)} zyxw lee@mail.example {words(75, 15)}",
        *common,
    ]
    docs = documents(spark, texts)
    got = {r.doc_id: r.spans for r in privacy.find_private_spans(docs).collect()}
    found = lambda i: {texts[i][int(a) : int(b)] for kind, a, b in (s.split(":") for s in got[i].split(",") if s) if kind == "term"}
    assert found(0) == {"Ana", "Quill", "ana"} and found(1) == {"Quill"}
    assert found(2) == set() and all(got[i] == "" for i in range(3, 11))
    assert "   [EMAIL] on Monday" in privacy.sanitise(docs).where("doc_id = 0").first().text


def test_disclosure_equals_a_plain_count(spark):
    rng = random.Random(4)
    people = ["Ana", "Lee", "Quill", "Orla", "zed", "yan"]
    texts = []
    for i in range(60):
        who = rng.choice(people)
        texts.append(f"{words(i, 8)} {who} {rng.choice(people[:2])}@x.example {words(i + 200, 30)} {rng.choice(people)}")
    near, totals, passages = {}, {}, {}
    for text in texts:
        (_, start, end), = privacy.protected_spans(text)
        left, right = text[max(0, start - 60) : start], text[end : end + 60]
        left = left if start <= 60 or not text[start - 61].isalpha() else re.sub(r"^[a-zA-Z]+", "", left)
        right = right if end + 60 >= len(text) or not text[end + 60].isalpha() else re.sub(r"[a-zA-Z]+$", "", right)
        for term in set(re.findall(r"[a-zA-Z]{2,}", left + "|" + right)):
            key = (term.lower(), text[start:end].lower())
            near.setdefault(key, []).append(term.istitle())
            passages.setdefault(key, set()).add((left, right))
        for term in set(re.findall(r"[a-zA-Z]{2,}", text.lower())):
            totals[term] = totals.get(term, 0) + 1
    expected = {
        t for (t, e), names in near.items()
        if (any(names) or len(t) >= 4 and len(passages[t, e]) >= 3) and len(names) + any(names) >= 0.5 * (totals[t] + 2)
    }
    spans = [(texts[r.doc_id], r.spans) for r in privacy.find_private_spans(documents(spark, texts)).collect()]
    got = {t[int(a) : int(b)].lower() for t, found in spans for k, a, b in (s.split(":") for s in found.split(",")) if k == "term"}
    assert got == expected
