"""Personal data in texts: fixed patterns, and terms that give protected entities away.

Emails, IP addresses, card and phone numbers are protected entities. A name or
a nickname beside them can reveal them just as well. The corpus says which
terms do: a term's disclosure of an entity is the share of the term's texts in
which it stands near that entity (an estimate of the odds of the entity, given
the term). The estimate is smoothed, as if each term had been seen in two more
texts: a word written like a name reveals the entity in one of them, any other
word in none. So a name seen once, beside an address, is protected, and a
common word that starts with a capital letter is not. Terms at or above
``disclosure`` are protected wherever they occur; their spans join the
patterns' own.

The terms to count are passed to the scans as a bitmap of fixed size, so only
rows of possible terms are shuffled, and a join settles them exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm import bitmaps
from vellum.session import run_folder

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind skips starts inside a number, which cannot match where its first digit did not.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{2,}")
WORD = 4
# Texts added to every term's own, and those of them in which a name counts as near the entity.
ADDED_TEXTS, ADDED_NEAR = 2, 1
DIGIT = re.compile(r"[0-9]")
BITS = 24
NEAR_CHARS = 60
MEMO = 1 << 20


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def protected_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the patterns' matches, by kind and start; matches of a kind do not overlap."""
    spans: list[tuple[str, int, int]] = []
    free, at = 0, text.find("@")
    while at >= 0:  # an address starts where the characters allowed before its @ do
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", max(at + 1, free))
    if not DIGIT.search(text):
        return spans
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m.groups()]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _term_bitmap(terms: DataFrame) -> np.ndarray:
    return bitmaps.build(terms, F.xxhash64("term"), BITS)


class _Terms:
    """Tells whether a term may be in a bitmap; remembers terms it has seen."""

    def __init__(self, bitmap: np.ndarray):
        self.bitmap, self.memo = bitmap, {}

    def __contains__(self, term: str) -> bool:
        known = self.memo.get(term)
        if known is None:
            if len(self.memo) >= MEMO:
                self.memo.clear()
            place = xxhash.xxh64_intdigest(term.encode("utf-8", "replace"), 42) & ((1 << BITS) - 1)
            known = self.memo[term] = bool(self.bitmap[place >> 3] >> (place & 7) & 1)
        return known


def revealing_terms(texts: DataFrame, near: DataFrame, disclosure: float, least: int) -> DataFrame:
    """(term): terms near one entity in ``disclosure`` of their texts, by the smoothed estimate.

    ``near`` holds (term, name, entity, passage, doc_id). A term never written like a name there must also stand near
    the entity in at least ``least`` different passages (copies of a passage count once) and, in scripts that have
    capital letters, be ``WORD`` letters long.
    """
    long_enough = (F.length("term") >= WORD) | (F.upper("term") == F.lower("term"))
    joint = near.groupBy("term", "entity").agg(
        F.countDistinct("passage").alias("passages"), F.countDistinct("doc_id").alias("near_texts"), F.max("name").alias("name")
    ).where(F.col("name") | long_enough & (F.col("passages") >= least))
    likely = F.col("near_texts") + F.when(F.col("name"), ADDED_NEAR).otherwise(0)
    strongest = joint.groupBy("term").agg(F.max(likely).alias("near_texts"))
    shared = texts.sparkSession.sparkContext.broadcast(_term_bitmap(strongest))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms(shared.value)
        if not terms.bitmap.any():
            return
        for batch in batches:
            counts: dict[str, int] = {}
            for text in batch.column(0).to_pylist():
                for term in set(TERM.findall(text.lower())) if text else ():
                    if term in terms:
                        counts[term] = counts.get(term, 0) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"]
            )

    totals = texts.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("texts"))
    return strongest.join(totals, "term").where(F.col("near_texts") >= disclosure * (F.col("texts") + ADDED_TEXTS)).select("term")


def find_private_spans(documents: DataFrame, disclosure: float = 0.5, least: int = 3) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for every document.

    Spans read kind:start:end in code points, end exclusive, by kind and start, joined by commas;
    those of revealing terms come last, as ``term``. ``base_sha256`` covers the patterns' spans only.
    A null text counts as empty. Every row of ``documents`` gives a row.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "private")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = (
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
        "near array<struct<term: string, name: boolean, entity: long, passage: long>>"
    )
    near_type = pa.list_(pa.struct([("term", pa.string()), ("name", pa.bool_()), ("entity", pa.int64()), ("passage", pa.int64())]))

    def signed(text: str) -> int:
        return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "replace")), "big", signed=True)

    def base(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[], [], [], []]
            digests, joined, nears = [], [], []
            for text in batch.column(1).to_pylist():
                spans = protected_spans(text) if text else []
                for n, kind in zip(counts, KINDS):
                    n.append(sum(s[0] == kind for s in spans))
                joined.append(_joined(spans))
                digests.append(hashlib.sha256(joined[-1].encode()).hexdigest())
                near = []
                for _, start, end in spans:
                    first, last = max(0, start - NEAR_CHARS), min(len(text), end + NEAR_CHARS)
                    while 0 < first < start and text[first - 1].isalpha():  # leave out words that the edges cut
                        first += 1
                    while end < last < len(text) and text[last].isalpha():
                        last -= 1
                    left, right = text[first:start], text[end:last]
                    entity, passage = signed(text[start:end].lower()), signed(f"{left}\0{right}".lower())
                    names: dict[str, bool] = {}
                    for term in TERM.findall(left) + TERM.findall(right):
                        names[term.lower()] = names.get(term.lower(), False) or term.istitle()
                    near += [(term, name, entity, passage) for term, name in names.items()]
                nears.append([dict(zip(("term", "name", "entity", "passage"), n)) for n in near])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(n, pa.int64()) for n in counts), pa.array(digests), pa.array(joined), pa.array(nears, near_type)],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "near"],
            )

    texts.mapInArrow(base, schema).write.parquet(f"{folder}/base")
    found = spark.read.schema(schema).parquet(f"{folder}/base")
    revealing_terms(texts, found.select("doc_id", F.inline("near")), disclosure, least).write.parquet(f"{folder}/terms")
    terms = spark.read.schema("term string").parquet(f"{folder}/terms")
    shared = spark.sparkContext.broadcast(_term_bitmap(terms))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Terms(shared.value)
        if not known.bitmap.any():
            return
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text and any(term in known for term in set(TERM.findall(text.lower()))):
                    rows += [(doc_id, m[0].lower(), m.start(), m.end()) for m in TERM.finditer(text) if m[0].lower() in known]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "term", "start", "end"])

    marked = (
        texts.where("doc_id is not null")
        .mapInArrow(hits, "doc_id long, term string, start long, end long")
        .join(terms, "term")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("marks"))
        .select("doc_id", F.array_join(F.transform("marks", lambda m: F.concat_ws(":", F.lit("term"), m["start"], m["end"])), ",").alias("marks"))
    )
    return found.join(marked, "doc_id", "left").select(
        *found.columns[:6], F.concat_ws(",", F.when(F.col("spans") != "", F.col("spans")), "marks").alias("spans")
    )


def sanitise(documents: DataFrame, **settings) -> DataFrame:
    """``documents`` with protected entities generalised to their kind (``[EMAIL]``) and revealing terms removed.

    Overlapping spans are replaced together, under the kind of the first. ``n_chars``, where present, follows the text.
    """
    found = find_private_spans(documents, **settings).where("spans != ''").dropDuplicates(["doc_id"])
    spans = found.select(F.col("doc_id").alias("__id"), F.col("spans").alias("__spans"))
    joined = documents.join(spans, F.col("doc_id") == F.col("__id"), "left")

    @F.pandas_udf("string")
    def replaced(texts, spans):
        def one(text: str, joined: str) -> str:
            parts = sorted((int(a), -int(b), kind) for kind, a, b in (s.split(":") for s in joined.split(",")))
            out, at = [], 0
            for start, end, kind in ((a, -b, kind) for a, b, kind in parts):  # a term that starts an address goes with it
                if start >= at:
                    out += [text[at:start], "" if kind == "term" else f"[{kind.upper()}]"]
                at = max(at, end)
            return "".join(out) + text[at:]

        return texts.combine(spans, one)

    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(replaced(F.coalesce("text", F.lit("")), F.coalesce("__spans", F.lit("term:0:0"))))
    cleaned = joined.withColumn("text", text)
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned.select(documents.columns)
