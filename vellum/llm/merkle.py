"""Fingerprints of documents as Merkle trees over sections, paragraphs and phrases.

Sections end at blank lines, paragraphs at line breaks, phrases after
punctuation or four words. Every node's digest is the MD5 of its children's
digests; the root's also covers the digest of the whole text, white space of
blank lines included. So equal roots mean equal texts, and where two roots
differ the branches that differ show which paragraphs were edited.

A fingerprint is text: the root's digest, a colon, then the phrase labels (the
first five hex digits of each phrase's digest), with ``,`` after each paragraph
and ``;`` after each section. It can be compared without the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.operators.ids import assign_ids

LABEL = 5
PHRASE = r"[\s.,!?;:]*+(?:[^\s.,!?;:]++\s*+){1,4}+[\s.,!?;:]*+|[\s.,!?;:]++"
SECTION_END = r"\n[ \t\r]*\n"


def fingerprint(text: Column) -> Column:
    """The Merkle fingerprint of ``text``; a null text counts as empty."""

    def phrases(paragraph: Column) -> Column:
        return F.transform(F.regexp_extract_all(paragraph, F.lit(PHRASE), F.lit(0)), F.md5)

    def paragraph_node(paragraph: Column) -> Column:
        return F.transform(F.array(phrases(paragraph)), lambda p: F.struct(
            F.md5(F.array_join(p, "")).alias("digest"),
            F.array_join(F.transform(p, lambda d: F.substring(d, 1, LABEL)), "").alias("labels"),
        ))[0]

    def section_node(section: Column) -> Column:
        nodes = F.transform(F.split(section, "\n"), paragraph_node)
        return F.transform(F.array(nodes), lambda n: F.struct(
            F.md5(F.array_join(n["digest"], "")).alias("digest"), F.array_join(n["labels"], ",").alias("labels")
        ))[0]

    text = F.coalesce(text, F.lit(""))
    sections = F.transform(F.split(text, SECTION_END), section_node)
    return F.transform(F.array(sections), lambda s: F.concat(
        F.md5(F.concat(F.array_join(s["digest"], ""), F.md5(text))), F.lit(":"), F.array_join(s["labels"], ";")
    ))[0]


def _labels(print_: Column) -> Column:
    return F.regexp_extract_all(F.substring_index(print_, ":", -1), F.lit(f"([0-9a-f]{{{LABEL}}})"))


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1: twice their common phrase labels over all of theirs; 1 for equal roots only."""
    both = F.transform(F.array(F.struct(F.array_distinct(_labels(a)).alias("a"), F.array_distinct(_labels(b)).alias("b"))), lambda x: (
        F.least(  # the same phrases in another order or layout are just short of 1
            F.size(F.array_intersect(x["a"], x["b"])) * F.lit(2.0) / F.greatest(F.size(x["a"]) + F.size(x["b"]), F.lit(1)),
            1 - 1 / (F.size(x["a"]) + F.size(x["b"]) + F.lit(1.0)),
        )
    ))[0]
    return F.when(F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1), F.lit(1.0)).otherwise(both)


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Numbers (from 0, over the whole text) of the new text's paragraphs that the old text does not have."""
    paragraphs = lambda p: F.split(F.substring_index(p, ":", -1), "[,;]")
    known = paragraphs(old)
    marked = F.transform(paragraphs(new), lambda p, i: F.when(~F.array_contains(known, p), i))
    return F.filter(marked, lambda i: i.isNotNull())


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited text of it, and compare: does the fingerprint tell an edit from another text?

    The edit replaces the last third of the code points by the start of the next document
    (descending doc_id; the last takes the first). Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next. Repeated doc_ids count once, with
    their smallest text; rows without a doc_id take no part; a lone document is its own next.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).where("doc_id is not null")
    lengths = texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("longest"))
    numbered = assign_ids(lengths, [F.col("doc_id").desc()], "place")
    count = max(numbered.count(), 1)
    after = numbered.select(F.col("doc_id").alias("next_id"), F.col("place").alias("next_place"))
    follows = numbered.join(after, F.col("place") % F.lit(count) + 1 == F.col("next_place"))
    same = Window.partitionBy("doc_id").orderBy("doc_id", "text")
    printed = (
        texts.withColumn("fingerprint", fingerprint(F.col("text")))
        .withColumn("__before", F.lag("doc_id").over(same))
        .where("__before is null")
        .drop("__before")
    )
    heads = printed.join(
        follows.select(F.col("doc_id").alias("before_id"), F.col("next_id").alias("doc_id"), "longest"), "doc_id"
    ).select(
        "before_id",
        F.substring("text", F.lit(1), F.floor(F.col("longest") / 3).cast("int")).alias("head"),
        F.col("fingerprint").alias("next_fingerprint"),
    )
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = (
        printed.join(heads, F.col("doc_id") == F.col("before_id"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn(
            "edited",
            F.concat(
                F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring("head", F.lit(1), third)
            ),
        )
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    )
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
