"""Toxicity scores that see through disguised spelling.

Disguises (digits and signs for letters, letters set apart, letters repeated)
are treated as a noisy channel: a disguised word spans a lattice of the letters
each character may stand for, and Viterbi decoding picks the likeliest word
under a character trigram model counted over the whole corpus. The restored
text is then scored by a logistic model of words and word beginnings, and of
how often they occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a character may stand for besides itself.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
KINDS = 64  # letter codes: 0 for anything but a letter, KINDS - 1 for letters beyond the table
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿßœ"
CODES = np.array([LETTERS.find(chr(c)) + 1 or (KINDS - 1 if chr(c).isalpha() else 0) for c in range(0x250)], np.int64)
CHANGE_COST, DROP_COST, READ_OVER_COST = 1.0, 2.5, 7.0
WORD_SCORE = -5.0  # log-odds a character, from which on digits and signs alone are read as a word
BETWEEN = " .*_-"
SINGLE = rf"(?:[^\W\d_]|[{re.escape(''.join(STANDS_FOR))}])"
SET_APART = re.compile(rf"(?<!\w)(?:{SINGLE}[{BETWEEN}]{{1,2}}){{2,}}{SINGLE}(?!\w)")
EDGE = re.compile(r"^[^\w@$€(|+]+|[^\w@$€|+!]+$|(?<=\w)!+$|([@$€|+!#%&*])\1{2,}\W*$")
DISGUISED = re.compile(r"[\d@$!|+€(]|[^\w]|_|([^\W\d_])\1\1")
BEGINNINGS = range(4, 8)
COUNTED = 3
MEMO = 1 << 20


def letter_trigrams(documents: DataFrame) -> np.ndarray:
    """Log-odds of each letter after two others, from counts over all texts; shape (KINDS,) * 3.

    The table has a fixed size; only partial counts travel.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(KINDS**3, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                text = " ".join(t for t in batch.column(0).slice(at, 256).to_pylist() if t).lower()
                points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
                codes = CODES[np.minimum(points, len(CODES) - 1)]
                grams = (codes[:-2] * KINDS + codes[1:-1]) * KINDS + codes[2:]
                total += np.bincount(grams, minlength=KINDS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = documents.select(F.col("text").cast("string")).mapInArrow(count, "gram long, n long")
    table = np.full(KINDS**3, 0.1)
    for gram, n in counts.groupBy("gram").agg(F.sum("n")).toLocalIterator():
        table[gram] += n
    table = table.reshape(KINDS, KINDS, KINDS)
    return np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32)


def _code(letter: str) -> int:
    return int(CODES[min(ord(letter), len(CODES) - 1)])


def restore(token: str, trigrams: np.ndarray) -> str:
    """The likeliest word behind a disguised token: Viterbi over the letters its characters may stand for.

    Blanks between letters set apart are read over or end a word. Numbers that make no likely word give none.
    """
    states: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    before = ""
    for char in token:
        options = [(char, 0.0)] if char.isalpha() else [("", READ_OVER_COST if char in STANDS_FOR else DROP_COST)]
        options += [(letter, CHANGE_COST) for letter in STANDS_FOR.get(char, "")]
        if char == " ":
            options.append((" ", DROP_COST))
        if char == before and char.isalpha():
            options.append(("", 0.5))  # a repeated letter may be one
        before = char
        reached: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, word) in states.items():
            for letter, cost in options:
                code = _code(letter) if letter else b
                key = (b, code) if letter else (a, b)
                value = score - cost + (float(trigrams[a, b, code]) if letter else 0.0)
                if key not in reached or value > reached[key][0]:
                    reached[key] = (value, (word, letter) if letter else word)
        states = reached
    best, word = max((score + float(trigrams[a, b, 0]), word) for (a, b), (score, word) in states.items())
    if best < WORD_SCORE * len(token) and not any(c.isalpha() for c in token):
        return ""
    letters = []
    while word:
        word, letter = word
        letters.append(letter)
    return "".join(reversed(letters))


class Reader:
    """Turns texts into counts of features: restored words and their beginnings. Remembers the tokens it has seen."""

    def __init__(self, trigrams: np.ndarray, known: Iterable[str] | None = None):
        self.trigrams = trigrams
        self.known = None if known is None else frozenset(known)
        self.memo: dict[str, tuple[str, ...]] = {}

    def features_of(self, token: str) -> tuple[str, ...]:
        word = EDGE.sub("", token)
        if DISGUISED.search(word):
            readable = any(c.isalpha() for c in word) or all(c in STANDS_FOR or c in BETWEEN for c in word)
            word = restore(word, self.trigrams) if readable else ""
        words = word.split()
        found = [f"={word}" for word in words]
        found += [word[:n] for word in words for n in BEGINNINGS if len(word) > n]
        return tuple(f for f in found if self.known is None or f in self.known)

    def read(self, text: str) -> list[str]:
        """Feature names, each as ``name/k`` for every k up to its count, at most COUNTED."""
        text = text.lower()
        apart = [m[0] for m in SET_APART.finditer(text)]
        text = SET_APART.sub(" ", text) if apart else text
        counts: Counter[str] = Counter()
        memo = self.memo
        for token in text.split() + apart:
            features = memo.get(token)
            if features is None:
                if len(memo) >= MEMO:
                    memo.clear()
                features = memo[token] = self.features_of(token)
            if features:
                counts.update(features)
        return [f"{f}/{k}" for f, n in counts.items() for k in range(1, min(n, COUNTED) + 1)]


def train(
    documents: DataFrame, labelled: DataFrame, trigrams: np.ndarray, train_rows: int = 8000, n_features: int = 2000, seed: int = 5
) -> dict[str, float]:
    """Weights by feature (``""``: the intercept) from ``labelled`` (doc_id, toxic 0/1).

    Fits on at most ``train_rows`` labelled documents, drawn by hash, and the
    ``n_features`` features that tell the classes apart best there. With no or one class
    among the labels, every text gets the same score: that class, or 0 without labels.
    """
    chosen = (
        labelled.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(train_rows)
    )
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("toxic", "text")

    def features(known: frozenset[str] | None):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = None if known is None else {k.rpartition("/")[0] for k in known}
            reader = Reader(trigrams, names)
            for batch in batches:
                lists = [[f for f in reader.read(t or "") if known is None or f in known] for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.string()))], ["toxic", "features"])

        return texts.mapInArrow(read, "toxic int, features array<string>")

    classes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(classes) < 2:
        return {"": 20.0 if 1 in classes else -20.0}
    toxic, clean = (F.lit(float(classes[c])) for c in (1, 0))
    seen = features(None).select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")
    )
    expected = (F.col("t") + F.col("c")) * toxic / (toxic + clean)
    apart = F.pow(F.col("t") - expected, 2) / expected
    best = seen.where("t + c >= 3").orderBy(apart.desc(), "feature").limit(n_features)
    names = sorted(r["feature"] for r in best.select("feature").collect())
    if not names:
        share = classes[1] / (classes[0] + classes[1])
        return {"": float(np.log(share / (1 - share)))}
    vectors = CountVectorizerModel.from_vocabulary(names, inputCol="features", outputCol="vector", binary=True)
    model = LogisticRegression(
        featuresCol="vector", labelCol="toxic", regParam=0.003, standardization=False, maxIter=60
    ).fit(vectors.transform(features(frozenset(names))))
    return {"": model.intercept} | dict(zip(names, model.coefficients.toArray().tolist()))


def score_toxicity(documents: DataFrame, trigrams: np.ndarray, weights: dict[str, float]) -> DataFrame:
    """(doc_id, score) for every document; a null text counts as empty and gets the intercept's score."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((trigrams, weights))  # both have a fixed size

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams, weights = shared.value
        reader = Reader(trigrams, {k.rpartition("/")[0] for k in weights if k})
        for batch in batches:
            sums = [weights[""] + sum(weights.get(f, 0.0) for f in reader.read(t or "")) for t in batch.column(1).to_pylist()]
            scores = pa.array([1 / (1 + exp(-max(-50.0, min(50.0, s)))) for s in sums], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, score double"
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document is set aside for testing: a quarter of the ids, by CRC-32 of the id's text."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_report(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, **settings) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document, learned from the labels that are not held out."""
    trigrams = letter_trigrams(documents)
    weights = train(documents, labels.where(~held_out()), trigrams, **settings)
    return score_toxicity(documents, trigrams, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, **settings) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more. Rows without a doc_id stay."""
    toxic = toxicity_report(documents, labels, threshold, **settings).where("predicted = 1").select("doc_id")
    return documents.join(toxic.where("doc_id is not null").distinct(), "doc_id", "left_anti").select(documents.columns)
