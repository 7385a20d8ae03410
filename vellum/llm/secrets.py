"""Find secrets in texts: candidate strings, and a random forest that removes the false positives.

A candidate is a value in quotes or after ``:`` or ``=``, of any length and
with any signs, or else a run of at least 16 letters, digits and ``_+/-``. It has
a digit or a capital after a small letter, unless a name such as ``password``
stands before it. Every place of a candidate counts. The forest judges its length, the
changes between kinds of characters in it, how much of it corpus words cover,
and how often findings in the same source and next to the same words were
secrets. It learns from labelled findings; where the caller has none, known
formats label some of the corpus's own candidates. Everything runs as DataFrame
expressions and Spark's own forest.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.session import run_folder

TELLING = "(?:secret|token|passw(?:or)?d|api_?-?key|access_?-?key|private_?-?key|credential|auth)"
ASSIGNS = rf"""(?i:{TELLING})["']?\s{{0,3}}[:=]\s{{0,3}}"""
# None starts inside a word; saying so first spares most places the other tests.
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?:%s)" % "|".join(
    (
        rf"""(?<=")(?<={ASSIGNS}")[^"\n]++(?=")""",  # these two may hold blanks
        rf"""(?<=')(?<={ASSIGNS}')[^'\n]++(?=')""",
        r"""(?<=(?<![\p{L}\p{N}])["'`])[^\s"'`]++(?=["'`])""",
        r"""(?<=[:=]\s{0,3})(?<=[\p{L}\p{N}_"']\s{0,3}[:=]\s{0,3})(?!//)[^\s"'`]*[^\s"'`.,;)\]}>]""",
        r"[A-Za-z0-9_+/-]{16,}+={0,2}+",
    )
)
MAY_HOLD = r"""["'`:=]|(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16}"""  # true of every text with a candidate
MIXED = "[0-9]|[a-z][A-Z]"
CHANGE = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[_+/=-])(?=[^_+/=-])"
CONTEXT = 40
NEAR = 8  # parts of a text, candidates and what lies between them, that give a candidate's context
BLOCK = 512  # parts whose places are summed in one go; an array grows by being copied
MARK = "\x01"  # set around candidates; one in a text reads as a blank
LAST_WORD = r"([\p{L}_-]+)[^\p{L}]*$"
FIRST_WORD = r"^[^\p{L}]*([\p{L}_-]+)"
# Known formats: a credential given to a name that says so, or with its issuer's prefix; and numbers or ids that are none.
ASSIGNED = rf"""{ASSIGNS}["']?$"""
ISSUED = "^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-|sk_live_|AIza|eyJ[A-Za-z0-9_-]{10,})"
HARMLESS = "^([0-9_+/=.,:%-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[a-z]+([-_/][a-z0-9]+)+)$"
FEATURES = ["length", "changes", "kinds", "digits", "coverage", "path_rate", "before_rate", "after_rate"]


def find_candidates(documents: DataFrame) -> DataFrame:
    """(doc_id, path, start, candidate, before, after), one row per place of a candidate.

    ``path`` is the document's source; ``start`` counts code points from 0; ``before`` and ``after`` hold
    up to 40 characters. Null texts have no candidates. The time a text takes grows in step with its length.
    """
    marked = F.regexp_replace(F.translate("text", MARK, " "), CANDIDATE, f"{MARK}$0{MARK}")
    sizes = F.transform("parts", F.length)  # parts are gap, candidate, gap, ..., gap
    blocks = F.transform(F.sequence(F.lit(0), F.size("parts") - 1, F.lit(BLOCK)), lambda at: F.slice("sizes", at + 1, BLOCK))
    block = lambda i: F.floor(i / BLOCK).cast("int")
    near = lambda parts, places: F.concat(*(F.coalesce(F.get(parts, at), F.lit("")) for at in places))
    described = lambda i: F.struct(
        (F.get("block_starts", block(i)) + F.get(F.get("places", block(i)), i % BLOCK)).alias("start"),
        F.get("parts", i).alias("candidate"),
        F.right(near("tails", (i - k for k in range(NEAR, 0, -1))), F.lit(CONTEXT)).alias("before"),
        F.left(near("heads", (i + k for k in range(1, NEAR + 1))), F.lit(CONTEXT)).alias("after"),
    )
    return (
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("path"), F.col("text").cast("string")
        )
        .where(F.col("text").rlike(MAY_HOLD))
        .select("doc_id", "path", F.split(marked, MARK).alias("parts"))
        .where(F.size("parts") > 1)
        .select("*", sizes.alias("sizes"))
        .select("*", blocks.alias("blocks"))
        .select(
            "doc_id",
            "path",
            "parts",
            F.transform("blocks", _starts).alias("places"),
            _starts(F.transform("blocks", lambda b: F.aggregate(b, F.lit(0), lambda x, y: x + y))).alias("block_starts"),
            F.transform("parts", lambda p: F.right(p, F.lit(CONTEXT))).alias("tails"),
            F.transform("parts", lambda p: F.left(p, F.lit(CONTEXT))).alias("heads"),
        )
        .select("doc_id", "path", F.inline(F.transform(F.sequence(F.lit(1), F.size("parts") - 2, F.lit(2)), described)))
        .where(F.col("candidate").rlike(MIXED) | F.col("before").rlike(ASSIGNED))
    )


def _starts(sizes: Column) -> Column:
    """Where each of some pieces of the given ``sizes`` starts, laid end to end."""
    first = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))
    after = lambda state, size: F.struct((state["end"] + size).alias("end"), F.array_append(state["starts"], state["end"]).alias("starts"))
    return F.aggregate(sizes, first, after)["starts"]


def known_findings(candidates: DataFrame) -> DataFrame:
    """``candidates`` that a known format settles, with ``label`` 1 (secret) or 0."""
    label = (
        F.when(F.col("candidate").rlike(ISSUED), 1)
        .when(F.col("candidate").rlike(HARMLESS), 0)
        .when(F.col("before").rlike(ASSIGNED), 1)
    )
    return candidates.withColumn("label", label).where("label is not null")


def vocabulary(documents: DataFrame, least: int = 20) -> DataFrame:
    """(word): lower-case words of 3 to 12 letters a-z that occur in at least ``least`` texts."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![a-z])[a-z]{3,12}+(?![a-z])"), F.lit(0)))
    return documents.select(F.explode(words).alias("word")).groupBy("word").count().where(F.col("count") >= least).select("word")


def _described(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """Adds what can be told from a candidate and its neighbours alone."""
    text = F.col("candidate")
    runs = (
        candidates.select("candidate")
        .distinct()
        .select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,12}"), F.lit(0))).alias("word"))
    )
    covered = runs.join(words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    return candidates.join(covered, "candidate", "left").withColumns(
        {
            "length": F.length(text).cast("double"),
            "changes": F.regexp_count(text, F.lit(CHANGE)) / F.length(text),
            "kinds": F.size(F.array_distinct(F.split(text, ""))) / F.length(text),
            "digits": F.regexp_count(text, F.lit("[0-9]")) / F.length(text),
            "coverage": F.coalesce("covered", F.lit(0)) / F.length(text),
            "before_word": F.lower(F.regexp_extract("before", LAST_WORD, 1)),
            "after_word": F.lower(F.regexp_extract("after", FIRST_WORD, 1)),
            "path": F.coalesce("path", F.lit("")),
        }
    )


def _with_rates(findings: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds how often other labelled findings with the same path or neighbouring word were secrets (0.5 where unknown)."""
    own = F.coalesce(F.col("label"), F.lit(0)) if "label" in findings.columns else F.lit(0)
    one = F.when(F.col("label").isNotNull(), 1).otherwise(0) if "label" in findings.columns else F.lit(0)
    for key, name in (("path", "path_rate"), ("before_word", "before_rate"), ("after_word", "after_rate")):
        rates = labelled.groupBy(key).agg(F.sum("label").alias("__pos"), F.count(F.lit(1)).alias("__all"))
        findings = findings.join(rates, key, "left").withColumn(
            name,
            (F.coalesce("__pos", F.lit(0)) - own + 1) / (F.coalesce("__all", F.lit(0)) - one + 2),
        ).drop("__pos", "__all")
    return findings


def scan_secrets(
    documents: DataFrame,
    labelled: DataFrame | None = None,
    train_rows: int = 20_000,
    trees: int = 20,
    depth: int = 6,
    seed: int = 11,
) -> DataFrame:
    """(doc_id, path, start, n_chars, candidate, score, is_secret) for every candidate of every document.

    ``labelled`` has the columns of ``find_candidates`` and ``label``; it defaults to the corpus's
    ``known_findings``. All of them count for the rates of sources and neighbouring words; the forest is
    fitted on at most about ``train_rows`` of them, drawn by hash, in each class's share. Where the labels
    have one class only, every candidate gets that class; without labels none is a secret.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "secrets")
    find_candidates(documents).write.parquet(f"{folder}/found")
    _described(spark.read.parquet(f"{folder}/found"), vocabulary(documents)).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    marked = known_findings(candidates) if labelled is None else _described(labelled, vocabulary(documents))
    marked.write.parquet(f"{folder}/labelled")
    marked = spark.read.parquet(f"{folder}/labelled")
    columns = ["doc_id", "path", "start", F.length("candidate").cast("long").alias("n_chars"), "candidate"]
    classes = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    if len(classes) < 2:
        score = F.lit(float(next(iter(classes), 0)))
        return candidates.select(*columns, score.alias("score"), (score >= 0.5).alias("is_secret"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt")
    drawn = marked.orderBy(F.xxhash64(F.lit(seed), "candidate", "doc_id"), "doc_id", "start")
    share = min(1.0, train_rows / sum(classes.values()))
    sample = reduce(DataFrame.union, (drawn.where(F.col("label") == c).limit(math.ceil(n * share)) for c, n in sorted(classes.items())))
    model = forest.fit(assemble.transform(_with_rates(sample, marked)))
    judged = model.transform(assemble.transform(_with_rates(candidates, marked)))
    score = vector_to_array("probability")[1]
    return judged.select(*columns, score.alias("score"), (score >= 0.5).alias("is_secret"))


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]", **settings) -> DataFrame:
    """``documents`` with every secret in their texts replaced by ``mark``; ``n_chars``, where present, follows the text.

    A secret goes wherever its document repeats it; one under 16 characters only where it is no part of a longer word.
    """
    literal = lambda s: F.concat(F.lit(r"\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = lambda s: F.concat(F.lit(r"(?<![\p{L}\p{N}])"), literal(s), F.lit(r"(?![\p{L}\p{N}])"))
    pattern = lambda s: F.when(F.length(s) < 16, alone(s)).otherwise(literal(s))
    secrets = (
        scan_secrets(documents, **settings)
        .where("is_secret and doc_id is not null")
        .groupBy(F.col("doc_id").alias("__id"))
        .agg(F.sort_array(F.collect_set(F.struct(F.col("n_chars"), F.col("candidate"))), asc=False)["candidate"].alias("__secrets"))
    )
    put = mark.replace("\\", r"\\").replace("$", r"\$")
    text = F.regexp_replace("text", F.array_join(F.transform("__secrets", pattern), "|"), F.lit(put))
    redacted = documents.join(secrets, F.col("doc_id") == F.col("__id"), "left").withColumn(
        "text", F.when(F.col("__secrets").isNull(), F.col("text")).otherwise(text)
    )
    if "n_chars" in documents.columns:
        changed = F.length("text").cast(documents.schema["n_chars"].dataType)
        redacted = redacted.withColumn("n_chars", F.when(F.col("__secrets").isNull(), F.col("n_chars")).otherwise(changed))
    return redacted.select(documents.columns)
