"""Search the catalog's titles and descriptions from a stored index of their words.

A word is an unbroken run of letters and digits, or of anything else, so every
text is a row of words and a term cuts into pieces in the same places. A piece
inside a term is a whole word of the text; the first piece may begin, and the
last one end, in the middle of a word. The index lists the entries that hold
each word, and the short character runs of the distinct words, by which those
that match a piece are found. Only entries that hold a term's rarest piece are
compared with the term. The same index answers any terms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.plans.catalog import Catalog
from vellum.session import run_folder

WORD = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
RUNS = (1, 2, 3, 5, 8)  # sizes of the character runs; a piece is looked up by the largest it fills
PARTS = 32
SPREAD = 8  # files of a part, so that a word that most entries hold is not one task's work
ENTRY = "entry long, table_name string, id string, title string, description string"


def catalog_entries(cat: Catalog) -> DataFrame:
    """(table_name, id, title, description) of files, datasets, collections and publications."""
    none = F.lit(None).cast("string")
    parts = [
        cat.files.select(F.lit("files_table").alias("table_name"), F.col("file_id").alias("id"), "title", "description"),
        cat.datasets.select(F.lit("datasets_table"), "ds_id", "title", "description"),
        cat.collections.select(F.lit("collections_table"), "identifier", "title", none),
        cat.publications.select(F.lit("publications_table"), "citation", "citation", none),
    ]
    return reduce(DataFrame.union, parts)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _runs(text: Column) -> Column:
    """The distinct runs of characters of the sizes ``RUNS`` in ``text``."""

    def of_size(size: int) -> Column:
        starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.substring(text, i, size))

    return F.array_distinct(F.flatten(F.array(*map(of_size, RUNS))))


def _part(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def store_index(entries: DataFrame, out: str) -> None:
    """Write the index of ``entries`` (table_name, id, title, description) under ``out``.

    ``entries`` holds their text, ``listed`` the entries of each word, ``runs`` the
    words of each character run and how many entries hold them. Words are split
    into parts by hash, so a search with few terms opens few files.
    """
    spark = entries.sparkSession
    entries.withColumn("entry", F.monotonically_increasing_id()).select(
        "entry", "table_name", "id", "title", "description"
    ).write.parquet(f"{out}/entries")
    stored = spark.read.schema(ENTRY).parquet(f"{out}/entries")
    words = F.array_distinct(F.concat(_words(F.col("title")), _words(F.col("description"))))
    listed = stored.select("entry", F.explode(words).alias("word")).withColumn("part", _part("word"))
    file = (F.col("part") * SPREAD + F.pmod("entry", F.lit(SPREAD))).cast("int")
    listed.repartitionById(PARTS * SPREAD, file).sortWithinPartitions("part", "word").write.partitionBy("part").parquet(f"{out}/listed")
    held = spark.read.schema("word string, entry long, part int").parquet(f"{out}/listed").groupBy("word").agg(
        F.count(F.lit(1)).alias("entries")
    )
    held.select(F.explode(_runs(F.col("word"))).alias("run"), "word", "entries").write.parquet(f"{out}/runs")


def _matching_words(spark: SparkSession, index: str, pieces: DataFrame) -> DataFrame:
    """``pieces`` (piece, first, last) with each ``word`` that may stand where the piece does, and its ``entries``."""
    size = reduce(lambda shorter, n: F.when(F.length("piece") >= n, n).otherwise(shorter), RUNS[1:], F.lit(RUNS[0]))
    runs = spark.read.schema("run string, word string, entries long").parquet(f"{index}/runs")
    fits = (
        F.contains("word", "piece")
        & (F.col("first") | F.startswith("word", "piece"))
        & (F.col("last") | F.endswith("word", "piece"))
    )
    return pieces.withColumn("run", F.substring("piece", F.lit(1), size)).join(runs, "run").where(fits).drop("run")


def find_terms(spark: SparkSession, index: str, terms: DataFrame) -> DataFrame:
    """(term, table_name, id, in_title, in_description) for each entry that contains a term of ``terms``, taken literally.

    Case, accents and blanks count. Null and empty terms are left out, repeats count once.
    """
    terms = terms.select(F.col(terms.columns[0]).alias("term")).where("term <> ''").distinct()
    key = ["piece", "first", "last"]
    cut = terms.withColumn("pieces", _words(F.col("term"))).select("term", F.size("pieces").alias("n"), F.posexplode("pieces").alias("at", "piece"))
    cut = cut.select("term", "piece", (F.col("at") == 0).alias("first"), (F.col("at") == F.col("n") - 1).alias("last"))
    matching = _matching_words(spark, index, cut.select(key).distinct())
    # a term with a piece that no word matches is found nowhere
    rarest = (
        cut.join(matching.groupBy(key).agg(F.sum("entries").alias("entries")), key, "left")
        .groupBy("term")
        .agg(F.min(F.struct(F.coalesce("entries", F.lit(0)).alias("entries"), *key)).alias("rarest"))
        .where("rarest.entries > 0")
        .select("term", *(f"rarest.{c}" for c in key))
    )
    # stored, so that Spark knows their size and need not shuffle the index for a few words
    wanted = run_folder(spark, "search_words")
    rarest.join(matching, key).select("term", "word", _part("word").alias("part")).write.parquet(wanted)
    wanted = spark.read.schema("term string, word string, part int").parquet(wanted)
    listed = spark.read.schema("word string, entry long, part int").parquet(f"{index}/listed")
    entries = spark.read.schema(ENTRY).parquet(f"{index}/entries")
    has = lambda text: F.coalesce(F.contains(text, F.col("term")), F.lit(False))
    return (
        listed.join(wanted, ["part", "word"])
        .select("term", "entry")
        .distinct()
        .join(entries, "entry")
        .select("term", "table_name", "id", has(F.col("title")).alias("in_title"), has(F.col("description")).alias("in_description"))
        .where("in_title or in_description")
    )
