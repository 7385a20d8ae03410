"""Mix sources of documents to target weights, and deal the mix to output shards.

Sizes are counted in words. A source's target is met by whole copies of all its
documents and, for the rest, by blocks of documents drawn in random order, the
last one cut short, so the words taken equal the target.

How many blocks of each source an output shard gets is drawn by a splitting
tree: the root holds every source's block quota, each node hands half of its
blocks to its left child by drawing without replacement (which makes the counts
multivariate hypergeometric), and each leaf is a shard. The shards then take
disjoint runs of each source's permuted blocks, and every shard is shuffled
within itself. All draws come from hashes of a seed, so reruns agree.

Only narrow rows are shuffled: a source is split into blocks before its
documents are ordered, so no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.operators.ids import assign_ids
from vellum.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"


def _unit(*parts: Column) -> Column:
    """A number in [0, 1) drawn from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(float(1 << 53))


def _row_hash() -> Column:
    """Stands in for a missing doc_id; null where there is one."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64(F.col("text").cast("string"), F.col("source").cast("string")))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float = 3.0) -> DataFrame:
    """(source, source_no, weight, source_size, target) from (source, size).

    Sources take ``weights`` in turn, by code point, a null source last. Targets
    share the total size by weight; none exceeds ``most`` times its source, and
    what that leaves over is shared by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = assign_ids(totals, [F.col("source").asc_nulls_last()], "source_no").withColumn(
        "weight",
        F.element_at(
            F.array(*(F.lit(float(w)) for w in weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int")
        ),
    )
    cap = F.col("source_size") * F.lit(most)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0  # words for a weight of 1; grows until no further source is capped
    while True:
        full = cap <= F.col("weight") * F.lit(share)
        capped, rest = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        grown = (total - (capped or 0.0)) / rest if rest else share
        if grown <= share:
            break
        share = grown
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(share)))


def shard_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """(source_no, shard, quota): block quotas (source_no, quota) split over ``2 ** levels`` shards."""
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source_no", "quota"))).alias("quotas")).select(
        F.lit(0).cast("long").alias("shard"), "quotas"
    )

    def draw(state: Column, source: Column, level: int) -> Column:
        """Pass a source's blocks by one at a time; each goes left with the odds of the places left there."""
        start = F.struct(state["places"].alias("places"), state["blocks"].alias("blocks"))

        def one(left: Column, number: Column) -> Column:
            chance = _unit(F.lit(seed), F.lit(level), F.col("shard"), source["source_no"], number)
            goes = (chance * left["blocks"] < left["places"]).cast("long")
            return F.struct((left["places"] - goes).alias("places"), (left["blocks"] - 1).alias("blocks"))

        numbers = F.when(source["quota"] > 0, F.sequence(F.lit(1).cast("long"), source["quota"])).otherwise(
            F.array().cast("array<bigint>")
        )
        after = F.aggregate(numbers, start, one)
        return F.struct(
            after["places"].alias("places"), after["blocks"].alias("blocks"), F.array_append(state["rests"], after["places"]).alias("rests")
        )

    for level in range(levels):
        blocks = F.aggregate("quotas", F.lit(0).cast("long"), lambda total, s: total + s["quota"])
        start = F.struct(
            F.floor((blocks + 1) / 2).alias("places"), blocks.alias("blocks"), F.array().cast("array<bigint>").alias("rests")
        )
        drawn = nodes.withColumn("places", F.floor((blocks + 1) / 2)).withColumn(
            "rests", F.aggregate("quotas", start, lambda state, s: draw(state, s, level))["rests"]
        )
        left = F.transform(
            F.arrays_zip("quotas", "rests", F.concat(F.array("places"), "rests").alias("befores")),
            lambda z: F.struct(
                z["quotas"]["source_no"].alias("source_no"),
                (z["befores"] - z["rests"]).alias("quota"),
                (z["quotas"]["quota"] - z["befores"] + z["rests"]).alias("right"),
            ),
        )
        split = drawn.select("shard", F.filter(left, lambda s: s["source_no"].isNotNull()).alias("split"))
        side = lambda name: F.transform("split", lambda s: F.struct(s["source_no"].alias("source_no"), s[name].alias("quota")))
        nodes = split.select(
            F.inline(
                F.array(
                    F.struct((F.col("shard") * 2).alias("shard"), side("quota").alias("quotas")),
                    F.struct((F.col("shard") * 2 + 1).alias("shard"), side("right").alias("quotas")),
                )
            )
        )
    return nodes.select("shard", F.inline("quotas")).where("quota > 0")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    shard_words: int = 16_000_000,
    blocks_per_shard: int = 16,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """The mix's plan: a table of documents and a table of the copies it takes.

    * documents: doc_id, source, size, source_size, target, one row per row of ``documents``.
    * copies: doc_id, row_hash (for rows without a doc_id), row_key, copy, shard, place, words; a document's first ``words`` words go
      to ``shard``, sorted there by ``place``. No document is taken more than ``most`` (rounded up) times.

    Shards hold ``shard_words`` words at most on average, their number being a power of two; the
    corpus is cut into ``blocks_per_shard`` blocks for each, and 4096 at least. Texts that are null or blank have no words and are never taken; a null
    source is a source of its own.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "mix")
    documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row_key"),
        _row_hash().alias("row_hash"),
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.schema("doc_id long, source string, size long, row_key long, row_hash long").parquet(f"{folder}/sizes")
    sources = source_targets(sizes, weights, most)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    levels = max(0, (-(-total // shard_words) - 1).bit_length())
    block_words = max(1, -(-total // max(4096, blocks_per_shard << levels)))
    planned = sources.select(
        F.col("source").alias("name"),
        "source_no",
        "source_size",
        "target",
        F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).alias("n_blocks"),
        F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0).alias("whole"),
    ).withColumn("rest", (F.round("target") - F.col("whole") * F.col("source_size")).cast("long"))
    rows = (
        sizes.join(planned, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("draw", _unit(F.lit(seed), "doc_id", "row_hash"))
        .withColumn("block", F.floor(F.col("draw") * F.col("n_blocks")))
    )
    block_sizes = rows.groupBy("source_no", "block", "whole", "rest").agg(F.sum("size").alias("block_size"))
    in_source = Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = block_sizes.withColumn("start", F.coalesce(F.sum("block_size").over(in_source), F.lit(0)))
    takes = starts.withColumn("copies", F.col("whole") + (F.col("start") < F.col("rest")).cast("long")).where(
        "copies > 0 and block_size > 0"
    )
    takes.select("source_no", "block", "start", "copies").write.parquet(f"{folder}/blocks")
    takes = spark.read.schema("source_no long, block long, start long, copies long").parquet(f"{folder}/blocks")
    quotas = takes.groupBy("source_no").agg(F.sum("copies").alias("quota"))
    dealt = shard_quotas(quotas, levels, seed)
    by_source = Window.partitionBy("source_no")
    runs = dealt.withColumn(
        "first", F.sum("quota").over(by_source.orderBy("shard")) - F.col("quota")
    ).select("source_no", "shard", F.explode(F.sequence(F.col("first") + 1, F.col("first") + F.col("quota"))).alias("turn"))
    copies = takes.select("source_no", "block", "start", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    permuted = copies.withColumn(
        "turn",
        F.row_number()
        .over(by_source.orderBy(F.xxhash64(F.lit(seed), "source_no", "block", "copy"), "block", "copy"))
        .cast("long"),
    )
    drawn = permuted.join(runs, ["source_no", "turn"]).select("source_no", "block", "start", "copy", "shard")
    in_block = (
        Window.partitionBy("source_no", "block")
        .orderBy("draw", "doc_id", "row_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(in_block), F.lit(0)))
    left = F.greatest(F.lit(0), F.col("rest") - F.col("start") - F.col("before"))
    taken = (
        placed.join(drawn, ["source_no", "block"])
        .withColumn("words", F.when(F.col("copy") <= F.col("whole"), F.col("size")).otherwise(F.least("size", left)))
        .where("words > 0")
        .select("doc_id", "row_hash", "row_key", "copy", "shard", _unit(F.lit(seed), F.lit("place"), "row_key", "copy").alias("place"), "words")
    )
    return rows.select("doc_id", "row_key", "source", "size", "source_size", "target"), taken


def mix_report(documents: DataFrame, **settings) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document: the words the mix takes of it, repeats counted."""
    rows, taken = mix_sources(documents, **settings)
    words = taken.groupBy("row_key").agg(F.sum("words").alias("taken"))
    return rows.join(words, "row_key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """``documents`` as the mix takes them: repeated, left out, or (one per source) cut short after ``words`` words.

    Rows come shard by shard, shuffled within each shard. ``n_chars``, where the table has it,
    follows the text. Repeated rows of one doc_id are taken as often as any of them is.
    Rows without a doc_id take part like others, told apart by text and source.
    """
    _, taken = mix_sources(documents, **settings)
    copies = taken.groupBy("doc_id", "row_hash", "copy").agg(F.min("shard").alias("shard"), F.min("place").alias("place"), F.max("words").alias("words"))
    after_words = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    size = F.regexp_count("text", F.lit(WORD))
    mixed = documents.join(
        copies.select(*(F.col(c).alias(f"__{c}") for c in ("doc_id", "row_hash", "shard", "place", "words"))),
        F.col("doc_id").eqNullSafe(F.col("__doc_id")) & _row_hash().eqNullSafe(F.col("__row_hash")),
    ).withColumn(
        "text",
        F.when(F.col("__words") >= size, F.col("text")).otherwise(
            F.array_join(F.slice(F.split("text", after_words), 1, F.col("__words").cast("int")), "")
        ),
    )
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.repartition("__shard").sortWithinPartitions("__shard", "__place").select(documents.columns)
