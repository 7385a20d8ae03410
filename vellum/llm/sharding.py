"""Deal documents to shards of near equal size, keeping equal texts together.

Groups of equal texts are scheduled by longest processing time: the largest
first, each to the shard with the least so far, which a heap keeps at hand.
That order needs every group in one place, so small groups are first bundled:
a group smaller than one part in ``shards * parts`` of all bytes shares a
bundle, chosen by its hash, with others. The heap then sees no more than
``2 * shards * parts`` items at any size of corpus, and the last and smallest
of them decide how far apart the shards end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators.ids import assign_ids
from vellum.session import run_folder


def schedule(sizes: Iterable[tuple[int, int]], shards: int) -> dict[int, int]:
    """The shard of each item of (item, size): largest first, to the least loaded shard; ties go by number."""
    loads = [(0, shard) for shard in range(shards)]
    chosen = {}
    for size, item in sorted(((size, item) for item, size in sizes), key=lambda x: (-x[0], x[1])):
        load, shard = loads[0]
        chosen[item] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return chosen


def shard_documents(documents: DataFrame, shards: int = 8, parts: int = 1024) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot), one row per row of ``documents``.

    ``size`` is the text's UTF-8 bytes plus one, so empty texts weigh something
    too; a null text counts as empty. Equal texts share a shard, even if that
    shard then outgrows the others. ``slot`` numbers a shard's rows from 0, by
    doc_id. Rows without a doc_id, and rows that share one, are dealt like others.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    folder = run_folder(spark, "shards")
    documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("content"),  # texts whose hashes collide just stay together too
        F.monotonically_increasing_id().alias("row_key"),
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.schema("doc_id long, size long, text_crc32 long, content long, row_key long").parquet(f"{folder}/rows")

    total = rows.agg(F.sum("size")).first()[0] or 0
    least = -(-total // (shards * parts)) or 1
    groups = rows.groupBy("content").agg(F.sum("size").alias("size"))
    bundle = F.pmod(F.col("content"), F.lit(shards * parts))
    alone = F.col("size") >= least
    items = groups.groupBy(alone.alias("alone"), F.when(alone, F.col("content")).otherwise(bundle).alias("item")).agg(
        F.sum("size").alias("size")
    )
    sizes = {(row.alone, row.item): row.size for row in items.collect()}
    chosen = schedule(sizes.items(), shards)
    placed = spark.createDataFrame([(*item, shard) for item, shard in chosen.items()], "alone boolean, item long, shard int")
    large = placed.where("alone").select(F.col("item").alias("content"), F.col("shard").alias("own"))
    small = placed.where("not alone").select(F.col("item").alias("bundle"), F.col("shard").alias("shared"))

    dealt = (
        rows.join(F.broadcast(large), "content", "left")
        .withColumn("bundle", bundle)
        .join(F.broadcast(small), "bundle", "left")
        .select("doc_id", "size", "text_crc32", "row_key", F.coalesce("own", "shared").alias("shard"))
    )
    numbered = assign_ids(dealt, ["shard", "doc_id", "row_key"], "number")
    first = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")
    )
