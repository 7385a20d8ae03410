"""Lasting ids for what harvests name only by text: collections, publications, authors, agencies and languages.

Numbering each harvest afresh would give one new author a place in the middle
and every later author another id. The key map is stored instead: a refresh
looks up known keys, numbers only new ones, and never gives an id twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators.ids import extend_ids
from vellum.plans.catalog import Catalog
from vellum.session import run_folder

KEYS = ("kind", "key")


def catalog_keys(cat: Catalog) -> DataFrame:
    """(kind, key, page_start, item_pos): every key of the catalog once; only collections have a place in the harvest.

    The root collection has none, so it sorts after the others.
    """
    nowhere = (F.lit(None).cast("bigint").alias("page_start"), F.lit(None).cast("int").alias("item_pos"))
    listed = cat.harvest.collection_items.groupBy("identifier").agg(F.min(F.struct("page_start", "item_pos")).alias("at"))
    texts = {
        "publication": cat.publications.select("citation"),
        "author": cat.author_mentions.select("name").where("name is not null"),
        "agency": cat.funding_agencies.select("agency"),
        "software": cat.software.select("name"),
    }
    parts = [
        listed.select(F.lit("collection").alias("kind"), F.col("identifier").alias("key"), "at.page_start", "at.item_pos"),
        cat.spark.range(1).select(F.lit("collection").alias("kind"), F.lit(cat.root).alias("key"), *nowhere),
        *(df.distinct().select(F.lit(kind).alias("kind"), F.col(df.columns[0]).alias("key"), *nowhere) for kind, df in texts.items()),
    ]
    return reduce(DataFrame.unionByName, parts)


def update_key_map(cat: Catalog, stored: DataFrame | None, out: str) -> DataFrame:
    """Write the next key map (kind, key, id, present) to ``out`` and return it.

    Keys of the ``stored`` map keep their ids, also those the catalog no longer
    has (``present`` is false for them). The stored map itself is left as it is,
    so an update that fails can run again, and one from the same catalog changes
    no id.
    """
    folder = run_folder(cat.spark, "catalog_keys")
    catalog_keys(cat).write.parquet(folder)
    found = cat.spark.read.schema("kind string, key string, page_start long, item_pos int").parquet(folder)
    order = [F.col("page_start").asc_nulls_last(), F.col("item_pos").asc_nulls_last(), F.col("key").asc_nulls_last()]
    ids = extend_ids(stored, found, KEYS, order, within="kind")
    now = found.select(F.col("kind").alias("__kind"), F.col("key").alias("__key"))
    marked = ids.join(now, (F.col("kind") == F.col("__kind")) & F.col("key").eqNullSafe(F.col("__key")), "left")
    marked.select("kind", "key", "id", F.col("__kind").isNotNull().alias("present")).write.parquet(out)
    return cat.spark.read.schema("kind string, key string, id long, present boolean").parquet(out)
