"""Tables derived from metadata documents, brought up to date by deriving only the datasets whose document changed.

Beside the tables lie the documents' digests, so the next refresh needs neither the old documents nor a
comparison of the tables: documents with a new digest are parsed again, rows of all other datasets are copied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.plans import catalog

# What is derived from a document alone; every table has the dataset's id as ``ds_id``.
DOCUMENT_TABLES = {
    "grants": catalog.build_grants,
    "funds": lambda docs: catalog.build_funds(catalog.build_grants(docs)),
    "software_mentions": catalog.build_software_mentions,
    "analyzes": lambda docs: catalog.build_analyzes(catalog.build_software_mentions(docs)),
    "software_license": catalog.build_dataset_software_license,
    "author_mentions": catalog.build_author_mentions,
}


def document_digests(docs: DataFrame) -> DataFrame:
    """(ds_id, digest): the hashes of each dataset's documents; copies of a document count."""
    return docs.groupBy(F.col("dataset_persistent_id").alias("ds_id")).agg(
        F.sort_array(F.collect_list(F.xxhash64(*sorted(docs.columns)))).alias("digest")
    )


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_document_tables(docs: DataFrame, out: str) -> None:
    """Derive every table from all of ``docs`` and write them and the digests under ``out``."""
    _stored(document_digests(docs), f"{out}/digests")
    for name, build in DOCUMENT_TABLES.items():
        _stored(build(docs), f"{out}/{name}")


def open_document_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables that ``store_document_tables`` or ``refresh_document_tables`` wrote under ``folder``."""
    return {name: spark.read.parquet(f"{folder}/{name}") for name in DOCUMENT_TABLES}


def refresh_document_tables(stored: str, docs: DataFrame, out: str) -> DataFrame:
    """Write the version of the tables under ``stored`` that ``docs`` gives to ``out``; return what changed.

    ``docs`` holds all documents of the newer harvest. Returns (table_name, ds_id, rows_before, rows_after) for every
    dataset whose document is new, gone or different, where it has rows in either version. The stored version is left
    as it is, so a failed refresh can be run again; refreshing again from the same documents changes nothing.
    """
    spark = docs.sparkSession
    digests = _stored(document_digests(docs), f"{out}/digests")
    old = spark.read.schema(digests.schema).parquet(f"{stored}/digests").toDF("old_id", "old_digest")
    moved = digests.join(old, F.col("ds_id").eqNullSafe(F.col("old_id")), "full").where("not (digest <=> old_digest)")
    # a dataset without an id has a digest too, so the side that has one tells where the id comes from
    touched = _stored(
        moved.select(F.when(F.col("digest").isNull(), F.col("old_id")).otherwise(F.col("ds_id")).alias("touched_id")), f"{out}/touched"
    )
    changed = _stored(docs.join(touched, F.col("dataset_persistent_id").eqNullSafe(F.col("touched_id")), "left_semi"), f"{out}/changed")
    changes = []
    for name, build in DOCUMENT_TABLES.items():
        fresh = _stored(build(changed), f"{out}/derived/{name}")
        before = spark.read.schema(fresh.schema).parquet(f"{stored}/{name}")
        same = F.col("ds_id").eqNullSafe(F.col("touched_id"))
        before.join(touched, same, "left_anti").unionByName(fresh).write.parquet(f"{out}/{name}")
        versions = before.join(touched, same, "left_semi").select("ds_id", F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
            fresh.select("ds_id", F.lit(0).alias("b"), F.lit(1).alias("a"))
        )
        changes.append(
            versions.groupBy(F.lit(name).alias("table_name"), "ds_id").agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"))
        )
    return reduce(DataFrame.unionByName, changes)
