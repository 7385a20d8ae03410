"""Bring a stored catalog up to date from a newer harvest, and tell what became of each row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.plans.catalog import Catalog
from vellum.plans.maintain import keyword_counts
from vellum.plans.metrics import datasets_by_subject
from vellum.plans.normalize import CATALOG_KEYS, store_harvest
from vellum.plans.reports import total_size
from vellum.sources.raw import Harvest

# Tables that a refresh compares, and the column that holds their downloads.
REFRESHED = {"files": "downloads", "dataset": "file_downloads", "collection": "file_downloads"}


def compare_rows(before: DataFrame, after: DataFrame, key: str, downloads: str) -> DataFrame:
    """(id, status, downloads) for every key of two versions of a table; nulls equal one another.

    ``status`` is added, removed, changed or unchanged; removed rows have no downloads.
    """
    values = [c for c in after.columns if c != key]
    old = before.select(F.col(key).alias("__key"), F.struct(*values).alias("__old"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col("__old")[c]) for c in values))
    status = (
        F.when(F.col("__key").isNull(), "added").when(F.col(key).isNull(), "removed").when(same, "unchanged").otherwise("changed")
    )
    return after.join(old, F.col(key) == F.col("__key"), "full").select(
        F.coalesce(key, "__key").alias("id"), status.alias("status"), F.col(downloads).cast("bigint").alias("downloads")
    )


def refresh_catalog(stored: dict[str, DataFrame], harvest: Harvest, out: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the next version of the ``stored`` tables from ``harvest`` under ``out``; return it and the changes.

    The stored version is left as it is, so a failed refresh can be run again. Refreshing from the
    same harvest again changes nothing.
    """
    fresh = store_harvest(harvest, out, [name for name in REFRESHED if name in stored])
    parts = [
        compare_rows(stored[name], fresh[name], CATALOG_KEYS[name][0], REFRESHED[name]).withColumn("table_name", F.lit(name))
        for name in fresh
    ]
    return fresh, reduce(DataFrame.unionByName, parts).select("table_name", "id", "status", "downloads")


# Bridge tables and reports that are stored beside the catalog: their keys, and the column a change reports.
STORED_REPORTS = {
    "subjects_table": (("ds_id", "subject"), None),
    "keywords_table": (("ds_id", "keyword"), None),
    "publications_table": (("citation",), "ds_id"),
    "keyword_counts": (("keyword",), "count_of"),
    "datasets_by_subject": (("subject",), "dataset_count"),
    "total_size": (("scope", "id"), "total_kb"),
}


def store_reports(cat: Catalog, out: str) -> dict[str, DataFrame]:
    """Write the stored reports of ``cat``, one folder each under ``out``, and return them."""
    tables = {
        "subjects_table": cat.subjects,
        "keywords_table": cat.keywords,
        "publications_table": cat.publications,
        "keyword_counts": keyword_counts(cat.keywords, None, None),
        "datasets_by_subject": datasets_by_subject(cat),
        "total_size": total_size(cat),
    }
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}")
    return {name: cat.spark.read.schema(df.schema).parquet(f"{out}/{name}") for name, df in tables.items()}


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], value: str | None) -> DataFrame:
    """(item_a, item_b, op, value): the rows to insert, delete or update to turn ``before`` into ``after``.

    Nulls equal one another, in keys as in other columns. ``value`` is the new text of that column.
    """
    old = before.select(*(F.col(c).alias(f"__{c}") for c in before.columns), F.lit(True).alias("__old"))
    same = lambda columns: reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns), F.lit(True))
    joined = after.withColumn("__new", F.lit(True)).join(old, same(keys), "full")
    op = F.when(F.col("__old").isNull(), "insert").when(F.col("__new").isNull(), "delete").when(~same(after.columns), "update")
    items = [F.when(F.col("__new").isNull(), F.col(f"__{k}")).otherwise(F.col(k)) for k in keys]
    text = F.lit(None) if value is None else F.when(F.col("__new").isNotNull(), F.col(value))
    return joined.select(
        items[0].alias("item_a"),
        (items[1] if len(items) > 1 else F.lit(None)).cast("string").alias("item_b"),
        op.alias("op"),
        text.cast("string").alias("value"),
    ).where("op is not null")


def refresh_reports(stored: dict[str, DataFrame], cat: Catalog, out: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the next version of the ``stored`` reports under ``out``; return it and every row that differs.

    The reports are derived anew, since one dataset may move publications, counts and sizes of
    others; the changes let a copy elsewhere be brought up to date row by row.
    """
    fresh = store_reports(cat, out)
    parts = [
        row_changes(stored[name], fresh[name], *STORED_REPORTS[name]).select(F.lit(name).alias("table_name"), "*") for name in fresh
    ]
    return fresh, reduce(DataFrame.unionByName, parts)
