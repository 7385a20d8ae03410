"""Data quality checks: keys, references, allowed values and text widths.

Each check scans a table once, aggregates before any join, and returns only
the violations, so a clean input gives an empty frame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.schemas import ALLOWED_FILE_TYPES, ALLOWED_SUBJECTS, CATALOG_WIDTHS, RAW_KEYS
from vellum.sources.raw import Harvest


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Duplicate key values (one row each) and NULL keys (one row in total)."""
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        "key_value",
        F.when(F.col("key_value").isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("reason"),
        "rows",
    )


def primary_key_violations(harvest: Harvest, keys: dict[str, str] = RAW_KEYS) -> DataFrame:
    """Duplicate or missing natural keys of the landed raw tables."""
    return _union(key_violations(harvest.table(t), t, k) for t, k in keys.items())


def orphans(child: DataFrame, column: Column, parent_keys: DataFrame, reference: str) -> DataFrame:
    """Child values without a parent key, with the number of child rows carrying each.

    The child side is aggregated to distinct values first, so a hot value costs
    one row in the anti-join however many rows carry it.
    """
    values = (
        child.select(column.alias("__v"))
        .where(F.col("__v").isNotNull())
        .groupBy("__v")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("__p")).distinct()
    return values.join(parents, values["__v"] == parents["__p"], "left_anti").select(
        F.lit(reference).alias("reference"), F.col("__v").cast("string").alias("child_value"), "rows"
    )


def foreign_key_violations(h: Harvest) -> DataFrame:
    """References of the raw tables that point at no parent row; NULL passes."""
    dataset_ids = h.dataset_items.select("global_id")
    file_ids = h.file_items.select("file_id")
    account_ids = h.accounts.select("u_id")
    checks = [
        (h.file_items, F.col("dataset_persistent_id"), dataset_ids, "file_items.dataset_persistent_id"),
        (h.dataset_items, F.col("parent_alias"), h.collection_items.select("identifier"), "dataset_items.parent_alias"),
        (h.native_docs, F.col("dataset_persistent_id"), dataset_ids, "native_docs.dataset_persistent_id"),
        (
            h.download_metrics,
            F.col("id"),
            h.file_items.select(F.col("file_id").try_cast("bigint").alias("n")),
            "download_metrics.id",
        ),
        (h.download_events, F.col("file_id"), file_ids, "download_events.file_id"),
        (h.download_events, F.col("dataset_persistent_id"), dataset_ids, "download_events.dataset_persistent_id"),
        (h.download_events, F.col("u_id"), account_ids, "download_events.u_id"),
        (h.login_attempts, F.col("u_id"), account_ids, "login_attempts.u_id"),
    ]
    return _union(orphans(child, col, parent, ref) for child, col, parent, ref in checks)


def domain_violations(
    h: Harvest, subjects: Iterable[str] = ALLOWED_SUBJECTS, file_types: Iterable[str] = ALLOWED_FILE_TYPES
) -> DataFrame:
    """Subjects and file types outside the allowed lists, counted over all raw rows."""
    bad_subjects = (
        h.dataset_items.select(F.explode("subjects").alias("value"))
        .where(F.col("value").isNotNull() & ~F.col("value").isin(list(subjects)))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("subjects").alias("column_name"), "value", "rows")
    )
    bad_types = (
        h.file_items.select(F.col("file_type").alias("value"))
        .where(F.col("value").isNotNull() & ~F.col("value").isin(list(file_types)))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("file_type").alias("column_name"), "value", "rows")
    )
    return bad_subjects.unionByName(bad_types)


def width_violations(df: DataFrame, table_name: str, widths: dict[str, int]) -> DataFrame:
    """For one table, values longer than their declared width, in one aggregate."""
    aggs = []
    for i, (column, width) in enumerate(widths.items()):
        n = F.char_length(F.col(column))
        aggs += [F.count_if(n > F.lit(width)).alias(f"v{i}"), F.max(n).alias(f"m{i}")]
    stats = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(f"v{i}").alias("violations"),
                F.col(f"m{i}").cast("int").alias("max_chars"),
            )
            for i, column in enumerate(widths)
        ]
    )
    return (
        stats.select(F.inline(pairs))
        .where(F.col("violations") > 0)
        .select(F.lit(table_name).alias("table_name"), "column_name", "violations", "max_chars")
    )


def length_violations(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]] = CATALOG_WIDTHS) -> DataFrame:
    """Catalog text values longer than their declared column widths, in characters."""
    return _union(width_violations(tables[t], t, w) for t, w in widths.items())


def longest_values(df: DataFrame, table_name: str) -> DataFrame:
    """Longest value, in characters, of every top-level string column of one table."""
    columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    stats = df.agg(*[F.max(F.char_length(F.col(c))).alias(f"m{i}") for i, c in enumerate(columns)])
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("int").alias("max_chars"))
            for i, c in enumerate(columns)
        ]
    )
    return stats.select(F.inline(pairs)).select(F.lit(table_name).alias("table_name"), "column_name", "max_chars")


HARVESTED_TABLES = ("collection_items", "dataset_items", "file_items", "native_docs", "download_metrics")


def length_profile(h: Harvest, tables: Iterable[str] = HARVESTED_TABLES) -> DataFrame:
    """Longest value of every string column of every harvested raw table."""
    return _union(longest_values(h.table(t), t) for t in tables)
