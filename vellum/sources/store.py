"""Sinks of the catalog: snapshots, CSV, SQL insert scripts and co-located tables.

All writers take a folder given by the caller and write one sub-folder per
table with Spark's distributed writers; no table passes through the driver
or a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from vellum.functions.text import sanitize_text

# Date and time formats of the insert script: 05-Nov-2024 and 05-Nov-2024 14:03:09 (24-hour clock).
SCRIPT_DATE_FORMAT = "dd-MMM-yyyy"
SCRIPT_TIMESTAMP_FORMAT = "dd-MMM-yyyy HH:mm:ss"

# CSV dialect shared by the writer and the reader: a header, every field quoted, quotes doubled,
# \N for a missing value (so empty text stays empty text) and times to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def save_catalog(tables: dict[str, DataFrame], path: str) -> None:
    """Store each table as Parquet under ``path/<name>``; an existing folder is an error, never overwritten."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{name}")


def open_catalog(spark: SparkSession, path: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Reopen tables stored by ``save_catalog``."""
    return {name: spark.read.parquet(f"{path.rstrip('/')}/{name}") for name in names}


def _flat_text(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, structs, maps) become JSON text; others are kept."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, StructType, MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_csv(tables: dict[str, DataFrame], path: str) -> None:
    """Write each table as CSV under ``path/<name>``: a header, quoted text, multi-line values kept.

    Each task writes one part file with its own header, so a large table is
    written in parallel; reading the folder back yields the table.
    """
    for name, df in tables.items():
        _flat_text(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{path.rstrip('/')}/{name}")


def read_csv_text(spark: SparkSession, path: str, name: str, columns: Sequence[str]) -> DataFrame:
    """Read one exported table back with every column as text."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(f"{path.rstrip('/')}/{name}")


# Columns that hold free text rather than keys.
FREE_TEXT = frozenset(("title", "description", "sw_title", "sw_description"))

# Table names of the export where they differ from the catalog's: plural where a name alone would clash.
EXPORT_TABLE_NAMES = {"file": "files", "grant": "grants", "user": "users", "subject": "subjects", "keyword": "keywords"}


def export_names(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Tables renamed for export: plural table names as above, and key columns ``*_id`` as ``*_ID``."""
    renamed = {}
    for name, df in tables.items():
        mapping = {c: c[:-3] + "_ID" for c in df.columns if c.endswith("_id")}
        renamed[EXPORT_TABLE_NAMES.get(name, name)] = df.withColumnsRenamed(mapping) if mapping else df
    return renamed


def cleaned_text(df: DataFrame) -> DataFrame:
    """``df`` with its text columns cleaned for loading into another database; keys and other types are kept."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name in FREE_TEXT]
    return df.withColumns({name: sanitize_text(name) for name in texts})


def export_rows(files: DataFrame, datasets: DataFrame, collections: DataFrame, publications: DataFrame) -> DataFrame:
    """(table_name, id, title, description, url, pub_date): rows of four tables, texts cleaned and dates like 05-Nov-2024.

    ``publications`` carries ``pub_id``. A column that a table lacks is null; ids are kept as they are.
    """
    sources = {
        "files_table": (files, "file_id", {}),
        "datasets_table": (datasets, "ds_id", {}),
        "collections_table": (collections, "identifier", {}),
        "publications_table": (publications, "pub_id", {"title": "citation"}),
    }
    parts = []
    for name, (df, key, renamed) in sources.items():
        held = {c: renamed.get(c, c) for c in ("title", "description", "url") if renamed.get(c, c) in df.columns}
        texts = [(sanitize_text(held[c]) if c in held else F.lit(None).cast("string")).alias(c) for c in ("title", "description", "url")]
        date = F.date_format("pub_date", SCRIPT_DATE_FORMAT) if "pub_date" in df.columns else F.lit(None).cast("string")
        parts.append(df.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("id"), *texts, date.alias("pub_date")))
    return reduce(DataFrame.unionByName, parts)


def sql_literal(c: Column, data_type, keep_breaks: bool = False) -> Column:
    """A column as a quoted SQL literal: apostrophes doubled, NULL for a missing value, line breaks one space unless kept."""
    if isinstance(data_type, DateType):
        text = F.date_format(c, SCRIPT_DATE_FORMAT)
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = F.date_format(c, SCRIPT_TIMESTAMP_FORMAT)
    elif isinstance(data_type, (ArrayType, StructType, MapType)):
        text = F.to_json(c)
    else:
        text = c.cast("string")
        text = text if keep_breaks else F.regexp_replace(text, r"\R+", " ")
    quoted = F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(quoted, F.lit("NULL"))


def insert_statements(df: DataFrame, table: str, keep_breaks: bool = False) -> DataFrame:
    """One positional ``insert into table values (...);`` per row, as column ``value``."""
    values = F.concat_ws(", ", *[sql_literal(F.col(f.name), f.dataType, keep_breaks) for f in df.schema.fields])
    return df.select(F.concat(F.lit(f"insert into {table} values ("), values, F.lit(");")).alias("value"))


def export_insert_script(tables: dict[str, DataFrame], path: str, keep_breaks: bool = False) -> None:
    """Write the tables as SQL insert scripts under ``path/NN_<table>``, in the given (parents-first) order.

    The header comment forms the first partition of each folder, so its part
    file sorts first; the statements follow in parallel part files. Reading the
    folders in name order and their part files in name order gives the script.
    Each statement takes one line, unless ``keep_breaks`` leaves the line breaks
    of its values in place.
    """
    spark = next(iter(tables.values())).sparkSession
    width = max(2, len(str(len(tables))))
    for i, (name, df) in enumerate(tables.items(), start=1):
        header = f"-- {name}: {len(df.columns)} columns ({', '.join(df.columns)})"
        head = spark.range(1).select(F.lit(header).alias("value")).coalesce(1)
        head.union(insert_statements(df, name, keep_breaks)).write.mode("errorifexists").text(
            f"{path.rstrip('/')}/{i:0{width}d}_{name}"
        )


# A key is spread when it holds more than this part of one bucket's fair share of rows, into pieces of about that size:
# small ones, as pieces meet in a bucket by chance.
PIECE = 1 / 16


def spread_hot_keys(
    tables: dict[str, DataFrame], spread: Sequence[str], buckets: int, key: str = "ds_id"
) -> dict[str, DataFrame]:
    """``tables`` with a column ``key_part``, so that no bucket of (key, key_part) holds a whole hot key.

    Rows of a hot key are dealt over its parts in the tables named in ``spread`` and repeated for each part in the
    others; all other rows have part 0. Joining a spread table with any of the others on key and ``key_part`` gives
    the same rows as joining on the key. Read alone, the others list each row once where ``key_part`` is 0.
    """
    hot = None
    for name in spread:
        piece = max(PIECE * tables[name].count() / buckets, 1.0)
        parts = tables[name].groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(piece)).cast("int").alias("parts")).where("parts > 1")
        hot = parts if hot is None else hot.unionByName(parts)
    # at most buckets / PIECE keys a table are hot, so they can be broadcast whatever the size of the tables
    hot = F.broadcast(hot.groupBy(F.col(key).alias("__key")).agg(F.max("parts").alias("__parts")))
    out = {}
    for name, df in tables.items():
        parts = F.coalesce("__parts", F.lit(1))
        if name in spread:
            joined = df.join(hot, df[key].eqNullSafe(F.col("__key")), "left")
            part = F.pmod(F.xxhash64(*df.columns), parts).cast("int")
        else:
            joined = df.join(hot, df[key] == F.col("__key"), "left")
            part = F.explode(F.sequence(F.lit(0), parts - 1))
        out[name] = joined.select(*df.columns, part.alias("key_part"))
    return out


def write_colocated(
    tables: dict[str, DataFrame],
    database: str,
    location: str,
    buckets: int,
    sort_columns: dict[str, Sequence[str]],
    key: str = "ds_id",
    spread: Sequence[str] = (),
) -> dict[str, str]:
    """Save dataset-keyed tables bucketed by ``key`` into ``buckets`` and sorted on lookup columns.

    With ``spread``, hot keys of the tables named there are dealt over several buckets, and all tables are bucketed
    by ``key`` and ``key_part`` (see ``spread_hot_keys``).

    Tables go into ``database`` (created at ``location`` when absent). Joins and
    aggregates on ``key`` between these tables then read matching buckets and
    need no exchange. Returns the qualified table names.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = {}
    keys = (key, "key_part") if spread else (key,)
    tables = spread_hot_keys(tables, spread, buckets, key) if spread else tables
    for name, df in tables.items():
        qualified = f"{database}.{name}"
        # rows of a bucket come to one task first, so each bucket is one file
        writer = df.repartition(buckets, *keys).write.mode("errorifexists").format("parquet").bucketBy(buckets, *keys)
        columns = list(sort_columns.get(name, ()))
        if columns:
            writer = writer.sortBy(*columns)
        writer.saveAsTable(qualified)
        names[name] = qualified
    return names
