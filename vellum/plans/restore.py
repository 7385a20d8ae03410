"""Catalog tables back from the insert script that ``store.export_insert_script`` writes.

A value may hold line breaks, semicolons or whole statements, so a line alone
does not tell whether it starts a statement. It does when the quotes before it
in its file are even in number. Each split counts its own quotes and lines,
and one small row per split carries the counts on to the next, so splits of one
large file are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType, TimestampNTZType, TimestampType

from vellum.plans.load import typed
from vellum.sources.store import SCRIPT_DATE_FORMAT, SCRIPT_TIMESTAMP_FORMAT

INSERT = r"(?i)^insert into (\S+) values \("
VALUE = r"(?:'[^']*+')++|NULL"


def script_statements(spark: SparkSession, path: str) -> DataFrame:
    """(statement): the statements and comment lines of every script file under ``path``.

    A statement starts on a line of its own and breaks lines only inside quoted values; comments hold no quotes.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
        .select(
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),
        )
        .withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit("'"), F.lit(""))))
    )
    so_far = Window.partitionBy("file", "split").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    # even: lines so far that start a statement if the split does; odd: those that do if the split starts inside a value
    counted = (
        lines.withColumn("closed", ((F.sum("quotes").over(so_far) - F.col("quotes")) % 2 == 0).cast("long"))
        .withColumn("even", F.sum("closed").over(so_far))
        .withColumn("odd", F.sum(1 - F.col("closed")).over(so_far))
    )
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        counted.groupBy("file", "split")
        .agg(F.sum("quotes").alias("quotes"), F.max("even").alias("even"), F.max("odd").alias("odd"))
        .withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
        .withColumn("earlier", F.coalesce(F.sum(F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even"))).over(before), F.lit(0)))
        .select("file", "split", "inside", "earlier")
    )
    started = F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even"))
    return (
        counted.join(splits, ["file", "split"])
        .groupBy("file", (F.col("earlier") + started).alias("number"))
        .agg(F.sort_array(F.collect_list(F.struct("split", "line", "value"))).alias("lines"))
        .select(F.array_join(F.col("lines.value"), "\n").alias("statement"))
    )


def script_rows(spark: SparkSession, path: str) -> DataFrame:
    """(table_name, row): the values of every insert statement under ``path`` as text, null for NULL."""
    statement = F.col("statement")
    head = F.regexp_extract(statement, INSERT, 0)
    values = F.regexp_extract_all(F.substring(statement, F.length(head) + 1, F.length(statement)), F.lit(VALUE), F.lit(0))
    text = lambda v: F.when(v != "NULL", F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit("''"), F.lit("'")))
    unread = F.raise_error(F.concat(F.lit("not an insert statement: "), F.substring(statement, 1, 80)))
    return (
        script_statements(spark, path)
        .where(~statement.startswith("--") & (F.trim(statement) != ""))
        .select(
            F.when(head == "", unread).otherwise(F.regexp_extract(statement, INSERT, 1)).alias("table_name"),
            F.transform(values, text).alias("row"),
        )
    )


def _value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType):
        return F.to_date(text, SCRIPT_DATE_FORMAT)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.to_timestamp(text, SCRIPT_TIMESTAMP_FORMAT).cast(data_type)
    return typed(text, data_type)


def restore_tables(spark: SparkSession, script: str, schemas: dict[str, StructType], out: str) -> dict[str, DataFrame]:
    """Store the tables of an insert script under ``out/tables/<name>`` with the given schemas, and open them.

    The script is parsed once, into ``out/rows``. A row whose number of values differs from its table's columns ends the job.
    """
    script_rows(spark, script).write.partitionBy("table_name").parquet(f"{out}/rows")
    rows = spark.read.schema("row array<string>, table_name string").parquet(f"{out}/rows")
    tables = {}
    for name, schema in schemas.items():
        wrong = F.raise_error(F.concat(F.lit(f"{name}: {len(schema)} columns, but a row of "), F.size("row").cast("string")))
        row = F.when(F.size("row") == len(schema), F.col("row")).otherwise(wrong)
        columns = [_value(F.col("row")[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
        rows.where(F.col("table_name") == name).select(row.alias("row")).select(*columns).write.parquet(f"{out}/tables/{name}")
        tables[name] = spark.read.schema(schema).parquet(f"{out}/tables/{name}")
    return tables
