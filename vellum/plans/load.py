"""Bulk load: conform text frames to the declared catalog schemas, parents first.

Each incoming frame holds every column as text (as read back from a CSV
export or any landed file). A row is accepted when every value converts to
its declared type, no key part is missing, no text is wider than declared,
its key occurs once, and every reference finds an accepted parent row; the
first failing rule is the row's rejection reason. Parents are loaded before
children, so a child of a rejected parent is rejected too.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from vellum.plans.normalize import CATALOG_KEYS, CATALOG_REFERENCES, NULL_KEY_ALLOWED, WIDTHS


def typed(text: Column, data_type: DataType) -> Column:
    """Text converted to ``data_type``; NULL when it does not convert."""
    if isinstance(data_type, (ArrayType, StructType, MapType)):
        return F.from_json(text, data_type)
    return text.try_cast(data_type)


def conform(
    frame: DataFrame,
    table: str,
    schema: StructType,
    keys: Sequence[str],
    widths: dict[str, int],
) -> DataFrame:
    """Typed columns of ``schema``, ``__reason`` (NULL for a row that may load) and ``__raw``, the input text."""
    checks: list[tuple[Column, str]] = []
    for f in schema.fields:
        checks.append((F.col(f.name).isNotNull() & typed(F.col(f.name), f.dataType).isNull(), f"bad {f.name}"))
    for k in keys:
        if (table, k) not in NULL_KEY_ALLOWED:
            checks.append((F.col(k).isNull(), "missing key"))
    for c, w in widths.items():
        checks.append((F.char_length(F.col(c)) > F.lit(w), f"{c} over {w} characters"))
    reason = None
    for cond, text in checks:
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    raw = F.struct(*[F.col(c) for c in frame.columns]).alias("__raw")
    out = frame.select(
        *[typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields], reason.alias("__reason"), raw
    )
    if keys:
        renamed = [F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]
        dup = (
            out.groupBy(*renamed)
            .agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") > 1)
            .select(*[f"__k{i}" for i in range(len(keys))], F.lit(True).alias("__dup"))
        )
        cond = None
        for i, k in enumerate(keys):
            c = F.col(k).eqNullSafe(F.col(f"__k{i}"))
            cond = c if cond is None else cond & c
        out = out.join(dup, cond, "left").select(
            *[f.name for f in schema.fields],
            F.coalesce(F.col("__reason"), F.when(F.col("__dup"), F.lit("duplicate key"))).alias("__reason"),
            "__raw",
        )
    return out


def load_catalog(
    frames: dict[str, DataFrame],
    schemas: dict[str, StructType],
    order: Iterable[str],
    keys: dict[str, Sequence[str]] = CATALOG_KEYS,
    references=CATALOG_REFERENCES,
    widths: dict[str, dict[str, int]] = WIDTHS,
    out_folder: str | None = None,
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """(accepted, rejected) per table.

    Accepted rows carry the declared types; rejected rows keep the input text
    and add ``reason``. With ``out_folder``, both are stored per table
    (``<table>/accepted``, ``<table>/rejected``) as soon as the table is
    decided, and children are checked against the stored parents.
    """
    accepted: dict[str, DataFrame] = {}
    out: dict[str, tuple[DataFrame, DataFrame]] = {}
    for table in order:
        if table not in frames:
            continue
        schema = schemas[table]
        checked = conform(frames[table], table, schema, keys.get(table, ()), widths.get(table, {}))
        for child, column, parent, parent_column in references:
            if child != table or parent not in accepted:
                continue
            parents = accepted[parent].select(F.col(parent_column).alias("__p")).distinct()
            flag = f"__has_{column}"
            checked = checked.join(
                parents.withColumn(flag, F.lit(True)), checked[column] == parents["__p"], "left"
            ).drop("__p")
            missing = F.col(column).isNotNull() & F.col(flag).isNull()
            checked = checked.withColumn(
                "__reason", F.coalesce("__reason", F.when(missing, F.lit(f"no {parent} for {column}")))
            ).drop(flag)
        good = checked.where(F.col("__reason").isNull()).drop("__reason", "__raw")
        bad = checked.where(F.col("__reason").isNotNull()).select("__raw.*", F.col("__reason").alias("reason"))
        if out_folder:
            spark = good.sparkSession
            good.write.mode("errorifexists").parquet(f"{out_folder}/{table}/accepted")
            bad.write.mode("errorifexists").parquet(f"{out_folder}/{table}/rejected")
            good = spark.read.parquet(f"{out_folder}/{table}/accepted")
            bad = spark.read.parquet(f"{out_folder}/{table}/rejected")
        accepted[table] = good
        out[table] = (good, bad)
    return out
