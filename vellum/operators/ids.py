"""Gap-free surrogate keys without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import run_folder


def assign_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    ranges: int | None = None,
) -> DataFrame:
    """Number rows 1..n in ``order`` (which must be total), as column ``name``.

    Rows are range-partitioned on the order and sorted within each range; a row's
    position inside its range comes from the partition-local row counter, and the
    range's offset from the sizes of the ranges before it. The ranged rows are
    stored once and both steps read that copy: Spark samples range limits anew
    for every plan, so planning the ranges twice would count other ranges than
    it numbers. Only one row per range (a bounded number) is combined on a
    single task and broadcast back.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__range", F.spark_partition_id())
        .withColumn(
            "__pos",
            F.monotonically_increasing_id() - F.col("__range").cast("long") * F.lit(1 << 33),
        )
    )
    folder = run_folder(spark, "ids")
    ranged.write.parquet(folder)
    ranged = spark.read.schema(ranged.schema).parquet(folder)
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__range", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "__range")
        .withColumn(name, F.col("__offset") + F.col("__pos") + F.lit(1))
        .drop("__range", "__pos", "__offset")
    )


def dense_ids(df: DataFrame, column: str, name: str) -> DataFrame:
    """Equal values share one key, numbered in sorted order; NULL gets none."""
    values = assign_ids(df.select(column).where(F.col(column).isNotNull()).distinct(), [column], name)
    return df.join(values, column, "left")


def fill_missing_ids(df: DataFrame, column: str, parent: str, order: Sequence[str | Column]) -> DataFrame:
    """A missing ``column`` becomes ``<parent>/<n>``, n the row's number in ``order`` over the whole table.

    The numbering is the gap-free ``assign_ids``, so it needs no single-partition window.
    """
    numbered = assign_ids(df, order, "__n")
    filled = F.coalesce(F.col(column), F.concat(F.col(parent), F.lit("/"), F.col("__n").cast("string")))
    return numbered.withColumn(column, filled).drop("__n")


def extend_ids(
    known: DataFrame | None, found: DataFrame, keys: Sequence[str], order: Sequence[str | Column], within: str
) -> DataFrame:
    """Ids for all ``known`` rows (``keys`` and id) and for the ``found`` rows they lack.

    An id once given stays with its key for good; new keys are numbered in
    ``order`` after the highest id given so far in their group ``within`` (one of
    ``keys``), starting from 1. NULL equals NULL in keys. New keys are numbered
    together by ``assign_ids``, and each group is then shifted to where it starts.
    """
    same = lambda other: reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(other[f"__{k}"]) for k in keys))
    highest = None
    if known is not None:
        kept = known.select(*(F.col(k).alias(f"__{k}") for k in keys))
        found = found.join(kept, same(kept), "left_anti")
        highest = known.groupBy(F.col(within).alias("__within")).agg(F.max("id").alias("__highest"))
    numbered = assign_ids(found, [within, *order], "__n")
    first = numbered.groupBy(F.col(within).alias("__group")).agg(F.min("__n").alias("__first"))
    numbered = numbered.join(first, F.col(within) == F.col("__group"))
    start = F.lit(0)
    if highest is not None:
        numbered = numbered.join(highest, F.col(within) == F.col("__within"), "left")
        start = F.coalesce("__highest", F.lit(0))
    new = numbered.select(*keys, (start + F.col("__n") - F.col("__first") + 1).cast("bigint").alias("id"))
    return new if known is None else known.select(*keys, "id").unionByName(new)
