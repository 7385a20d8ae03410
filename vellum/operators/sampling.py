"""Repeatable sampling without the driver: hash order for draws, joins for lookups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.text import ntz_literal
from vellum.operators.ids import assign_ids


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) distinct rows, chosen by a seeded hash of the key.

    Every row has the same chance; the same seed and input give the same rows.
    Planned as a top-k, so no task holds more than n rows per partition.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("__h", h).orderBy("__h", key).limit(n).drop("__h")


def sample_with_replacement(
    keys: DataFrame, key: str, draws: DataFrame, draw_id: str, seed: int, out: str
) -> DataFrame:
    """Attach to every row of ``draws`` one value of ``keys[key]``, drawn uniformly with replacement.

    Keys are numbered 1..m once; each draw hashes (seed, draw id) to a number in
    1..m and joins on it, so the work stays distributed for any number of draws.
    """
    numbered = assign_ids(keys.select(key).distinct(), [key], "__k")
    m = numbered.agg(F.count(F.lit(1))).scalar()
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit(out), F.col(draw_id)), m) + F.lit(1)
    picked = draws.withColumn("__k", pick)
    return picked.join(numbered.withColumnRenamed(key, out), "__k").drop("__k")


def random_times(draws: DataFrame, draw_id: str, seed: int, start: datetime, end: datetime, out: str) -> DataFrame:
    """A seeded time in [start, end) for every draw, to the microsecond."""
    span_us = int((end - start).total_seconds() * 1_000_000)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit(out), F.col(draw_id)), F.lit(span_us))
    return draws.withColumn(out, F.timestamp_add("MICROSECOND", offset, ntz_literal(start)))
