"""Order-aware deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` tuple.

    Planned as one aggregate with a partial (map-side) step, so a key that is
    repeated many times is reduced before the shuffle. Every column is taken
    with its own ``min_by`` over the same order, so a query that uses only some
    columns of the result reads only those (plus the keys and the order) from
    the scan. ``order`` must tell apart the different rows of a key; rows equal
    on the key and the whole order count as one reading.
    """
    rest = [c for c in df.columns if c not in keys]
    if set(rest) <= set(order):
        # the order already names every column: nothing can be pruned, so keep one copy of the row
        first = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("__first"))
        return first.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in rest])
    by = F.struct(*order)
    picked = df.groupBy(*keys).agg(*[F.min_by(c, by).alias(c) for c in rest])
    return picked.select(*keys, *rest)
