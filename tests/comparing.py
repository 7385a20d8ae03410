"""Helpers to compare a Spark result with a reference SQL result, as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

RAW_TABLES = (
    "collection_items",
    "dataset_items",
    "file_items",
    "native_docs",
    "download_metrics",
    "download_events",
    "catalog_changes",
    "accounts",
    "login_attempts",
    "keyword_aliases",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every raw table of ``folder`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    try:
        for name in RAW_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        rel = con.sql(sql)
        return list(rel.columns), rel.fetchall()
    finally:
        con.close()


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def row_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff_rows(spark_rows, sql_rows, digits: int = 6) -> tuple[Counter, Counter]:
    """Rows only in the Spark result, and rows only in the SQL result."""
    a = row_multiset([tuple(r) for r in spark_rows], digits)
    b = row_multiset(sql_rows, digits)
    return a - b, b - a
