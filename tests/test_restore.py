"""Tables that pass through an insert script come back unchanged."""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from vellum.plans import catalog_sql, jobs, restore
from vellum.sources import store
from comparing import diff_rows, duckdb_rows

# Made-up values that look like the ends and starts of statements, comments and missing values.
ODD_TEXTS = [
    "a');\ninsert into odd values ('9', 'x');",
    "-- no comment\n-- 'quoted'",
    "\n\n';'\n", "NULL", "'NULL'", "'", "''", "", None, " ", "\r\nkept\r", "a', 'b", "naïve 文\t\\'",
    "long 'line'\n" * 400,
]
SCHEMA = "id bigint, text string, day date, other string"


@pytest.mark.parametrize("split", ["128m", "97b"])
def test_odd_values_survive_the_script(spark, split):
    rows = [(i, t, dt.date(2024, 11, 5) if i % 2 else None, ODD_TEXTS[-i]) for i, t in enumerate(ODD_TEXTS)] * 3
    df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    path = tempfile.mkdtemp(prefix="restore-")
    store.export_insert_script({"odd": df, "none": df.limit(0)}, f"{path}/script", keep_breaks=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)  # small splits begin and end inside values
    try:
        back = restore.restore_tables(spark, f"{path}/script", {"odd": df.schema, "none": df.schema}, f"{path}/out")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert Counter(map(tuple, back["odd"].collect())) == Counter(rows)
    assert back["none"].count() == 0 and back["none"].schema == df.schema


@pytest.mark.parametrize("line", ["delete from odd;", "insert into odd values ('1', '2');"])
def test_a_script_of_another_shape_ends_the_job(spark, line):
    path = tempfile.mkdtemp(prefix="restore-")
    spark.createDataFrame([(line,)], "value string").write.text(f"{path}/script")
    with pytest.raises(Exception, match="not an insert statement|columns, but a row of 2"):
        restore.restore_tables(spark, f"{path}/script", {"odd": spark.createDataFrame([], SCHEMA).schema}, f"{path}/out")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_catalog_tables_come_back(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = [tuple(r) for r in jobs.insert_script_to_catalog(spark, folder).collect()]
    _, expected = duckdb_rows(folder, catalog_sql.INSERT_SCRIPT_TO_CATALOG_SQL)
    extra, missing = diff_rows(got, expected)
    assert got and not extra and not missing
