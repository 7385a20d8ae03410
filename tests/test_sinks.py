"""Snapshots, CSV, insert scripts, bulk load, co-located tables and the SQL entry point."""

import datetime as dt
import decimal
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vellum.plans import jobs, load, reports, sql_entry
from vellum.plans.catalog import Catalog
from vellum.sources import store
from vellum.sources.raw import Harvest
from comparing import diff_rows

# Made-up rows for the tests: quotes, apostrophes, commas, line breaks, tabs, empty text and NULLs.
ODD_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("text", StringType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("day", DateType()),
        StructField("at", TimestampNTZType()),
        StructField("tags", ArrayType(StringType())),
    ]
)
ODD_ROWS = [
    (1, "O'Donnell, \"Pat\"", decimal.Decimal("12.50"), dt.date(2024, 11, 5), dt.datetime(2024, 11, 5, 14, 3, 9, 123456), ["a", "b"]),
    (2, "line one\nline two,\tand a tab", None, None, None, []),
    (3, "", decimal.Decimal("-0.01"), dt.date(2019, 1, 31), dt.datetime(2019, 1, 31, 0, 0), None),
    (4, None, decimal.Decimal("0.00"), dt.date(2023, 6, 1), dt.datetime(2023, 6, 1, 23, 59, 59), ["it's"]),
]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _same(a, b):
    spark_only, other_only = diff_rows(_rows(a), _rows(b))
    assert not spark_only and not other_only, (list(spark_only)[:3], list(other_only)[:3])


def test_snapshot_reopens_unchanged(spark, small_dir):
    tables = jobs.catalog_tables(spark, small_dir)
    path = f"{tempfile.mkdtemp(prefix='snapshot-')}/catalog"
    store.save_catalog(tables, path)
    reopened = store.open_catalog(spark, path, tables)
    for name, df in tables.items():
        assert [(f.name, f.dataType) for f in reopened[name].schema] == [(f.name, f.dataType) for f in df.schema], name
        _same(reopened[name], df)


def test_csv_round_trip_of_odd_text(spark):
    df = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-")
    store.export_csv({"odd": df.repartition(3)}, f"{path}/out")
    text = store.read_csv_text(spark, f"{path}/out", "odd", df.columns)
    loaded = load.load_catalog({"odd": text}, {"odd": ODD_SCHEMA}, ["odd"], keys={"odd": ("id",)}, references=(), widths={})
    good, bad = loaded["odd"]
    assert bad.count() == 0
    _same(good, df)


def test_csv_export_of_catalog_reads_back(spark, small_dir):
    tables = jobs.catalog_tables(spark, small_dir)
    path = tempfile.mkdtemp(prefix="csv-catalog-")
    store.export_csv(tables, path)
    for name, df in tables.items():
        assert store.read_csv_text(spark, path, name, df.columns).count() == df.count(), name


def test_insert_script_lines(spark):
    df = spark.createDataFrame(ODD_ROWS[:1] + ODD_ROWS[3:], ODD_SCHEMA)
    path = tempfile.mkdtemp(prefix="script-")
    store.export_insert_script({"parent": df.select("id"), "odd": df}, f"{path}/out")
    assert sorted(os.listdir(f"{path}/out")) == ["01_parent", "02_odd"]
    folder = f"{path}/out/02_odd"
    lines = []
    for name in sorted(n for n in os.listdir(folder) if n.startswith("part-")):
        with open(f"{folder}/{name}") as fh:
            lines += fh.read().splitlines()
    assert lines[0] == "-- odd: 6 columns (id, text, amount, day, at, tags)"
    assert sorted(lines[1:]) == [
        "insert into odd values ('1', 'O''Donnell, \"Pat\"', '12.50', '05-Nov-2024', '05-Nov-2024 14:03:09', '[\"a\",\"b\"]');",
        "insert into odd values ('4', NULL, '0.00', '01-Jun-2023', '01-Jun-2023 23:59:59', '[\"it''s\"]');",
    ]


def test_bulk_load_reasons(spark):
    parent_schema = StructType([StructField("ds_id", StringType()), StructField("n", LongType())])
    child_schema = StructType([StructField("file_id", StringType()), StructField("ds_id", StringType())])
    parents = spark.createDataFrame(
        [("a", "1"), ("b", "x"), (None, "2"), ("c", "3"), ("c", "4"), ("d", "5")], "ds_id string, n string"
    )
    children = spark.createDataFrame([("f1", "a"), ("f2", "b"), ("f3", "zz"), ("f4", None), ("f5", "d")], "file_id string, ds_id string")
    out = load.load_catalog(
        {"p": parents, "c": children},
        {"p": parent_schema, "c": child_schema},
        ["p", "c"],
        keys={"p": ("ds_id",), "c": ("file_id",)},
        references=(("c", "ds_id", "p", "ds_id"),),
        widths={"p": {"ds_id": 1}},
    )
    good_p, bad_p = out["p"]
    assert sorted(_rows(good_p)) == [("a", 1), ("d", 5)]
    assert sorted((r.ds_id or "", r.reason) for r in bad_p.collect()) == sorted(
        [("b", "bad n"), ("", "missing key"), ("c", "duplicate key"), ("c", "duplicate key")]
    )
    good_c, bad_c = out["c"]
    assert sorted(r.file_id for r in good_c.collect()) == ["f1", "f4", "f5"]
    assert sorted((r.file_id, r.reason) for r in bad_c.collect()) == [("f2", "no p for ds_id"), ("f3", "no p for ds_id")]


def test_colocated_rollup_needs_no_exchange(spark, small_dir):
    rollup = jobs.colocated_catalog_write(spark, small_dir, buckets=4)
    assert "ShuffleExchange" not in rollup._jdf.queryExecution().executedPlan().toString()
    # as for tables too large to broadcast: the bucketed sort-merge joins need no exchange at all
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rollup.select("*")._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    cat = Catalog(Harvest(spark, small_dir))
    files = cat.files.groupBy("ds_id").agg(F.count(F.lit(1)).alias("files_listed"), F.sum("size_kb").alias("size_kb"))
    subjects = cat.subjects.groupBy("ds_id").agg(F.count(F.lit(1)).alias("subjects"))
    expected = cat.datasets.select("ds_id", "title").join(files, "ds_id", "left").join(subjects, "ds_id", "left").select(
        "ds_id",
        "title",
        F.coalesce("files_listed", F.lit(0)).cast("bigint"),
        "size_kb",
        F.coalesce("subjects", F.lit(0)).cast("bigint"),
    )
    _same(rollup, expected)


def test_hot_keys_are_spread_over_buckets(spark):
    rows = [(i, "hot" if i % 3 == 0 else None if i % 7 == 0 else f"d{i % 500}") for i in range(24000)]
    files = spark.createDataFrame(rows, "file_id bigint, ds_id string")
    keys = sorted({k for _, k in rows if k})
    datasets = spark.createDataFrame([(k, k.upper()) for k in keys] + [(None, "none")], "ds_id string, title string")
    names = store.write_colocated(
        {"files": files, "dataset": datasets}, "spread_test", tempfile.mkdtemp(prefix="spread-"), 16,
        {"files": ("ds_id", "file_id")}, spread=("files",),
    )
    stored = spark.table(names["files"])
    sizes = sorted(r["count"] for r in stored.groupBy(F.input_file_name()).count().collect())
    assert sum(sizes) == len(rows) and len(sizes) == 16 and sizes[-1] < 2 * sizes[8]
    once = spark.table(names["dataset"]).where("key_part = 0").drop("key_part")
    _same(once, datasets)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stored.join(spark.table(names["dataset"]), ["ds_id", "key_part"]).select("file_id", "ds_id", "title")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        _same(joined, files.join(datasets, "ds_id").select("file_id", "ds_id", "title"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sql_functions_match_reports(spark, odd_dir):
    cat = Catalog(Harvest(spark, odd_dir))
    sql_entry.register_sql(spark, sql_entry.catalog_views(cat))
    _same(spark.sql("SELECT * FROM funder_summary()"), reports.funder_summary(cat))
    subject = cat.subjects.select("subject").orderBy("subject").first()["subject"]
    _same(
        spark.sql("SELECT * FROM software_use(subject_name => :s)", args={"s": subject}),
        reports.software_use(cat, subject=subject),
    )
    _same(spark.sql("SELECT * FROM software_license_use()"), reports.software_license_use(cat))
    _same(spark.sql("SELECT * FROM funding_impact()"), reports.funding_impact(cat))
    _same(spark.sql("SELECT * FROM funding_distribution()"), reports.funding_distribution(cat))
    _same(spark.sql("SELECT * FROM datasets_by_author('a')"), reports.datasets_by_author(cat, "a"))
