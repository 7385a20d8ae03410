"""Small building blocks: report lines, export names, filled ids, gap-free ids."""

from pyspark.sql import functions as F

from vellum.functions.text import report_line
from vellum.operators.ids import assign_ids, fill_missing_ids
from vellum.sources.store import export_names


def test_report_line_prints_null_as_nothing(spark):
    df = spark.createDataFrame([("Physics", 3), (None, 2), ("Law", None)], "name string, n int")
    lines = sorted(r.line for r in df.select(report_line(F.col("name"), ": ", F.col("n")).alias("line")).collect())
    assert lines == [": 2", "Law: ", "Physics: 3"]


def test_export_names(spark):
    df = spark.createDataFrame([(1, "a")], "u_id bigint, name string")
    out = export_names({"user": df, "dataset": df})
    assert sorted(out) == ["dataset", "users"]
    assert out["users"].columns == ["u_ID", "name"]


def test_fill_missing_ids(spark):
    df = spark.createDataFrame(
        [("f1", "doi:a", 1), (None, "doi:a", 2), (None, "doi:b", 3), ("f4", "doi:b", 4)], "pid string, ds string, pos int"
    )
    out = sorted(tuple(r) for r in fill_missing_ids(df.repartition(3), "pid", "ds", ["pos"]).collect())
    assert out == [("doi:a/2", "doi:a", 2), ("doi:b/3", "doi:b", 3), ("f1", "doi:a", 1), ("f4", "doi:b", 4)]


def test_assign_ids_is_gap_free_and_independent_of_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    for parts in (1, 3, 17):
        ids = {r.k: r.n for r in assign_ids(df.repartition(parts), ["k"], "n", ranges=5).collect()}
        assert sorted(ids.values()) == list(range(1, 1001))
        assert all(ids[k] == k + 1 for k in ids)


def test_ids_stay_gap_free_beyond_the_range_sample(spark):
    rows = spark.range(0, 200_000, numPartitions=8).select(
        ((F.col("id") * 7919) % 200_000).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("other")
    )
    numbered = assign_ids(rows, ["key"], "n", ranges=8)
    assert numbered.where("n != key + 1").isEmpty()
    assert numbered.select("n").distinct().count() == 200_000
