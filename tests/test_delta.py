"""Refreshing only changed documents gives the tables that deriving everything anew gives."""

import pytest
from pyspark.sql import functions as F

from vellum.plans import delta
from vellum.session import run_folder
from vellum.sources.raw import Harvest
from comparing import diff_rows


def _earlier(docs):
    """Made-up older documents: some are missing, some have fewer fields, one is gone by now, one has no id."""
    turn = F.pmod(F.xxhash64("dataset_persistent_id"), F.lit(10))
    cut = F.when(turn == 1, F.slice("metadata_fields", 1, 2)).otherwise(F.col("metadata_fields"))
    gone = docs.orderBy("dataset_persistent_id").limit(2).withColumn(
        "dataset_persistent_id", F.when(F.monotonically_increasing_id() % 2 == 0, F.lit("doi:gone"))
    )
    return docs.where(turn != 0).withColumn("metadata_fields", cut).unionByName(gone)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refresh_equals_a_full_rebuild(spark, folder, request):
    docs = Harvest(spark, request.getfixturevalue(folder)).native_docs
    out = run_folder(spark, "delta_test")
    delta.store_document_tables(_earlier(docs), f"{out}/earlier")
    changes = {(r.table_name, r.ds_id): r for r in delta.refresh_document_tables(f"{out}/earlier", docs, f"{out}/later").collect()}
    delta.store_document_tables(docs, f"{out}/anew")
    got, expected = delta.open_document_tables(spark, f"{out}/later"), delta.open_document_tables(spark, f"{out}/anew")
    for name in delta.DOCUMENT_TABLES:
        extra, missing = diff_rows(got[name].collect(), expected[name].collect())
        assert not extra and not missing, name
    assert spark.read.parquet(f"{out}/later/changed").count() < docs.count() / 2
    assert all(r.rows_after == 0 for (_, ds_id), r in changes.items() if ds_id == "doi:gone")
    assert any(r.rows_before == 0 for r in changes.values()) and any(0 < r.rows_before == r.rows_after for r in changes.values())
    assert delta.refresh_document_tables(f"{out}/later", docs, f"{out}/again").isEmpty()
