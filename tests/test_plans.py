"""Plan checks: batch reports, metrics, checks and upkeep stay inside the JVM."""

import pytest

from vellum.plans import jobs

JVM_ONLY = [
    "files_table",
    "datasets_table",
    "collections_table",
    "publications_table",
    "grants_table",
    "funds_table",
    "software_table",
    "analyzes_table",
    "funder_summary",
    "funder_summary_exact",
    "funding_impact",
    "funding_distribution",
    "software_use",
    "software_license_use",
    "proportion_gpl",
    "dataset_activity",
    "total_size",
    "top_downloaded_files",
    "catalog_term_search",
    "primary_key_violations",
    "foreign_key_violations",
    "domain_violations",
    "length_violations",
    "catalog_totals",
    "monthly_downloads",
    "unique_downloaders",
    "approx_unique_downloaders",
    "file_download_counts",
    "collection_tree",
    "collection_download_ranking",
    "dataset_file_counts_after_changes",
    "collection_counts_after_changes",
    "agency_totals_after_changes",
    "login_audit",
    "sanitized_descriptions",
]

PYTHON_OPERATORS = ("EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_scans_read_only_used_columns(spark, small_dir):
    plan = jobs.funder_summary(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "file_items" in line]
    assert scans
    for line in scans:
        assert "description" not in line.split("ReadSchema:")[1]
        assert "dataset_citation" not in line.split("ReadSchema:")[1]


@pytest.mark.parametrize("name", ["dataset_activity", "collection_tree", "datasets_by_author", "catalog_totals"])
def test_reports_on_dataset_items_do_not_read_documents(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "dataset_items" in plan and "native_docs" not in plan
