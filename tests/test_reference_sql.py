"""Every job with a reference SQL statement returns the same rows as DuckDB does."""

import pytest

from vellum.plans import catalog_sql, jobs, people_sql, upkeep_sql
from comparing import diff_rows, duckdb_rows

CASES = {
    "dataset_file_listing": (jobs.dataset_file_listing, catalog_sql.DATASET_FILE_LISTING_SQL),
    "collection_history": (jobs.collection_history, catalog_sql.COLLECTION_HISTORY_SQL),
    "usage_report": (jobs.usage_report, upkeep_sql.USAGE_REPORT_SQL),
    "funding_impact_by_grant": (jobs.funding_impact_by_grant, catalog_sql.FUNDING_IMPACT_BY_GRANT_SQL),
    "download_count_audit": (jobs.download_count_audit, catalog_sql.DOWNLOAD_COUNT_AUDIT_SQL),
    "files_table": (jobs.files_table, catalog_sql.FILES_TABLE_SQL),
    "datasets_table": (jobs.datasets_table, catalog_sql.DATASETS_TABLE_SQL),
    "collections_table": (jobs.collections_table, catalog_sql.COLLECTIONS_TABLE_SQL),
    "subjects_table": (jobs.subjects_table, catalog_sql.SUBJECTS_TABLE_SQL),
    "keywords_table": (jobs.keywords_table, catalog_sql.KEYWORDS_TABLE_SQL),
    "publications_table": (jobs.publications_table, catalog_sql.PUBLICATIONS_TABLE_SQL),
    "licenses_table": (jobs.licenses_table, catalog_sql.LICENSES_TABLE_SQL),
    "grants_table": (jobs.grants_table, catalog_sql.GRANTS_TABLE_SQL),
    "funding_agencies_table": (jobs.funding_agencies_table, catalog_sql.FUNDING_AGENCIES_TABLE_SQL),
    "funds_table": (jobs.funds_table, catalog_sql.FUNDS_TABLE_SQL),
    "software_mentions": (jobs.software_mentions, catalog_sql.SOFTWARE_MENTIONS_SQL),
    "dataset_software_license": (jobs.dataset_software_license, catalog_sql.DATASET_SOFTWARE_LICENSE_SQL),
    "software_table": (jobs.software_table, catalog_sql.SOFTWARE_TABLE_SQL),
    "analyzes_table": (jobs.analyzes_table, catalog_sql.ANALYZES_TABLE_SQL),
    "author_mentions": (jobs.author_mentions, catalog_sql.AUTHOR_MENTIONS_SQL),
    "funder_summary": (jobs.funder_summary, catalog_sql.FUNDER_SUMMARY_SQL),
    "funder_summary_exact": (jobs.funder_summary_exact, catalog_sql.FUNDER_SUMMARY_EXACT_SQL),
    "funding_impact": (jobs.funding_impact, catalog_sql.FUNDING_IMPACT_SQL),
    "funding_distribution": (jobs.funding_distribution, catalog_sql.FUNDING_DISTRIBUTION_SQL),
    "software_use": (jobs.software_use, catalog_sql.SOFTWARE_USE_SQL),
    "software_use_share": (jobs.software_use_share, catalog_sql.SOFTWARE_USE_SHARE_SQL),
    "software_license_use": (jobs.software_license_use, catalog_sql.SOFTWARE_LICENSE_USE_SQL),
    "proportion_gpl": (jobs.proportion_gpl, catalog_sql.PROPORTION_GPL_SQL),
    "publications_by_author": (jobs.publications_by_author, catalog_sql.PUBLICATIONS_BY_AUTHOR_SQL),
    "datasets_by_author": (jobs.datasets_by_author, catalog_sql.DATASETS_BY_AUTHOR_SQL),
    "dataset_activity": (jobs.dataset_activity, catalog_sql.DATASET_ACTIVITY_SQL),
    "total_size": (jobs.total_size, catalog_sql.TOTAL_SIZE_SQL),
    "top_downloaded_files": (jobs.top_downloaded_files, catalog_sql.TOP_DOWNLOADED_FILES_SQL),
    "primary_key_violations": (jobs.primary_key_violations, upkeep_sql.PRIMARY_KEY_VIOLATIONS_SQL),
    "foreign_key_violations": (jobs.foreign_key_violations, upkeep_sql.FOREIGN_KEY_VIOLATIONS_SQL),
    "domain_violations": (jobs.domain_violations, upkeep_sql.DOMAIN_VIOLATIONS_SQL),
    "length_violations": (jobs.length_violations, upkeep_sql.LENGTH_VIOLATIONS_SQL),
    "length_profile": (jobs.length_profile, upkeep_sql.LENGTH_PROFILE_SQL),
    "catalog_totals": (jobs.catalog_totals, upkeep_sql.CATALOG_TOTALS_SQL),
    "datasets_by_subject": (jobs.datasets_by_subject, upkeep_sql.DATASETS_BY_SUBJECT_SQL),
    "monthly_downloads": (jobs.monthly_downloads, upkeep_sql.MONTHLY_DOWNLOADS_SQL),
    "monthly_file_downloads": (jobs.monthly_file_downloads, upkeep_sql.MONTHLY_FILE_DOWNLOADS_SQL),
    "unique_downloaders": (jobs.unique_downloaders, upkeep_sql.UNIQUE_DOWNLOADERS_SQL),
    "file_download_counts": (jobs.file_download_counts, upkeep_sql.FILE_DOWNLOAD_COUNTS_SQL),
    "collection_tree": (jobs.collection_tree, upkeep_sql.COLLECTION_TREE_SQL),
    "metrics_reconciliation": (jobs.metrics_reconciliation, upkeep_sql.METRICS_RECONCILIATION_SQL),
    "native_file_downloads": (jobs.native_file_downloads, upkeep_sql.NATIVE_FILE_DOWNLOADS_SQL),
    "file_download_table": (jobs.file_download_table, upkeep_sql.FILE_DOWNLOAD_TABLE_SQL),
    "dataset_download_table": (jobs.dataset_download_table, upkeep_sql.DATASET_DOWNLOAD_TABLE_SQL),
    "unregistered_accounts": (jobs.unregistered_accounts, upkeep_sql.UNREGISTERED_ACCOUNTS_SQL),
    "hashed_secrets": (jobs.hashed_secrets, upkeep_sql.HASHED_SECRETS_SQL),
    "login_audit": (jobs.login_audit, upkeep_sql.LOGIN_AUDIT_SQL),
    "file_changes_applied": (jobs.file_changes_applied, upkeep_sql.FILE_CHANGES_APPLIED_SQL),
    "dataset_file_counts_after_changes": (
        jobs.dataset_file_counts_after_changes,
        upkeep_sql.DATASET_FILE_COUNTS_AFTER_CHANGES_SQL,
    ),
    "collection_counts_after_changes": (
        jobs.collection_counts_after_changes,
        upkeep_sql.COLLECTION_COUNTS_AFTER_CHANGES_SQL,
    ),
    "agency_totals_after_changes": (jobs.agency_totals_after_changes, upkeep_sql.AGENCY_TOTALS_AFTER_CHANGES_SQL),
    "empty_files_quarantine": (jobs.empty_files_quarantine, upkeep_sql.EMPTY_FILES_QUARANTINE_SQL),
    "keyword_counts": (jobs.keyword_counts, upkeep_sql.KEYWORD_COUNTS_SQL),
    "keyword_alias_merge": (jobs.keyword_alias_merge, upkeep_sql.KEYWORD_ALIAS_MERGE_SQL),
    "sanitized_descriptions": (jobs.sanitized_descriptions, upkeep_sql.SANITIZED_DESCRIPTIONS_SQL),
    "catalog_term_search": (jobs.catalog_term_search, upkeep_sql.CATALOG_TERM_SEARCH_SQL),
    "person_name_flip": (jobs.person_name_flip, people_sql.PERSON_NAME_FLIP_SQL),
    "institution_from_affiliation": (jobs.institution_from_affiliation, people_sql.INSTITUTION_FROM_AFFILIATION_SQL),
    "catalog_sql_entry": (jobs.catalog_sql_entry, catalog_sql.FUNDER_SUMMARY_SQL),
    "sql_report_book": (jobs.sql_report_book, catalog_sql.SQL_REPORT_BOOK_SQL),
    "collection_download_ranking": (jobs.collection_download_ranking, upkeep_sql.COLLECTION_DOWNLOAD_RANKING_SQL),
}


def _check(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, rows = duckdb_rows(folder, sql)
    assert cols == df.columns
    spark_only, sql_only = diff_rows(df.collect(), rows)
    assert not spark_only and not sql_only, (list(spark_only)[:3], list(sql_only)[:3])


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_harvest(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
