"""Runnable jobs: each takes a Spark session and a harvest folder and returns a DataFrame.

A harvest folder holds one Parquet table per landed raw table
(``collection_items.parquet``, ``dataset_items.parquet`` and so on). Defaults of
the keyword parameters are the settings the catalog's standard reports use.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

import uuid

from pyspark.sql import functions as F

from vellum.plans import accounts, load, maintain, metrics, normalize, people, quality, reports, restore, search_index, sql_entry, usage, values
from vellum.operators.ids import assign_ids
from vellum.plans.catalog import Catalog
from vellum.session import run_folder, stored_table
from vellum.sources.raw import Harvest
from vellum.sources import store
from vellum.streaming import counters, downloads


def open_harvest(spark: SparkSession, folder: str) -> Catalog:
    """The lazily built catalog of one harvest folder."""
    return Catalog(Harvest(spark, folder))


# Catalog tables


def files_table(spark: SparkSession, folder: str) -> DataFrame:
    return stored_table(spark, "files_table", open_harvest(spark, folder).files)


def datasets_table(spark: SparkSession, folder: str) -> DataFrame:
    return stored_table(spark, "datasets_table", open_harvest(spark, folder).datasets)


def collections_table(spark: SparkSession, folder: str) -> DataFrame:
    return stored_table(spark, "collections_table", open_harvest(spark, folder).collections)


def subjects_table(spark: SparkSession, folder: str) -> DataFrame:
    return open_harvest(spark, folder).subjects


def keywords_table(spark: SparkSession, folder: str) -> DataFrame:
    return open_harvest(spark, folder).keywords


def publications_table(spark: SparkSession, folder: str) -> DataFrame:
    return open_harvest(spark, folder).publications


def licenses_table(spark: SparkSession, folder: str) -> DataFrame:
    return open_harvest(spark, folder).licenses


def grants_table(spark: SparkSession, folder: str) -> DataFrame:
    return open_harvest(spark, folder).grants


def funding_agencies_table(spark: SparkSession, folder: str) -> DataFrame:
    return open_harvest(spark, folder).funding_agencies


def funds_table(spark: SparkSession, folder: str) -> DataFrame:
    return open_harvest(spark, folder).funds


def software_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return open_harvest(spark, folder).software_mentions


def dataset_software_license(spark: SparkSession, folder: str) -> DataFrame:
    return open_harvest(spark, folder).dataset_software_license


def software_table(spark: SparkSession, folder: str) -> DataFrame:
    return open_harvest(spark, folder).software


def analyzes_table(spark: SparkSession, folder: str) -> DataFrame:
    return open_harvest(spark, folder).analyzes


def author_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return open_harvest(spark, folder).author_mentions


# Reports


def funder_summary(spark: SparkSession, folder: str, agency: str | None = None, subject: str | None = None) -> DataFrame:
    return reports.funder_summary(open_harvest(spark, folder), agency, subject)


def funder_summary_exact(
    spark: SparkSession, folder: str, agency: str | None = None, subject: str | None = None
) -> DataFrame:
    return reports.funder_summary_exact(open_harvest(spark, folder), agency, subject)


def funding_impact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_impact(open_harvest(spark, folder))


def funding_distribution(
    spark: SparkSession, folder: str, agency: str | None = None, collection: str | None = None
) -> DataFrame:
    return reports.funding_distribution(open_harvest(spark, folder), agency, collection)


def software_use(spark: SparkSession, folder: str, keyword: str | None = None, subject: str | None = None) -> DataFrame:
    return reports.software_use(open_harvest(spark, folder), keyword, subject)


def software_use_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.software_use_share(open_harvest(spark, folder))


def software_license_use(
    spark: SparkSession, folder: str, keyword: str | None = None, subject: str | None = None
) -> DataFrame:
    return reports.software_license_use(open_harvest(spark, folder), keyword, subject)


def proportion_gpl(spark: SparkSession, folder: str) -> DataFrame:
    return reports.proportion_gpl(open_harvest(spark, folder))


def publications_by_author(spark: SparkSession, folder: str, name: str = "Szabo") -> DataFrame:
    return reports.publications_by_author(open_harvest(spark, folder), name)


def datasets_by_author(spark: SparkSession, folder: str, name: str = "Szabo") -> DataFrame:
    return reports.datasets_by_author(open_harvest(spark, folder), name)


def dataset_activity(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2025, 1, 1),
    end: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    cat = open_harvest(spark, folder)
    return reports.dataset_activity(cat, cat.harvest.download_events, start, end)


def total_size(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_size(open_harvest(spark, folder))


def top_downloaded_files(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_downloaded_files(open_harvest(spark, folder), k)


def catalog_term_search(
    spark: SparkSession, folder: str, terms: str = "soil, Posterior ,&,%, ,O'Donnell"
) -> DataFrame:
    return reports.catalog_term_search(open_harvest(spark, folder), terms)


# Quality checks


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.primary_key_violations(Harvest(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_violations(Harvest(spark, folder))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.domain_violations(Harvest(spark, folder))


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.length_violations(open_harvest(spark, folder).tables())


def length_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.length_profile(Harvest(spark, folder))


# Usage metrics and event tables


def catalog_totals(
    spark: SparkSession, folder: str, past_days: int = 30, as_of: datetime = datetime(2026, 12, 31)
) -> DataFrame:
    cat = open_harvest(spark, folder)
    return metrics.catalog_totals(cat, cat.harvest.download_events, past_days, as_of)


def datasets_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.datasets_by_subject(open_harvest(spark, folder))


def monthly_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_downloads(Harvest(spark, folder).download_events)


def monthly_file_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_file_downloads(Harvest(spark, folder).download_events)


def unique_downloaders(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.unique_downloaders(Harvest(spark, folder).download_events)


def approx_unique_downloaders(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_unique_downloaders(Harvest(spark, folder).download_events)


def collection_download_ranking(spark: SparkSession, folder: str) -> DataFrame:
    cat = open_harvest(spark, folder)
    return metrics.collection_download_ranking(cat, cat.harvest.download_events)


def file_download_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.file_download_counts(Harvest(spark, folder).download_events)


def collection_tree(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.collection_tree(open_harvest(spark, folder))


def metrics_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return metrics.metrics_reconciliation(h.download_metrics, h.file_items)


def native_file_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.native_file_downloads(Harvest(spark, folder).native_docs)


def file_download_table(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return metrics.file_download_table(h.download_events, h.file_items, h.accounts)


def dataset_download_table(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return metrics.dataset_download_table(h.download_events, h.dataset_items, h.accounts)


# Accounts


def unregistered_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.unregistered_accounts(Harvest(spark, folder).accounts)


def hashed_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Hash the registered accounts' secrets and store the registered-user table."""
    out = run_folder(spark, "hashed_secrets")
    accounts.hashed_secrets(Harvest(spark, folder).accounts).write.parquet(out)
    return spark.read.parquet(out)


def login_audit(spark: SparkSession, folder: str) -> DataFrame:
    h = Harvest(spark, folder)
    return accounts.login_audit(h.login_attempts, h.accounts)


def account_sample(spark: SparkSession, folder: str, n: int = 100, seed: int = 7) -> DataFrame:
    return accounts.account_sample(Harvest(spark, folder).accounts, n, seed)


def synthetic_download_log(
    spark: SparkSession,
    folder: str,
    n: int = 1000,
    seed: int = 11,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2026, 12, 31),
) -> DataFrame:
    h = Harvest(spark, folder)
    return accounts.synthetic_download_log(h.dataset_items, h.accounts, n, seed, start, end)


# Upkeep


def file_changes_applied(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the file changes; store the rejected changes and the next files table."""
    cat = open_harvest(spark, folder)
    out = run_folder(spark, "file_changes_applied")
    # decide once, store the decisions, and derive both outputs from the stored copy
    maintain.decide_file_changes(cat, cat.harvest.catalog_changes).write.parquet(f"{out}/decided")
    decided = spark.read.parquet(f"{out}/decided")
    decided.where("NOT accepted").write.parquet(f"{out}/rejected")
    maintain.file_changes_applied(cat, decided).write.parquet(f"{out}/files")
    return spark.read.parquet(f"{out}/files")


def dataset_changes_applied(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the dataset changes; store the rejected changes and the next dataset table."""
    cat = open_harvest(spark, folder)
    out = run_folder(spark, "dataset_changes_applied")
    maintain.decide_dataset_changes(cat, cat.harvest.catalog_changes).write.parquet(f"{out}/decided")
    decided = spark.read.parquet(f"{out}/decided")
    decided.where("NOT accepted").write.parquet(f"{out}/rejected")
    maintain.dataset_changes_applied(cat, decided).write.parquet(f"{out}/dataset")
    return spark.read.parquet(f"{out}/dataset")


def funds_changes_applied(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the funding changes; store the rejected changes and the next funding table."""
    cat = open_harvest(spark, folder)
    out = run_folder(spark, "funds_changes_applied")
    maintain.decide_fund_changes(cat, cat.harvest.catalog_changes).write.parquet(f"{out}/decided")
    decided = spark.read.parquet(f"{out}/decided")
    decided.where("NOT accepted").write.parquet(f"{out}/rejected")
    maintain.funds_changes_applied(cat, decided).write.parquet(f"{out}/funds")
    return spark.read.parquet(f"{out}/funds")


def download_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What three sources say about each dataset's file downloads."""
    cat = open_harvest(spark, folder)
    return metrics.download_count_audit(cat.files, cat.harvest.native_docs, cat.harvest.download_events)


def funding_impact_by_grant(spark: SparkSession, folder: str) -> DataFrame:
    """Publications and downloads of the dataset that each grant funds."""
    return reports.funding_impact_by_grant(open_harvest(spark, folder))


def dataset_file_counts_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    cat = open_harvest(spark, folder)
    decided = maintain.decide_file_changes(cat, cat.harvest.catalog_changes)
    return maintain.dataset_file_counts_after_changes(cat, decided)


def collection_counts_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    cat = open_harvest(spark, folder)
    changes = cat.harvest.catalog_changes
    return maintain.collection_counts_after_changes(
        cat, maintain.decide_dataset_changes(cat, changes), maintain.decide_file_changes(cat, changes)
    )


def agency_totals_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    cat = open_harvest(spark, folder)
    return maintain.agency_totals_after_changes(cat, maintain.decide_fund_inserts(cat, cat.harvest.catalog_changes))


def empty_files_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Copy empty files into a stored empty-files table; the files table is not touched."""
    cat = open_harvest(spark, folder)
    out = run_folder(spark, "empty_files_quarantine")
    maintain.quarantine_empty_files(cat.files, None).write.parquet(out)
    return spark.read.parquet(out)


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the stored keyword-count table from an empty one, for all datasets."""
    cat = open_harvest(spark, folder)
    out = run_folder(spark, "keyword_counts")
    maintain.keyword_counts(cat.keywords, None, None).write.parquet(out)
    return spark.read.parquet(out)


def keyword_alias_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite aliases in the keyword table and store it as the new keyword table."""
    cat = open_harvest(spark, folder)
    out = run_folder(spark, "keyword_alias_merge")
    maintain.merge_keyword_aliases(cat.keywords, cat.harvest.keyword_aliases).write.parquet(out)
    return spark.read.parquet(out)


def sanitized_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return maintain.sanitized_descriptions(Harvest(spark, folder).dataset_items)


# People


def similar_name_pairs(spark: SparkSession, folder: str, max_distance: float = 0.2) -> DataFrame:
    return people.People(open_harvest(spark, folder), max_distance).similar_names


def author_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return people.People(open_harvest(spark, folder)).author_clusters


def institution_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return people.People(open_harvest(spark, folder)).institution_clusters


def authors_table(spark: SparkSession, folder: str) -> DataFrame:
    return people.People(open_harvest(spark, folder)).authors


def institutions_table(spark: SparkSession, folder: str) -> DataFrame:
    return people.People(open_harvest(spark, folder)).institutions


def affiliations_table(spark: SparkSession, folder: str) -> DataFrame:
    return people.People(open_harvest(spark, folder)).affiliations


def produce_table(spark: SparkSession, folder: str) -> DataFrame:
    return people.People(open_harvest(spark, folder)).produce


def dataset_uploads_table(spark: SparkSession, folder: str) -> DataFrame:
    return people.People(open_harvest(spark, folder)).dataset_uploads


def file_uploads_table(spark: SparkSession, folder: str) -> DataFrame:
    return people.People(open_harvest(spark, folder)).file_uploads


def user_accounts_tables(spark: SparkSession, folder: str) -> DataFrame:
    cat = open_harvest(spark, folder)
    return people.People(cat).user_accounts(cat.harvest.accounts)


def search_authors(spark: SparkSession, folder: str, term: str = "szabo") -> DataFrame:
    return people.People(open_harvest(spark, folder)).search_authors(term)


def person_name_flip(spark: SparkSession, folder: str) -> DataFrame:
    return people.flipped_names(open_harvest(spark, folder))


def institution_from_affiliation(spark: SparkSession, folder: str) -> DataFrame:
    return people.affiliation_institutions(open_harvest(spark, folder))


def researcher_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each researcher has to show, with the spellings of a name merged."""
    out = run_folder(spark, "researcher_report")
    cat = open_harvest(spark, folder)
    found = people.People(cat)
    # several figures rest on the merged names, so these are settled once
    found.author_clusters.write.parquet(f"{out}/names")
    found.author_clusters = spark.read.schema("name string, consolidated string").parquet(f"{out}/names")
    found.authors.write.parquet(f"{out}/authors")
    found.authors = spark.read.parquet(f"{out}/authors")
    found.institution_clusters.write.parquet(f"{out}/places")
    found.institution_clusters = spark.read.schema("affiliation string, institution string").parquet(f"{out}/places")
    return found.researchers


def contact_people(spark: SparkSession, folder: str) -> DataFrame:
    return people.contact_people(Harvest(spark, folder).dataset_items)


# Streams


def download_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed download log into a checked, deduplicated event log; return the log."""
    h = Harvest(spark, folder)
    out = run_folder(spark, "download_log_stream")
    events = downloads.read_event_stream(spark, folder, "download_events.parquet")
    query = downloads.start_download_log(
        events, h.file_items, h.dataset_items, h.accounts, out, f"{out}/_checkpoint"
    )
    query.awaitTermination()
    return downloads.read_log(spark, out)


def download_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the download log into per-dataset download totals; return the current totals."""
    out = run_folder(spark, "download_counts_stream")
    events = downloads.read_event_stream(spark, folder, "download_events.parquet")
    downloads.start_download_totals(events, out, f"{out}/_checkpoint").awaitTermination()
    return downloads.read_totals(spark, out)


def counters_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change feed into the stored counters; return the current counters."""
    cat = open_harvest(spark, folder)
    out = run_folder(spark, "counters_stream")
    changes = counters.read_change_stream(spark, folder, "catalog_changes.parquet")
    counters.start_counters(changes, cat, out, f"{out}/_checkpoint").awaitTermination()
    return counters.read_counters(spark, out).select("counter", "owner", "value")


def catalog_counters_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change feed into the stored counters; store and return on which days each counter moved."""
    out = run_folder(spark, "catalog_counters_history")
    changes = counters.read_change_stream(spark, folder, "catalog_changes.parquet")
    counters.start_counters(changes, open_harvest(spark, folder), out, f"{out}/_checkpoint").awaitTermination()
    counters.counters_history(spark, out).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


# Whole catalog, sinks and SQL


def harvest_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise a harvest into the stored catalog and validate it.

    Every table is written under one run folder (``<table>/``) together with
    ``_violations/``; the result lists each table with its rows and violations.
    """
    out = run_folder(spark, "harvest_to_catalog")
    stored = normalize.build_catalog(spark, folder, out)
    normalize.validate(stored).write.parquet(f"{out}/_violations")
    found = (
        spark.read.parquet(f"{out}/_violations")
        .groupBy("table_name")
        .agg(F.sum("rows").cast("bigint").alias("violations"))
    )
    return (
        normalize.table_sizes(stored)
        .join(found, "table_name", "left")
        .select("table_name", "rows", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
    )


def catalog_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every catalog table of a harvest, parents first, built and stored once."""
    return normalize.build_catalog(spark, folder, run_folder(spark, "catalog_tables"))


def catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Store the catalog tables as a snapshot, reopen it, and list the reopened tables with their rows."""
    out = run_folder(spark, "catalog_snapshot")
    tables = catalog_tables(spark, folder)
    store.save_catalog(tables, out)
    return normalize.table_sizes(store.open_catalog(spark, out, tables))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the catalog tables as CSV, read them back as text, and list rows read per table."""
    out = run_folder(spark, "csv_export")
    tables = catalog_tables(spark, folder)
    store.export_csv(tables, out)
    return normalize.table_sizes(
        {name: store.read_csv_text(spark, out, name, df.columns) for name, df in tables.items()}
    )


def insert_script_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog tables as insert scripts, parents first; list the lines written per table."""
    out = run_folder(spark, "insert_script_export")
    tables = catalog_tables(spark, folder)
    store.export_insert_script({name: store.cleaned_text(df) for name, df in tables.items()}, out)
    width = max(2, len(str(len(tables))))
    written = {
        name: spark.read.text(f"{out}/{i:0{width}d}_{name}") for i, name in enumerate(tables, start=1)
    }
    return normalize.table_sizes(written).withColumnRenamed("rows", "lines")


def insert_script_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write four catalog tables as an insert script, restore them from the script alone, and return the restored rows.

    Values pass the script unchanged, line breaks included. A column that a table lacks is null.
    """
    out = run_folder(spark, "insert_script_to_catalog")
    tables = {
        "collection": collections_table(spark, folder),
        "dataset": datasets_table(spark, folder),
        "files": files_table(spark, folder),
        "publication": publications_table(spark, folder),
    }
    store.export_insert_script(tables, f"{out}/script", keep_breaks=True)
    schemas = {name: df.schema for name, df in tables.items()}
    restored = restore.restore_tables(spark, f"{out}/script", schemas, f"{out}/restored")
    keys = {"collection": "identifier", "dataset": "ds_id", "files": "file_id", "publication": "citation"}
    types = {"title": "string", "description": "string", "url": "string", "pub_date": "date", "downloads": "bigint"}
    parts = []
    for name, df in restored.items():
        df = df.withColumnRenamed("file_downloads", "downloads")
        columns = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
        parts.append(df.select(F.lit(name).alias("table_name"), F.col(keys[name]).alias("id"), *columns))
    return reduce(DataFrame.unionByName, parts)


def export_ready_tables(spark: SparkSession, folder: str, excluded: tuple[int, ...] = (52, 95)) -> DataFrame:
    """Write the main tables cleaned for another database, without the ``excluded`` publications; return their rows.

    Publications are numbered by citation before any is left out. Their credits (``produce``) go with them.
    """
    out = run_folder(spark, "export_ready_tables")
    stored = normalize.build_catalog(spark, folder, f"{out}/catalog", ("collection", "dataset", "files", "publication", "produce"))
    publications = assign_ids(stored["publication"], ["citation"], "pub_id").where(~F.col("pub_id").isin(*excluded))
    stored["produce"].join(publications.select("citation"), "citation", "left_semi").write.parquet(f"{out}/produce")
    store.export_rows(stored["files"], stored["dataset"], stored["collection"], publications).write.partitionBy(
        "table_name"
    ).parquet(f"{out}/tables")
    return spark.read.parquet(f"{out}/tables").select("table_name", "id", "title", "description", "url", "pub_date")


def catalog_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV export of the catalog tables back into typed tables; list accepted and rejected rows."""
    out = run_folder(spark, "catalog_bulk_load")
    tables = catalog_tables(spark, folder)
    store.export_csv(tables, f"{out}/csv")
    frames = {name: store.read_csv_text(spark, f"{out}/csv", name, df.columns) for name, df in tables.items()}
    schemas = {name: df.schema for name, df in tables.items()}
    loaded = load.load_catalog(frames, schemas, tables, out_folder=f"{out}/loaded")
    accepted = normalize.table_sizes({name: pair[0] for name, pair in loaded.items()})
    rejected = normalize.table_sizes({name: pair[1] for name, pair in loaded.items()})
    return accepted.withColumnRenamed("rows", "accepted").join(
        rejected.withColumnRenamed("rows", "rejected"), "table_name"
    )


# Lookup columns each dataset-keyed table is sorted on inside its buckets.
COLOCATED_SORT = {
    "dataset": ("ds_id",),
    "files": ("ds_id", "file_id"),
    "subjects": ("ds_id", "subject"),
    "keywords": ("ds_id", "keyword"),
    "publication": ("ds_id", "citation"),
    "grants": ("ds_id", "agency"),
    "funds": ("ds_id", "agency"),
    "analyzes": ("ds_id", "language"),
    "software_license": ("ds_id",),
    "produce": ("ds_id", "auth_id"),
    "dataset_upload": ("ds_id", "auth_id"),
    "dataset_download": ("ds_id", "timestamp"),
}


def colocated_catalog_write(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """Write the dataset-keyed tables bucketed by ds_id; return a per-dataset rollup joined through the buckets.

    The rollup joins the bucketed dataset, files and subjects tables on ds_id
    and aggregates per dataset without any exchange.
    """
    out = run_folder(spark, "colocated_catalog_write")
    tables = {name: df for name, df in catalog_tables(spark, folder).items() if name in COLOCATED_SORT}
    database = f"catalog_{uuid.uuid4().hex[:12]}"
    names = store.write_colocated(tables, database, out, buckets, COLOCATED_SORT)
    ds = spark.table(names["dataset"]).select("ds_id", "title")
    files = spark.table(names["files"]).groupBy("ds_id").agg(
        F.count(F.lit(1)).alias("files_listed"), F.sum("size_kb").alias("size_kb")
    )
    subjects = spark.table(names["subjects"]).groupBy("ds_id").agg(F.count(F.lit(1)).alias("subjects"))
    return ds.join(files, "ds_id", "left").join(subjects, "ds_id", "left").select(
        "ds_id",
        "title",
        F.coalesce("files_listed", F.lit(0)).cast("bigint").alias("files_listed"),
        "size_kb",
        F.coalesce("subjects", F.lit(0)).cast("bigint").alias("subjects"),
    )


def dataset_file_listing(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """Every file of a known dataset with the dataset's title, collection and licence, joined without an exchange.

    Both tables are stored in buckets first; a dataset with very many files is dealt over several of them.
    """
    out = run_folder(spark, "dataset_file_listing")
    tables = {"dataset": datasets_table(spark, folder), "files": stored_table(spark, "files", files_table(spark, folder))}
    sort = {name: COLOCATED_SORT[name] for name in tables}
    names = store.write_colocated(tables, f"listing_{uuid.uuid4().hex[:12]}", out, buckets, sort, spread=("files",))
    datasets = spark.table(names["dataset"]).select(
        "ds_id", "key_part", F.col("title").alias("dataset_title"), "collection", "license_name"
    )
    return spark.table(names["files"]).join(datasets, ["ds_id", "key_part"]).select(
        "file_id", "ds_id", "title", "filetype", "size_kb", "dataset_title", "collection", "license_name"
    )


def catalog_sql_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Register the catalog for SQL users and answer the funder summary through its table function."""
    sql_entry.register_sql(spark, catalog_tables(spark, folder))
    return spark.sql("SELECT * FROM funder_summary() ORDER BY agency ASC NULLS LAST")


def sql_report_book(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2025, 1, 1),
    end: datetime = datetime(2025, 7, 1),
    subject: str = "Physics",
    author: str = "Szabo",
) -> DataFrame:
    """Call the reports from SQL text and gather their answers in one table."""
    views = normalize.build_catalog(spark, folder, run_folder(spark, "sql_report_book"), sql_entry.REPORT_TABLES)
    views["download_event"] = metrics.unique_events(Harvest(spark, folder).download_events)
    sql_entry.register_sql(spark, views)
    arguments = {"after": start.isoformat(sep=" "), "until": end.isoformat(sep=" "), "subject": subject, "author": author}
    return spark.sql(sql_entry.REPORT_BOOK, args=arguments)


# Usage by period and metadata by path


def usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and sessions per dataset and month, without double clicks."""
    return usage.usage_report(Harvest(spark, folder).download_events)


def unique_downloaders_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per dataset for each month, year and all time, from stored monthly sketches."""
    stored = stored_table(spark, "monthly_users", usage.monthly_users(Harvest(spark, folder).download_events))
    return usage.users_by_period(stored)


def collection_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each collection's growth and use by month, with totals to date."""
    cat = open_harvest(spark, folder)
    return usage.collection_history(cat, cat.harvest.download_events)


def metadata_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of the native documents by its path; unreadable fields are stored beside them."""
    out = run_folder(spark, "metadata_values")
    fields, _ = values.store_fields(Harvest(spark, folder).native_docs, out)
    return values.lay_out_values(fields, out)


def catalog_search_hits(spark: SparkSession, folder: str, signs: tuple[str, ...] = ("&", "%")) -> DataFrame:
    """The entries that name an author or a keyword of the alias list, or hold one of ``signs``, from a stored index."""
    cat = open_harvest(spark, folder)
    index = run_folder(spark, "search_index")
    search_index.store_index(search_index.catalog_entries(cat), index)
    words = cat.harvest.keyword_aliases.select(F.explode(F.array("alias", "keyword", *map(F.lit, signs))).alias("term"))
    return search_index.find_terms(spark, index, words.union(cat.author_mentions.select("name")))
