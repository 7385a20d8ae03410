"""Parameterised reports over the catalog.

Every report answers for all keys in one pass; optional arguments become
filters. An omitted argument means "all". Results are DataFrames.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.text import half_up_ratio, ntz_literal
from vellum.plans.catalog import Catalog
from vellum.plans.metrics import unique_events


def _eq(df: DataFrame, column: str, value) -> DataFrame:
    return df if value is None else df.where(F.col(column) == F.lit(value))


def _per_dataset_count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("ds_id").agg(F.count(F.lit(1)).alias(name))


def funder_summary(cat: Catalog, agency: str | None = None, subject: str | None = None) -> DataFrame:
    """Per agency: distinct publications and downloads summed over the joined rows.

    The join is funds (grant rows) x datasets x subjects x publications on ds_id,
    all inner, so a dataset's downloads repeat once per grant x subject x
    publication, and datasets without a subject or publication drop out. The
    fan-out is computed from per-dataset multiplicities, never materialised.
    """
    grants = _eq(cat.grants, "agency", agency).groupBy("agency", "ds_id").agg(
        F.count(F.lit(1)).alias("n_grants")
    )
    subjects = _per_dataset_count(_eq(cat.subjects, "subject", subject), "n_subjects")
    pubs = _per_dataset_count(cat.publications, "n_pubs")
    downloads = cat.datasets.select("ds_id", "file_downloads")
    base = grants.join(downloads, "ds_id").join(subjects, "ds_id").join(pubs, "ds_id")
    return (
        base.groupBy("agency")
        .agg(
            F.sum("n_pubs").cast("bigint").alias("pub_count"),
            F.sum(F.col("n_grants") * F.col("n_subjects") * F.col("n_pubs") * F.col("file_downloads"))
            .cast("bigint")
            .alias("downloads"),
        )
        .orderBy(F.asc_nulls_last("agency"))
    )


def funder_summary_exact(cat: Catalog, agency: str | None = None, subject: str | None = None) -> DataFrame:
    """Corrected funder summary: each dataset and grant counts once per agency."""
    grants = _eq(cat.grants, "agency", agency).groupBy("agency", "ds_id").agg(
        F.count(F.lit(1)).alias("n_grants")
    )
    funded = grants.join(cat.datasets.select("ds_id", "file_downloads"), "ds_id")
    if subject is not None:
        funded = funded.join(_eq(cat.subjects, "subject", subject), "ds_id", "left_semi")
    pubs = _per_dataset_count(cat.publications, "n_pubs")
    return (
        funded.join(pubs, "ds_id", "left")
        .groupBy("agency")
        .agg(
            F.count(F.lit(1)).alias("dataset_count"),
            F.sum("n_grants").cast("bigint").alias("grant_count"),
            F.sum(F.coalesce("n_pubs", F.lit(0))).cast("bigint").alias("pub_count"),
            F.sum(F.coalesce("file_downloads", F.lit(0))).cast("bigint").alias("downloads"),
        )
        .orderBy(F.asc_nulls_last("agency"))
    )


def funding_impact(cat: Catalog) -> DataFrame:
    """Per agency: (funding row, publication) pairs and dataset downloads per funding row.

    Counted without deduplication: a dataset funded twice counts twice.
    """
    grants = cat.grants.groupBy("agency", "ds_id").agg(F.count(F.lit(1)).alias("n_grants"))
    pubs = _per_dataset_count(cat.publications, "n_pubs")
    downloads = cat.datasets.select("ds_id", "file_downloads")
    return (
        grants.join(pubs, "ds_id", "left")
        .join(downloads, "ds_id", "left")
        .groupBy("agency")
        .agg(
            F.sum(F.col("n_grants") * F.coalesce("n_pubs", F.lit(0))).cast("bigint").alias("publications"),
            F.sum(F.col("n_grants") * F.col("file_downloads")).cast("bigint").alias("downloads"),
        )
    )


def funding_impact_by_grant(cat: Catalog, grant: str | None = None, agency: str | None = None) -> DataFrame:
    """Per grant, publications and downloads of the dataset it funds; grants of one dataset each get the full figures."""
    grants = _eq(_eq(cat.grants, "grant_number", grant), "agency", agency)
    return (
        grants.join(_per_dataset_count(cat.publications, "n_pubs"), "ds_id", "left")
        .join(cat.datasets.select("ds_id", "file_downloads"), "ds_id", "left")
        .select(
            "ds_id",
            "position",
            "grant_number",
            "agency",
            F.coalesce("n_pubs", F.lit(0)).cast("bigint").alias("publications"),
            F.col("file_downloads").alias("downloads"),
        )
    )


def funding_distribution(
    cat: Catalog, agency: str | None = None, collection: str | None = None
) -> DataFrame:
    """Each agency's share of a collection's funding rows, half up to two decimals.

    The denominator counts all funding rows of the collection, before any agency filter.
    """
    rows = cat.grants.join(
        cat.dataset_facts.select(
            "ds_id", F.coalesce("collection", F.lit(cat.root)).alias("collection")
        ),
        "ds_id",
    )
    rows = _eq(rows, "collection", collection)
    pairs = rows.groupBy("collection", "agency").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("collection"))
    shares = pairs.select(
        "collection", "agency", half_up_ratio(F.col("n"), total, 2).alias("share")
    )
    return _eq(shares, "agency", agency)


def _software_datasets(cat: Catalog, keyword: str | None, subject: str | None) -> tuple:
    kw = _eq(cat.keywords, "keyword", keyword).select("ds_id")
    sub = _eq(cat.subjects, "subject", subject).select("ds_id")
    return kw, sub


def software_use(cat: Catalog, keyword: str | None = None, subject: str | None = None) -> DataFrame:
    """Distinct datasets per programming language, most used first.

    A dataset counts only with at least one keyword and one subject row, even
    without filters; given filters must equal one of those rows.
    """
    kw, sub = _software_datasets(cat, keyword, subject)
    used = cat.analyzes.join(kw, "ds_id", "left_semi").join(sub, "ds_id", "left_semi")
    return (
        used.groupBy(F.col("language").alias("software_name"))
        .agg(F.count_distinct("ds_id").alias("use_count"))
        .orderBy(F.desc("use_count"), F.asc("software_name"))
    )


def software_use_share(cat: Catalog) -> DataFrame:
    """software_use without filters, with each count's share of all software datasets."""
    total = cat.analyzes.agg(F.count_distinct("ds_id")).scalar()
    return software_use(cat).withColumn("share", half_up_ratio(F.col("use_count"), total, 3))


def software_license_use(cat: Catalog, keyword: str | None = None, subject: str | None = None) -> DataFrame:
    """Distinct datasets per software licence class, most used first."""
    kw, sub = _software_datasets(cat, keyword, subject)
    used = cat.dataset_software_license.join(kw, "ds_id", "left_semi").join(sub, "ds_id", "left_semi")
    return (
        used.groupBy(F.col("name").alias("license_name"))
        .agg(F.count_distinct("ds_id").alias("use_count"))
        .orderBy(F.desc("use_count"), F.asc("license_name"))
    )


def proportion_gpl(cat: Catalog) -> DataFrame:
    """Share of software-licensed datasets whose licence is GPL-3.0, overall and per subject.

    The test is on the licence name, not the compatibility flag; a subject with no
    licensed dataset gets NULL.
    """
    lic = cat.dataset_software_license.select(
        "ds_id", (F.col("name") == F.lit("GPL-3.0")).alias("is_gpl")
    )

    def shares(df: DataFrame, keys: list) -> DataFrame:
        return df.groupBy(*keys).agg(
            half_up_ratio(F.count_if(F.col("is_gpl")), F.count("is_gpl"), 2).alias("share")
        )

    overall = shares(lic, []).select(F.lit(None).cast("string").alias("subject"), "share")
    per_subject = shares(cat.subjects.join(lic, "ds_id", "left"), ["subject"])
    return overall.unionByName(per_subject)


def publications_by_author(cat: Catalog, name: str) -> DataFrame:
    """Publications whose citation contains ``name`` literally, case-sensitive."""
    return cat.publications.where(F.col("citation").contains(F.lit(name))).select("citation", "url")


def datasets_by_author(cat: Catalog, name: str) -> DataFrame:
    """Datasets of the publications citing ``name``, one row per matching publication."""
    pubs = cat.publications.where(F.col("citation").contains(F.lit(name))).select("citation", "ds_id")
    return pubs.join(cat.dataset_facts.select("ds_id", "title", "url"), "ds_id").select(
        "ds_id", "title", "url", "citation"
    )


def whole_days(start: datetime, end: datetime) -> int:
    """Whole 24-hour periods from start to end, truncated."""
    return int((end - start).total_seconds() // 86400)


def dataset_activity(cat: Catalog, events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Dataset downloads in (start, end] per dataset, divided by the whole days in between.

    Half up to three decimals, no cap; NULL when the span is under one day.
    """
    days = whole_days(start, end)
    downloads = (
        unique_events(events)
        .where(F.col("kind") == "dataset")
        .where((F.col("event_time") > ntz_literal(start)) & (F.col("event_time") <= ntz_literal(end)))
        .groupBy(F.col("dataset_persistent_id").alias("ds_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        cat.dataset_facts.select("ds_id")
        .join(downloads, "ds_id", "left")
        .select(
            "ds_id",
            F.coalesce("n", F.lit(0)).alias("downloads"),
            half_up_ratio(F.coalesce("n", F.lit(0)), F.lit(days), 3).alias("rate"),
        )
    )


def total_size(cat: Catalog) -> DataFrame:
    """File sizes in KB summed overall, per dataset, per collection and under the root.

    'all' includes files of unknown datasets; 'root' only those of listed
    datasets. NULL sizes are skipped and an entity without a sized file is NULL.
    """
    kb = "decimal(38,1)"
    # one aggregate over the files; every scope rolls up from it (the NULL ds_id group holds orphans)
    per_ds = cat.files.groupBy("ds_id").agg(F.sum("size_kb").alias("kb"))
    overall = per_ds.agg(F.sum("kb").alias("kb")).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("id"), F.col("kb").cast(kb).alias("total_kb")
    )
    datasets = cat.dataset_facts.select("ds_id").join(per_ds, "ds_id", "left").select(
        F.lit("dataset").alias("scope"), F.col("ds_id").alias("id"), F.col("kb").cast(kb).alias("total_kb")
    )
    per_col = (
        cat.datasets_in_collections.select("ds_id", "col_identifier")
        .join(per_ds, "ds_id")
        .groupBy("col_identifier")
        .agg(F.sum("kb").alias("kb"))
    )
    collections = cat.collections.select("identifier").join(
        per_col, F.col("identifier") == F.col("col_identifier"), "left"
    ).select(F.lit("collection").alias("scope"), F.col("identifier").alias("id"), F.col("kb").cast(kb).alias("total_kb"))
    root = (
        cat.dataset_facts.select("ds_id")
        .join(per_ds, "ds_id")
        .agg(F.sum("kb").alias("kb"))
        .select(F.lit("root").alias("scope"), F.lit(cat.root).alias("id"), F.col("kb").cast(kb).alias("total_kb"))
    )
    return overall.unionByName(datasets).unionByName(collections).unionByName(root)


def top_downloaded_files(cat: Catalog, k: int = 10) -> DataFrame:
    """The k files with the most stored downloads, ties by file_id; planned as a top-k."""
    top = cat.files.select("file_id", "ds_id", "downloads").orderBy(
        F.desc("downloads"), F.asc("file_id")
    ).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("downloads"), F.asc("file_id")))
    return top.select(rank.alias("rank"), "file_id", "ds_id", "downloads")


def parse_terms(text: str) -> list[str]:
    """Comma-separated search terms, trimmed, empty ones dropped, repeats once, in order."""
    seen: list[str] = []
    for part in text.split(","):
        term = part.strip()
        if term and term not in seen:
            seen.append(term)
    return seen


def count_term_matches(df: DataFrame, table_name: str, terms: list[str]) -> DataFrame:
    """For one table: rows of each string column containing each term, in one scan.

    Matching is literal and case-sensitive. Only positive counts are returned.
    """
    columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    if not columns or not terms:
        return None
    aggs = []
    labels = []
    for ti, term in enumerate(terms):
        for ci, column in enumerate(columns):
            aggs.append(F.count_if(F.col(column).contains(F.lit(term))).alias(f"m_{ti}_{ci}"))
            labels.append((term, column, f"m_{ti}_{ci}"))
    counts = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(term).alias("term"), F.lit(column).alias("column_name"), F.col(alias).alias("match_count"))
            for term, column, alias in labels
        ]
    )
    return (
        counts.select(F.inline(pairs))
        .where(F.col("match_count") > 0)
        .select("term", F.lit(table_name).alias("table_name"), "column_name", "match_count")
    )


def catalog_term_search(cat: Catalog, terms: str) -> DataFrame:
    """For every term, table and text column of the catalog: rows containing the term."""
    wanted = parse_terms(terms)
    parts = [count_term_matches(df, name, wanted) for name, df in cat.tables().items()]
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
