"""Normalisation: landed harvest tables in, relational catalog tables out.

Each ``build_*`` function is a pure DataFrame-to-DataFrame plan. ``Catalog``
wires them together over one harvest so that derived tables share their inputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.metadata import (
    AUTHOR_JSON,
    GRANT_JSON,
    SOFTWARE_FIELDS,
    first_field_values,
    has_block,
    record_array,
)
from vellum.functions.rules import AGENCY_RULES, SOFTWARE_LICENSE_CLASSES
from vellum.functions.text import blank_to_null, recode_by_rules, utc_date
from vellum.operators.dedupe import first_by_order
from vellum.operators.ids import assign_ids
from vellum.sources.raw import Harvest

ROOT_ID = "root"
ITEM_ORDER = ("page_start", "item_pos")


def size_in_kb(c) -> F.Column:
    """Bytes / 1000 rounded half up to one decimal, as decimal(20,1)."""
    kb = F.round(c.cast("decimal(20,0)") / F.lit(1000).cast("decimal(4,0)"), 1)
    return kb.cast("decimal(20,1)")


def build_files(file_items: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per file: the first harvested item, its metrics and normalised sizes.

    Metrics are summed per numeric id after dropping exact repeats; metrics that
    match no file are dropped by the left join.
    """
    items = first_by_order(file_items, ["file_id"], ITEM_ORDER)
    per_id = (
        metrics.distinct()
        .groupBy("id")
        .agg(F.sum("count").alias("metric_downloads"), F.min("pid").alias("metric_pid"))
    )
    joined = items.join(per_id, F.col("file_id").try_cast("bigint") == F.col("id"), "left")
    return joined.select(
        F.col("file_id"),
        F.col("dataset_persistent_id").alias("ds_id"),
        F.col("name").alias("title"),
        F.col("file_type").alias("filetype"),
        F.col("description"),
        F.col("size_in_bytes").alias("size_bytes"),
        size_in_kb(F.col("size_in_bytes")).alias("size_kb"),
        utc_date("published_at").alias("pub_date"),
        F.coalesce(F.col("metric_downloads"), F.lit(0)).cast("bigint").alias("downloads"),
        F.coalesce(F.col("metric_pid"), F.col("file_persistent_id")).alias("persistent_id"),
    )


def first_dataset_items(dataset_items: DataFrame) -> DataFrame:
    """Dataset items with re-reads collapsed to the first (page_start, item_pos)."""
    return first_by_order(dataset_items, ["global_id"], ITEM_ORDER)


def build_datasets(dataset_items: DataFrame, native_docs: DataFrame, files: DataFrame) -> DataFrame:
    """One row per dataset with licence, file count from its document and summed downloads."""
    items = first_dataset_items(dataset_items)
    docs = native_docs.select(
        F.col("dataset_persistent_id").alias("global_id"),
        F.col("license.name").alias("license_name"),
        F.size("files").cast("bigint").alias("n_files"),
    )
    downloads = files.groupBy("ds_id").agg(F.sum("downloads").alias("file_downloads"))
    return (
        items.join(docs, "global_id", "left")
        .join(downloads, items["global_id"] == downloads["ds_id"], "left")
        .select(
            items["global_id"].alias("ds_id"),
            F.col("parent_alias").alias("collection"),
            F.col("name").alias("title"),
            F.col("description"),
            F.col("url"),
            utc_date("published_at").alias("pub_date"),
            F.col("license_name"),
            F.col("n_files"),
            F.col("file_downloads").cast("bigint").alias("file_downloads"),
        )
    )


def dataset_collection(datasets: DataFrame, collection_items: DataFrame, root: str = ROOT_ID) -> DataFrame:
    """``datasets`` plus ``col_identifier``: its collection, or the root for a null or unknown alias."""
    known = collection_items.select(F.col("identifier").alias("__known")).distinct()
    return (
        datasets.join(known, datasets["collection"] == known["__known"], "left")
        .withColumn("col_identifier", F.coalesce(F.col("__known"), F.lit(root)))
        .drop("__known")
    )


def build_collections(collection_items: DataFrame, datasets: DataFrame, root: str = ROOT_ID) -> DataFrame:
    """Collections plus the root, with datasets, files and downloads rolled up.

    A collection without datasets keeps NULL in all three rolled-up columns.
    """
    spark = collection_items.sparkSession
    listed = collection_items.select(
        "identifier", F.col("name").alias("title"), utc_date("published_at").alias("pub_date")
    )
    root_row = spark.range(1).select(
        F.lit(root).alias("identifier"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("date").alias("pub_date"),
    )
    rollup = (
        dataset_collection(datasets, collection_items, root)
        .groupBy("col_identifier")
        .agg(
            F.count(F.lit(1)).alias("n_datasets"),
            F.sum(F.coalesce("n_files", F.lit(0))).alias("n_files"),
            F.sum(F.coalesce("file_downloads", F.lit(0))).alias("file_downloads"),
        )
    )
    allc = listed.unionByName(root_row)
    return allc.join(rollup, allc["identifier"] == rollup["col_identifier"], "left").select(
        "identifier",
        "title",
        "pub_date",
        F.col("n_datasets").cast("bigint"),
        F.col("n_files").cast("bigint"),
        F.col("file_downloads").cast("bigint"),
    )


def _bridge(dataset_items: DataFrame, column: str, out: str) -> DataFrame:
    return (
        dataset_items.select(F.col("global_id").alias("ds_id"), F.explode(column).alias(out))
        .where(F.col(out).isNotNull())
        .distinct()
    )


def build_subjects(dataset_items: DataFrame) -> DataFrame:
    """Distinct (ds_id, subject), text kept exactly."""
    return _bridge(dataset_items, "subjects", "subject")


def build_keywords(dataset_items: DataFrame) -> DataFrame:
    """Distinct (ds_id, keyword); case and surrounding blanks are kept."""
    return _bridge(dataset_items, "keywords", "keyword")


def build_publications(dataset_items: DataFrame) -> DataFrame:
    """One row per distinct citation, owned by the first dataset that lists it.

    Items are walked in (page_start, item_pos) order and each list in list order;
    the URL is the first non-null one given with the citation anywhere.
    """
    items = first_dataset_items(dataset_items)
    mentions = items.select(
        "global_id", "page_start", "item_pos", F.posexplode("publications").alias("pos", "pub")
    ).select(
        "global_id",
        F.struct("page_start", "item_pos", "pos").alias("ord"),
        F.col("pub.citation").alias("citation"),
        F.col("pub.url").alias("url"),
    ).where(F.col("citation").isNotNull())
    return mentions.groupBy("citation").agg(
        F.min_by("global_id", "ord").alias("ds_id"),
        F.expr("min_by(url, ord) FILTER (WHERE url IS NOT NULL)").alias("url"),
    )


def build_licenses(native_docs: DataFrame) -> DataFrame:
    """Distinct (name, uri) data licences with the number of documents carrying each."""
    return (
        native_docs.where(F.col("license").isNotNull())
        .groupBy(F.col("license.name").alias("name"), F.col("license.uri").alias("uri"))
        .agg(F.count(F.lit(1)).alias("dataset_count"))
    )


def build_grants(native_docs: DataFrame, rules=AGENCY_RULES) -> DataFrame:
    """One grant per grant mention of each document, agency recoded by ``rules``."""
    mentions = native_docs.select(
        F.col("dataset_persistent_id").alias("ds_id"),
        F.posexplode(record_array("citation", "grantNumber", GRANT_JSON)).alias("position", "g"),
    )
    raw_agency = blank_to_null(F.col("g.grantNumberAgency.value"))
    return mentions.select(
        "ds_id",
        "position",
        blank_to_null(F.col("g.grantNumberValue.value")).alias("grant_number"),
        raw_agency.alias("raw_agency"),
        recode_by_rules(raw_agency, rules).alias("agency"),
    )


def build_funding_agencies(grants: DataFrame) -> DataFrame:
    """One row per cleaned agency name (NULL is one agency) with grant and dataset counts."""
    return grants.groupBy("agency").agg(
        F.count(F.lit(1)).alias("grant_count"), F.count_distinct("ds_id").alias("dataset_count")
    )


def build_funds(grants: DataFrame) -> DataFrame:
    """Which agency funds which dataset, with grant rows and distinct grant numbers."""
    return grants.groupBy("ds_id", "agency").agg(
        F.count(F.lit(1)).alias("grant_count"),
        F.count_distinct("grant_number").alias("distinct_numbers"),
    )


def build_software_mentions(native_docs: DataFrame) -> DataFrame:
    """Software block pivoted to columns, one row per language (NULL when none)."""
    sw = native_docs.where(has_block("software"))
    singles = [
        F.get(first_field_values("software", type_name), 0).alias(out)
        for out, type_name in SOFTWARE_FIELDS.items()
    ]
    return sw.select(
        F.col("dataset_persistent_id").alias("ds_id"),
        F.explode_outer(first_field_values("software", "swLanguage")).alias("language"),
        *singles,
    ).select("ds_id", "language", "title", "description", "license_text", "repo_url")


def classify_software_license(c) -> F.Column:
    """Free-text software licence to a struct(sw_lic_id, name, url, gpl_compatible), or NULL."""
    out = None
    for test, arg, lic_id, name, url, flag in SOFTWARE_LICENSE_CLASSES:
        cond = F.startswith(c, F.lit(arg)) if test == "startswith" else c.contains(arg)
        value = F.struct(
            F.lit(lic_id).cast("bigint").alias("sw_lic_id"),
            F.lit(name).alias("name"),
            F.lit(url).cast("string").alias("url"),
            F.lit(flag).alias("gpl_compatible"),
        )
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def build_dataset_software_license(native_docs: DataFrame) -> DataFrame:
    """Each dataset's first recognised software licence class."""
    sw = native_docs.where(has_block("software")).select(
        F.col("dataset_persistent_id").alias("ds_id"),
        first_field_values("software", "swLicense").alias("texts"),
    )
    classes = F.filter(F.transform("texts", classify_software_license), lambda s: s.isNotNull())
    return (
        sw.select("ds_id", F.get(classes, 0).alias("cls"))
        .where(F.col("cls").isNotNull())
        .select("ds_id", "cls.*")
    )


def build_software(mentions: DataFrame) -> DataFrame:
    """Distinct languages numbered 1..n in binary order, with the datasets using each."""
    langs = (
        mentions.where(F.col("language").isNotNull())
        .groupBy(F.col("language").alias("name"))
        .agg(F.count_distinct("ds_id").alias("dataset_count"))
    )
    return assign_ids(langs, ["name"], "sw_id").select("sw_id", "name", "dataset_count")


def build_analyzes(mentions: DataFrame) -> DataFrame:
    """Language-dataset bridge with the software's title, description and repository."""
    return (
        mentions.where(F.col("language").isNotNull())
        .select("language", "ds_id", "title", "description", "repo_url")
        .dropDuplicates(["language", "ds_id"])
    )


def build_author_mentions(native_docs: DataFrame) -> DataFrame:
    """One row per author entry of each document's citation metadata."""
    return native_docs.select(
        F.col("dataset_persistent_id").alias("ds_id"),
        F.posexplode(record_array("citation", "author", AUTHOR_JSON)).alias("position", "a"),
    ).select(
        "ds_id",
        "position",
        F.col("a.authorName.value").alias("name"),
        F.col("a.authorAffiliation.value").alias("affiliation"),
        F.col("a.authorIdentifier.value").alias("identifier"),
    )


class Catalog:
    """The catalog tables derived from one harvest, built lazily and shared."""

    def __init__(self, harvest: Harvest, root: str = ROOT_ID):
        self.harvest = harvest
        self.root = root

    @property
    def spark(self):
        return self.harvest.spark

    @cached_property
    def files(self) -> DataFrame:
        return build_files(self.harvest.file_items, self.harvest.download_metrics)

    @cached_property
    def datasets(self) -> DataFrame:
        return build_datasets(self.harvest.dataset_items, self.harvest.native_docs, self.files)

    @cached_property
    def collections(self) -> DataFrame:
        return build_collections(self.harvest.collection_items, self.datasets, self.root)

    @cached_property
    def datasets_in_collections(self) -> DataFrame:
        return dataset_collection(self.dataset_facts, self.harvest.collection_items, self.root)

    @cached_property
    def dataset_facts(self) -> DataFrame:
        """What the dataset items alone say: reports that need no licence or counts do not read documents and files."""
        return first_dataset_items(self.harvest.dataset_items).select(
            F.col("global_id").alias("ds_id"),
            F.col("parent_alias").alias("collection"),
            F.col("name").alias("title"),
            "url",
            utc_date("published_at").alias("pub_date"),
        )

    @cached_property
    def subjects(self) -> DataFrame:
        return build_subjects(self.harvest.dataset_items)

    @cached_property
    def keywords(self) -> DataFrame:
        return build_keywords(self.harvest.dataset_items)

    @cached_property
    def publications(self) -> DataFrame:
        return build_publications(self.harvest.dataset_items)

    @cached_property
    def licenses(self) -> DataFrame:
        return build_licenses(self.harvest.native_docs)

    @cached_property
    def grants(self) -> DataFrame:
        return build_grants(self.harvest.native_docs)

    @cached_property
    def funding_agencies(self) -> DataFrame:
        return build_funding_agencies(self.grants)

    @cached_property
    def funds(self) -> DataFrame:
        return build_funds(self.grants)

    @cached_property
    def software_mentions(self) -> DataFrame:
        return build_software_mentions(self.harvest.native_docs)

    @cached_property
    def dataset_software_license(self) -> DataFrame:
        return build_dataset_software_license(self.harvest.native_docs)

    @cached_property
    def software(self) -> DataFrame:
        return build_software(self.software_mentions)

    @cached_property
    def analyzes(self) -> DataFrame:
        return build_analyzes(self.software_mentions)

    @cached_property
    def author_mentions(self) -> DataFrame:
        return build_author_mentions(self.harvest.native_docs)

    def tables(self) -> dict[str, DataFrame]:
        """The core relational tables, by name."""
        return {
            "files_table": self.files,
            "datasets_table": self.datasets,
            "collections_table": self.collections,
            "subjects_table": self.subjects,
            "keywords_table": self.keywords,
            "publications_table": self.publications,
            "licenses_table": self.licenses,
            "grants_table": self.grants,
            "software_table": self.software,
            "analyzes_table": self.analyzes,
        }
