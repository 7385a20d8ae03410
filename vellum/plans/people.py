"""People: author and institution name consolidation and the tables built on it.

Author names and affiliations recur in near-duplicate spellings. Distinct
spellings are paired by Jaro distance, clustered by complete linkage cut at the
same distance, and every member takes its cluster's first-seen spelling. The
author, institution, affiliation, credit and upload tables all key on the
consolidated names.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.text import flip_person_name, institution_from_affiliation, strip_url_prefix
from vellum.operators.ids import assign_ids
from vellum.operators.jaro import similar_pairs
from vellum.operators.linkage import complete_linkage
from vellum.plans.catalog import Catalog, first_dataset_items

MISSING_AFFILIATION = "None"
LATE = 2**62


def mentions_in_order(cat: Catalog) -> DataFrame:
    """Author mentions with ``ord``: dataset harvest order, then position in the author list.

    Documents of datasets that no item lists come last, by ds_id.
    """
    items = first_dataset_items(cat.harvest.dataset_items).select(
        F.col("global_id").alias("ds_id"), "page_start", "item_pos"
    )
    return cat.author_mentions.join(items, "ds_id", "left").withColumn(
        "ord",
        F.struct(
            F.coalesce("page_start", F.lit(LATE)).alias("p"),
            F.coalesce(F.col("item_pos").cast("long"), F.lit(LATE)).alias("i"),
            F.col("ds_id").alias("d"),
            F.col("position").alias("k"),
        ),
    ).drop("page_start", "item_pos")


def consolidate(values: DataFrame, column: str, max_distance: float = 0.2) -> DataFrame:
    """(value, consolidated, first_seen) for every distinct non-null ``column`` value.

    ``values`` must carry ``ord``; a value's first sighting is its smallest ord.
    """
    firsts = (
        values.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("name"))
        .agg(F.min("ord").alias("first_seen"))
    )
    pairs = similar_pairs(firsts, "name", max_distance)
    clusters = complete_linkage(firsts, pairs)
    return clusters.join(firsts, "name").select(
        F.col("name").alias(column), "consolidated", "first_seen"
    )


class People:
    """Consolidated people tables of one catalog."""

    def __init__(self, cat: Catalog, max_distance: float = 0.2):
        self.cat = cat
        self.max_distance = max_distance

    @cached_property
    def mentions(self) -> DataFrame:
        return mentions_in_order(self.cat).withColumn(
            "affiliation_or_none", F.coalesce("affiliation", F.lit(MISSING_AFFILIATION))
        )

    @cached_property
    def similar_names(self) -> DataFrame:
        names = self.mentions.select("name").where(F.col("name").isNotNull()).distinct()
        return similar_pairs(names, "name", self.max_distance)

    @cached_property
    def author_clusters(self) -> DataFrame:
        """(name, consolidated) for every distinct author spelling."""
        return consolidate(self.mentions, "name", self.max_distance).select("name", "consolidated")

    @cached_property
    def institution_clusters(self) -> DataFrame:
        """(affiliation, institution) for every distinct affiliation, a missing one read as 'None'."""
        return consolidate(self.mentions, "affiliation_or_none", self.max_distance).select(
            F.col("affiliation_or_none").alias("affiliation"), F.col("consolidated").alias("institution")
        )

    @cached_property
    def named(self) -> DataFrame:
        """Mentions with their consolidated author name (tables keyed on authors need nothing more)."""
        return self.mentions.where(F.col("name").isNotNull()).join(self.author_clusters, "name")

    @cached_property
    def resolved(self) -> DataFrame:
        """Mentions with their consolidated author and institution."""
        return self.named.join(
            self.institution_clusters.withColumnRenamed("affiliation", "affiliation_or_none"),
            "affiliation_or_none",
        )

    @cached_property
    def authors(self) -> DataFrame:
        """One row per consolidated author: id, name, mention/dataset/affiliation counts, first ORCID."""
        per_author = self.named.groupBy(F.col("consolidated").alias("name")).agg(
            F.count(F.lit(1)).alias("mentions"),
            F.count_distinct("ds_id").alias("datasets"),
            F.count_distinct("affiliation").alias("affiliations"),
            F.expr("min_by(identifier, ord) FILTER (WHERE identifier IS NOT NULL)").alias("identifier"),
        )
        numbered = assign_ids(per_author, ["name"], "auth_id")
        return numbered.select(
            "auth_id", "name", "mentions", "datasets", "affiliations", strip_url_prefix("identifier").alias("orcid")
        )

    @cached_property
    def institutions(self) -> DataFrame:
        """Consolidated institutions numbered by first appearance, walking authors in id order."""
        walk = self.resolved.join(
            self.authors.select(F.col("name").alias("consolidated"), "auth_id"), "consolidated"
        )
        firsts = walk.groupBy(F.col("institution").alias("name")).agg(
            F.min(F.struct("auth_id", "ord")).alias("first")
        )
        return assign_ids(firsts, ["first", "name"], "int_id").select("int_id", "name")

    @cached_property
    def affiliations(self) -> DataFrame:
        """Distinct (int_id, ru_id) pairs of consolidated institutions and authors."""
        return (
            self.resolved.join(self.authors.select(F.col("name").alias("consolidated"), "auth_id"), "consolidated")
            .join(self.institutions.select(F.col("name").alias("institution"), "int_id"), "institution")
            .select("int_id", F.col("auth_id").alias("ru_id"))
            .distinct()
        )

    @cached_property
    def dataset_authors(self) -> DataFrame:
        """Distinct (ds_id, auth_id)."""
        return (
            self.named.join(self.authors.select(F.col("name").alias("consolidated"), "auth_id"), "consolidated")
            .select("ds_id", "auth_id")
            .distinct()
        )

    @cached_property
    def produce(self) -> DataFrame:
        """Every author of a dataset credited with each of that dataset's publications."""
        return (
            self.dataset_authors.join(self.cat.publications.select("ds_id", "citation"), "ds_id")
            .select("auth_id", "citation", "ds_id")
            .distinct()
        )

    @cached_property
    def dataset_uploads(self) -> DataFrame:
        """One upload event per dataset author, at the dataset's publication time."""
        items = first_dataset_items(self.cat.harvest.dataset_items).select(
            F.col("global_id").alias("ds_id"), utc_timestamp("published_at").alias("timestamp")
        )
        return self.dataset_authors.join(items, "ds_id").select("ds_id", "auth_id", "timestamp")

    @cached_property
    def file_uploads(self) -> DataFrame:
        """Every author of a dataset times every file of it, at the file's publication time."""
        files = self.cat.harvest.file_items.groupBy("file_id").agg(
            F.min_by("dataset_persistent_id", F.struct("page_start", "item_pos")).alias("ds_id"),
            F.min_by("published_at", F.struct("page_start", "item_pos")).alias("published_at"),
        )
        return self.dataset_authors.join(files, "ds_id").select(
            "file_id", "auth_id", utc_timestamp("published_at").alias("timestamp")
        )

    @cached_property
    def researchers(self) -> DataFrame:
        """Per consolidated author: datasets, publications, downloads, funding agencies and institutions.

        Each figure counts once per author whatever else the author has; an author of several
        spellings is one row. The downloads of a dataset count in full for each of its authors.
        """
        credits = self.dataset_authors
        downloads = credits.join(self.cat.datasets.select("ds_id", "file_downloads"), "ds_id", "left").groupBy("auth_id").agg(
            F.count(F.lit(1)).alias("datasets"), F.coalesce(F.sum("file_downloads"), F.lit(0)).alias("downloads")
        )
        publications = self.produce.groupBy("auth_id").agg(F.count_distinct("citation").alias("publications"))
        funded = self.cat.grants.where("agency is not null").select("ds_id", "agency").distinct()
        agencies = credits.join(funded, "ds_id").groupBy("auth_id").agg(F.count_distinct("agency").alias("agencies"))
        places = self.affiliations.join(self.institutions, "int_id").where(F.col("name") != MISSING_AFFILIATION)
        institutions = places.groupBy(F.col("ru_id").alias("auth_id")).agg(F.array_sort(F.collect_set("name")).alias("institutions"))
        joined = self.authors.select("auth_id", "name", "orcid")
        for figures in (downloads, publications, agencies, institutions):
            joined = joined.join(figures, "auth_id", "left")
        none = F.lit(0).cast("bigint")
        return joined.select(
            "auth_id",
            "name",
            "orcid",
            *(F.coalesce(c, none).alias(c) for c in ("datasets", "publications", "downloads", "agencies")),
            F.coalesce("institutions", F.array().cast("array<string>")).alias("institutions"),
        )

    def user_accounts(self, accounts: DataFrame) -> DataFrame:
        """Authors as registered users first (u_id = auth_id), then supplied accounts numbered after them."""
        authors = self.authors.select(
            F.col("auth_id").alias("u_id"),
            "name",
            F.lit(None).cast("string").alias("email"),
            F.lit(True).alias("registered"),
            F.lit("author").alias("origin"),
            F.lit(None).cast("bigint").alias("account_id"),
        )
        offset = self.authors.agg(F.coalesce(F.max("auth_id"), F.lit(0))).scalar()
        supplied = assign_ids(accounts, ["u_id"], "__n").select(
            (F.col("__n") + offset).alias("u_id"),
            F.col("display_name").alias("name"),
            "email",
            "registered",
            F.lit("account").alias("origin"),
            F.col("u_id").alias("account_id"),
        )
        return authors.unionByName(supplied)

    @cached_property
    def users(self) -> DataFrame:
        """All accounts of the catalog under one numbering, ``account_id`` being a supplied account's own id."""
        return self.user_accounts(self.cat.harvest.accounts)

    def with_user_ids(self, df: DataFrame) -> DataFrame:
        """``df`` with the supplied account id in ``u_id`` replaced by the user id of the same account."""
        ids = self.users.where(F.col("account_id").isNotNull()).select("account_id", F.col("u_id").alias("__user"))
        joined = df.join(ids, F.col("account_id") == df["u_id"]).withColumn("u_id", F.col("__user"))
        return joined.select(df.columns)

    def registered_users(self, secrets: DataFrame) -> DataFrame:
        """(u_id, name, pw_hash): supplied accounts from ``secrets``, and every author, who has no secret yet."""
        authors = self.users.where(F.col("origin") == "author")
        return self.with_user_ids(secrets).unionByName(
            authors.select("u_id", "name", F.lit(None).cast("string").alias("pw_hash"))
        )

    def search_authors(self, term: str) -> DataFrame:
        """Names of registered users who are authors and contain ``term``, ignoring case."""
        return self.authors.where(F.lower("name").contains(term.lower())).select("name")


def utc_timestamp(c: str) -> F.Column:
    """Wall-clock UTC time of an ISO 8601 text, NULL when unparseable."""
    return F.convert_timezone(None, F.lit("UTC"), F.try_to_timestamp(F.col(c)).cast("timestamp_ntz"))


def flipped_names(cat: Catalog) -> DataFrame:
    """Distinct author names with 'Last, First' turned into 'First Last'."""
    names = cat.author_mentions.select("name").where(F.col("name").isNotNull()).distinct()
    return names.select("name", flip_person_name("name").alias("display_name"))


def affiliation_institutions(cat: Catalog) -> DataFrame:
    """Distinct affiliations with the comma part naming a university or institute."""
    affs = cat.author_mentions.select("affiliation").where(F.col("affiliation").isNotNull()).distinct()
    return affs.select("affiliation", institution_from_affiliation("affiliation").alias("institution"))


def contact_people(dataset_items: DataFrame) -> DataFrame:
    """Dataset contacts parsed into person names and an address word.

    Help-desk contacts and contacts with a blank affiliation are dropped. A
    contact name 'Last, First' splits on ', ' into two parts (other shapes are
    dropped); the address word is the affiliation's first word without a final dot.
    """
    items = first_dataset_items(dataset_items).select(
        F.col("global_id").alias("ds_id"), F.posexplode("contacts").alias("position", "c")
    )
    kept = items.where(
        F.col("c.affiliation").isNotNull()
        & (F.regexp_replace(F.col("c.affiliation"), r"\s", "") != "")
        & ~F.lower(F.col("c.name")).contains("help desk")
    )
    parts = F.split(F.col("c.name"), ", ")
    first_word = F.get(F.split(F.trim(F.col("c.affiliation")), " "), 0)
    return kept.where(F.size(parts) == 2).select(
        "ds_id",
        "position",
        F.get(parts, 1).alias("first_name"),
        F.get(parts, 0).alias("last_name"),
        F.regexp_replace(first_word, r"\.$", "").alias("address"),
    )
