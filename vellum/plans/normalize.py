"""The whole normalisation job: landed harvest in, validated relational catalog out.

Tables are built in dependency order (parents first) and each is written to its
own folder as soon as it is built. Every later table that needs it reads the
stored copy, so the job never recomputes an upstream plan (the name
clustering in particular runs once) and a lost executor costs at most the
table being written.

Validation runs over the stored tables: duplicate or missing keys, references
without a parent, values outside the allowed lists and text over its declared
width. It reports; it does not drop rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.plans import maintain, metrics
from vellum.plans.accounts import hashed_secrets
from vellum.plans.catalog import Catalog
from vellum.plans.people import People
from vellum.schemas import ALLOWED_FILE_TYPES, ALLOWED_SUBJECTS, CATALOG_WIDTHS
from vellum.session import stored_table
from vellum.sources.pages import LandedJsonHarvest
from vellum.sources.raw import Harvest

# Catalog tables in load order: every table comes after the tables it references.
CATALOG_ORDER = (
    "collection",
    "dataset",
    "files",
    "subjects",
    "keywords",
    "license",
    "publication",
    "grants",
    "funding_agency",
    "funds",
    "software",
    "analyzes",
    "software_license",
    "author",
    "institution",
    "affiliation",
    "produce",
    "dataset_upload",
    "file_upload",
    "users",
    "registered_user",
    "admin",
    "file_download",
    "dataset_download",
    "keyword_count",
    "empty_files",
)

# Build order: every table after the tables its plan reads, so that each reads stored copies.
BUILD_ORDER = ("files", "dataset", "collection") + tuple(
    t for t in CATALOG_ORDER if t not in ("files", "dataset", "collection")
)

# Key columns of every catalog table.
CATALOG_KEYS: dict[str, tuple[str, ...]] = {
    "collection": ("identifier",),
    "dataset": ("ds_id",),
    "files": ("file_id",),
    "subjects": ("ds_id", "subject"),
    "keywords": ("ds_id", "keyword"),
    "license": ("name", "uri"),
    "publication": ("citation",),
    "grants": ("ds_id", "position"),
    "funding_agency": ("agency",),
    "funds": ("ds_id", "agency"),
    "software": ("sw_id",),
    "analyzes": ("language", "ds_id"),
    "software_license": ("ds_id",),
    "author": ("auth_id",),
    "institution": ("int_id",),
    "affiliation": ("int_id", "ru_id"),
    "produce": ("auth_id", "citation", "ds_id"),
    "dataset_upload": ("ds_id", "auth_id"),
    "file_upload": ("file_id", "auth_id"),
    "users": ("u_id",),
    "registered_user": ("u_id",),
    "admin": ("u_id",),
    "file_download": ("file_id", "u_id", "timestamp"),
    "dataset_download": ("ds_id", "u_id", "timestamp"),
    "keyword_count": ("keyword",),
    "empty_files": ("file_id",),
}

# Key columns where one missing value is itself a valid key (the agency without a name, a licence without a URI).
NULL_KEY_ALLOWED = {("funding_agency", "agency"), ("funds", "agency"), ("license", "uri")}

# (child table, child column, parent table, parent column); NULL children pass.
CATALOG_REFERENCES = (
    ("files", "ds_id", "dataset", "ds_id"),
    ("subjects", "ds_id", "dataset", "ds_id"),
    ("keywords", "ds_id", "dataset", "ds_id"),
    ("publication", "ds_id", "dataset", "ds_id"),
    ("grants", "ds_id", "dataset", "ds_id"),
    ("funds", "ds_id", "dataset", "ds_id"),
    ("analyzes", "ds_id", "dataset", "ds_id"),
    ("analyzes", "language", "software", "name"),
    ("software_license", "ds_id", "dataset", "ds_id"),
    ("affiliation", "int_id", "institution", "int_id"),
    ("affiliation", "ru_id", "author", "auth_id"),
    ("produce", "auth_id", "author", "auth_id"),
    ("produce", "citation", "publication", "citation"),
    ("dataset_upload", "ds_id", "dataset", "ds_id"),
    ("dataset_upload", "auth_id", "author", "auth_id"),
    ("file_upload", "file_id", "files", "file_id"),
    ("file_upload", "auth_id", "author", "auth_id"),
    ("registered_user", "u_id", "users", "u_id"),
    ("admin", "u_id", "users", "u_id"),
    ("file_download", "u_id", "users", "u_id"),
    ("dataset_download", "u_id", "users", "u_id"),
    ("file_download", "file_id", "files", "file_id"),
    ("dataset_download", "ds_id", "dataset", "ds_id"),
    ("empty_files", "file_id", "files", "file_id"),
    ("keyword_count", "keyword", "keywords", "keyword"),
)

# (table, column, allowed values)
CATALOG_DOMAINS = (("subjects", "subject", ALLOWED_SUBJECTS), ("files", "filetype", ALLOWED_FILE_TYPES))

# Declared widths by catalog table name.
WIDTHS = {
    "files": CATALOG_WIDTHS["files_table"],
    "dataset": CATALOG_WIDTHS["datasets_table"],
    "collection": CATALOG_WIDTHS["collections_table"],
    "publication": CATALOG_WIDTHS["publications_table"],
    "keywords": CATALOG_WIDTHS["keywords_table"],
    "subjects": CATALOG_WIDTHS["subjects_table"],
    "grants": {"grant_number": 250, "agency": 250},
    "software": CATALOG_WIDTHS["software_table"],
    "analyzes": CATALOG_WIDTHS["analyzes_table"],
}


def builders(cat: Catalog, people: People) -> dict[str, Callable[[], DataFrame]]:
    """How each catalog table is built from the catalog and people objects (read lazily)."""
    h = cat.harvest

    @cache
    def firsts() -> DataFrame:
        """Each download event once, stored for the two tables that read them."""
        columns = ("kind", "u_id", "file_id", "dataset_persistent_id", "event_time")
        return stored_table(h.spark, "first_arrivals", metrics.unique_events(h.download_events).select(*columns))

    return {
        "collection": lambda: cat.collections,
        "dataset": lambda: cat.datasets,
        "files": lambda: cat.files,
        "subjects": lambda: cat.subjects,
        "keywords": lambda: cat.keywords,
        "license": lambda: cat.licenses,
        "publication": lambda: cat.publications,
        "grants": lambda: cat.grants,
        "funding_agency": lambda: cat.funding_agencies,
        "funds": lambda: cat.funds,
        "software": lambda: cat.software,
        "analyzes": lambda: cat.analyzes,
        "software_license": lambda: cat.dataset_software_license,
        "author": lambda: people.authors,
        "institution": lambda: people.institutions,
        "affiliation": lambda: people.affiliations,
        "produce": lambda: people.produce,
        "dataset_upload": lambda: people.dataset_uploads,
        "file_upload": lambda: people.file_uploads,
        "users": lambda: people.users,
        "registered_user": lambda: people.registered_users(hashed_secrets(h.accounts)),
        "admin": lambda: people.with_user_ids(
            h.accounts.where(F.col("admin_since").isNotNull()).select("u_id", "admin_since")
        ),
        "file_download": lambda: people.with_user_ids(
            metrics.known_file_downloads(firsts(), h.file_items, h.accounts)
        ),
        "dataset_download": lambda: people.with_user_ids(
            metrics.known_dataset_downloads(firsts(), h.dataset_items, h.accounts)
        ),
        "keyword_count": lambda: maintain.keyword_counts(cat.keywords, None, None),
        "empty_files": lambda: maintain.quarantine_empty_files(cat.files, None),
    }


# After a table is stored, the attribute that dependants read is pointed at the stored copy.
SWAP = {
    "collection": ("cat", "collections"),
    "dataset": ("cat", "datasets"),
    "files": ("cat", "files"),
    "subjects": ("cat", "subjects"),
    "keywords": ("cat", "keywords"),
    "publication": ("cat", "publications"),
    "grants": ("cat", "grants"),
    "funding_agency": ("cat", "funding_agencies"),
    "author": ("people", "authors"),
    "institution": ("people", "institutions"),
    "users": ("people", "users"),
}


def build_catalog(spark: SparkSession, harvest_folder: str, out: str, tables: Iterable[str] = CATALOG_ORDER) -> dict[str, DataFrame]:
    """Build the catalog tables of one harvest folder, store each under ``out/<table>``, return them in load order."""
    return store_harvest(Harvest(spark, harvest_folder), out, tables)


def store_harvest(harvest: Harvest | LandedJsonHarvest, out: str, tables: Iterable[str] = CATALOG_ORDER) -> dict[str, DataFrame]:
    """As ``build_catalog``, for an opened harvest of any kind."""
    spark = harvest.spark
    cat = Catalog(harvest)
    people = People(cat)
    build = builders(cat, people)
    wanted = list(tables)
    stored: dict[str, DataFrame] = {}
    for name in [t for t in BUILD_ORDER if t in wanted]:
        if name == "author":  # all people tables start from the mentions, which are parsed from the documents
            people.mentions = stored_table(spark, "mentions", people.mentions)
        build[name]().write.mode("errorifexists").parquet(f"{out}/{name}")
        stored[name] = spark.read.parquet(f"{out}/{name}")
        if name in SWAP:
            owner, attr = SWAP[name]
            setattr(cat if owner == "cat" else people, attr, stored[name])
        if name == "author":
            people.dataset_authors = stored_table(spark, "dataset_authors", people.dataset_authors)
    return {name: stored[name] for name in wanted}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _key_text(columns: Iterable[str]) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def validate(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of keys, references, allowed values and widths: (check, table_name, detail, rows)."""
    found = []
    for name, keys in CATALOG_KEYS.items():
        if name not in tables:
            continue
        counts = tables[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        missing = F.lit(False)
        for k in keys:
            if (name, k) not in NULL_KEY_ALLOWED:
                missing = missing | F.col(k).isNull()
        found.append(
            counts.where(missing | (F.col("rows") > 1)).select(
                F.when(missing, F.lit("missing key")).otherwise(F.lit("duplicate key")).alias("check"),
                F.lit(name).alias("table_name"),
                _key_text(keys).alias("detail"),
                "rows",
            )
        )
    for child, column, parent, parent_column in CATALOG_REFERENCES:
        if child not in tables or parent not in tables:
            continue
        values = (
            tables[child].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("rows"))
        )
        parents = tables[parent].select(F.col(parent_column).alias("__p")).distinct()
        found.append(
            values.join(parents, values["__v"] == parents["__p"], "left_anti").select(
                F.lit("missing parent").alias("check"),
                F.lit(child).alias("table_name"),
                F.concat_ws("", F.lit(f"{column} -> {parent}.{parent_column}: "), F.col("__v").cast("string")).alias("detail"),
                "rows",
            )
        )
    for name, column, allowed in CATALOG_DOMAINS:
        if name not in tables:
            continue
        found.append(
            tables[name]
            .where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
            .groupBy(F.col(column).alias("__v"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit("value not allowed").alias("check"),
                F.lit(name).alias("table_name"),
                F.concat_ws("", F.lit(f"{column}: "), F.col("__v")).alias("detail"),
                "rows",
            )
        )
    for name, widths in WIDTHS.items():
        if name not in tables:
            continue
        aggs = [F.count_if(F.char_length(F.col(c)) > F.lit(w)).alias(f"w{i}") for i, (c, w) in enumerate(widths.items())]
        pairs = F.array(
            *[F.struct(F.lit(f"{c} over {w} characters").alias("detail"), F.col(f"w{i}").alias("rows")) for i, (c, w) in enumerate(widths.items())]
        )
        found.append(
            tables[name]
            .agg(*aggs)
            .select(F.inline(pairs))
            .where(F.col("rows") > 0)
            .select(F.lit("too long").alias("check"), F.lit(name).alias("table_name"), "detail", "rows")
        )
    return _union(found).withColumn("rows", F.col("rows").cast("bigint"))


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) of each table, in load order."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    )
