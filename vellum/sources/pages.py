"""Readers for harvested JSON as the repository's APIs return it.

A harvester lands each API response as one JSON document per file:

* search pages: ``{"status": "OK", "data": {"start": 0, "items": [...]}}``,
  each item a collection (``type`` 'dataverse'), dataset or file;
* native dataset documents: ``{"status": "OK", "data": {"persistentUrl": ...,
  "latestVersion": {"datasetPersistentId": ..., "license": {...},
  "files": [...], "metadataBlocks": {"citation": {"fields": [...]}}}}}``;
* the download-metrics feed: ``{"status": "OK", "data": [{"id", "pid", "count"}]}``.

The readers declare the envelope schemas (nothing is inferred), unwrap the
envelope and return rows in the raw-table layouts of ``vellum.schemas``, so
the catalog jobs run the same on landed JSON as on landed Parquet. A metadata
field's ``value`` is declared as text: Spark keeps objects and arrays as
their JSON text, which the metadata functions parse per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from vellum.schemas import RAW_SCHEMAS


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


_PAIR = _s(("citation", StringType()), ("url", StringType()))
_CONTACT = _s(("name", StringType()), ("affiliation", StringType()))

# Search items of every kind, under the field names of the search API.
SEARCH_ITEM = _s(
    ("name", StringType()),
    ("type", StringType()),
    ("url", StringType()),
    ("identifier", StringType()),
    ("description", StringType()),
    ("published_at", StringType()),
    ("global_id", StringType()),
    ("identifier_of_dataverse", StringType()),
    ("name_of_dataverse", StringType()),
    ("storageIdentifier", StringType()),
    ("subjects", ArrayType(StringType())),
    ("keywords", ArrayType(StringType())),
    ("publications", ArrayType(_PAIR)),
    ("contacts", ArrayType(_CONTACT)),
    ("file_id", StringType()),
    ("file_type", StringType()),
    ("file_content_type", StringType()),
    ("size_in_bytes", LongType()),
    ("md5", StringType()),
    ("checksum", _s(("type", StringType()), ("value", StringType()))),
    ("unf", StringType()),
    ("file_persistent_id", StringType()),
    ("dataset_name", StringType()),
    ("dataset_id", LongType()),
    ("dataset_persistent_id", StringType()),
    ("dataset_citation", StringType()),
)

SEARCH_PAGE = _s(("status", StringType()), ("data", _s(("start", LongType()), ("items", ArrayType(SEARCH_ITEM)))))

_FIELD = _s(("typeName", StringType()), ("value", StringType()))

NATIVE_DOCUMENT = _s(
    ("status", StringType()),
    (
        "data",
        _s(
            ("persistentUrl", StringType()),
            (
                "latestVersion",
                _s(
                    ("datasetPersistentId", StringType()),
                    ("license", _s(("name", StringType()), ("uri", StringType()))),
                    ("files", ArrayType(_s(("label", StringType()), ("downloadCount", LongType())))),
                    ("metadataBlocks", MapType(StringType(), _s(("fields", ArrayType(_FIELD))))),
                ),
            ),
        ),
    ),
)

METRICS_FEED = _s(
    ("status", StringType()),
    ("data", ArrayType(_s(("id", LongType()), ("pid", StringType()), ("count", LongType())))),
)

# Raw table produced for each search item kind (the item's ``type`` in the search API).
KIND_TABLES = {"dataverse": "collection_items", "dataset": "dataset_items", "file": "file_items"}

# The ``type`` each raw table stores for its items.
RAW_TYPES = {"dataverse": "collection", "dataset": "dataset", "file": "file"}

# Raw column <- search API field, where the names differ.
RENAMED = {"parent_alias": "identifier_of_dataverse", "parent_name": "name_of_dataverse", "storage_identifier": "storageIdentifier"}


def _read(spark: SparkSession, schema: StructType, path: str, json_lines: bool) -> DataFrame:
    """Landed responses: one document per file, or one per line when ``json_lines``."""
    return spark.read.schema(schema).option("multiLine", str(not json_lines).lower()).json(path)


def read_search_pages(spark: SparkSession, path: str, kind: str, json_lines: bool = False) -> DataFrame:
    """Items of one kind ('dataverse', 'dataset' or 'file') from landed search pages, as a raw table.

    ``page_start`` is the page's request offset and ``item_pos`` the item's
    position on its page, so re-read items keep both readings.
    """
    if kind not in KIND_TABLES:
        raise ValueError(f"kind must be one of {sorted(KIND_TABLES)}")
    return _raw_items(_search_items(spark, path, json_lines).where(F.col("item.type") == F.lit(kind)), kind)


def _search_items(spark: SparkSession, path: str, json_lines: bool) -> DataFrame:
    """(page_start, item_pos, item) of every kind."""
    pages = _read(spark, SEARCH_PAGE, path, json_lines)
    return pages.select(F.col("data.start").alias("page_start"), F.posexplode("data.items").alias("item_pos", "item"))


def _raw_items(items: DataFrame, kind: str) -> DataFrame:
    target = RAW_SCHEMAS[KIND_TABLES[kind]]
    cols = []
    for f in target.fields:
        if f.name in ("page_start", "item_pos"):
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "type":
            cols.append(F.lit(RAW_TYPES[kind]).alias("type"))
        else:
            cols.append(F.col(f"item.{RENAMED.get(f.name, f.name)}").cast(f.dataType).alias(f.name))
    return items.select(*cols)


def read_native_documents(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    """One row per landed native dataset document, as the ``native_docs`` raw table."""
    docs = _read(spark, NATIVE_DOCUMENT, path, json_lines)
    v = F.col("data.latestVersion")
    blocks = F.map_entries(v["metadataBlocks"])
    fields = F.flatten(
        F.transform(
            F.array_sort(blocks, lambda x, y: F.when(x["key"] < y["key"], -1).when(x["key"] > y["key"], 1).otherwise(0)),
            lambda b: F.transform(
                b["value"]["fields"],
                lambda f: F.struct(
                    b["key"].alias("block"), f["typeName"].alias("type_name"), f["value"].alias("value")
                ),
            ),
        )
    )
    return docs.select(
        v["datasetPersistentId"].alias("dataset_persistent_id"),
        F.col("data.persistentUrl").alias("persistent_url"),
        v["license"].alias("license"),
        F.transform(
            v["files"], lambda f: F.struct(f["label"].alias("label"), f["downloadCount"].alias("download_count"))
        ).alias("files"),
        fields.alias("metadata_fields"),
    )


def read_download_metrics(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    """Rows (id, pid, count) of landed metrics-feed responses; files never downloaded are absent."""
    feed = _read(spark, METRICS_FEED, path, json_lines)
    return feed.select(F.inline("data"))


class LandedJsonHarvest:
    """A harvest whose search items, native documents and metrics are landed JSON responses.

    ``pages`` holds the search pages (all kinds), ``documents`` the native
    documents and ``metrics`` the metrics feed; the other raw tables (event
    log, change feed, accounts, attempts, aliases) are read from Parquet in
    ``folder``. Pass it to ``Catalog`` like a ``Harvest``.
    """

    JSON_TABLES = ("collection_items", "dataset_items", "file_items", "native_docs", "download_metrics")

    def __init__(
        self, spark: SparkSession, folder: str, pages: str, documents: str, metrics: str, json_lines: bool = False
    ):
        from vellum.sources.raw import Harvest

        self._parquet = Harvest(spark, folder)
        self.spark = spark
        self.folder = folder
        self._items = lambda: _search_items(spark, pages, json_lines)
        self._tables = {
            "collection_items": lambda: read_search_pages(spark, pages, "dataverse", json_lines),
            "dataset_items": lambda: read_search_pages(spark, pages, "dataset", json_lines),
            "file_items": lambda: read_search_pages(spark, pages, "file", json_lines),
            "native_docs": lambda: read_native_documents(spark, documents, json_lines),
            "download_metrics": lambda: read_download_metrics(spark, metrics, json_lines),
        }

    def parse_once(self, out: str) -> None:
        """Parse all responses now, store their rows under ``out``, and read every table from there."""

        def stored(name: str, rows: DataFrame, *by: str) -> DataFrame:
            rows.write.partitionBy(*by).parquet(f"{out}/{name}")
            return self.spark.read.schema(rows.schema).parquet(f"{out}/{name}")

        items = stored("items", self._items().withColumn("kind", F.col("item.type")), "kind")
        tables = {name: _raw_items(items.where(F.col("kind") == F.lit(kind)), kind) for kind, name in KIND_TABLES.items()}
        tables |= {name: stored(name, self.table(name)) for name in ("native_docs", "download_metrics")}
        self._tables = {name: lambda df=df: df for name, df in tables.items()}

    def table(self, name: str) -> DataFrame:
        return self._tables[name]() if name in self._tables else self._parquet.table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.JSON_TABLES:
            return self.table(name)
        return getattr(self._parquet, name)
