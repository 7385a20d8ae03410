"""Landed JSON responses read back into the raw tables they describe."""

import json
import tempfile

from pyspark.sql import functions as F

from vellum.sources import pages
from vellum.sources.raw import Harvest
from comparing import diff_rows


def _same(a, b):
    left, right = diff_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert not left and not right, (list(left)[:2], list(right)[:2])


def _item_struct(df, kind):
    renamed = {v: k for k, v in pages.RENAMED.items()}
    cols = []
    for f in pages.SEARCH_ITEM.fields:
        source = renamed.get(f.name, f.name)
        if f.name == "type":
            cols.append(F.col("__kind").alias("type"))
        elif source in df.columns:
            cols.append(F.col(source).alias(f.name))
    return F.struct(*cols)


def _land_pages(df, kind, folder):
    """Write ``df`` as JSON Lines search pages: one response per page_start, items in position order.

    Positions missing from ``df`` are filled with items of another kind, as on a mixed page.
    """
    positions = df.groupBy("page_start").agg(F.max("item_pos").alias("last")).select(
        "page_start", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("item_pos")
    )
    gaps = positions.join(df, ["page_start", "item_pos"], "left_anti").withColumn("__kind", F.lit("other"))
    df = df.withColumn("__kind", F.lit(kind)).unionByName(gaps, allowMissingColumns=True)
    pages_df = df.groupBy("page_start").agg(
        F.array_sort(F.collect_list(F.struct("item_pos", _item_struct(df, kind).alias("item")))).alias("items")
    )
    pages_df.select(
        F.to_json(
            F.struct(
                F.lit("OK").alias("status"),
                F.struct(F.col("page_start").alias("start"), F.transform("items", lambda x: x["item"]).alias("items")).alias("data"),
            )
        ).alias("value")
    ).write.text(folder)


def test_search_pages_round_trip(spark, small_dir):
    # a page holds one item per position, so the round trip needs unique (page_start, item_pos)
    h = Harvest(spark, small_dir)
    root = tempfile.mkdtemp(prefix="pages-")
    for kind, table in pages.KIND_TABLES.items():
        raw = h.table(table)
        assert raw.groupBy("page_start", "item_pos").count().where("count > 1").count() == 0
        _land_pages(raw, kind, f"{root}/{kind}")
        got = pages.read_search_pages(spark, f"{root}/{kind}", kind, json_lines=True)
        assert got.schema.names == raw.schema.names
        _same(got, raw)


def test_pretty_printed_page_and_other_kinds(spark):
    # a made-up search page, pretty-printed as an API returns it, mixing item kinds
    page = {
        "status": "OK",
        "data": {
            "start": 10,
            "items": [
                {"name": "Soil ", "type": "dataverse", "url": "https://example.org/c/soil", "identifier": "soil"},
                {"name": "D", "type": "dataset", "global_id": "doi:10.70122/FK2/ABC123", "identifier_of_dataverse": "soil",
                 "subjects": ["Physics"], "keywords": [], "publications": [{"citation": "O'Neil (2020)", "url": None}],
                 "contacts": []},
            ],
        },
    }
    folder = tempfile.mkdtemp(prefix="page-")
    with open(f"{folder}/page-10.json", "w") as fh:
        json.dump(page, fh, indent=2)
    cols = pages.read_search_pages(spark, folder, "dataverse").collect()
    assert [(r.identifier, r.name, r.page_start, r.item_pos) for r in cols] == [("soil", "Soil ", 10, 0)]
    ds = pages.read_search_pages(spark, folder, "dataset").collect()
    assert [(r.global_id, r.parent_alias, r.item_pos, r.subjects, r.publications[0].citation) for r in ds] == [
        ("doi:10.70122/FK2/ABC123", "soil", 1, ["Physics"], "O'Neil (2020)")
    ]


def _is_json_container(v):
    return F.ltrim(v).startswith("[") | F.ltrim(v).startswith("{")


def _as_variant(v):
    """A metadata value as the API sends it: arrays and objects as JSON, other text as a JSON string."""
    as_array = F.to_json(F.array(v))
    quoted = F.substring(as_array, F.lit(2), F.length(as_array) - F.lit(2))
    return F.when(_is_json_container(v), F.parse_json(v)).otherwise(F.parse_json(quoted))


def _normal_text(v):
    return F.when(_is_json_container(v), F.to_json(F.parse_json(v))).otherwise(v)


def test_native_documents_round_trip(spark, odd_dir):
    docs = Harvest(spark, odd_dir).native_docs
    fields = F.transform(
        F.array_distinct(F.transform("metadata_fields", lambda f: f["block"])),
        lambda b: F.struct(
            b.alias("key"),
            F.struct(
                F.transform(
                    F.filter("metadata_fields", lambda f: f["block"] == b),
                    lambda f: F.struct(f["type_name"].alias("typeName"), _as_variant(f["value"]).alias("value")),
                ).alias("fields")
            ).alias("value"),
        ),
    )
    landed = docs.select(
        F.to_json(
            F.struct(
                F.lit("OK").alias("status"),
                F.struct(
                    F.col("persistent_url").alias("persistentUrl"),
                    F.struct(
                        F.col("dataset_persistent_id").alias("datasetPersistentId"),
                        "license",
                        F.transform("files", lambda f: F.struct(f["label"].alias("label"), f["download_count"].alias("downloadCount"))).alias("files"),
                        F.map_from_entries(fields).alias("metadataBlocks"),
                    ).alias("latestVersion"),
                ).alias("data"),
            )
        ).alias("value")
    )
    folder = tempfile.mkdtemp(prefix="docs-")
    landed.write.text(f"{folder}/docs")
    got = pages.read_native_documents(spark, f"{folder}/docs", json_lines=True)
    assert got.schema.names == docs.schema.names

    def canonical(df):
        return df.select(
            "dataset_persistent_id",
            "persistent_url",
            "license",
            "files",
            F.array_sort(
                F.transform(
                    "metadata_fields",
                    lambda f: F.struct(f["block"].alias("b"), f["type_name"].alias("t"), _normal_text(f["value"]).alias("v")),
                )
            ).alias("fields"),
        )

    _same(canonical(got), canonical(docs))


def test_download_metrics_feed(spark, odd_dir):
    metrics = Harvest(spark, odd_dir).download_metrics
    feed = metrics.groupBy(F.pmod(F.col("id"), F.lit(3)).alias("part")).agg(
        F.collect_list(F.struct("id", "pid", "count")).alias("data")
    )
    folder = tempfile.mkdtemp(prefix="metrics-")
    feed.select(F.to_json(F.struct(F.lit("OK").alias("status"), "data")).alias("value")).write.text(f"{folder}/feed")
    _same(pages.read_download_metrics(spark, f"{folder}/feed", json_lines=True), metrics)


def test_catalog_from_landed_json(spark, small_dir):
    from vellum.plans.catalog import Catalog

    h = Harvest(spark, small_dir)
    root = tempfile.mkdtemp(prefix="landed-")
    for kind, table in pages.KIND_TABLES.items():
        _land_pages(h.table(table), kind, f"{root}/pages/{kind}")
    h.download_metrics.select(
        F.to_json(F.struct(F.lit("OK").alias("status"), F.array(F.struct("id", "pid", "count")).alias("data"))).alias("value")
    ).write.text(f"{root}/metrics")
    landed = pages.LandedJsonHarvest(spark, small_dir, f"{root}/pages/*", small_dir + "/native_docs.parquet", f"{root}/metrics", json_lines=True)
    landed._tables["native_docs"] = lambda: h.native_docs
    _same(Catalog(landed).files, Catalog(h).files)
    _same(Catalog(landed).collections, Catalog(h).collections)
    landed.parse_once(f"{root}/parsed")
    for name in landed.JSON_TABLES:
        assert not any("/pages/" in f or "/metrics/" in f for f in landed.table(name).inputFiles())
        if name not in ("native_docs", "dataset_items"):
            _same(landed.table(name), h.table(name))
    _same(Catalog(landed).datasets, Catalog(h).datasets)
