"""Usage metrics and event tables derived from the download log and the catalog.

The download log is redelivered at least once for some events, so every metric
first keeps one row per ``event_id``. Hot files and datasets are handled by
partial (map-side) aggregation before any shuffle on them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.text import ntz_literal
from vellum.operators.dedupe import first_by_order
from vellum.plans.catalog import Catalog


ARRIVAL_ORDER = ("arrived_at", "event_time", "kind", "file_id", "dataset_persistent_id", "u_id", "source")


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event_id: its first arrival (smallest arrived_at, then content order)."""
    return first_by_order(events, ["event_id"], ARRIVAL_ORDER)


def catalog_totals(cat: Catalog, events: DataFrame, past_days: int, as_of: datetime) -> DataFrame:
    """Files, datasets and distinct download events, overall and in (as_of - past_days, as_of]."""
    since = as_of - timedelta(days=past_days)

    def counted(df: DataFrame, metric: str, ts, value) -> DataFrame:
        recent = (ts > ntz_literal(since)) & (ts <= ntz_literal(as_of))
        agg = df.agg(
            value.alias("all"),
            F.count_if(recent).alias("recent"),
        )
        return agg.select(
            F.lit(metric).alias("metric"),
            F.inline(
                F.array(
                    F.struct(F.lit("all").alias("period"), F.col("all").cast("bigint").alias("value")),
                    F.struct(F.lit("recent").alias("period"), F.col("recent").cast("bigint").alias("value")),
                )
            ),
        )

    pub_ts = F.col("pub_date").cast("timestamp_ntz")
    return (
        counted(cat.files, "files", pub_ts, F.count(F.lit(1)))
        .unionByName(counted(cat.dataset_facts, "datasets", pub_ts, F.count(F.lit(1))))
        .unionByName(counted(unique_events(events), "downloads", F.col("event_time"), F.count(F.lit(1))))
    )


def datasets_by_subject(cat: Catalog) -> DataFrame:
    """Distinct datasets per subject."""
    return cat.subjects.groupBy("subject").agg(F.count_distinct("ds_id").alias("dataset_count"))


def monthly_downloads(events: DataFrame) -> DataFrame:
    """Events per calendar month of event_time and kind; late arrivals count when they happened."""
    return (
        unique_events(events)
        .groupBy(F.trunc(F.col("event_time").cast("date"), "month").alias("month"), "kind")
        .agg(F.count(F.lit(1)).alias("downloads"))
    )


def monthly_file_downloads(events: DataFrame) -> DataFrame:
    """File download events per file and calendar month, unlisted files included."""
    return (
        unique_events(events)
        .where(F.col("kind") == "file")
        .groupBy("file_id", F.trunc(F.col("event_time").cast("date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("downloads"))
    )


def unique_downloaders(events: DataFrame) -> DataFrame:
    """Distinct downloading users and distinct events per dataset, both kinds together."""
    return (
        unique_events(events)
        .groupBy(F.col("dataset_persistent_id").alias("ds_id"))
        .agg(F.count_distinct("u_id").alias("users"), F.count(F.lit(1)).alias("downloads"))
    )


def approx_unique_downloaders(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per dataset from mergeable HLL sketches.

    Each event counts by its first arrival, since a redelivery may name another
    user or dataset; NULL users do not change a sketch. With 2^14 registers the relative error is about 0.8%; small counts
    are held exactly in the sketch's list mode.
    """
    return unique_events(events).groupBy(F.col("dataset_persistent_id").alias("ds_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("u_id", lg_config_k)).alias("approx_users")
    )


def collection_download_ranking(cat: Catalog, events: DataFrame) -> DataFrame:
    """Collections ranked per calendar month by download events on their datasets.

    Events are taken once per event_id (first arrival) and placed in the
    collection of their dataset (the root for a dataset without a known
    collection); events on datasets the catalog does not list are left out.
    rank = 1.. per month by downloads descending, ties by identifier; users =
    distinct non-null downloading accounts. The ranking window is partitioned
    by month, so each window holds at most one row per collection.
    """
    placed = cat.datasets_in_collections.select("ds_id", F.col("col_identifier").alias("identifier"))
    per = (
        unique_events(events)
        .select(
            F.col("dataset_persistent_id").alias("ds_id"),
            "u_id",
            F.trunc(F.col("event_time").cast("date"), "month").alias("month"),
        )
        .join(placed, "ds_id")
        .groupBy("month", "identifier")
        .agg(F.count(F.lit(1)).alias("downloads"), F.count_distinct("u_id").alias("users"))
    )
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("downloads"), F.asc("identifier")))
    return per.select("month", rank.alias("rank"), "identifier", "downloads", "users")


def file_download_counts(events: DataFrame) -> DataFrame:
    """Download events per file and its latest download; files never downloaded are absent."""
    return (
        unique_events(events)
        .where((F.col("kind") == "file") & F.col("file_id").isNotNull())
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("downloads"), F.max("event_time").alias("last_download"))
    )


def collection_tree(cat: Catalog) -> DataFrame:
    """Every collection (the root included) with its parent and the sorted ids of its datasets."""
    members = cat.datasets_in_collections.groupBy("col_identifier").agg(
        F.array_sort(F.collect_list("ds_id")).alias("members")
    )
    root = cat.spark.range(1).select(F.lit(cat.root).alias("identifier"))
    cols = cat.harvest.collection_items.select("identifier").unionByName(root)
    return cols.join(members, cols["identifier"] == members["col_identifier"], "left").select(
        "identifier",
        F.when(F.col("identifier") == F.lit(cat.root), F.lit(None).cast("string"))
        .otherwise(F.lit(cat.root))
        .alias("parent"),
        F.coalesce("members", F.array().cast("array<string>")).alias("datasets"),
    )


def metrics_reconciliation(metrics: DataFrame, file_items: DataFrame) -> DataFrame:
    """Per metric id: whether a harvested file has it, row count, and count summed over distinct rows."""
    per_id = (
        metrics.groupBy("id", "pid", "count")
        .agg(F.count(F.lit(1)).alias("reps"))
        .groupBy("id")
        .agg(F.sum("reps").alias("metric_rows"), F.sum("count").alias("total_count"))
    )
    known = file_items.select(F.col("file_id").try_cast("bigint").alias("known")).distinct()
    return per_id.join(known, per_id["id"] == known["known"], "left").select(
        "id",
        F.when(F.col("known").isNotNull(), F.lit("matched")).otherwise(F.lit("orphan")).alias("status"),
        F.col("metric_rows").cast("bigint"),
        F.col("total_count").cast("bigint"),
    )


def download_count_audit(files: DataFrame, native_docs: DataFrame, events: DataFrame) -> DataFrame:
    """Each dataset's file downloads by the metrics feed, by its native document and by the download log, and their spread.

    A source that does not know a dataset gives NULL, the log 0. Events count once, by their first arrival.
    """
    by_metrics = files.where("ds_id IS NOT NULL").groupBy("ds_id").agg(F.sum("downloads").cast("bigint").alias("metrics_count"))
    counts = F.transform("files", lambda f: F.coalesce(f["download_count"], F.lit(0)))
    by_document = native_docs.select(
        F.col("dataset_persistent_id").alias("ds_id"),
        F.aggregate(counts, F.lit(0).cast("bigint"), lambda total, n: total + n).alias("native_count"),
    )
    firsts = first_by_order(
        events.select("event_id", "arrived_at", "dataset_persistent_id", "kind"),
        ["event_id"],
        ("arrived_at", "dataset_persistent_id", "kind"),
    )
    by_log = (
        firsts.where(F.col("kind") == "file")
        .groupBy(F.col("dataset_persistent_id").alias("ds_id"))
        .agg(F.count(F.lit(1)).alias("logged"))
    )
    logged = F.coalesce("logged", F.lit(0)).cast("bigint")
    three = ("metrics_count", "native_count", "logged_count")
    return (
        by_metrics.join(by_document, "ds_id", "full")
        .join(by_log, "ds_id", "full")
        .select("ds_id", "metrics_count", "native_count", logged.alias("logged_count"))
        .withColumn("spread", F.greatest(*three) - F.least(*three))
    )


def native_file_downloads(native_docs: DataFrame) -> DataFrame:
    """Label and download count of every file entry of every native document."""
    return native_docs.select(
        F.col("dataset_persistent_id").alias("ds_id"), F.posexplode("files").alias("position", "f")
    ).select("ds_id", "position", F.col("f.label").alias("label"), F.col("f.download_count").alias("download_count"))


def file_download_table(events: DataFrame, file_items: DataFrame, accounts: DataFrame) -> DataFrame:
    """Who downloaded which known file when: distinct (file_id, u_id, timestamp)."""
    return known_file_downloads(unique_events(events), file_items, accounts)


def known_file_downloads(firsts: DataFrame, file_items: DataFrame, accounts: DataFrame) -> DataFrame:
    """As ``file_download_table``, from events that ``unique_events`` has been through."""
    triples = (
        firsts.where((F.col("kind") == "file") & F.col("u_id").isNotNull())
        .select("file_id", "u_id", F.col("event_time").alias("timestamp"))
        .distinct()
    )
    return triples.join(file_items.select("file_id"), "file_id", "left_semi").join(
        accounts.select("u_id"), "u_id", "left_semi"
    ).select("file_id", "u_id", "timestamp")


def dataset_download_table(events: DataFrame, dataset_items: DataFrame, accounts: DataFrame) -> DataFrame:
    """Who downloaded which known dataset when: distinct (ds_id, u_id, timestamp)."""
    return known_dataset_downloads(unique_events(events), dataset_items, accounts)


def known_dataset_downloads(firsts: DataFrame, dataset_items: DataFrame, accounts: DataFrame) -> DataFrame:
    """As ``dataset_download_table``, from events that ``unique_events`` has been through."""
    triples = (
        firsts.where((F.col("kind") == "dataset") & F.col("u_id").isNotNull())
        .select(F.col("dataset_persistent_id").alias("ds_id"), "u_id", F.col("event_time").alias("timestamp"))
        .distinct()
    )
    return triples.join(
        dataset_items.select(F.col("global_id").alias("ds_id")), "ds_id", "left_semi"
    ).join(accounts.select("u_id"), "u_id", "left_semi").select("ds_id", "u_id", "timestamp")
