"""Usage of datasets by month: counted requests and sessions, and distinct users of any range of months.

Distinct users cannot be added up over months, so each dataset and month keeps a
sketch of its users. Sketches merge, and any range of months is answered from
them without reading the log again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.operators.dedupe import first_by_order
from vellum.plans.catalog import Catalog

FIRST_ARRIVAL = ("arrived_at", "event_time", "dataset_persistent_id", "kind", "file_id", "u_id", "source")
DOUBLE_CLICK_SECONDS = 30
# 2^14 registers: a relative error of about 0.8%, and small counts are exact
LG_REGISTERS = 14


def _events(events: DataFrame) -> DataFrame:
    """Each event once, by its first arrival, with its dataset (ds_id) and month."""
    return (
        first_by_order(events, ["event_id"], FIRST_ARRIVAL)
        .withColumnRenamed("dataset_persistent_id", "ds_id")
        .withColumn("month", F.trunc(F.col("event_time").cast("date"), "month"))
    )


def usage_report(events: DataFrame) -> DataFrame:
    """(ds_id, month, requests, unique_requests) by the counting rules for research data.

    Of a run of requests by one account for one thing, each at most 30 seconds
    after the one before, only the last counts. A session is an account's clock
    hour; a request without an account is never a double click and always a
    session of its own.
    """
    once = _events(events)
    known = once.where("u_id is not null")
    same_thing = Window.partitionBy("u_id", "kind", "ds_id", "file_id").orderBy("event_time", "event_id")
    micros = F.unix_micros(F.col("event_time").cast("timestamp"))
    wait = F.lead(micros).over(same_thing) - micros
    counted = known.withColumn("wait", wait).where(F.col("wait").isNull() | (F.col("wait") > DOUBLE_CLICK_SECONDS * 1_000_000))
    # one row per session first, so that a busy dataset is spread over its sessions
    sessions = counted.groupBy("ds_id", "month", "u_id", F.floor(micros / 3_600_000_000).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    anonymous = once.where("u_id is null").groupBy("ds_id", "month").agg(F.count(F.lit(1)).alias("requests"))
    parts = sessions.select("ds_id", "month", "requests", F.lit(1).cast("bigint").alias("sessions")).unionByName(
        anonymous.select("ds_id", "month", "requests", F.col("requests").alias("sessions"))
    )
    return parts.groupBy("ds_id", "month").agg(F.sum("requests").alias("requests"), F.sum("sessions").alias("unique_requests"))


def monthly_users(events: DataFrame) -> DataFrame:
    """(ds_id, month, users): a mergeable sketch of the distinct accounts, one row per dataset and month with an event."""
    return _events(events).groupBy("ds_id", "month").agg(F.hll_sketch_agg("u_id", LG_REGISTERS).alias("users"))


def users_between(stored: DataFrame, first: str, last: str) -> DataFrame:
    """(ds_id, users): estimated distinct accounts from month ``first`` to ``last``, both included, from stored sketches."""
    within = stored.where(F.col("month").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return within.groupBy("ds_id").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))


def users_by_period(stored: DataFrame) -> DataFrame:
    """(ds_id, month, month_users, year_users, total_users) from stored sketches.

    ``year_users`` covers the month and the eleven before it, ``total_users`` all months up to it.
    """
    number = F.year("month") * 12 + F.month("month")
    months = Window.partitionBy("ds_id").orderBy("number")
    estimate = lambda window: F.hll_sketch_estimate(F.hll_union_agg("users").over(window))
    return stored.withColumn("number", number).select(
        "ds_id",
        "month",
        F.hll_sketch_estimate("users").alias("month_users"),
        estimate(months.rangeBetween(-11, Window.currentRow)).alias("year_users"),
        estimate(months.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("total_users"),
    )


def collection_history(cat: Catalog, events: DataFrame) -> DataFrame:
    """Each collection's new datasets, files, kilobytes and downloads by month, with their totals to date.

    A row stands for a month in which something of the collection was published
    or downloaded. Files and downloads count with their dataset's collection,
    also when the dataset has no date; those of unlisted datasets count nowhere.
    Everything is summed per dataset first, so a busy one costs a row a month.
    """
    month = F.trunc("pub_date", "month").alias("month")
    one, none, kb = F.lit(1).cast("bigint"), F.lit(0).cast("bigint"), "decimal(38,1)"
    measures = ("new_datasets", "new_files", "new_kb", "downloads")
    row = lambda df, *values: df.select("ds_id", "month", *(v.alias(name) for v, name in zip(values, measures)))
    parts = [
        row(cat.dataset_facts.select("ds_id", month), one, none, F.lit(0).cast(kb), none),
        row(cat.files.select("ds_id", month, "size_kb"), none, one, F.coalesce(F.col("size_kb").cast(kb), F.lit(0).cast(kb)), none),
        row(_events(events), none, none, F.lit(0).cast(kb), one),
    ]
    add_up = [F.sum(name).cast(kb if name == "new_kb" else "bigint").alias(name) for name in measures]
    per_dataset = reduce(DataFrame.unionByName, parts).where("month is not null").groupBy("ds_id", "month").agg(*add_up)
    placed = cat.datasets_in_collections.select("ds_id", F.col("col_identifier").alias("identifier"))
    monthly = per_dataset.join(placed, "ds_id").groupBy("identifier", "month").agg(*add_up)
    to_date = Window.partitionBy("identifier").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda name: F.sum(name).over(to_date).cast(kb if name == "new_kb" else "bigint")
    return monthly.select(
        "identifier", "month", *measures, *(total(name).alias("total_" + name.removeprefix("new_")) for name in measures)
    )
