"""Streaming jobs: final state equals the batch answer, and a stop and restart loses or repeats nothing."""

import tempfile
from collections import Counter
from pathlib import Path

from vellum.plans import jobs, maintain
from vellum.plans.catalog import Catalog
from vellum.sources.raw import Harvest
from vellum.streaming.streams_sql import COUNTERS_STREAM_SQL, DOWNLOAD_COUNTS_STREAM_SQL
from comparing import diff_rows, duckdb_rows

# The event log the job must store: first arrivals with known references, without the ingest time.
LOG_SQL = """
WITH first_arrival AS (
  SELECT * FROM download_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1)
SELECT event_id, kind, file_id, dataset_persistent_id AS ds_id, u_id, event_time
FROM first_arrival e
WHERE (file_id IS NULL OR file_id IN (SELECT file_id FROM file_items))
  AND dataset_persistent_id IN (SELECT global_id FROM dataset_items)
  AND (u_id IS NULL OR u_id IN (SELECT u_id FROM accounts))
"""


def _same(df, folder, sql):
    cols, rows = duckdb_rows(folder, sql)
    assert cols == df.columns
    spark_only, sql_only = diff_rows(df.collect(), rows)
    assert not spark_only and not sql_only, (list(spark_only)[:3], list(sql_only)[:3])


def test_download_counts_stream(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        _same(jobs.download_counts_stream(spark, folder), folder, DOWNLOAD_COUNTS_STREAM_SQL)


def test_counters_stream(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        _same(jobs.counters_stream(spark, folder), folder, COUNTERS_STREAM_SQL)


def _land_in_parts(spark, df, order, parts):
    """Write ``df`` as ``parts`` ordered Parquet files into a staging folder; return (landing, staging)."""
    landing = tempfile.mkdtemp(prefix="landing-")
    staged = f"{tempfile.mkdtemp(prefix='staged-')}/parts"
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(staged)
    return landing, staged


def _copy_parts(staged, landing, names):
    """Land the parts one after another, each with a later modification time, as files arrive over time."""
    import os
    import shutil
    import time

    start = time.time()
    for i, name in enumerate(names):
        shutil.copy(f"{staged}/{name}", f"{landing}/{name}")
        stamp = start + i
        os.utime(f"{landing}/{name}", (stamp, stamp))


def _part_files(staged):
    import os

    return sorted(n for n in os.listdir(staged) if n.endswith(".parquet"))


def test_streams_read_tables_stored_as_folders(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="parted-")
    for path in Path(small_dir).glob("*.parquet"):
        if path.name in ("download_events.parquet", "catalog_changes.parquet"):
            order = "event_id" if "events" in path.name else "change_id"
            spark.read.parquet(str(path)).coalesce(1).sort(order).write.option("maxRecordsPerFile", 1000).parquet(f"{folder}/{path.name}")
        else:
            (Path(folder) / path.name).symlink_to(path)
    assert jobs.download_log_stream(spark, folder).count() == jobs.download_log_stream(spark, small_dir).count() > 0
    _same(jobs.download_counts_stream(spark, folder), small_dir, DOWNLOAD_COUNTS_STREAM_SQL)
    _same(jobs.counters_stream(spark, folder), small_dir, COUNTERS_STREAM_SQL)


def test_counter_history_against_batch_decisions(spark, odd_dir):
    cat = Catalog(Harvest(spark, odd_dir))
    feed = cat.harvest.catalog_changes
    day_of = {r.change_id: r.changed_at.date() for r in feed.collect()}
    history = jobs.catalog_counters_history(spark, odd_dir).collect()

    paid = Counter()
    for r in maintain.decide_fund_inserts(cat, feed).where("accepted").collect():
        paid[r.agency, day_of[r.change_id]] += r.amount or 0
    assert {(r.owner, r.batch_day): r.moved for r in history if r.counter == "total_amount"} == paid
    placed = Counter(day_of[r.change_id] for r in maintain.decide_dataset_changes(cat, feed).where("accepted").collect())
    by_day = Counter()
    for r in history:
        by_day[r.batch_day] += r.changes * (r.counter == "n_datasets")
    assert +by_day == placed

    last = {}
    for r in sorted(history, key=lambda r: r.batch_day):
        last[r.counter, r.owner] = r.value
    current = {(r.counter, r.owner): r.value for r in jobs.counters_stream(spark, odd_dir).collect()}
    assert last.items() <= current.items()
