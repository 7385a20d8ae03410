"""The whole normalisation job, its validation, and idempotent upkeep."""

import tempfile

from pyspark.sql import functions as F

from vellum.plans import jobs, maintain, metrics, normalize
from vellum.plans.catalog import Catalog
from vellum.sources.raw import Harvest


def test_validation_finds_planted_violations(spark):
    # made-up tables with one planted violation of each kind
    dataset = spark.createDataFrame(
        [("d1", "ok", "x", "u"), ("d1", "dup", "x", "u"), (None, "no key", "x", "u"), ("d3", "t" * 301, "x", "u")],
        "ds_id string, title string, description string, url string",
    )
    files = spark.createDataFrame(
        [("f1", "d1", "Plain Text", "a", "b"), ("f2", "missing", "Plain Text", "a", "b"), ("f3", "d3", "Clay Tablet", "a", "b")],
        "file_id string, ds_id string, filetype string, title string, description string",
    )
    found = {(r.check, r.table_name, r.detail, r.rows) for r in normalize.validate({"dataset": dataset, "files": files}).collect()}
    assert ("duplicate key", "dataset", '{"ds_id":"d1"}', 2) in found
    assert ("missing key", "dataset", "{}", 1) in found
    assert ("missing parent", "files", "ds_id -> dataset.ds_id: missing", 1) in found
    assert ("value not allowed", "files", "filetype: Clay Tablet", 1) in found
    assert ("too long", "dataset", "title over 300 characters", 1) in found
    assert len(found) == 5


def test_harvest_to_catalog(spark, odd_dir):
    summary = {r.table_name: (r.rows, r.violations) for r in jobs.harvest_to_catalog(spark, odd_dir).collect()}
    assert list(summary) == list(normalize.CATALOG_ORDER) or set(summary) == set(normalize.CATALOG_ORDER)
    cat = Catalog(Harvest(spark, odd_dir))
    assert summary["files"][0] == cat.files.count()
    assert summary["dataset"][0] == cat.datasets.count()
    assert summary["author"][0] == jobs.authors_table(spark, odd_dir).count()
    for name in ("files", "author", "institution", "affiliation", "users"):
        assert summary[name][1] == 0, name


def test_quarantine_is_idempotent(spark, odd_dir):
    files = Catalog(Harvest(spark, odd_dir)).files
    once = maintain.quarantine_empty_files(files, None)
    twice = maintain.quarantine_empty_files(files, once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.where(F.col("size_bytes") > 0).count() == 0


def test_keyword_upkeep(spark, odd_dir):
    cat = Catalog(Harvest(spark, odd_dir))
    full = maintain.keyword_counts(cat.keywords, None, None)
    some = cat.keywords.select("ds_id").distinct().limit(3)
    again = maintain.keyword_counts(cat.keywords, some, full)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))
    aliases = cat.harvest.keyword_aliases
    merged = maintain.merge_keyword_aliases(cat.keywords, aliases)
    assert merged.count() == merged.distinct().count()
    assert merged.count() <= cat.keywords.count()
    # no alias survives unless it is itself some alias's preferred keyword
    preferred = {r.keyword for r in aliases.collect()}
    alias_only = {r.alias for r in aliases.collect()} - preferred
    assert not {r.keyword for r in merged.collect()} & alias_only
    # every dataset keeps at least one keyword
    assert merged.select("ds_id").distinct().count() == cat.keywords.select("ds_id").distinct().count()


def test_user_ids_name_the_same_account_everywhere(spark, small_dir):
    out = f"{tempfile.mkdtemp(prefix='users-')}/catalog"
    tables = normalize.build_catalog(spark, small_dir, out)
    users = tables["users"].select("u_id", F.col("name").alias("user_name"), "account_id", "origin")
    registered = tables["registered_user"].join(users, "u_id", "left")
    assert registered.where("origin is null or not (name <=> user_name)").isEmpty()
    raw = Harvest(spark, small_dir)
    assert registered.where("origin = 'account'").count() == raw.accounts.where("registered").count()
    admins = tables["admin"].join(users, "u_id").select("account_id", "admin_since")
    assert admins.exceptAll(raw.accounts.where("admin_since is not null").select("u_id", "admin_since")).isEmpty()
    downloads = tables["file_download"].join(users, "u_id").select("file_id", "account_id", "timestamp")
    known = metrics.file_download_table(raw.download_events, raw.file_items, raw.accounts)
    assert downloads.exceptAll(known).isEmpty() and known.exceptAll(downloads).isEmpty()


def test_both_download_tables_share_one_pass_over_the_events(spark, odd_dir, monkeypatch):
    calls, once = [], metrics.unique_events
    monkeypatch.setattr(metrics, "unique_events", lambda events: calls.append(1) or once(events))
    harvest = Harvest(spark, odd_dir)
    tables = ("author", "users", "file_download", "dataset_download")
    stored = normalize.store_harvest(harvest, f"{tempfile.mkdtemp(prefix='downloads-')}/catalog", tables)
    assert len(calls) == 1
    files = metrics.file_download_table(harvest.download_events, harvest.file_items, harvest.accounts)
    datasets = metrics.dataset_download_table(harvest.download_events, harvest.dataset_items, harvest.accounts)
    assert stored["file_download"].count() == files.count() > 0
    assert stored["dataset_download"].count() == datasets.count() > 0
