"""Refreshing a stored catalog, tables cleaned for export, and the researcher report."""

from collections import defaultdict

from vellum.functions.text import sanitize_text
from vellum.plans import jobs
from vellum.plans.catalog import Catalog
from vellum.plans.normalize import build_catalog
from vellum.plans.people import People
from vellum.plans.refresh import REFRESHED, STORED_REPORTS, compare_rows, refresh_catalog, refresh_reports, row_changes, store_reports
from vellum.session import run_folder
from vellum.sources.raw import Harvest


def test_every_fate_of_a_row(spark):
    schema = "id string, title string, downloads long"
    before = spark.createDataFrame([("a", "x", 1), ("b", None, 2), ("c", "y", 3), ("d", None, None)], schema)
    after = spark.createDataFrame([("b", None, 2), ("c", None, 4), ("d", None, None), ("e", "z", 5)], schema)
    got = {tuple(r) for r in compare_rows(before, after, "id", "downloads").collect()}
    assert got == {("a", "removed", None), ("b", "unchanged", 2), ("c", "changed", 4), ("d", "unchanged", None), ("e", "added", 5)}


def test_refresh_from_the_same_harvest_changes_nothing(spark, small_dir):
    stored = build_catalog(spark, small_dir, run_folder(spark, "before"), REFRESHED)
    fresh, changes = refresh_catalog(stored, Harvest(spark, small_dir), run_folder(spark, "after"))
    assert {r.status for r in changes.select("status").distinct().collect()} == {"unchanged"}
    assert changes.count() == sum(df.count() for df in fresh.values())


def test_rows_to_insert_delete_and_update(spark):
    sized = lambda rows: spark.createDataFrame(rows, "scope string, id string, n long").selectExpr("scope", "id", "cast(n as decimal(38,1)) kb")
    before = sized([("all", None, 1), ("a", "x", 2), ("a", "y", None), ("a", "z", 4), ("b", None, None)])
    after = sized([("all", None, 5), ("a", "x", 2), ("a", "y", None), ("b", None, 6), ("c", "x", None)])
    got = {tuple(r) for r in row_changes(before, after, ("scope", "id"), "kb").collect()}
    assert got == {
        ("all", None, "update", "5.0"), ("a", "z", "delete", None), ("b", None, "update", "6.0"), ("c", "x", "insert", None),
    }


def test_reports_follow_a_later_harvest(spark, odd_dir):
    cat, fewer = Catalog(Harvest(spark, odd_dir)), Catalog(Harvest(spark, odd_dir))
    fewer.harvest.dataset_items = fewer.harvest.dataset_items.where("page_start > 0 or item_pos % 3 > 0")
    before = store_reports(fewer, run_folder(spark, "reports"))
    fresh, changes = refresh_reports(before, cat, run_folder(spark, "reports"))
    told = defaultdict(dict)
    for r in changes.collect():
        told[r.table_name][r.item_a, r.item_b] = (r.op, r.value)
    for name, (keys, value) in STORED_REPORTS.items():
        rows = lambda df: {tuple(r[k] for k in keys) + (None,) * (2 - len(keys)): r for r in df.collect()}
        old, new = rows(before[name]), rows(fresh[name])
        text = lambda r: None if value is None or r[value] is None else str(r[value])
        expected = {k: ("delete", None) for k in old.keys() - new.keys()} | {k: ("insert", text(new[k])) for k in new.keys() - old.keys()}
        expected |= {k: ("update", text(new[k])) for k in new.keys() & old.keys() if new[k] != old[k]}
        assert told[name] == expected
    assert refresh_reports(fresh, cat, run_folder(spark, "reports"))[1].isEmpty()


def test_export_leaves_out_publications_and_cleans_the_rest(spark, odd_dir):
    cat = Catalog(Harvest(spark, odd_dir))
    citations = sorted((r.citation for r in cat.publications.collect()), key=str.encode)
    exported = jobs.export_ready_tables(spark, odd_dir, excluded=(2, 3)).collect()
    by_table = defaultdict(dict)
    for r in exported:
        by_table[r.table_name][r.id] = r
    assert set(by_table["publications_table"]) == {str(n) for n in range(1, len(citations) + 1)} - {"2", "3"}
    assert len(by_table["files_table"]) == cat.files.count()
    for r in cat.datasets.select("ds_id", "pub_date", sanitize_text("description").alias("clean")).collect():
        row = by_table["datasets_table"][r.ds_id]
        assert row.description == r.clean
        assert row.pub_date == (r.pub_date and r.pub_date.strftime("%d-%b-%Y"))


def test_researchers_against_plain_counts(spark, small_dir):
    people = People(Catalog(Harvest(spark, small_dir)))
    names = {r.auth_id: r.name for r in people.authors.collect()}
    datasets, downloads, agencies = defaultdict(set), {}, defaultdict(set)
    for r in people.dataset_authors.collect():
        datasets[r.auth_id].add(r.ds_id)
    for r in people.cat.datasets.collect():
        downloads[r.ds_id] = r.file_downloads or 0
    for r in people.cat.grants.where("agency is not null").collect():
        agencies[r.ds_id].add(r.agency)
    report = jobs.researcher_report(spark, small_dir).collect()
    assert {r.auth_id: r.name for r in report} == names
    for r in report:
        own = datasets[r.auth_id]
        assert r.datasets == len(own) and r.downloads == sum(downloads.get(d, 0) for d in own)
        assert r.agencies == len(set().union(*(agencies[d] for d in own)))
