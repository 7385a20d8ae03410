"""Ids that last, users of any range of months, metadata by path and searches from the index."""

import json
from collections import defaultdict

from comparing import duckdb_rows

from vellum.operators.ids import extend_ids
from vellum.plans import jobs, search_index, usage
from vellum.plans.catalog import Catalog
from vellum.plans.key_map import update_key_map
from vellum.session import run_folder
from vellum.sources.raw import Harvest


def test_known_keys_keep_their_ids(spark):
    frame = lambda rows: spark.createDataFrame(rows, "kind string, key string")
    ids = lambda df: {(r.kind, r.key): r.id for r in df.collect()}
    first = extend_ids(None, frame([("a", "m"), ("a", "c"), ("b", "x"), ("b", None)]), ["kind", "key"], ["key"], "kind")
    assert ids(first) == {("a", "c"): 1, ("a", "m"): 2, ("b", None): 1, ("b", "x"): 2}
    first.write.parquet(folder := run_folder(spark, "ids_test"))
    known = spark.read.parquet(folder)
    later = frame([("a", "z"), ("a", "b"), ("a", "m"), ("b", None), ("c", "n")])
    second = extend_ids(known, later, ["kind", "key"], ["key"], "kind")
    assert ids(second) == ids(known) | {("a", "b"): 3, ("a", "z"): 4, ("c", "n"): 1}
    assert ids(extend_ids(known, frame([]), ["kind", "key"], ["key"], "kind")) == ids(known)


def test_key_map_of_a_catalog(spark, odd_dir):
    cat = Catalog(Harvest(spark, odd_dir))
    first = update_key_map(cat, None, run_folder(spark, "keys"))
    by_kind = defaultdict(list)
    for r in first.collect():
        assert r.present
        by_kind[r.kind].append((r.id, r.key))
    for kind, rows in by_kind.items():
        assert sorted(i for i, _ in rows) == list(range(1, len(rows) + 1))
        if kind != "collection":
            keys = [k for _, k in sorted(rows)]
            assert keys == sorted(keys, key=lambda k: (k is None, (k or "").encode()))
    assert max(by_kind["collection"])[1] == "root"
    again = update_key_map(cat, first, run_folder(spark, "keys"))
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))


EXACT_USERS_SQL = """
WITH once AS (
  SELECT dataset_persistent_id AS ds_id, u_id, CAST(date_trunc('month', event_time) AS DATE) AS month FROM download_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, event_time, dataset_persistent_id, kind, file_id, u_id) = 1
)
SELECT m.ds_id, m.month, count(DISTINCT e.u_id) FILTER (WHERE e.month = m.month),
  count(DISTINCT e.u_id) FILTER (WHERE e.month > m.month - INTERVAL 12 MONTH), count(DISTINCT e.u_id)
FROM (SELECT DISTINCT ds_id, month FROM once) m JOIN once e ON e.ds_id = m.ds_id AND e.month <= m.month
GROUP BY ALL
"""


def _close(estimate, exact):
    return estimate == exact if exact <= 10 else abs(estimate - exact) <= 0.05 * exact


def test_users_of_any_months(spark, small_dir):
    exact = {(ds, month): users for ds, month, *users in duckdb_rows(small_dir, EXACT_USERS_SQL)[1]}
    got = {(r.ds_id, r.month): r[2:] for r in jobs.unique_downloaders_by_period(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(_close(a, b) for key in exact for a, b in zip(got[key], exact[key]))
    stored = usage.monthly_users(Harvest(spark, small_dir).download_events)
    last = max(month for _, month in exact)
    every = {r.ds_id: r.users for r in usage.users_between(stored, "2000-01-01", str(last)).collect()}
    latest = {ds: exact[ds, month][2] for ds, month in sorted(exact)}
    assert every.keys() == latest.keys() and all(_close(every[ds], latest[ds]) for ds in latest)


def _leaves(value, path=""):
    if isinstance(value, (dict, list)):
        pairs = value.items() if isinstance(value, dict) else enumerate(value)
        for key, inner in pairs:
            yield from _leaves(inner, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}")
    elif value is not None:
        yield path, str(value).lower() if isinstance(value, bool) else str(value)


def test_search_from_the_index(spark, odd_dir):
    cat = Catalog(Harvest(spark, odd_dir))
    entries = search_index.catalog_entries(cat).collect()
    words = {w for e in entries[::7] for w in (e.title or "").split()} | {e.title for e in entries[:5]}
    terms = sorted(words)[:150] + ["&", "%", "_", "a", "é", "th", " ", ", ", "no such words", "", None, "&"]
    plain = {
        (t, e.table_name, e.id, t in (e.title or ""), t in (e.description or ""))
        for t in terms if t for e in entries if t in (e.title or "") or t in (e.description or "")
    }
    index = run_folder(spark, "index_test")
    search_index.store_index(search_index.catalog_entries(cat), index)
    got = search_index.find_terms(spark, index, spark.createDataFrame([(t,) for t in terms], "word string")).collect()
    assert len(got) == len(plain) and {tuple(r) for r in got} == plain


def test_index_grows_with_the_words(spark):
    rows = [("t", "1", "glacier ozone glacier", "ozone"), ("t", "2", "ice_core-7.csv", None), ("t", "3", None, "")]
    entries = spark.createDataFrame(rows, "table_name string, id string, title string, description string")
    index = run_folder(spark, "index_words_test")
    search_index.store_index(entries, index)
    listed = spark.read.parquet(f"{index}/listed")
    assert listed.groupBy("entry").count().select("count").orderBy("count").collect() == [(3,), (7,)]
    terms = ["r oz", "e_core-7.c", "core", "cier", "ier ice", "_core_", "-7.", "glacier ozone glacier", "7", "glacier  "]
    got = search_index.find_terms(spark, index, spark.createDataFrame([(t,) for t in terms], "word string")).collect()
    found = {("r oz", "1"), ("e_core-7.c", "2"), ("core", "2"), ("cier", "1"), ("-7.", "2"), ("glacier ozone glacier", "1"), ("7", "2")}
    assert len(got) == len(found) and {(r.term, r.id) for r in got} == found
