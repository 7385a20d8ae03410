"""The next dataset and funding tables against a replay of the change feed, one change at a time."""

from collections import Counter

import pytest

from vellum.functions.text import blank_to_null, recode_by_rules
from vellum.plans import jobs
from vellum.plans.catalog import Catalog
from vellum.sources.raw import Harvest


def _feed(cat, table):
    rows = cat.harvest.catalog_changes.where(f"table_name = '{table}'").withColumns(
        {"agency": recode_by_rules(blank_to_null("agency_name")), "number": blank_to_null("grant_number")}
    )
    return sorted({r.change_id: r for r in rows.collect()}.items())


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_datasets(spark, folder):
    cat = Catalog(Harvest(spark, folder))
    known = {r.identifier for r in cat.collections.collect()}
    present = {r.ds_id: ("base", r.collection, r.title) for r in cat.datasets.collect()}
    for _, change in _feed(cat, "dataset"):
        if change.op == "insert" and change.ds_id not in present and change.collection_alias in known:
            present[change.ds_id] = ("inserted", change.collection_alias, None)
        elif change.op == "delete":
            present.pop(change.ds_id, None)
    got = jobs.dataset_changes_applied(spark, folder).collect()
    assert {r.ds_id: (r.origin, r.collection, r.title) for r in got} == present and len(got) == len(present)


def test_funds(spark, folder):
    cat = Catalog(Harvest(spark, folder))
    datasets = {r.ds_id for r in cat.datasets.collect()}
    agencies = {r.agency for r in cat.funding_agencies.collect()}
    present = [(r.ds_id, r.grant_number, r.agency, None, "base") for r in cat.grants.collect()]
    for _, change in _feed(cat, "funds"):
        key = (change.ds_id, change.number, change.agency)
        if change.op == "insert" and change.ds_id in datasets and change.agency in agencies:
            present.append((*key, change.amount, "inserted"))
        elif change.op == "delete":
            present = [row for row in present if row[:3] != key]
    assert Counter(tuple(r) for r in jobs.funds_changes_applied(spark, folder).collect()) == Counter(present)
