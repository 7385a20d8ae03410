"""Seeded samples, the stand-in download log and the approximate distinct count."""

from datetime import datetime

from pyspark.sql import functions as F

from vellum.plans import jobs
from vellum.sources.raw import Harvest


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_account_sample_is_exact_repeatable_and_distinct(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        accounts = Harvest(spark, folder).accounts
        total = accounts.count()
        for n in (0, 1, 7, total, total + 5):
            sample = jobs.account_sample(spark, folder, n=n, seed=7)
            rows = _rows(sample)
            assert len(rows) == min(n, total)
            assert len({r[0] for r in rows}) == len(rows)
            assert rows == _rows(jobs.account_sample(spark, folder, n=n, seed=7))
            stored = {(r.u_id, r.display_name) for r in accounts.collect()}
            assert set(rows) <= stored
        assert _rows(jobs.account_sample(spark, folder, n=5, seed=1)) != _rows(
            jobs.account_sample(spark, folder, n=5, seed=2)
        ) or total <= 5


def test_account_sample_draws_evenly(spark, small_dir):
    accounts = Harvest(spark, small_dir).accounts
    total = accounts.count()
    n = max(1, total // 4)
    hits = {}
    for seed in range(40):
        for r in jobs.account_sample(spark, small_dir, n=n, seed=seed).collect():
            hits[r.u_id] = hits.get(r.u_id, 0) + 1
    expected = 40 * n / total
    # every account has the same chance: no account is picked far more often than the rest
    assert max(hits.values()) <= expected + 6 * expected**0.5 + 3
    assert len(hits) > total * 0.8


def test_synthetic_download_log(spark, odd_dir):
    start, end = datetime(2024, 1, 1), datetime(2026, 12, 31)
    log = jobs.synthetic_download_log(spark, odd_dir, n=1000, seed=11, start=start, end=end)
    assert log.columns == ["ds_id", "u_id", "timestamp"]
    rows = log.collect()
    assert len(rows) == 1000
    h = Harvest(spark, odd_dir)
    datasets = {r.global_id for r in h.dataset_items.select("global_id").distinct().collect()}
    users = {r.u_id for r in h.accounts.select("u_id").collect()}
    assert all(r.ds_id in datasets and r.u_id in users and start <= r.timestamp < end for r in rows)
    assert sorted(map(tuple, rows)) == _rows(jobs.synthetic_download_log(spark, odd_dir, n=1000, seed=11, start=start, end=end))
    assert len({r.ds_id for r in rows}) > 1 and len({r.u_id for r in rows}) > 1


def test_approx_downloaders_within_bounds(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        approx = jobs.approx_unique_downloaders(spark, folder)
        exact = jobs.unique_downloaders(spark, folder)
        joined = exact.join(approx, "ds_id", "full").collect()
        assert all(r.users is not None and r.approx_users is not None for r in joined)
        for r in joined:
            if r.users <= 10:
                assert r.approx_users == r.users
            else:
                assert abs(r.approx_users - r.users) <= 0.05 * r.users


def test_approx_downloaders_ignore_repeats_and_anonymous_events(spark, small_dir):
    events = Harvest(spark, small_dir).download_events
    from vellum.plans import metrics

    base = _rows(metrics.approx_unique_downloaders(events))
    later = events.withColumn("arrived_at", F.col("arrived_at") + F.expr("interval 400 days"))
    redelivered = later.withColumn("u_id", F.col("u_id") + 1_000_000)  # made-up copies that name another user
    anonymous = events.withColumn("u_id", F.lit(None).cast("bigint")).withColumn("event_id", -1 - F.col("event_id"))
    noisy = events.unionByName(events.limit(50)).unionByName(redelivered).unionByName(anonymous)
    assert _rows(metrics.approx_unique_downloaders(noisy)) == base
