"""Accounts, secrets and login checks, plus repeatable account samples and stand-in logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.text import secret_hash
from vellum.operators.sampling import random_times, sample_rows, sample_with_replacement


def unregistered_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts without a registration, for the plain users table."""
    return accounts.where(~F.col("registered")).select("u_id", "email")


def hashed_secrets(accounts: DataFrame) -> DataFrame:
    """Registered accounts with the supplied secret replaced by its hash on ingest."""
    return accounts.where(F.col("registered")).select(
        "u_id", F.col("display_name").alias("name"), secret_hash("secret").alias("pw_hash")
    )


def login_audit(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """1 when the account is registered and the typed secret hashes to the stored hash, else 0."""
    registered = hashed_secrets(accounts).select("u_id", "pw_hash")
    ok = F.coalesce(secret_hash("typed_secret") == F.col("pw_hash"), F.lit(False))
    return attempts.join(registered, "u_id", "left").select(
        "attempt_id", "u_id", F.when(ok, F.lit(1)).otherwise(F.lit(0)).alias("ok")
    )


def account_sample(accounts: DataFrame, n: int, seed: int) -> DataFrame:
    """Repeatable sample of exactly min(n, accounts) accounts without replacement."""
    return sample_rows(accounts.select("u_id", "display_name"), "u_id", n, seed)


def synthetic_download_log(
    dataset_items: DataFrame, accounts: DataFrame, n: int, seed: int, start: datetime, end: datetime
) -> DataFrame:
    """Stand-in dataset-download log: n draws of (dataset, account, time) with replacement."""
    spark = dataset_items.sparkSession
    draws = spark.range(n).withColumnRenamed("id", "draw")
    draws = sample_with_replacement(
        dataset_items.select(F.col("global_id").alias("ds_id")), "ds_id", draws, "draw", seed, "ds_id"
    )
    draws = sample_with_replacement(accounts.select("u_id"), "u_id", draws, "draw", seed, "u_id")
    draws = random_times(draws, "draw", seed, start, end, "timestamp")
    return draws.select("ds_id", "u_id", "timestamp")
