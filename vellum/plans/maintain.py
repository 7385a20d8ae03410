"""Table upkeep: change sets applied as set operations, and the counters they move.

Parquet tables take no row-level UPDATE or DELETE, so each operator takes the
current tables and a change set (rows with ``op`` = 'insert' or 'delete') and
returns the next state. Acceptance follows the changes in ``change_id`` order
per key; everything else is joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.text import blank_to_null, recode_by_rules, sanitize_text
from vellum.plans.catalog import Catalog, first_dataset_items


def feed_rows(changes: DataFrame, table_name: str) -> DataFrame:
    """Changes of one target table, exact repeats once.

    A change id is only ever repeated as an exact copy of its row, so
    deduplicating on it alone removes exactly the repeats, and lets the scan
    read only the columns the caller uses.
    """
    return changes.where(F.col("table_name") == F.lit(table_name)).dropDuplicates(["change_id"])


def accept_changes(
    changes: DataFrame,
    key: str,
    base: DataFrame,
    payload: Sequence[str],
    insert_ok: Column | None = None,
) -> DataFrame:
    """Decide, per change, whether it applies, walking each key's changes in change_id order.

    ``base`` holds the rows present before the changes (``key`` plus the
    ``payload`` columns). An insert applies when the key is absent, a delete when
    it is present; ``insert_ok`` (evaluated on the change row) must hold for an
    insert, and a NULL key never applies. Rejected changes never move the state,
    so the state before an eligible change is fixed by the eligible change just
    before it, or by ``base`` for the first one.

    Returns the changes with ``accepted``, ``reason`` and, for every payload
    column ``c``, ``prior_c``: the value of the row present just before the
    change (from the last applied insert, else from ``base``).
    """
    present = base.select(
        key, F.lit(True).alias("__in_base"), *[F.col(c).alias(f"__base_{c}") for c in payload]
    )
    ok = F.lit(True) if insert_ok is None else F.coalesce(insert_ok, F.lit(False))
    c = changes.join(present, key, "left").withColumn(
        "__eligible",
        F.col(key).isNotNull() & ((F.col("op") == "delete") | ((F.col("op") == "insert") & ok)),
    )
    eligible = c.where("__eligible")
    w = Window.partitionBy(key).orderBy("change_id")
    prev_op = F.lag("op").over(w)
    before = F.when(prev_op.isNull(), F.coalesce(F.col("__in_base"), F.lit(False))).otherwise(
        prev_op == F.lit("insert")
    )
    eligible = eligible.withColumn("__present_before", before).withColumn(
        "accepted",
        ((F.col("op") == "insert") & ~F.col("__present_before"))
        | ((F.col("op") == "delete") & F.col("__present_before")),
    )
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    applied_insert = F.col("accepted") & (F.col("op") == "insert")
    for col in payload:
        last_insert = F.last(F.when(applied_insert, F.col(col)), ignorenulls=True).over(earlier)
        eligible = eligible.withColumn(f"prior_{col}", F.coalesce(last_insert, F.col(f"__base_{col}")))
    eligible = eligible.withColumn(
        "reason",
        F.when(F.col("accepted"), F.lit(None).cast("string"))
        .when(F.col("op") == "insert", F.lit("key already present"))
        .otherwise(F.lit("key not present")),
    )
    ineligible = c.where(~F.col("__eligible")).select(
        *changes.columns,
        F.lit(False).alias("accepted"),
        F.when(F.col(key).isNull(), F.lit("null key"))
        .when(F.col("op").isin("insert", "delete"), F.lit("unknown parent"))
        .otherwise(F.lit("unknown operation"))
        .alias("reason"),
        *[F.lit(None).cast(base.schema[col].dataType).alias(f"prior_{col}") for col in payload],
    )
    cols = [*changes.columns, "accepted", "reason", *[f"prior_{col}" for col in payload]]
    return eligible.select(*cols).unionByName(ineligible.select(*cols))


def next_rows(base: DataFrame, decided: DataFrame, key: str, inserted: Sequence[Column]) -> DataFrame:
    """Rows present after the applied changes: untouched base rows plus surviving inserts.

    A key's last applied change decides: an insert gives the inserted row, a
    delete removes the key.
    """
    applied = decided.where("accepted")
    last = applied.groupBy(key).agg(F.max_by(F.struct(*applied.columns), "change_id").alias("__last"))
    survivors = last.where(F.col("__last.op") == "insert").select(F.col("__last.*"))
    kept = base.join(last.select(key), key, "left_anti").withColumn("origin", F.lit("base"))
    added = survivors.select(*inserted).withColumn("origin", F.lit("inserted"))
    return kept.unionByName(added)


def decide_file_changes(cat: Catalog, changes: DataFrame) -> DataFrame:
    """File inserts and deletes of the change feed with their acceptance."""
    files = cat.files.select("file_id", "ds_id", F.col("size_bytes").alias("size_in_bytes"))
    known = cat.dataset_facts.select(F.col("ds_id").alias("__known_ds")).distinct()
    feed = feed_rows(changes, "files")
    feed = feed.join(known, feed["ds_id"] == known["__known_ds"], "left")
    decided = accept_changes(
        feed, "file_id", files, ["ds_id", "size_in_bytes"], insert_ok=F.col("__known_ds").isNotNull()
    )
    return decided.drop("__known_ds")


def file_changes_applied(cat: Catalog, decided: DataFrame) -> DataFrame:
    """The files present after the feed: (file_id, ds_id, size_bytes, origin)."""
    files = cat.files.select("file_id", "ds_id", "size_bytes")
    return next_rows(
        files,
        decided,
        "file_id",
        [F.col("file_id"), F.col("ds_id"), F.col("size_in_bytes").alias("size_bytes")],
    )


def file_count_deltas(decided: DataFrame) -> DataFrame:
    """Signed file-count change per dataset: +1 per applied insert, -1 per applied delete."""
    applied = decided.where("accepted")
    owner = F.when(F.col("op") == "insert", F.col("ds_id")).otherwise(F.col("prior_ds_id"))
    sign = F.when(F.col("op") == "insert", F.lit(1)).otherwise(F.lit(-1))
    return applied.groupBy(owner.alias("ds_id")).agg(F.sum(sign).alias("delta"))


def bump(stored: Column, delta: Column) -> Column:
    """A counter after a change: NULL counts as 0 once touched; untouched values stay."""
    return F.when(delta.isNull(), stored).otherwise(F.coalesce(stored, F.lit(0)) + delta).cast("bigint")


def dataset_file_counts_after_changes(cat: Catalog, decided_files: DataFrame) -> DataFrame:
    """Each dataset's stored file count moved by the applied file changes."""
    deltas = file_count_deltas(decided_files)
    return cat.datasets.select("ds_id", "n_files").join(deltas, "ds_id", "left").select(
        "ds_id", bump(F.col("n_files"), F.col("delta")).alias("n_files")
    )


def decide_dataset_changes(cat: Catalog, changes: DataFrame) -> DataFrame:
    """Dataset inserts and deletes with their acceptance; inserts need a known collection."""
    base = cat.datasets_in_collections.select("ds_id", F.col("col_identifier").alias("collection_alias"))
    known = cat.harvest.collection_items.select(F.col("identifier").alias("__known_col")).distinct()
    feed = feed_rows(changes, "dataset")
    feed = feed.join(known, feed["collection_alias"] == known["__known_col"], "left")
    decided = accept_changes(
        feed, "ds_id", base, ["collection_alias"], insert_ok=F.col("__known_col").isNotNull()
    )
    return decided.drop("__known_col")


def dataset_changes_applied(cat: Catalog, decided: DataFrame) -> DataFrame:
    """The datasets present after the feed; inserted ones have only their id and collection."""
    columns = ("ds_id", "collection", "title", "description", "url", "pub_date", "license_name")
    base = cat.datasets.select(*columns)
    unknown = [F.lit(None).cast(base.schema[c].dataType).alias(c) for c in columns[2:]]
    return next_rows(base, decided, "ds_id", [F.col("ds_id"), F.col("collection_alias").alias("collection"), *unknown])


FUND_KEY = ("ds_id", "grant_number", "agency")


def decide_fund_changes(cat: Catalog, changes: DataFrame) -> DataFrame:
    """Funding inserts and deletes with ``accepted`` and ``reason``.

    A delete takes all rows of its key, so it finds one exactly when the key was inserted since the delete
    before it, or when it is the key's first delete and the catalog has the grant.
    """
    feed = feed_rows(changes, "funds").select(
        "change_id",
        "op",
        "ds_id",
        blank_to_null(F.col("grant_number")).alias("grant_number"),
        recode_by_rules(blank_to_null(F.col("agency_name"))).alias("agency"),
        "amount",
    )
    datasets = cat.dataset_facts.select(F.col("ds_id").alias("__ds")).distinct()
    agencies = cat.funding_agencies.select(F.col("agency").alias("__agency"), F.lit(True).alias("__funds"))
    grants = cat.grants.select(*(F.col(c).alias(f"__{c}") for c in FUND_KEY)).distinct().withColumn("__held", F.lit(True))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in FUND_KEY]
    known = (
        feed.join(datasets, F.col("ds_id") == F.col("__ds"), "left")
        .join(agencies, F.col("agency").eqNullSafe(F.col("__agency")), "left")
        .withColumn("parents", F.col("__ds").isNotNull() & F.col("__funds").isNotNull())
        .drop("__ds", "__agency", "__funds")
        .join(grants, same[0] & same[1] & same[2], "left")
    )
    before = Window.partitionBy(*FUND_KEY).orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    inserted = (F.col("op") == "insert") & F.col("parents")
    last_insert = F.max(F.when(inserted, F.col("change_id"))).over(before)
    last_delete = F.max(F.when(F.col("op") == "delete", F.col("change_id"))).over(before)
    present = F.when(last_delete.isNull(), F.col("__held").isNotNull() | last_insert.isNotNull()).otherwise(
        F.coalesce(last_insert > last_delete, F.lit(False))
    )
    decided = known.withColumn("accepted", F.when(F.col("op") == "insert", F.col("parents")).otherwise((F.col("op") == "delete") & present))
    reason = (
        F.when(F.col("accepted"), F.lit(None).cast("string"))
        .when(F.col("op") == "insert", F.lit("unknown parent"))
        .when(F.col("op") == "delete", F.lit("key not present"))
        .otherwise(F.lit("unknown operation"))
    )
    return decided.select("change_id", "op", *FUND_KEY, "amount", "accepted", reason.alias("reason"))


def funds_changes_applied(cat: Catalog, decided: DataFrame) -> DataFrame:
    """The funding rows present after the feed: those that no later delete of their key has removed."""
    columns = ("ds_id", "grant_number", "agency", "amount", "origin", "change_id")
    base = cat.grants.select(*FUND_KEY).withColumns(
        {"amount": F.lit(None).cast("decimal(18,2)"), "origin": F.lit("base"), "change_id": F.lit(None).cast("bigint")}
    )
    added = decided.where("accepted AND op = 'insert'").withColumn("origin", F.lit("inserted")).select(*columns)
    deletes = decided.where("op = 'delete'").groupBy(*(F.col(c).alias(f"__{c}") for c in FUND_KEY)).agg(F.max("change_id").alias("__deleted"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in FUND_KEY]
    return (
        base.unionByName(added)
        .join(deletes, same[0] & same[1] & same[2], "left")
        .where("__deleted IS NULL OR change_id > __deleted")
        .select(*columns[:-1])
    )


def collection_counts_after_changes(
    cat: Catalog, decided_datasets: DataFrame, decided_files: DataFrame
) -> DataFrame:
    """Collection dataset and file counts moved by the applied dataset and file changes."""
    applied = decided_datasets.where("accepted")
    owner = F.when(F.col("op") == "insert", F.col("collection_alias")).otherwise(F.col("prior_collection_alias"))
    sign = F.when(F.col("op") == "insert", F.lit(1)).otherwise(F.lit(-1))
    ds_deltas = applied.groupBy(owner.alias("identifier")).agg(F.sum(sign).alias("ds_delta"))
    file_deltas = (
        file_count_deltas(decided_files)
        .join(cat.datasets_in_collections.select("ds_id", "col_identifier"), "ds_id")
        .groupBy(F.col("col_identifier").alias("identifier"))
        .agg(F.sum("delta").alias("file_delta"))
    )
    return (
        cat.collections.select("identifier", "n_datasets", "n_files")
        .join(ds_deltas, "identifier", "left")
        .join(file_deltas, "identifier", "left")
        .select(
            "identifier",
            bump(F.col("n_datasets"), F.col("ds_delta")).alias("n_datasets"),
            bump(F.col("n_files"), F.col("file_delta")).alias("n_files"),
        )
    )


def decide_fund_inserts(cat: Catalog, changes: DataFrame) -> DataFrame:
    """Funding inserts with the agency recoded; an agency absent from the catalog is rejected.

    Deletes are ignored: they never change a total.
    """
    agencies = cat.funding_agencies.select(F.col("agency").alias("__known"))
    feed = feed_rows(changes, "funds").where(F.col("op") == "insert")
    feed = feed.withColumn("agency", recode_by_rules(blank_to_null(F.col("agency_name"))))
    joined = feed.join(agencies, feed["agency"].eqNullSafe(agencies["__known"]), "left_semi")
    rejected = feed.join(agencies, feed["agency"].eqNullSafe(agencies["__known"]), "left_anti")
    return joined.withColumn("accepted", F.lit(True)).withColumn(
        "reason", F.lit(None).cast("string")
    ).unionByName(
        rejected.withColumn("accepted", F.lit(False)).withColumn("reason", F.lit("unknown agency"))
    )


def agency_totals_after_changes(cat: Catalog, decided_funds: DataFrame) -> DataFrame:
    """Per agency (NULL included): the summed amounts of its applied funding inserts, 0 when none."""
    sums = (
        decided_funds.where("accepted")
        .groupBy(F.col("agency").alias("__agency"))
        .agg(F.sum("amount").alias("__sum"))
    )
    agencies = cat.funding_agencies.select("agency")
    return agencies.join(sums, agencies["agency"].eqNullSafe(sums["__agency"]), "left").select(
        "agency", F.coalesce(F.col("__sum"), F.lit(0)).cast("decimal(38,2)").alias("total_amount")
    )


def quarantine_empty_files(files: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The empty-files table after copying files with size_bytes <= 0 into it.

    Files already held are not copied again, so a rerun changes nothing; the
    files table itself is left as it is.
    """
    empty = files.where(F.col("size_bytes") <= 0)
    if stored is None:
        return empty
    return stored.unionByName(empty.join(stored.select("file_id"), "file_id", "left_anti"))


def keyword_counts(keywords: DataFrame, ds_ids: DataFrame | None, stored: DataFrame | None) -> DataFrame:
    """Upsert catalog-wide dataset counts of the keywords used by the selected datasets.

    Keywords of other datasets keep their stored counts untouched.
    """
    counts = keywords.groupBy("keyword").agg(F.count(F.lit(1)).alias("count_of"))
    chosen = keywords if ds_ids is None else keywords.join(ds_ids.select("ds_id"), "ds_id", "left_semi")
    fresh = counts.join(chosen.select("keyword").distinct(), "keyword", "left_semi")
    if stored is None:
        return fresh
    return stored.join(fresh.select("keyword"), "keyword", "left_anti").unionByName(fresh)


def merge_keyword_aliases(keywords: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rewrite aliased keywords to their preferred spelling, one step, per dataset, no duplicates."""
    a = aliases.select(F.col("alias"), F.col("keyword").alias("__preferred"))
    return (
        keywords.join(a, keywords["keyword"] == a["alias"], "left")
        .select("ds_id", F.coalesce("__preferred", "keyword").alias("keyword"))
        .distinct()
    )


def sanitized_descriptions(dataset_items: DataFrame) -> DataFrame:
    """Each dataset's description cleaned for export."""
    return first_dataset_items(dataset_items).select(
        F.col("global_id").alias("ds_id"), sanitize_text("description").alias("clean")
    )
