"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

A stream run to the end of its input must leave the same totals as the batch
upkeep jobs over the whole input, so these statements wrap the batch ones.
"""

from vellum.plans.upkeep_sql import (
    AGENCY_TOTALS_AFTER_CHANGES_SQL,
    COLLECTION_COUNTS_AFTER_CHANGES_SQL,
    DATASET_FILE_COUNTS_AFTER_CHANGES_SQL,
    UNIQUE_DOWNLOADERS_SQL,
)

DOWNLOAD_COUNTS_STREAM_SQL = f"SELECT ds_id, downloads FROM ({UNIQUE_DOWNLOADERS_SQL}) AS u"

COUNTERS_STREAM_SQL = f"""
SELECT 'n_files' AS counter, ds_id AS owner, CAST(n_files AS DECIMAL(38,2)) AS value
FROM ({DATASET_FILE_COUNTS_AFTER_CHANGES_SQL}) AS d
UNION ALL
SELECT 'n_datasets', identifier, CAST(n_datasets AS DECIMAL(38,2))
FROM ({COLLECTION_COUNTS_AFTER_CHANGES_SQL}) AS c
UNION ALL
SELECT 'n_files', identifier, CAST(n_files AS DECIMAL(38,2))
FROM ({COLLECTION_COUNTS_AFTER_CHANGES_SQL}) AS c
UNION ALL
SELECT 'total_amount', agency, CAST(total_amount AS DECIMAL(38,2))
FROM ({AGENCY_TOTALS_AFTER_CHANGES_SQL}) AS a
"""
