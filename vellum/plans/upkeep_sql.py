"""Reference SQL (DuckDB dialect) for quality checks, usage metrics, accounts and upkeep jobs.

Like ``catalog_sql``, each constant runs over the raw tables registered as
views under their own names and states what the matching job returns.
"""

from __future__ import annotations

from vellum.plans.catalog_sql import (
    _BRIDGES,
    _COLLECTIONS,
    _DATASETS,
    _EVENTS,
    _FILES,
    _GRANTS,
    _PUBLICATIONS,
    _SOFTWARE,
    _with,
)
from vellum.schemas import ALLOWED_FILE_TYPES, ALLOWED_SUBJECTS, CATALOG_WIDTHS, RAW_KEYS


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value,
       CASE WHEN {k} IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS rows
FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"""
    for t, k in RAW_KEYS.items()
)

_REFERENCES = (
    ("file_items.dataset_persistent_id", "file_items", "dataset_persistent_id", "SELECT global_id FROM dataset_items"),
    ("dataset_items.parent_alias", "dataset_items", "parent_alias", "SELECT identifier FROM collection_items"),
    ("native_docs.dataset_persistent_id", "native_docs", "dataset_persistent_id", "SELECT global_id FROM dataset_items"),
    ("download_metrics.id", "download_metrics", "id", "SELECT TRY_CAST(file_id AS BIGINT) FROM file_items"),
    ("download_events.file_id", "download_events", "file_id", "SELECT file_id FROM file_items"),
    ("download_events.dataset_persistent_id", "download_events", "dataset_persistent_id", "SELECT global_id FROM dataset_items"),
    ("download_events.u_id", "download_events", "u_id", "SELECT u_id FROM accounts"),
    ("login_attempts.u_id", "login_attempts", "u_id", "SELECT u_id FROM accounts"),
)

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ref}' AS reference, CAST({col} AS VARCHAR) AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM {child} WHERE {col} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({parent}) p(v) WHERE p.v = {child}.{col})
GROUP BY {col}"""
    for ref, child, col, parent in _REFERENCES
)

DOMAIN_VIOLATIONS_SQL = f"""
SELECT 'subjects' AS column_name, s AS value, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT unnest(subjects) AS s FROM dataset_items)
WHERE s IS NOT NULL AND s NOT IN ({_quoted(ALLOWED_SUBJECTS)}) GROUP BY s
UNION ALL
SELECT 'file_type', file_type, CAST(count(*) AS BIGINT)
FROM file_items WHERE file_type IS NOT NULL AND file_type NOT IN ({_quoted(ALLOWED_FILE_TYPES)}) GROUP BY file_type
"""

_CATALOG = (_FILES, _DATASETS, _COLLECTIONS, _BRIDGES, _PUBLICATIONS, _GRANTS, _SOFTWARE)

_TABLE_SQL = {
    "files_table": "files_table",
    "datasets_table": "datasets_table",
    "collections_table": "collections_table",
    "publications_table": "publications_table",
    "keywords_table": "keywords_table",
    "subjects_table": "subjects_table",
    "grants_table": "grants_table",
    "software_table": "(SELECT language AS name FROM software_mentions WHERE language IS NOT NULL)",
    "analyzes_table": "analyzes_table",
}

LENGTH_VIOLATIONS_SQL = _with(*_CATALOG) + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       CAST(count(*) FILTER (WHERE length({c}) > {w}) AS BIGINT) AS violations,
       CAST(max(length({c})) AS INTEGER) AS max_chars
FROM {_TABLE_SQL[t]} HAVING count(*) FILTER (WHERE length({c}) > {w}) > 0"""
    for t, widths in CATALOG_WIDTHS.items()
    for c, w in widths.items()
)

_RAW_STRING_COLUMNS = {
    "collection_items": ("identifier", "name", "type", "url", "description", "published_at"),
    "dataset_items": (
        "global_id", "name", "type", "url", "description", "published_at",
        "parent_alias", "parent_name", "storage_identifier",
    ),
    "file_items": (
        "file_id", "name", "type", "url", "description", "published_at", "file_type", "file_content_type",
        "md5", "unf", "file_persistent_id", "dataset_name", "dataset_persistent_id", "dataset_citation",
    ),
    "native_docs": ("dataset_persistent_id", "persistent_url"),
    "download_metrics": ("pid",),
}

LENGTH_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(max(length({c})) AS INTEGER) AS max_chars FROM {t}"
    for t, cols in _RAW_STRING_COLUMNS.items()
    for c in cols
)

CATALOG_TOTALS_SQL = _with(_FILES, _DATASETS, _EVENTS) + """
SELECT 'files' AS metric, 'all' AS period, CAST(count(*) AS BIGINT) AS value FROM files_table
UNION ALL SELECT 'files', 'recent', CAST(count(*) FILTER (WHERE CAST(pub_date AS TIMESTAMP) > TIMESTAMP '2026-12-01 00:00:00'
  AND CAST(pub_date AS TIMESTAMP) <= TIMESTAMP '2026-12-31 00:00:00') AS BIGINT) FROM files_table
UNION ALL SELECT 'datasets', 'all', CAST(count(*) AS BIGINT) FROM datasets_table
UNION ALL SELECT 'datasets', 'recent', CAST(count(*) FILTER (WHERE CAST(pub_date AS TIMESTAMP) > TIMESTAMP '2026-12-01 00:00:00'
  AND CAST(pub_date AS TIMESTAMP) <= TIMESTAMP '2026-12-31 00:00:00') AS BIGINT) FROM datasets_table
UNION ALL SELECT 'downloads', 'all', CAST(count(*) AS BIGINT) FROM events
UNION ALL SELECT 'downloads', 'recent', CAST(count(*) FILTER (WHERE event_time > TIMESTAMP '2026-12-01 00:00:00'
  AND event_time <= TIMESTAMP '2026-12-31 00:00:00') AS BIGINT) FROM events
"""

DATASETS_BY_SUBJECT_SQL = _with(_BRIDGES) + """
SELECT subject, CAST(count(DISTINCT ds_id) AS BIGINT) AS dataset_count FROM subjects_table GROUP BY subject
"""

MONTHLY_DOWNLOADS_SQL = _with(_EVENTS) + """
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, kind, CAST(count(*) AS BIGINT) AS downloads
FROM events GROUP BY 1, 2
"""

MONTHLY_FILE_DOWNLOADS_SQL = _with(_EVENTS) + """
SELECT file_id, CAST(date_trunc('month', event_time) AS DATE) AS month, CAST(count(*) AS BIGINT) AS downloads
FROM events WHERE kind = 'file' GROUP BY 1, 2
"""

UNIQUE_DOWNLOADERS_SQL = _with(_EVENTS) + """
SELECT dataset_persistent_id AS ds_id, CAST(count(DISTINCT u_id) AS BIGINT) AS users,
       CAST(count(*) AS BIGINT) AS downloads
FROM events GROUP BY 1
"""

FILE_DOWNLOAD_COUNTS_SQL = _with(_EVENTS) + """
SELECT file_id, CAST(count(*) AS BIGINT) AS downloads, max(event_time) AS last_download
FROM events WHERE kind = 'file' AND file_id IS NOT NULL GROUP BY 1
"""

COLLECTION_TREE_SQL = _with(_FILES, _DATASETS, _COLLECTIONS) + """
SELECT c.identifier, CASE WHEN c.identifier = 'root' THEN NULL ELSE 'root' END AS parent,
       coalesce((SELECT list(d.ds_id ORDER BY d.ds_id) FROM dataset_collection d
                 WHERE d.col_identifier = c.identifier), []::VARCHAR[]) AS datasets
FROM collections_table c
"""

METRICS_RECONCILIATION_SQL = """
SELECT m.id, CASE WHEN EXISTS (SELECT 1 FROM file_items f WHERE TRY_CAST(f.file_id AS BIGINT) = m.id)
                  THEN 'matched' ELSE 'orphan' END AS status,
       CAST(m.metric_rows AS BIGINT) AS metric_rows, CAST(d.total AS BIGINT) AS total_count
FROM (SELECT id, count(*) AS metric_rows FROM download_metrics GROUP BY id) m
JOIN (SELECT id, sum("count") AS total FROM (SELECT DISTINCT * FROM download_metrics) GROUP BY id) d ON d.id = m.id
"""

NATIVE_FILE_DOWNLOADS_SQL = """
SELECT ds_id, CAST(pos - 1 AS INTEGER) AS position, f.label AS label, f.download_count AS download_count
FROM (SELECT dataset_persistent_id AS ds_id, unnest(files) AS f, generate_subscripts(files, 1) AS pos
      FROM native_docs)
"""

FILE_DOWNLOAD_TABLE_SQL = _with(_EVENTS) + """
SELECT DISTINCT file_id, u_id, event_time AS timestamp
FROM events
WHERE kind = 'file' AND u_id IN (SELECT u_id FROM accounts) AND file_id IN (SELECT file_id FROM file_items)
"""

DATASET_DOWNLOAD_TABLE_SQL = _with(_EVENTS) + """
SELECT DISTINCT dataset_persistent_id AS ds_id, u_id, event_time AS timestamp
FROM events
WHERE kind = 'dataset' AND u_id IN (SELECT u_id FROM accounts)
  AND dataset_persistent_id IN (SELECT global_id FROM dataset_items)
"""

UNREGISTERED_ACCOUNTS_SQL = "SELECT u_id, email FROM accounts WHERE NOT registered"

HASHED_SECRETS_SQL = """
SELECT u_id, display_name AS name, upper(sha256(rtrim(secret, ' '))) AS pw_hash FROM accounts WHERE registered
"""

LOGIN_AUDIT_SQL = """
SELECT l.attempt_id, l.u_id,
       CASE WHEN a.u_id IS NOT NULL AND l.typed_secret IS NOT NULL
                 AND sha256(rtrim(l.typed_secret, ' ')) = sha256(rtrim(a.secret, ' ')) THEN 1 ELSE 0 END AS ok
FROM login_attempts l LEFT JOIN (SELECT * FROM accounts WHERE registered) a ON a.u_id = l.u_id
"""

_FILE_DECISIONS = """
file_feed AS (
  SELECT DISTINCT * FROM catalog_changes WHERE table_name = 'files'),
file_base AS (SELECT file_id, ds_id, size_bytes FROM files_table),
file_eligible AS (
  SELECT c.*, b.file_id IS NOT NULL AS in_base, b.ds_id AS base_ds
  FROM file_feed c LEFT JOIN file_base b ON b.file_id = c.file_id
  WHERE c.file_id IS NOT NULL
    AND (c.op = 'delete' OR (c.op = 'insert' AND c.ds_id IN (SELECT ds_id FROM datasets_table)))),
file_steps AS (
  SELECT *, CASE WHEN lag(op) OVER w IS NULL THEN in_base ELSE lag(op) OVER w = 'insert' END AS present_before
  FROM file_eligible WINDOW w AS (PARTITION BY file_id ORDER BY change_id)),
file_decided AS (
  SELECT *, (op = 'insert' AND NOT present_before) OR (op = 'delete' AND present_before) AS accepted
  FROM file_steps),
file_owner AS (
  SELECT *, coalesce(last(CASE WHEN accepted AND op = 'insert' THEN ds_id END IGNORE NULLS) OVER (
                PARTITION BY file_id ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
              base_ds) AS prior_ds
  FROM file_decided),
file_deltas AS (
  SELECT CASE WHEN op = 'insert' THEN ds_id ELSE prior_ds END AS ds_id,
         sum(CASE WHEN op = 'insert' THEN 1 ELSE -1 END) AS delta
  FROM file_owner WHERE accepted GROUP BY 1)"""

FILE_CHANGES_APPLIED_SQL = _with(_FILES, _DATASETS, _FILE_DECISIONS) + """
, last_applied AS (
  SELECT file_id, arg_max(op, change_id) AS op, arg_max(ds_id, change_id) AS ds_id,
         arg_max(size_in_bytes, change_id) AS size_bytes
  FROM file_decided WHERE accepted GROUP BY file_id)
SELECT file_id, ds_id, size_bytes, 'base' AS origin FROM file_base
WHERE file_id NOT IN (SELECT file_id FROM last_applied)
UNION ALL
SELECT file_id, ds_id, size_bytes, 'inserted' FROM last_applied WHERE op = 'insert'
"""

DATASET_FILE_COUNTS_AFTER_CHANGES_SQL = _with(_FILES, _DATASETS, _FILE_DECISIONS) + """
SELECT d.ds_id, CAST(CASE WHEN f.delta IS NULL THEN d.n_files ELSE coalesce(d.n_files, 0) + f.delta END AS BIGINT) AS n_files
FROM datasets_table d LEFT JOIN file_deltas f ON f.ds_id = d.ds_id
"""

COLLECTION_COUNTS_AFTER_CHANGES_SQL = _with(_FILES, _DATASETS, _COLLECTIONS, _FILE_DECISIONS) + """
, ds_feed AS (SELECT DISTINCT * FROM catalog_changes WHERE table_name = 'dataset'),
ds_eligible AS (
  SELECT c.*, b.ds_id IS NOT NULL AS in_base, b.col_identifier AS base_col
  FROM ds_feed c LEFT JOIN dataset_collection b ON b.ds_id = c.ds_id
  WHERE c.ds_id IS NOT NULL
    AND (c.op = 'delete' OR (c.op = 'insert' AND c.collection_alias IN (SELECT identifier FROM collection_items)))),
ds_steps AS (
  SELECT *, CASE WHEN lag(op) OVER w IS NULL THEN in_base ELSE lag(op) OVER w = 'insert' END AS present_before
  FROM ds_eligible WINDOW w AS (PARTITION BY ds_id ORDER BY change_id)),
ds_decided AS (
  SELECT *, (op = 'insert' AND NOT present_before) OR (op = 'delete' AND present_before) AS accepted FROM ds_steps),
ds_owner AS (
  SELECT *, coalesce(last(CASE WHEN accepted AND op = 'insert' THEN collection_alias END IGNORE NULLS) OVER (
                PARTITION BY ds_id ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
              base_col) AS prior_col
  FROM ds_decided),
ds_deltas AS (
  SELECT CASE WHEN op = 'insert' THEN collection_alias ELSE prior_col END AS identifier,
         sum(CASE WHEN op = 'insert' THEN 1 ELSE -1 END) AS delta
  FROM ds_owner WHERE accepted GROUP BY 1),
col_file_deltas AS (
  SELECT dc.col_identifier AS identifier, sum(f.delta) AS delta
  FROM file_deltas f JOIN dataset_collection dc ON dc.ds_id = f.ds_id GROUP BY 1)
SELECT c.identifier,
       CAST(CASE WHEN d.delta IS NULL THEN c.n_datasets ELSE coalesce(c.n_datasets, 0) + d.delta END AS BIGINT) AS n_datasets,
       CAST(CASE WHEN f.delta IS NULL THEN c.n_files ELSE coalesce(c.n_files, 0) + f.delta END AS BIGINT) AS n_files
FROM collections_table c
LEFT JOIN ds_deltas d ON d.identifier = c.identifier
LEFT JOIN col_file_deltas f ON f.identifier = c.identifier
"""

AGENCY_TOTALS_AFTER_CHANGES_SQL = _with(_GRANTS) + """
, agencies AS (SELECT DISTINCT agency FROM grants_table),
fund_inserts AS (
  SELECT amount, CASE
           WHEN regexp_matches(a, 'National Science.*Foundation') THEN 'National Science Foundation'
           WHEN regexp_matches(a, 'Agency for.*Development') THEN 'U.S. Agency for International Development'
           WHEN regexp_matches(a, 'Institute.*of Health') THEN 'National Institutes of Health'
           WHEN regexp_matches(a, 'Institute on Aging') THEN 'National Institute on Aging'
           WHEN regexp_matches(a, 'health.*Management') THEN 'National Institute of Healthcare Management'
           WHEN regexp_matches(a, 'Heart Association') THEN 'National Heart Association'
           ELSE a END AS agency
  FROM (SELECT amount, nullif(agency_name, '') AS a
        FROM (SELECT DISTINCT * FROM catalog_changes WHERE table_name = 'funds' AND op = 'insert')))
SELECT g.agency, CAST(coalesce((SELECT sum(f.amount) FROM fund_inserts f WHERE f.agency IS NOT DISTINCT FROM g.agency), 0)
                      AS DECIMAL(38,2)) AS total_amount
FROM agencies g
"""

EMPTY_FILES_QUARANTINE_SQL = _with(_FILES) + "SELECT * FROM files_table WHERE size_bytes <= 0"

KEYWORD_COUNTS_SQL = _with(_BRIDGES) + """
SELECT keyword, CAST(count(*) AS BIGINT) AS count_of FROM keywords_table GROUP BY keyword
"""

KEYWORD_ALIAS_MERGE_SQL = _with(_BRIDGES) + """
SELECT DISTINCT k.ds_id, coalesce(a.keyword, k.keyword) AS keyword
FROM keywords_table k LEFT JOIN keyword_aliases a ON a.alias = k.keyword
"""

SANITIZED_DESCRIPTIONS_SQL = """
WITH first_item AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY global_id ORDER BY page_start, item_pos) AS rn
    FROM dataset_items) WHERE rn = 1),
cut AS (SELECT global_id, substring(description, 1, 750) AS d FROM first_item),
red AS (SELECT global_id, CASE WHEN contains(d, 'Posterior') THEN 'Posterior nonsense' ELSE d END AS d FROM cut),
trimmed AS (SELECT global_id, regexp_replace(d, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS d FROM red)
SELECT global_id AS ds_id, nullif(replace(replace(d, '&', 'and'), chr(10), ''), '') AS clean FROM trimmed
"""

_SEARCH_TERMS = ("soil", "Posterior", "&", "%", "O'Donnell")

_SEARCH_TABLES = {
    "files_table": ("files_table", ("file_id", "ds_id", "title", "filetype", "description", "persistent_id")),
    "datasets_table": ("datasets_table", ("ds_id", "collection", "title", "description", "url", "license_name")),
    "collections_table": ("collections_table", ("identifier", "title")),
    "subjects_table": ("subjects_table", ("ds_id", "subject")),
    "keywords_table": ("keywords_table", ("ds_id", "keyword")),
    "publications_table": ("publications_table", ("citation", "ds_id", "url")),
    "licenses_table": (
        "(SELECT license.name AS name, license.uri AS uri FROM native_docs WHERE license IS NOT NULL GROUP BY 1, 2)",
        ("name", "uri"),
    ),
    "grants_table": ("grants_table", ("ds_id", "grant_number", "raw_agency", "agency")),
    "software_table": ("(SELECT DISTINCT language AS name FROM software_mentions WHERE language IS NOT NULL)", ("name",)),
    "analyzes_table": ("analyzes_table", ("language", "ds_id", "title", "description", "repo_url")),
}

CATALOG_TERM_SEARCH_SQL = _with(*_CATALOG) + "\nUNION ALL\n".join(
    f"""SELECT '{term.replace("'", "''")}' AS term, '{t}' AS table_name, '{c}' AS column_name,
       CAST(count(*) AS BIGINT) AS match_count
FROM {src} WHERE contains({c}, '{term.replace("'", "''")}') HAVING count(*) > 0"""
    for term in _SEARCH_TERMS
    for t, (src, cols) in _SEARCH_TABLES.items()
    for c in cols
)

COLLECTION_DOWNLOAD_RANKING_SQL = _with(_FILES, _DATASETS, _COLLECTIONS, _EVENTS) + """
, per AS (
  SELECT CAST(date_trunc('month', e.event_time) AS DATE) AS month, dc.col_identifier AS identifier,
         CAST(count(*) AS BIGINT) AS downloads, CAST(count(DISTINCT e.u_id) AS BIGINT) AS users
  FROM events e JOIN dataset_collection dc ON dc.ds_id = e.dataset_persistent_id
  GROUP BY 1, 2)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY downloads DESC, identifier) AS INTEGER) AS rank,
       identifier, downloads, users
FROM per
"""

# Requests and sessions per dataset and month, double clicks left out.
USAGE_REPORT_SQL = """
WITH once AS (
  SELECT * FROM download_events
  QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY arrived_at, event_time, dataset_persistent_id, kind, file_id NULLS FIRST, u_id NULLS FIRST, source) = 1
), requests AS (
  SELECT *, lead(event_time) OVER (
    PARTITION BY u_id, kind, dataset_persistent_id, file_id ORDER BY event_time, event_id) AS next_time
  FROM once
)
SELECT dataset_persistent_id AS ds_id, CAST(date_trunc('month', event_time) AS DATE) AS month, count(*) AS requests,
  count(DISTINCT CASE WHEN u_id IS NULL THEN 'event ' || event_id ELSE u_id || ' at ' || date_trunc('hour', event_time) END)
    AS unique_requests
FROM requests
WHERE u_id IS NULL OR next_time IS NULL OR next_time - event_time > INTERVAL 30 SECOND
GROUP BY ALL
"""
