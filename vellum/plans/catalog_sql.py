"""Reference SQL (DuckDB dialect) for the catalog tables and reports.

Each constant states, over the raw tables registered as views under their own
names, what the matching Spark job returns. The test suite runs both and
compares them; the Spark jobs never use this text.
"""

from __future__ import annotations

# Building blocks shared by the statements below, as common table expressions.

_FILES = """
first_file AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY page_start, item_pos) AS rn
    FROM file_items) WHERE rn = 1),
metric_per_id AS (
  SELECT id, sum("count") AS downloads, min(pid) AS pid
  FROM (SELECT DISTINCT id, pid, "count" FROM download_metrics) GROUP BY id),
files_table AS (
  SELECT f.file_id, f.dataset_persistent_id AS ds_id, f.name AS title, f.file_type AS filetype,
         f.description, f.size_in_bytes AS size_bytes,
         CAST(CAST(sign(f.size_in_bytes) * ((abs(f.size_in_bytes) + 50) // 100) AS DECIMAL(20,0))
              * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(20,1)) AS size_kb,
         CAST(timezone('UTC', TRY_CAST(f.published_at AS TIMESTAMPTZ)) AS DATE) AS pub_date,
         CAST(coalesce(m.downloads, 0) AS BIGINT) AS downloads,
         coalesce(m.pid, f.file_persistent_id) AS persistent_id
  FROM first_file f LEFT JOIN metric_per_id m ON TRY_CAST(f.file_id AS BIGINT) = m.id)"""

_DATASETS = """
first_dataset AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY global_id ORDER BY page_start, item_pos) AS rn
    FROM dataset_items) WHERE rn = 1),
file_downloads AS (
  SELECT ds_id, CAST(sum(downloads) AS BIGINT) AS file_downloads FROM files_table GROUP BY ds_id),
datasets_table AS (
  SELECT d.global_id AS ds_id, d.parent_alias AS collection, d.name AS title, d.description, d.url,
         CAST(timezone('UTC', TRY_CAST(d.published_at AS TIMESTAMPTZ)) AS DATE) AS pub_date,
         n.license.name AS license_name, CAST(len(n.files) AS BIGINT) AS n_files, fd.file_downloads
  FROM first_dataset d
  LEFT JOIN native_docs n ON n.dataset_persistent_id = d.global_id
  LEFT JOIN file_downloads fd ON fd.ds_id = d.global_id)"""

_COLLECTIONS = """
dataset_collection AS (
  SELECT d.*, coalesce(c.identifier, 'root') AS col_identifier
  FROM datasets_table d LEFT JOIN collection_items c ON c.identifier = d.collection),
collections_table AS (
  SELECT c.identifier, c.title, c.pub_date, r.n_datasets, r.n_files, r.file_downloads
  FROM (SELECT identifier, name AS title,
               CAST(timezone('UTC', TRY_CAST(published_at AS TIMESTAMPTZ)) AS DATE) AS pub_date
        FROM collection_items
        UNION ALL SELECT 'root', NULL, NULL) c
  LEFT JOIN (SELECT col_identifier, CAST(count(*) AS BIGINT) AS n_datasets,
                    CAST(sum(coalesce(n_files, 0)) AS BIGINT) AS n_files,
                    CAST(sum(coalesce(file_downloads, 0)) AS BIGINT) AS file_downloads
             FROM dataset_collection GROUP BY col_identifier) r
    ON r.col_identifier = c.identifier)"""

_BRIDGES = """
subjects_table AS (
  SELECT DISTINCT global_id AS ds_id, s AS subject
  FROM (SELECT global_id, unnest(subjects) AS s FROM dataset_items) WHERE s IS NOT NULL),
keywords_table AS (
  SELECT DISTINCT global_id AS ds_id, k AS keyword
  FROM (SELECT global_id, unnest(keywords) AS k FROM dataset_items) WHERE k IS NOT NULL)"""

_PUBLICATIONS = """
first_item AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY global_id ORDER BY page_start, item_pos) AS rn
    FROM dataset_items) WHERE rn = 1),
pub_mentions AS (
  SELECT global_id, page_start, item_pos, pos, p.citation AS citation, p.url AS url
  FROM (SELECT global_id, page_start, item_pos,
               unnest(publications) AS p, generate_subscripts(publications, 1) AS pos
        FROM first_item)
  WHERE p.citation IS NOT NULL),
publications_table AS (
  SELECT citation,
         arg_min(global_id, (page_start, item_pos, pos)) AS ds_id,
         arg_min(url, (page_start, item_pos, pos)) FILTER (WHERE url IS NOT NULL) AS url
  FROM pub_mentions GROUP BY citation)"""

_GRANTS = """
doc_fields AS (
  SELECT dataset_persistent_id AS ds_id, m, fi
  FROM (SELECT dataset_persistent_id, unnest(metadata_fields) AS m,
               generate_subscripts(metadata_fields, 1) AS fi FROM native_docs)),
grant_elems AS (
  SELECT ds_id, fi, g, gi
  FROM (SELECT ds_id, fi,
               unnest(from_json(m.value, '[{"grantNumberAgency":{"value":"VARCHAR"},"grantNumberValue":{"value":"VARCHAR"}}]')) AS g,
               generate_subscripts(from_json(m.value, '[{"grantNumberAgency":{"value":"VARCHAR"},"grantNumberValue":{"value":"VARCHAR"}}]'), 1) AS gi
        FROM doc_fields WHERE m.block = 'citation' AND m.type_name = 'grantNumber')),
grant_raw AS (
  SELECT ds_id,
         CAST(row_number() OVER (PARTITION BY ds_id ORDER BY fi, gi) - 1 AS INTEGER) AS position,
         nullif(g.grantNumberValue.value, '') AS grant_number,
         nullif(g.grantNumberAgency.value, '') AS raw_agency
  FROM grant_elems),
grants_table AS (
  SELECT ds_id, position, grant_number, raw_agency,
         CASE
           WHEN regexp_matches(raw_agency, 'National Science.*Foundation') THEN 'National Science Foundation'
           WHEN regexp_matches(raw_agency, 'Agency for.*Development') THEN 'U.S. Agency for International Development'
           WHEN regexp_matches(raw_agency, 'Institute.*of Health') THEN 'National Institutes of Health'
           WHEN regexp_matches(raw_agency, 'Institute on Aging') THEN 'National Institute on Aging'
           WHEN regexp_matches(raw_agency, 'health.*Management') THEN 'National Institute of Healthcare Management'
           WHEN regexp_matches(raw_agency, 'Heart Association') THEN 'National Heart Association'
           ELSE raw_agency END AS agency
  FROM grant_raw)"""

_SOFTWARE = """
sw_fields AS (
  SELECT dataset_persistent_id AS ds_id,
         list_filter(metadata_fields, lambda f: f.block = 'software') AS sw
  FROM native_docs
  WHERE len(list_filter(metadata_fields, lambda f: f.block = 'software')) > 0),
sw_values AS (
  SELECT ds_id,
         list_transform(list_filter(sw, lambda f: f.type_name = 'swLanguage'), lambda f: f.value)[1] AS lang_json,
         list_transform(list_filter(sw, lambda f: f.type_name = 'swTitle'), lambda f: f.value)[1] AS title_json,
         list_transform(list_filter(sw, lambda f: f.type_name = 'swDescription'), lambda f: f.value)[1] AS desc_json,
         list_transform(list_filter(sw, lambda f: f.type_name = 'swLicense'), lambda f: f.value)[1] AS lic_json,
         list_transform(list_filter(sw, lambda f: f.type_name = 'swCodeRepositoryLink'), lambda f: f.value)[1] AS repo_json
  FROM sw_fields),
sw_lists AS (
  SELECT ds_id,
         CASE WHEN ltrim(lang_json) LIKE '[%' THEN from_json(lang_json, '["VARCHAR"]')
              ELSE from_json('[' || lang_json || ']', '["VARCHAR"]') END AS langs,
         CASE WHEN ltrim(title_json) LIKE '[%' THEN from_json(title_json, '["VARCHAR"]')
              ELSE from_json('[' || title_json || ']', '["VARCHAR"]') END AS titles,
         CASE WHEN ltrim(desc_json) LIKE '[%' THEN from_json(desc_json, '["VARCHAR"]')
              ELSE from_json('[' || desc_json || ']', '["VARCHAR"]') END AS descs,
         CASE WHEN ltrim(lic_json) LIKE '[%' THEN from_json(lic_json, '["VARCHAR"]')
              ELSE from_json('[' || lic_json || ']', '["VARCHAR"]') END AS lics,
         CASE WHEN ltrim(repo_json) LIKE '[%' THEN from_json(repo_json, '["VARCHAR"]')
              ELSE from_json('[' || repo_json || ']', '["VARCHAR"]') END AS repos
  FROM sw_values),
software_mentions AS (
  SELECT ds_id, unnest(CASE WHEN len(langs) > 0 THEN langs ELSE [NULL::VARCHAR] END) AS language,
         titles[1] AS title, descs[1] AS description, lics[1] AS license_text, repos[1] AS repo_url
  FROM sw_lists),
analyzes_table AS (
  SELECT DISTINCT language, ds_id, title, description, repo_url
  FROM software_mentions WHERE language IS NOT NULL),
sw_license_each AS (
  SELECT ds_id, t, ti,
         CASE WHEN starts_with(t, 'MIT') THEN 2
              WHEN contains(t, 'GPL-3') THEN 1
              WHEN starts_with(t, 'BSD 2') THEN 3
              WHEN starts_with(t, 'BSD 3') THEN 4
              WHEN starts_with(t, 'Other') THEN 5 END AS sw_lic_id
  FROM (SELECT ds_id, unnest(lics) AS t, generate_subscripts(lics, 1) AS ti FROM sw_lists)),
dataset_software_license AS (
  SELECT ds_id, CAST(sw_lic_id AS BIGINT) AS sw_lic_id,
         CASE sw_lic_id WHEN 1 THEN 'GPL-3.0' WHEN 2 THEN 'MIT' WHEN 3 THEN 'BSD 2'
                        WHEN 4 THEN 'BSD 3' ELSE 'Not Specified' END AS name,
         CASE sw_lic_id WHEN 1 THEN 'https://www.gnu.org/licenses/gpl-3.0.html'
                        WHEN 2 THEN 'https://spdx.org/licenses/X11.html'
                        WHEN 3 THEN 'https://www.freebsd.org/copyright/freebsd-license/'
                        WHEN 4 THEN 'https://spdx.org/licenses/BSD-3-Clause.html' END AS url,
         CASE WHEN sw_lic_id = 5 THEN 'F' ELSE 'T' END AS gpl_compatible
  FROM (SELECT ds_id, arg_min(sw_lic_id, ti) AS sw_lic_id FROM sw_license_each
        WHERE sw_lic_id IS NOT NULL GROUP BY ds_id))"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


def _ratio(num: str, den: str, scale: int) -> str:
    p = 10**scale
    return f"(CASE WHEN ({den}) > 0 THEN ((2 * {p} * ({num}) + ({den})) // (2 * ({den}))) / {p}.0 END)"


FILES_TABLE_SQL = _with(_FILES) + "SELECT * FROM files_table"

DATASETS_TABLE_SQL = _with(_FILES, _DATASETS) + "SELECT * FROM datasets_table"

COLLECTIONS_TABLE_SQL = _with(_FILES, _DATASETS, _COLLECTIONS) + "SELECT * FROM collections_table"

SUBJECTS_TABLE_SQL = _with(_BRIDGES) + "SELECT * FROM subjects_table"

KEYWORDS_TABLE_SQL = _with(_BRIDGES) + "SELECT * FROM keywords_table"

PUBLICATIONS_TABLE_SQL = _with(_PUBLICATIONS) + "SELECT * FROM publications_table"

LICENSES_TABLE_SQL = """
SELECT license.name AS name, license.uri AS uri, CAST(count(*) AS BIGINT) AS dataset_count
FROM native_docs WHERE license IS NOT NULL GROUP BY 1, 2
"""

GRANTS_TABLE_SQL = _with(_GRANTS) + "SELECT * FROM grants_table"

FUNDING_AGENCIES_TABLE_SQL = _with(_GRANTS) + """
SELECT agency, CAST(count(*) AS BIGINT) AS grant_count, CAST(count(DISTINCT ds_id) AS BIGINT) AS dataset_count
FROM grants_table GROUP BY agency
"""

FUNDS_TABLE_SQL = _with(_GRANTS) + """
SELECT ds_id, agency, CAST(count(*) AS BIGINT) AS grant_count,
       CAST(count(DISTINCT grant_number) AS BIGINT) AS distinct_numbers
FROM grants_table GROUP BY ds_id, agency
"""

SOFTWARE_MENTIONS_SQL = _with(_SOFTWARE) + "SELECT * FROM software_mentions"

DATASET_SOFTWARE_LICENSE_SQL = _with(_SOFTWARE) + "SELECT * FROM dataset_software_license"

SOFTWARE_TABLE_SQL = _with(_SOFTWARE) + """
SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS sw_id, name, dataset_count
FROM (SELECT language AS name, CAST(count(DISTINCT ds_id) AS BIGINT) AS dataset_count
      FROM software_mentions WHERE language IS NOT NULL GROUP BY language)
"""

ANALYZES_TABLE_SQL = _with(_SOFTWARE) + "SELECT * FROM analyzes_table"

AUTHOR_MENTIONS_SQL = """
WITH doc_fields AS (
  SELECT dataset_persistent_id AS ds_id, m, fi
  FROM (SELECT dataset_persistent_id, unnest(metadata_fields) AS m,
               generate_subscripts(metadata_fields, 1) AS fi FROM native_docs)),
elems AS (
  SELECT ds_id, fi, a, ai
  FROM (SELECT ds_id, fi,
               unnest(from_json(m.value, '[{"authorName":{"value":"VARCHAR"},"authorAffiliation":{"value":"VARCHAR"},"authorIdentifier":{"value":"VARCHAR"}}]')) AS a,
               generate_subscripts(from_json(m.value, '[{"authorName":{"value":"VARCHAR"},"authorAffiliation":{"value":"VARCHAR"},"authorIdentifier":{"value":"VARCHAR"}}]'), 1) AS ai
        FROM doc_fields WHERE m.block = 'citation' AND m.type_name = 'author'))
SELECT ds_id, CAST(row_number() OVER (PARTITION BY ds_id ORDER BY fi, ai) - 1 AS INTEGER) AS position,
       a.authorName.value AS name, a.authorAffiliation.value AS affiliation,
       a.authorIdentifier.value AS identifier
FROM elems
"""

FUNDER_SUMMARY_SQL = _with(_FILES, _DATASETS, _BRIDGES, _PUBLICATIONS, _GRANTS) + """
SELECT g.agency, CAST(count(DISTINCT p.citation) AS BIGINT) AS pub_count,
       CAST(sum(d.file_downloads) AS BIGINT) AS downloads
FROM grants_table g
JOIN datasets_table d ON d.ds_id = g.ds_id
JOIN subjects_table s ON s.ds_id = g.ds_id
JOIN publications_table p ON p.ds_id = g.ds_id
GROUP BY g.agency ORDER BY g.agency NULLS LAST
"""

FUNDER_SUMMARY_EXACT_SQL = _with(_FILES, _DATASETS, _PUBLICATIONS, _GRANTS) + """
, funded AS (
  SELECT g.agency, g.ds_id, count(*) AS n_grants, any_value(d.file_downloads) AS file_downloads
  FROM grants_table g JOIN datasets_table d ON d.ds_id = g.ds_id GROUP BY g.agency, g.ds_id)
SELECT f.agency, CAST(count(DISTINCT f.ds_id) AS BIGINT) AS dataset_count,
       CAST(sum(f.n_grants) AS BIGINT) AS grant_count,
       CAST((SELECT count(DISTINCT p.citation) FROM publications_table p JOIN funded f2 ON f2.ds_id = p.ds_id
             WHERE f2.agency IS NOT DISTINCT FROM f.agency) AS BIGINT) AS pub_count,
       CAST(sum(coalesce(f.file_downloads, 0)) AS BIGINT) AS downloads
FROM funded f GROUP BY f.agency ORDER BY f.agency NULLS LAST
"""

FUNDING_IMPACT_SQL = _with(_FILES, _DATASETS, _PUBLICATIONS, _GRANTS) + """
, pubs AS (SELECT g.agency, count(p.citation) AS n
           FROM grants_table g LEFT JOIN publications_table p ON p.ds_id = g.ds_id GROUP BY g.agency),
dls AS (SELECT g.agency, sum(d.file_downloads) AS s
        FROM grants_table g LEFT JOIN datasets_table d ON d.ds_id = g.ds_id GROUP BY g.agency)
SELECT pubs.agency, CAST(pubs.n AS BIGINT) AS publications, CAST(dls.s AS BIGINT) AS downloads
FROM pubs JOIN dls ON pubs.agency IS NOT DISTINCT FROM dls.agency
"""

FUNDING_DISTRIBUTION_SQL = _with(_FILES, _DATASETS, _GRANTS) + f"""
, rows_ AS (SELECT coalesce(d.collection, 'root') AS collection, g.agency
            FROM grants_table g JOIN datasets_table d ON d.ds_id = g.ds_id),
pairs AS (SELECT collection, agency, count(*) AS n FROM rows_ GROUP BY collection, agency),
tot AS (SELECT collection, count(*) AS t FROM rows_ GROUP BY collection)
SELECT p.collection, p.agency, {_ratio("p.n", "t.t", 2)} AS share
FROM pairs p JOIN tot t ON t.collection = p.collection
"""

SOFTWARE_USE_SQL = _with(_BRIDGES, _SOFTWARE) + """
SELECT language AS software_name, CAST(count(DISTINCT ds_id) AS BIGINT) AS use_count
FROM analyzes_table
WHERE ds_id IN (SELECT ds_id FROM keywords_table) AND ds_id IN (SELECT ds_id FROM subjects_table)
GROUP BY language ORDER BY use_count DESC, software_name
"""

SOFTWARE_USE_SHARE_SQL = _with(_BRIDGES, _SOFTWARE) + f"""
, used AS (
  SELECT language AS software_name, count(DISTINCT ds_id) AS use_count
  FROM analyzes_table
  WHERE ds_id IN (SELECT ds_id FROM keywords_table) AND ds_id IN (SELECT ds_id FROM subjects_table)
  GROUP BY language),
total AS (SELECT count(DISTINCT ds_id) AS t FROM analyzes_table)
SELECT software_name, CAST(use_count AS BIGINT) AS use_count, {_ratio("use_count", "t", 3)} AS share
FROM used, total ORDER BY use_count DESC, software_name
"""

SOFTWARE_LICENSE_USE_SQL = _with(_BRIDGES, _SOFTWARE) + """
SELECT name AS license_name, CAST(count(DISTINCT ds_id) AS BIGINT) AS use_count
FROM dataset_software_license
WHERE ds_id IN (SELECT ds_id FROM keywords_table) AND ds_id IN (SELECT ds_id FROM subjects_table)
GROUP BY name ORDER BY use_count DESC, license_name
"""

PROPORTION_GPL_SQL = _with(_BRIDGES, _SOFTWARE) + f"""
SELECT NULL::VARCHAR AS subject,
       {_ratio("count(*) FILTER (WHERE name = 'GPL-3.0')", "count(*)", 2)} AS share
FROM dataset_software_license
UNION ALL
SELECT s.subject,
       {_ratio("count(l.ds_id) FILTER (WHERE l.name = 'GPL-3.0')", "count(l.ds_id)", 2)} AS share
FROM subjects_table s LEFT JOIN dataset_software_license l ON l.ds_id = s.ds_id
GROUP BY s.subject
"""

PUBLICATIONS_BY_AUTHOR_SQL = _with(_PUBLICATIONS) + """
SELECT citation, url FROM publications_table WHERE contains(citation, 'Szabo')
"""

DATASETS_BY_AUTHOR_SQL = _with(_FILES, _DATASETS, _PUBLICATIONS) + """
SELECT d.ds_id, d.title, d.url, p.citation
FROM publications_table p JOIN datasets_table d ON d.ds_id = p.ds_id
WHERE contains(p.citation, 'Szabo')
"""

_EVENTS = """
events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id ORDER BY arrived_at NULLS FIRST, event_time NULLS FIRST, kind NULLS FIRST,
      file_id NULLS FIRST, dataset_persistent_id NULLS FIRST, u_id NULLS FIRST, source NULLS FIRST) AS rn
    FROM download_events)
  WHERE rn = 1)"""

DATASET_ACTIVITY_SQL = _with(_FILES, _DATASETS, _EVENTS) + f"""
, dl AS (
  SELECT dataset_persistent_id AS ds_id, count(*) AS n
  FROM events
  WHERE kind = 'dataset' AND event_time > TIMESTAMP '2025-01-01 00:00:00'
    AND event_time <= TIMESTAMP '2025-07-01 00:00:00'
  GROUP BY 1)
SELECT d.ds_id, CAST(coalesce(dl.n, 0) AS BIGINT) AS downloads,
       {_ratio("coalesce(dl.n, 0)", "181", 3)} AS rate
FROM datasets_table d LEFT JOIN dl ON dl.ds_id = d.ds_id
"""

TOTAL_SIZE_SQL = _with(_FILES, _DATASETS, _COLLECTIONS) + """
, per_ds AS (SELECT ds_id, sum(size_kb) AS kb FROM files_table GROUP BY ds_id)
SELECT 'all' AS scope, NULL::VARCHAR AS id, CAST(sum(size_kb) AS DECIMAL(38,1)) AS total_kb FROM files_table
UNION ALL
SELECT 'dataset', d.ds_id, CAST(p.kb AS DECIMAL(38,1)) FROM datasets_table d LEFT JOIN per_ds p ON p.ds_id = d.ds_id
UNION ALL
SELECT 'collection', c.identifier, CAST(x.kb AS DECIMAL(38,1))
FROM collections_table c LEFT JOIN (
  SELECT dc.col_identifier, sum(p.kb) AS kb FROM dataset_collection dc JOIN per_ds p ON p.ds_id = dc.ds_id
  GROUP BY dc.col_identifier) x ON x.col_identifier = c.identifier
UNION ALL
SELECT 'root', 'root', CAST(sum(p.kb) AS DECIMAL(38,1)) FROM datasets_table d JOIN per_ds p ON p.ds_id = d.ds_id
"""

TOP_DOWNLOADED_FILES_SQL = _with(_FILES) + """
SELECT CAST(row_number() OVER (ORDER BY downloads DESC, file_id) AS INTEGER) AS rank, file_id, ds_id, downloads
FROM files_table ORDER BY downloads DESC, file_id LIMIT 10
"""

FUNDING_IMPACT_BY_GRANT_SQL = f"""
WITH g AS ({GRANTS_TABLE_SQL}), p AS ({PUBLICATIONS_TABLE_SQL}), d AS ({DATASETS_TABLE_SQL})
SELECT g.ds_id, g.position, g.grant_number, g.agency,
       (SELECT count(*) FROM p WHERE p.ds_id = g.ds_id) AS publications, d.file_downloads AS downloads
FROM g LEFT JOIN d ON d.ds_id = g.ds_id
"""

DOWNLOAD_COUNT_AUDIT_SQL = f"""
WITH f AS ({FILES_TABLE_SQL}),
m AS (SELECT ds_id, CAST(sum(downloads) AS BIGINT) AS metrics_count FROM f WHERE ds_id IS NOT NULL GROUP BY ds_id),
n AS (SELECT dataset_persistent_id AS ds_id,
             CAST(coalesce(list_sum(list_transform(files, lambda x: x.download_count)), 0) AS BIGINT) AS native_count FROM native_docs),
e AS (SELECT * FROM download_events
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, dataset_persistent_id, kind) = 1),
l AS (SELECT dataset_persistent_id AS ds_id, count(*) AS logged FROM e WHERE kind = 'file' GROUP BY ALL),
k AS (SELECT ds_id FROM m UNION SELECT ds_id FROM n UNION SELECT ds_id FROM l)
SELECT k.ds_id, metrics_count, native_count, coalesce(logged, 0) AS logged_count,
       greatest(metrics_count, native_count, coalesce(logged, 0)) - least(metrics_count, native_count, coalesce(logged, 0)) AS spread
FROM k LEFT JOIN m USING (ds_id) LEFT JOIN n USING (ds_id) LEFT JOIN l USING (ds_id)
"""

FUNDER_SUMMARY_PHYSICS_SQL = FUNDER_SUMMARY_SQL.replace("GROUP BY g.agency", "WHERE s.subject = 'Physics' GROUP BY g.agency")

SQL_REPORT_BOOK_SQL = f"""
SELECT 'software_use' AS report, software_name AS item_a, NULL::VARCHAR AS item_b, use_count::DOUBLE AS value FROM ({SOFTWARE_USE_SQL})
UNION ALL SELECT 'software_license_use', license_name, NULL, use_count FROM ({SOFTWARE_LICENSE_USE_SQL})
UNION ALL SELECT 'funding_distribution', collection, agency, share FROM ({FUNDING_DISTRIBUTION_SQL})
UNION ALL SELECT 'dataset_activity', ds_id, NULL, rate FROM ({DATASET_ACTIVITY_SQL})
UNION ALL SELECT 'proportion_gpl', subject, NULL, share FROM ({PROPORTION_GPL_SQL})
UNION ALL SELECT 'funding_impact', agency, 'publications', publications FROM ({FUNDING_IMPACT_SQL})
UNION ALL SELECT 'funding_impact', agency, 'downloads', downloads FROM ({FUNDING_IMPACT_SQL})
UNION ALL SELECT 'total_size', scope, id, total_kb FROM ({TOTAL_SIZE_SQL})
UNION ALL SELECT 'funder_summary', agency, NULL, downloads FROM ({FUNDER_SUMMARY_PHYSICS_SQL})
UNION ALL SELECT 'datasets_by_author', ds_id, citation, NULL FROM ({DATASETS_BY_AUTHOR_SQL})
"""

# Each collection's growth and use by month, with totals to date.
COLLECTION_HISTORY_SQL = f"""
WITH placed AS (
  SELECT d.ds_id, d.pub_date, coalesce(c.identifier, 'root') AS identifier
  FROM ({DATASETS_TABLE_SQL}) d LEFT JOIN collection_items c ON c.identifier = d.collection
), events AS (
  SELECT dataset_persistent_id AS ds_id, event_time FROM download_events
  QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY arrived_at, event_time, dataset_persistent_id, kind, file_id NULLS FIRST, u_id NULLS FIRST) = 1
), parts AS (
  SELECT identifier, pub_date AS day, 1 AS datasets, 0 AS files, 0.0 AS kb, 0 AS downloads FROM placed
  UNION ALL SELECT identifier, f.pub_date, 0, 1, coalesce(f.size_kb, 0), 0 FROM ({FILES_TABLE_SQL}) f JOIN placed USING (ds_id)
  UNION ALL SELECT identifier, CAST(event_time AS DATE), 0, 0, 0, 1 FROM events JOIN placed USING (ds_id)
), monthly AS (
  SELECT identifier, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(datasets) AS BIGINT) AS new_datasets,
    CAST(sum(files) AS BIGINT) AS new_files, CAST(sum(kb) AS DECIMAL(38,1)) AS new_kb, CAST(sum(downloads) AS BIGINT) AS downloads
  FROM parts WHERE day IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(new_datasets) OVER to_date AS BIGINT) AS total_datasets, CAST(sum(new_files) OVER to_date AS BIGINT) AS total_files,
  CAST(sum(new_kb) OVER to_date AS DECIMAL(38,1)) AS total_kb, CAST(sum(downloads) OVER to_date AS BIGINT) AS total_downloads
FROM monthly WINDOW to_date AS (PARTITION BY identifier ORDER BY month)
"""

# The rows that come back when four catalog tables pass through an insert script: the rows that went in.
INSERT_SCRIPT_TO_CATALOG_SQL = f"""
SELECT 'files' AS table_name, file_id AS id, title, description, NULL::VARCHAR AS url, pub_date, downloads FROM ({FILES_TABLE_SQL})
UNION ALL SELECT 'dataset', ds_id, title, description, url, pub_date, file_downloads FROM ({DATASETS_TABLE_SQL})
UNION ALL SELECT 'collection', identifier, title, NULL, NULL, pub_date, file_downloads FROM ({COLLECTIONS_TABLE_SQL})
UNION ALL SELECT 'publication', citation, NULL, NULL, url, NULL, NULL FROM ({PUBLICATIONS_TABLE_SQL})
"""

# Every file of a known dataset with the dataset's title, collection and licence.
DATASET_FILE_LISTING_SQL = f"""
SELECT f.file_id, f.ds_id, f.title, f.filetype, f.size_kb, d.title AS dataset_title, d.collection, d.license_name
FROM ({FILES_TABLE_SQL}) f JOIN ({DATASETS_TABLE_SQL}) d USING (ds_id)
"""
