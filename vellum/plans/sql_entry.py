"""The catalog for SQL users: tables as temporary views, reports as table functions.

``register_sql`` names each catalog table as a temporary view and defines the
parameterised reports as SQL table functions whose arguments default to
NULL, meaning "all". For example::

    SELECT * FROM funder_summary();
    SELECT * FROM software_use(subject => 'Physics');
    SELECT * FROM search_authors('smith');

The functions are plain SQL over the views, so Catalyst plans them like any
query: filters reach the scans and the joins are chosen at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.plans.catalog import ROOT_ID, Catalog
from vellum.plans.people import People

# The reports as SQL table functions over the catalog views.
TABLE_FUNCTIONS = {
    "funder_summary": """
CREATE OR REPLACE TEMPORARY FUNCTION funder_summary(agency_name STRING DEFAULT NULL, subject_name STRING DEFAULT NULL)
RETURNS TABLE (agency STRING, pub_count BIGINT, downloads BIGINT)
RETURN
  WITH g AS (SELECT agency, ds_id, count(*) AS n_grants FROM grants
             WHERE agency_name IS NULL OR agency = agency_name GROUP BY agency, ds_id),
       s AS (SELECT ds_id, count(*) AS n_subjects FROM subjects
             WHERE subject_name IS NULL OR subject = subject_name GROUP BY ds_id),
       p AS (SELECT ds_id, count(*) AS n_pubs FROM publication GROUP BY ds_id)
  SELECT g.agency, CAST(sum(p.n_pubs) AS BIGINT) AS pub_count,
         CAST(sum(g.n_grants * s.n_subjects * p.n_pubs * d.file_downloads) AS BIGINT) AS downloads
  FROM g JOIN dataset d ON d.ds_id = g.ds_id JOIN s ON s.ds_id = g.ds_id JOIN p ON p.ds_id = g.ds_id
  GROUP BY g.agency
""",
    "software_use": """
CREATE OR REPLACE TEMPORARY FUNCTION software_use(keyword_name STRING DEFAULT NULL, subject_name STRING DEFAULT NULL)
RETURNS TABLE (software_name STRING, use_count BIGINT)
RETURN
  WITH k AS (SELECT ds_id FROM keywords WHERE keyword_name IS NULL OR keyword = keyword_name),
       s AS (SELECT ds_id FROM subjects WHERE subject_name IS NULL OR subject = subject_name)
  SELECT a.language AS software_name, count(DISTINCT a.ds_id) AS use_count
  FROM analyzes a LEFT SEMI JOIN k ON k.ds_id = a.ds_id LEFT SEMI JOIN s ON s.ds_id = a.ds_id
  GROUP BY a.language
""",
    "software_license_use": """
CREATE OR REPLACE TEMPORARY FUNCTION software_license_use(keyword_name STRING DEFAULT NULL, subject_name STRING DEFAULT NULL)
RETURNS TABLE (license_name STRING, use_count BIGINT)
RETURN
  WITH k AS (SELECT ds_id FROM keywords WHERE keyword_name IS NULL OR keyword = keyword_name),
       s AS (SELECT ds_id FROM subjects WHERE subject_name IS NULL OR subject = subject_name)
  SELECT l.name AS license_name, count(DISTINCT l.ds_id) AS use_count
  FROM software_license l LEFT SEMI JOIN k ON k.ds_id = l.ds_id LEFT SEMI JOIN s ON s.ds_id = l.ds_id
  GROUP BY l.name
""",
    "publications_by_author": """
CREATE OR REPLACE TEMPORARY FUNCTION publications_by_author(author_name STRING)
RETURNS TABLE (citation STRING, url STRING, ds_id STRING)
RETURN SELECT citation, url, ds_id FROM publication WHERE contains(citation, author_name)
""",
    "search_authors": """
CREATE OR REPLACE TEMPORARY FUNCTION search_authors(term STRING)
RETURNS TABLE (name STRING)
RETURN SELECT name FROM author WHERE contains(lower(name), lower(term))
""",
    "funding_impact": """
CREATE OR REPLACE TEMPORARY FUNCTION funding_impact(agency_name STRING DEFAULT NULL)
RETURNS TABLE (agency STRING, publications BIGINT, downloads BIGINT)
RETURN
  WITH g AS (SELECT agency, ds_id, count(*) AS n_grants FROM grants
             WHERE agency_name IS NULL OR agency = agency_name GROUP BY agency, ds_id),
       p AS (SELECT ds_id, count(*) AS n_pubs FROM publication GROUP BY ds_id)
  SELECT g.agency, CAST(sum(g.n_grants * coalesce(p.n_pubs, 0)) AS BIGINT) AS publications,
         CAST(sum(g.n_grants * d.file_downloads) AS BIGINT) AS downloads
  FROM g LEFT JOIN p ON p.ds_id = g.ds_id LEFT JOIN dataset d ON d.ds_id = g.ds_id
  GROUP BY g.agency
""",
    "funding_distribution": f"""
CREATE OR REPLACE TEMPORARY FUNCTION funding_distribution(agency_name STRING DEFAULT NULL, collection_name STRING DEFAULT NULL)
RETURNS TABLE (collection STRING, agency STRING, share DOUBLE)
RETURN
  WITH f AS (SELECT coalesce(d.collection, '{ROOT_ID}') AS collection, g.agency, count(*) AS n
             FROM grants g JOIN dataset d ON d.ds_id = g.ds_id GROUP BY ALL),
       t AS (SELECT collection, agency, n, sum(n) OVER (PARTITION BY collection) AS total FROM f)
  SELECT collection, agency, ((200 * n + total) DIV (2 * total)) / 100D AS share
  FROM t WHERE (agency_name IS NULL OR agency = agency_name) AND (collection_name IS NULL OR collection = collection_name)
""",
    "datasets_by_author": """
CREATE OR REPLACE TEMPORARY FUNCTION datasets_by_author(author_name STRING)
RETURNS TABLE (ds_id STRING, title STRING, url STRING, citation STRING)
RETURN SELECT p.ds_id, d.title, d.url, p.citation
       FROM publication p JOIN dataset d ON d.ds_id = p.ds_id WHERE contains(p.citation, author_name)
""",
    "total_size": f"""
CREATE OR REPLACE TEMPORARY FUNCTION total_size(scope_name STRING DEFAULT NULL)
RETURNS TABLE (scope STRING, id STRING, total_kb DECIMAL(38,1))
RETURN
  WITH f AS (SELECT ds_id, sum(size_kb) AS kb FROM files GROUP BY ds_id),
       d AS (SELECT d.ds_id, coalesce(c.identifier, '{ROOT_ID}') AS owner, f.kb
             FROM dataset d LEFT JOIN collection c ON c.identifier = d.collection LEFT JOIN f ON f.ds_id = d.ds_id),
       o AS (SELECT owner, sum(kb) AS kb FROM d GROUP BY owner),
       t AS (SELECT 'all' AS scope, CAST(NULL AS STRING) AS id, sum(kb) AS kb FROM f
             UNION ALL SELECT 'dataset', ds_id, kb FROM d
             UNION ALL SELECT 'collection', c.identifier, o.kb FROM collection c LEFT JOIN o ON o.owner = c.identifier
             UNION ALL SELECT 'root', '{ROOT_ID}', sum(kb) FROM d)
  SELECT scope, id, CAST(kb AS DECIMAL(38,1)) AS total_kb FROM t WHERE scope_name IS NULL OR scope = scope_name
""",
    "proportion_gpl": """
CREATE OR REPLACE TEMPORARY FUNCTION proportion_gpl()
RETURNS TABLE (subject STRING, share DOUBLE)
RETURN
  WITH n AS (SELECT CAST(NULL AS STRING) AS subject, count_if(name = 'GPL-3.0') AS gpl, count(*) AS licensed FROM software_license
             UNION ALL
             SELECT s.subject, count_if(l.name = 'GPL-3.0'), count(l.ds_id)
             FROM subjects s LEFT JOIN software_license l ON l.ds_id = s.ds_id GROUP BY s.subject)
  SELECT subject, ((200 * gpl + licensed) DIV nullif(2 * licensed, 0)) / 100D AS share FROM n
""",
    "dataset_activity": """
CREATE OR REPLACE TEMPORARY FUNCTION dataset_activity(after_time TIMESTAMP_NTZ DEFAULT NULL, until_time TIMESTAMP_NTZ DEFAULT NULL)
RETURNS TABLE (ds_id STRING, downloads BIGINT, rate DOUBLE)
RETURN
  WITH e AS (SELECT dataset_persistent_id AS ds_id, count(*) AS n FROM download_event
             WHERE kind = 'dataset' AND (after_time IS NULL OR event_time > after_time)
               AND (until_time IS NULL OR event_time <= until_time) GROUP BY ALL),
       c AS (SELECT d.ds_id, coalesce(e.n, 0) AS n, timestampdiff(DAY, after_time, until_time) AS days
             FROM dataset d LEFT JOIN e ON e.ds_id = d.ds_id)
  SELECT ds_id, n AS downloads, ((2000 * n + days) DIV nullif(2 * days, 0)) / 1000D AS rate FROM c
""",
}

# The views each table function reads.
FUNCTION_VIEWS = {
    "funder_summary": ("grants", "subjects", "publication", "dataset"),
    "software_use": ("analyzes", "keywords", "subjects"),
    "software_license_use": ("software_license", "keywords", "subjects"),
    "publications_by_author": ("publication",),
    "search_authors": ("author",),
    "funding_impact": ("grants", "publication", "dataset"),
    "funding_distribution": ("grants", "dataset"),
    "datasets_by_author": ("publication", "dataset"),
    "total_size": ("files", "dataset", "collection"),
    "proportion_gpl": ("software_license", "subjects"),
    "dataset_activity": ("dataset", "download_event"),
}

# The stored catalog tables that the functions of the report book read.
REPORT_TABLES = ("collection", "dataset", "files", "subjects", "keywords", "publication", "grants", "analyzes", "software_license")

# Every report called from SQL, its answers side by side: (report, item_a, item_b, value).
REPORT_BOOK = """
SELECT 'software_use' AS report, software_name AS item_a, CAST(NULL AS STRING) AS item_b, CAST(use_count AS DOUBLE) AS value FROM software_use()
UNION ALL SELECT 'software_license_use', license_name, NULL, use_count FROM software_license_use()
UNION ALL SELECT 'funding_distribution', collection, agency, share FROM funding_distribution()
UNION ALL SELECT 'dataset_activity', ds_id, NULL, rate FROM dataset_activity(CAST(:after AS TIMESTAMP_NTZ), CAST(:until AS TIMESTAMP_NTZ))
UNION ALL SELECT 'proportion_gpl', subject, NULL, share FROM proportion_gpl()
UNION ALL SELECT 'funding_impact', agency, 'publications', publications FROM funding_impact()
UNION ALL SELECT 'funding_impact', agency, 'downloads', downloads FROM funding_impact()
UNION ALL SELECT 'total_size', scope, id, total_kb FROM total_size()
UNION ALL SELECT 'funder_summary', agency, NULL, downloads FROM funder_summary(subject_name => :subject)
UNION ALL SELECT 'datasets_by_author', ds_id, citation, NULL FROM datasets_by_author(:author)
"""


def catalog_views(cat: Catalog, people: People | None = None) -> dict[str, DataFrame]:
    """The catalog tables under their SQL names."""
    views = {
        "collection": cat.collections,
        "dataset": cat.datasets,
        "files": cat.files,
        "subjects": cat.subjects,
        "keywords": cat.keywords,
        "publication": cat.publications,
        "license": cat.licenses,
        "grants": cat.grants,
        "funding_agency": cat.funding_agencies,
        "funds": cat.funds,
        "software": cat.software,
        "analyzes": cat.analyzes,
        "software_license": cat.dataset_software_license,
    }
    if people is not None:
        views["author"] = people.authors
    return views


def register_sql(spark: SparkSession, views: dict[str, DataFrame]) -> list[str]:
    """Register ``views`` as temporary views and every table function whose views are present.

    Returns the names of the functions defined.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    defined = []
    for function, needs in FUNCTION_VIEWS.items():
        if set(needs) <= set(views):
            spark.sql(TABLE_FUNCTIONS[function])
            defined.append(function)
    return defined
