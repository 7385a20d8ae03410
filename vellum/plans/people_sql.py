"""Reference SQL (DuckDB dialect) for the people jobs whose output is fixed.

Name consolidation has no SQL statement; its tests compare it with a
brute-force clustering instead.
"""

from vellum.plans.catalog_sql import AUTHOR_MENTIONS_SQL

PERSON_NAME_FLIP_SQL = f"""
WITH names AS (SELECT DISTINCT name FROM ({AUTHOR_MENTIONS_SQL}) AS m WHERE name IS NOT NULL)
SELECT name,
       CASE WHEN strpos(name, ', ') > 0
            THEN substr(name, strpos(name, ', ') + 2) || ' ' || substr(name, 1, strpos(name, ', ') - 1)
            ELSE name END AS display_name
FROM names
"""

INSTITUTION_FROM_AFFILIATION_SQL = f"""
WITH affs AS (SELECT DISTINCT affiliation FROM ({AUTHOR_MENTIONS_SQL}) AS m WHERE affiliation IS NOT NULL)
SELECT affiliation,
       list_filter(string_split(affiliation, ', '),
                   lambda p: contains(p, 'University') OR contains(p, 'Institut'))[1] AS institution
FROM affs
"""
