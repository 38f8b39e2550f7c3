"""DuckDB reference SQL for the universe queries."""

from hearthlift import columns
from hearthlift.queries.common_sql import (
    COMPLETE,
    COVARIATES,
    FEEDS,
    SOURCES,
    UNIVERSE,
    code,
    levels,
)

BUILD_UNIVERSE = f"WITH {UNIVERSE} SELECT * FROM universe"

COVARIATE_VALUE_PROFILE = f"""
WITH {SOURCES}
SELECT source_name, covariate, level_text AS raw_value,
       CASE WHEN covariate_no < 4 THEN {code("level_text")} END AS typed_value,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_name, covariate) AS row_share
FROM ({levels("sources")})
GROUP BY source_name, covariate_no, covariate, level_text"""

UNIVERSE_ATTRITION = f"""
WITH {UNIVERSE}
SELECT (SELECT count(*) FROM universe_a) AS rows_a,
       (SELECT count(*) FROM universe_b) AS rows_b,
       (SELECT count(*) FROM sources WHERE NOT ({COMPLETE})) AS incomplete_rows,
       (SELECT count(*) FROM sources WHERE {COMPLETE}) - (SELECT count(*) FROM universe) AS repeated_rows,
       (SELECT count(*) FROM universe) AS universe_rows,
       (SELECT count(*) FROM universe WHERE household_id IS NULL) AS null_id_rows,
       (SELECT count(DISTINCT household_id) FROM universe) AS households,
       (SELECT count(household_id) FROM (SELECT household_id FROM universe_a WHERE {COMPLETE}
                                         INTERSECT
                                         SELECT household_id FROM universe_b WHERE {COMPLETE})) AS households_in_both,
       (SELECT count(household_id) FROM (SELECT household_id FROM sources
                                         EXCEPT
                                         SELECT household_id FROM universe)) AS households_lost"""

_CONFLICTING_COVARIATES = ", ".join(
    f"CASE WHEN count(DISTINCT {name}) > 1 THEN '{name}' END"
    for name in columns.COVARIATES
)

UNIVERSE_CONFLICTS = f"""
WITH {UNIVERSE}
SELECT household_id, count(*) AS descriptions, concat_ws(',', {_CONFLICTING_COVARIATES}) AS differing
FROM universe WHERE household_id IS NOT NULL
GROUP BY household_id HAVING count(*) > 1"""

AUDIT_HOUSEHOLD_IDS = f"""
WITH {UNIVERSE}, {FEEDS},
judged AS (
    SELECT *, CASE WHEN household_id IS NULL THEN 'missing'
                   WHEN household_id IN (SELECT household_id FROM universe) THEN 'known'
                   WHEN upper(trim(household_id, ' "')) IN (SELECT upper(trim(household_id, ' "')) FROM universe)
                   THEN 'misspelt' ELSE 'unknown' END AS status
    FROM (SELECT 'exposure_lines' AS table_name, household_id FROM feeds
          UNION ALL
          SELECT 'visits', household_id FROM visits))
SELECT table_name, status, count(DISTINCT household_id) AS ids, count(*) AS row_count
FROM judged GROUP BY table_name, status"""

UPSERT_UNIVERSE = f"""
WITH {SOURCES}
SELECT household_id, {COVARIATES}, refreshed_ts, source_name
FROM sources WHERE household_id IS NOT NULL AND {COMPLETE}
QUALIFY row_number() OVER (
    PARTITION BY household_id ORDER BY refreshed_ts DESC NULLS LAST, source_name DESC, {COVARIATES}) = 1"""
