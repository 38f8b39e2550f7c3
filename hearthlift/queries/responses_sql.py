"""DuckDB reference SQL for the visit queries."""

from hearthlift.queries.common_sql import (
    CHANNEL_FLAGS,
    FEEDS,
    OUTCOMES,
    QUALIFIES,
    TYPED,
    UNIVERSE,
)

# Output of label_response without the random split column.
LABELLED_ROWS = f"""
WITH {UNIVERSE}, {FEEDS}
SELECT * EXCLUDE (exposurestatus) FROM (SELECT household_id, {TYPED}, {CHANNEL_FLAGS}, {OUTCOMES} FROM universe)"""

HOUSEHOLD_VISIT_SUMMARY = f"""
SELECT household_id, count(*) AS reports,
       count(*) FILTER (visit_duration_minutes < 30) AS too_short,
       count(*) FILTER (visit_duration_minutes > 240) AS too_long,
       count(*) FILTER (visit_duration_minutes IS NULL) AS no_duration,
       count(DISTINCT visit_id) AS visit_count,
       count(DISTINCT visit_id) FILTER ({QUALIFIES}) AS qualifying_visits,
       min(visit_ts) FILTER ({QUALIFIES}) AS first_qualifying_ts,
       max(visit_ts) FILTER ({QUALIFIES}) AS last_qualifying_ts
FROM visits WHERE household_id IS NOT NULL GROUP BY household_id"""

POST_EXPOSURE_RESPONSE = f"""
WITH {UNIVERSE}, {FEEDS},
exposures AS (
    SELECT household_id, min(first_time) AS first_exposed_ts FROM feeds
    WHERE first_time IS NOT NULL AND household_id IN (SELECT household_id FROM universe) GROUP BY household_id)
SELECT household_id, first_exposed_ts,
       min(visit_ts) FILTER (visit_ts >= first_exposed_ts) AS first_visit_ts,
       (epoch_us(first_visit_ts) - epoch_us(first_exposed_ts)) // 1000000 AS seconds_to_visit,
       (first_visit_ts IS NOT NULL)::INTEGER AS response,
       (count(*) FILTER (visit_ts < first_exposed_ts) > 0)::INTEGER AS visited_before
FROM exposures LEFT JOIN (SELECT * FROM visits WHERE {QUALIFIES}) USING (household_id)
GROUP BY household_id, first_exposed_ts"""

# Sorted durations for which approx_visit_durations estimates percentiles.
SORTED_DURATIONS = f"""
WITH {FEEDS}
SELECT exposed, list(visit_duration_minutes ORDER BY visit_duration_minutes) AS durations
FROM (SELECT *, {OUTCOMES} FROM visits) WHERE visit_duration_minutes IS NOT NULL GROUP BY exposed"""
