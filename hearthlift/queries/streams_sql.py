"""DuckDB reference SQL for the streaming query results after all input is processed."""

from hearthlift.queries.common_sql import (
    FEEDS,
    HOUSEHOLDS,
    OUTCOMES,
    QUALIFIES,
    REPLICATES,
)

STREAM_UPSERT_VISITS = f"""
SELECT visit_id, household_id, visit_duration_minutes, visit_ts, received_ts,
       coalesce({QUALIFIES}, false)::INTEGER AS qualifies
FROM visits
QUALIFY row_number() OVER (
    PARTITION BY visit_id
    ORDER BY received_ts DESC, visit_duration_minutes DESC NULLS LAST, visit_ts DESC NULLS LAST,
             household_id DESC NULLS LAST) = 1"""

STREAM_RESPONDERS = f"""
WITH {HOUSEHOLDS}
SELECT household_id, exposed, min(visit_ts) AS first_visit_ts, min(received_ts) AS first_received_ts
FROM households JOIN visits USING (household_id) WHERE {QUALIFIES} GROUP BY household_id, exposed"""

STREAM_DAILY_VISITS = f"""
WITH {FEEDS}
SELECT visit_ts::DATE AS visit_date, exposed,
       count(DISTINCT visit_id) AS visit_count, count(DISTINCT household_id) AS households
FROM (SELECT *, {OUTCOMES} FROM visits)
WHERE household_id IS NOT NULL AND visit_ts IS NOT NULL AND {QUALIFIES}
GROUP BY visit_date, exposed"""

STREAM_ATTRIBUTED_VISITS = f"""
WITH {FEEDS},
exposures AS (
    SELECT household_id, first_time AS first_exposed_ts, channel FROM feeds WHERE first_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY first_time, channel) = 1)
SELECT DISTINCT visit_id, household_id, visit_ts, first_exposed_ts, channel
FROM visits JOIN exposures USING (household_id) WHERE {QUALIFIES} AND visit_ts >= first_exposed_ts"""

STREAM_AUDIENCE_REACH = f"""
WITH {FEEDS}
SELECT channel, dma, count(DISTINCT household_id) AS households FROM feeds GROUP BY channel, dma"""

STREAM_LIFT_MONITOR = f"""
WITH {REPLICATES}
SELECT run_id, count(*) AS replicates, min(lift) AS minimum, avg(lift) AS average, max(lift) AS maximum,
       stddev_samp(lift) AS std_dev, max(iteration) AS max_iteration
FROM replicates GROUP BY run_id"""
