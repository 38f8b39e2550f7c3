"""DuckDB reference SQL for the exposure queries."""

from hearthlift.queries.common_sql import AUDIENCES, CHANNEL_FLAGS, FEEDS, UNIVERSE

LABEL_EXPOSURE = f"WITH {UNIVERSE}, {FEEDS} SELECT *, {CHANNEL_FLAGS} FROM universe"

MERGE_EXPOSURE_DELIVERIES = f"""
WITH {UNIVERSE}, {FEEDS}
SELECT *, {CHANNEL_FLAGS},
       (SELECT min(delivered_ts) FROM feeds WHERE feeds.household_id = universe.household_id) AS first_delivered_ts
FROM universe"""

AUDIENCE_SIZES = f"""
WITH {UNIVERSE}, {FEEDS}, {AUDIENCES},
marked AS (SELECT *, household_id IN (SELECT household_id FROM universe) AS known FROM audience_lines)
SELECT audience, count(household_id) AS line_count, count(DISTINCT household_id) AS households,
       count(DISTINCT household_id) FILTER (known) AS in_universe,
       in_universe / nullif(households, 0) AS match_rate
FROM audiences LEFT JOIN marked USING (audience) GROUP BY audience"""

AUDIENCE_OVERLAP = f"""
WITH {FEEDS},
flagged AS (SELECT {CHANNEL_FLAGS} FROM (SELECT DISTINCT household_id FROM feeds))
SELECT tvonly, webonly, tvandweb, count(*) AS households,
       count(*) / (SELECT count(*) FROM flagged) AS household_share,
       (tvonly + webonly + tvandweb = 1)::INTEGER AS is_exclusive
FROM flagged GROUP BY tvonly, webonly, tvandweb"""

EXCLUSIVE_AUDIENCES = f"""
WITH {FEEDS}
SELECT household_id, CASE WHEN count(DISTINCT channel) = 1 THEN min(channel) ELSE 'tvandweb' END AS audience,
       min(first_time) AS first_exposed_ts, max(last_time) AS last_exposed_ts
FROM feeds GROUP BY household_id"""

CUMULATIVE_REACH = f"""
WITH {FEEDS}, {AUDIENCES},
reached AS (
    SELECT audience, min(first_time)::DATE AS reach_date
    FROM audience_lines WHERE first_time IS NOT NULL GROUP BY audience, household_id)
SELECT audience, reach_date, count(*) AS new_households,
       (sum(count(*)) OVER (PARTITION BY audience ORDER BY reach_date))::BIGINT AS cumulative_households
FROM reached GROUP BY audience, reach_date"""

# Exact counts for validating the approx_market_reach estimates.
EXACT_MARKET_REACH = f"""
WITH {FEEDS}
SELECT channel, dma, count(*) AS line_count, count(DISTINCT household_id) AS households
FROM feeds GROUP BY CUBE (channel, dma) HAVING count(*) > 0"""
