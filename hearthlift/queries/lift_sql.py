"""DuckDB reference SQL for the unadjusted lift queries."""

from hearthlift.queries.common_sql import (
    AUDIENCES,
    COMPLETE,
    FEEDS,
    HOUSEHOLDS,
    OUTCOMES,
    QUALIFIES,
    RATES_AND_LIFT,
    TYPED_UNIVERSE,
    levels,
)
from hearthlift.queries.streams_sql import STREAM_UPSERT_VISITS

RESPONSE_RATES_BY_EXPOSURE = f"""
WITH {HOUSEHOLDS}
SELECT exposed, count(*) AS households, sum(response)::BIGINT AS responders, avg(response) AS response_rate
FROM households GROUP BY exposed"""


def _channel_lift_sql(visits_sql: str, rate_filter: str = "true") -> str:
    return f"""
WITH {HOUSEHOLDS}, {AUDIENCES},
judged AS (
    SELECT household_id, exposed,
           (household_id IN (SELECT household_id FROM ({visits_sql}) WHERE {QUALIFIES}) IS TRUE)::INTEGER AS response
    FROM households),
rates AS (
    SELECT audience, count(response) AS n, avg(response) FILTER ({rate_filter}) AS e,
           (SELECT count(*) FROM judged WHERE exposed = 0) AS controls,
           (SELECT avg(response) FROM judged WHERE exposed = 0 AND {rate_filter}) AS u
    FROM audiences LEFT JOIN (audience_members JOIN judged USING (household_id)) USING (audience)
    GROUP BY audience)
SELECT audience, n AS households, controls, e AS exposed_response_rate, u AS nonexposed_response_rate,
       e - u AS lift, (e - u) / nullif(u, 0) AS relative_lift,
       sqrt(e * (1 - e) / n + u * (1 - u) / controls) AS std_error
FROM rates"""


CHANNEL_LIFT = _channel_lift_sql("SELECT * FROM visits")

_FIRST_EXPOSURE_DATES = """
    SELECT household_id, min(first_time)::DATE AS first_day FROM feeds JOIN households USING (household_id)
    WHERE first_time IS NOT NULL GROUP BY household_id"""

_PRE_CAMPAIGN_VISITS = f"""
    SELECT * FROM visits WHERE {QUALIFIES} AND visit_ts < (SELECT min(first_day) FROM (
        FROM ({_FIRST_EXPOSURE_DATES}) QUALIFY row_number() OVER (ORDER BY first_day) > greatest(1, count(*) OVER () / 100)))"""

PLACEBO_LIFT = _channel_lift_sql(
    _PRE_CAMPAIGN_VISITS, f"EXISTS ({_PRE_CAMPAIGN_VISITS})"
)

RESPONSE_TIMELINE = f"""
WITH {HOUSEHOLDS},
visit_days AS (SELECT DISTINCT household_id, visit_ts::DATE AS day FROM visits WHERE {QUALIFIES}),
controls AS (FROM households WHERE exposed = 0),
offsets AS (SELECT range::INTEGER AS day_offset FROM range(-14, 15)),
own_days AS (
    SELECT day_offset,
           EXISTS (FROM visit_days v WHERE v.household_id = e.household_id AND day = first_day + day_offset) AS visits,
           (SELECT count(*) FROM visit_days JOIN controls USING (household_id) WHERE day = first_day + day_offset)
               / nullif((SELECT count(*) FROM controls), 0) AS control_share
    FROM ({_FIRST_EXPOSURE_DATES}) e, offsets),
rates AS (
    SELECT day_offset, count(visits) AS households, count(*) FILTER (visits) AS visitors,
           avg(visits::INTEGER) AS exposed_response_rate, avg(control_share) AS nonexposed_response_rate,
           exposed_response_rate - nonexposed_response_rate AS lift
    FROM offsets LEFT JOIN own_days USING (day_offset) GROUP BY day_offset)
SELECT *, lift - (SELECT avg(lift) FROM rates WHERE day_offset < 0) AS net_lift FROM rates"""

REVISED_CHANNEL_LIFT = _channel_lift_sql(STREAM_UPSERT_VISITS)

SEGMENT_LIFT = f"""
WITH {TYPED_UNIVERSE}, {FEEDS},
members AS (SELECT DISTINCT covariate, level_text, household_id, {OUTCOMES} FROM ({levels("typed_universe")}))
SELECT covariate, level_text, count(*) FILTER (exposed = 1) AS exposed_households,
       count(*) FILTER (exposed = 0) AS nonexposed_households, {RATES_AND_LIFT}
FROM members GROUP BY covariate, level_text"""

MARKET_REACH_AND_LIFT = f"""
WITH {HOUSEHOLDS}
SELECT dma, count(*) AS households, count(*) FILTER (exposed = 1) AS exposed_households, avg(exposed) AS reach,
       {RATES_AND_LIFT}
FROM households JOIN (SELECT DISTINCT household_id, dma FROM sources WHERE {COMPLETE}) USING (household_id)
GROUP BY dma"""

DURATION_WINDOW_LIFT = f"""
WITH {HOUSEHOLDS},
windows AS (
    SELECT *, unnest([120, 240, 480]) AS max_minutes FROM (SELECT unnest([15, 30, 60]) AS min_minutes)),
counted AS (
    SELECT min_minutes, max_minutes,
           count(DISTINCT household_id) FILTER (exposed = 1) AS exposed_responders,
           count(DISTINCT household_id) FILTER (exposed = 0) AS nonexposed_responders
    FROM windows LEFT JOIN (visits JOIN households USING (household_id))
         ON visit_duration_minutes BETWEEN min_minutes AND max_minutes
    GROUP BY min_minutes, max_minutes),
rates AS (
    SELECT *,
           exposed_responders / (SELECT nullif(sum(exposed), 0) FROM households) AS exposed_response_rate,
           nonexposed_responders / (SELECT nullif(sum(1 - exposed), 0) FROM households) AS nonexposed_response_rate
    FROM counted)
SELECT *, exposed_response_rate - nonexposed_response_rate AS lift FROM rates"""
