"""DuckDB reference SQL for the matching and weighting queries."""

from hearthlift.queries.common_sql import (
    AUDIENCES,
    COVARIATES,
    RATES_AND_LIFT,
    SCORED_HOUSEHOLDS,
    levels,
)

MATCHING_INPUT = f"WITH {SCORED_HOUSEHOLDS} SELECT * FROM scored"

COMMON_SUPPORT = f"""
WITH {SCORED_HOUSEHOLDS},
bins AS (
    SELECT score_bin, count(*) FILTER (exposed = 1) AS exposed_households, count(*) FILTER (exposed = 0) AS controls
    FROM (SELECT unnest(range(20))::INTEGER AS score_bin)
    LEFT JOIN scored ON score_bin = least(floor(ps * 20), 19)
    GROUP BY score_bin)
SELECT *, exposed_households / nullif(sum(exposed_households) OVER (), 0) AS exposed_share,
       controls / nullif(sum(controls) OVER (), 0) AS control_share,
       (exposed_households > 0 AND controls > 0)::INTEGER AS supported
FROM bins"""

MATCHED_LIFT = f"""
WITH {SCORED_HOUSEHOLDS}, {AUDIENCES},
distances AS (
    SELECT ps, (SELECT min(abs(c.ps - e.ps)) FROM scored c WHERE c.exposed = 0) AS distance
    FROM (SELECT DISTINCT ps FROM scored WHERE exposed = 1) e),
baselines AS (
    SELECT ps, (SELECT avg(response) FROM scored c WHERE c.exposed = 0 AND abs(c.ps - d.ps) = d.distance) AS baseline
    FROM distances d)
SELECT audience, count(response) AS households, avg(response) AS exposed_response_rate,
       avg(baseline) AS nonexposed_response_rate, avg(response) - avg(baseline) AS lift
FROM audiences
LEFT JOIN (audience_members JOIN scored USING (household_id) JOIN baselines USING (ps)) USING (audience)
GROUP BY audience"""

EXACT_MATCH_LIFT = f"""
WITH {SCORED_HOUSEHOLDS},
placed AS (
    SELECT *, avg(response) FILTER (exposed = 0) OVER cell AS baseline,
           min(exposed) OVER cell < max(exposed) OVER cell AS kept, row_number() OVER cell AS place
    FROM scored WINDOW cell AS (PARTITION BY {COVARIATES}))
SELECT count(*) FILTER (kept AND place = 1) AS cells,
       count(*) FILTER (kept AND exposed = 1) AS exposed_households,
       count(*) FILTER (kept AND exposed = 0) AS controls,
       count(*) FILTER (NOT kept AND exposed = 1) AS unmatched_exposed,
       avg(response) FILTER (kept AND exposed = 1) AS exposed_response_rate,
       avg(baseline) FILTER (kept AND exposed = 1) AS nonexposed_response_rate,
       exposed_response_rate - nonexposed_response_rate AS lift
FROM placed"""

STRATIFIED_LIFT = f"""
WITH {SCORED_HOUSEHOLDS}
SELECT stratum, min(ps) AS min_ps, max(ps) AS max_ps, count(*) FILTER (exposed = 1) AS exposed_households,
       count(*) FILTER (exposed = 0) AS controls, {RATES_AND_LIFT}
FROM (SELECT *, (1 + 5 * (rank() OVER (ORDER BY ps) - 1) // count(*) OVER ())::INTEGER AS stratum FROM scored)
GROUP BY stratum"""

_WEIGHTABLE_HOUSEHOLDS = (
    f"{SCORED_HOUSEHOLDS}, weighable AS (SELECT * FROM scored WHERE ps NOT IN (0, 1))"
)

WEIGHTED_LIFT = f"""
WITH {_WEIGHTABLE_HOUSEHOLDS},
weighted AS (
    SELECT *, 'exposed' AS population, CASE WHEN exposed = 1 THEN 1 ELSE ps / (1 - ps) END AS w FROM weighable
    UNION ALL
    SELECT *, 'all', CASE WHEN exposed = 1 THEN 1 / ps ELSE 1 / (1 - ps) END FROM weighable)
SELECT population,
       sum(w * response) FILTER (exposed = 1) / sum(w) FILTER (exposed = 1) AS exposed_response_rate,
       sum(w * response) FILTER (exposed = 0) / sum(w) FILTER (exposed = 0) AS nonexposed_response_rate,
       exposed_response_rate - nonexposed_response_rate AS lift,
       pow(sum(w) FILTER (exposed = 1), 2) / sum(w * w) FILTER (exposed = 1) AS effective_exposed,
       pow(sum(w) FILTER (exposed = 0), 2) / sum(w * w) FILTER (exposed = 0) AS effective_controls
FROM (SELECT unnest(['exposed', 'all']) AS population) LEFT JOIN weighted USING (population)
GROUP BY population"""

COVARIATE_BALANCE = f"""
WITH {_WEIGHTABLE_HOUSEHOLDS},
shares AS (
    SELECT covariate, level_text,
           sum(exposed) / (SELECT nullif(sum(exposed), 0) FROM weighable) AS e,
           sum(1 - exposed) / (SELECT nullif(sum(1 - exposed), 0) FROM weighable) AS c,
           sum((1 - exposed) * ps / (1 - ps)) / (SELECT sum(ps / (1 - ps)) FROM weighable WHERE exposed = 0) AS w
    FROM ({levels("weighable")}) GROUP BY covariate, level_text)
SELECT covariate, level_text, e AS exposed_share, c AS control_share, w AS weighted_control_share,
       (e - c) / s AS difference_before, (e - w) / s AS difference_after
FROM (SELECT *, nullif(sqrt((e * (1 - e) + c * (1 - c)) / 2), 0) AS s FROM shares)"""
