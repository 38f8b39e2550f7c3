"""DuckDB reference SQL for the training data queries."""

from hearthlift.queries.common_sql import (
    CHANNEL_FLAGS,
    COVARIATES,
    FEEDS,
    TYPED_UNIVERSE,
    levels,
)

_MODEL_ROWS = f"{TYPED_UNIVERSE}, {FEEDS}, model_rows AS (SELECT *, {CHANNEL_FLAGS} FROM typed_universe)"

_INDEXED = f"""
indexed AS (
    SELECT covariate, level_text, count(*) AS row_count,
           (row_number() OVER (PARTITION BY covariate ORDER BY count(*) DESC, level_text) - 1)::INTEGER AS level_index,
           (row_number() OVER (ORDER BY covariate_no, count(*) DESC, level_text) - 1)::INTEGER AS feature_position
    FROM ({levels("typed_universe")}) GROUP BY covariate_no, covariate, level_text)"""

MODEL_INPUT = f"WITH {_MODEL_ROWS} SELECT * FROM model_rows"

INDEX_COVARIATES = f"WITH {TYPED_UNIVERSE}, {_INDEXED} SELECT * FROM indexed"

ONE_HOT_FEATURES = f"""
WITH {_MODEL_ROWS}, {_INDEXED}
SELECT household_id, {COVARIATES}, webonly AS label,
       (SELECT count(*) FROM indexed)::INTEGER AS feature_count,
       list(feature_position ORDER BY feature_position) AS active_positions
FROM ({levels("model_rows")}) JOIN indexed USING (covariate, level_text)
GROUP BY household_id, {COVARIATES}, webonly"""

COVARIATE_DRIFT = f"""
WITH {TYPED_UNIVERSE},
populations AS (
    SELECT DISTINCT household_id, {COVARIATES}, 1 AS earlier FROM prior_scores
    UNION ALL
    SELECT *, 0 FROM typed_universe),
shares AS (
    SELECT covariate, sum(earlier) / (SELECT nullif(sum(earlier), 0) FROM populations) AS a,
           sum(1 - earlier) / (SELECT nullif(sum(1 - earlier), 0) FROM populations) AS b
    FROM ({levels("populations")}) GROUP BY covariate, level_text)
SELECT covariate, sum(abs(b - a)) / 2 AS moved_share, sum(b * (a = 0)::INTEGER) AS unseen_share,
       sum(CASE WHEN a > 0 AND b > 0 THEN (b - a) * ln(b / a) END) AS stability_index
FROM shares GROUP BY covariate"""
