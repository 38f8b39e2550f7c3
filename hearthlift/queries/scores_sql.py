"""DuckDB reference SQL for the queries on saved scores."""

from hearthlift.queries.common_sql import COVARIATES, PRESCORED, TYPED, UNIVERSE

ATTACH_SCORES = f"""
WITH {UNIVERSE}
SELECT DISTINCT household_id, {TYPED}, probability_1
FROM universe JOIN (SELECT household_id, probability_1 FROM prior_scores) USING (household_id)"""

ALIGN_PREDICTIONS = f"""
WITH {UNIVERSE}, {PRESCORED}
SELECT household_id, {COVARIATES}, ps,
       CASE WHEN ps IS NULL THEN 'no_prediction' WHEN owner_renter IS NULL THEN 'no_row' ELSE 'paired' END AS pairing
FROM universe FULL JOIN (SELECT DISTINCT household_id, p1 AS ps FROM prescored) USING (household_id)"""

PREVIEW_SCORES = f"""
SELECT (row_number() OVER (ORDER BY household_id, {COVARIATES}, probability_1))::INTEGER AS row_no, *
FROM prior_scores QUALIFY row_no <= 20"""

REGRESSION_METRICS = f"""
WITH {PRESCORED}
SELECT count(*) AS pairs, avg(pow(p1 - probability_1, 2)) AS mse, sqrt(mse) AS rmse, mse AS mean_residual_deviance,
       avg(abs(p1 - probability_1)) AS mae, sqrt(avg(pow(ln(1 + p1) - ln(1 + probability_1), 2))) AS rmsle
FROM prescored JOIN prior_scores USING (household_id) WHERE p1 BETWEEN 0 AND 1"""

_LABELLED = f"""{PRESCORED},
labelled AS (SELECT p1, exposurestatus AS actual FROM prescored WHERE exposurestatus IN (0, 1))"""

ROC_AUC = f"""
WITH {_LABELLED},
ranked AS (
    SELECT actual, rank() OVER (ORDER BY p1) + (count(*) OVER (PARTITION BY p1) - 1) / 2 AS midrank FROM labelled)
SELECT 'areaUnderROC' AS metric_name,
       count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
       (sum(midrank * actual) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked"""

ROC_CURVE = f"""
WITH {_LABELLED}
SELECT DISTINCT p1 AS threshold,
       (sum(actual) OVER reached)::BIGINT AS true_positives,
       (sum(1 - actual) OVER reached)::BIGINT AS false_positives,
       true_positives / nullif(sum(actual) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(sum(1 - actual) OVER (), 0) AS false_positive_rate
FROM labelled WINDOW reached AS (ORDER BY p1 DESC)"""

TRUTH_TABLE = f"""
WITH {_LABELLED}
SELECT actual, predicted, count(p1) AS line_count,
       count(p1) / nullif(sum(count(p1)) OVER (PARTITION BY actual), 0) AS share_of_actual
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN (SELECT *, (p1 > 0.5)::INTEGER AS predicted FROM labelled) USING (actual, predicted)
GROUP BY actual, predicted"""

SCORE_CALIBRATION = f"""
WITH {_LABELLED}
SELECT decile, count(*) AS line_count, count(*) FILTER (actual = 1) AS positives,
       min(p1) AS min_score, max(p1) AS max_score, avg(p1) AS mean_score, avg(actual) AS observed_rate
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY p1) - 1) // count(*) OVER ())::INTEGER AS decile FROM labelled)
GROUP BY decile"""
