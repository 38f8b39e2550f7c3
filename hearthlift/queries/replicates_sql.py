"""DuckDB reference SQL for the Monte Carlo replicate queries."""

from hearthlift.queries.common_sql import REPLICATES

_SUMMARY = """
    count(*) AS replicates, min(lift) AS minimum,
    quantile_cont(lift, 0.25) AS q1, quantile_cont(lift, 0.5) AS q2, quantile_cont(lift, 0.75) AS q3,
    max(lift) AS maximum, avg(lift) AS average,
    quantile_cont(lift, 0.025) AS lo_95, quantile_cont(lift, 0.975) AS hi_95,
    quantile_cont(lift, 0.05) AS lo_90, quantile_cont(lift, 0.95) AS hi_90,
    max(iteration) AS max_iteration"""

LIFT_SUMMARY = (
    f"WITH {REPLICATES} SELECT run_id, {_SUMMARY} FROM replicates GROUP BY run_id"
)

POOLED_LIFT_SUMMARY = f"WITH {REPLICATES} SELECT {_SUMMARY} FROM replicates"

LIFT_INTERVAL_CONVERGENCE = f"""
WITH {REPLICATES},
runs AS (
    SELECT run_id, list(DISTINCT iteration ORDER BY iteration) AS iterations
    FROM replicates WHERE iteration IS NOT NULL GROUP BY run_id),
quarters AS (
    SELECT run_id, quarter_no, iterations[ceil(quarter_no * len(iterations) / 4)::BIGINT] AS up_to_iteration
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS quarter_no FROM runs))
SELECT run_id, quarter_no, up_to_iteration, count(*) AS replicates,
       quantile_cont(lift, 0.025) AS lo, avg(lift) AS average, quantile_cont(lift, 0.975) AS hi
FROM quarters JOIN replicates USING (run_id) WHERE iteration <= up_to_iteration
GROUP BY run_id, quarter_no, up_to_iteration"""

REPLICATE_COMPLETENESS = f"""
WITH {REPLICATES}
SELECT run_id, line_count, count(lift) AS replicates, count(lift) - count(iteration) AS unnumbered,
       count(DISTINCT iteration) AS iterations, count(iteration) - count(DISTINCT iteration) AS repeats,
       max(iteration) AS max_iteration,
       CASE WHEN max(iteration) >= 1 THEN max(iteration) - count(DISTINCT iteration) FILTER (iteration >= 1)
            ELSE 0 END AS lost
FROM (SELECT run_id, count(*) AS line_count FROM lift_lines GROUP BY run_id) LEFT JOIN replicates USING (run_id)
GROUP BY run_id, line_count"""

# Sorted lift values for validating the approx_lift_intervals percentile estimates.
SORTED_LIFTS = f"WITH {REPLICATES} SELECT run_id, list(lift ORDER BY lift) AS lifts FROM replicates GROUP BY run_id"
