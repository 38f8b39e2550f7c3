"""Summaries of Monte Carlo lift replicates. The input may be heavily skewed towards a single run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlift.functions.expressions import named, total
from hearthlift.functions.parsing import to_integer
from hearthlift.operators.ordering import with_position
from hearthlift.operators.quantiles import exact_percentiles, approx_percentile_exprs
from hearthlift.operators.skew import spread_join
from hearthlift.sources.storage import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
INTERVALS = {"lo_95": 0.025, "hi_95": 0.975, "lo_90": 0.05, "hi_90": 0.95}

# Parse the iteration so that it sorts numerically (119 after 99); null if the string is not an integer.
ITERATION = to_integer("itr_idx", "BIGINT")

COUNT_AND_MEAN = {
    "replicates": total("lines"),
    "average": "sum(lift * lines) / sum(lines)",
}


def summarise_replicates(
    replicates: DataFrame, group: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Return the range, quartiles, mean and 90% and 95% intervals of lift, and the last iteration, per group."""
    lift_counts = (
        replicates.filter("lift IS NOT NULL")
        .groupBy(*group, "lift")
        .agg(*named(lines="count(*)", iteration=f"max({ITERATION})"))
    )
    min_max_exprs = {
        "minimum": "min(lift)",
        "maximum": "max(lift)",
        "max_iteration": "max(iteration)",
    }
    summary = exact_percentiles(
        lift_counts,
        group,
        "lift",
        "lines",
        QUARTILES | INTERVALS,
        **COUNT_AND_MEAN,
        **min_max_exprs,
    )
    return summary.select(
        *group,
        "replicates",
        "minimum",
        *QUARTILES,
        "maximum",
        "average",
        *INTERVALS,
        "max_iteration",
    )


def approx_intervals(replicates: DataFrame) -> DataFrame:
    """Compute each run's exact count and mean and approximate median and intervals, in one pass without sorting."""
    quantiles = dict(
        sorted((INTERVALS | {"q2": QUARTILES["q2"]}).items(), key=lambda item: item[1])
    )
    return replicates.groupBy("run_id").agg(
        *named(
            replicates="count(*)",
            average="avg(lift)",
            **approx_percentile_exprs("lift", quantiles),
        )
    )


def summarise_convergence(replicates: DataFrame) -> DataFrame:
    """Return each run's mean and 95% interval over the first 25%, 50%, 75% and 100% of its iterations."""
    numbered_replicates = materialize(
        replicates.select("run_id", *named(iteration=ITERATION), "lift")
    )
    numbered_replicates = numbered_replicates.filter("iteration IS NOT NULL")
    iterations = with_position(
        numbered_replicates.select("run_id", "iteration").distinct(),
        ["run_id"],
        ["iteration"],
    )
    cutoffs_sql = ", ".join(
        f"max(IF(4 * position < {quarter} * group_size, iteration, NULL))"
        for quarter in (1, 2, 3, 4)
    )
    quarter_cutoffs = iterations.groupBy("run_id").agg(
        *named(ends=f"array({cutoffs_sql})")
    )

    group = ["run_id", "quarter_no", "up_to_iteration"]
    lift_counts = (
        spread_join(numbered_replicates, quarter_cutoffs, "run_id")
        .select("*", F.posexplode("ends").alias("earlier_quarters", "up_to_iteration"))
        .filter("iteration <= up_to_iteration")
        .withColumn("quarter_no", F.expr("earlier_quarters + 1"))
        .groupBy(*group, "lift")
        .agg(*named(lines="count(*)"))
    )
    quantiles = {"lo": INTERVALS["lo_95"], "hi": INTERVALS["hi_95"]}
    summary = exact_percentiles(
        lift_counts, group, "lift", "lines", quantiles, **COUNT_AND_MEAN
    )
    return summary.select(*group, "replicates", "lo", "average", "hi")


def audit_completeness(parsed_lines: DataFrame) -> DataFrame:
    """Count malformed, duplicate and missing iterations per run. Expects all lines, with their rejection ``reason``."""
    iteration_counts = (
        parsed_lines.select(
            "run_id", *named(usable="reason IS NULL", iteration=ITERATION)
        )
        .groupBy("run_id", "iteration")
        .agg(*named(lines="count(*)", usable_lines="count_if(usable)"))
        .select("*", *named(done="IF(usable_lines > 0, iteration, NULL)"))
    )
    return iteration_counts.groupBy("run_id").agg(
        *named(
            line_count="sum(lines)",
            replicates="sum(usable_lines)",
            unnumbered=total("usable_lines", "iteration IS NULL"),
            iterations="count(done)",
            repeats=total("usable_lines - 1", "done IS NOT NULL"),
            max_iteration="max(done)",
            lost="greatest(max(done), 0) - count_if(done >= 1)",
        )
    )
