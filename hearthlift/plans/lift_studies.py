"""Jobs that generate lift replicates and compute confidence intervals from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlift.columns import CHANNELS, COVARIATES, DEFAULT_SEED, ID_COLUMN
from hearthlift.execution import run_concurrently
from hearthlift.functions.expressions import named, text
from hearthlift.models.logistic import fit_logistic
from hearthlift.operators import bootstrap, lift, replicates
from hearthlift.operators.exposure import AUDIENCES
from hearthlift.operators.pairing import CALIPER, pair_households
from hearthlift.operators.response import with_outcomes
from hearthlift.operators.universe import prepare_model_rows
from hearthlift.plans.reporting import JobResult, log_rejected_lines
from hearthlift.sources.layouts import LIFT_REPLICATES
from hearthlift.sources.storage import materialize
from hearthlift.sources.text_files import (
    PART_FILES,
    Locations,
    read_lines,
    read_records,
    write_delimited,
)


def read_replicates(
    spark: SparkSession,
    runs: Locations,
    view: str | None = None,
    pattern: str = PART_FILES,
    strict: bool = False,
) -> DataFrame:
    """Read typed replicates from a root of run directories, or a pattern per run; ``run_id`` is the run's name.

    If ``view`` is given, also register the rows as a temp view. In strict mode a malformed line fails the job.
    """
    records_df = read_records(spark.read, runs, LIFT_REPLICATES, pattern, strict)
    replicates_df = records_df.select(
        "run_id",
        "itr_idx",
        *named(iteration=replicates.ITERATION),
        *lift.RATES_AND_LIFT,
    )
    if view:
        replicates_df.createOrReplaceTempView(view)
    return replicates_df


def run_lift_summary(
    spark: SparkSession,
    runs: Locations,
    pattern: str = PART_FILES,
    strict: bool = False,
) -> JobResult:
    """Summarise each run and report rejected lines. See ``read_replicates`` for the format of ``runs``."""
    lines_df = read_lines(spark.read, runs, LIFT_REPLICATES, pattern)
    summary_df, rejection_report = run_concurrently(
        spark,
        lambda: replicates.summarise_replicates(
            LIFT_REPLICATES.accepted(lines_df, strict)
        ),
        lambda: log_rejected_lines(runs, lines_df, LIFT_REPLICATES),
    )
    return JobResult(summary_df, {"rejected_lines": rejection_report})


def run_bootstrap(
    households_df: DataFrame,
    root: str,
    num_replicates: int = bootstrap.REPLICATES,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Bootstrap the households' lift, and write the replicates under ``root`` with the seed as ``run_id``."""
    replicates_df = materialize(
        bootstrap.bootstrap_households(households_df, num_replicates, seed)
    )
    write_delimited(
        replicates_df.withColumn("run_id", F.lit(seed)), root, LIFT_REPLICATES
    )
    return JobResult(replicates_df)


def build_study_households(
    universe_df: DataFrame, feeds_df: DataFrame, visits_df: DataFrame
) -> DataFrame:
    """Return one row per modelable household, with its outcomes and fitted propensity ``ps`` for any exposure.

    Households are deduplicated by taking the minimum covariate struct, which does not depend on exposure or response.
    """
    deduped_df = (
        prepare_model_rows(universe_df)
        .groupBy(ID_COLUMN)
        .agg(*named(description=f"min(struct({', '.join(COVARIATES)}))"))
    )
    households_df = materialize(
        with_outcomes(
            deduped_df.select(ID_COLUMN, "description.*"), feeds_df, visits_df
        )
    )
    return fit_logistic(households_df, "exposed").score(households_df, "ps")


def run_matched_study(
    households_df: DataFrame,
    caliper: float = CALIPER,
    num_replicates: int = bootstrap.REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate lift per audience from one-to-one matches of ``build_study_households`` rows, with bootstrap intervals.

    ``raw_lift`` is the unadjusted comparison with all unexposed households; its difference from ``lift`` is the
    targeting bias. All audiences share one matching, and ``lift`` applies only to matched households.
    The intervals come from resampling the pairs, and treat the fitted scores as fixed.
    """
    pairs_df = pair_households(households_df, caliper, carry=["response", *CHANNELS])
    pairs_df = pairs_df.withColumnsRenamed(
        {f"exposed_{channel}": channel for channel in CHANNELS}
    )
    audience_exprs = ", ".join(
        f"IF({predicate}, {text(name)}, NULL)" for name, predicate in AUDIENCES.items()
    )
    members_df = pairs_df.selectExpr(
        "*", f"explode(array({audience_exprs})) AS audience"
    ).filter("audience IS NOT NULL")
    counts_df = materialize(bootstrap.count_pair_outcomes(members_df, ["audience"]))

    replicates_df = bootstrap.bootstrap_pairs(
        counts_df, ["audience"], num_replicates, seed
    )
    intervals_df = replicates.summarise_replicates(replicates_df, ["audience"]).select(
        "audience", "replicates", *replicates.INTERVALS
    )
    estimates_df = (
        bootstrap.with_pair_rates(counts_df)
        .drop(*bootstrap.PAIR_OUTCOMES)
        .join(intervals_df, "audience")
    )
    raw_lift_df = lift.channel_lift(households_df).select(
        "audience", "households", *named(raw_lift="lift")
    )
    return raw_lift_df.join(estimates_df, "audience", "left").fillna(
        0, ["matched_pairs", "replicates"]
    )
