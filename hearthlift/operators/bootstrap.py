"""Bootstrap replicates of lift (Efron, 1979).

Responses are binary, so a resample is fully described by its outcome counts. When sampling n of n
households with replacement, these counts follow a multinomial distribution. Households are therefore
counted once, and each replicate is one multinomial draw. This gives the same distribution as resampling
the full table thousands of times, at the cost of a single aggregation.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlift.columns import DEFAULT_SEED
from hearthlift.functions.expressions import named, text
from hearthlift.operators.lift import RATES_AND_LIFT, outcome_counts, with_rates

REPLICATES = 2_000

# The four outcomes of a matched pair.
PAIR_OUTCOMES = {
    "both": "exposed_response = 1 AND control_response = 1",
    "exposed_only": "exposed_response = 1 AND control_response = 0",
    "control_only": "exposed_response = 0 AND control_response = 1",
    "neither": "exposed_response = 0 AND control_response = 0",
}


def bootstrap_households(
    households: DataFrame, replicates: int = REPLICATES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Resample exposed and control households independently and return rates and lift per ``itr_idx``."""
    resampled_df = _resample(
        outcome_counts(households),
        [],
        replicates,
        seed,
        exposed=["exposed_responders", "exposed_households - exposed_responders"],
        control=["control_responders", "controls - control_responders"],
    )
    responders = named(exposed_responders="exposed[0]", control_responders="control[0]")
    counts_df = resampled_df.select(
        "itr_idx", "exposed_households", "controls", *responders
    )
    return with_rates(counts_df).select("itr_idx", *RATES_AND_LIFT)


def count_pair_outcomes(pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count the matched pairs with each of the four outcomes, per group."""
    return pairs.groupBy(*group).agg(
        *named(**{name: f"count_if({cond})" for name, cond in PAIR_OUTCOMES.items()})
    )


def with_pair_rates(counts_df: DataFrame) -> DataFrame:
    """Add the number of pairs, both response rates and lift to the pair outcome counts."""
    totals = named(
        matched_pairs=" + ".join(f"`{name}`" for name in PAIR_OUTCOMES),
        exposed_households="matched_pairs",
        controls="matched_pairs",
        exposed_responders="`both` + exposed_only",
        control_responders="`both` + control_only",
    )
    return with_rates(counts_df.select("*", *totals)).select(
        *counts_df.columns, "matched_pairs", *RATES_AND_LIFT
    )


def bootstrap_pairs(
    counts_df: DataFrame,
    group: Sequence[str],
    replicates: int = REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample whole pairs from ``count_pair_outcomes`` output and return rates and lift per group and ``itr_idx``."""
    resampled_df = _resample(
        counts_df,
        group,
        replicates,
        seed,
        drawn=[f"`{name}`" for name in PAIR_OUTCOMES],
    )
    outcomes = named(
        **{name: f"drawn[{index}]" for index, name in enumerate(PAIR_OUTCOMES)}
    )
    return with_pair_rates(resampled_df.select(*group, "itr_idx", *outcomes)).select(
        *group, "itr_idx", *RATES_AND_LIFT
    )


def _resample(
    counts_df: DataFrame,
    group: Sequence[str],
    replicates: int,
    seed: int,
    **samples: Sequence[str],
) -> DataFrame:
    """Repeat each row per ``itr_idx`` and add an array column of resampled outcome counts for each sample."""
    if replicates < 1:
        raise ValueError("At least one replicate is needed")

    @F.pandas_udf("array<bigint>")
    def sample_multinomial(outcomes: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series(
            np.random.default_rng(row_seed).multinomial(
                observed.sum(), observed / max(observed.sum(), 1)
            )
            for observed, row_seed in zip(outcomes, seeds)
        )

    def build_sample_column(name: str, outcomes: Sequence[str]):
        seed_expr = f"shiftrightunsigned(xxhash64({', '.join([f'{int(seed)}L', text(name), 'itr_idx', *group])}), 1)"
        return sample_multinomial(
            F.expr(f"array({', '.join(outcomes)})"), F.expr(seed_expr)
        )

    replicates_df = counts_df.selectExpr(
        "*", f"explode(sequence(1L, {int(replicates)}L)) AS itr_idx"
    )
    return replicates_df.withColumns(
        {
            name: build_sample_column(name, outcomes)
            for name, outcomes in samples.items()
        }
    )
