"""Greedy one-to-one propensity score matching without replacement, closest pairs first.

The result is equivalent to enumerating all exposed-control pairs within the caliper, sorting them by distance,
exposed score, control score, exposed id and control id, and accepting each pair whose households are both
still unmatched. That cross join is never computed. Households with equal scores are interchangeable apart from
the id tie-break, so the matching is first solved for *levels*, the distinct scores with their household counts
(see ``level_matching``). This produces *flows*: the number of pairs between two levels, with a start offset into
each level's id order. Households are then ranked by id within their level and joined to the flows by rank.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hearthlift.columns import ID_COLUMN
from hearthlift.execution import run_concurrently
from hearthlift.functions.expressions import flag, named
from hearthlift.operators.level_matching import FLOW_COLUMNS, SIDES, match_in_passes
from hearthlift.operators.lift import COUNT_EXPRS
from hearthlift.operators.ordering import running_totals_per_key, with_position
from hearthlift.operators.skew import repeat_rows
from hearthlift.sources.storage import materialize

CALIPER = 0.01
LEVELS_PER_TASK = 50_000

DISTANCE_EXPR = "abs(exposed_ps - control_ps)"


def pair_households(
    households: DataFrame,
    caliper: float = CALIPER,
    carry: Sequence[str] = (),
    levels_per_task: int = LEVELS_PER_TASK,
) -> DataFrame:
    """Return one row per matched pair, with its ``distance`` and each side's id, score and ``carry`` columns.

    ``households`` has one row per id, with its propensity score ``ps`` and a 0/1 column ``exposed``.
    """
    households = materialize(
        households.selectExpr(f"{ID_COLUMN} AS id", "ps", "exposed", *carry)
    )
    ranked, flows = run_concurrently(
        households.sparkSession,
        lambda: with_position(households, ["exposed", "ps"], ["id"]),
        lambda: _compute_flows(households, caliper, levels_per_task),
    )
    pairs = repeat_rows(flows, "pairs").select(
        "exposed_ps",
        "control_ps",
        *named(**{f"{side}_position": f"{side}_start + copy_no" for side in SIDES}),
    )
    for exposed, side in enumerate(SIDES):
        prefixed_cols = named(
            **{f"{side}_{name}": name for name in ("id", "ps", "position", *carry)}
        )
        side_households = ranked.filter(f"exposed = {exposed}").select(*prefixed_cols)
        # Force a sort-merge join: Spark estimates the pairs to be as small as the flows and would broadcast them.
        pairs = pairs.hint("merge").join(
            side_households, [f"{side}_ps", f"{side}_position"]
        )
    return pairs.select(
        "exposed_id",
        "control_id",
        "exposed_ps",
        "control_ps",
        *named(distance=DISTANCE_EXPR),
        *(f"{side}_{name}" for name in carry for side in reversed(SIDES)),
    )


def _compute_flows(
    households: DataFrame, caliper: float, levels_per_task: int
) -> DataFrame:
    counts = materialize(
        households.groupBy("ps").agg(
            *named(
                treated=COUNT_EXPRS["exposed_households"],
                controls=COUNT_EXPRS["controls"],
            )
        )
    )
    # Match equal scores first, which leaves each level with unmatched households on one side only.
    exact_matches = (
        counts.selectExpr("ps", "ps", "least(treated, controls)")
        .toDF(*FLOW_COLUMNS)
        .filter("pairs > 0")
    )
    levels = counts.select(
        "ps", *named(exposed=flag("treated > controls"), free="abs(treated - controls)")
    )
    flows = reduce(
        DataFrame.union,
        match_in_passes(levels.filter("free > 0"), caliper, levels_per_task),
        exact_matches,
    )

    # Assign each level's households to its flows in greedy order, regardless of which pass found them. The
    # zero-distance flow comes first on both sides, and all other flows for that score draw from its surplus side.
    endpoints = flows.selectExpr(
        "*", "explode(array_distinct(array(exposed_ps, control_ps))) AS ps"
    )
    order_by = ["distance", "exposed_ps", "control_ps"]
    endpoints = running_totals_per_key(
        endpoints.selectExpr("*", f"{DISTANCE_EXPR} AS distance"),
        "ps",
        order_by,
        taken="pairs",
    )
    start_offsets = {
        f"{side}_start": f"max(IF(ps = {side}_ps, taken_before, NULL))"
        for side in SIDES
    }
    return materialize(endpoints.groupBy(*FLOW_COLUMNS).agg(*named(**start_offsets)))
