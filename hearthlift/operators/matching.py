"""Nearest-neighbour propensity score matching of exposed households to controls, with replacement.

``households`` has one row per id, with its propensity score ``ps`` and 0/1 columns ``exposed`` and ``response``.
Scores are heavily tied, so the search runs on distinct scores and never generates household pairs.
"""

from pyspark.sql import DataFrame

from hearthlift.columns import CHANNELS, ID_COLUMN
from hearthlift.functions.expressions import (
    aggregate_to_rows,
    explode_rows,
    double,
    flag,
    named,
    text,
    total,
)
from hearthlift.operators.exposure import AUDIENCES
from hearthlift.operators.lift import COUNT_EXPRS, with_lift
from hearthlift.operators.ordering import running_totals, with_neighbours
from hearthlift.operators.skew import spread_join
from hearthlift.sources.storage import materialize


def common_support(households: DataFrame, num_bins: int = 20) -> DataFrame:
    """Return exposed and control counts and shares per equal-width propensity bin, including empty bins."""
    bin_counts = households.groupBy(
        *named(score_bin=f"least(int(floor(ps * {double(num_bins)})), {num_bins - 1})")
    ).agg(
        *named(
            counts=f"struct({COUNT_EXPRS['exposed_households']} AS exposed, {COUNT_EXPRS['controls']} AS controls)"
        )
    )
    # There is at most one row per bin, so collect them into a map to get the totals and fill in the empty bins.
    histogram = bin_counts.agg(
        *named(
            histogram="map_from_entries(collect_list(struct(score_bin, counts)))",
            all_exposed="sum(counts.exposed)",
            all_controls="sum(counts.controls)",
        )
    )
    return histogram.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS score_bin"
    ).select(
        "score_bin",
        *named(
            exposed_households="coalesce(try_element_at(histogram, score_bin).exposed, 0)",
            controls="coalesce(try_element_at(histogram, score_bin).controls, 0)",
            exposed_share="try_divide(exposed_households, all_exposed)",
            control_share="try_divide(controls, all_controls)",
            supported=flag("exposed_households > 0 AND controls > 0"),
        ),
    )


def find_nearest_controls(households: DataFrame) -> DataFrame:
    """Return each exposed household's distance to its nearest controls, the number of ties and one control id."""
    households = materialize(households.select(ID_COLUMN, "ps", "exposed"))
    scores = households.groupBy("ps").agg(
        *named(
            wanted=f"{COUNT_EXPRS['exposed_households']} > 0",
            controls=COUNT_EXPRS["controls"],
            responders="0L",
            control_id=f"min(IF(exposed = 0, {ID_COLUMN}, NULL))",
        )
    )
    exposed = households.filter("exposed = 1").drop("exposed")
    return spread_join(exposed, _find_nearest_scores(scores), "ps").select(
        ID_COLUMN, "ps", "control_id", "distance", "tied_controls"
    )


def matched_lift(households: DataFrame) -> DataFrame:
    """Compute lift per audience, using the mean response of each household's nearest controls as the baseline."""
    group_counts = materialize(
        households.groupBy("ps", "exposed", *CHANNELS).agg(
            *named(size="count(*)", responding="sum(response)")
        )
    )
    scores = group_counts.groupBy("ps").agg(
        *named(
            wanted="max(exposed) = 1",
            controls=total("size", "exposed = 0"),
            responders=total("responding", "exposed = 0"),
            control_id="string(NULL)",
        )
    )

    def build_aggs(name: str, predicate: str) -> dict[str, str]:
        audience_size = total("size", predicate)
        expected_responders = f"sum(IF({predicate}, size * try_divide(tied_responders, tied_controls), NULL))"
        return {
            "audience": text(name),
            "households": audience_size,
            "exposed_response_rate": f"try_divide({total('responding', predicate)}, {audience_size})",
            "nonexposed_response_rate": f"try_divide({expected_responders}, {audience_size})",
        }

    matched = group_counts.filter("exposed = 1").join(
        _find_nearest_scores(scores), "ps"
    )
    return with_lift(
        aggregate_to_rows(
            matched,
            (build_aggs(name, predicate) for name, predicate in AUDIENCES.items()),
        )
    )


def _find_nearest_scores(scores: DataFrame) -> DataFrame:
    """For each ``wanted`` score, return the distance to the nearest controls, their totals and one control id."""
    candidates = ("control_here", "control_below", "control_above")

    def get_if_tied(col: str, field: str) -> str:
        return f"IF(abs(ps - {col}.ps) = distance, {col}.{field}, NULL)"

    control_expr = (
        "IF(controls > 0, struct(ps, controls, responders, control_id), NULL)"
    )
    neighbours = with_neighbours(scores, "ps", control=control_expr).select(
        "*",
        *named(
            control_here=control_expr,
            distance=f"least({', '.join(f'abs(ps - {col}.ps)' for col in candidates)})",
        ),
    )
    nearest = materialize(
        neighbours.select(
            *("ps", "wanted", "controls", "responders", "distance"),
            *named(
                control_id=f"coalesce({', '.join(get_if_tied(col, 'control_id') for col in candidates)})",
                tied_controls=" + ".join(
                    f"coalesce({get_if_tied(col, 'controls')}, 0)" for col in candidates
                ),
                tied_responders=" + ".join(
                    f"coalesce({get_if_tied(col, 'responders')}, 0)"
                    for col in candidates
                ),
                lowest=f"coalesce({get_if_tied('control_below', 'ps')}, ps)",
                highest=f"coalesce({get_if_tied('control_above', 'ps')}, ps)",
            ),
        )
    )
    # Subtraction is exact for doubles within a factor of two (the common case), so only adjacent scores can tie.
    is_inexact = "coalesce(distance > 0 AND distance >= lowest, false)"
    resolved = nearest.filter(f"wanted AND NOT {is_inexact}")
    distant_scores = nearest.filter(f"wanted AND {is_inexact}")
    if distant_scores.isEmpty():
        return resolved
    return resolved.unionByName(
        _with_all_ties(distant_scores, nearest), allowMissingColumns=True
    )


def _with_all_ties(distant_scores: DataFrame, scores: DataFrame) -> DataFrame:
    """Recount ties for scores so far from any control that several control scores round to the same distance.

    The tied scores form an interval, so their totals are the difference between the running totals at its bounds.
    """
    bounds = explode_rows(
        [
            {"at": _find_tie_boundary("lowest", -1), "edge": "-1"},
            {"at": _find_tie_boundary("highest", 1), "edge": "1"},
        ]
    )
    events = distant_scores.select("ps", "distance", "control_id", bounds).unionByName(
        scores.selectExpr("ps AS at", "0 AS edge", "controls", "responders"),
        allowMissingColumns=True,
    )
    return (
        running_totals(
            events,
            [],
            ["at", "edge", "ps"],
            controls="controls",
            responders="responders",
        )
        .filter("edge <> 0")
        .groupBy("ps", "distance", "control_id")
        .agg(
            *named(
                tied_controls="sum(edge * controls_before)",
                tied_responders="sum(edge * responders_before)",
            )
        )
    )


def _find_tie_boundary(nearest_col: str, direction: int) -> str:
    """Build a SQL binary search for the farthest double beyond ``nearest_col`` still at ``distance`` from ``ps``."""
    bounds = (
        f"array({nearest_col}, {nearest_col} + distance * {double(direction * 2**-51)})"
    )
    midpoint = "(b[0] + b[1]) / 2"
    bisect_step = f"(b, step) -> IF(abs(ps - {midpoint}) = distance, array({midpoint}, b[1]), array(b[0], {midpoint}))"
    return f"aggregate(sequence(1, 64), {bounds}, {bisect_step})[0]"
