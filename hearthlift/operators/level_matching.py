"""Greedy matching of *levels* (distinct scores with household counts), in passes over blocks of bounded size.

Each pass partitions the levels into blocks, and each block finalizes the pairs that no other block can affect.
Removing them leaves the rest of the matching unchanged, so any partitioning gives the same result. Two schemes alternate:

- Blocks of adjacent scores resolve almost all pairs where exposed and control scores are interleaved.
- Elsewhere, pairs nest around a point and would resolve at only one block per pass. But a pair encloses equal
  numbers of exposed households and controls, so the running total of exposed minus controls is the same at both
  endpoints. *Bands* (ranges of that total) are independent of each other, and resolve nested pairs in parallel.

Block boundaries shift by half a block between cycles, so that no pair stays split across blocks.
"""

import heapq
import math
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame

from hearthlift.execution import register_pickle_by_value
from hearthlift.functions.expressions import double, named
from hearthlift.operators.ordering import running_totals, with_neighbours, with_position
from hearthlift.sources.storage import materialize

register_pickle_by_value(__name__)

SIDES = ("control", "exposed")
SMALLEST_BLOCK = 8

# A block outputs flows (pair counts between two levels) and unmatched levels, each null in the other's columns.
FLOW_COLUMNS = {"exposed_ps": "double", "control_ps": "double", "pairs": "bigint"}
LEVEL_COLUMNS = {"ps": "double", "exposed": "int", "free": "bigint"}

_SIDE_SCORES = {
    side: f"IF(exposed = {exposed}, ps, NULL)" for exposed, side in enumerate(SIDES)
}


def match_in_passes(
    levels: DataFrame, caliper: float, block_size: int
) -> list[DataFrame]:
    """Match single-sided levels in blocks of at most ``block_size`` and return the flows finalized by each pass."""
    if block_size < SMALLEST_BLOCK:
        raise ValueError(f"A block must hold at least {SMALLEST_BLOCK} levels")
    flows, stalled = [], False
    for pass_index in count():
        use_bands, deferred = pass_index % 2, None
        if use_bands:
            active, deferred = _split_into_bands(levels, caliper, block_size // 2)
        elif stalled:
            active, deferred = _defer_excess_ties(levels, block_size // 2 - 2)
        else:
            active = levels.selectExpr("*", "0L AS band", "false AS unsure")
        result = materialize(
            _match_blocks(
                active,
                caliper,
                block_size,
                shift=pass_index // 2 % 2 * (block_size // 2),
            )
        )
        flows.append(result.where("pairs > 0").select(*FLOW_COLUMNS))
        num_flows, num_pending = result.selectExpr(
            "count(pairs)", "count(free)"
        ).first()
        if not (num_pending or use_bands):
            return flows
        stalled = stalled or not num_flows
        remaining = result.where("free > 0").select(*LEVEL_COLUMNS)
        remaining = remaining if deferred is None else remaining.union(deferred)
        levels = materialize(
            remaining.groupBy("ps", "exposed").agg(*named(free="sum(free)"))
        )


def _split_into_bands(
    levels: DataFrame, caliper: float, band_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split the levels where the running total of exposed minus controls crosses a multiple of ``band_size``.

    Scores so close that their distances may round to the same value are not guaranteed to pair in nested order.
    Bands containing such scores are returned separately and deferred to other passes.
    """
    near_tie = (
        f"least(ps - other_below, other_above - ps) <= {double(4 * math.ulp(caliper))}"
    )
    flagged = with_neighbours(levels, "ps", other="ps").select(
        *LEVEL_COLUMNS, *named(blurred=f"({near_tie}) IS TRUE")
    )
    cumulative = running_totals(
        flagged, [], ["ps"], rise="free * exposed", fall="free * (1 - exposed)"
    )
    banded = (
        cumulative.selectExpr(
            "*",
            "rise_before + fall_total - fall_before - free * (1 - exposed) AS bottom",
        )
        .selectExpr(
            "*",
            f"explode(sequence(bottom DIV {band_size}, (bottom + free - 1) DIV {band_size})) AS band",
        )
        .select(
            *("ps", "exposed", "band", "blurred"),
            *named(
                free=f"least(bottom + free, (band + 1) * {band_size}) - greatest(bottom, band * {band_size})"
            ),
        )
    )
    banded = materialize(banded)
    ambiguous_bands = materialize(banded.where("blurred").select("band").distinct())
    active = banded.join(ambiguous_bands, "band", "left_anti").selectExpr(
        *LEVEL_COLUMNS, "band", "false AS unsure"
    )
    return active, banded.join(ambiguous_bands, "band", "left_semi").select(
        *LEVEL_COLUMNS
    )


def _defer_excess_ties(levels: DataFrame, max_ties: int) -> tuple[DataFrame, DataFrame]:
    """Split the levels into active and deferred sets so that no run of tied levels exceeds half a block.

    Levels with the same rounded distance to the same partner are matched lowest first. The lowest ``max_ties`` are
    processed normally. The next and the highest are flagged ``unsure`` and act as placeholders for those in between.
    """
    partner = "coalesce(IF(exposed = 1, control_above, exposed_above), double('inf'))"
    gaps = with_neighbours(levels, "ps", **_SIDE_SCORES).select(
        *LEVEL_COLUMNS, *named(partner=partner, gap="partner - ps")
    )
    ranked = with_position(gaps, ["partner", "gap"], ["ps"])
    is_deferred = f"position BETWEEN {max_ties + 1} AND group_size - 2"
    is_placeholder = f"position >= {max_ties} AND group_size > {max_ties + 2}"
    active = ranked.where(f"NOT ({is_deferred})").select(
        *LEVEL_COLUMNS, *named(band="0L", unsure=is_placeholder)
    )
    return active, ranked.where(is_deferred).select(*LEVEL_COLUMNS)


def _match_blocks(
    banded: DataFrame, caliper: float, block_size: int, shift: int
) -> DataFrame:
    ranked = with_position(banded, ["band"], ["ps"])
    blocks = materialize(
        ranked.select(
            *banded.columns, *named(block=f"(position + {shift}) DIV {block_size}")
        )
    )
    neighbour_exprs = {
        f"{side}_{direction}": f"""{agg_fn}({agg_fn}({score})) OVER (
            PARTITION BY band ORDER BY block {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        for side, score in _SIDE_SCORES.items()
        for direction, agg_fn, order in (
            ("below", "max", "ASC"),
            ("above", "min", "DESC"),
        )
    }
    neighbours = blocks.groupBy("band", "block").agg(*named(**neighbour_exprs))

    def match_block(levels: pd.DataFrame) -> pd.DataFrame:
        return match_levels(levels, caliper)

    # Blocks are small but compute-heavy, so set the partition count explicitly instead of leaving it to AQE.
    num_partitions = int(banded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (
        blocks.repartition(num_partitions, "band", "block")
        .join(neighbours, ["band", "block"])
        .groupBy("band", "block")
    )
    return grouped.applyInPandas(
        match_block, ", ".join(map(" ".join, (FLOW_COLUMNS | LEVEL_COLUMNS).items()))
    )


def match_levels(levels: pd.DataFrame, caliper: float) -> pd.DataFrame:
    """Match one block, returning the flows that no other block can affect and the levels that may still match.

    The closest unmatched pair is always adjacent in score order, with ties broken by lowest score. A pair is
    deferred if it is flagged ``unsure`` or a *competitor* could match either level first. The initial competitors are
    the nearest levels outside the block; a deferred pair then becomes a competitor for the pairs further inside.
    """
    levels = levels.sort_values("ps")
    ps, side, unmatched, is_placeholder = (
        levels[name].tolist() for name in (*LEVEL_COLUMNS, "unsure")
    )
    below = [levels[f"{name}_below"].fillna(-math.inf).iloc[0] for name in SIDES]
    above = [levels[f"{name}_above"].fillna(math.inf).iloc[-1] for name in SIDES]
    competitor_below = list(below)
    competitor_above = list(above)
    prev_level = {level: level - 1 for level in range(len(ps))}
    next_level = {level: level + 1 for level in range(len(ps))}
    candidates, flows = [], []

    def push_candidate(low: int, high: int) -> None:
        if (
            low >= 0
            and high < len(ps)
            and side[low] != side[high]
            and ps[high] - ps[low] <= caliper
        ):
            heapq.heappush(candidates, (ps[high] - ps[low], low, high))

    for level in range(len(ps)):
        push_candidate(level, level + 1)

    while candidates:
        distance, adjacent, high = heapq.heappop(candidates)
        if not (unmatched[adjacent] and unmatched[high]):
            continue
        # Floating-point rounding can give a lower level on the same side an equal distance; it then wins the tie.
        low = adjacent
        while (
            (lower := prev_level[low]) >= 0
            and side[lower] == side[low]
            and ps[high] - ps[lower] == distance
        ):
            low = lower

        competitor_distance = min(
            ps[high] - competitor_below[side[low]],
            ps[low] - competitor_below[side[high]],
        )
        if (
            is_placeholder[low]
            or is_placeholder[high]
            or competitor_distance <= distance
        ):
            for level in (adjacent, high):
                competitor_below[side[level]] = max(
                    competitor_below[side[level]], ps[level]
                )
        elif (
            competitor_above[side[low]] - ps[high] < distance
            or competitor_above[side[high]] <= ps[high]
        ):
            for level in (low, high):
                competitor_above[side[level]] = min(
                    competitor_above[side[level]], ps[level]
                )
        else:
            exposed, control = (low, high) if side[low] else (high, low)
            num_pairs = min(unmatched[low], unmatched[high])
            flows.append((ps[exposed], ps[control], num_pairs))
            for level in (low, high):
                unmatched[level] -= num_pairs
                if not unmatched[level]:
                    lower = prev_level[level]
                    higher = next_level[level]
                    next_level[lower], prev_level[higher] = higher, lower
                    push_candidate(lower, higher)
            if low != adjacent:
                push_candidate(adjacent, high)

    remaining = levels.assign(free=unmatched).query("free > 0")[list(LEVEL_COLUMNS)]
    matched = pd.DataFrame(flows, columns=list(FLOW_COLUMNS), dtype=float)
    return pd.concat(
        [matched, remaining[_has_candidate_match(remaining, below, above, caliper)]]
    )


def _has_candidate_match(
    levels: pd.DataFrame, below: list[float], above: list[float], caliper: float
) -> pd.Series:
    has_candidate = pd.Series(False, levels.index)
    for side in range(len(SIDES)):
        scores = levels["ps"].where(levels["exposed"] == side)
        gaps = (
            levels["ps"] - scores.ffill().fillna(below[side]),
            scores.bfill().fillna(above[side]) - levels["ps"],
        )
        for gap in gaps:
            has_candidate |= (
                (levels["exposed"] != side) & (gap <= caliper) & (gap < math.inf)
            )
    return has_candidate
