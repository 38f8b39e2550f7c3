"""Campaign exposure and reach by household, channel and time.

``feeds`` holds the typed exposure feed records, including duplicates. Every operator first aggregates them to one
row per household, so a catch-all id is reduced by map-side aggregation and cannot skew a join.
"""

from pyspark.sql import DataFrame

from hearthlift.columns import CHANNELS, ID_COLUMN
from hearthlift.functions.expressions import (
    aggregate_to_rows,
    any_flag,
    explode_rows,
    flag,
    named,
    text,
    total,
)
from hearthlift.functions.parsing import to_time
from hearthlift.operators.skew import spread_join

# Reporting audiences, each mapped to its predicate on the channel flags. Audiences may overlap.
AUDIENCES = {
    **{channel: f"{channel} = 1" for channel in CHANNELS},
    "any": f"{any_flag(CHANNELS)} = 1",
}

# Assigns a household to exactly one audience based on its channel flags.
EXCLUSIVE_AUDIENCE = """CASE WHEN tvonly + webonly + tvandweb = 0 THEN 'none'
                             WHEN webonly + tvandweb = 0 THEN 'tvonly'
                             WHEN tvonly + tvandweb = 0 THEN 'webonly'
                             ELSE 'tvandweb' END"""

LINE_FLAGS = {channel: flag(f"channel = {text(channel)}") for channel in CHANNELS}

# An HLL sketch with 2^14 registers uses at most 16 KB and has a relative standard error of about 0.8%.
SKETCH_BITS = 14


def aggregate_channel_flags(feeds: DataFrame, **also: str) -> DataFrame:
    """Aggregate the feeds to one row per id, with a 0/1 flag per channel and any extra aggregates in ``also``."""
    return feeds.groupBy(ID_COLUMN).agg(
        *named(**{name: f"max({expr})" for name, expr in LINE_FLAGS.items()}, **also)
    )


def with_exposure(
    households: DataFrame, feeds: DataFrame, spread: bool = False
) -> DataFrame:
    """Add a 0/1 flag per channel and ``exposurestatus``, without dropping or duplicating rows.

    In deduplicated input, a hot key has at most one row per covariate combination, regardless of table size.
    For a stored table without that guarantee, set ``spread`` to detect hot keys and salt the join.
    """
    join_fn = spread_join if spread else DataFrame.join
    flagged = join_fn(
        households, aggregate_channel_flags(feeds), ID_COLUMN, "left"
    ).fillna(0, list(CHANNELS))
    return flagged.select("*", *named(exposurestatus=any_flag(CHANNELS)))


def get_exposed_ids(feeds: DataFrame) -> DataFrame:
    """Return the distinct ids in the feeds, each with ``exposed`` = 1."""
    return feeds.select(ID_COLUMN).distinct().selectExpr(ID_COLUMN, "1 AS exposed")


def get_timestamped_exposures(feeds: DataFrame) -> DataFrame:
    """Return each record's id, first exposure timestamp and channel, dropping records with an invalid timestamp."""
    parsed = feeds.select(
        ID_COLUMN, *named(first_exposed_ts=to_time("first_exposed_ts")), "channel"
    )
    return parsed.filter("first_exposed_ts IS NOT NULL")


def audience_sizes(feeds: DataFrame, universe: DataFrame) -> DataFrame:
    """Count feed lines and households per audience, with the household match rate against the universe."""
    line_counts = {channel: f"{channel}_lines" for channel in CHANNELS}
    counts = aggregate_channel_flags(
        feeds,
        **{line_counts[channel]: f"sum({LINE_FLAGS[channel]})" for channel in CHANNELS},
    )
    line_counts["any"] = " + ".join(line_counts.values())
    universe_ids = (
        universe.select(ID_COLUMN).distinct().selectExpr(ID_COLUMN, "true AS known")
    )
    audience_aggs = (
        {
            "audience": text(audience),
            "line_count": total(line_counts[audience]),
            "households": f"count_if({predicate})",
            "in_universe": f"count_if({predicate} AND known)",
        }
        for audience, predicate in AUDIENCES.items()
    )
    sizes = aggregate_to_rows(
        counts.join(universe_ids, ID_COLUMN, "left"), audience_aggs
    )
    return sizes.select("*", *named(match_rate="try_divide(in_universe, households)"))


def audience_overlap(feeds: DataFrame) -> DataFrame:
    """Count households per channel combination. Disjoint feeds produce only single-channel combinations."""
    combinations = (
        aggregate_channel_flags(feeds)
        .groupBy(*CHANNELS)
        .agg(*named(households="count(*)"))
    )
    # There are at most seven combinations, so collect them into one row to get the total without a second scan.
    collected = combinations.agg(
        *named(combinations="collect_list(struct(*))", everyone="sum(households)")
    )
    return collected.selectExpr("inline(combinations)", "everyone").select(
        *CHANNELS,
        "households",
        *named(
            household_share="households / everyone",
            is_exclusive=flag(f"{' + '.join(CHANNELS)} = 1"),
        ),
    )


def assign_exclusive_audiences(feeds: DataFrame) -> DataFrame:
    """Return one row per household with its exclusive audience and first and last valid exposure timestamps."""
    households = aggregate_channel_flags(
        feeds,
        first_exposed_ts=f"min({to_time('first_exposed_ts')})",
        last_exposed_ts=f"max({to_time('last_exposed_ts')})",
    )
    return households.select(
        ID_COLUMN,
        *named(audience=EXCLUSIVE_AUDIENCE),
        "first_exposed_ts",
        "last_exposed_ts",
    )


def cumulative_reach(feeds: DataFrame) -> DataFrame:
    """Count newly reached and cumulative households per audience and date."""
    exposure_dates = feeds.select(
        ID_COLUMN, "channel", *named(day=f"date({to_time('first_exposed_ts')})")
    )
    first_date_exprs = {
        channel: f"min(IF(channel = {text(channel)}, day, NULL))"
        for channel in CHANNELS
    }
    first_date_exprs["any"] = "min(day)"
    daily_reach = (
        exposure_dates.groupBy(ID_COLUMN)
        .agg(*named(**first_date_exprs))
        .select(
            explode_rows(
                {"audience": text(audience), "reach_date": f"`{audience}`"}
                for audience in first_date_exprs
            )
        )
        .filter("reach_date IS NOT NULL")
        .groupBy("audience", "reach_date")
        .agg(*named(new_households="count(*)"))
    )
    # Each window partition has one row per calendar day, regardless of the number of households.
    running_total = (
        "sum(new_households) OVER (PARTITION BY audience ORDER BY reach_date)"
    )
    return daily_reach.select("*", *named(cumulative_households=running_total))


def approx_reach(feeds: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate distinct households per channel and market, with subtotals and a grand total (null means "all").

    Each record is added to one HLL sketch; the totals merge those sketches instead of recounting the records.
    """
    # Hash ids first because the sketch ignores empty strings, and an empty string is a valid id.
    sketches = feeds.groupBy("channel", "dma").agg(
        *named(
            lines="count(*)",
            sketch=f"hll_sketch_agg(xxhash64({ID_COLUMN}), {int(sketch_bits)})",
        )
    )
    return sketches.cube("channel", "dma").agg(
        *named(
            line_count="sum(lines)",
            households="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )
