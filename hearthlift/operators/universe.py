"""The household universe: all households with known attributes that the campaign could have reached."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlift.columns import CODED_COLUMNS, COVARIATES, ID_COLUMN
from hearthlift.functions.expressions import explode_rows, named, text, texts, total
from hearthlift.functions.parsing import to_code
from hearthlift.sources.storage import materialize


def is_complete(columns: Sequence[str] = COVARIATES) -> str:
    """Return a SQL predicate that checks that all the columns are non-null."""
    return "({})".format(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def union_complete_rows(
    sources: Iterable[DataFrame],
    covariates: Sequence[str] = COVARIATES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Union the sources and drop rows with a null covariate. Duplicates and null ids are kept."""
    unioned = reduce(
        DataFrame.unionByName,
        (source.select(ID_COLUMN, *covariates, *also) for source in sources),
    )
    return unioned.filter(is_complete(covariates))


def get_distinct_households(
    sources: Iterable[DataFrame], covariates: Sequence[str] = COVARIATES
) -> DataFrame:
    """Return the universe of distinct, complete rows. A household with conflicting covariates keeps each variant."""
    return union_complete_rows(sources, covariates).distinct()


def with_typed_covariates(
    df: DataFrame, coded_cols: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Cast the coded covariates to int. An unparseable code becomes null and its row is kept."""
    return df.withColumns({name: F.expr(to_code(name)) for name in coded_cols})


def prepare_model_rows(df: DataFrame) -> DataFrame:
    """Cast the covariates and keep the rows that a model can use: those with an id and every covariate."""
    return with_typed_covariates(df).filter(is_complete([ID_COLUMN, *COVARIATES]))


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique 64-bit ``row_id``. The result is materialized because recomputation could change the ids."""
    return materialize(df.selectExpr("monotonically_increasing_id() AS row_id", "*"))


def find_covariate_conflicts(
    universe: DataFrame, covariates: Sequence[str] = COVARIATES
) -> DataFrame:
    """Return the households with multiple rows, and the covariates on which those rows conflict.

    Only a count and each covariate's min and max are needed, so hot ids are pre-aggregated map-side.
    """
    conflicts_sql = ", ".join(
        f"IF(min({name}) <> max({name}), {text(name)}, NULL)" for name in covariates
    )
    agg_exprs = named(
        descriptions="count(*)", differing=f"concat_ws(',', {conflicts_sql})"
    )
    return (
        universe.filter(f"{ID_COLUMN} IS NOT NULL")
        .groupBy(ID_COLUMN)
        .agg(*agg_exprs)
        .filter("descriptions > 1")
    )


def compute_attrition(source_a: DataFrame, source_b: DataFrame) -> DataFrame:
    """Return a single row reconciling the source row counts with the universe, scanning each source once."""
    tagged_rows = source_a.selectExpr(
        ID_COLUMN, *COVARIATES, "true AS from_a"
    ).unionByName(source_b.selectExpr(ID_COLUMN, *COVARIATES, "false AS from_a"))
    variant_counts = tagged_rows.groupBy(ID_COLUMN, *COVARIATES).agg(
        *named(
            in_a="count_if(from_a)", in_b="count_if(NOT from_a)", complete=is_complete()
        )
    )
    id_counts = variant_counts.groupBy(ID_COLUMN).agg(
        *named(
            seen_a="sum(in_a)",
            seen_b="sum(in_b)",
            kept_a=total("in_a", "complete"),
            kept_b=total("in_b", "complete"),
            descriptions="count_if(complete)",
        )
    )
    return id_counts.agg(
        *named(
            rows_a=total("seen_a"),
            rows_b=total("seen_b"),
            incomplete_rows=total("seen_a + seen_b - kept_a - kept_b"),
            repeated_rows=total("kept_a + kept_b - descriptions"),
            universe_rows=total("descriptions"),
            null_id_rows=total("descriptions", f"{ID_COLUMN} IS NULL"),
            households=f"count(IF(descriptions > 0, {ID_COLUMN}, NULL))",
            households_in_both=f"count(IF(kept_a > 0 AND kept_b > 0, {ID_COLUMN}, NULL))",
            households_lost=f"count(IF(descriptions = 0, {ID_COLUMN}, NULL))",
        )
    )


def profile_covariate_values(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return every raw covariate value in each source, with its frequency and parsed int value."""
    unpivot_expr = explode_rows(
        {"covariate": text(name), "raw_value": name} for name in COVARIATES
    )

    def profile_source(source_name: str, source: DataFrame) -> DataFrame:
        value_counts = (
            source.select(unpivot_expr)
            .groupBy("covariate", "raw_value")
            .agg(*named(row_count="count(*)"))
        )
        return value_counts.select(
            *named(source_name=text(source_name)),
            "covariate",
            "raw_value",
            *named(
                typed_value=f"IF(covariate IN ({texts(CODED_COLUMNS)}), {to_code('raw_value')}, NULL)"
            ),
            "row_count",
            (F.col("row_count") / source.selectExpr("count(*)").scalar()).alias(
                "row_share"
            ),
        )

    return reduce(
        DataFrame.unionByName,
        (profile_source(name, source) for name, source in sources.items()),
    )


def summarize_id_matches(
    inputs: Mapping[str, DataFrame], universe: DataFrame
) -> DataFrame:
    """Count each input's ids and rows by their match status against the universe.

    An id is ``misspelt`` if it matches only after normalizing case and trimming surrounding spaces and quotes.
    """
    normalized_id_expr = f"upper(trim(BOTH ' \"' FROM {ID_COLUMN}))"
    tagged_inputs = (
        df.select(*named(table_name=text(name)), ID_COLUMN)
        for name, df in inputs.items()
    )
    id_counts = (
        reduce(DataFrame.unionByName, tagged_inputs)
        .groupBy("table_name", ID_COLUMN)
        .agg(*named(row_count="count(*)", plain=normalized_id_expr))
    )
    exact_ids = universe.selectExpr(ID_COLUMN, "true AS exact").distinct()
    normalized_ids = universe.selectExpr(
        f"{normalized_id_expr} AS plain", "true AS loose"
    ).distinct()
    status_expr = f"""CASE WHEN {ID_COLUMN} IS NULL THEN 'missing' WHEN exact THEN 'known'
                      WHEN loose THEN 'misspelt' ELSE 'unknown' END"""
    return (
        id_counts.join(exact_ids, ID_COLUMN, "left")
        .join(normalized_ids, "plain", "left")
        .groupBy("table_name", *named(status=status_expr))
        .agg(*named(ids=f"count({ID_COLUMN})", row_count="sum(row_count)"))
    )


def current_records(records: DataFrame, precedence: Sequence[str]) -> DataFrame:
    """Return the latest record for each household by ``refreshed_ts``, treating null as the oldest.

    Ties are broken by the ``source_name`` that comes last in ``precedence``, then by the smallest covariates.
    """
    sort_keys = (
        "refreshed_ts IS NULL",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' - refreshed_ts",
        f"-array_position(array({texts(precedence)}), source_name)",
    )
    output_cols = (*COVARIATES, "refreshed_ts", "source_name")
    latest_records = records.groupBy(ID_COLUMN).agg(
        *named(best=f"min(struct({', '.join(sort_keys + output_cols)}))")
    )
    return latest_records.select(ID_COLUMN, *(f"best.{name}" for name in output_cols))
