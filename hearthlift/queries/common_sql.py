"""Shared DuckDB SQL fragments for the reference queries. They favour readability over performance.

Each CTE constant holds one or more CTEs for a ``WITH`` clause, including their dependencies.
"""

from hearthlift import columns

COVARIATES = ", ".join(columns.COVARIATES)
COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in columns.COVARIATES)
QUALIFIES = "visit_duration_minutes BETWEEN 30 AND 240"
KNOWN_CHANNEL = "channel IN ('tvonly', 'webonly', 'tvandweb')"
FIELDS = "CASE WHEN rtrim(raw_line, '|') = '' THEN [] ELSE string_split(rtrim(raw_line, '|'), '|') END"


def integer(expr: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS {sql_type}) END"


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def code(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER)"


def time(expr: str) -> str:
    value = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({value}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({value}) > 0 THEN {value} END"


def levels(table: str) -> str:
    """Build SQL that unpivots the covariates, adding ``covariate_no``, ``covariate`` and ``level_text``."""
    return " UNION ALL ".join(
        f"SELECT *, {index} AS covariate_no, '{name}' AS covariate, {name}::VARCHAR AS level_text FROM {table}"
        for index, name in enumerate(columns.COVARIATES)
    )


TYPED = ", ".join(
    f"{code(name)} AS {name}" if name in columns.CODED_COLUMNS else name
    for name in columns.COVARIATES
)

RATES_AND_LIFT = """
    avg(response) FILTER (exposed = 1) AS exposed_response_rate,
    avg(response) FILTER (exposed = 0) AS nonexposed_response_rate,
    exposed_response_rate - nonexposed_response_rate AS lift"""

OUTCOMES = f"""
    coalesce(household_id IN (SELECT household_id FROM feeds), false)::INTEGER AS exposed,
    coalesce(household_id IN (SELECT household_id FROM visits WHERE {QUALIFIES}), false)::INTEGER AS response"""

CHANNEL_FLAGS = """
    coalesce(household_id IN (SELECT household_id FROM feeds WHERE channel = 'tvonly'), false)::INTEGER AS tvonly,
    coalesce(household_id IN (SELECT household_id FROM feeds WHERE channel = 'webonly'), false)::INTEGER AS webonly,
    coalesce(household_id IN (SELECT household_id FROM feeds WHERE channel = 'tvandweb'), false)::INTEGER AS tvandweb,
    coalesce(household_id IN (SELECT household_id FROM feeds), false)::INTEGER AS exposurestatus"""

SOURCES = """
sources AS (
    SELECT *, 'universe_a' AS source_name FROM universe_a
    UNION ALL
    SELECT *, 'universe_b' AS source_name FROM universe_b)"""

UNIVERSE = f"""{SOURCES},
universe AS (SELECT DISTINCT household_id, {COVARIATES} FROM sources WHERE {COMPLETE})"""

TYPED_UNIVERSE = f"""{UNIVERSE},
typed_universe AS (
    SELECT DISTINCT * FROM (SELECT household_id, {TYPED} FROM universe)
    WHERE household_id IS NOT NULL AND {COMPLETE})"""

FEEDS = f"""
feeds AS (
    SELECT channel, delivered_ts, f[1] AS household_id, f[2] AS dma, f[3] AS first_text, f[4] AS last_text,
           {time("f[3]")} AS first_time, {time("f[4]")} AS last_time
    FROM (SELECT *, {FIELDS} AS f FROM exposure_lines)
    WHERE {KNOWN_CHANNEL} AND len(f) >= 4)"""

AUDIENCES = """
audiences AS (SELECT unnest(['tvonly', 'webonly', 'tvandweb', 'any']) AS audience),
audience_lines AS (SELECT unnest([channel, 'any']) AS audience, * FROM feeds),
audience_members AS (SELECT DISTINCT audience, household_id FROM audience_lines)"""

HOUSEHOLDS = f"""{UNIVERSE}, {FEEDS},
households AS (
    SELECT household_id, {OUTCOMES}
    FROM (SELECT DISTINCT household_id FROM universe WHERE household_id IS NOT NULL))"""

SCORED_HOUSEHOLDS = f"""{FEEDS},
scored AS (
    SELECT household_id, {COVARIATES}, probability_1 AS ps, {OUTCOMES}
    FROM prior_scores
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY probability_1 DESC, {COVARIATES}) = 1)"""

REPLICATES = f"""
lift_fields AS (
    SELECT run_id, f[1] AS itr_idx, {integer("f[1]", "BIGINT")} AS iteration,
           {number("f[2]")} AS exposed_response_rate, {number("f[3]")} AS nonexposed_response_rate,
           {number("f[4]")} AS lift
    FROM (SELECT *, {FIELDS} AS f FROM lift_lines)),
replicates AS (
    SELECT * FROM lift_fields
    WHERE exposed_response_rate IS NOT NULL AND nonexposed_response_rate IS NOT NULL AND lift IS NOT NULL)"""

PRESCORED = f"""
prescored_fields AS (
    SELECT f[1] AS household_id, {integer("f[2]")} AS estimated_hh_income, {integer("f[3]")} AS household_size,
           {integer("f[4]")} AS number_adults, {integer("f[5]")} AS number_children,
           f[6] AS tvonly, f[7] AS webonly, f[8] AS tvandweb, {integer("f[9]")} AS exposurestatus,
           {integer("f[10]")} AS predict, {number("f[11]")} AS p0, {number("f[12]")} AS p1
    FROM (SELECT {FIELDS} AS f FROM prescored_lines)),
prescored AS (SELECT * FROM prescored_fields WHERE COLUMNS(*) IS NOT NULL)"""
