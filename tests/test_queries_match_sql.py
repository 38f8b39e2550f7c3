"""Parity tests comparing each query that has reference SQL with the result of that SQL in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from hearthlift.queries import catalog
from tests.support import assert_same_rows, get_physical_plan, run_sql, tuples


def iter_queries_with_sql():
    for topic in catalog.TOPICS:
        module_name = f"hearthlift.queries.{topic}_sql"
        statements = vars(import_module(module_name)) if find_spec(module_name) else {}
        for name, query in catalog.get_topic_queries(topic).items():
            if name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


parametrize_queries = pytest.mark.parametrize(
    ("query", "statement"), list(iter_queries_with_sql())
)


def check(spark, data_dir, query, statement):
    result_df = query(spark, data_dir)
    expected_columns, expected_rows = run_sql(data_dir, statement)
    assert result_df.columns == expected_columns
    assert_same_rows(tuples(result_df), expected_rows)
    return result_df


@parametrize_queries
def test_matches_sql_on_sample_campaign(spark, sample, query, statement):
    check(spark, sample, query, statement)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_scalable_plan(
    spark, awkward, as_if_large, query, statement
):
    plan = get_physical_plan(check(spark, awkward, query, statement))
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BroadcastExchange",
        "EvalPython",
    ):
        assert operator not in plan


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty, query, statement):
    check(spark, empty, query, statement)
