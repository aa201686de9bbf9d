"""Check queries against their DuckDB reference SQL on realistic and edge-case tables, and run them on empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from panelmend.catalog import get_all_queries
from panelmend.plans.statements import get_query_sql
from tests.support import assert_matches_sql, get_physical_plan, get_scale_folder

QUERIES = get_all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := get_query_sql(query))
}

# Reports with a fixed set of stages, checks, columns or bins still return those rows on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "literal_full_refresh": 3,
    "published_row_counts": 2,
    "literal_profile_differences": 6,
    "raw_column_profile": 55,
    "range_violation_report": 3,
    "late_payment_histogram": 16,
    "stable_field_conflicts": 5,
    "train_test_drift": 5,
    "approx_outlier_quantiles": 36,
    "silver_release_checks": 9,
    "distinct_customers": 1,
    "input_row_counts": 4,
    "extract_customer_count": 1,
    "age_histogram": 30,
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check_against_sql(spark: SparkSession, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
    assert_matches_sql(result_df, STATEMENTS[name], folder)


def check_without_input(spark: SparkSession, name: str, folder: str) -> None:
    assert len(QUERIES[name](spark, folder).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.fixture(scope="module")
def outcomes(
    request, spark, skewed_spark, odd_folder, empty_folder
) -> Iterator[dict[str, Future]]:
    """Run the selected checks in a thread pool, since query planning dominates runtime on small tables."""
    test_configs = {
        test_matches_sql_on_realistic_tables: (
            check_against_sql,
            spark,
            get_scale_folder("sf0.001"),
        ),
        test_matches_sql_on_odd_tables_with_hot_keys: (
            check_against_sql,
            skewed_spark,
            odd_folder,
        ),
        test_survives_empty_tables: (check_without_input, spark, empty_folder),
    }
    pool = ThreadPoolExecutor(6)
    futures = {}
    for item in request.session.items:
        if item.function in test_configs:
            check, session, folder = test_configs[item.function]
            futures[item.nodeid] = pool.submit(
                check, session, item.callspec.params["name"], folder
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_realistic_tables(name, outcomes, request):
    outcomes[request.node.nodeid].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_odd_tables_with_hot_keys(name, outcomes, request):
    outcomes[request.node.nodeid].result()


@pytest.mark.parametrize("name", QUERIES)
def test_survives_empty_tables(name, outcomes, request):
    outcomes[request.node.nodeid].result()
