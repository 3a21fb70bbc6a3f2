"""Tests that every query with an exact result matches its DuckDB reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from staffledger.queries import estimates
from staffledger.queries.catalog import STANDARD_QUERIES
from tests.result_types import RESULT_TYPES, TYPE_ALIASES
from tests.support import assert_matches_sql, collect_rows, run_sql

EXACT_QUERIES = [
    name
    for name, query in STANDARD_QUERIES.items()
    if query.__module__ != estimates.__name__
]

HEAVY_PATH_QUERIES = [
    "retention_risk",
    "retention_risk_after_raise",
    "top_performers_at_risk",
    "salary_inversions",
    "payroll_year_to_date",
    "salary_history",
    "audit_trail_gaps",
    "overdue_raises",
    "payroll_by_historic_department",
    "payroll_salary_mismatch",
    "payroll_report_reconciliation",
    "payments_outside_employment",
    "performance_bonus",
    "check_foreign_keys",
    "load_payroll",
    "access_review",
    "commit_employee_changes",
    "migrate_stored_tables",
    "stream_salary_history",
]


def statement(name):
    sql_module = importlib.import_module(f"{STANDARD_QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.upper())


def run_query_and_check_types(spark, name, data_dir):
    result = STANDARD_QUERIES[name](spark, data_dir)
    assert [
        TYPE_ALIASES.get(dtype, dtype) for _, dtype in result.dtypes
    ] == RESULT_TYPES[name].split()
    return result


def check(spark, name, data_dir):
    return assert_matches_sql(
        run_query_and_check_types(spark, name, data_dir), data_dir, statement(name)
    )


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(spark, request, folder):
    """Run the selected comparisons on one dataset, four at a time, as small jobs leave cores idle."""
    data_dir = request.getfixturevalue(folder)
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, data_dir) for name in query_names}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(comparisons, folder, name):
    row_count = comparisons[name].result()
    assert row_count > 0 or folder == "empty_dir"


@pytest.mark.parametrize(
    "name", [name for name in STANDARD_QUERIES if name not in EXACT_QUERIES]
)
def test_estimate_queries_return_expected_column_types(spark, empty_dir, name):
    run_query_and_check_types(spark, name, empty_dir)


@pytest.mark.parametrize("name", HEAVY_PATH_QUERIES)
def test_query_matches_reference_sql_with_skew_handling(
    spark, awkward_dir, heavy_keys, name
):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["monthly_payroll_report", "monthly_payroll_report_literal"]
)
def test_monthly_reports_are_sorted_by_name(spark, awkward_dir, name):
    _, expected = run_sql(awkward_dir, statement(name))
    assert collect_rows(STANDARD_QUERIES[name](spark, awkward_dir)) == expected
