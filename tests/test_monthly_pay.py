"""Tests that multi-month reports shuffle payments once and pre-aggregate pooled accounts."""

import re
from datetime import date

import pytest

from staffledger.operators.payments import find_pooled_accounts
from staffledger.operators.payroll_reports import (
    payroll_month_over_month,
    payroll_report_by_month,
)
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES, PAYROLL
from tests.support import (
    assert_rows,
    employee,
    get_final_plan,
    make_dataframe,
    session_settings,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
POOLED, POOLED_PAYMENTS = 9, 30_000


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def staff(spark):
    """Employees and departments. Employee 3 is duplicated; 4 and 5 have no matching department."""
    assignments = [(1, 1), (2, 1), (3, 2), (3, 2), (4, None), (5, 77), (POOLED, 1)]
    employees = [
        employee(key, department_id=department) for key, department in assignments
    ]
    return make_dataframe(spark, EMPLOYEES, employees), make_dataframe(
        spark, DEPARTMENTS, [(1,), (2,)]
    )


@pytest.fixture
def payroll(spark):
    """Payments with duplicate rows, missing months, and null IDs, dates and amounts."""
    duplicate_row = (1, 1, date(2024, 1, 15), 100, 10, 5, 20)
    other_rows = [
        (2, 1, date(2024, 1, 31), 100, None, 5, 20),
        (3, 1, date(2024, 3, 1), 200, 0, None, 40),
        (4, 1, None, 7, 0, 0, 1),
        (5, 1, None, 7, 0, 0, 1),
        (6, 2, date(2024, 1, 31), 50, 0, 0, 10),
        (7, 2, date(2024, 2, 1), 30, 0, 0, 5),
        (8, 2, date(2024, 2, 29), 30, 0, 0, 5),
        (9, 3, date(2024, 2, 29), 40, None, None, 4),
        *((10, key, date(2024, 4, 30), 1000, 0, 0, 0) for key in (4, 5, 404, None)),
    ]
    return make_dataframe(spark, PAYROLL, [duplicate_row, duplicate_row, *other_rows])


def make_frequent_payments(spark, employee_id):
    """Build payments with base salary and tax of 1, split evenly between January and February."""
    return spark.range(POOLED_PAYMENTS).selectExpr(
        "id AS payroll_id",
        f"CAST({employee_id} AS BIGINT) AS employee_id",
        "make_date(2024, 1 + id % 2, 1 + id % 28) AS pay_date",
        *(
            f"CAST({amount} AS DECIMAL(18, 2)) AS {name}"
            for name, amount in zip(PAYROLL.columns[3:], (1, 0, 0, 1))
        ),
    )


def count_employee_shuffles(df):
    return len(
        re.findall(r"- Exchange hashpartitioning\(employee_id", get_final_plan(df))
    )


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        child_records = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange":
            return child_records + node.metrics().apply("shuffleRecordsWritten").value()
        return child_records

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_only_high_volume_non_null_ids_are_pooled_accounts(spark, payroll):
    assert find_pooled_accounts(payroll) == []
    skewed = payroll.union(make_frequent_payments(spark, POOLED)).union(
        make_frequent_payments(spark, "NULL")
    )
    assert find_pooled_accounts(skewed) == [POOLED]


@pytest.mark.parametrize("report", [payroll_report_by_month, payroll_month_over_month])
def test_payments_and_employees_are_each_shuffled_by_employee_once(
    payroll, staff, report
):
    assert count_employee_shuffles(report(payroll, *staff)) == 2


@pytest.mark.parametrize("report", [payroll_report_by_month, payroll_month_over_month])
def test_pooled_account_is_aggregated_before_shuffle(spark, payroll, staff, report):
    skewed = payroll.union(make_frequent_payments(spark, POOLED)).union(
        make_frequent_payments(spark, "NULL")
    )
    assert 0 < count_shuffled_rows(report(skewed, *staff)) < POOLED_PAYMENTS / 50


@pytest.mark.parametrize("pooled", [0, 1])
def test_report_counts_employees_once_per_month_with_dirty_data(
    spark, payroll, staff, pooled
):
    payments = (
        payroll.union(make_frequent_payments(spark, POOLED)) if pooled else payroll
    )
    pooled_amount = pooled * POOLED_PAYMENTS // 2
    assert_rows(
        payroll_report_by_month(payments, *staff),
        [
            (None, 1, 1, 14, 2, 12),
            (JANUARY, 1, 2 + pooled, 270 + pooled_amount, 85 + pooled_amount, 210),
            (FEBRUARY, 1, 1 + pooled, 60 + pooled_amount, 10 + pooled_amount, 50),
            (FEBRUARY, 2, 2, None, None, None),
            (MARCH, 1, 1, 200, None, None),
        ],
    )


@pytest.mark.parametrize("pooled", [0, 1])
def test_month_over_month_detects_started_and_stopped_pay_with_dirty_data(
    spark, payroll, staff, pooled
):
    payments = (
        payroll.union(make_frequent_payments(spark, POOLED)) if pooled else payroll
    )
    pooled_amount = pooled * POOLED_PAYMENTS // 2
    assert_rows(
        payroll_month_over_month(payments, *staff),
        [
            (1, JANUARY, 370 + pooled_amount, 0, 370 + pooled_amount, 0, 0),
            (1, FEBRUARY, 60 + pooled_amount, 370 + pooled_amount, 0, -320, 10),
            (1, MARCH, 200, 60 + pooled_amount, 200, -60 - pooled_amount, 0),
            (1, APRIL, 0, 200, 0, -200, 0),
            (2, FEBRUARY, 80, 0, 80, 0, 0),
            (2, MARCH, 0, 80, 0, -80, 0),
        ],
    )
