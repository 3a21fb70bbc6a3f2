"""Hand-calculated results for a five-employee company, to catch errors shared by code and SQL."""

from datetime import date
from decimal import Decimal

import pytest

from staffledger.operators import (
    bonuses,
    budgets,
    headcount,
    payroll_reports,
    retention,
    staff,
)
from staffledger.operators.changes import audit_employee_changes
from staffledger.operators.raises import RaiseTerms, adjust_salaries
from staffledger.sources import schemas
from tests.support import collect_by_key, make_dataframe, collect_rows

AS_OF = date(2024, 6, 30)

# Synthetic sample company from FIXTURES.md: departments, employees, and each employee's
# deductions, tax and bonuses for the payments on the 15th of the first months of 2023.
DEPARTMENTS = [
    (1, "Human Resources", 500_000, "West Wing"),
    (2, "IT", 1_200_000, "Floor 5"),
    (3, "Finance", 850_000, "Floor 3"),
    (4, "Marketing", 750_000, "Floor 2"),
    (5, "Engineering", 2_000_000, "Floor 4"),
]
EMPLOYEES = [
    (1, "Sarah", "Johnson", None, date(2018, 3, 15), 1, 68_000, True),
    (2, "Michael", "Chen", None, date(2020, 6, 1), 2, 85_000, True),
    (3, "Emily", "Rodriguez", None, date(2019, 11, 22), 3, 72_000, True),
    (4, "David", "Kim", None, date(2021, 2, 10), 4, 65_000, True),
    (5, "Olivia", "Smith", None, date(2022, 8, 5), 5, 95_000, True),
]
PAY = {
    1: (1200, 13_600, [3400, 2500, 4000]),
    2: (1800, 21_250, [6000, 4500, 7000]),
    3: (1500, 14_400, [3000, 2200, 3500]),
    4: (1100, 13_000, [0, 0]),
    5: (2000, 23_750, [0, 0]),
}
SALARIES = {row[0]: row[6] for row in EMPLOYEES}


@pytest.fixture
def departments(spark):
    return make_dataframe(spark, schemas.DEPARTMENTS, DEPARTMENTS)


@pytest.fixture
def employees(spark):
    return make_dataframe(spark, schemas.EMPLOYEES, EMPLOYEES)


@pytest.fixture
def payroll(spark):
    payments = [
        (
            emp_id * 10 + month,
            emp_id,
            date(2023, month, 15),
            SALARIES[emp_id],
            bonus,
            deductions,
            tax,
        )
        for emp_id, (deductions, tax, monthly_bonuses) in PAY.items()
        for month, bonus in enumerate(monthly_bonuses, start=1)
    ]
    return make_dataframe(spark, schemas.PAYROLL, payments)


def test_employee_directory_and_payroll_summary(employees, departments):
    directory = staff.active_employees(employees, departments)
    assert (
        collect_by_key(directory, "full_name", "department_name")["Michael Chen"]
        == "IT"
    )
    summary = staff.department_payroll_summary(employees, departments)
    assert collect_by_key(summary, "department_id", "average_salary") == SALARIES


def test_seniority_counts_year_boundaries(employees, departments):
    result = staff.promotion_eligibility(employees, departments, AS_OF)
    assert collect_by_key(result, "department_name", *result.columns[2:]) == {
        "Human Resources": (6, "Senior", "Eligible for Raise"),
        "IT": (4, "Mid-Level", "No Action Needed"),
        "Finance": (5, "Senior", "Eligible for Raise"),
        "Marketing": (3, "Mid-Level", "No Action Needed"),
        "Engineering": (2, "Mid-Level", "No Action Needed"),
    }


def test_tenure_defaults_to_current_date(spark, employees, departments):
    current_year = spark.sql("SELECT year(current_date())").first()[0]
    result = staff.promotion_eligibility(employees, departments)
    assert (
        collect_by_key(result, "department_name", "years_of_service")["IT"]
        == current_year - 2020
    )


def test_sole_employee_in_department_ranks_lowest(employees, departments):
    result = retention.retention_risk(employees, departments, AS_OF)
    assert collect_by_key(result, "employee_id", *result.columns[6:]) == {
        1: (0.0, 75, 0, "Potential Risk"),
        2: (0.0, 48, 1, "High Risk"),
        3: (0.0, 55, 0, "Potential Risk"),
        4: (0.0, 40, 1, "High Risk"),
        5: (0.0, 22, 1, "High Risk"),
    }


def test_january_payroll_report(payroll, employees, departments):
    tables = payroll, employees, departments
    assert collect_rows(
        payroll_reports.monthly_payroll_report(*tables, date(2023, 1, 20))
    ) == [
        (5, "Engineering", 1, 95_000, 25_750, 69_250),
        (3, "Finance", 1, 75_000, 15_900, 59_100),
        (1, "Human Resources", 1, 71_400, 14_800, 56_600),
        (2, "IT", 1, 91_000, 23_050, 67_950),
        (4, "Marketing", 1, 65_000, 14_100, 50_900),
    ]
    legacy = collect_rows(
        payroll_reports.legacy_monthly_payroll_report(*tables, date(2023, 1, 20))
    )
    assert [row[2:] for row in legacy] == [(5, 397_400, 93_600, 303_800)] * 5


@pytest.mark.parametrize(("month", "rows", "legacy_rows"), [(3, 3, 5), (11, 0, 0)])
def test_report_row_counts_with_missing_payments(
    payroll, employees, departments, month, rows, legacy_rows
):
    args = payroll, employees, departments, date(2023, month, 1)
    assert payroll_reports.monthly_payroll_report(*args).count() == rows
    assert payroll_reports.legacy_monthly_payroll_report(*args).count() == legacy_rows


@pytest.mark.parametrize(
    ("terms", "changed"),
    [
        (RaiseTerms(0), {}),
        (RaiseTerms(10, department_id=1, max_adjustment=10_000), {1: 74_800}),
        (
            RaiseTerms(10, max_adjustment=8000),
            {1: 74_800, 2: 93_000, 3: 79_200, 4: 71_500, 5: 103_000},
        ),
        (RaiseTerms(5), {1: 71_400, 2: 89_250, 3: 75_600, 4: 68_250, 5: 99_750}),
        (RaiseTerms(5, max_adjustment=4000, min_salary=70_000), {1: 78_200, 4: 74_750}),
        (RaiseTerms(5, max_adjustment=4500, max_salary=80_000), {2: 86_700, 5: 99_500}),
        (RaiseTerms(5, tenure_years=5), {1: 72_760, 3: 77_040}),
        (RaiseTerms(5, min_salary=70_000, max_salary=80_000), {}),
        (RaiseTerms(-10, department_id=2, max_adjustment=100), {2: 76_500}),
    ],
)
def test_raises_are_applied_and_audited(employees, terms, changed):
    adjusted_df = adjust_salaries(employees, terms, AS_OF)
    assert collect_by_key(adjusted_df, "employee_id", "salary") == SALARIES | changed
    logged = collect_by_key(
        audit_employee_changes(employees, adjusted_df), "record_id", "operation_type"
    )
    assert logged == dict.fromkeys(changed, "UPDATE")


def test_audit_value_format(employees):
    adjusted_df = adjust_salaries(employees, RaiseTerms(10, department_id=1))
    assert collect_rows(
        audit_employee_changes(employees, adjusted_df), "old_value", "new_value"
    ) == [("Salary:68000.00; Department:1", "Salary:74800.00; Department:1")]


def test_budget_compliance(spark, employees, departments):
    requests = [(1, 1, 10), (2, 1, 500), (3, 1, 600), (4, 1, 700), (5, 99, 10)]
    requests = make_dataframe(spark, schemas.RAISE_REQUESTS, requests)
    result = budgets.budget_compliance(requests, employees, departments)
    columns = "proposed_total_salary", "budget_status", "is_within_budget"
    assert collect_by_key(result, "request_id", *columns) == {
        1: (74_800, "Within Safe Limits", 1),
        2: (408_000, "Caution: Exceeds 80% of Budget", 1),
        3: (476_000, "Warning: Exceeds 90% of Budget", 1),
        4: (544_000, "Warning: Exceeds 90% of Budget", 0),
        5: (None, "Within Safe Limits", 1),
    }


def test_performance_bonus(spark, employees):
    ratings = [
        (1, 1, 5),
        (2, 2, 4),
        (3, 3, 3),
        (4, 4, 2),
        (5, 5, 1),
        (6, 1, 5, 15),
        (7, 4, 2, 1),
    ]
    result = bonuses.performance_bonus(
        make_dataframe(spark, schemas.RATINGS, ratings), employees, AS_OF
    )
    standard_status = "Standard Bonus Calculation"
    assert collect_by_key(result, "rating_id", "calculated_bonus", "bonus_status") == {
        1: (7480, standard_status),
        2: (Decimal("6693.75"), standard_status),
        3: (3960, standard_status),
        4: (Decimal("2047.50"), standard_status),
        5: (0, "No bonus - Poor Performance"),
        6: (13_600, "Maximum Bonus Reached"),
        7: (Decimal("-682.50"), standard_status),
    }


@pytest.mark.parametrize(
    ("advise", "owner", "load", "expected"),
    [
        (headcount.optimal_headcount, 1, 0, (0, 1, "HeadCount appears optimal")),
        (headcount.optimal_headcount, 1, 13, (130, 2, "Recommend Hiring")),
        (headcount.optimal_headcount, 2, 16, (0, 1, "HeadCount appears optimal")),
        (headcount.legacy_optimal_headcount, 2, 16, (160, 3, "Recommend Hiring")),
    ],
)
def test_headcount_recommendation(
    spark, employees, departments, advise, owner, load, expected
):
    projects = make_dataframe(
        spark, schemas.PROJECTS, [(key, owner, None, "Active") for key in range(load)]
    )
    result = advise(employees, departments, projects)
    assert collect_by_key(result, "department_id", *result.columns[4:])[1] == expected
