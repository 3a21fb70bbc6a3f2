"""Tests for payroll, retention and planning reports against hand-calculated sample results."""

from datetime import date
from decimal import Decimal

import pytest

from staffledger.queries.catalog import STANDARD_QUERIES
from staffledger.sources.schemas import (
    DEPARTMENTS,
    EMPLOYEES,
    PAYROLL,
    PROJECTS,
    RAISE_REQUESTS,
    RATINGS,
)
from tests.support import assert_rows, employee, write_tables

DECEMBER = date(2023, 12, 1)
MAY = date(2024, 5, 1)
JUNE = date(2024, 6, 1)
SAFE = "Within Safe Limits"
CAUTION = "Caution: Exceeds 80% of Budget"
WARNING = "Warning: Exceeds 90% of Budget"

COMPANY = {
    DEPARTMENTS: [
        (1, "Depot", 350_000, "Quay "),
        (2, "Yard", 220_000, "QUAY"),
        (3, "Attic", 0, None),
    ],
    # Depot's four active employees earn 279,000 in total. Employees 1 and 2 are in a transition period.
    EMPLOYEES: [
        employee(1, 62_000, hire_date=date(2023, 1, 10)),
        employee(2, 68_000, hire_date=date(2021, 1, 10)),
        employee(3, 70_000, hire_date=date(2019, 12, 31)),
        employee(4, 79_000, hire_date=date(2024, 6, 1)),
        employee(5, 90_000, is_active=False),
        employee(6, 200_000, department_id=2, hire_date=date(2010, 1, 1)),
        employee(7, 10_000, department_id=None),
    ],
    # Columns: payroll_id, employee_id, pay_date, base_salary, bonus, deductions, tax.
    PAYROLL: [
        (1, 1, DECEMBER, 100, 0, 5, 10),
        (2, 1, JUNE, 110, 20, 5, 10),
        (3, 1, MAY, 100, None, 5, 10),
        (4, 4, MAY, 40, 0, 0, 4),
        (5, 5, JUNE, 50, 0, 0, 5),
        (6, 5, JUNE, 50, 0, 0, 5),
        (7, 6, JUNE, 200, 0, 0, 20),
        (8, 7, JUNE, 10, 0, 0, 1),
        (9, 404, JUNE, 7, 0, 0, 0),
        (10, None, JUNE, 3, 0, 0, 0),
        (11, None, JUNE, 3, 0, 0, 0),
    ],
    PROJECTS: [
        (1, 1, "Gate", "active "),
        (2, 1, "Roof", " Active"),
        (3, 3, "Dust", "Active"),
    ],
    RATINGS: [
        (1, 1, 4, None, JUNE),
        (2, 2, 2, None, JUNE),
        (3, 2, 5, None, JUNE),
        (4, 3, 5, None, DECEMBER),
        (5, 6, 5, 15, JUNE),
    ],
    RAISE_REQUESTS: [
        (1, 1, 20),
        (2, 1, 10),
        (3, 1, 2),
        (4, 2, 10),
        (5, 3, 1),
        (6, 1, None),
    ],
}

EXPECTED = {
    # Payment 3 has a null bonus, so it contributes only to the deductions total.
    "payroll_rollup": [
        ("department", 2023, "quay", 1, 1, 100, 15, 85),
        ("location", 2023, "quay", None, 1, 100, 15, 85),
        ("year", 2023, None, None, 1, 100, 15, 85),
        ("department", 2024, "quay", 1, 3, 270, 44, 241),
        ("department", 2024, "quay", 2, 1, 200, 20, 180),
        ("location", 2024, "quay", None, 4, 470, 64, 421),
        ("year", 2024, None, None, 4, 470, 64, 421),
        ("all", None, None, None, 4, 570, 79, 506),
    ],
    "payroll_month_over_month": [
        (1, DECEMBER, 100, 0, 100, 0, 0),
        (1, date(2024, 1, 1), 0, 100, 0, -100, 0),
        (1, MAY, 140, 0, 140, 0, 0),
        (1, JUNE, 230, 140, 100, -40, 30),
        (2, JUNE, 200, 0, 200, 0, 0),
    ],
    "payroll_year_to_date": [
        (1, 1, DECEMBER, 100, 10, 85),
        (3, 1, MAY, 100, 10, 85),
        (2, 1, JUNE, 230, 20, 200),
        (4, 4, MAY, 40, 4, 36),
        (5, 5, JUNE, 50, 5, 45),
        (6, 5, JUNE, 100, 10, 90),
        (7, 6, JUNE, 200, 20, 180),
        (8, 7, JUNE, 10, 1, 9),
        (9, 404, JUNE, 7, 0, 7),
    ],
    "payroll_report_reconciliation": [
        (DECEMBER, "reported", 1, 85),
        (MAY, "reported", 1, 36),
        (MAY, "null_amount", 1, 85),
        (JUNE, "reported", 4, 385),
        (JUNE, "no_department", 1, 9),
        (JUNE, "no_employee", 3, 13),
    ],
    "duplicate_payments": [(6, 5, 5, JUNE, 2, 45)],
    "payments_outside_employment": [
        (4, "before_hire", 1, MAY, MAY, 40),
        (5, "not_active", 2, JUNE, JUNE, 100),
        (404, "unknown_employee", 1, JUNE, JUNE, 7),
    ],
    "department_scorecard": [
        (1, 4, 1, 1, 2, 279_000, 279 / 350, 1, 2, 370),
        (2, 1, 1, 0, 0, 200_000, 200 / 220, 0, 0, 200),
        (3, 0, 0, 0, 0, 0, None, 1, None, 0),
    ],
    "salary_inversions": [
        (1, 1, 62_000, 1, 1, 17_000),
        (2, 1, 68_000, 1, 2, 11_000),
        (3, 1, 70_000, 1, 3, 9_000),
    ],
    # After the raise, employees 1 and 2 earn 71,300 and 78,200, making employee 3 the lowest paid.
    "retention_risk_after_raise": [
        (1, "High Risk", "Medium Risk", 1, 9_300),
        (1, "Medium Risk", "Low Risk", 1, 10_200),
        (1, "Low Risk", "Potential Risk", 1, 0),
        (1, "Low Risk", "Low Risk", 1, 0),
        (2, "Potential Risk", "Potential Risk", 1, 0),
    ],
    "top_performers_at_risk": [
        (1, 1, 1, 4, 62_000, 0.0, "High Risk"),
        (1, 2, 2, 5, 68_000, 1 / 3, "Medium Risk"),
    ],
    "promotion_raise_cost": [(1, 1, 10_500, 289_500, CAUTION, 1)],
    # Depot's bonuses are 7.5% of 62,000 and 10% of 68,000 times 1.05. Yard's bonus is capped.
    "bonus_cost_by_department": [
        (1, 2, 4_650 + 7_140, 279_000, CAUTION),
        (2, 1, 40_000, 200_000, WARNING),
        (3, 0, 0, 0, SAFE),
    ],
    "approve_raises_within_budget": [
        (1, 1, 279_000, 334_800, True),
        (2, 1, 334_800, 368_280, False),
        (3, 1, 334_800, 341_496, True),
        (4, 2, 200_000, 220_000, True),
    ],
}


@pytest.fixture(scope="module")
def company_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("company"), COMPANY)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, company_dir, name):
    assert_rows(STANDARD_QUERIES[name](spark, company_dir), EXPECTED[name])


def test_budget_runway_compounds_raises_and_caps_them_for_high_salaries(
    spark, company_dir
):
    runway = STANDARD_QUERIES["budget_runway"](spark, company_dir)
    # 279,000 grows by 3% a year and exceeds 350,000 in year 8; 200,000 grows by the 3,000 cap.
    assert_rows(
        runway.filter("plan_year <= 3"),
        [
            (1, 1, 287_370, CAUTION, 8),
            (1, 2, Decimal("295991.10"), CAUTION, 8),
            (1, 3, Decimal("304870.83"), CAUTION, 8),
            *((2, year, 200_000 + 3_000 * year, WARNING, 7) for year in (1, 2, 3)),
        ],
    )
