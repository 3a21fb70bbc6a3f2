"""Test the history and access reports against small, hand-computed cases.

All employees, users and log entries are synthetic test data.
"""

from datetime import date, datetime

import pytest

from staffledger.operators import access, historic_pay, history
from staffledger.sources.schemas import (
    ACCESS_LOG,
    AUDIT_LOG,
    DEPARTMENTS,
    EMPLOYEES,
    PAYROLL,
    ROLE_MEMBERS,
)
from tests.support import assert_rows, employee, make_dataframe

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
EMPTY_AUDIT_VALUE = "Salary:; Department:"


def state(salary, department_id=1):
    return f"Salary:{salary}.00; Department:{department_id}"


def at(month, day, hour=0):
    return datetime(2024, month, day, hour)


def make_audit_log(spark, *entries):
    """Build an audit log from ``(employee_id, timestamp, old, new)`` tuples, with IDs from 1."""

    def infer_operation(old, new):
        return (
            "INSERT"
            if old == EMPTY_AUDIT_VALUE
            else "DELETE" if new == EMPTY_AUDIT_VALUE else "UPDATE"
        )

    rows = [
        (
            audit_id,
            "Employees",
            employee_id,
            infer_operation(old, new),
            old,
            new,
            "clerk",
            timestamp,
        )
        for audit_id, (employee_id, timestamp, old, new) in enumerate(entries, 1)
    ]
    return make_dataframe(spark, AUDIT_LOG, rows)


def make_payroll(spark, *payments):
    """Build payroll from ``(employee_id, month, day, base_pay)``, with IDs from 1 and tax of 10."""
    rows = [
        (payroll_id, employee_id, date(2024, month, day), base_pay, 0, 0, 10)
        for payroll_id, (employee_id, month, day, base_pay) in enumerate(payments, 1)
    ]
    return make_dataframe(spark, PAYROLL, rows)


@pytest.fixture
def careers(spark):
    """Return an audit log for two employees.

    Employee 1 transfers with a raise late on 29 February; employee 2 is deleted on 10 March.
    """
    return make_audit_log(
        spark,
        (1, at(2, 29, 23), state(100), state(150, 2)),
        (1, at(1, 5), EMPTY_AUDIT_VALUE, state(100)),
        (2, at(1, 20), EMPTY_AUDIT_VALUE, state(200)),
        (2, at(3, 10), state(200), EMPTY_AUDIT_VALUE),
        (2, at(2, 1), state(200), "see the note from payroll"),
        (1, None, state(150, 2), state(999, 3)),
    )


@pytest.mark.parametrize(
    ("changed_at", "new_salary", "payments", "owed"),
    [
        pytest.param(
            at(3, 10), 6000, [(15, 5000)], (6000, 5000, 1000), id="raise before pay day"
        ),
        pytest.param(at(3, 20), 6000, [(15, 5000)], None, id="raise after pay day"),
        pytest.param(
            at(3, 15, 23), 6000, [(15, 6000)], None, id="raise on pay day, paid"
        ),
        pytest.param(at(3, 10), 4000, [(15, 4000)], None, id="cut before pay day"),
        pytest.param(
            at(3, 20), 4000, [(15, 4000)], (5000, 4000, 1000), id="cut paid too soon"
        ),
        pytest.param(at(3, 1), 4000, [(15, 4000)], None, id="cut on the first"),
        pytest.param(
            at(3, 1), 6000, [(15, 5000)], (6000, 5000, 1000), id="raise on the first"
        ),
        pytest.param(
            at(3, 18), 6000, [(15, 5000), (20, -5000)], (5000, 0, 5000), id="reversal"
        ),
        pytest.param(
            at(3, 18), 6000, [(15, 5000), (20, 0)], None, id="award after a raise"
        ),
        pytest.param(at(3, 31, 9), 6000, [], (6000, 0, 6000), id="missed month"),
    ],
)
def test_back_pay_uses_effective_salary(spark, changed_at, new_salary, payments, owed):
    audit_log = make_audit_log(
        spark,
        (1, at(1, 5), EMPTY_AUDIT_VALUE, state(5000)),
        (1, changed_at, state(5000), state(new_salary)),
    )
    payroll = make_payroll(
        spark, (1, 2, 15, 5000), *((1, 3, *payment) for payment in payments)
    )
    employees = make_dataframe(
        spark, EMPLOYEES, [employee(1, hire_date=date(2024, 1, 5))]
    )
    result = historic_pay.back_pay_owed(payroll, audit_log, employees, JANUARY, MARCH)
    assert_rows(result, [(1, MARCH, *owed)] if owed else [])


def test_overdue_raises_flags_unlogged_raises(spark):
    audit_log = make_audit_log(
        spark,
        *(
            (employee_id, at(1, 5), EMPTY_AUDIT_VALUE, state(100))
            for employee_id in (1, 2, 3, 4)
        ),
        (1, at(2, 9), state(100), state(120)),
        (1, at(5, 9), state(120), state(110)),
        (3, at(3, 1), state(100), state(101)),
    )
    employees = [
        employee(1, 110),
        employee(2, 130),
        employee(3, 101),
        employee(4, 100, is_active=False),
    ]
    result = history.overdue_raises(
        audit_log,
        make_dataframe(spark, EMPLOYEES, employees),
        date(2024, 6, 30),
        months=4,
    )
    assert_rows(
        result,
        [(1, 1, 110, date(2024, 2, 9), 4, 110, False), (2, 1, 130, None, 5, 100, True)],
    )


def test_payment_is_compared_with_end_of_day_salary(spark, careers):
    payroll = make_payroll(
        spark,
        (1, 2, 28, 100),
        (1, 2, 29, 100),
        (1, 1, 4, 7),
        (2, 3, 10, 7),
        (1, 3, 1, -150),
    )
    result = historic_pay.payroll_salary_mismatch(payroll, careers)
    assert_rows(result, [(2, 1, date(2024, 2, 29), 100, 1, 150, -50)])


def test_payroll_is_attributed_to_department_as_of_pay_date(spark, careers):
    payroll = make_payroll(
        spark,
        (1, 2, 28, 100),
        (2, 2, 28, 200),
        (1, 2, 29, 50),
        (None, 2, 1, 30),
        (2, 3, 28, 200),
    )
    assert_rows(
        historic_pay.payroll_by_historic_department(payroll, careers),
        [
            (FEBRUARY, 1, 2, 300, 20, 280),
            (FEBRUARY, 2, 1, 50, 10, 40),
            (FEBRUARY, None, 0, 30, 10, 20),
            (MARCH, None, 1, 200, 10, 190),
        ],
    )


def test_workforce_as_of_past_date(spark, careers):
    current_employees = make_dataframe(spark, EMPLOYEES, [employee(1, 175)])
    transferred_row = (1, 150, 2, at(2, 29, 23), 175)
    leap_day_snapshot = history.workforce_as_of(
        careers, current_employees, date(2024, 2, 29)
    )
    assert_rows(leap_day_snapshot, [transferred_row, (2, 200, 1, at(1, 20), None)])
    assert_rows(
        history.workforce_as_of(careers, current_employees, date(2024, 3, 10)),
        [transferred_row],
    )


def test_monthly_headcount_reflects_transfers_and_deletions(spark, careers):
    departments = make_dataframe(spark, DEPARTMENTS, [(1, "Depot", 0), (2, "Yard", 0)])
    assert_rows(
        history.headcount_by_month(careers, departments, FEBRUARY, MARCH),
        [
            (1, date(2024, 2, 29), 1, 200, 0, 1),
            (2, date(2024, 2, 29), 1, 150, 1, 0),
            (1, date(2024, 3, 31), 0, 0, 0, 1),
            (2, date(2024, 3, 31), 1, 150, 0, 0),
        ],
    )


def test_department_transfers_deduplicates_audit_entries(spark):
    audit_log = make_audit_log(
        spark,
        *[(1, at(1, 1), state(100), state(110, 2))] * 2,
        (1, at(2, 1), state(90), state(85, 2)),
        (2, at(1, 1), state(50), state(50, "")),
        (3, at(1, 1), state(50, 0), state(60, "")),
        (4, at(1, 1), EMPTY_AUDIT_VALUE, state(60)),
    )
    assert_rows(
        history.department_transfers(audit_log),
        [(2024, 1, 2, 2, 1, 5), (2024, 1, None, 1, 1, 0)],
    )


def test_detects_each_audit_trail_gap_type(spark):
    audit_log = make_audit_log(
        spark,
        (1, at(1, 1), EMPTY_AUDIT_VALUE, state(100)),
        *[(1, at(1, 2), state(100), state(110))] * 2,
        (1, at(1, 3), state(120), state(130)),
        (2, at(1, 1), state(50), state(60)),
    )
    assert_rows(
        history.audit_trail_gaps(audit_log),
        [
            (3, 1, 2, "logged_twice", state(110), state(100)),
            (4, 1, 3, "missing_change", state(110), state(120)),
            (5, 2, None, "no_insert", EMPTY_AUDIT_VALUE, state(50)),
        ],
    )


def test_reconciles_employee_snapshot_with_audit_log(spark):
    logged_states = {
        1: state(100),
        2: state(100),
        3: state(100, 0),
        4: state(100),
        5: EMPTY_AUDIT_VALUE,
    }
    audit_log = make_audit_log(
        spark,
        *(
            (key, at(1, 1), EMPTY_AUDIT_VALUE, value)
            for key, value in logged_states.items()
        ),
    )
    employees = [
        employee(1, 100),
        employee(2, 100, 2),
        employee(3, 100, None),
        employee(6, 70),
    ]
    assert_rows(
        history.audit_snapshot_reconciliation(
            audit_log, make_dataframe(spark, EMPLOYEES, employees)
        ),
        [
            (2, "differs", 100, 2, 100, 1),
            (4, "not_stored", None, None, 100, 1),
            (6, "not_logged", 70, 1, None, None),
        ],
    )


@pytest.fixture
def members(spark):
    memberships = [
        ("Ann ", "hr_administrator"),
        ("ann", "HR_Administrator"),
        ("bob", "Department_Lead"),
    ]
    return make_dataframe(spark, ROLE_MEMBERS, [*memberships, ("cy", "Visitor")])


def test_access_review_checks_requests_against_role_grants(spark, members):
    expected_allowed = {
        ("ANN", "update ", "Employees"): True,
        ("ann", "DELETE", "employees"): False,
        (" ann", "UPDATE", "employees"): False,
        ("ann", None, "employees"): False,
        ("bob", "SELECT", "department_payroll_summary"): True,
        ("bob", "SELECT", "payroll"): False,
        ("cy", "SELECT", "employees"): False,
        (None, "SELECT", "employees"): False,
    }
    requests = [
        (key, at(7, 1), *request) for key, request in enumerate(expected_allowed)
    ]
    result = access.access_review(
        make_dataframe(spark, ACCESS_LOG, requests * 2), members
    )
    assert_rows(
        result, [(*request, expected_allowed[request[2:]]) for request in requests]
    )


def test_finds_grants_unused_since_cutoff(spark, members):
    requests = [
        (1, at(8, 1), "ann", "SELECT", "employees"),
        *[(2, at(7, 31, 23), "Ann", "update", "employees")] * 2,
        (3, at(7, 2), "ann", "UPDATE", "employees"),
        (4, at(8, 2), "bob", "INSERT", "employees"),
    ]
    assert_rows(
        access.unused_grants(
            members, make_dataframe(spark, ACCESS_LOG, requests), since=at(8, 1)
        ),
        [
            ("ann", "UPDATE", "employees", 2, at(7, 31, 23)),
            ("ann", "INSERT", "employees", 0, None),
            ("ann", "EXECUTE", "adjust_salaries", 0, None),
            ("bob", "SELECT", "department_payroll_summary", 0, None),
        ],
    )


def test_detects_unauthorized_employee_changes(spark, members):
    entries = [
        ("Employees", "UPDATE", "ANN "),
        ("Employees", "DELETE", "ann"),
        ("Employees", "DELETE", "bob"),
        ("Employees", "INSERT", None),
        ("Payroll", "DELETE", "bob"),
    ]
    audit_rows = [
        {
            "audit_id": audit_id,
            "table_name": table,
            "operation_type": operation,
            "modified_by": user,
        }
        for audit_id, (table, operation, user) in enumerate(entries)
    ]
    result = access.unauthorized_employee_changes(
        make_dataframe(spark, AUDIT_LOG, audit_rows), members
    )
    assert_rows(
        result.select("audit_id", "reason"),
        [(1, "delete_not_granted"), (2, "not_hr_administrator"), (3, "unknown_user")],
    )
