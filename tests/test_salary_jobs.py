"""Tests that raises commit atomically with their audit entries and are idempotent on restart."""

from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from staffledger.errors import ValidationError
from staffledger.operators.changes import audit_employee_changes
from staffledger.operators.raise_queue import (
    filter_applicable_requests,
    split_into_waves,
)
from staffledger.operators.raises import RaiseTerms
from staffledger.plans import loads, month_end, salaries
from staffledger.queries import salaries_sql
from staffledger.queries.standard import AS_OF, DEPARTMENT_RAISE
from staffledger.sources.parquet import read_table
from staffledger.sources.schemas import AUDIT_LOG, EMPLOYEES, PAYROLL, RAISE_REQUESTS
from tests.support import (
    Stopped,
    assert_matches_sql,
    collect_by_key,
    snapshot_tables,
    employee,
    make_dataframe,
    new_audit_entries,
    collect_rows,
    run_sql,
    stop_at_commit,
    write_tables,
)

JULY = date(2024, 7, 1)


@pytest.fixture
def staffed_with(warehouse, tmp_path):
    def seed_warehouse(*employees):
        return warehouse.adopt(
            write_tables(tmp_path / "input", {EMPLOYEES: employees}), EMPLOYEES
        )

    return seed_warehouse


@pytest.mark.parametrize(
    "job",
    [
        partial(
            salaries.adjust_salaries, terms=RaiseTerms(5, tenure_years=3), call_id="a"
        ),
        partial(salaries.raise_within_budgets, pct=10, cap=10_000, call_id="a"),
    ],
)
def test_raise_with_call_id_is_idempotent_and_audits_each_change(spark, stocked, job):
    before = stocked.snapshot()
    job(stocked)
    job(stocked)
    assert stocked.snapshot().version == before.version + 1
    expected = audit_employee_changes(
        before.read(EMPLOYEES.name), stocked.read(EMPLOYEES.name)
    )
    entries = new_audit_entries(before, stocked)
    assert collect_rows(entries, *expected.columns) == collect_rows(
        expected.orderBy("record_id")
    )
    assert set(collect_rows(entries, "modified_by")) == set(
        collect_rows(spark.sql("SELECT current_user()"))
    )


def test_raises_without_call_id_compound(staffed_with):
    warehouse = staffed_with(employee(1, 100))
    for _ in range(2):
        salaries.adjust_salaries(warehouse, RaiseTerms(10))
    assert collect_rows(warehouse.read(EMPLOYEES.name), "salary") == [(121,)]


@pytest.mark.parametrize(
    "terms",
    [
        RaiseTerms(None, max_adjustment=5),
        RaiseTerms(1000),
        RaiseTerms("x"),
        RaiseTerms(1),
    ],
)
def test_invalid_or_overflowing_raise_writes_nothing(staffed_with, tmp_path, terms):
    warehouse = staffed_with(employee(1), employee(2, "9" * 16))
    with pytest.raises(ValidationError):
        salaries.adjust_salaries(warehouse, terms)
    assert warehouse.snapshot().version == 1
    assert not Path(tmp_path, "warehouse", "tables").exists()


def test_run_adjustments_reports_failures_and_resumes_after_interruption(staffed_with):
    warehouse = staffed_with(
        employee(1, 100), employee(2, 10**15), employee(3, is_active=None)
    )
    adjustments = {
        "first": RaiseTerms(10),
        "too large": RaiseTerms(900),
        "last": RaiseTerms(50, max_adjustment=1),
    }
    with pytest.raises(Stopped), stop_at_commit(2):
        salaries.run_adjustments(warehouse, adjustments)
    assert (
        collect_by_key(warehouse.read(EMPLOYEES.name), "employee_id", "salary")[1]
        == 110
    )

    failures = salaries.run_adjustments(warehouse, adjustments)
    assert list(failures) == ["too large"] and "employee 2" in str(
        failures["too large"]
    )
    final_salaries = collect_by_key(
        warehouse.read(EMPLOYEES.name), "employee_id", "salary"
    )
    assert final_salaries == {1: 111, 2: 11 * 10**14 + 1, 3: 50_000}
    audit_entries = collect_by_key(
        warehouse.read(AUDIT_LOG.name), "audit_id", "record_id"
    )
    assert audit_entries == {1: 1, 2: 2, 3: 1, 4: 2}


def test_restart_does_not_apply_rejected_adjustment_out_of_order(staffed_with):
    warehouse = staffed_with(employee(1, 9 * 10**15))
    adjustments = {"too large": RaiseTerms(100), "cut": RaiseTerms(-90)}
    for _ in range(2):
        assert list(salaries.run_adjustments(warehouse, adjustments)) == ["too large"]
        assert collect_rows(warehouse.read(EMPLOYEES.name), "salary") == [(9 * 10**14,)]


def test_raise_queue_audits_each_change_instead_of_net_effect(spark, staffed_with):
    warehouse = staffed_with(employee(1, 100))
    requests = [(3, 1, -50), (1, None, 100), (2, 1, 0), (4, 2, 10), (5, 1, None)]
    salaries.apply_raise_requests(
        warehouse, make_dataframe(spark, RAISE_REQUESTS, requests)
    )
    assert collect_by_key(
        warehouse.read(AUDIT_LOG.name), "audit_id", "old_value", "new_value"
    ) == {
        1: ("Salary:100.00; Department:1", "Salary:200.00; Department:1"),
        2: ("Salary:200.00; Department:1", "Salary:100.00; Department:1"),
    }
    assert collect_rows(warehouse.read(salaries.RAISE_OUTCOMES)) == [(1, 2, 3)]


def test_raise_queue_fails_on_intermediate_overflow(spark, staffed_with):
    warehouse = staffed_with(employee(1, 9 * 10**15))
    requests = make_dataframe(spark, RAISE_REQUESTS, [(1, 1, 100), (2, 1, -90)])
    with pytest.raises(ValidationError):
        salaries.apply_raise_requests(warehouse, requests)
    assert warehouse.snapshot().version == 1


def test_overflow_in_later_batch_rolls_back_all_raises(spark, staffed_with):
    warehouse = staffed_with(employee(1, 10**15), employee(2, 100, department_id=2))
    requests = [*((key, None, 1) for key in range(6)), (6, 1, 999)]
    before = snapshot_tables(warehouse)
    with pytest.raises(ValidationError, match="employee 1"):
        salaries.apply_raise_requests(
            warehouse, make_dataframe(spark, RAISE_REQUESTS, requests), wave_size=2
        )
    assert warehouse.snapshot().version == 1 and snapshot_tables(warehouse) == before


def test_multiple_batches_write_employees_once(spark, staffed_with, tmp_path):
    warehouse = staffed_with(
        employee(1, 1), employee(2, 1, department_id=2), employee(3, 1, 3)
    )
    requests = [(0, 2, 100), *((key, 1, 100) for key in range(1, 7)), (7, 2, 100)]
    salaries.apply_raise_requests(
        warehouse, make_dataframe(spark, RAISE_REQUESTS, requests), wave_size=2
    )
    assert collect_by_key(warehouse.read(EMPLOYEES.name), "employee_id", "salary") == {
        1: 64,
        2: 4,
        3: 1,
    }
    assert warehouse.snapshot().version == 2
    assert (
        len(list(Path(tmp_path, "warehouse", "tables", EMPLOYEES.name).iterdir())) == 1
    )


def test_batches_exclude_requests_matching_no_active_employees(spark):
    requests = make_dataframe(
        spark, RAISE_REQUESTS, [(key, key % 3 or None, 1) for key in range(30)]
    )
    employees = make_dataframe(
        spark, EMPLOYEES, [employee(1), employee(2, department_id=2, is_active=False)]
    )
    batches = split_into_waves(
        filter_applicable_requests(requests, employees), wave_size=4
    )
    ids_by_batch = [
        sorted(key for (key,) in collect_rows(batch, "request_id")) for batch in batches
    ]
    assert sum(ids_by_batch, []) == [key for key in range(30) if key % 3 != 2]
    assert [len(batch) for batch in ids_by_batch] == [7, 8, 5]


def test_batched_raise_queue_resumes_after_interruption(spark, stocked, awkward_dir):
    before = stocked.snapshot()
    requests = read_table(spark, awkward_dir, RAISE_REQUESTS)
    with pytest.raises(Stopped), stop_at_commit(1):
        salaries.apply_raise_requests(stocked, requests, AS_OF, wave_size=6)
    assert stocked.snapshot().version == before.version
    with pytest.raises(Stopped), stop_at_commit(1, published=True):
        salaries.apply_raise_requests(stocked, requests, AS_OF, wave_size=4)
    salaries.apply_raise_requests(stocked, requests, AS_OF, wave_size=9)

    _, expected = run_sql(awkward_dir, salaries_sql.APPLY_RAISE_REQUESTS)
    final_salaries = collect_by_key(
        stocked.read(EMPLOYEES.name), "employee_id", "salary"
    )
    assert final_salaries == {key: new_salary for key, _, new_salary, *_ in expected}
    assert new_audit_entries(before, stocked).count() == sum(row[3] for row in expected)


@pytest.mark.parametrize("commit", [2, 3])
def test_month_end_resumes_after_interruption(spark, warehouse, awkward_dir, commit):
    def run_month_end():
        return month_end.month_end_run(
            spark, awkward_dir, warehouse.path, JULY, DEPARTMENT_RAISE
        )

    with pytest.raises(Stopped), stop_at_commit(commit):
        run_month_end()
    assert_matches_sql(run_month_end(), awkward_dir, salaries_sql.MONTH_END_RUN)
    final_tables = snapshot_tables(warehouse)
    assert (
        final_tables[loads.PAYROLL_QUARANTINE]
        and final_tables[month_end.MONTH_END_REPORT]
    )
    assert_matches_sql(run_month_end(), awkward_dir, salaries_sql.MONTH_END_RUN)
    assert snapshot_tables(warehouse) == final_tables


def test_month_end_starts_from_previous_month_state(spark, warehouse, small_dir):
    def run_month_end(month):
        summary = month_end.month_end_run(
            spark, small_dir, warehouse.path, month, RaiseTerms(100)
        )
        total_salary = collect_by_key(summary, "department_id", "total_salary")[1]
        return total_salary, warehouse.read(PAYROLL.name).count()

    july_total_salary, july_payment_count = run_month_end(JULY)
    assert run_month_end(date(2024, 8, 31)) == (
        july_total_salary * Decimal(2),
        july_payment_count,
    )
