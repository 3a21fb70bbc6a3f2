"""Tests for load job idempotency and side outputs (receipts, quarantine tables and audit log)."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull

from staffledger.errors import SchemaMismatchError, ValidationError
from staffledger.operators.changes import audit_employee_changes
from staffledger.operators.quality import find_constraint_violations
from staffledger.operators.raises import RaiseTerms
from staffledger.plans import loads, merges, salaries, setup
from staffledger.sources import schemas
from staffledger.sources.parquet import read_table
from staffledger.sources.schemas import AUDIT_LOG, DEPARTMENTS, EMPLOYEES, PAYROLL
from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_multiset,
    collect_by_key,
    snapshot_tables,
    employee,
    make_dataframe,
    new_audit_entries,
    collect_rows,
    write_tables,
)

PAY_DAY = date(2024, 6, 30)
HIRE = {
    "first_name": "Kai",
    "last_name": "Example",
    "hire_date": "2024-07-01",
    "salary": "1.005",
}


def payroll_line(line_id, batch_id=1, tax="1"):
    return (line_id, batch_id, None, "2024-07-15", "10", None, None, tax, ["bonus"])


def make_correction(line_id, **fields):
    omitted = [name for name in schemas.EMPLOYEE_INTAKE.columns if name not in fields]
    return {
        "line_id": line_id,
        "batch_id": 1,
        "employee_id": 2,
        "omitted": omitted,
        **fields,
    }


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (loads.load_payroll, schemas.PAYROLL_INTAKE),
        (loads.load_payroll_batches, schemas.PAYROLL_INTAKE),
        (loads.load_new_hires, schemas.EMPLOYEE_INTAKE),
        (merges.merge_employee_corrections, schemas.EMPLOYEE_INTAKE),
        (merges.merge_employee_changes, schemas.EMPLOYEE_CHANGES),
        (merges.append_audit_log, schemas.EMPLOYEE_CHANGES),
    ],
)
def test_jobs_are_idempotent(spark, stocked, awkward_dir, job, feed):
    initial_state = snapshot_tables(stocked)
    job(stocked, read_table(spark, awkward_dir, feed))
    after_first_run = snapshot_tables(stocked)
    job(stocked, read_table(spark, awkward_dir, feed))
    assert initial_state != after_first_run == snapshot_tables(stocked)


@pytest.mark.parametrize("job", [loads.load_payroll, loads.load_payroll_batches])
def test_every_payroll_line_is_loaded_or_quarantined_unchanged(
    spark, stocked, awkward_dir, job
):
    lines = read_table(spark, awkward_dir, schemas.PAYROLL_INTAKE)
    existing = stocked.read(PAYROLL.name)
    job(stocked, lines)
    receipts = stocked.read(loads.PAYROLL_RECEIPTS)
    quarantine = stocked.read(loads.PAYROLL_QUARANTINE)
    is_loaded = col("outcome") == "loaded"
    loaded = collect_rows(receipts.filter(is_loaded), *PAYROLL.columns)
    assert loaded and to_multiset(
        collect_rows(stocked.read(PAYROLL.name))
    ) == to_multiset(collect_rows(existing) + loaded)
    rejected = collect_by_key(receipts.filter(~is_loaded), "line_id", "outcome")
    assert collect_by_key(quarantine, "line_id", "reason") == rejected
    assert quarantine.drop("reason").exceptAll(lines).isEmpty()


def test_incremental_load_assigns_next_ids_to_new_lines_only(
    spark, warehouse, empty_dir
):
    warehouse.adopt(empty_dir, PAYROLL, EMPLOYEES)
    for line_ids in ([20, 30], [30, 10, 20, 40]):
        lines = make_dataframe(
            spark, schemas.PAYROLL_INTAKE, map(payroll_line, line_ids)
        )
        loads.load_payroll(warehouse, lines)
    receipts = warehouse.read(loads.PAYROLL_RECEIPTS)
    assert collect_by_key(receipts, "line_id", "payroll_id") == {
        20: 1,
        30: 2,
        10: 3,
        40: 4,
    }
    assert set(collect_rows(warehouse.read(PAYROLL.name), "bonus", "deductions")) == {
        (0, None)
    }


def test_batch_is_processed_atomically_and_only_once(spark, warehouse, empty_dir):
    warehouse.adopt(empty_dir, PAYROLL, EMPLOYEES)
    initial = [
        payroll_line(1, batch_id=1),
        payroll_line(2, batch_id=2),
        payroll_line(3, 2, tax="?"),
    ]
    late = [
        payroll_line(4, batch_id=1),
        payroll_line(5, batch_id=2),
        payroll_line(6, batch_id=3),
    ]
    for lines in (initial, initial + late):
        loads.load_payroll_batches(
            warehouse, make_dataframe(spark, schemas.PAYROLL_INTAKE, lines)
        )
    assert collect_by_key(
        warehouse.read(loads.PAYROLL_RECEIPTS), "line_id", "outcome", "payroll_id"
    ) == {
        1: ("loaded", 1),
        2: ("batch_rolled_back", None),
        3: ("bad_value", None),
        4: ("batch_closed", None),
        5: ("batch_closed", None),
        6: ("loaded", 2),
    }


@pytest.mark.parametrize(
    ("job", "quarantine", "own_reason"),
    [
        (loads.load_new_hires, loads.HIRE_QUARANTINE, "duplicate_email"),
        (
            merges.merge_employee_corrections,
            merges.CORRECTION_QUARANTINE,
            "unknown_employee",
        ),
    ],
)
def test_employee_lines_are_audited_or_quarantined(
    spark, stocked, awkward_dir, job, quarantine, own_reason
):
    before = stocked.snapshot()
    job(stocked, read_table(spark, awkward_dir, schemas.EMPLOYEE_INTAKE), user="clerk")
    expected = audit_employee_changes(
        before.read(EMPLOYEES.name), stocked.read(EMPLOYEES.name)
    )
    entries = new_audit_entries(before, stocked)
    assert collect_rows(entries, *expected.columns) == collect_rows(
        expected.orderBy("record_id")
    )
    assert set(collect_rows(entries, "modified_by", isnull("modified_date"))) == {
        ("clerk", False)
    }
    reasons = set(
        collect_by_key(stocked.read(quarantine), "line_id", "reason").values()
    )
    assert reasons == {"missing", "bad_value", "ambiguous_department", own_reason}


def test_late_correction_does_not_overwrite_newer_correction_or_raise(spark, stocked):
    newer = make_correction(20, salary="100", is_active=True)
    older = make_correction(10, salary="1", last_name="Late")
    merges.merge_employee_corrections(
        stocked, make_dataframe(spark, schemas.EMPLOYEE_INTAKE, [newer])
    )
    salaries.adjust_salaries(stocked, RaiseTerms(10))
    corrections = make_dataframe(spark, schemas.EMPLOYEE_INTAKE, [newer, older])
    merges.merge_employee_corrections(stocked, corrections)
    result = collect_by_key(
        stocked.read(EMPLOYEES.name), "employee_id", "salary", "last_name"
    )
    assert result[2] == (110, "Late")


def test_stale_changes_do_not_revert_raise_or_restore_deleted_employee(spark, stocked):
    def build_cdc_event(change_id, old_id, new_id, salary=None):
        after_image = employee(new_id, salary) if new_id else {}
        new_fields = {f"new_{name}": value for name, value in after_image.items()}
        return {"change_id": change_id, "old_employee_id": old_id, **new_fields}

    on_time = [build_cdc_event(20, 2, 2, salary=100), build_cdc_event(21, 3, None)]
    late = [
        build_cdc_event(10, 2, 2, salary=1),
        build_cdc_event(11, 3, 3, salary=1),
        build_cdc_event(12, 4, 4, salary=1),
    ]
    merges.merge_employee_changes(
        stocked, make_dataframe(spark, schemas.EMPLOYEE_CHANGES, on_time)
    )
    salaries.adjust_salaries(stocked, RaiseTerms(10))
    merges.merge_employee_changes(
        stocked, make_dataframe(spark, schemas.EMPLOYEE_CHANGES, on_time + late)
    )
    result = collect_by_key(stocked.read(EMPLOYEES.name), "employee_id", "salary")
    assert (result[2], result.get(3), result[4]) == (110, None, 1)


def test_new_ids_continue_from_current_max_id_after_deletes(
    spark, warehouse, empty_dir
):
    def insert_employee(email):
        setup.insert_values(warehouse, EMPLOYEES, [{**HIRE, "email": email}])
        return collect_by_key(warehouse.read(EMPLOYEES.name), "email", "employee_id")[
            email
        ]

    warehouse.adopt(empty_dir, EMPLOYEES, DEPARTMENTS)
    assert [insert_employee(email) for email in "abc"] == [1, 2, 3]
    deletions = [{"change_id": key, "old_employee_id": key} for key in (2, 3)]
    merges.merge_employee_changes(
        warehouse, make_dataframe(spark, schemas.EMPLOYEE_CHANGES, deletions)
    )
    assert insert_employee("d") == 2


def test_detects_violations_of_every_constraint_type(spark):
    rows = {
        DEPARTMENTS: [(1, None, 5), (1, "d" * 101, 5), (2, "d" * 100, 5)],
        EMPLOYEES: [
            employee(1, email=None),
            employee(2, email=None),
            employee(3, department_id=9),
        ],
    }
    tables = {
        table.name: make_dataframe(spark, table, rows.get(table, []))
        for table in schemas.CORE_TABLES
    }
    assert sorted(collect_rows(find_constraint_violations(tables))) == [
        ("departments", "not_null", "department_name", 1),
        ("departments", "primary_key", "department_id", 1),
        ("departments", "too_long", "department_name", 1),
        ("employees", "foreign_key", "department_id", 3),
        ("employees", "unique", "email", 1),
        ("employees", "unique", "email", 2),
    ]


def test_bonuses_are_posted_once_per_year_with_late_arriving_ratings(
    spark, stocked, awkward_dir
):
    ratings = read_table(spark, awkward_dir, schemas.RATINGS)
    initial_count = stocked.read(PAYROLL.name).count()
    batches = [ratings.filter(col("employee_id") < 50), ratings, ratings]
    early, late, rerun = (
        collect_by_key(
            loads.post_bonuses(stocked, batch, PAY_DAY), "employee_id", "bonus"
        )
        for batch in batches
    )
    assert max(early) < 50 <= min(late) and not rerun
    assert stocked.read(PAYROLL.name).count() == initial_count + len(early) + len(late)


def test_setup_copies_all_data_and_rerun_preserves_later_writes(
    spark, warehouse, awkward_dir
):
    setup.set_up_tables(warehouse, awkward_dir)
    for table in schemas.CORE_TABLES:
        copied_df = warehouse.read(table.name)
        assert to_multiset(collect_rows(copied_df)) == to_multiset(
            collect_rows(read_table(spark, awkward_dir, table))
        )
        assert not any(awkward_dir in path for path in copied_df.inputFiles())
    setup.insert_values(
        warehouse, DEPARTMENTS, [{"department_name": "Yard", "budget": 1}]
    )
    before = snapshot_tables(warehouse)
    setup.set_up_tables(warehouse, awkward_dir)
    assert snapshot_tables(warehouse) == before


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda table: table.drop_columns("budget"),
            "budget should be .* but is missing",
        ),
        (
            lambda table: table.set_column(2, "budget", table[2].cast(pa.string())),
            "but is string",
        ),
    ],
)
def test_setup_rejects_missing_column_or_type_mismatch(
    warehouse, tmp_path, damage, complaint
):
    data_dir = write_tables(tmp_path / "input", generate_edge_case_tables(seed=2))
    path = tmp_path / "input" / "departments.parquet"
    pq.write_table(damage(pq.read_table(path)), path)
    with pytest.raises(SchemaMismatchError, match=complaint):
        setup.set_up_tables(warehouse, data_dir)
    assert warehouse.snapshot().table_names == []


def test_inserted_employees_get_defaults_ids_and_audit_entries(warehouse, empty_dir):
    warehouse.adopt(empty_dir, *schemas.CORE_TABLES)
    with_null_flag = {**HIRE, "email": "k@x.example", "is_active": None}
    setup.insert_values(warehouse, EMPLOYEES, [HIRE, with_null_flag])
    assert collect_by_key(
        warehouse.read(EMPLOYEES.name), "employee_id", "salary", "is_active"
    ) == {
        1: (Decimal("1.01"), True),
        2: (Decimal("1.01"), None),
    }
    assert collect_by_key(
        warehouse.read(AUDIT_LOG.name), "audit_id", "record_id", "operation_type"
    ) == {
        1: (1, "INSERT"),
        2: (2, "INSERT"),
    }


@pytest.mark.parametrize(
    "fault",
    [
        {"salary": None},
        {"hire_date": "2024-02-30"},
        {"first_name": "x" * 51},
        {"email": "GOOD@x.example "},
        {"department_id": 404},
        {"employee_id": 7},
    ],
)
def test_insert_values_rejects_all_rows_if_any_is_invalid(stocked, fault):
    rows = [
        {**HIRE, "email": "good@x.example"},
        {**HIRE, "email": "other@x.example", **fault},
    ]
    with pytest.raises(ValidationError):
        setup.insert_values(stocked, EMPLOYEES, rows)
    assert stocked.snapshot().version == 1
