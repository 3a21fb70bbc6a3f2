"""Test that validated changes, migration and consolidation are atomic and idempotent."""

from datetime import date, datetime
from functools import partial

import pytest

from staffledger.errors import ValidationError
from staffledger.operators.quality import find_constraint_violations
from staffledger.plans import consolidation, layouts, merges, migration
from staffledger.queries import loading
from staffledger.sources.parquet import read_table
from staffledger.sources.schemas import (
    AUDIT_LOG,
    CORE_TABLES,
    DEPARTMENTS,
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    PAYROLL,
    RATINGS,
)
from tests.support import (
    Stopped,
    assert_rows,
    collect_by_key,
    snapshot_tables,
    employee,
    make_dataframe,
    stop_at_commit,
    write_tables,
)

PAY_DAY = date(2024, 6, 28)


@pytest.fixture
def input_of(tmp_path):
    def write_input(tables):
        return write_tables(
            tmp_path / "input", dict.fromkeys([*CORE_TABLES, RATINGS], []) | tables
        )

    return write_input


def make_change(change_id, row=None, deletes=None):
    """Build a change event that upserts ``row`` or deletes the employee with ID ``deletes``.

    The before-image values are deliberately incorrect.
    """
    after_image = {f"new_{name}": value for name, value in (row or {}).items()}
    before_image = {
        "old_employee_id": deletes,
        "old_salary": 1,
        "old_department_id": 77,
    }
    return {
        "change_id": change_id,
        "changed_at": datetime(2024, 7, 1),
        **before_image,
        **after_image,
    }


def test_changes_are_validated_applied_in_order_and_audited_with_actual_values(
    spark, warehouse, input_of
):
    input_tables = {
        DEPARTMENTS: [(1, "Depot", 0)],
        EMPLOYEES: [employee(1, 100), employee(2, 200)],
        PAYROLL: [(1, 1, PAY_DAY, 100, 0, 0, 0)],
    }
    changes = [
        make_change(1, employee(1, 110)),
        make_change(2, employee(1, 999, department_id=9)),
        make_change(3, employee(1, 999, last_name="x" * 51)),
        make_change(4, deletes=1),
        make_change(6, employee(1, 120)),
        make_change(7, deletes=2) | {"new_salary": 5},
        make_change(8, deletes=2),
        make_change(9, employee(2, 50, department_id=None)),
        make_change(10),
    ]
    warehouse.adopt(input_of(input_tables), *CORE_TABLES)
    for batch in (changes[::-1] * 2, [*changes, make_change(5, employee(1, 115))]):
        merges.commit_employee_changes(
            warehouse, make_dataframe(spark, EMPLOYEE_CHANGES, batch)
        )

    assert collect_by_key(warehouse.read(EMPLOYEES.name), "employee_id", "salary") == {
        1: 120,
        2: 50,
    }
    assert collect_by_key(
        warehouse.read(merges.CHANGE_QUARANTINE), "change_id", "reason"
    ) == {
        2: "unknown_department",
        3: "invalid",
        4: "has_payroll",
        5: "superseded",
        10: "invalid",
    }
    assert_rows(
        warehouse.read(AUDIT_LOG.name).select(
            "audit_id", "operation_type", "old_value", "new_value"
        ),
        [
            (1, "UPDATE", "Salary:100.00; Department:1", "Salary:110.00; Department:1"),
            (2, "UPDATE", "Salary:110.00; Department:1", "Salary:120.00; Department:1"),
            (3, "DELETE", "Salary:200.00; Department:1", "Salary:; Department:"),
            (4, "INSERT", "Salary:; Department:", "Salary:50.00; Department:"),
        ],
    )


@pytest.mark.parametrize(
    "job", [merges.merge_and_log_changes, merges.commit_employee_changes]
)
def test_employees_and_audit_log_commit_atomically(spark, stocked, awkward_dir, job):
    run_job = partial(job, stocked, read_table(spark, awkward_dir, EMPLOYEE_CHANGES))
    before = snapshot_tables(stocked)
    with pytest.raises(Stopped), stop_at_commit(1):
        run_job()
    assert snapshot_tables(stocked) == before
    with pytest.raises(Stopped), stop_at_commit(1, published=True):
        run_job()
    after = snapshot_tables(stocked)
    assert all(
        after[table.name] != before[table.name] for table in (EMPLOYEES, AUDIT_LOG)
    )
    run_job()
    assert snapshot_tables(stocked) == after


def test_migration_cascades_rejections_to_child_rows(spark, warehouse, input_of):
    employees = [
        employee(1, 1, department_id=2, email="same@staff.example"),
        employee(2, 2, email="Same@staff.example "),
        employee(3, 4, email="same@staff.example"),
        employee(4, 8, department_id=9),
        employee(5, 16, department_id=None),
    ]
    input_tables = {
        DEPARTMENTS: [(1, "Depot", 10), (2, "x" * 101, 20)],
        EMPLOYEES: employees,
        PAYROLL: [(key, key or None, PAY_DAY, 2**key, 0, 0, 0) for key in range(7)],
    }
    migrate = partial(
        migration.migrate_stored_tables, spark, input_of(input_tables), warehouse.path
    )
    with pytest.raises(Stopped), stop_at_commit(1):
        migrate()
    assert warehouse.snapshot().table_names == []
    migrate()
    assert_rows(
        migrate(),
        [
            ("departments", "migrated", 1, 10),
            ("departments", "invalid", 1, 20),
            ("employees", "parent_rejected", 1, 1),
            ("employees", "migrated", 2, 2 + 16),
            ("employees", "duplicate_email", 1, 4),
            ("employees", "orphan", 1, 8),
            ("payroll", "migrated", 3, 1 + 4 + 32),
            ("payroll", "parent_rejected", 3, 2 + 8 + 16),
            ("payroll", "orphan", 1, 64),
        ],
    )
    migrated_tables = {table.name: warehouse.read(table.name) for table in CORE_TABLES}
    assert find_constraint_violations(migrated_tables).isEmpty()


def test_migration_does_not_overwrite_existing_tables(spark, stocked, awkward_dir):
    with pytest.raises(ValidationError):
        migration.migrate_stored_tables(spark, awkward_dir, stocked.path)


def test_duplicates_merge_into_active_record_with_lowest_id(warehouse, input_of):
    employees = [
        employee(1, 100, email="a@staff.example", is_active=False),
        employee(2, 100, email="A@staff.example ", last_name="Twin"),
        employee(3, 0, department_id=None, last_name="TWIN"),
        employee(4, 100, email=" "),
        employee(5, 100, email=" "),
    ]
    input_tables = {
        EMPLOYEES: employees,
        PAYROLL: [(key, key or None, PAY_DAY, 2**key, 0, 0, 0) for key in range(5)],
        RATINGS: [(1, 3, 5, None, PAY_DAY), (2, 404, 5, None, PAY_DAY)],
    }
    layouts.store_payroll_by_month(
        warehouse.adopt(input_of(input_tables), *input_tables)
    )
    before = snapshot_tables(warehouse)
    with pytest.raises(Stopped), stop_at_commit(1):
        consolidation.consolidate_duplicate_employees(warehouse)
    assert snapshot_tables(warehouse) == before

    consolidation.consolidate_duplicate_employees(warehouse)
    snapshot = warehouse.snapshot()
    consolidation.consolidate_duplicate_employees(warehouse)
    assert warehouse.snapshot().version == snapshot.version
    assert_rows(snapshot.read(consolidation.CONSOLIDATED_RECORDS), [(1, 2), (3, 2)])
    expected_summary = [(2, 3, 3, 1, 2 + 4 + 8), (4, 1, 1, 0, 16), (5, 1, 0, 0, 0)]
    assert_rows(consolidation.summarize_employee_records(snapshot), expected_summary)
    assert_rows(
        snapshot.read(AUDIT_LOG.name).select("record_id", "operation_type"),
        [(1, "DELETE")],
    )
    assert [snapshot.read(table.name).count() for table in (PAYROLL, RATINGS)] == [5, 2]
    assert snapshot.partition_column(PAYROLL.name) == "pay_month"


def test_previewed_ids_match_loaded_ids(spark, awkward_dir):
    loaded = loading.load_payroll(spark, awkward_dir).filter("outcome = 'loaded'")
    previewed = loading.assign_identity(spark, awkward_dir)
    assert collect_by_key(previewed, "line_id", "payroll_id") == collect_by_key(
        loaded, "line_id", "payroll_id"
    )
