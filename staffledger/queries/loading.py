"""Table setup, feed validation and data loading queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffledger.operators import intake, quality
from staffledger.operators.ordering import with_consecutive_ids
from staffledger.operators.skew import union_all
from staffledger.plans import consolidation, loads, merges, migration, setup
from staffledger.plans.inserts import get_max_id
from staffledger.queries.standard import AS_OF, create_scratch_warehouse
from staffledger.session import checkpoint, new_scratch_path
from staffledger.sources.parquet import read_table, read_tables
from staffledger.sources.schemas import (
    CORE_TABLES,
    DEPARTMENTS,
    EMPLOYEE_CHANGES,
    EMPLOYEE_INTAKE,
    EMPLOYEES,
    PAYROLL,
    PAYROLL_INTAKE,
    RATINGS,
)

# (intake feed, target table) pairs.
_INTAKES = ((EMPLOYEE_INTAKE, EMPLOYEES), (PAYROLL_INTAKE, PAYROLL))


def typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the five core tables with their declared types and return control totals per column."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    setup.set_up_tables(warehouse, data_dir)
    stored_tables = warehouse.snapshot().read_all(*CORE_TABLES)
    return union_all(map(quality.control_totals, stored_tables, CORE_TABLES))


def migrate_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the five core tables with all constraints enforced, and reconcile every row."""
    return migration.migrate_stored_tables(
        spark, data_dir, new_scratch_path(spark, "migration")
    )


def insert_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the well-formed payroll lines as typed rows, with defaults for omitted amounts."""
    lines = intake.cast_lines(read_table(spark, data_dir, PAYROLL_INTAKE), PAYROLL)
    return intake.get_accepted_lines(lines).select("line_id", *PAYROLL.columns[1:])


def insert_with_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the department name lookup for each incoming employee line."""
    lines, departments = read_tables(spark, data_dir, EMPLOYEE_INTAKE, DEPARTMENTS)
    department_names = lines.select("line_id", "department_name").distinct()
    return intake.with_department_by_name(department_names, departments)


def assign_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the payroll id that a load would assign to each valid line."""
    lines, payroll, employees = read_tables(
        spark, data_dir, PAYROLL_INTAKE, PAYROLL, EMPLOYEES
    )
    validated_lines = checkpoint(
        intake.validate_payroll_lines(lines, employees).select("line_id", "reason")
    )
    line_ids = intake.get_accepted_lines(validated_lines).drop("reason")
    return with_consecutive_ids(
        line_ids, PAYROLL.key, ["line_id"], get_max_id(payroll, PAYROLL)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming employee and payroll lines that are missing a required value."""
    return union_all(
        quality.find_missing_values(read_table(spark, data_dir, feed), feed, target)
        for feed, target in _INTAKES
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that are too long, out of range or unparseable."""
    return union_all(
        quality.find_invalid_values(read_table(spark, data_dir, feed), feed, target)
        for feed, target in _INTAKES
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the feeds and duplicate emails in the employees table."""
    feeds = (EMPLOYEE_INTAKE, PAYROLL_INTAKE, EMPLOYEE_CHANGES)
    duplicate_keys = [
        quality.find_duplicate_keys(read_table(spark, data_dir, feed), feed)
        for feed in feeds
    ]
    duplicate_emails = quality.find_duplicate_values(
        read_table(spark, data_dir, EMPLOYEES), EMPLOYEES, "email"
    )
    return union_all([*duplicate_keys, duplicate_emails])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees, payments and payroll lines referencing a missing department or employee."""
    parent_tables = {
        table.name: read_table(spark, data_dir, table)
        for table in (DEPARTMENTS, EMPLOYEES)
    }
    return union_all(
        quality.find_foreign_key_violations(
            read_table(spark, data_dir, table), table, parent_tables
        )
        for table in (EMPLOYEES, PAYROLL, PAYROLL_INTAKE)
    )


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find not-null, length, uniqueness and foreign key violations in the five core tables."""
    tables = {table.name: read_table(spark, data_dir, table) for table in CORE_TABLES}
    return quality.find_constraint_violations(tables)


def load_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payroll lines, accepting or rejecting each independently, and return their outcomes."""
    warehouse = create_scratch_warehouse(spark, data_dir, PAYROLL, EMPLOYEES)
    loads.load_payroll(warehouse, read_table(spark, data_dir, PAYROLL_INTAKE))
    return warehouse.read(loads.PAYROLL_RECEIPTS).drop("batch_id")


def load_payroll_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payroll lines in atomic batches and return each batch's outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir, PAYROLL, EMPLOYEES)
    loads.load_payroll_batches(warehouse, read_table(spark, data_dir, PAYROLL_INTAKE))
    return intake.summarize_batches(warehouse.read(loads.PAYROLL_RECEIPTS))


def load_new_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and audit new hires, and return each line's outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    loads.load_new_hires(warehouse, read_table(spark, data_dir, EMPLOYEE_INTAKE))
    return warehouse.read(loads.HIRE_RECEIPTS).drop("batch_id")


def post_bonuses_to_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post this year's bonuses to payroll and return the inserted payments."""
    warehouse = create_scratch_warehouse(spark, data_dir, PAYROLL, EMPLOYEES)
    return loads.post_bonuses(
        warehouse, read_table(spark, data_dir, RATINGS), pay_date=AS_OF
    )


def merge_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes, and return the employees table."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES)
    merges.merge_employee_changes(
        warehouse, read_table(spark, data_dir, EMPLOYEE_CHANGES)
    )
    return warehouse.read(EMPLOYEES.name)


def merge_employee_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid corrections and return the employees table."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    merges.merge_employee_corrections(
        warehouse, read_table(spark, data_dir, EMPLOYEE_INTAKE)
    )
    return warehouse.read(EMPLOYEES.name)


def consolidate_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate employees, then summarize each employee's records, payments and ratings."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES, PAYROLL, RATINGS)
    consolidation.consolidate_duplicate_employees(warehouse)
    return consolidation.summarize_employee_records(warehouse.snapshot())
