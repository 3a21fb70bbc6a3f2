"""Audit log, employee history and access control queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from staffledger.operators import access, changes, historic_pay, history
from staffledger.operators.skew import salted_join
from staffledger.plans import merges, reports
from staffledger.queries.standard import (
    AS_OF,
    AUDIT_JOB,
    FIRST_MONTH,
    LAST_MONTH,
    create_scratch_warehouse,
)
from staffledger.sources.parquet import read_table, read_tables
from staffledger.sources.schemas import (
    ACCESS_LOG,
    AUDIT_LOG,
    DEPARTMENTS,
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    PAYROLL,
    ROLE_MEMBERS,
)


def audit_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit entries for the change feed's net changes to the employees table."""
    employees, feed = read_tables(spark, data_dir, EMPLOYEES, EMPLOYEE_CHANGES)
    merged = changes.apply_latest_changes(employees, changes.get_latest_changes(feed))
    return changes.audit_employee_changes(employees, merged)


def audit_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the change feed's audit entries and return the updated audit log."""
    warehouse = create_scratch_warehouse(spark, data_dir, AUDIT_LOG)
    feed = read_table(spark, data_dir, EMPLOYEE_CHANGES)
    merges.append_audit_log(warehouse, feed, AUDIT_JOB)
    return warehouse.read(AUDIT_LOG.name)


def commit_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply employee changes with constraint checks and return each outcome and its audit entry."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, EMPLOYEES, DEPARTMENTS, PAYROLL, AUDIT_LOG
    )
    feed = read_table(spark, data_dir, EMPLOYEE_CHANGES)
    merges.commit_employee_changes(warehouse, feed, AUDIT_JOB)
    snapshot = warehouse.snapshot()
    audit_entries = snapshot.read(AUDIT_LOG.name).drop(
        "table_name", "record_id", "operation_type"
    )
    receipts = snapshot.read(merges.CHANGE_RECEIPTS)
    joined = salted_join(receipts, audit_entries, AUDIT_LOG.key, "change_id", "left")
    return joined.select(*receipts.columns, *audit_entries.columns[1:])


def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 salary and department history derived from the audit log."""
    warehouse = create_scratch_warehouse(spark, data_dir, AUDIT_LOG)
    reports.write_salary_history(warehouse)
    return warehouse.read(reports.SALARY_HISTORY)


def workforce_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee snapshot as of 2023-06-30, with historical and current salaries."""
    tables = read_tables(spark, data_dir, AUDIT_LOG, EMPLOYEES)
    return history.workforce_as_of(*tables, day=date(2023, 6, 30))


def headcount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end headcount, total salary and turnover per department since January 2022."""
    tables = read_tables(spark, data_dir, AUDIT_LOG, DEPARTMENTS)
    return history.headcount_by_month(*tables, FIRST_MONTH, LAST_MONTH)


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfers between departments, and the associated salary changes, by year."""
    return history.department_transfers(read_table(spark, data_dir, AUDIT_LOG))


def audit_trail_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audit entries whose old value doesn't match the previous entry's new value."""
    return history.audit_trail_gaps(read_table(spark, data_dir, AUDIT_LOG))


def audit_snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose stored state doesn't match the audit log."""
    tables = read_tables(spark, data_dir, AUDIT_LOG, EMPLOYEES)
    return history.audit_snapshot_reconciliation(*tables)


def payroll_by_historic_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly payroll by each employee's department as of the pay date."""
    tables = read_tables(spark, data_dir, PAYROLL, AUDIT_LOG)
    return historic_pay.payroll_by_historic_department(*tables)


def payroll_salary_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose base salary differs from the salary in effect on the pay date."""
    return historic_pay.payroll_salary_mismatch(
        *read_tables(spark, data_dir, PAYROLL, AUDIT_LOG)
    )


def back_pay_owed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate back pay owed to active employees for underpaid months since January 2022."""
    tables = read_tables(spark, data_dir, PAYROLL, AUDIT_LOG, EMPLOYEES)
    return historic_pay.back_pay_owed(*tables, FIRST_MONTH, LAST_MONTH)


def overdue_raises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active employees who have had no raise for at least 15 months."""
    tables = read_tables(spark, data_dir, AUDIT_LOG, EMPLOYEES)
    return history.overdue_raises(*tables, AS_OF, months=15)


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged access request and whether any of the user's roles authorizes it."""
    return access.access_review(*read_tables(spark, data_dir, ACCESS_LOG, ROLE_MEMBERS))


def unused_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's granted privileges that haven't been used since 2024-08-01."""
    tables = read_tables(spark, data_dir, ROLE_MEMBERS, ACCESS_LOG)
    return access.unused_grants(*tables, since=datetime(2024, 8, 1))


def unauthorized_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged employee changes made by users without the required privilege."""
    tables = read_tables(spark, data_dir, AUDIT_LOG, ROLE_MEMBERS)
    return access.unauthorized_employee_changes(*tables)
