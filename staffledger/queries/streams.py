"""Streaming queries. Each processes all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffledger.queries.standard import AUDIT_JOB, create_scratch_warehouse
from staffledger.sources.parquet import read_feed, read_table
from staffledger.sources.schemas import (
    ACCESS_LOG,
    AUDIT_LOG,
    DEPARTMENTS,
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    PAYROLL_INTAKE,
    ROLE_MEMBERS,
)
from staffledger.streaming import access, employees, history, payroll


def audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit entry for each salary or department change in the stream."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    changes = read_feed(spark, data_dir, EMPLOYEE_CHANGES)
    employees.audit_changes(warehouse, changes).awaitTermination()
    return warehouse.read(employees.CHANGE_AUDIT).drop("modified_by", "modified_date")


def stream_employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a replica of the employees table with the change stream applied."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES)
    changes = read_feed(spark, data_dir, EMPLOYEE_CHANGES)
    employees.mirror_employees(warehouse, changes).awaitTermination()
    return employees.LIVE_EMPLOYEES.current(warehouse)


def stream_budget_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, total salary and budget status per department after streamed changes."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    changes = read_feed(spark, data_dir, EMPLOYEE_CHANGES)
    employees.track_budget_status(warehouse, changes).awaitTermination()
    return employees.BUDGET_STATUS.current(warehouse)


def stream_salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 salary and department history from the audit log and change stream."""
    warehouse = create_scratch_warehouse(spark, data_dir, AUDIT_LOG)
    changes = read_feed(spark, data_dir, EMPLOYEE_CHANGES)
    history.track_salary_history(warehouse, changes, AUDIT_JOB).awaitTermination()
    return history.LIVE_SALARY_HISTORY.current(warehouse)


def stream_payroll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed payroll lines by month and department."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    payroll.report_payroll(
        warehouse, read_feed(spark, data_dir, PAYROLL_INTAKE)
    ).awaitTermination()
    return payroll.LIVE_PAYROLL_REPORT.current(warehouse)


def stream_denied_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with three or more unauthorized requests in a ten-minute window."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    requests = read_feed(spark, data_dir, ACCESS_LOG)
    role_members = read_table(spark, data_dir, ROLE_MEMBERS)
    access.alert_on_denied_access(warehouse, requests, role_members).awaitTermination()
    return access.DENIED_ACCESS_ALERTS.current(warehouse)


def stream_unexplained_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed employee changes with no matching write request logged shortly before."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    changes = read_feed(spark, data_dir, EMPLOYEE_CHANGES)
    requests = read_feed(spark, data_dir, ACCESS_LOG)
    access.find_unexplained_changes(warehouse, changes, requests).awaitTermination()
    return access.UNEXPLAINED_CHANGES.current(warehouse)
