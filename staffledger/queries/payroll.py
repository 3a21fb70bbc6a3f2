"""Payroll reporting and payment control queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staffledger.operators import payroll_controls, payroll_reports
from staffledger.plans import layouts, loads, reports
from staffledger.queries.standard import (
    FIRST_MONTH,
    LAST_MONTH,
    create_scratch_warehouse,
)
from staffledger.sources.parquet import read_table, read_tables
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES, PAYROLL, PAYROLL_INTAKE

REPORT_MONTH = date(2023, 11, 1)
_REPORT_TABLES = (PAYROLL, EMPLOYEES, DEPARTMENTS)


def monthly_payroll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report employees paid, gross, deductions and net per department for November 2023."""
    tables = read_tables(spark, data_dir, *_REPORT_TABLES)
    return payroll_reports.monthly_payroll_report(*tables, REPORT_MONTH)


def monthly_payroll_report_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy November 2023 report, which repeats company totals on every row."""
    tables = read_tables(spark, data_dir, *_REPORT_TABLES)
    return payroll_reports.legacy_monthly_payroll_report(*tables, REPORT_MONTH)


def refresh_payroll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new payroll records, refresh only the affected months and return the full report."""
    warehouse = create_scratch_warehouse(spark, data_dir, *_REPORT_TABLES)
    reports.refresh_payroll_report(warehouse)
    loads.load_payroll(warehouse, read_table(spark, data_dir, PAYROLL_INTAKE))
    reports.refresh_payroll_report(warehouse)
    return warehouse.read(reports.PAYROLL_REPORT)


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pay by year, location and department, with subtotals and a grand total."""
    return payroll_reports.payroll_rollup(
        *read_tables(spark, data_dir, *_REPORT_TABLES)
    )


def payroll_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in each department's gross pay."""
    return payroll_reports.payroll_month_over_month(
        *read_tables(spark, data_dir, *_REPORT_TABLES)
    )


def payroll_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date running totals for each payslip."""
    return payroll_reports.payroll_year_to_date(read_table(spark, data_dir, PAYROLL))


def annual_pay_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back each employee's annual statement of pay, deductions and tax."""
    warehouse = create_scratch_warehouse(spark, data_dir, PAYROLL, EMPLOYEES)
    reports.write_pay_statements(warehouse)
    return warehouse.read(reports.PAY_STATEMENTS)


def partitioned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition payroll by month and compute control totals for each partition."""
    warehouse = create_scratch_warehouse(spark, data_dir, PAYROLL)
    layouts.store_payroll_by_month(warehouse)
    return payroll_controls.compute_monthly_control_totals(warehouse.read(PAYROLL.name))


def payroll_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly payments to the report, separating reported and excluded amounts."""
    tables = read_tables(spark, data_dir, *_REPORT_TABLES)
    return payroll_controls.payroll_report_reconciliation(*tables)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments posted under a new payroll ID."""
    return payroll_controls.duplicate_payments(read_table(spark, data_dir, PAYROLL))


def missed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive unpaid months for active employees since January 2022."""
    tables = read_tables(spark, data_dir, EMPLOYEES, PAYROLL)
    return payroll_controls.missed_payments(*tables, FIRST_MONTH, LAST_MONTH)


def payments_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments made before hire, to unknown employees, or to inactive ones since June 2024."""
    tables = read_tables(spark, data_dir, PAYROLL, EMPLOYEES)
    return payroll_controls.payments_outside_employment(*tables, review_date=LAST_MONTH)
