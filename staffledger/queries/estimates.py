"""Approximate, sampling and ML queries, whose results are accurate to within a tolerance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staffledger.models import anomalies, attrition, expected_salary, forecast
from staffledger.operators import payroll_controls, sketches
from staffledger.plans import reports
from staffledger.queries.standard import AS_OF, create_scratch_warehouse
from staffledger.sources.parquet import read_tables
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES, PAYROLL


def approx_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five salary percentiles per department and company-wide using sketches."""
    return sketches.approx_salary_bands(
        *read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def approx_retention_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate retention risk using salary ranks estimated from sketches."""
    tables = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    return sketches.approx_retention_risk(*tables, AS_OF)


def approx_employees_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing-year paid employee counts per location from stored sketches."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, PAYROLL, EMPLOYEES, DEPARTMENTS
    )
    reports.write_people_paid_sketches(warehouse)
    return sketches.approx_employees_paid(warehouse.read(reports.PEOPLE_PAID_SKETCHES))


def payroll_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of five payments per department and year."""
    tables = read_tables(spark, data_dir, PAYROLL, EMPLOYEES, DEPARTMENTS)
    return payroll_controls.payroll_audit_sample(*tables, size=5, seed=42)


def attrition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each employee's attrition probability."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES)
    attrition.run_attrition_model(warehouse, AS_OF)
    return warehouse.read(attrition.ATTRITION_SCORES)


def expected_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active employee's expected salary and flag those paid well below it."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    expected_salary.run_expected_salary_model(warehouse, AS_OF)
    return warehouse.read(expected_salary.EXPECTED_SALARIES)


def payroll_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast (as of March) and actual gross pay per department for April to June 2024."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, PAYROLL, EMPLOYEES, DEPARTMENTS
    )
    forecast.run_payroll_forecast(warehouse, first_month=date(2024, 4, 1), months=3)
    return warehouse.read(forecast.PAYROLL_FORECAST)


def payroll_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's anomaly score relative to the employee and their department."""
    warehouse = create_scratch_warehouse(spark, data_dir, PAYROLL, EMPLOYEES)
    anomalies.run_anomaly_scores(warehouse)
    return warehouse.read(anomalies.ANOMALY_SCORES)
