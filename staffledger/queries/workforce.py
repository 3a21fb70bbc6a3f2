"""Workforce queries covering headcount, salary comparisons and retention risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffledger.operators import identity, inversions, retention, scorecard, staff
from staffledger.plans import layouts, views
from staffledger.queries.standard import (
    AS_OF,
    LOW_PAY_THRESHOLD,
    create_scratch_warehouse,
)
from staffledger.sources.parquet import read_table, read_tables, list_existing_tables
from staffledger.sources.schemas import (
    ALL_TABLES,
    DEPARTMENTS,
    EMPLOYEE_INTAKE,
    EMPLOYEES,
    PAYROLL,
    PROJECTS,
    RATINGS,
)

RISK_BY_DEPARTMENT_NAME = """
    WITH by_risk AS (
        SELECT risk.department_name,
               risk.retention_risk,
               count(*) AS employees,
               count(directory.email) AS with_email,
               CAST(sum(risk.salary) AS DECIMAL(38, 2)) AS total_salary
        FROM retention_risk AS risk
        JOIN active_employees AS directory USING (employee_id)
        GROUP BY risk.department_name, risk.retention_risk
    ), by_name AS (
        SELECT department_name, sum(employee_count) AS name_headcount
        FROM department_payroll_summary
        GROUP BY department_name
    )
    SELECT * FROM by_risk JOIN by_name USING (department_name)
"""


def active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active employees with their department."""
    return staff.active_employees(*read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS))


def department_payroll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active headcount, average salary and total salary for each department."""
    return staff.department_payroll_summary(
        *read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def promotion_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active employee's seniority band and raise eligibility."""
    return staff.promotion_eligibility(
        *read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS), AS_OF
    )


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, seniority mix, budget use, workload and current-year pay per department."""
    tables = read_tables(spark, data_dir, DEPARTMENTS, EMPLOYEES, PROJECTS, PAYROLL)
    return scorecard.department_scorecard(*tables, AS_OF)


def retention_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each active employee's retention risk by department salary rank and tenure."""
    return retention.retention_risk(
        *read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS), AS_OF
    )


def retention_risk_after_raise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a 15% raise for salaries under 70,000 and return the risk changes and cost."""
    tables = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    return retention.retention_risk_after_raise(
        *tables, below=LOW_PAY_THRESHOLD, as_of=AS_OF
    )


def top_performers_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten at-risk high performers per department, ranked by retention priority."""
    tables = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS, RATINGS)
    return retention.top_performers_at_risk(*tables, places=10, as_of=AS_OF)


def salary_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who earn less than later hires in the same department."""
    return inversions.salary_inversions(
        *read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def duplicate_employee_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of likely duplicate employee records."""
    return identity.duplicate_employee_groups(read_table(spark, data_dir, EMPLOYEES))


def employee_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store employees by name, then look up each new hire from the intake feed in that table."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES)
    layouts.store_employees_by_name(warehouse)
    intake = read_table(spark, data_dir, EMPLOYEE_INTAKE)
    return identity.search_by_name(intake, warehouse.read(layouts.EMPLOYEES_BY_NAME))


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the standard views for headcount and total salary by department name and risk level."""
    existing_tables = list_existing_tables(spark, data_dir, ALL_TABLES)
    tables = {
        table.name: read_table(spark, data_dir, table) for table in existing_tables
    }
    return views.run_sql(tables, RISK_BY_DEPARTMENT_NAME, AS_OF)
