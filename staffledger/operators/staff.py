"""Employee directory, department summaries and promotion eligibility."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from staffledger.functions import policy
from staffledger.functions.dates import tenure_years
from staffledger.functions.money import TOTAL, coalesce_zero, truncated_mean
from staffledger.functions.text import full_name


def filter_active_employees(employees: DataFrame) -> DataFrame:
    """Return active employees with a non-null department id. A null flag counts as inactive."""
    return employees.filter(col("is_active") & col("department_id").isNotNull())


def filter_known_departments(df: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the rows whose ``department_id`` exists in ``departments``.

    Operators apply this last, after large departments have been reduced or spread across tasks.
    """
    matched = df.join(departments.select("department_id"), "department_id", "left_semi")
    return matched.select(*df.columns)


def aggregate_staffing(employees: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate active employees by department.

    Computes ``headcount``, total salary (``bill``) and any additional ``aggregates``.
    """
    return (
        filter_active_employees(employees)
        .groupBy("department_id")
        .agg(count("*").alias("headcount"), F.sum("salary").alias("bill"), *aggregates)
    )


def aggregate_staffing_with_budgets(
    employees: DataFrame, departments: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return :func:`aggregate_staffing` for known departments, joined to their ``budget``."""
    budgets = departments.select("department_id", "budget")
    return aggregate_staffing(employees, *aggregates).join(budgets, "department_id")


def active_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the directory of active employees in known departments."""
    return (
        filter_active_employees(employees)
        .join(departments, "department_id")
        .select(
            "employee_id",
            full_name().alias("full_name"),
            "email",
            "department_name",
            "hire_date",
            "salary",
        )
    )


def department_payroll_summary(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return active headcount, average and total salary per department, including empty ones."""
    return departments.join(
        aggregate_staffing(employees), "department_id", "left"
    ).select(
        "department_id",
        "department_name",
        coalesce_zero("headcount").alias("employee_count"),
        truncated_mean(col("bill"), col("headcount")).alias("average_salary"),
        col("bill").cast(TOTAL).alias("total_salary_budget"),
    )


def promotion_eligibility(
    employees: DataFrame, departments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each active employee's seniority band and eligibility for a raise."""
    years = tenure_years("hire_date", as_of)
    return active_employees(employees, departments).select(
        "full_name",
        "department_name",
        years.alias("years_of_service"),
        policy.seniority(years).alias("seniority"),
        policy.promotion_status(years, col("salary")).alias("promotion_status"),
    )
