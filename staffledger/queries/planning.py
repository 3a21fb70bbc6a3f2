"""What-if cost queries for budget, bonus and headcount planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffledger.operators import bonuses, budgets, headcount, raise_queue
from staffledger.queries.standard import AS_OF, RAISE_CAP
from staffledger.sources.parquet import read_tables
from staffledger.sources.schemas import (
    DEPARTMENTS,
    EMPLOYEES,
    PROJECTS,
    RAISE_REQUESTS,
    RATINGS,
)


def budget_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each proposed raise independently against its department's budget."""
    tables = read_tables(spark, data_dir, RAISE_REQUESTS, EMPLOYEES, DEPARTMENTS)
    return budgets.budget_compliance(*tables)


def approve_raises_within_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each department's raise requests in order, approving those within budget."""
    tables = read_tables(spark, data_dir, RAISE_REQUESTS, EMPLOYEES, DEPARTMENTS)
    return raise_queue.approve_raises_within_budget(*tables)


def promotion_raise_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per department of promotion raises for all eligible employees."""
    tables = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    return budgets.promotion_raise_cost(*tables, AS_OF)


def max_affordable_raise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest raise within 80%, 90% and 100% of budget, capped at 10,000 per employee."""
    tables = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    return budgets.max_affordable_raise(*tables, cap=RAISE_CAP)


def budget_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project ten years of 3% raises, capped at 3,000 per employee, against current budgets."""
    tables = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    return budgets.budget_runway(*tables, pct=3, cap=3000, years=10)


def performance_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bonus for each performance rating."""
    return bonuses.performance_bonus(
        *read_tables(spark, data_dir, RATINGS, EMPLOYEES), AS_OF
    )


def bonus_cost_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's salaries plus this year's bonuses with its budget."""
    tables = read_tables(spark, data_dir, RATINGS, EMPLOYEES, DEPARTMENTS)
    return bonuses.bonus_cost_by_department(*tables, AS_OF)


def optimal_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a headcount for each department based on its projects and budget."""
    tables = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS, PROJECTS)
    return headcount.optimal_headcount(*tables)


def optimal_headcount_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend headcounts using the legacy rules, for migration reconciliation."""
    tables = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS, PROJECTS)
    return headcount.legacy_optimal_headcount(*tables)


def headcount_plan_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterate the recommendations to get each department's target headcount and iteration count."""
    tables = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS, PROJECTS)
    return headcount.headcount_plan_to_target(*tables)
