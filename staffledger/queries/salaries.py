"""Queries that apply, persist and audit salary adjustments."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from staffledger.functions.money import coalesce_zero
from staffledger.operators.raises import RaiseTerms, summarize_raise_effects
from staffledger.operators.skew import union_all
from staffledger.plans import month_end, salaries
from staffledger.queries.standard import (
    AS_OF,
    DEPARTMENT_RAISE,
    LOW_PAY_THRESHOLD,
    RAISE_CAP,
    create_scratch_warehouse,
)
from staffledger.session import new_scratch_path, run_concurrently
from staffledger.sources.parquet import read_table
from staffledger.sources.schemas import (
    AUDIT_LOG,
    DEPARTMENTS,
    EMPLOYEES,
    RAISE_REQUESTS,
)

SCENARIOS = {
    "cap": RaiseTerms(5, max_adjustment=4500),
    "low_pay": RaiseTerms(5, max_adjustment=3000, min_salary=LOW_PAY_THRESHOLD),
    "high_pay": RaiseTerms(5, max_adjustment=5000, max_salary=90_000),
    "tenure": RaiseTerms(5, department_id=1, tenure_years=5),
}

CALLS_IN_ORDER = {
    "capped": RaiseTerms(3, max_adjustment=2500),
    "without percentage": RaiseTerms(None),
    "uncapped": RaiseTerms(2),
}


def adjust_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 10% raise, capped at 10,000, to department 1 and return the employees table."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES)
    salaries.adjust_salaries(warehouse, DEPARTMENT_RAISE, AS_OF)
    return warehouse.read(EMPLOYEES.name)


def enhanced_salary_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare old and new salaries in four 5% raise scenarios: cap, low pay, high pay, tenure."""

    def run_scenario(scenario: str) -> DataFrame:
        warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES)
        salaries.adjust_salaries(warehouse, SCENARIOS[scenario], AS_OF)
        return warehouse.read(EMPLOYEES.name).withColumn("scenario", lit(scenario))

    updated_df = union_all(
        run_concurrently(
            spark, *(partial(run_scenario, scenario) for scenario in SCENARIOS)
        )
    )
    comparison_df = _with_old_and_new_salary(
        updated_df, read_table(spark, data_dir, EMPLOYEES)
    )
    return comparison_df.select("scenario", "employee_id", "old_salary", "new_salary")


def validated_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salaries and audit counts after three sequential raises, the second rolled back."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES)
    for call_id, error in salaries.run_adjustments(
        warehouse, CALLS_IN_ORDER, AS_OF
    ).items():
        logging.getLogger(__name__).warning(
            "raise %r was rolled back: %s", call_id, error
        )
    warehouse.declare(AUDIT_LOG.name, AUDIT_LOG.schema)
    snapshot = warehouse.snapshot()
    audit_counts = (
        snapshot.read(AUDIT_LOG.name)
        .groupBy(col("record_id").alias("employee_id"))
        .count()
    )
    return (
        snapshot.read(EMPLOYEES.name)
        .join(audit_counts, "employee_id", "left")
        .select("employee_id", "salary", coalesce_zero("count").alias("audit_rows"))
    )


def budget_gated_raise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 10% raise, capped at 10,000, where budgets allow and return department outcomes."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    salaries.raise_within_budgets(warehouse, pct=10, cap=RAISE_CAP)
    snapshot = warehouse.snapshot()
    effects = summarize_raise_effects(
        read_table(spark, data_dir, EMPLOYEES), snapshot.read(EMPLOYEES.name)
    )
    return snapshot.read(salaries.BUDGET_DECISIONS).join(effects, "department_id")


def apply_raise_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all queued raise requests and return each employee's old and new salary."""
    warehouse = create_scratch_warehouse(spark, data_dir, EMPLOYEES)
    salaries.apply_raise_requests(
        warehouse, read_table(spark, data_dir, RAISE_REQUESTS), AS_OF
    )
    snapshot = warehouse.snapshot()
    outcomes = (
        snapshot.read(salaries.RAISE_OUTCOMES)
        .groupBy("employee_id")
        .agg(
            F.sum("changes").alias("changes"),
            F.max("last_request_id").alias("last_request_id"),
        )
    )
    original_df = read_table(spark, data_dir, EMPLOYEES)
    return (
        _with_old_and_new_salary(snapshot.read(EMPLOYEES.name), original_df)
        .join(outcomes, "employee_id", "left")
        .withColumn("changes", coalesce_zero("changes"))
        .select("employee_id", "old_salary", "new_salary", "changes", "last_request_id")
    )


def month_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the July 2024 close with the department 1 raise and return a summary per department."""
    output_dir = new_scratch_path(spark, "month-end")
    return month_end.month_end_run(
        spark, data_dir, output_dir, date(2024, 7, 1), DEPARTMENT_RAISE
    )


def _with_old_and_new_salary(
    updated_df: DataFrame, original_df: DataFrame
) -> DataFrame:
    old_salaries = original_df.select("employee_id", col("salary").alias("old_salary"))
    return updated_df.withColumnRenamed("salary", "new_salary").join(
        old_salaries, "employee_id"
    )
