"""Employee retention risk, based on tenure and salary rank within the department."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when

from staffledger.functions import policy
from staffledger.functions.dates import tenure_months
from staffledger.functions.money import (
    Number,
    percent_of,
    round_to_cents,
    total,
    truncated_mean,
)
from staffledger.functions.text import full_name
from staffledger.operators.bonuses import get_latest_ratings
from staffledger.operators.ordering import with_group_totals, with_percent_ranks
from staffledger.operators.skew import transform_by_key_class
from staffledger.operators.staff import (
    filter_active_employees,
    filter_known_departments,
)

GOOD_RATINGS = (4, 5)


def risk_columns(as_of: date | None) -> list[Column]:
    """Derive the transition flag and risk level from ``hire_date`` and ``salary_percentile``."""
    in_transition = _in_transition(as_of)
    return [
        in_transition.cast("int").alias("in_common_transition_period"),
        policy.retention_risk(col("salary_percentile"), in_transition).alias(
            "retention_risk"
        ),
    ]


def retention_risk(
    employees: DataFrame, departments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each active employee's salary percentile, tenure and risk level.

    Percentiles are relative to the active employees in the same department.
    """

    def add_salary_stats(staff: DataFrame, heavy: bool) -> DataFrame:
        totals = {"headcount": count("*"), "bill": F.sum("salary")}
        return _with_pay_rank(
            with_group_totals(staff, "department_id", totals, heavy), heavy
        )

    return (
        transform_by_key_class(
            filter_active_employees(employees), "department_id", add_salary_stats
        )
        .join(departments, "department_id")
        .select(
            "employee_id",
            full_name().alias("employee_name"),
            "department_name",
            "hire_date",
            "salary",
            truncated_mean(col("bill"), col("headcount")).alias("dept_avg_salary"),
            "salary_percentile",
            tenure_months("hire_date", as_of).alias("tenure_months"),
            *risk_columns(as_of),
        )
    )


def retention_risk_after_raise(
    employees: DataFrame,
    departments: DataFrame,
    below: Number,
    as_of: date | None = None,
) -> DataFrame:
    """Summarize how the low-pay raise for salaries under ``below`` would change risk levels.

    All active employees are re-ranked, so those who get no raise can end up at a higher risk.
    """
    rank_before_and_after = partial(_with_pay_rank, new_percentile="new_salary")
    salary = col("salary")
    in_transition = _in_transition(as_of)
    raised = round_to_cents(salary + percent_of(salary, policy.LOW_PAY_RAISE_PCT))
    staff = filter_active_employees(employees).withColumn(
        "new_salary", when(salary < below, raised).otherwise(salary)
    )
    risk_changes = (
        transform_by_key_class(staff, "department_id", rank_before_and_after)
        .groupBy(
            "department_id",
            policy.retention_risk(col("salary_percentile"), in_transition).alias(
                "risk_before"
            ),
            policy.retention_risk(col("new_percentile"), in_transition).alias(
                "risk_after"
            ),
        )
        .agg(
            count("*").alias("employees"),
            total(col("new_salary") - salary).alias("raise_cost"),
        )
    )
    return filter_known_departments(risk_changes, departments)


def top_performers_at_risk(
    employees: DataFrame,
    departments: DataFrame,
    ratings: DataFrame,
    places: int = 10,
    as_of: date | None = None,
) -> DataFrame:
    """Rank each department's top performers at high or medium risk, highest priority first.

    Each Spark task keeps only its top ``places`` rows per department before the shuffle.
    """
    at_risk = (
        transform_by_key_class(
            filter_active_employees(employees), "department_id", _with_pay_rank
        )
        .select(
            "department_id",
            "employee_id",
            "salary",
            "salary_percentile",
            *risk_columns(as_of),
        )
        .filter(col("retention_risk").isin(policy.HIGH_RISK, policy.MEDIUM_RISK))
    )
    top_performers = get_latest_ratings(ratings).filter(
        col("performance_rating").isin(*GOOD_RATINGS)
    )
    priority_window = Window.partitionBy("department_id").orderBy(
        col("retention_risk") != policy.HIGH_RISK,
        desc("performance_rating"),
        "salary",
        "employee_id",
    )
    ranked = at_risk.join(top_performers, "employee_id").select(
        "department_id",
        row_number().over(priority_window).alias("place"),
        "employee_id",
        "performance_rating",
        "salary",
        "salary_percentile",
        "retention_risk",
    )
    return filter_known_departments(ranked.filter(col("place") <= places), departments)


def _with_pay_rank(staff: DataFrame, heavy: bool, **further: str) -> DataFrame:
    return with_percent_ranks(
        staff, "department_id", heavy, salary_percentile="salary", **further
    )


def _in_transition(as_of: date | None) -> Column:
    return policy.in_transition(tenure_months("hire_date", as_of))
