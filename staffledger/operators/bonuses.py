"""Compute performance bonuses per rating and per department, and build bonus payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from staffledger.functions import policy
from staffledger.functions.dates import is_in_year, tenure_years
from staffledger.functions.money import MONEY, PERCENT, TOTAL, coalesce_zero
from staffledger.operators.skew import salted_join
from staffledger.operators.staff import aggregate_staffing


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each employee's latest rating by date and then id, regardless of its value."""
    rating = struct("rated_on", "rating_id", "performance_rating", "base_pct")
    return (
        ratings.filter(col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.max(rating).alias("latest"))
        .select("employee_id", "latest.*")
    )


def performance_bonus(
    ratings: DataFrame, employees: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the bonus for each rating, including ratings of inactive or unknown employees."""
    rated_employees = salted_join(
        ratings, employees, "employee_id", "rating_id", "left"
    )
    return _with_bonus(rated_employees, as_of).select(
        "rating_id",
        "employee_id",
        col("salary").alias("current_salary"),
        "performance_rating",
        tenure_years("hire_date", as_of).alias("tenure_years"),
        col("bonus").alias("calculated_bonus"),
        policy.bonus_status(col("bonus"), col("salary")).alias("bonus_status"),
    )


def yearly_bonuses(ratings: DataFrame, employees: DataFrame, as_of: date) -> DataFrame:
    """Return employees rated in the ``as_of`` year, with the ``bonus`` for their latest rating."""
    latest_ratings = get_latest_ratings(
        ratings.filter(is_in_year(col("rated_on"), as_of.year))
    )
    return _with_bonus(employees.join(latest_ratings, "employee_id"), as_of)


def bonus_cost_by_department(
    ratings: DataFrame, employees: DataFrame, departments: DataFrame, as_of: date
) -> DataFrame:
    """Sum the year's bonuses per department and compare salaries plus bonuses to the budget."""
    bonuses = (
        yearly_bonuses(ratings, employees, as_of)
        .groupBy("department_id")
        .agg(count("*").alias("rated"), F.sum("bonus").alias("bonuses"))
    )
    total_cost = coalesce_zero("bill") + coalesce_zero("bonuses")
    return (
        departments.join(bonuses, "department_id", "left")
        .join(aggregate_staffing(employees), "department_id", "left")
        .select(
            "department_id",
            coalesce_zero("rated").alias("rated"),
            coalesce_zero("bonuses").cast(TOTAL).alias("total_bonus"),
            coalesce_zero("bill").cast(TOTAL).alias("total_salary"),
            policy.budget_status(total_cost, col("budget")).alias("budget_status"),
        )
    )


def build_bonus_payments(
    ratings: DataFrame, employees: DataFrame, pay_date: date
) -> DataFrame:
    """Build a payment row, without an id, for each positive bonus in the ``pay_date`` year."""
    zero_amount = lit(0).cast(MONEY)
    return (
        yearly_bonuses(ratings, employees, pay_date)
        .filter(col("bonus") > 0)
        .select(
            "employee_id",
            lit(pay_date).alias("pay_date"),
            zero_amount.alias("base_salary"),
            "bonus",
            zero_amount.alias("deductions"),
            zero_amount.alias("tax"),
        )
    )


def _with_bonus(rated_employees: DataFrame, as_of: date | None) -> DataFrame:
    base_pct = coalesce("base_pct", lit(policy.DEFAULT_BONUS_PCT).cast(PERCENT))
    tenure = tenure_years("hire_date", as_of)
    amount = policy.bonus(col("salary"), tenure, col("performance_rating"), base_pct)
    return rated_employees.withColumn("bonus", amount)
