"""Department salary budgets: compliance, maximum affordable raises and multi-year projections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    transform,
    when,
)

from staffledger.errors import ValidationError
from staffledger.functions import policy
from staffledger.functions.dates import tenure_years
from staffledger.functions.money import (
    MONEY,
    PERCENT,
    TOTAL,
    Number,
    from_cents,
    percent_of,
    round_to_cents,
    to_cents,
    total,
    integer_divide,
)
from staffledger.operators.raises import RaiseTerms
from staffledger.operators.skew import join_summary
from staffledger.operators.staff import (
    filter_active_employees,
    aggregate_staffing_with_budgets,
)

# In basis points: the place values of a percentage from 0.00 to 999.99, and the value of 100%.
_PLACE_VALUES = (10_000, 1_000, 100, 10, 1)
_FRACTION_SCALE = 10_000
# Up to this cap, a salary in cents times a raise in basis points cannot overflow 64 bits.
_MAX_CAP = 10_000_000


def budget_compliance(
    requests: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compare the department's total salary after each requested raise to its budget.

    Requests are evaluated independently. Unknown or unstaffed departments have null amounts, and
    nulls do not trigger an alert.
    """
    current_total = col("bill")
    budget = col("budget")
    proposed_total = col("proposed")
    return (
        join_summary(
            requests,
            aggregate_staffing_with_budgets(employees, departments),
            ["department_id"],
        )
        .withColumn(
            "proposed",
            (current_total + percent_of(current_total, col("pct"))).cast(MONEY),
        )
        .select(
            "request_id",
            "department_id",
            current_total.cast(MONEY).alias("current_total_salary"),
            proposed_total.alias("proposed_total_salary"),
            budget.alias("department_budget"),
            policy.budget_status(proposed_total, budget).alias("budget_status"),
            policy.is_within_budget(proposed_total, budget).alias("is_within_budget"),
        )
    )


def promotion_raise_cost(
    employees: DataFrame, departments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the cost per department of giving all eligible employees the low-pay raise."""
    salary, budget = col("salary"), col("budget")
    is_eligible = policy.is_eligible_for_raise(tenure_years("hire_date", as_of), salary)
    increase = when(
        is_eligible, round_to_cents(percent_of(salary, policy.LOW_PAY_RAISE_PCT))
    )
    aggregates = (
        count_if(is_eligible).alias("eligible"),
        total(increase).alias("raise_cost"),
    )
    costs = aggregate_staffing_with_budgets(employees, departments, *aggregates)
    proposed_total = (col("bill") + col("raise_cost")).cast(TOTAL)
    return costs.filter(col("eligible") > 0).select(
        "department_id",
        "eligible",
        "raise_cost",
        proposed_total.alias("proposed_total"),
        policy.budget_status(proposed_total, budget).alias("budget_status"),
        policy.is_within_budget(proposed_total, budget).alias("is_within_budget"),
    )


def budget_runway(
    employees: DataFrame,
    departments: DataFrame,
    pct: Number,
    cap: Number | None,
    years: int,
) -> DataFrame:
    """Compound a capped annual raise and find the first year each department exceeds its budget."""
    terms = RaiseTerms(pct, max_adjustment=cap).as_struct()
    plan_years = range(1, years + 1)
    projected = employees.withColumn("salary_0", col("salary"))
    for year in plan_years:
        new_salary = policy.capped_salary(col(f"salary_{year - 1}"), terms)
        projected = projected.withColumn(f"salary_{year}", new_salary)
    yearly_totals = array(*(total(f"salary_{year}") for year in plan_years)).alias(
        "bills"
    )

    budget = col("budget")
    years_over_budget = transform(
        "bills", lambda cost, index: when(cost > budget, index + 1)
    )
    return (
        aggregate_staffing_with_budgets(projected, departments, yearly_totals)
        .withColumn("first_year_over", array_min(years_over_budget))
        .select("*", posexplode("bills").alias("index", "total_salary"))
        .select(
            "department_id",
            (col("index") + 1).alias("plan_year"),
            "total_salary",
            policy.budget_status(col("total_salary"), budget).alias("budget_status"),
            "first_year_over",
        )
    )


def max_affordable_raise(
    employees: DataFrame,
    departments: DataFrame,
    cap: Number,
    limits: Sequence[int] = (80, 90, 100),
) -> DataFrame:
    """Find each department's largest capped raise within each budget percentage in ``limits``.

    Salaries are rounded individually, so there is no closed-form solution. Cost is non-decreasing
    in the raise percentage, which allows a digit-by-digit search: each of five passes over the
    distinct salaries computes the exact cost of ten candidates in integer cents. Salaries of 0 or
    less get no raise.
    """
    if not 0 <= cap <= _MAX_CAP:
        raise ValidationError(f"the cap must lie between 0 and {_MAX_CAP}")
    cap_cents = round(cap * 100)
    # Clamp to the salary at which even the smallest raise reaches the cap.
    clamped_cents = least(
        greatest(to_cents(col("salary")), lit(0)), lit(cap_cents * _FRACTION_SCALE)
    )
    salary_counts = (
        filter_active_employees(employees)
        .groupBy("department_id", clamped_cents.alias("cents"))
        .count()
    )

    remaining_budget = percent_of(col("budget"), col("limit_pct")) - col("bill")
    scenarios = aggregate_staffing_with_budgets(employees, departments).select(
        "department_id", "bill", "budget", explode(lit(list(limits))).alias("limit_pct")
    )
    search_state = scenarios.filter(remaining_budget >= 0).select(
        "department_id",
        "limit_pct",
        floor(remaining_budget * 100).alias("spare_cents"),
        lit(0).alias("hundredths"),
    )
    costs = _sum_cost_per_digit(cap_cents)
    for place_value in _PLACE_VALUES:
        search_state = _select_affordable_digit(
            search_state.withColumn("place", lit(place_value)), salary_counts, costs
        )
    return scenarios.join(search_state, ["department_id", "limit_pct"], "left").select(
        "department_id",
        "limit_pct",
        (col("hundredths") * Decimal("0.01")).cast(PERCENT).alias("max_pct"),
        (col("bill") + from_cents(col("cost_cents")))
        .cast(TOTAL)
        .alias("proposed_total"),
    )


def _sum_cost_per_digit(cap_cents: int) -> Column:
    """Aggregate the raise cost in cents for each digit (0-9) at the current place value."""
    costs = []
    for digit in range(10):
        basis_points = col("hundredths") + col("place") * digit
        increase = integer_divide(
            col("cents") * basis_points + _FRACTION_SCALE // 2, _FRACTION_SCALE
        )
        costs.append(F.sum(least(increase, lit(cap_cents)) * col("count")))
    return array(*costs)


def _select_affordable_digit(
    search_state: DataFrame, salary_counts: DataFrame, costs: Column
) -> DataFrame:
    """Select the largest digit at the current place value whose ``cost_cents`` fits the budget."""
    digit = array_size(F.filter("costs", lambda cost: cost <= col("spare_cents"))) - 1
    scenario_keys = ["department_id", "limit_pct", "spare_cents"]
    return (
        join_summary(salary_counts, search_state, ["department_id"], "inner")
        .groupBy(*scenario_keys, "hundredths", "place")
        .agg(costs.alias("costs"))
        .withColumn("digit", digit)
        .select(
            *scenario_keys,
            (col("hundredths") + col("digit") * col("place")).alias("hundredths"),
            get("costs", "digit").alias("cost_cents"),
        )
    )
