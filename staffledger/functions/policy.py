"""Business rules for seniority, raises, bonuses, budgets, headcount and retention.

Every threshold and label is defined once, here. Rules are evaluated in order and the first match
wins. A comparison with null never matches.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest, least, lit, try_divide, when

from staffledger.functions.conditions import any_of, first_match
from staffledger.functions.money import (
    MONEY,
    percent_of,
    round_to_cents,
    integer_divide,
)

# Seniority bands by minimum years of service, and the salary below which a senior employee is
# eligible for a raise.
SENIOR = "Senior"
MID_LEVEL = "Mid-Level"
JUNIOR = "Junior"
SENIORITY_BANDS = ((5, SENIOR), (2, MID_LEVEL))
SENIOR_PAY_FLOOR = 80_000

# Raise percentages for low and high salaries, and the extra percentage points for long service.
LOW_PAY_RAISE_PCT = 15
HIGH_PAY_RAISE_PCT = 2
LONG_SERVICE_EXTRA_PCT = 2

# Bonuses: the default percentage, the percentage-point adjustment by rating, the multiplier by
# years of service, and the cap as a percentage of salary.
DEFAULT_BONUS_PCT = 5
BONUS_POINTS = {5: Decimal("5"), 4: Decimal("2.5"), 3: Decimal("0"), 2: Decimal("-2")}
BONUS_MULTIPLIERS = ((10, Decimal("1.2")), (5, Decimal("1.1")), (2, Decimal("1.05")))
BONUS_LIMIT_PCT = 20

# Budget alerts, triggered when total salaries exceed the given percentage of the budget.
BUDGET_ALERTS = (
    (90, "Warning: Exceeds 90% of Budget"),
    (80, "Caution: Exceeds 80% of Budget"),
)
BUDGET_SAFE = "Within Safe Limits"

# Headcount: workload points per active project, (workload score threshold, headcount change) pairs
# for hiring and for reductions, and the cost of an employee as a multiple of salary.
POINTS_PER_PROJECT = 10
HIRING_THRESHOLDS = ((150, 2), (120, 1))
REDUCTION_THRESHOLDS = ((50, 2), (80, 1))
COST_PER_SALARY = Decimal("1.1")

# Retention: the tenure ranges (in months) with the highest attrition, and the pay rank thresholds
# for low and below-median pay.
TRANSITION_PERIODS = ((12, 24), (36, 48))
LOW_PAY_RANK, MIDDLE_PAY_RANK = 0.3, 0.5
HIGH_RISK = "High Risk"
MEDIUM_RISK = "Medium Risk"
POTENTIAL_RISK = "Potential Risk"
LOW_RISK = "Low Risk"


def seniority(years: Column) -> Column:
    """Return the seniority band for the given years of service."""
    return first_match(
        ((years >= min_years, band) for min_years, band in SENIORITY_BANDS), JUNIOR
    )


def is_eligible_for_raise(years: Column, salary: Column) -> Column:
    """Return whether an employee is senior and paid below ``SENIOR_PAY_FLOOR``."""
    return (seniority(years) == SENIOR) & (salary < SENIOR_PAY_FLOOR)


def promotion_status(years: Column, salary: Column) -> Column:
    """Return the status label for :func:`is_eligible_for_raise`."""
    return when(is_eligible_for_raise(years, salary), "Eligible for Raise").otherwise(
        "No Action Needed"
    )


def capped_salary(salary: Column, terms: Column) -> Column:
    """Apply a ``terms.pct`` percent raise, capped at ``terms.max_adjustment``, and round to cents.

    This is :func:`raised_salary` without thresholds, in a type wide enough for any projection.
    """
    increase = least(percent_of(salary, terms["pct"]), terms["max_adjustment"])
    return round_to_cents(salary + increase)


def raised_salary(salary: Column, years: Column, terms: Column) -> Column:
    """Return the salary after a raise, or null if it overflows ``MONEY``.

    ``terms`` is a struct of ``pct``, ``max_adjustment``, ``min_salary``, ``max_salary`` and
    ``tenure_years``, with null for unset fields. Each threshold both restricts eligibility and
    selects the rate. The cap is checked against ``pct``, not against the selected rate, so the
    low-pay raise can exceed it.
    """
    pct, cap = terms["pct"], terms["max_adjustment"]
    min_salary = terms["min_salary"]
    max_salary = terms["max_salary"]
    min_years = terms["tenure_years"]
    rate = (
        when(min_salary.isNotNull(), Decimal(LOW_PAY_RAISE_PCT))
        .when(max_salary.isNotNull(), Decimal(HIGH_PAY_RAISE_PCT))
        .when(min_years.isNotNull(), pct + LONG_SERVICE_EXTRA_PCT)
        .otherwise(pct)
    )
    increase = when(percent_of(salary, pct) > cap, cap).otherwise(
        percent_of(salary, rate)
    )
    is_excluded = (salary >= min_salary) | (salary <= max_salary) | (years < min_years)
    return when(is_excluded, salary).otherwise((salary + increase).try_cast(MONEY))


def bonus(salary: Column, years: Column, rating: Column, base_pct: Column) -> Column:
    """Calculate the bonus for a rating: a percentage of salary, weighted by tenure, then capped.

    Each step rounds to cents. Ratings not in ``BONUS_POINTS``, including null, yield 0.
    """
    pct_adjustment = first_match(
        (rating == level, points) for level, points in BONUS_POINTS.items()
    )
    rating_bonus = round_to_cents(percent_of(salary, base_pct + pct_adjustment))
    base_bonus = when(rating.isin(*BONUS_POINTS), rating_bonus).otherwise(0)
    multiplier = first_match(
        ((years >= min_years, factor) for min_years, factor in BONUS_MULTIPLIERS),
        Decimal(1),
    )
    cap = percent_of(salary, BONUS_LIMIT_PCT)
    return least(round_to_cents(base_bonus * multiplier), round_to_cents(cap)).cast(
        MONEY
    )


def bonus_status(amount: Column, salary: Column) -> Column:
    """Return the bonus status label. A bonus is the maximum only if it equals the unrounded cap."""
    return (
        when(amount == 0, "No bonus - Poor Performance")
        .when(amount == percent_of(salary, BONUS_LIMIT_PCT), "Maximum Bonus Reached")
        .otherwise("Standard Bonus Calculation")
    )


def budget_status(total_salary: Column, budget: Column) -> Column:
    """Return the alert label for the share of the budget spent on salaries."""
    # Keep both sides at scale 2: Spark would round a higher-scale limit to compare it with a
    # 38-digit total.
    alerts = (
        (total_salary * 100 > budget * pct, label) for pct, label in BUDGET_ALERTS
    )
    return first_match(alerts, BUDGET_SAFE)


def is_within_budget(total_salary: Column, budget: Column) -> Column:
    """Return 0 if ``total_salary`` exceeds the budget, otherwise 1 (including if either is null)."""
    return when(total_salary > budget, 0).otherwise(1)


def workload_score(active_projects: Column, headcount: Column) -> Column:
    """Return workload points per employee, rounded down, or null if there are no employees."""
    return when(
        headcount > 0, integer_divide(active_projects * POINTS_PER_PROJECT, headcount)
    )


def affordable_headcount(budget: Column, average_salary: Column) -> Column:
    """Return the maximum headcount a budget covers, or null if the average salary is 0."""
    return floor(try_divide(budget, average_salary * COST_PER_SALARY)).cast("bigint")


def recommended_headcount(
    headcount: Column,
    score: Column,
    affordable: Column,
    release_steps: Iterable[tuple[int, int]] = REDUCTION_THRESHOLDS,
) -> Column:
    """Return the recommended headcount for a workload score.

    When hiring, the result is capped at ``affordable``, even if that is below the current
    headcount, and is null if ``affordable`` is null. Reductions leave at least one employee.
    """
    hiring_rules = [
        (
            score > threshold,
            when(affordable.isNotNull(), least(headcount + delta, affordable)),
        )
        for threshold, delta in HIRING_THRESHOLDS
    ]
    reduction_rules = [
        (score < threshold, greatest(headcount - delta, lit(1)))
        for threshold, delta in release_steps
    ]
    return first_match(hiring_rules + reduction_rules, headcount)


def headcount_advice(recommended: Column, headcount: Column) -> Column:
    """Return the label for a recommended headcount."""
    return (
        when(recommended > headcount, "Recommend Hiring")
        .when(recommended < headcount, "Recommend Reducing Staff")
        .otherwise("HeadCount appears optimal")
    )


def in_transition(months: Column) -> Column:
    """Return whether a tenure falls in one of the high-attrition ``TRANSITION_PERIODS``."""
    return any_of(months.between(start, end) for start, end in TRANSITION_PERIODS)


def retention_risk(pay_rank: Column, transition: Column) -> Column:
    """Return the retention risk level for a pay rank (0 to 1) and a transition period flag."""
    return (
        when((pay_rank < LOW_PAY_RANK) & transition, HIGH_RISK)
        .when((pay_rank < MIDDLE_PAY_RANK) & transition, MEDIUM_RISK)
        .when(pay_rank < LOW_PAY_RANK, POTENTIAL_RISK)
        .otherwise(LOW_RISK)
    )
