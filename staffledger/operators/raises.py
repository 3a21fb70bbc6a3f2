"""Salary adjustments, implemented as transformations of the employees table."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, when
from pyspark.sql.types import DecimalType

from staffledger.errors import ValidationError
from staffledger.functions import policy
from staffledger.functions.dates import tenure_years
from staffledger.functions.money import MONEY, TOTAL, Number, total
from staffledger.operators.skew import join_summary
from staffledger.operators.staff import (
    aggregate_staffing_with_budgets,
    aggregate_staffing,
)
from staffledger.sources.schemas import RAISE_REQUESTS

# The raise request fields used to calculate the new salary.
TERM_FIELDS = tuple(
    field
    for field in RAISE_REQUESTS.fields
    if field.name not in ("request_id", "department_id")
)


@dataclass(frozen=True)
class RaiseTerms:
    """The terms of one adjustment for active employees. Only ``pct`` is required; 10 means 10%.

    ``max_adjustment`` caps each employee's increase. ``department_id`` limits the raise to one
    department. It can also be limited to employees paid below ``min_salary``, paid above
    ``max_salary`` or with at least ``tenure_years`` of tenure. Each of these three selects its own
    rate: see :func:`staffledger.functions.policy.raised_salary`.
    """

    pct: Number | None
    department_id: int | None = None
    max_adjustment: Number | None = None
    min_salary: Number | None = None
    max_salary: Number | None = None
    tenure_years: int | None = None

    def as_struct(self) -> Column:
        """Validate the terms and return them as a literal struct typed like a raise request."""
        if self.pct is None:
            raise ValidationError(
                "a raise needs a percentage, or salaries would become null"
            )
        values = []
        for field in TERM_FIELDS:
            value = getattr(self, field.name)
            if value is not None and isinstance(field.type, DecimalType):
                value = _to_decimal(field.name, value, field.type)
            values.append(lit(value).cast(field.type).alias(field.name))
        return struct(*values)


def propose_raise(
    employees: DataFrame, terms: RaiseTerms, as_of: date | None = None
) -> DataFrame:
    """Add ``new_salary`` to every employee. It is null where the result would overflow."""
    is_eligible = col("is_active")
    if terms.department_id is not None:
        is_eligible &= col("department_id") == terms.department_id
    salary = col("salary")
    raised = policy.raised_salary(
        salary, tenure_years("hire_date", as_of), terms.as_struct()
    )
    return employees.withColumn(
        "new_salary", when(is_eligible, raised).otherwise(salary)
    )


def accept_proposal(proposal: DataFrame) -> DataFrame:
    """Return the employees table with ``salary`` replaced by ``new_salary``."""
    return proposal.withColumn("salary", col("new_salary")).drop("new_salary")


def adjust_salaries(
    employees: DataFrame, terms: RaiseTerms, as_of: date | None = None
) -> DataFrame:
    """Return all employees after a raise, for what-if analysis. Repeated calls compound."""
    return accept_proposal(propose_raise(employees, terms, as_of))


def check_raise_budget(
    employees: DataFrame, departments: DataFrame, pct: Number, cap: Number | None
) -> DataFrame:
    """Check whether a capped raise fits each staffed department's budget.

    The result includes the salary totals before and after the raise.
    """
    proposed = col("proposed_total")
    budget = col("budget")
    proposed_total = total(_capped_salary(pct, cap)).alias("proposed_total")
    return aggregate_staffing_with_budgets(
        employees, departments, proposed_total
    ).select(
        "department_id",
        col("bill").cast(TOTAL).alias("current_total"),
        proposed,
        policy.budget_status(proposed, budget).alias("budget_status"),
        (proposed <= budget).alias("applied"),
    )


def propose_raise_within_budget(
    employees: DataFrame, budget_check: DataFrame, pct: Number, cap: Number | None
) -> DataFrame:
    """Add ``new_salary``, raised only in the departments that passed :func:`check_raise_budget`."""
    joined = join_summary(
        employees, budget_check.select("department_id", "applied"), ["department_id"]
    )
    raised = _capped_salary(pct, cap).try_cast(MONEY)
    new_salary = when(col("is_active") & col("applied"), raised).otherwise(
        col("salary")
    )
    return joined.withColumn("new_salary", new_salary).drop("applied")


def summarize_raise_effects(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the number of changed salaries and the final salary total per staffed department."""
    old_salaries = before.select("employee_id", col("salary").alias("old_salary"))
    changed_count = count_if(col("salary") != col("old_salary")).alias(
        "salaries_changed"
    )
    return aggregate_staffing(
        after.join(old_salaries, "employee_id"), changed_count
    ).select(
        "department_id",
        "salaries_changed",
        col("bill").cast(TOTAL).alias("final_total"),
    )


def _capped_salary(pct: Number, cap: Number | None) -> Column:
    return policy.capped_salary(
        col("salary"), RaiseTerms(pct, max_adjustment=cap).as_struct()
    )


def _to_decimal(name: str, value: Number, dtype: DecimalType) -> Decimal:
    with suppress(InvalidOperation):
        rounded = Decimal(str(value)).quantize(
            Decimal(1).scaleb(-dtype.scale), ROUND_HALF_UP
        )
        if abs(rounded) < 10 ** (dtype.precision - dtype.scale):
            return rounded
    raise ValidationError(f"{name} {value!r} does not fit {dtype.simpleString()}")
