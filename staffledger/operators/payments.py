"""Filter payments by month and attribute them to departments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, last_day, year

from staffledger.functions.conditions import any_of
from staffledger.functions.dates import date_literal, month_start
from staffledger.operators.skew import salted_join

PAY_MONTH = "pay_month"

# Even an employee paid weekly for an entire career stays far below this payment count.
_POOLED_ACCOUNT_THRESHOLD = 10_000
_SAMPLE_FRACTION = 0.01


def pay_month() -> Column:
    """Return the first day of the payment's month."""
    return month_start("pay_date").alias(PAY_MONTH)


def pay_year() -> Column:
    """Return the payment's calendar year."""
    return year("pay_date").alias("pay_year")


def filter_paid_between(
    payroll: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return payments from the month of ``first_month`` through the month of ``last_month``.

    The date predicate is pushed down to the Parquet scan. If payroll is partitioned by month,
    partitions outside the range are pruned.
    """
    return payroll.filter(_is_paid_between(payroll, first_month, last_month))


def filter_paid_in_months(payroll: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return payments in the given months, each specified by its first day.

    Each run of consecutive months is pushed down to the Parquet scan as a separate date range.
    """
    indexed_months = enumerate(sorted(set(months)))
    runs = groupby(
        indexed_months, lambda entry: entry[1].year * 12 + entry[1].month - entry[0]
    )
    spans = [[month for _, month in run] for _, run in runs]
    return payroll.filter(
        any_of(_is_paid_between(payroll, span[0], span[-1]) for span in spans)
    )


def find_pooled_accounts(payroll: DataFrame) -> list[int]:
    """Sample payroll to find employee ids with too many payments to belong to one person.

    The result is capped at the number of shuffle partitions, since any further account has fewer
    payments than an average task processes.
    """
    max_accounts = int(payroll.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = payroll.select("employee_id").dropna().sample(_SAMPLE_FRACTION, seed=0)
    sample_counts = sample.groupBy("employee_id").count()
    pooled = sample_counts.filter(
        col("count") >= _POOLED_ACCOUNT_THRESHOLD * _SAMPLE_FRACTION
    )
    return [
        account
        for account, _ in pooled.orderBy(desc("count"), "employee_id").take(
            max_accounts
        )
    ]


def join_payees(
    payments: DataFrame, payees: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join individual payments to ``payees`` on ``employee_id``, salting skewed pooled accounts."""
    return salted_join(payments, payees, "employee_id", "payroll_id", how)


def with_current_department(
    employee_totals: DataFrame, employees: DataFrame
) -> DataFrame:
    """Add the current ``department_id`` to per-employee totals, dropping rows without one.

    Pre-aggregating reduces a pooled account to a few rows, so it does not skew this join.
    """
    assigned_employees = employees.filter(col("department_id").isNotNull())
    return employee_totals.join(
        assigned_employees.select("employee_id", "department_id"), "employee_id"
    )


def _is_paid_between(payroll: DataFrame, first_month: date, last_month: date) -> Column:
    bounds = (
        date_literal(first_month.replace(day=1)),
        last_day(date_literal(last_month)),
    )
    in_range = col("pay_date").between(*bounds)
    return (
        in_range & col(PAY_MONTH).between(*bounds)
        if PAY_MONTH in payroll.columns
        else in_range
    )
