"""Point-in-time joins of payments to the salary and department effective on the pay date."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    last_day,
    lit,
    sequence,
    to_date,
    when,
)

from staffledger.functions.dates import month_start, month_diff
from staffledger.functions.money import TOTAL, coalesce_zero
from staffledger.functions.pay import report_totals
from staffledger.operators.history import build_employee_history, get_latest_states
from staffledger.operators.ordering import as_of_join
from staffledger.operators.payments import PAY_MONTH, filter_paid_between, pay_month
from staffledger.operators.payroll_reports import report_aggregates
from staffledger.operators.skew import classify_keys, union_all


def payroll_by_historic_department(
    payroll: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Aggregate monthly payroll by each employee's department on the pay date (null if unknown)."""
    subtotals = union_all(
        subset.groupBy("employee_id", pay_month(), "department_id").agg(
            *report_totals()
        )
        for subset in _with_state_as_of_pay_date(payroll, audit_log, "department_id")
    )
    return subtotals.groupBy(PAY_MONTH, "department_id").agg(*report_aggregates())


def payroll_salary_mismatch(payroll: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Return regular payments whose base pay differs from the audit log salary on the pay date."""
    base_salary = col("base_salary")
    salary = col("salary")
    regular_payments = payroll.filter(
        (base_salary > 0) & col("employee_id").isNotNull()
    )
    return (
        union_all(
            _with_state_as_of_pay_date(
                regular_payments, audit_log, "audit_id", "salary"
            )
        )
        .filter(base_salary != salary)
        .select(
            "payroll_id",
            "employee_id",
            "pay_date",
            base_salary,
            "audit_id",
            salary.alias("salary_in_force"),
            (base_salary - salary).cast(TOTAL).alias("difference"),
        )
    )


def back_pay_owed(
    payroll: DataFrame,
    audit_log: DataFrame,
    employees: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Return months in which an active employee's base pay, net of reversals, was below salary.

    Pay is due for every month after the hire month, at the salary effective on the month's last
    regular pay date, or at month end if there is none. Payments are pre-aggregated to one row per
    employee and month, and history to one row per employee and day, so no join key is skewed.
    """
    join_keys = ["employee_id", PAY_MONTH]
    first_due_month = month_start(
        greatest(add_months("hire_date", 1), lit(first_month))
    )
    month_offsets = sequence(lit(0), month_diff(first_due_month, lit(last_month)))
    due_months = (
        employees.filter(col("is_active") & (first_due_month <= last_month))
        .withColumn("month", explode(month_offsets))
        .select("employee_id", add_months(first_due_month, "month").alias(PAY_MONTH))
    )
    regular_pay_date = when(col("base_salary") > 0, col("pay_date"))
    monthly_payments = (
        filter_paid_between(payroll, first_month, last_month)
        .groupBy("employee_id", pay_month())
        .agg(F.sum("base_salary").alias("paid"), F.max(regular_pay_date).alias("day"))
    )
    employee_months = due_months.join(monthly_payments, join_keys, "left").withColumn(
        "day", coalesce("day", last_day(PAY_MONTH))
    )
    daily_states = get_latest_states(
        build_employee_history(audit_log), to_date("modified_date").alias("day")
    )
    salaries = daily_states.select("employee_id", "day", "salary")
    salary = col("salary")
    base_paid = coalesce_zero("paid")
    row_count = due_months.count() + audit_log.count()
    return (
        as_of_join(
            employee_months,
            salaries,
            "employee_id",
            "day",
            heavy=False,
            row_count=row_count,
        )
        .filter(base_paid < salary)
        .select(
            *join_keys,
            salary.alias("salary_due"),
            base_paid.cast(TOTAL).alias("base_paid"),
            (salary - base_paid).cast(TOTAL).alias("shortfall"),
        )
    )


def _with_state_as_of_pay_date(
    payments: DataFrame, audit_log: DataFrame, *columns: str
) -> Iterator[DataFrame]:
    """Yield payments joined to ``columns`` of the employee's state as of the end of the pay date.

    Skewed and non-skewed keys are yielded as separate DataFrames, so callers can reuse the
    partitioning of the non-skewed one.
    """
    join_key, date_column = "employee_id", "pay_date"
    daily_states = get_latest_states(
        build_employee_history(audit_log), to_date("modified_date").alias(date_column)
    )
    states = daily_states.select(join_key, date_column, *columns)
    row_count = payments.count() + audit_log.count()
    for key_filter, is_skewed in classify_keys(payments, join_key):
        yield as_of_join(
            payments.filter(key_filter),
            states.filter(key_filter),
            join_key,
            date_column,
            is_skewed,
            row_count,
        )
