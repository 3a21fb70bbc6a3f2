"""Forecast monthly gross pay by department.

A department's baseline is the median of its last three months, which is robust to an outlier such
as a duplicate posting or a bonus month. The forecast is that baseline times a company-wide factor
per month: total gross pay in the same month a year earlier, divided by the sum of the department
baselines a year earlier. The factor therefore captures both trend and seasonality.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    posexplode,
    sort_array,
    try_divide,
    when,
)

from staffledger.functions.dates import month_diff
from staffledger.functions.money import sum_or_zero
from staffledger.functions.pay import gross_paid
from staffledger.operators.payments import PAY_MONTH, with_current_department
from staffledger.operators.staff import filter_known_departments
from staffledger.session import checkpoint
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES, PAYROLL
from staffledger.sources.warehouse import Warehouse

PAYROLL_FORECAST = "payroll_forecast"
FORECAST_ERRORS = "payroll_forecast_errors"

_YEAR = 12
_LEVEL_MONTHS = 3


def run_payroll_forecast(
    warehouse: Warehouse, first_month: date, months: int = 3
) -> None:
    """Write the forecast starting at ``first_month`` and its error metrics in one transaction."""
    with warehouse.transaction() as transaction:
        tables = transaction.read_all(PAYROLL, EMPLOYEES, DEPARTMENTS)
        forecast_df = transaction.replace(
            PAYROLL_FORECAST, forecast(*tables, first_month, months)
        )
        transaction.replace(FORECAST_ERRORS, compute_forecast_errors(forecast_df))


def forecast(
    payroll: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    first_month: date,
    months: int = 3,
) -> DataFrame:
    """Return up to a year of forecast and actual gross, fit only on pay before ``first_month``."""
    if not 1 <= months <= _YEAR:
        raise ValueError(f"a forecast covers 1 to {_YEAR} months, not {months}")
    origin = lit(first_month.replace(day=1))
    series = checkpoint(
        _build_monthly_series(payroll, employees, departments, origin, months)
    )
    prior_year_baseline = _trailing_median(-_YEAR)
    factors = array(
        *(
            coalesce(
                try_divide(
                    F.sum(_gross_for_month(month - _YEAR)), F.sum(prior_year_baseline)
                ),
                lit(1.0),
            )
            for month in range(months)
        )
    )
    month = col("month")
    return (
        series.withColumn(
            "factors", series.filter(prior_year_baseline > 0).agg(factors).scalar()
        )
        .select("*", posexplode("factors").alias("month", "factor"))
        .select(
            "department_id",
            add_months(origin, month).alias(PAY_MONTH),
            get("gross", month + _YEAR + _LEVEL_MONTHS).alias("actual_gross"),
            (_trailing_median(0) * col("factor")).alias("forecast_gross"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute each month's total absolute error and its ratio to actual gross pay."""
    actual = col("actual_gross").cast("double")
    absolute_error = F.sum(F.abs(col("forecast_gross") - actual))
    return forecasts.groupBy(PAY_MONTH).agg(
        count("*").alias("departments"),
        absolute_error.alias("absolute_error"),
        try_divide(absolute_error, F.sum(F.abs(actual))).alias("relative_error"),
    )


def _build_monthly_series(
    payroll: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    origin: Column,
    months: int,
) -> DataFrame:
    """Build a monthly ``gross`` array for each department with payments before ``origin``.

    The array runs from 15 months before ``origin`` to the end of the forecast horizon.
    """
    month = col("month")
    offsets = range(-_YEAR - _LEVEL_MONTHS, months)
    gross = array(
        *(sum_or_zero(when(month == offset, col("paid"))) for offset in offsets)
    )
    # Earlier months only establish that a department has pay history, so they share one bucket.
    month_bucket = greatest(
        month_diff(origin, "pay_date"), lit(offsets.start - 1)
    ).alias("month")
    subtotals = (
        payroll.filter(col("pay_date") < add_months(origin, months))
        .groupBy("employee_id", month_bucket)
        .agg(F.sum(gross_paid()).alias("paid"))
    )
    series = (
        with_current_department(subtotals, employees)
        .groupBy("department_id", month)
        .agg(F.sum("paid").alias("paid"))
        .groupBy("department_id")
        .agg(gross.alias("gross"), F.min(month).alias("first_paid"))
    )
    return filter_known_departments(series.filter(col("first_paid") < 0), departments)


def _gross_for_month(month: int) -> Column:
    return get("gross", month + _YEAR + _LEVEL_MONTHS).cast("double")


def _trailing_median(month: int) -> Column:
    trailing_gross = array(
        *(_gross_for_month(offset) for offset in range(month - _LEVEL_MONTHS, month))
    )
    return sort_array(trailing_gross)[_LEVEL_MONTHS // 2]
