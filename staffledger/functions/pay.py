"""Column expressions for gross pay, deductions and net pay.

Reports treat a null bonus or deduction as unknown, which excludes the payment from the sums that
use it. Pay slips and payroll controls treat it as 0. Each convention has its own functions here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from staffledger.functions.money import coalesce_zero, total

REPORT_TOTALS = ("total_gross", "total_deductions", "total_net")


def gross_paid() -> Column:
    """Return base salary plus bonus, treating a null bonus as 0."""
    return col("base_salary") + coalesce_zero("bonus")


def net_pay() -> Column:
    """Return gross pay minus deductions and tax, treating a null bonus or deduction as 0."""
    return gross_paid() - coalesce_zero("deductions") - col("tax")


def report_amounts() -> dict[str, Column]:
    """Map each report total to its per-payment amount, which is null if any operand is null."""
    gross = col("base_salary") + col("bonus")
    withheld = col("deductions") + col("tax")
    return dict(zip(REPORT_TOTALS, (gross, withheld, gross - withheld)))


def report_totals() -> list[Column]:
    """Return aggregate expressions for the report's gross, deductions and net totals.

    Each skips payments with a null in its own operands, so net may not equal gross minus deductions.
    """
    return [total(amount).alias(name) for name, amount in report_amounts().items()]


def combined_report_totals() -> list[Column]:
    """Return aggregate expressions that roll up the subtotals from :func:`report_totals`."""
    return [total(name).alias(name) for name in REPORT_TOTALS]
