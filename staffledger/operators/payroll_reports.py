"""Payroll totals by department, location, employee and period.

Pay is attributed to the employee's current department, whether or not they are still active.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    grouping,
    lag,
    lit,
    lower,
    struct,
    when,
)

from staffledger.functions.conditions import first_match
from staffledger.functions.money import TOTAL, ratio, total, sum_or_zero
from staffledger.functions.pay import (
    REPORT_TOTALS,
    combined_report_totals,
    gross_paid,
    net_pay,
    report_amounts,
    report_totals,
)
from staffledger.functions.text import full_name, text_key
from staffledger.operators.ordering import with_running_totals
from staffledger.operators.payments import (
    PAY_MONTH,
    filter_paid_between,
    pay_month,
    pay_year,
    find_pooled_accounts,
    with_current_department,
)
from staffledger.operators.skew import transform_by_key_class, union_all
from staffledger.operators.staff import filter_known_departments


def report_aggregates() -> list[Column]:
    """Return aggregates for the employee count and report totals over per-employee subtotals."""
    return [count("employee_id").alias("employees_paid"), *combined_report_totals()]


def monthly_payroll_report(
    payroll: DataFrame, employees: DataFrame, departments: DataFrame, month: date
) -> DataFrame:
    """Return a month's employees paid, gross, deductions and net per department, sorted by name."""
    subtotals = _compute_month_subtotals(payroll, employees, month)
    department_totals = subtotals.groupBy("department_id").agg(*report_aggregates())
    department_names = departments.select("department_id", "department_name")
    return _sort_by_department_name(
        department_names.join(department_totals, "department_id")
    )


def legacy_monthly_payroll_report(
    payroll: DataFrame, employees: DataFrame, departments: DataFrame, month: date
) -> DataFrame:
    """Reproduce the legacy monthly report for reconciliation with pre-migration figures.

    Every department's row shows the company-wide totals.
    """
    company = _compute_month_subtotals(payroll, employees, month).agg(
        struct(*report_aggregates())
    )
    report = departments.withColumn("company", company.scalar())
    report = report.select("department_id", "department_name", "company.*")
    return _sort_by_department_name(report.filter(col("employees_paid") > 0))


def payroll_report_by_month(
    payroll: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return the monthly report totals for every month and department with payments."""
    employee_window = Window.partitionBy("employee_id").orderBy(PAY_MONTH)
    is_first_row = lag("employee_id").over(employee_window).isNull()
    is_same_month = lag(PAY_MONTH).over(employee_window).eqNullSafe(col(PAY_MONTH))
    flags = {"opens_month": is_first_row | ~is_same_month}
    monthly_totals = (
        _build_flagged_payments(
            payroll, employees, report_amounts(), report_totals(), flags
        )
        # Keep employee_id only on an employee's first row of each month, so they are counted once.
        .withColumn("employee_id", when(col("opens_month"), col("employee_id")))
        .groupBy(PAY_MONTH, "department_id")
        .agg(*report_aggregates())
    )
    return filter_known_departments(monthly_totals, departments)


def payroll_rollup(
    payroll: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return yearly totals per department, with subtotals per location and year and a grand total.

    Each employee has one department, so employee counts are additive within a year. The grand total
    counts each employee in their first year only. The four-level rollup can therefore run on rows
    pre-aggregated by department.
    """
    subtotals = payroll.groupBy("employee_id", pay_year()).agg(*report_totals())
    is_first_year = col("pay_year") == F.min("pay_year").over(
        Window.partitionBy("employee_id")
    )
    department_totals = (
        with_current_department(
            subtotals.withColumn("is_first_year", is_first_year), employees
        )
        .groupBy("pay_year", "department_id")
        .agg(count_if("is_first_year").alias("first_paid"), *report_aggregates())
        .join(departments.withColumn("location", text_key("location")), "department_id")
    )
    keys = ("pay_year", "location", "department_id")
    is_rolled_up = [grouping(key) == 1 for key in keys]
    level = first_match(zip(is_rolled_up, ("all", "year", "location")), "department")
    paid_count = when(is_rolled_up[0], F.sum("first_paid")).otherwise(
        F.sum("employees_paid")
    )
    return (
        department_totals.rollup(*keys)
        .agg(
            level.alias("total_level"),
            paid_count.alias("employees_paid"),
            *combined_report_totals(),
        )
        .select("total_level", *keys, "employees_paid", *REPORT_TOTALS)
    )


def payroll_month_over_month(
    payroll: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Split each department's change in monthly gross into starters, stoppers and continuing staff.

    An employee is a starter if they have no payment in the previous month, and a stopper if they
    have none in the following month.
    """
    month, gross = col(PAY_MONTH), col("gross")
    flags = {
        "starts": _is_unpaid_month("PRECEDING"),
        "stops": _is_unpaid_month("FOLLOWING"),
    }
    subtotals = [F.sum(gross_paid()).alias("gross")]
    department_totals = (
        _build_flagged_payments(
            payroll, employees, {"gross": gross_paid()}, subtotals, flags
        )
        .groupBy("department_id", month)
        .agg(
            F.sum(gross).alias("gross"),
            F.sum(when(col("starts"), gross)).alias("starting"),
            F.sum(when(col("stops"), gross)).alias("stopping"),
        )
    )

    # Explode each row into two: one for its own month, and one as the next month's prior period.
    is_prior = col("shift") == 1
    change = col("gross") - col("prior_gross")
    change_breakdown = (
        department_totals.withColumn("shift", explode(lit([0, 1])))
        .groupBy("department_id", add_months(month, "shift").alias(PAY_MONTH))
        .agg(
            sum_or_zero(when(~is_prior, gross)).alias("gross"),
            sum_or_zero(when(is_prior, gross)).alias("prior_gross"),
            sum_or_zero(when(~is_prior, col("starting"))).alias("from_starters"),
            sum_or_zero(when(is_prior, -col("stopping"))).alias("from_stoppers"),
        )
        .withColumn(
            "from_continuing", change - col("from_starters") - col("from_stoppers")
        )
        .filter(month <= payroll.agg(F.max("pay_date")).scalar())
    )
    return filter_known_departments(change_breakdown, departments)


def annual_pay_statements(payroll: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each known employee's pay, deductions and tax per calendar year."""
    month_bit = call_function("shiftleft", lit(1), F.month("pay_date"))
    annual_totals = payroll.groupBy("employee_id", pay_year()).agg(
        count("*").alias("payments"),
        bit_count(bit_or(month_bit)).cast("bigint").alias("months_paid"),
        total("base_salary").alias("total_base"),
        sum_or_zero("bonus").alias("total_bonus"),
        sum_or_zero("deductions").alias("total_deductions"),
        total("tax").alias("total_tax"),
    )
    gross = col("total_base") + col("total_bonus")
    tax = col("total_tax")
    return annual_totals.join(employees, "employee_id").select(
        "employee_id",
        "pay_year",
        full_name().alias("full_name"),
        "payments",
        "months_paid",
        "total_base",
        "total_bonus",
        "total_deductions",
        "total_tax",
        (gross - col("total_deductions") - tax).alias("total_net"),
        ratio(tax, gross).alias("tax_rate"),
    )


def payroll_year_to_date(payroll: DataFrame) -> DataFrame:
    """Return year-to-date gross, tax and net for every payment with a non-null ``employee_id``."""
    amounts = {"ytd_gross": gross_paid(), "ytd_tax": col("tax"), "ytd_net": net_pay()}
    base_columns = ["payroll_id", "employee_id", "pay_date"]

    def compute_ytd_totals(payments: DataFrame, heavy: bool) -> DataFrame:
        partition_by = ["employee_id", "pay_year"]
        order_by = ["pay_date", "payroll_id"]
        ytd_totals = with_running_totals(
            payments, partition_by, order_by, list(amounts), heavy
        )
        return ytd_totals.select(
            *base_columns, *(col(name).cast(TOTAL) for name in amounts)
        )

    payments = payroll.filter(col("employee_id").isNotNull()).withColumns(amounts)
    return transform_by_key_class(
        payments.select(*base_columns, pay_year(), *amounts),
        "employee_id",
        compute_ytd_totals,
    )


def _build_flagged_payments(
    payroll: DataFrame,
    employees: DataFrame,
    amounts: Mapping[str, Column],
    subtotals: Sequence[Column],
    flags: Mapping[str, Column],
) -> DataFrame:
    """Return each payment's employee, month, current department, ``amounts`` and window ``flags``.

    The windows are partitioned by employee, so they share one shuffle with the join.
    Pre-aggregating by month costs another shuffle, which only pays off for pooled accounts. Those
    are reduced to one row per month using ``subtotals``, whose aliases must match ``amounts``.
    """
    payments = payroll.withColumn(PAY_MONTH, pay_month())
    is_pooled = col("employee_id").isin(find_pooled_accounts(payroll))
    # Derive the amounts after the shuffle, as the stored columns are narrower than the derived ones.
    unpooled = payments.filter(~is_pooled).withColumns(flags).withColumns(amounts)
    pooled_totals = (
        payments.filter(is_pooled).groupBy("employee_id", PAY_MONTH).agg(*subtotals)
    )
    return union_all(
        with_current_department(
            df.select("employee_id", PAY_MONTH, *amounts, *flags), employees
        )
        for df in (unpooled, pooled_totals.withColumns(flags))
    )


def _is_unpaid_month(direction: str) -> Column:
    """Return whether the employee has no row in the ``PRECEDING`` or ``FOLLOWING`` month."""
    # Interval-based window frames are only available in SQL.
    bound = f"INTERVAL 1 MONTH {direction}"
    window = f"PARTITION BY employee_id ORDER BY {PAY_MONTH} RANGE BETWEEN {bound} AND {bound}"
    return expr(f"count(*) OVER ({window})") == 0


def _compute_month_subtotals(
    payroll: DataFrame, employees: DataFrame, month: date
) -> DataFrame:
    subtotals = (
        filter_paid_between(payroll, month, month)
        .groupBy("employee_id")
        .agg(*report_totals())
    )
    return with_current_department(subtotals, employees)


def _sort_by_department_name(report: DataFrame) -> DataFrame:
    return report.orderBy(lower("department_name"), "department_id")
