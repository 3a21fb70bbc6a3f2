"""Payroll controls that detect duplicate, missed, ineligible and unreported payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    get,
    getbit,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from staffledger.functions.conditions import is_true
from staffledger.functions.dates import month_count, month_diff
from staffledger.functions.money import TOTAL, coalesce_zero, total, integer_divide
from staffledger.functions.pay import gross_paid, net_pay
from staffledger.operators.payments import (
    filter_paid_between,
    pay_month,
    pay_year,
    join_payees,
    with_current_department,
)
from staffledger.operators.skew import join_summary
from staffledger.operators.staff import filter_known_departments
from staffledger.session import checkpoint, stash
from staffledger.sources.schemas import PAYROLL

_WORD_BITS = 64


def compute_monthly_control_totals(payroll: DataFrame) -> DataFrame:
    """Compute monthly counts, id range and base pay to verify that a rewrite lost no data."""
    return payroll.groupBy(pay_month()).agg(
        count("*").alias("payments"),
        count_distinct("employee_id").alias("employees"),
        F.min("payroll_id").alias("first_payroll_id"),
        F.max("payroll_id").alias("last_payroll_id"),
        total("base_salary").alias("total_base"),
    )


def duplicate_payments(payroll: DataFrame) -> DataFrame:
    """Find payments that match an earlier one on every column but the id, with the original's id.

    The first pass shuffles only a hash of each payment. The few payments with a repeated hash are
    then compared in full, so a hash collision can't produce a false positive.
    """
    dedup_keys = PAYROLL.columns[1:]
    employee_payments = payroll.filter(col("employee_id").isNotNull())
    hashed = employee_payments.withColumn("hash", xxhash64(*dedup_keys))
    duplicate_hashes = stash(
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = checkpoint(hashed.join(duplicate_hashes, "hash", "left_semi"))
    duplicate_groups = (
        candidates.groupBy(*dedup_keys)
        .agg(F.min("payroll_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_summary(candidates, duplicate_groups, dedup_keys, "inner")
        .filter(col("payroll_id") != col("original_id"))
        .select(
            "payroll_id",
            "original_id",
            "employee_id",
            "pay_date",
            "copies",
            net_pay().cast(TOTAL).alias("net"),
        )
    )


def missed_payments(
    employees: DataFrame, payroll: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Find runs of consecutive months without base pay after each active employee's hire month.

    Paid months are aggregated into a bitmap, so only one small row per employee is shuffled
    regardless of how many payments they have.
    """
    num_months = month_count(first_month, last_month)
    start_month = lit(first_month.replace(day=1))
    pay_month_index = month_diff(start_month, "pay_date")
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), pay_month_index % _WORD_BITS
    )
    bitmap_words = [
        bit_or(when(pay_month_index.between(start, start + _WORD_BITS - 1), bitmask))
        for start in range(0, num_months, _WORD_BITS)
    ]
    paid_bitmaps = (
        filter_paid_between(payroll, first_month, last_month)
        .filter(col("base_salary") > 0)
        .groupBy("employee_id")
        .agg(array(*bitmap_words).alias("paid"))
    )

    def is_missed(month: Column) -> Column:
        word = coalesce_zero(get("paid", integer_divide(month, _WORD_BITS).cast("int")))
        return getbit(word, month % _WORD_BITS) == 0

    def get_run_boundaries(offset: int) -> Column:
        return F.filter(
            "missed",
            lambda month, index: ~get("missed", index + offset).eqNullSafe(
                month + offset
            ),
        )

    first_due = greatest(month_diff(start_month, "hire_date") + 1, lit(0))
    runs = arrays_zip(
        get_run_boundaries(-1).alias("first"), get_run_boundaries(1).alias("last")
    )
    return (
        employees.filter(col("is_active") & (first_due < num_months))
        .join(paid_bitmaps, "employee_id", "left")
        .withColumn(
            "missed", F.filter(sequence(first_due, lit(num_months - 1)), is_missed)
        )
        .select("employee_id", inline(runs))
        .select(
            "employee_id",
            add_months(start_month, "first").alias("first_month"),
            add_months(start_month, "last").alias("last_month"),
            (col("last") - col("first") + 1).alias("months"),
        )
    )


def payments_outside_employment(
    payroll: DataFrame, employees: DataFrame, review_date: date
) -> DataFrame:
    """Summarize payments to unknown, not yet hired or inactive employees.

    No termination date is stored, so payments to inactive employees are flagged on or after
    ``review_date``.
    """
    pay_date = col("pay_date")
    reason = (
        when(col("hire_date").isNull(), "unknown_employee")
        .when(pay_date < col("hire_date"), "before_hire")
        .when(~is_true(col("is_active")) & (pay_date >= review_date), "not_active")
    )
    return (
        join_payees(payroll.filter(col("employee_id").isNotNull()), employees, "left")
        .filter(reason.isNotNull())
        .groupBy("employee_id", reason.alias("reason"))
        .agg(
            count("*").alias("payments"),
            F.min(pay_date).alias("first_pay_date"),
            F.max(pay_date).alias("last_pay_date"),
            total(gross_paid()).alias("gross"),
        )
    )


def payroll_report_reconciliation(
    payroll: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Total each month's payments by category: reported in net pay, or the reason for exclusion."""
    department_flags = employees.join(departments, "department_id", "left").select(
        "employee_id", col("department_name").isNotNull().alias("has_department")
    )
    category = (
        when(col("has_department").isNull(), "no_employee")
        .when(~col("has_department"), "no_department")
        .when(col("bonus").isNull() | col("deductions").isNull(), "null_amount")
        .otherwise("reported")
    )
    return (
        join_payees(payroll, department_flags, "left")
        .groupBy(pay_month(), category.alias("category"))
        .agg(count("*").alias("payments"), total(net_pay()).alias("net"))
    )


def payroll_audit_sample(
    payroll: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    size: int,
    seed: int,
) -> DataFrame:
    """Draw a stratified sample of ``size`` payments per department and year.

    The sample takes the lowest payment id hashes, so it is deterministic for a given seed. Spark
    applies the per-stratum limit in each task before the shuffle, so a large stratum is never sent
    to a single task in full.
    """
    stratum_keys = ["department_id", "pay_year"]
    payments = payroll.select("payroll_id", "employee_id", pay_year())
    sample_hash = xxhash64(lit(seed), "payroll_id")
    sample_window = Window.partitionBy(*stratum_keys).orderBy(sample_hash, "payroll_id")
    sampled = (
        join_payees(payments, employees.filter(col("department_id").isNotNull()))
        .select(
            *stratum_keys, row_number().over(sample_window).alias("pick"), "payroll_id"
        )
        .filter(col("pick") <= size)
    )
    stratum_sizes = (
        with_current_department(
            payments.groupBy("employee_id", "pay_year").count(), employees
        )
        .groupBy(*stratum_keys)
        .agg(F.sum("count").alias("stratum_size"))
    )
    return filter_known_departments(
        sampled.join(stratum_sizes, stratum_keys), departments
    )
