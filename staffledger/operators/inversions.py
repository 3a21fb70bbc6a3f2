"""Salary inversions: employees who earn less than colleagues hired after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    dense_rank,
    desc,
    explode,
    getbit,
    length,
    lit,
    sequence,
    unix_date,
)

from staffledger.functions.money import TOTAL
from staffledger.operators.ordering import with_running_totals
from staffledger.operators.skew import transform_by_key_class, join_summary
from staffledger.operators.staff import (
    filter_active_employees,
    filter_known_departments,
)


def salary_inversions(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the number of higher-paid later hires and the largest gap per affected employee.

    The count is exact and avoids a pairwise self-join. A department's hire dates are numbered in
    descending order, and any two numbers have exactly one most significant differing bit. For each
    bit, employees who share all higher bits form a bucket with a later and an earlier half. A
    running count in descending salary order gives each employee in the earlier half the number of
    higher earners in the later half. Each employee produces at most one row per bit, or fifteen
    rows for eighty years of daily hiring.
    """
    staff = filter_active_employees(employees).select(
        "employee_id", "department_id", "hire_date", "salary"
    )
    return filter_known_departments(
        transform_by_key_class(staff, "department_id", _count_higher_paid_later_hires),
        departments,
    )


def _count_higher_paid_later_hires(staff: DataFrame, heavy: bool) -> DataFrame:
    bit = col("bit")
    day_number = col("day_number")
    is_earlier = getbit(day_number, bit) == 1
    exploded = (
        _with_later_hire_stats(staff, heavy)
        .withColumn(
            "bit", explode(sequence(lit(0), length(F.bin("last_day_number")) - 1))
        )
        .filter(~is_earlier | (col("top_later_salary") > col("salary")))
        .select(
            "employee_id",
            "department_id",
            "salary",
            "later_hires",
            "top_later_salary",
            "bit",
            call_function("shiftright", day_number, bit + 1).alias("bracket"),
            is_earlier.alias("is_earlier"),
            (~is_earlier).cast("int").alias("above"),
        )
    )
    # Sort the earlier half first on salary ties, so equal pay never counts as an inversion.
    sort_order = [desc("salary"), desc("is_earlier"), "employee_id"]
    bucket_keys = ["department_id", "bit", "bracket"]
    return (
        with_running_totals(exploded, bucket_keys, sort_order, ["above"], heavy)
        .filter("is_earlier")
        .groupBy("employee_id", "department_id", "salary")
        .agg(
            F.sum("above").alias("overtaken_by"),
            F.max("later_hires").alias("later_hires"),
            (F.max("top_later_salary") - col("salary"))
            .cast(TOTAL)
            .alias("largest_gap"),
        )
    )


def _with_later_hire_stats(staff: DataFrame, heavy: bool) -> DataFrame:
    """Number the hire dates, and add the count and maximum salary of later hires."""
    if not heavy:
        return _aggregate_later_hire_dates(staff, lit(1), col("salary"))
    daily_stats = staff.groupBy("department_id", "hire_date").agg(
        count("*").alias("hired"), F.max("salary").alias("top_salary")
    )
    daily_stats = _aggregate_later_hire_dates(
        daily_stats, col("hired"), col("top_salary")
    )
    return join_summary(staff, daily_stats, ["department_id", "hire_date"])


def _aggregate_later_hire_dates(
    df: DataFrame, hire_count: Column, top_salary: Column
) -> DataFrame:
    department_window = Window.partitionBy("department_id")
    latest_first = department_window.orderBy(desc("day"))
    later_hires_window = latest_first.rangeBetween(Window.unboundedPreceding, -1)
    stats = {
        "day_number": dense_rank().over(latest_first) - 1,
        "later_hires": F.sum(hire_count).over(later_hires_window),
        "top_later_salary": F.max(top_salary).over(later_hires_window),
    }
    return (
        df.withColumn("day", unix_date("hire_date"))
        .withColumns(stats)
        .withColumn("last_day_number", F.max("day_number").over(department_window))
    )
