"""Approximate quantiles and distinct counts from mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_distinct,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    when,
)

from staffledger.functions.money import MONEY, from_cents, to_cents
from staffledger.functions.text import text_key
from staffledger.operators.payments import PAY_MONTH, pay_month, join_payees
from staffledger.operators.retention import risk_columns
from staffledger.operators.skew import join_summary
from staffledger.operators.staff import (
    filter_active_employees,
    filter_known_departments,
)
from staffledger.session import stash

# The KLL sketch is exact up to this many values, with a rank error of about 0.001 beyond that.
_QUANTILE_SKETCH_SIZE = 4096
# 2^13 HyperLogLog registers take at most 8 KiB and have a standard error of 1.2%.
_DISTINCT_SKETCH_BITS = 13
# A department's salaries are bucketed into at most 2^8 bands.
_CUT_POINT_BITS = 8


def approx_salary_bands(
    employees: DataFrame,
    departments: DataFrame,
    percentiles: Sequence[int] = (10, 30, 50, 70, 90),
) -> DataFrame:
    """Estimate salary percentiles per department and company-wide (null ``department_id``).

    The company-wide sketch is built by merging the department sketches.
    """
    per_department = filter_known_departments(
        _build_salary_sketches(filter_active_employees(employees)), departments
    )
    company = per_department.agg(
        F.sum("headcount").alias("headcount"),
        kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    bands = arrays_zip(
        lit(list(percentiles)).alias("percentile"),
        _get_quantiles_in_cents([percentile / 100 for percentile in percentiles]).alias(
            "cents"
        ),
    )
    return (
        per_department.unionByName(
            company.filter(col("headcount") > 0), allowMissingColumns=True
        )
        .select("department_id", "headcount", inline(bands))
        .select(
            "department_id",
            "percentile",
            "headcount",
            from_cents(col("cents")).cast(MONEY).alias("salary"),
        )
    )


def approx_retention_risk(
    employees: DataFrame, departments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Estimate retention risk from salary ranks accurate to 0.01, without sorting any department.

    Each department's salaries are bucketed into bands using a quantile sketch, and ranks are based
    on the number of employees in lower bands. If a department has no more employees than bands,
    each salary gets its own band and the ranks are exact.
    """
    keys = ["department_id"]
    num_bands = 2**_CUT_POINT_BITS
    staff = filter_active_employees(employees).select(
        "employee_id", *keys, "hire_date", "salary"
    )
    cut_points = array_distinct(
        _get_quantiles_in_cents([i / num_bands for i in range(1, num_bands)])
    ).alias("cuts")
    # KLL sketches are non-deterministic, so materialize the cut points before ranking against them.
    cut_points = stash(_build_salary_sketches(staff).select(*keys, cut_points))
    banded = (
        join_summary(
            staff.withColumn("cents", to_cents(col("salary"))),
            cut_points,
            keys,
            "inner",
        )
        .withColumn("band", _count_cut_points_below(col("cents")))
        .drop("cuts", "cents")
    )
    department_window = Window.partitionBy(*keys)
    count_below = F.sum("count").over(department_window.orderBy("band")) - col("count")
    peer_count = greatest(F.sum("count").over(department_window) - 1, lit(1))
    ranks = (
        banded.groupBy(*keys, "band")
        .count()
        .withColumn("salary_percentile", count_below / peer_count)
    )
    ranked = join_summary(banded, ranks, [*keys, "band"])
    risk_levels = ranked.select(
        "employee_id", *keys, "salary_percentile", *risk_columns(as_of)
    )
    return filter_known_departments(risk_levels, departments)


def people_paid_sketches(
    payroll: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Count ``payments`` and build an HLL ``sketch`` of employees paid per location and month."""
    employee_locations = employees.join(departments, "department_id").select(
        "employee_id", text_key("location").alias("location")
    )
    return (
        join_payees(payroll, employee_locations)
        .groupBy("location", pay_month())
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg("employee_id", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def approx_employees_paid(sketches: DataFrame) -> DataFrame:
    """Estimate distinct employees paid per location for each month and its trailing 12 months."""
    is_current_month = col("age") == 0
    return (
        sketches.withColumn("paid", _estimate_distinct_count(col("sketch")))
        .withColumn("age", explode(sequence(lit(0), lit(11))))
        .groupBy("location", add_months(PAY_MONTH, "age").alias(PAY_MONTH))
        .agg(
            F.max(when(is_current_month, col("payments"))).alias("payments"),
            F.max(when(is_current_month, col("paid"))).alias("paid_in_month"),
            _estimate_distinct_count(hll_union_agg("sketch")).alias("paid_in_year"),
        )
        .filter(col("payments").isNotNull())
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from the HLL registers only.

    The self-union is needed because an unmerged sketch's estimate also depends on row order.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _build_salary_sketches(staff: DataFrame) -> DataFrame:
    return staff.groupBy("department_id").agg(
        count("*").alias("headcount"),
        kll_sketch_agg_bigint(to_cents(col("salary")), _QUANTILE_SKETCH_SIZE).alias(
            "sketch"
        ),
    )


def _get_quantiles_in_cents(ranks: Sequence[float]) -> Column:
    rank_literals = ", ".join(f"{rank}D" for rank in ranks)
    return kll_sketch_get_quantile_bigint("sketch", expr(f"array({rank_literals})"))


def _count_cut_points_below(cents: Column) -> Column:
    """Count the values in ``cuts`` that are strictly below ``cents``, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(get("cuts", index + stride - 1) < cents, index + stride).otherwise(
            index
        )

    return aggregate(
        lit([2**bit for bit in reversed(range(_CUT_POINT_BITS))]), lit(0), advance
    )
