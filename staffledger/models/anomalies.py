"""Score payments by their deviation from employee and department baselines.

The baseline is the median of each amount, and deviation is measured in interquartile ranges (IQR),
so both are robust to the outliers being detected. Regular pay and off-cycle awards (zero base
salary) have separate baselines. Employees with few payments of a type fall back to their
department's baseline. Each employee's IQR is floored at the department's median IQR, so an ordinary
raise on a stable salary is not flagged. The monthly count of regular payments is scored like an
amount to detect duplicate postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    percentile_approx,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from staffledger.functions.conditions import first_match
from staffledger.functions.money import MONEY, coalesce_zero
from staffledger.operators.payments import PAY_MONTH, pay_month
from staffledger.operators.skew import join_summary, salted_join
from staffledger.session import checkpoint
from staffledger.sources.schemas import EMPLOYEES, PAYROLL
from staffledger.sources.warehouse import Warehouse

PAY_PROFILES = "pay_profiles"
ANOMALY_SCORES = "payroll_anomaly_scores"

_AMOUNT_COLUMNS = ("base_salary", "bonus", "deductions", "tax")
_FREQUENCY_COLUMN = "payments_in_month"
_MIN_PAYMENTS = 4
_QUARTILES = [0.25, 0.5, 0.75]
_QUARTILE_ACCURACY = 100
# Minimum spreads as fractions of the median base salary. A floor of one currency unit also applies.
_NARROWEST_SPREAD = 0.02
_NARROWEST_AWARD_SPREAD = 0.1
# Minimum spread of the monthly payment count, as a fraction of the baseline count.
_MIN_FREQUENCY_SPREAD = 0.05
# Replaces null employee ids in the join key, so those payments can be joined and salted normally.
_NULL_EMPLOYEE_SENTINEL = -(2**63)


def run_anomaly_scores(warehouse: Warehouse) -> None:
    """Commit pay profiles and per-payment anomaly scores. Higher scores take review priority."""
    with warehouse.transaction() as transaction:
        payroll = transaction.read(PAYROLL.name)
        profiles = fit_pay_profiles(payroll, transaction.read(EMPLOYEES.name))
        profiles = transaction.replace(PAY_PROFILES, profiles)
        transaction.replace(ANOMALY_SCORES, score(payroll, profiles))


def fit_pay_profiles(payroll: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute ``regular``, ``award`` and monthly count baselines per employee id in the payroll.

    Both structs hold a ``usual_`` (median) and a ``spread_`` (IQR) field per amount. Payments with
    a null employee id share one profile, and employees without a department form one peer group.
    """
    employee_stats = checkpoint(
        payroll.groupBy("employee_id", _is_award().alias("is_award"))
        .agg(
            F.count("*").alias("payments"),
            *(_quartiles(_paid(n)).alias(n) for n in _AMOUNT_COLUMNS),
        )
        .join(employees.select("employee_id", "department_id"), "employee_id", "left")
    )
    peer_stats = employee_stats.groupBy("department_id", "is_award").agg(
        *(
            _quartiles(_median(name)).alias(f"peer_usual_{name}")
            for name in _AMOUNT_COLUMNS
        ),
        *(
            _quartiles(_interquartile_range(name)).alias(f"peer_spread_{name}")
            for name in _AMOUNT_COLUMNS
        ),
    )

    def build_baseline_columns(name: str) -> list[Column]:
        has_enough_history = col("payments") >= _MIN_PAYMENTS
        quartiles = when(has_enough_history, col(name)).otherwise(
            col(f"peer_usual_{name}")
        )
        spread = greatest(
            _interquartile_range(quartiles), _median(f"peer_spread_{name}")
        )
        return [
            _median(quartiles).alias(f"usual_{name}"),
            spread.alias(f"spread_{name}"),
        ]

    baseline = struct(
        *(column for name in _AMOUNT_COLUMNS for column in build_baseline_columns(name))
    )
    amount_profiles = (
        join_summary(employee_stats, peer_stats, ["department_id", "is_award"])
        .groupBy("employee_id", "department_id")
        .agg(
            F.max(when(~col("is_award"), baseline)).alias("regular"),
            F.max(when(col("is_award"), baseline)).alias("award"),
        )
    )
    return join_summary(
        amount_profiles, _compute_monthly_counts(payroll), ["employee_id"]
    )


def score(payroll: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each payment's ``anomaly_score`` and its most anomalous column's name and value."""
    baseline = col("normal")
    scale = F.abs(coalesce("regular.usual_base_salary", "award.usual_bonus"))
    min_spread = scale * when(_is_award(), _NARROWEST_AWARD_SPREAD).otherwise(
        _NARROWEST_SPREAD
    )
    deviations = {
        f"deviation_{name}": F.abs(_paid(name) - baseline[f"usual_{name}"])
        / greatest(baseline[f"spread_{name}"], min_spread, lit(1.0))
        for name in _AMOUNT_COLUMNS
    }
    excess_count = col(_FREQUENCY_COLUMN) - col("usual_per_month")
    deviations[f"deviation_{_FREQUENCY_COLUMN}"] = coalesce_zero(
        excess_count / col("spread_per_month")
    )
    max_deviation = greatest(*deviations)
    is_max = [col(deviation) == max_deviation for deviation in deviations]
    scored_cols = [*_AMOUNT_COLUMNS, _FREQUENCY_COLUMN]

    join_key = coalesce("employee_id", lit(_NULL_EMPLOYEE_SENTINEL))
    keyed_profiles = profiles.withColumn("payee", join_key).drop("employee_id")
    monthly_count = when(
        col("base_salary") > 0, try_element_at("busy_months", pay_month())
    )
    baseline_for_type = when(_is_award(), col("award")).otherwise(col("regular"))
    return (
        salted_join(
            payroll.withColumn("payee", join_key),
            keyed_profiles,
            "payee",
            PAYROLL.key,
            "left",
        )
        .withColumns({"normal": baseline_for_type, _FREQUENCY_COLUMN: monthly_count})
        .withColumns(deviations)
        .select(
            "payroll_id",
            "employee_id",
            "department_id",
            "pay_date",
            first_match(zip(is_max, scored_cols)).alias("unusual_column"),
            first_match(zip(is_max, map(col, scored_cols))).cast(MONEY).alias("amount"),
            max_deviation.alias("anomaly_score"),
        )
    )


def _compute_monthly_counts(payroll: DataFrame) -> DataFrame:
    """Compute each employee's baseline monthly count of regular payments and months above it."""
    counts = (
        payroll.filter(col("base_salary") > 0)
        .groupBy("employee_id", pay_month())
        .count()
    )
    has_enough_history = size("months") >= _MIN_PAYMENTS
    baseline = when(has_enough_history, _median("quartiles")).otherwise(1)
    spread = greatest(
        when(has_enough_history, _interquartile_range("quartiles")),
        baseline * _MIN_FREQUENCY_SPREAD,
    )
    # The collected list is bounded: one entry per calendar month for each employee.
    months = map_from_entries(collect_list(struct(PAY_MONTH, "count"))).alias("months")
    sorted_counts = sort_array(map_values("months"))
    quartiles = [
        get(sorted_counts, (size("months") * q).cast("int")) for q in _QUARTILES
    ]
    return (
        counts.groupBy("employee_id")
        .agg(months)
        .withColumn("quartiles", array(*quartiles))
        .select(
            "employee_id",
            baseline.alias("usual_per_month"),
            spread.alias("spread_per_month"),
            map_filter("months", lambda _, count: count > baseline).alias(
                "busy_months"
            ),
        )
    )


def _is_award() -> Column:
    return col("base_salary") == 0


def _paid(name: str) -> Column:
    return coalesce_zero(col(name).cast("double"))


def _quartiles(value: Column) -> Column:
    return percentile_approx(value, _QUARTILES, _QUARTILE_ACCURACY)


def _median(quartiles: Column | str) -> Column:
    return get(quartiles, 1)


def _interquartile_range(quartiles: Column | str) -> Column:
    return get(quartiles, 2) - get(quartiles, 0)
