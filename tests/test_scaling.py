"""Tests for the query plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, spark_partition_id, when

from staffledger.models import anomalies, forecast
from staffledger.operators import access, historic_pay, intake, ordering, skew
from staffledger.operators.payments import filter_paid_in_months
from staffledger.operators.payroll_reports import monthly_payroll_report
from staffledger.queries.catalog import STANDARD_QUERIES
from staffledger.session import stash
from staffledger.sources.parquet import read_tables
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES, PAYROLL, PAYROLL_INTAKE
from tests.support import (
    to_multiset,
    get_final_plan,
    make_dataframe,
    collect_rows,
    session_settings,
)

ROW_COUNT = 60_000

# Make Spark join small test tables as if they were too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    skew.HOT_KEY_ROWS_CONF: "2000",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows in one team, with LARGE_SCALE_CONF applied."""
    team = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    with session_settings(spark, LARGE_SCALE_CONF):
        df = spark.range(0, ROW_COUNT, numPartitions=16)
        note = sha2(col("id").cast("string"), 256)
        yield df.withColumns({"team": team, "note": note})


def get_max_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_ids = [
        row[-1] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    ]
    assert len(partition_ids) == ROW_COUNT
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_only_hot_key_is_classified_as_heavy(skewed):
    light, heavy = skew.classify_keys(skewed, "team")
    assert collect_rows(skewed.where(heavy.matches).select("team").distinct()) == [
        (-1,)
    ]
    assert skewed.where(light.matches).count() == ROW_COUNT * 2 // 3


def test_uniform_keys_form_single_light_class(spark):
    (key_class,) = skew.classify_keys(spark.range(1000), "id")
    assert not key_class.heavy


@pytest.mark.parametrize(("hot", "other"), [(None, 1), (1, None)])
def test_null_keys_belong_to_exactly_one_class(spark, heavy_keys, hot, other):
    df = make_dataframe(spark, "team bigint", [(hot,)] * 20 + [(other,)])
    flagged_df = skew.transform_by_key_class(
        df, "team", lambda subset_df, heavy: subset_df.withColumn("heavy", lit(heavy))
    )
    assert (
        sorted(collect_rows(flagged_df), key=lambda row: row[1])
        == [(other, False)] + [(hot, True)] * 20
    )


def test_join_summary_splits_hot_key_unlike_plain_join(skewed):
    team_counts = skewed.groupBy("team").count()
    assert get_max_partition_share(skewed.join(team_counts, "team", "left")) > 1 / 3
    assert (
        get_max_partition_share(skew.join_summary(skewed, team_counts, ["team"])) < 0.1
    )


def test_join_summary_uses_skew_join_before_group_by_on_join_key(skewed):
    joined_df = skew.join_summary(skewed, skewed.groupBy("team").count(), ["team"])
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("team").agg(F.max("note"), F.max("count"))
    )


def test_salting_splits_hot_key_without_adaptive_execution(spark, skewed):
    teams = spark.range(-1, 1000).toDF("team")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_share(
                skew.salted_join(skewed, teams, "team", "id", "inner")
            )
            < 0.1
        )


def test_running_total_splits_hot_key_across_partitions(skewed):
    def add_row_numbers(df, heavy):
        df = df.withColumn("place", lit(1))
        return ordering.with_running_totals(df, ["team"], ["id"], ["place"], heavy)

    assert get_max_partition_share(add_row_numbers(skewed, heavy=False)) > 1 / 3
    assert (
        get_max_partition_share(
            skew.transform_by_key_class(skewed, "team", add_row_numbers)
        )
        < 0.1
    )


@pytest.fixture
def without_adaptive_execution(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def test_anomaly_scoring_handles_pooled_account_and_null_id_skew(
    spark, skewed, without_adaptive_execution
):
    payroll = skewed.selectExpr(
        "id AS payroll_id",
        "if(id % 3 = 1, NULL, team) AS employee_id",
        "DATE '2024-01-31' AS pay_date",
        *(f"CAST(100 AS DECIMAL(18, 2)) AS {name}" for name in PAYROLL.columns[3:]),
    )
    profiles = stash(
        anomalies.fit_pay_profiles(payroll, make_dataframe(spark, EMPLOYEES, []))
    )
    assert get_max_partition_share(anomalies.score(payroll, profiles)) < 0.1


def make_underpaid_staff_tables(spark, employee_count):
    """Build payroll, audit log and employee tables with one salary and nine payments per employee."""
    employees = spark.range(employee_count).selectExpr(
        "id AS employee_id", "DATE '2023-01-01' AS hire_date", "true AS is_active"
    )
    audit_log = employees.selectExpr(
        "employee_id AS audit_id",
        "'Employees' AS table_name",
        "employee_id AS record_id",
        "'' AS old_value",
        "concat('Salary:200.00; Department:', employee_id % 7) AS new_value",
        "'clerk' AS modified_by",
        "TIMESTAMP_NTZ '2023-01-01' AS modified_date",
    )
    payroll = spark.range(9 * employee_count).selectExpr(
        "id AS payroll_id",
        "id DIV 9 AS employee_id",
        "make_date(2024, 1 + id % 9, 25) AS pay_date",
        *(f"CAST(100 AS DECIMAL(18, 2)) AS {name}" for name in PAYROLL.columns[3:]),
    )
    return payroll, audit_log, employees


@pytest.mark.parametrize(
    "name",
    ["payroll_by_historic_department", "payroll_salary_mismatch", "back_pay_owed"],
)
def test_timeline_partition_count_scales_with_payment_count(spark, name):
    def build_report(employee_count):
        payroll, audit_log, employees = make_underpaid_staff_tables(
            spark, employee_count
        )
        extra_args = (
            (employees, date(2024, 1, 1), date(2024, 9, 1))
            if name == "back_pay_owed"
            else ()
        )
        return getattr(historic_pay, name)(payroll, audit_log, *extra_args)

    cores = spark.sparkContext.defaultParallelism
    for task_count in (2 * cores, 6 * cores):
        with session_settings(spark, {skew.ROWS_PER_TASK_CONF: "100"}):
            result = build_report(10 * task_count)
        partition_counts = re.findall(
            r"hashpartitioning\(employee_id#\d+L, (\d+)\)", get_final_plan(result)
        )
        assert partition_counts == [str(task_count)]
    expected = collect_rows(build_report(10 * task_count))
    assert expected and to_multiset(collect_rows(result)) == to_multiset(expected)


def test_payroll_validation_handles_pooled_account_skew(
    spark, skewed, without_adaptive_execution
):
    keys_df = skewed.selectExpr("id AS line_id", "team AS employee_id")
    lines = keys_df.unionByName(
        make_dataframe(spark, PAYROLL_INTAKE, []), allowMissingColumns=True
    )
    employees = spark.range(-1, 500).toDF("employee_id")
    assert (
        get_max_partition_share(
            intake.validate_payroll_lines(lines, employees).drop("sent")
        )
        < 0.1
    )


def test_access_review_handles_service_account_skew(skewed, without_adaptive_execution):
    requests = skewed.selectExpr(
        "id AS request_id",
        "string(team) AS user_name",
        "'SELECT' AS privilege",
        "'payroll' AS object_name",
    )
    members = requests.selectExpr("user_name", "'Payroll_Manager' AS role_name")
    assert get_max_partition_share(access.access_review(requests, members)) < 0.1


def test_contiguous_month_ranges_are_pushed_down(spark, small_dir):
    months = [date(2024, 1, 1), date(2022, 5, 1), date(2023, 12, 1)]
    (payroll,) = read_tables(spark, small_dir, PAYROLL)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(filter_paid_in_months(payroll, months))
    date_ranges = [("2022-05-01", "2022-05-31"), ("2023-12-01", "2024-01-31")]
    filter_template = (
        "And(GreaterThanOrEqual(pay_date,{}),LessThanOrEqual(pay_date,{}))"
    )
    assert (
        f"Or({','.join(filter_template.format(*bounds) for bounds in date_ranges)})"
        in plan
    )


def test_forecast_aggregates_before_join_and_pushes_down_horizon(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(forecast, "checkpoint", lambda df: df)
    tables = read_tables(spark, small_dir, PAYROLL, EMPLOYEES, DEPARTMENTS)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(forecast.forecast(*tables, date(2024, 1, 1), months=2))
    assert "LessThan(pay_date,2024-03-01)" in plan
    assert "HashAggregate(keys=[employee_id" in plan


def test_monthly_report_pushes_down_month_and_prunes_columns(spark, small_dir):
    tables = read_tables(spark, small_dir, PAYROLL, EMPLOYEES, DEPARTMENTS)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(monthly_payroll_report(*tables, date(2024, 2, 10)))
    assert (
        "GreaterThanOrEqual(pay_date,2024-02-01), LessThanOrEqual(pay_date,2024-02-29)"
        in plan
    )
    assert "ReadSchema: struct<employee_id:bigint,department_id:bigint>" in plan


def test_retention_risk_shuffles_unskewed_departments_once(spark, small_dir):
    plan = get_final_plan(STANDARD_QUERIES["retention_risk"](spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["top_performers_at_risk", "payroll_audit_sample"])
def test_top_n_queries_apply_group_limit_before_shuffle(spark, small_dir, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(STANDARD_QUERIES[name](spark, small_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize(
    "name",
    [
        "monthly_payroll_report_literal",
        "optimal_headcount_literal",
        "salary_inversions",
        "max_affordable_raise",
        "approve_raises_within_budget",
        "headcount_by_month",
        "missed_payments",
        "payroll_salary_mismatch",
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(spark, small_dir, name):
    plan = get_final_plan(STANDARD_QUERIES[name](spark, small_dir))
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python", "Pandas")
    )
