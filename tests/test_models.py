"""Tests for model accuracy on held-out data and for the absence of data leakage."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col, desc, when

from staffledger.models import anomalies, attrition, expected_salary, forecast
from staffledger.models.common import is_held_out
from staffledger.queries import estimates
from staffledger.queries.standard import AS_OF
from staffledger.sources.parquet import read_table, read_tables
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES, PAYROLL
from tests.support import collect_by_key, employee, make_dataframe, collect_rows

APRIL = date(2024, 4, 1)


def test_attrition_auc_and_calibration_on_held_out_data(warehouse, large_dir):
    attrition.run_attrition_model(warehouse.adopt(large_dir, EMPLOYEES), AS_OF)
    scores = warehouse.read(attrition.ATTRITION_SCORES).filter("held_out")
    positives, negatives = (
        sorted(
            collect_by_key(
                scores.filter(condition), "employee_id", "leave_probability"
            ).values()
        )
        for condition in ("has_left", "NOT has_left")
    )
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    auc = u_statistic / (len(positives) * len(negatives))
    assert auc >= 0.67
    all_scores = positives + negatives
    assert fmean(all_scores) == pytest.approx(
        len(positives) / len(all_scores), abs=0.03
    )
    metrics = warehouse.read(attrition.ATTRITION_QUALITY).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.001)


def test_held_out_labels_do_not_affect_attrition_scores(spark, awkward_dir, tmp_path):
    def train_and_score(employees, model_name):
        attrition.train(employees, str(tmp_path / model_name), AS_OF)
        scored = attrition.score(employees, str(tmp_path / model_name), AS_OF)
        return collect_by_key(scored, "employee_id", "leave_probability")

    employees = read_table(spark, awkward_dir, EMPLOYEES)
    flipped = employees.withColumn("is_active", col("is_active") != is_held_out())
    original = train_and_score(employees, "original")
    assert len(original) == employees.count()
    assert all(0 <= score <= 1 for score in original.values())
    assert train_and_score(flipped, "flipped") == pytest.approx(original)


def test_attrition_handles_no_positive_labels(spark, tmp_path):
    employees = make_dataframe(
        spark, EMPLOYEES, [employee(employee_id) for employee_id in range(30)]
    )
    attrition.train(employees, str(tmp_path / "model"), AS_OF)
    scored = attrition.score(employees, str(tmp_path / "model"), AS_OF)
    assert all(
        0 <= score < 0.1 for (score,) in collect_rows(scored, "leave_probability")
    )


def test_expected_salary_model_beats_median_baseline(warehouse, large_dir):
    warehouse.adopt(large_dir, EMPLOYEES, DEPARTMENTS)
    expected_salary.run_expected_salary_model(warehouse, AS_OF)
    rows = collect_rows(warehouse.read(expected_salary.EXPECTED_SALARIES))
    train_median = median(
        float(salary) for _, held_out, salary, *_ in rows if not held_out
    )
    test_pairs = [
        (float(salary), expected)
        for _, held_out, salary, expected, _ in rows
        if held_out
    ]
    mae = fmean(abs(salary - expected) for salary, expected in test_pairs)
    assert mae <= 0.85 * fmean(abs(salary - train_median) for salary, _ in test_pairs)
    assert all(
        flag == (float(salary) < 0.85 * expected) for *_, salary, expected, flag in rows
    )
    metrics = warehouse.read(expected_salary.EXPECTED_SALARY_QUALITY).first()
    assert metrics.mean_absolute_error == pytest.approx(mae)


def test_held_out_salaries_do_not_affect_predictions(spark, awkward_dir, tmp_path):
    stored, departments = read_tables(spark, awkward_dir, EMPLOYEES, DEPARTMENTS)
    sole_department_member = employee(1000, department_id=34)
    employees = stored.union(make_dataframe(spark, EMPLOYEES, [sole_department_member]))

    def train_and_score(df, model_name):
        expected_salary.train(df, departments, str(tmp_path / model_name), AS_OF)
        scored = expected_salary.score(
            df, departments, str(tmp_path / model_name), AS_OF
        )
        return collect_by_key(scored, "employee_id", "expected_salary")

    altered = employees.withColumn(
        "salary", when(is_held_out(), 7).otherwise(col("salary"))
    )
    original = train_and_score(employees, "original")
    assert 1000 in original and all(map(math.isfinite, original.values()))
    assert train_and_score(altered, "altered") == pytest.approx(original)


def test_forecast_error_is_within_ten_percent_of_actuals(warehouse, large_dir):
    warehouse.adopt(large_dir, PAYROLL, EMPLOYEES, DEPARTMENTS)
    forecast.run_payroll_forecast(warehouse, APRIL)
    pairs = collect_rows(
        warehouse.read(forecast.PAYROLL_FORECAST), "actual_gross", "forecast_gross"
    )
    total_error = sum(abs(float(actual) - predicted) for actual, predicted in pairs)
    assert total_error <= 0.1 * sum(abs(float(actual)) for actual, _ in pairs)
    monthly_errors = collect_by_key(
        warehouse.read(forecast.FORECAST_ERRORS), "pay_month", "absolute_error"
    )
    assert len(monthly_errors) == 3 and sum(monthly_errors.values()) == pytest.approx(
        total_error
    )


def test_forecast_uses_only_past_payments_and_reports_actuals(spark, awkward_dir):
    payroll = read_table(spark, awkward_dir, PAYROLL)
    employees, departments = read_tables(spark, awkward_dir, EMPLOYEES, DEPARTMENTS)
    joined = payroll.join(employees, "employee_id").join(departments, "department_id")
    payments = collect_rows(joined, "department_id", "pay_date", "base_salary", "bonus")
    actual_gross = {
        (department_id, date(2024, month, 1)): 0
        for department_id, pay_date, *_ in payments
        if pay_date < APRIL
        for month in (4, 5, 6)
    }
    for department_id, pay_date, base, bonus in payments:
        if (department_id, pay_date.replace(day=1)) in actual_gross:
            actual_gross[department_id, pay_date.replace(day=1)] += base + (bonus or 0)

    full_result, past_only_result = (
        collect_rows(forecast.forecast(df, employees, departments, APRIL))
        for df in (payroll, payroll.filter(col("pay_date") < APRIL))
    )
    assert {row[:2]: row[2] for row in full_result} == actual_gross
    assert all(math.isfinite(row[3]) for row in full_result)
    expected_forecast = pytest.approx({row[:2]: row[3] for row in past_only_result})
    assert {row[:2]: row[3] for row in full_result} == expected_forecast


def test_injected_errors_have_highest_anomaly_scores(spark):
    rng = random.Random(2)
    payments = []
    for employee_id in range(20):
        for month in range(1, 13):
            base = 4000 + 300 * employee_id + (150 if month > 6 else 0)
            pay_date = date(2024, month, 1)
            deductions = rng.randrange(90, 110)
            payments.append(
                [len(payments), employee_id, pay_date, base, 0, deductions, base // 5]
            )
    payments[17][3] *= 10
    payments[101][6] *= 3
    payments[200][5] = 4000
    outlier_without_history = [999, 20, date(2024, 1, 1), 900_000, 0, 100, 1400]

    payroll = make_dataframe(spark, PAYROLL, [*payments, outlier_without_history])
    profiles = anomalies.fit_pay_profiles(
        payroll, make_dataframe(spark, EMPLOYEES, map(employee, range(21)))
    )
    top_anomalies = (
        anomalies.score(payroll, profiles).orderBy(desc("anomaly_score")).limit(4)
    )
    assert collect_by_key(top_anomalies, "payroll_id", "unusual_column") == {
        17: "base_salary",
        101: "tax",
        200: "deductions",
        999: "base_salary",
    }


def test_duplicate_payment_scores_higher_than_normal_bonuses(spark):
    regular = [
        (employee_id, date(2024, month, 28), 4000 + 300 * employee_id, 0, 100, 900)
        for employee_id in range(10)
        for month in range(1, 13)
    ]
    bonuses = [
        (employee_id, date(2024, 6, 15), 0, 300 + 90 * employee_id, 0, 60)
        for employee_id in range(10)
    ]
    payments = [
        (key, *payment) for key, payment in enumerate([regular[0], *regular, *bonuses])
    ]
    payroll = make_dataframe(spark, PAYROLL, payments)
    profiles = anomalies.fit_pay_profiles(
        payroll, make_dataframe(spark, EMPLOYEES, map(employee, range(10)))
    )
    scores = collect_by_key(
        anomalies.score(payroll, profiles),
        "payroll_id",
        "anomaly_score",
        "unusual_column",
    )
    duplicate_scores = [scores.pop(key) for key in (0, 1)]
    assert {column for _, column in duplicate_scores} == {"payments_in_month"}
    assert min(duplicate_scores)[0] > 10 * max(scores.values())[0]


def test_every_payment_gets_a_score(spark, awkward_dir):
    scores = collect_by_key(
        estimates.payroll_anomaly_scores(spark, awkward_dir),
        "payroll_id",
        "anomaly_score",
    )
    assert set(scores) == set(
        collect_by_key(read_table(spark, awkward_dir, PAYROLL), "payroll_id")
    )
    assert all(math.isfinite(score) and score >= 0 for score in scores.values())
