"""Predict expected salary from department and tenure, and flag underpaid employees.

Log salary is modelled as a company-wide tenure curve plus a per-department premium. Premiums of
small departments shrink toward their location's, and those of small locations shrink toward zero.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, lit, percentile_approx

from staffledger.functions.dates import tenure_months
from staffledger.functions.text import text_key
from staffledger.models.common import (
    clamp,
    build_feature_vector,
    is_held_out,
    log_salary,
    new_model_folder,
)
from staffledger.operators.skew import join_summary
from staffledger.operators.staff import filter_active_employees
from staffledger.session import checkpoint
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES
from staffledger.sources.warehouse import Warehouse

EXPECTED_SALARIES = "expected_salaries"
EXPECTED_SALARY_QUALITY = "expected_salary_quality"

UNDERPAID_THRESHOLD = 0.85
_MAX_TENURE_YEARS = 45
# Shrinkage pseudo-counts: how many employees (or departments) carry the same weight as the prior.
_DEPARTMENT_PRIOR_WEIGHT = 1.5
_LOCATION_PRIOR_WEIGHT = 20


def run_expected_salary_model(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Train and save the model, then commit the expected salaries and the holdout metrics."""
    model_dir = new_model_folder(warehouse, "expected-salary")
    with warehouse.transaction() as transaction:
        tables = transaction.read_all(EMPLOYEES, DEPARTMENTS)
        train(*tables, model_dir, as_of)
        scores = transaction.replace(
            EXPECTED_SALARIES, score(*tables, model_dir, as_of)
        )
        metrics = evaluate(scores).withColumn("model", lit(model_dir))
        transaction.append(EXPECTED_SALARY_QUALITY, metrics)


def train(
    employees: DataFrame,
    departments: DataFrame,
    model_dir: str,
    as_of: date | None = None,
) -> None:
    """Fit and save the tenure curve and premiums, using training rows with a positive salary."""
    spark = employees.sparkSession
    train_df = checkpoint(
        _with_features(employees, departments, as_of)
        .filter(~col("held_out") & log_salary().isNotNull())
        .select("department_id", "location", "features", log_salary().alias("label"))
    )
    # If the training set is empty, fit a flat curve on a single all-zero example.
    fallback_df = spark.range(1).select(
        build_feature_vector(lit(0), lit(0)), lit(0.0).alias("label")
    )
    tenure_model = LinearRegression(solver="normal", regParam=1e-6)
    tenure_model = tenure_model.fit(fallback_df if train_df.isEmpty() else train_df)
    tenure_model.save(f"{model_dir}/tenure_curve")

    residuals = (
        tenure_model.transform(train_df)
        .groupBy("department_id", "location")
        .agg(
            F.sum(col("label") - col("prediction")).alias("excess"),
            count("*").alias("paid"),
        )
    )
    residual_sum = col("excess")
    num_employees = col("paid")
    location_premium = F.sum(residual_sum / num_employees) / (
        count("*") + _LOCATION_PRIOR_WEIGHT
    )
    locations = residuals.groupBy("location").agg(
        location_premium.alias("location_premium")
    )
    locations.write.parquet(f"{model_dir}/locations")

    prior = col("location_premium") * _DEPARTMENT_PRIOR_WEIGHT
    premium = (residual_sum + prior) / (num_employees + _DEPARTMENT_PRIOR_WEIGHT)
    department_stats = join_summary(
        residuals, spark.read.parquet(f"{model_dir}/locations"), ["location"]
    )
    department_stats.select("department_id", premium.alias("premium")).write.parquet(
        f"{model_dir}/departments"
    )


def score(
    employees: DataFrame,
    departments: DataFrame,
    model_dir: str,
    as_of: date | None = None,
) -> DataFrame:
    """Predict each active employee's ``expected_salary`` using the model in ``model_dir``."""
    read_parquet = employees.sparkSession.read.parquet
    tenure_model = LinearRegressionModel.load(f"{model_dir}/tenure_curve")
    predictions = tenure_model.transform(_with_features(employees, departments, as_of))
    predictions = join_summary(
        predictions, read_parquet(f"{model_dir}/departments"), ["department_id"]
    )
    predictions = join_summary(
        predictions, read_parquet(f"{model_dir}/locations"), ["location"]
    )
    log_expected = col("prediction") + coalesce("premium", "location_premium", lit(0.0))
    # Clamp to the money type's range, since a curve fitted on very few rows can extrapolate badly.
    expected = exp(clamp(log_expected, -5.0, 37.0))
    return predictions.select(
        "employee_id",
        "held_out",
        "salary",
        expected.alias("expected_salary"),
        (col("salary") < expected * UNDERPAID_THRESHOLD).alias("underpaid"),
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Return one row with the holdout MAE of the model and of a training-median baseline."""
    salary = col("salary").cast("double")
    median = (
        scores.filter(~col("held_out")).agg(percentile_approx(salary, 0.5)).scalar()
    )

    def mean_absolute_error(prediction_col: str) -> Column:
        return avg(F.abs(salary - col(prediction_col)))

    return (
        scores.filter("held_out")
        .withColumn("training_median", median)
        .agg(
            count("*").alias("held_out_employees"),
            mean_absolute_error("expected_salary").alias("mean_absolute_error"),
            mean_absolute_error("training_median").alias("median_baseline_error"),
        )
    )


def _with_features(
    employees: DataFrame, departments: DataFrame, as_of: date | None
) -> DataFrame:
    years = clamp(tenure_months("hire_date", as_of) / 12, 0, _MAX_TENURE_YEARS)
    return (
        filter_active_employees(employees)
        .join(departments, "department_id")
        .select(
            "employee_id",
            "department_id",
            text_key("location").alias("location"),
            is_held_out().alias("held_out"),
            "salary",
            build_feature_vector(years, years * years),
        )
    )
