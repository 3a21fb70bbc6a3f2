"""Attrition model: logistic regression on relative pay and tenure, alongside rule-based risk."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    try_divide,
)

from staffledger.functions import policy
from staffledger.functions.dates import tenure_months
from staffledger.functions.money import coalesce_zero
from staffledger.models.common import (
    clamp,
    build_feature_vector,
    is_held_out,
    log_salary,
    new_model_folder,
)
from staffledger.operators.skew import join_summary
from staffledger.session import checkpoint
from staffledger.sources.schemas import EMPLOYEES
from staffledger.sources.warehouse import Warehouse

ATTRITION_SCORES = "attrition_scores"
ATTRITION_QUALITY = "attrition_quality"

_FEATURE_COUNT = 4
_SCORE_BINS = 10_000


def run_attrition_model(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Train and save the model, then commit all employee scores and the holdout metrics."""
    model_dir = new_model_folder(warehouse, "attrition")
    with warehouse.transaction() as transaction:
        employees = transaction.read(EMPLOYEES.name)
        train(employees, model_dir, as_of)
        scores = transaction.replace(
            ATTRITION_SCORES, score(employees, model_dir, as_of)
        )
        transaction.append(
            ATTRITION_QUALITY, evaluate(scores).withColumn("model", lit(model_dir))
        )


def train(employees: DataFrame, model_dir: str, as_of: date | None = None) -> None:
    """Save department pay levels, then fit and save a regression on the labelled training rows."""
    spark = employees.sparkSession
    pay_levels = employees.groupBy("department_id").agg(
        avg(log_salary()).alias("pay_level")
    )
    pay_levels.write.parquet(f"{model_dir}/pay_levels")
    train_df = (
        _with_features(employees, model_dir, as_of)
        .filter(~col("held_out") & col("has_left").isNotNull())
        .select("features", col("has_left").cast("double").alias("label"))
    )
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50)
    estimator.fit(checkpoint(train_df.union(_build_prior_examples(spark)))).save(
        f"{model_dir}/regression"
    )


def score(employees: DataFrame, model_dir: str, as_of: date | None = None) -> DataFrame:
    """Predict each employee's ``leave_probability`` using the model in ``model_dir``."""
    model = LogisticRegressionModel.load(f"{model_dir}/regression")
    return model.transform(_with_features(employees, model_dir, as_of)).select(
        "employee_id",
        "held_out",
        "has_left",
        vector_to_array(col("probability"))[1].alias("leave_probability"),
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: ROC AUC and calibration.

    Scores are first aggregated into a fixed number of bins, so only the bins need sorting.
    """
    probability = col("leave_probability")
    has_left = col("has_left")
    leavers = col("leavers")
    stayers = col("stayers")
    bins = (
        scores.filter(col("held_out") & has_left.isNotNull())
        .groupBy("held_out", floor(probability * _SCORE_BINS).alias("bin"))
        .agg(
            count_if(has_left).alias("leavers"),
            count_if(~has_left).alias("stayers"),
            F.sum(probability).alias("expected"),
        )
    )
    stayers_below = (
        F.sum(stayers).over(Window.partitionBy("held_out").orderBy("bin")) - stayers / 2
    )
    num_employees = F.sum(leavers + stayers)
    num_pairs = F.sum(leavers).cast("double") * F.sum(stayers)
    return bins.withColumn("outranked", stayers_below).agg(
        coalesce_zero(num_employees).alias("held_out_employees"),
        try_divide(F.sum(leavers * col("outranked")), num_pairs).alias(
            "area_under_roc"
        ),
        (F.sum("expected") / num_employees).alias("mean_probability"),
        (F.sum(leavers) / num_employees).alias("share_of_leavers"),
    )


def _with_features(
    employees: DataFrame, model_dir: str, as_of: date | None
) -> DataFrame:
    pay_levels = employees.sparkSession.read.parquet(f"{model_dir}/pay_levels")
    months = tenure_months("hire_date", as_of)
    features = build_feature_vector(
        clamp(coalesce_zero(log_salary() - col("pay_level")), -1.0, 1.0),
        log_salary().isNull(),
        policy.in_transition(months),
        log1p(greatest(months, lit(0))),
    )
    return join_summary(employees, pay_levels, ["department_id"]).select(
        "employee_id",
        is_held_out().alias("held_out"),
        (~col("is_active")).alias("has_left"),
        features,
    )


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build one all-zero example per label, which keeps the fit finite if nobody has left yet."""
    zero_features = build_feature_vector(*[lit(0)] * _FEATURE_COUNT)
    return spark.range(0, 2, numPartitions=1).select(
        zero_features, col("id").cast("double")
    )
