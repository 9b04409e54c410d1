"""Regression models for sort spills, sort space usage and user inactivity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.times import in_time_range
from forumlake.operators.joins import join_hot_keys
from forumlake.operators.plan_logs import get_measured_sorts
from forumlake.operators.scoring import USER_DAY_KEY, add_activity_day
from forumlake.sources.scratch import stage

# Keeps the coefficients finite when a feature separates the classes perfectly.
L2_REG_PARAM = 1e-3

# Two predictors whose squared correlation is this close to 1 are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-12

RECENT_DAYS = 90
IDLE_DAYS = 30
ACTIVITY_WINDOW_DAYS = (7, 30, RECENT_DAYS, 365)
NUM_TRAINING_CUTOFFS = 4


def fit_logistic_regression(
    train_df: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression on the boolean ``label_col`` and return a probability expression.

    Falls back to the Laplace-smoothed positive rate unless the training data has both classes.
    """
    feature_names = [f"x{i}" for i in range(len(features))]
    examples_df = stage(
        train_df.select(F.col(label_col).cast("double"), *features).toDF(
            "label", *feature_names
        )
    )
    num_examples, num_positives = examples_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=L2_REG_PARAM, tol=1e-4
    )
    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(examples_df)
    model = regression.fit(assembled_df)
    terms = (
        float(weight) * x
        for weight, x in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_spills(entries: DataFrame, split_time: datetime) -> DataFrame:
    """Train on sorts logged before ``split_time`` and predict spill ``probability`` for the rest.

    The features use only planner estimates available before execution: size and row width.
    """
    output_cols = ["plan_id", "node_path", "spilled"]
    pre_execution_cols = ["creationdate", "plan_rows", "plan_width"]
    sorts_df = stage(
        get_measured_sorts(entries).select(*output_cols, *pre_execution_cols)
    )
    features = [F.log("plan_rows") + F.log("plan_width"), F.log("plan_width")]
    train_df = sorts_df.where(in_time_range("creationdate", None, split_time))
    probability = fit_logistic_regression(train_df, "spilled", features)
    test_df = sorts_df.where(in_time_range("creationdate", split_time, None))
    return test_df.select(*output_cols, probability.alias("probability"))


def fit_sort_space(entries: DataFrame) -> DataFrame:
    """Regress ln(space used) on ln(planned rows) and ln(planned width) for each space type.

    Ordinary least squares is solved from covariances, for all types in one aggregation. The
    coefficients and ``rmse`` are null when there is no unique solution.
    """
    examples_df = stage(
        get_measured_sorts(entries)
        .where(F.col("sort_space_used") > 0)
        .select(
            "sort_space_type",
            *map(F.log, ["plan_rows", "plan_width", "sort_space_used"]),
        )
        .toDF("sort_space_type", "r", "w", "y")
    )
    var_r, cov_rw, var_w, cov_ry, cov_wy = (
        F.covar_pop(a, b) for a, b in ("rr", "rw", "ww", "ry", "wy")
    )
    determinant = var_r * var_w - cov_rw * cov_rw
    determinant = F.when(
        determinant > var_r * var_w * COLLINEARITY_TOLERANCE, determinant
    )
    rows_coef = (cov_ry * var_w - cov_wy * cov_rw) / determinant
    width_coef = (cov_wy * var_r - cov_ry * cov_rw) / determinant
    coefs_df = examples_df.groupBy("sort_space_type").agg(
        F.count("*").alias("examples"),
        (F.avg("y") - rows_coef * F.avg("r") - width_coef * F.avg("w")).alias(
            "intercept"
        ),
        rows_coef.alias("rows_coef"),
        width_coef.alias("width_coef"),
    )
    fitted = (
        F.col("intercept")
        + F.col("rows_coef") * F.col("r")
        + F.col("width_coef") * F.col("w")
    )
    return (
        join_hot_keys(
            examples_df, stage(coefs_df), ["sort_space_type"], "inner", unique_by=()
        )
        .groupBy(coefs_df.columns)
        .agg(F.sqrt(F.avg((F.col("y") - fitted) ** 2)).alias("rmse"))
    )


def predict_inactivity(actions_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict each user's ``probability`` of being inactive for the 30 days from ``cutoff``.

    Only users active in the 90 days before ``cutoff`` are scored. To avoid leakage, the model is
    trained on earlier cutoffs whose labels were all known by ``cutoff``. The actual outcome
    ``went_idle`` is returned for evaluation and does not affect the prediction.
    """
    train_cutoffs = [
        cutoff - timedelta(IDLE_DAYS * n) for n in range(1, NUM_TRAINING_CUTOFFS + 1)
    ]
    features_df = stage(_build_user_features(actions_df, [cutoff, *train_cutoffs]))
    features = [
        F.log1p(column)
        for column in (
            "recent_events",
            "quiet_days",
            *(f"days_in_{n}" for n in ACTIVITY_WINDOW_DAYS),
        )
    ]
    probability = fit_logistic_regression(
        features_df.where(F.col("cutoff") < cutoff), "went_idle", features
    )
    return features_df.where(F.col("cutoff") == cutoff).select(
        "user_id", "recent_events", "went_idle", probability.alias("probability")
    )


def _build_user_features(actions_df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build activity features and the ``went_idle`` label per cutoff and recently active user."""
    age_days = F.datediff("cutoff", "activity_day")
    first_day = min(cutoffs) - timedelta(max(ACTIVITY_WINDOW_DAYS))
    last_day = max(cutoffs) + timedelta(IDLE_DAYS - 1)
    activity_df = add_activity_day(actions_df).where(
        F.col("activity_day").between(first_day, last_day)
    )
    return (
        activity_df.groupBy(USER_DAY_KEY)
        .count()
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("cutoff", "user_id")
        .agg(
            F.sum(F.when(age_days.between(1, RECENT_DAYS), F.col("count"))).alias(
                "recent_events"
            ),
            F.min(F.when(age_days >= 1, age_days - 1)).alias("quiet_days"),
            *(
                F.count_if(age_days.between(1, n)).alias(f"days_in_{n}")
                for n in ACTIVITY_WINDOW_DAYS
            ),
            (~F.bool_or(age_days.between(1 - IDLE_DAYS, 0))).alias("went_idle"),
        )
        .where(F.col("recent_events") > 0)
    )
