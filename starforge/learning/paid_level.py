"""Predict whether a user is on the paid level from their listening activity."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.times import millis_to_date
from starforge.learning.fitting import fit_without_summary
from starforge.plans.music import EVENT_ORDER, filter_plays

FEATURE_COLS = ["log_plays", "log_sessions", "log_days"]
L2_PENALTY = 0.005


def listening_habits(events: DataFrame) -> DataFrame:
    """Return each user's paid status at their latest play and log-scaled play, session and active-day counts."""
    plays = filter_plays(events, "user_id", "session_id", "ts").filter(
        F.col("level").isin("free", "paid")
    )
    daily_sessions = plays.groupBy(
        "user_id", "session_id", millis_to_date(F.col("ts")).alias("day")
    ).agg(
        F.count("*").alias("plays"),
        F.max(F.struct(*EVENT_ORDER, "level")).alias("last"),
    )
    return daily_sessions.groupBy("user_id").agg(
        (F.max("last")["level"] == "paid").alias("is_paid"),
        F.log(F.sum("plays")).alias("log_plays"),
        F.log(F.count_distinct("session_id")).alias("log_sessions"),
        F.log(F.greatest(F.count_distinct("day"), F.lit(1))).alias("log_days"),
    )


def _assemble_features(features: DataFrame) -> DataFrame:
    return features.withColumn("features", array_to_vector(F.array(*FEATURE_COLS)))


def train_paid_model(features: DataFrame, path: str) -> LogisticRegressionModel:
    """Fit a logistic regression model and save it, overwriting ``path``. Load it with ``LogisticRegressionModel.load``.

    The objective is the mean log loss plus ``L2_PENALTY`` times the sum of squared weights, on unstandardized features.
    """
    estimator = LogisticRegression(
        family="binomial", regParam=2 * L2_PENALTY, standardization=False, tol=1e-10
    )
    model = fit_without_summary(
        estimator,
        _assemble_features(features).withColumn(
            "label", F.col("is_paid").cast("double")
        ),
    )
    model.write().overwrite().save(path)
    return model


def score_users(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Predict each user's ``probability`` of being on the paid level. High-scoring free users resemble subscribers."""
    paid_prob = vector_to_array(F.col("probability"))[1]
    return model.transform(_assemble_features(features)).select(
        "user_id", "is_paid", paid_prob.alias("probability")
    )
