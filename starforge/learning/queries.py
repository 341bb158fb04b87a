"""Queries that fit and apply the models on the landed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.learning import forecast, paid_level, recommendations, segments
from starforge.learning.regression import fit_least_squares
from starforge.plans.arrivals import clean_arrivals
from starforge.reports.arrivals import STATE_MEASURES
from starforge.reports.queries import arrivals_by_state
from starforge.sources.tables import read_table, read_tables
from starforge.storage import materialize, new_scratch_path

log = logging.getLogger(__name__)


def state_arrivals_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrivals on census measures, log the fit, and return actual and predicted arrivals per state."""
    states = materialize(arrivals_by_state(spark, data_dir))
    fit = fit_least_squares(states, "arrivals", STATE_MEASURES)
    log.info("arrivals per state: %s", fit)
    return states.select("state_code", "arrivals", fit.predict().alias("predicted"))


def port_arrivals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each port's daily arrivals for the next four weeks."""
    return forecast.forecast_port_arrivals(
        clean_arrivals(read_table(spark, data_dir, "arrivals"))
    )


def paid_level_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each user's probability of being on the paid level, and save the model for scoring other users."""
    features = materialize(
        paid_level.listening_habits(read_table(spark, data_dir, "activity_log"))
    )
    if features.isEmpty():
        return features.select(
            "user_id", "is_paid", F.lit(None).cast("double").alias("probability")
        )
    model = paid_level.train_paid_model(
        features, model_path or new_scratch_path(spark, "paid_model")
    )
    return paid_level.score_users(model, features)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by listening time of day, and log the centroids and segment sizes."""
    assignments = segments.assign_segments(
        segments.day_part_shares(read_table(spark, data_dir, "activity_log"))
    )
    for profile in sorted(segments.segment_profiles(assignments).collect()):
        log.info("listener segment: %s", profile.asDict())
    return assignments


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed catalog songs per user using collaborative filtering."""
    return recommendations.recommend_songs(
        *read_tables(spark, data_dir, "activity_log", "song_catalog")
    )
