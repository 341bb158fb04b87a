"""Helpers for fitting MLlib estimators in a shared Spark session."""

from __future__ import annotations

from pyspark.ml.wrapper import JavaEstimator, JavaModel
from pyspark.sql import DataFrame


def fit_without_summary(estimator: JavaEstimator, df: DataFrame) -> JavaModel:
    """Fit a model and drop its training summary.

    The summary holds a reference to the session. In Spark 4.1 a session that has ever observed metrics
    cannot be serialized, and a model that references one can be neither applied nor saved.
    """
    model = estimator.fit(df)
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model
