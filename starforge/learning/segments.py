"""Listener segments by the time of day at which users play."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starforge.functions.times import hour_of_day
from starforge.learning.fitting import fit_without_summary
from starforge.operators.keys import add_sequential_key
from starforge.plans.music import filter_plays
from starforge.storage import materialize

DAY_PARTS = ["night", "morning", "afternoon", "evening"]

CONVERGENCE_THRESHOLD = 0.98
"""The share of users who must be nearest to their own segment's centre for a grouping to be accepted."""

_MIN_TASKS = 8
_POINTS_PER_TASK = 250_000
_SEEDS = range(20)


def day_part_shares(events: DataFrame) -> DataFrame:
    """Per user: the share of their plays in each quarter of the UTC day."""
    quarter = F.floor(hour_of_day(F.col("ts")) / 6)
    shares = [
        (F.count_if(quarter == index) / F.count("*")).alias(name)
        for index, name in enumerate(DAY_PARTS)
    ]
    return filter_plays(events, "user_id", "ts").groupBy("user_id").agg(*shares)


def assign_segments(shares: DataFrame, segments: int = 4) -> DataFrame:
    """Add each user's k-means ``segment``. Every segment is used unless there are fewer different shares.

    Equal shares are fitted as one weighted point. The points are laid out by their values alone, so the
    grouping does not depend on the cluster or on how the input was partitioned.
    """
    shares = materialize(shares)
    points = shares.groupBy(DAY_PARTS).count()
    size = points.count()
    if size <= segments:
        own = add_sequential_key(points.drop("count"), "segment", DAY_PARTS, start=0)
        return shares.join(F.broadcast(own), DAY_PARTS).select(
            *shares.columns, F.col("segment").cast("int")
        )

    features = array_to_vector(F.array(*DAY_PARTS))
    laid_out = points.repartition(
        _MIN_TASKS + size // _POINTS_PER_TASK, *DAY_PARTS
    ).sortWithinPartitions(DAY_PARTS)
    for seed in _SEEDS:
        means = KMeans(
            k=segments,
            seed=seed,
            maxIter=100,
            tol=1e-6,
            weightCol="count",
            predictionCol="segment",
        )
        model = fit_without_summary(means, laid_out.withColumn("features", features))
        assigned = model.transform(shares.withColumn("features", features)).drop(
            "features"
        )
        centres = segment_profiles(assigned).collect()
        if (
            len(centres) == segments
            and _nearest_centroid_agreement(assigned, centres) >= CONVERGENCE_THRESHOLD
        ):
            return assigned
    raise RuntimeError(f"No start of k-means settled on {segments} segments")


def _nearest_centroid_agreement(assigned: DataFrame, centres: list[Row]) -> float:
    distances = F.array(
        *[
            sum((F.col(name) - centre[name]) ** 2 for name in DAY_PARTS)
            for centre in sorted(centres)
        ]
    )
    return assigned.agg(
        F.avg((distances[F.col("segment")] <= F.array_min(distances)).cast("int"))
    ).first()[0]


def segment_profiles(assigned: DataFrame) -> DataFrame:
    """Each segment's number of ``users`` and its centre."""
    centre = [F.avg(name).alias(name) for name in DAY_PARTS]
    return assigned.groupBy("segment").agg(F.count("*").alias("users"), *centre)
