"""Balance work across tasks by detecting hot keys and repartitioning input that has too few partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import get_shuffle_partitions

HOT_KEY_ROW_THRESHOLD = 50_000

_SLOTS_PER_TASK = 8
_SPLIT_BYTES = 128 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hot_threshold(spark: SparkSession) -> int:
    """Return the session's row count threshold above which a key is worth splitting."""
    return int(spark.conf.get("spark.starforge.hotRows", str(HOT_KEY_ROW_THRESHOLD)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_threshold: int | None = None
) -> DataFrame | None:
    """Return the skewed values of ``keys`` as a ``_hot_key`` struct column, or None if there are none.

    A key is hot if its row count exceeds both ``row_threshold`` and the average per shuffle partition.
    There are therefore fewer hot keys than partitions, so the result is safe to collect and broadcast. Rows
    are first counted by hash slot, which needs minimal shuffling, then by key only within oversized slots.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(df.sparkSession)
    slot = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS_PER_TASK * num_partitions))
    slot_counts = dict(df.groupBy(slot).count().collect())
    threshold = max(
        row_threshold or hot_threshold(spark),
        sum(slot_counts.values()) // num_partitions,
    )
    hot_slots = [
        slot_id for slot_id, row_count in slot_counts.items() if row_count > threshold
    ]
    if not hot_slots:
        return None
    key_counts = (
        df.filter(slot.isin(hot_slots)).groupBy(*keys).agg(F.count("*").alias("_rows"))
    )
    hot_keys = key_counts.filter(F.col("_rows") > threshold).select(
        F.struct(*keys).alias("_hot_key")
    )
    arrow_table = hot_keys.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to parallelize expensive parsing.

    Larger input is already split by Spark, so it is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_size_bytes(df) > parallelism * _SPLIT_BYTES
        or len(df.inputFiles()) >= parallelism
    ):
        return df
    return df.repartition(parallelism)
