"""Skew-tolerant ``row_number`` and ``lag`` for groups of any size.

A window sorts each group in a single task, which fails when one account or session makes up a large part
of the table. Such groups are range-partitioned here, processed in parallel and then recombined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.balance import find_hot_keys
from starforge.session import get_shuffle_partitions
from starforge.storage import materialize

# Ranges are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_RANGES_PER_TASK = 4


def add_row_number_and_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lag_cols: Sequence[str],
    hot_rows: int | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and a ``previous`` struct.

    ``previous`` holds the ``lag_cols`` of the preceding row and is null for a group's first row.
    ``order`` sorts ascending, nulls first, and must have no ties. ``df`` is read more than once, so it
    should be a scan or be materialized.
    """
    lag_struct = F.struct(*lag_cols)
    hot_keys = find_hot_keys(df, keys, hot_rows)
    if hot_keys is None:
        return _row_number_and_lag(df, keys, order, lag_struct)
    is_hot = F.struct(*keys) == F.col("_hot_key")
    regular_df, skewed_df = (
        df.join(F.broadcast(hot_keys), is_hot, how)
        for how in ("left_anti", "left_semi")
    )
    return _row_number_and_lag(regular_df, keys, order, lag_struct).unionByName(
        _row_number_and_lag_by_range(skewed_df, keys, order, lag_struct)
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_rows: int | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group. See :func:`add_row_number_and_lag`."""
    return add_row_number_and_lag(df, keys, order, order, hot_rows).drop("previous")


def _row_number_and_lag(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], lag_struct: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "previous": F.lag(lag_struct).over(window),
        }
    )


def _row_number_and_lag_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], lag_struct: Column
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both downstream plans the same ranges.
    partitioned = df.repartitionByRange(
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), *keys, *order
    )
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    range_keys = [*keys, "_range"]

    # One row per (hot key, range) pair, so the row count is a small multiple of the shuffle partition count.
    range_window = Window.partitionBy(*keys).orderBy("_range")
    range_offsets = (
        partitioned.groupBy(*range_keys)
        .agg(
            F.count("*").alias("_rows"),
            F.max_by(lag_struct, F.struct(*order)).alias("_last"),
        )
        .select(
            F.struct(*range_keys).alias("_piece"),
            (F.sum("_rows").over(range_window) - F.col("_rows")).alias("_rows_before"),
            F.lag("_last").over(range_window).alias("_row_before"),
        )
    )
    return (
        _row_number_and_lag(partitioned, range_keys, order, lag_struct)
        .join(F.broadcast(range_offsets), F.struct(*range_keys) == F.col("_piece"))
        .select(
            *df.columns,
            (F.col("position") + F.col("_rows_before")).alias("position"),
            F.coalesce("previous", "_row_before").alias("previous"),
        )
    )
