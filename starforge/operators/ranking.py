"""Top-k selection, globally or per group, and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    frame: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    k: int,
    position: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in column ``position``.

    Spark plans this filter as a ``WindowGroupLimit`` on both sides of the shuffle (for ``k`` up to
    1000). Each task emits at most ``k`` rows per group, so no single task receives an entire skewed group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn(position, rank).filter(F.col(position) <= k)


def dedup_by_key(
    frame: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row for each key by ``order``, which should have no ties. Null keys compare equal."""
    return top_per_group(frame, keys, order, 1, "_rank").drop("_rank")


def get_top_k(frame: DataFrame, order: Sequence[str | Column], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order`` with a leading ``position`` column. Only those rows are windowed."""
    return (
        frame.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")
    )
