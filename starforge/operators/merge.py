"""Merge a batch into a keyed table, with the same result as applying its rows one at a time.

``order`` names the batch columns that define row order: ascending, nulls first, with no ties. The target
has one row per key. These functions only compute the result; :mod:`starforge.sinks` writes it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.ranking import dedup_by_key


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_new_keys(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target, using null-safe equality."""
    existing_keys = target.select([F.col(key).alias(f"_stored_{key}") for key in keys])
    return batch.join(
        existing_keys,
        [F.col(key).eqNullSafe(F.col(f"_stored_{key}")) for key in keys],
        "left_anti",
    )


def get_rows_to_insert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first batch row for each new key, projected to the target's columns."""
    return filter_new_keys(dedup_by_key(batch, keys, order), target, keys).select(
        target.columns
    )


def insert_ignore(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the target with the batch inserted, skipping rows whose key already exists."""
    return target.unionByName(get_rows_to_insert(target, batch, keys, order))


def upsert_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Upsert whole rows from the batch into the target, keeping the latest row for each key.

    ``order`` can be omitted if the batch has one row per key.
    """
    combined = union_all(
        [
            target.withColumn("_is_new", F.lit(False)),
            batch.withColumn("_is_new", F.lit(True)),
        ]
    )
    return dedup_by_key(
        combined, keys, [F.desc(name) for name in ("_is_new", *order)]
    ).select(target.columns)


def upsert_columns(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert the batch into the target, updating only ``update_cols`` for existing keys.

    Those columns take the key's latest batch values, including nulls; the others keep their first-seen
    values. Adds a ``change`` column set to ``inserted``, ``updated`` or ``unchanged``.
    """
    row = F.struct(*target.columns)
    sort_key = F.struct(*order)
    batch_by_key = batch.groupBy(*keys).agg(
        F.min_by(row, sort_key).alias("_first"),
        F.max_by(F.struct(*update_cols), sort_key).alias("_last"),
    )
    existing = F.col("_stored")
    first = F.col("_first")
    last = F.col("_last")
    joined = target.select(row.alias("_stored")).join(
        batch_by_key, [existing[key].eqNullSafe(F.col(key)) for key in keys], "full"
    )

    def merge_column(name: str):
        preferred, fallback = (
            (last, existing) if name in update_cols else (existing, first)
        )
        return (
            F.when(preferred.isNotNull(), preferred[name])
            .otherwise(fallback[name])
            .alias(name)
        )

    is_changed = last != F.struct(*[existing[name].alias(name) for name in update_cols])
    change_type = (
        F.when(existing.isNull(), "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged")
    )
    return joined.select(
        *map(merge_column, target.columns), change_type.alias("change")
    )
