"""What replacing one table by another would add, remove or change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import column

CHANGES = ("added", "removed", "changed", "equal")


def compare_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key of two tables: its ``change``, its ``changed_columns``, and every value as ``old_`` and ``new_``.

    The tables have the same columns and a row per key. Null equals only null and NaN only NaN, in keys as well.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(
            f"The tables have different columns: {old.columns} and {new.columns}"
        )
    values = [name for name in old.columns if name not in keys]
    before, after = F.col("old"), F.col("new")
    row = F.struct(*map(column, old.columns))
    same_key = [before[key].eqNullSafe(after[key]) for key in keys]
    both = old.select(row.alias("old")).join(
        new.select(row.alias("new")), same_key, "full"
    )

    differing = F.concat_ws(
        ",", *[F.when(~before[name].eqNullSafe(after[name]), name) for name in values]
    )
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(differing != "", "changed")
    )
    return both.select(
        *[F.coalesce(before[key], after[key]).alias(key) for key in keys],
        change.otherwise("equal").alias("change"),
        F.when(change == "changed", differing).alias("changed_columns"),
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for name in values
            for side in ("old", "new")
        ],
    )


def count_changes(compared: DataFrame) -> dict[str, int]:
    """How many keys of :func:`compare_tables` have each kind of change."""
    return dict.fromkeys(CHANGES, 0) | dict(
        compared.groupBy("change").count().collect()
    )
