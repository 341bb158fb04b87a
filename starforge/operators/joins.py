"""Equi-joins from a large table with hot keys to a dimension or catalog of unknown size.

The lookup table never gets a join hint. Spark broadcasts it only if its size is below the session's
threshold; otherwise both sides are shuffled and adaptive query execution (AQE) splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import column
from starforge.operators.balance import fits_broadcast, find_hot_keys
from starforge.operators.merge import union_all
from starforge.operators.ranking import dedup_by_key
from starforge.session import get_shuffle_partitions

JoinKey = str | tuple[str | Column, str | Column]
"""A column name shared by both sides, or a ``(left_key, right_key)`` pair for ``rows`` and ``table``."""


def _resolve_join_keys(
    on: Sequence[JoinKey],
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the left and right join key expressions, keyed by the same temporary aliases."""
    key_pairs = {
        f"_key{index}": (key, key) if isinstance(key, str) else key
        for index, key in enumerate(on)
    }
    return tuple(
        {name: column(pair[side]) for name, pair in key_pairs.items()}
        for side in (0, 1)
    )


def _alias_keys(keys: dict[str, Column]) -> list[Column]:
    return [key.alias(name) for name, key in keys.items()]


def _prevent_shuffle_reuse(key: Column) -> Column:
    """Wrap the key in an equivalent expression so the join does not share a shuffle with an aggregation.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's output partitioning.
    """
    return F.when(key.isNotNull(), key)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[JoinKey],
    take: Sequence[str | Column] = (),
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to every matching ``table`` row, adding the ``take`` columns. Null and NaN keys never match."""
    left_keys, right_keys = _resolve_join_keys(on)
    right_df = table.select(
        *[_prevent_shuffle_reuse(key).alias(name) for name, key in right_keys.items()],
        *take,
    )
    join_condition = [
        _prevent_shuffle_reuse(key) == F.col(name) for name, key in left_keys.items()
    ]
    return rows.join(
        right_df.dropna(subset=list(right_keys)), join_condition, how
    ).drop(*right_keys)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[JoinKey],
    take: Sequence[str | Column],
    how: Literal["left", "inner"] = "left",
    *,
    many: bool = False,
    hot_rows: int | None = None,
) -> DataFrame:
    """Run :func:`lookup` on a fact table scan, salting hot keys if the join needs a shuffle.

    AQE measures skew in compressed bytes, so it underestimates keys whose rows are nearly identical.
    Here the skewed side of each hot key is salted, and the other side's rows for that key are replicated
    for every salt value. Set ``many`` if ``table`` has duplicate keys, so it is also checked for hot keys.
    """
    if fits_broadcast(table) or (fits_broadcast(rows) and not many):
        return lookup(rows, table, on, take, how)
    left_keys, right_keys = _resolve_join_keys(on)
    hot_keys_by_side = {
        "rows": find_hot_keys(
            rows.select(_alias_keys(left_keys)), list(left_keys), hot_rows
        )
    }
    if many:
        hot_keys_by_side["table"] = find_hot_keys(
            table.select(_alias_keys(right_keys)).dropna(), list(right_keys), hot_rows
        )
    tagged_keys = [
        keys.withColumn("_hot_side", F.lit(side))
        for side, keys in hot_keys_by_side.items()
        if keys is not None
    ]
    if not tagged_keys:
        return lookup(rows, table, on, take, how)

    # If a key is hot on both sides, salt `rows` and replicate `table`.
    hot_keys = (
        union_all(tagged_keys)
        .groupBy("_hot_key")
        .agg(F.min("_hot_side").alias("_hot_side"))
    )
    salted_rows = _add_salt(rows, left_keys, hot_keys, "rows")
    salted_table = _add_salt(table, right_keys, hot_keys, "table")
    joined = lookup(
        salted_rows,
        salted_table,
        [*on, "_salt"],
        [*take, F.lit(True).alias("_matched")],
        how,
    )
    # A replicated row always matches on some salt value, so drop its unmatched replicas.
    should_keep = F.col("_matched") | ~F.col("_hot_side").eqNullSafe("table")
    return joined.filter(should_keep).drop("_hot_key", "_hot_side", "_salt", "_matched")


def _add_salt(
    df: DataFrame, keys: dict[str, Column], hot_keys: DataFrame, side: str
) -> DataFrame:
    """Salt rows whose key is hot on this side, and replicate rows whose key is hot on the other.

    The salt hashes the first and last columns with the partition id. Unlike a row hash, it separates exact
    duplicates; unlike a random salt, it is deterministic on task retry.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salt = F.pmod(
        F.hash(column(df.columns[0]), column(df.columns[-1]), F.spark_partition_id()),
        F.lit(num_salts),
    )
    salts = (
        F.when(F.col("_hot_side").isNull(), F.array(F.lit(0)))
        .when(F.col("_hot_side") == side, F.array(salt))
        .otherwise(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    tagged = df.join(
        F.broadcast(hot_keys), F.struct(_alias_keys(keys)) == F.col("_hot_key"), "left"
    )
    return tagged.withColumn("_salt", F.explode(salts))


def has_hot_keys(table: DataFrame, on: Sequence[JoinKey]) -> bool:
    """Return whether :func:`salted_lookup` needs ``many`` for this table. Reuse the result for repeated lookups."""
    keys = _resolve_join_keys(on)[1]
    return (
        not fits_broadcast(table)
        and find_hot_keys(table.select(_alias_keys(keys)).dropna(), list(keys))
        is not None
    )


def deduplicate_by_join_key(
    table: DataFrame, on: Sequence[JoinKey], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the first ``table`` row by ``order`` for each join key, to prevent join fan-out."""
    return dedup_by_key(table, list(_resolve_join_keys(on)[1].values()), order)


def count_matches(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[JoinKey],
    count_col: str,
    *,
    salted: bool = False,
) -> DataFrame:
    """Add the number of matching ``table`` rows as ``count_col``. Aggregates before joining to avoid fan-out."""
    left_keys, right_keys = _resolve_join_keys(on)
    counts = table.groupBy(_alias_keys(right_keys)).agg(F.count("*").alias(count_col))
    join_fn = salted_lookup if salted else lookup
    return join_fn(
        rows, counts, [(key, name) for name, key in left_keys.items()], [count_col]
    ).fillna(0, [count_col])


def anti_join(
    rows: DataFrame, table: DataFrame, on: Sequence[JoinKey], *, salted: bool = False
) -> DataFrame:
    """Return the ``rows`` with no match in ``table``, including those with a null key."""
    if salted:
        return (
            count_matches(rows, table, on, "_matches", salted=True)
            .filter(F.col("_matches") == 0)
            .drop("_matches")
        )
    left_keys, right_keys = _resolve_join_keys(on)
    distinct_keys = table.select(_alias_keys(right_keys)).distinct()
    return lookup(
        rows,
        distinct_keys,
        [(key, name) for name, key in left_keys.items()],
        how="left_anti",
    )
