"""Surrogate key generation, and dimensions that map natural keys to surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import salted_lookup
from starforge.operators.merge import filter_new_keys
from starforge.session import create_local_dataframe
from starforge.storage import materialize

# monotonically_increasing_id stores the row index in this many low bits, and the partition id above them.
_ROW_BITS = 33


def add_sequential_key(
    df: DataFrame, key_col: str, order: Sequence[str | Column] = (), start: int = 1
) -> DataFrame:
    """Add a gapless sequential key beginning at ``start``, following ``order`` if given.

    Rows are numbered within each partition, then offset by the sizes of the preceding partitions. Only one
    count per partition is collected and broadcast, and the rows are not shuffled unless ``order`` is given.
    """
    ordered = df.orderBy(*order) if order else df
    numbered = materialize(add_unique_key(ordered, key_col))
    if len(numbered.inputFiles()) == 1:
        # A single file comes from a single partition, so no per-partition offsets are needed.
        return numbered.withColumn(key_col, F.col(key_col) % (1 << _ROW_BITS) + start)
    partition_id = F.shiftright(key_col, _ROW_BITS)
    partition_sizes = dict(sorted(numbered.groupBy(partition_id).count().collect()))
    start_keys = accumulate(partition_sizes.values(), initial=start)
    offsets = [
        (index, start_key - (index << _ROW_BITS))
        for index, start_key in zip(partition_sizes, start_keys)
    ]
    offsets_df = F.broadcast(
        create_local_dataframe(df.sparkSession, offsets, "_task long, _shift long")
    )
    with_offsets = numbered.join(offsets_df, partition_id == F.col("_task"))
    return with_offsets.withColumn(key_col, F.col(key_col) + F.col("_shift")).drop(
        "_task", "_shift"
    )


def add_unique_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a unique, non-consecutive 64-bit key without a shuffle or an extra pass.

    The values are non-deterministic across evaluations, so add the key last, after any shuffle, and
    materialize the result before reusing it.
    """
    return df.withColumn(key_col, F.monotonically_increasing_id())


def collision_free_hash(values: DataFrame) -> Column:
    """Return a 64-bit hash expression over the columns of ``values`` that has no collisions among its rows.

    The rows must be distinct and contain no nulls. Any DataFrame with those columns can then replace them
    with a numeric key without a join. ``values`` is read once for each seed tried.
    """
    for seed in count():
        hash_key = F.xxhash64(F.lit(seed), *values.columns)
        if values.groupBy(hash_key).count().filter(F.col("count") > 1).isEmpty():
            return hash_key


def get_next_key(existing: DataFrame, key_col: str, start: int = 1) -> int:
    """Return the maximum existing key plus one, or ``start`` for an empty table."""
    max_key = existing.agg(F.max(key_col)).first()[0]
    return start if max_key is None else max_key + 1


def build_value_dimension(
    df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Assign surrogate keys to the distinct ``natural_key`` values, including null, in ascending order.

    If an ``existing`` dimension is given, return only the new values, numbered after its maximum key.
    """
    values = df.select(natural_key).distinct()
    if existing is None:
        return add_sequential_key(values, surrogate_key, [natural_key])
    return add_sequential_key(
        filter_new_keys(values, existing, [natural_key]),
        surrogate_key,
        [natural_key],
        get_next_key(existing, surrogate_key),
    )


def replace_with_surrogate_key(
    fact: DataFrame, dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Replace a natural key with the dimension's surrogate key. Null or unmatched keys map to null."""
    return salted_lookup(fact, dimension, [natural_key], [surrogate_key]).drop(
        natural_key
    )
