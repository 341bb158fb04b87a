"""Atomic keyed inserts and upserts. A failure leaves the table either unchanged or fully loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starforge.operators.keys import get_next_key, add_sequential_key
from starforge.operators.merge import get_rows_to_insert, upsert_columns
from starforge.sinks.loads import AppendOnlyTable, SnapshotTable


def insert_new_keys(
    table: AppendOnlyTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Insert the first batch row for each new key and return the inserted rows. Existing data is not rewritten."""
    return table.append(get_rows_to_insert(table.read(), batch_df, keys, order_by))


def upsert_into(
    table: SnapshotTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Insert rows with new keys and update ``update_cols`` for existing keys.

    If the table has a ``change`` column, it records the action this merge applied to each row.
    """
    table.replace(
        upsert_columns(
            table.read().drop("change"), batch_df, keys, update_cols, order_by
        )
    )


def append_with_keys(
    table: AppendOnlyTable,
    batch_df: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
    load: int | None = None,
) -> DataFrame:
    """Append and return all batch rows, with a gapless surrogate ``key`` that continues the existing sequence."""
    return table.append(
        add_sequential_key(batch_df, key, order_by, get_next_key(table.read(), key)),
        load,
    )
