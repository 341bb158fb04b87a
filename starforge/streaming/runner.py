"""Write streams to tables, stopping once all available input is processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starforge.operators.merge import upsert_rows
from starforge.sinks.loads import SnapshotTable


def drain(
    stream: DataFrame,
    folder: str,
    load: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``load`` with each available micro-batch and its batch ID, then stop.

    The checkpoint is stored in ``folder``, next to the target tables. A restart may replay the last batch,
    so ``load`` must be idempotent: read the table state from before that batch ID and write under that ID.
    """
    writer = (
        stream.writeStream.foreachBatch(load)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{folder}/_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_aggregate(
    aggregate: DataFrame, path: str, keys: Sequence[str]
) -> SnapshotTable:
    """Keep a table in sync with a streaming aggregate by upserting each micro-batch's updated groups."""
    table = SnapshotTable(aggregate.sparkSession, path, aggregate.schema)

    def upsert_batch(updates: DataFrame, batch: int) -> None:
        table.replace(upsert_rows(table.read(before=batch), updates, keys), batch)

    drain(aggregate, path, upsert_batch, "update")
    return table
