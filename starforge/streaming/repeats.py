"""Deduplicate redelivered records, regardless of how late they arrive.

Each micro-batch is checked against the target table, reading only the affected partitions.
Without a watermark, a state store would have to keep the full history on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.times import millis_to_date, sas_date
from starforge.operators.cleaning import require_values
from starforge.operators.joins import lookup
from starforge.operators.merge import filter_new_keys
from starforge.schemas import DATE, EVENT, LONG, TEXT, schema_of
from starforge.sinks.loads import AppendOnlyTable, SnapshotTable
from starforge.storage import materialize, release
from starforge.streaming.runner import drain

DAILY_ARRIVALS = schema_of(arr_date=DATE, port_code=TEXT, arrivals=LONG)


def append_unseen(
    table: AppendOnlyTable, rows: DataFrame, batch: int, telling: Sequence[str] = ()
) -> DataFrame:
    """Append the distinct rows not already in a time-partitioned table, and return them.

    Duplicates are matched on all columns. For wide rows, pass a few selective columns as ``telling``:
    existing rows are then prefiltered on a hash of those columns before the full comparison.
    """
    new_rows, scratch_frames = rows.distinct(), []
    if table.loads(before=batch):
        partition_col = F.col(table.partition_by).cast("string")
        partitions = [
            value for (value,) in rows.select(partition_col).distinct().collect()
        ]
        existing_rows = table.read(before=batch).filter(
            partition_col.isin(partitions)
            | (partition_col.isNull() & F.lit(None in partitions))
        )
        if telling:
            key_hash = F.xxhash64(*telling)
            matching_hashes = materialize(
                existing_rows.select(key_hash.alias("mark"))
                .distinct()
                .intersect(rows.select(key_hash).distinct())
            )
            existing_rows = lookup(
                existing_rows, matching_hashes, [(key_hash, "mark")], how="left_semi"
            )
            scratch_frames.append(matching_hashes)
        new_rows = filter_new_keys(new_rows, existing_rows, rows.columns)
    appended_rows = table.append(new_rows, batch)
    release(*scratch_frames)
    return appended_rows


def maintain_distinct_events(events: DataFrame, path: str) -> AppendOnlyTable:
    """Deduplicate events across source files and append them to a table partitioned by ``event_month``."""
    rows = events.select(
        *EVENT.names, F.trunc(millis_to_date(F.col("ts")), "month").alias("event_month")
    )
    table = AppendOnlyTable(events.sparkSession, path, rows.schema, "event_month")
    drain(
        rows,
        path,
        partial(append_unseen, table, telling=["ts", "session_id", "item_in_session"]),
    )
    return table


def maintain_daily_arrivals(arrivals: DataFrame, folder: str) -> SnapshotTable:
    """Maintain an exact count of distinct arrival records per day and port."""
    spark = arrivals.sparkSession
    arrival_date = sas_date(F.col("arrdate"))
    keys = arrivals.select(
        "cicid",
        arrival_date.alias("arr_date"),
        F.col("i94port").alias("port_code"),
        F.trunc(arrival_date, "month").alias("arr_month"),
    )
    seen_records = AppendOnlyTable(
        spark, f"{folder}/seen_records", keys.schema, "arr_month"
    )
    summary = SnapshotTable(spark, f"{folder}/daily_arrivals", DAILY_ARRIVALS)

    def process_batch(rows: DataFrame, batch: int) -> None:
        new_arrivals = append_unseen(seen_records, rows, batch).select(
            "arr_date", "port_code", F.lit(1).alias("arrivals")
        )
        combined = summary.read(before=batch).unionByName(new_arrivals)
        summary.replace(
            combined.groupBy("arr_date", "port_code").agg(
                F.sum("arrivals").alias("arrivals")
            ),
            batch,
        )

    drain(require_values(keys, ["cicid", "arr_date"]).accepted, folder, process_batch)
    return summary
