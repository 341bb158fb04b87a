"""Running aggregates over the event stream. Each stores one row per hour, file or user rather than raw events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.missing import sum_non_missing
from starforge.functions.times import (
    file_date,
    millis_to_date,
    millis_to_hour,
    millis_to_timestamp,
)
from starforge.plans.music import EVENT_ORDER, filter_plays, is_play
from starforge.schemas import LONG, TIMESTAMP, USERS, schema_of
from starforge.sinks.loads import SnapshotTable
from starforge.streaming.runner import drain, maintain_aggregate

_EVENT_ORDER_SCHEMA = schema_of(ts=LONG, load_seq=LONG)

CURRENT_USERS = schema_of(
    USERS,
    last_seen=TIMESTAMP,
    plays=LONG,
    first_play=_EVENT_ORDER_SCHEMA,
    last_play=_EVENT_ORDER_SCHEMA,
)
"""``first_play`` and ``last_play`` track event order so that a late-arriving play cannot overwrite newer values."""


def maintain_hourly_plays(events: DataFrame, path: str) -> SnapshotTable:
    """Maintain play counts and listening time by event-time hour and level."""
    hourly_groups = filter_plays(events, "ts").groupBy(
        millis_to_hour(F.col("ts")).alias("hour_start"), "level"
    )
    summary = hourly_groups.agg(
        F.count("*").alias("plays"), sum_non_missing(F.col("length")).alias("seconds")
    )
    return maintain_aggregate(summary, path, ["hour_start", "level"])


def maintain_file_audit(events: DataFrame, path: str) -> SnapshotTable:
    """Maintain counts of invalid plays and late events per log file. A failed audit does not stop the stream."""
    ts = F.col("ts")
    invalid_play_count = F.count_if(
        is_play()
        & (ts.isNull() | F.col("user_id").isNull() | F.col("session_id").isNull())
    )
    audit = events.groupBy("source_file").agg(
        F.count("*").alias("events"),
        F.count_if(is_play()).alias("plays"),
        invalid_play_count.alias("bad_plays"),
        F.count_if(millis_to_date(ts) < file_date(F.col("source_file"))).alias(
            "late_events"
        ),
        millis_to_timestamp(F.min(ts)).alias("oldest"),
        millis_to_timestamp(F.max(ts)).alias("newest"),
        (invalid_play_count == 0).alias("passed"),
    )
    return maintain_aggregate(audit, path, ["source_file"])


def fold_users(users: SnapshotTable, plays: DataFrame, batch: int) -> None:
    """Merge a batch of plays into a ``CURRENT_USERS`` table, taking names from the earliest play and level from the latest."""
    event_order = F.struct(*EVENT_ORDER)
    profile_columns = ["first_name", "last_name", "gender"]
    updates = plays.select(
        *USERS.names,
        F.lit(1).alias("plays"),
        event_order.alias("first_play"),
        event_order.alias("last_play"),
    )
    merged = (
        users.read(before=batch)
        .drop("last_seen")
        .unionByName(updates)
        .groupBy("user_id")
        .agg(
            F.min(F.struct("first_play", *profile_columns)).alias("first"),
            F.max(F.struct("last_play", "level")).alias("last"),
            F.sum("plays").alias("plays"),
        )
    )
    last_seen = millis_to_timestamp(F.col("last.last_play.ts")).alias("last_seen")
    users.replace(
        merged.select("user_id", "first.*", "last.*", "plays", last_seen), batch
    )


def maintain_user_levels(events: DataFrame, path: str) -> SnapshotTable:
    """Maintain one current row per user. All state lives in the table, so it is not limited by state store capacity."""
    users = SnapshotTable(events.sparkSession, path, CURRENT_USERS)
    drain(
        filter_plays(events, "user_id", "ts").select(*USERS.names, *EVENT_ORDER),
        path,
        partial(fold_users, users),
    )
    return users
