"""Incrementally group plays into listening sessions (spells), which late-arriving plays can extend or merge."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.times import floor_millis, millis_to_timestamp
from starforge.plans.music import filter_plays
from starforge.schemas import DATE, LONG, TIMESTAMP, schema_of
from starforge.sinks.loads import PartitionOverwriteTable
from starforge.storage import cached
from starforge.streaming.runner import drain

SESSION_GAP = timedelta(minutes=30)
SPELLS = schema_of(
    user_id=LONG, first_play=TIMESTAMP, last_play=TIMESTAMP, plays=LONG, end_week=DATE
)


def aggregate_play_spans(plays: DataFrame, pause: timedelta) -> DataFrame:
    """Pre-aggregate each user's plays into tumbling windows of length ``pause``, within which a session cannot split."""
    time_bucket = floor_millis(F.col("ts"), pause // timedelta(milliseconds=1)).alias(
        "slot"
    )
    spans = plays.groupBy("user_id", time_bucket).agg(
        millis_to_timestamp(F.min("ts")).alias("first_play"),
        millis_to_timestamp(F.max("ts")).alias("last_play"),
        F.count("*").alias("plays"),
    )
    return spans.filter(F.col("slot").isNotNull()).drop("slot")


def merge_spans(spans: DataFrame, pause: timedelta) -> DataFrame:
    """Merge each user's spans into sessions when they overlap or are at most ``pause`` apart.

    Each user has at most one new span and one stored session per time bucket, so elapsed time bounds the window size.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_play", "last_play")
    session_cutoff = F.max("last_play").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(pause)
    with_boundaries = spans.withColumn("breaks", F.col("first_play") > session_cutoff)
    with_session_ids = with_boundaries.withColumn(
        "spell", F.count_if("breaks").over(user_window)
    )
    sessions = with_session_ids.groupBy("user_id", "spell").agg(
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.sum("plays").alias("plays"),
    )
    return sessions.drop("spell")


def _date_sort_key(day: str) -> list[int]:
    """Return ``[year, month, day]`` as integers, since extreme years are signed and do not sort lexicographically."""
    return [int(part) for part in day.rsplit("-", 2)]


def fold_spells(
    table: PartitionOverwriteTable,
    plays: DataFrame,
    batch: int,
    pause: timedelta = SESSION_GAP,
) -> None:
    """Merge a batch of plays into the stored sessions. Week partitions too old to be affected are not rewritten."""
    with cached(aggregate_play_spans(plays, pause)) as spans:
        earliest_week = spans.agg(
            F.trunc(F.min("first_play") - F.lit(pause), "week").cast("string")
        ).first()[0]
        if earliest_week is None:
            return
        affected_weeks = [
            week
            for week in table.partitions(before=batch)
            if _date_sort_key(week) >= _date_sort_key(earliest_week)
        ]
        existing_sessions = (
            table.read(before=batch)
            .filter(F.col("end_week") >= earliest_week)
            .drop("end_week")
        )
        sessions = merge_spans(existing_sessions.unionByName(spans), pause)
        table.patch(
            sessions.withColumn("end_week", F.trunc("last_play", "week")),
            affected_weeks,
            batch,
        )


def maintain_spells(
    events: DataFrame, path: str, pause: timedelta = SESSION_GAP
) -> PartitionOverwriteTable:
    """Maintain a table of each user's listening sessions, including open ones, partitioned by ``end_week``."""
    table = PartitionOverwriteTable(events.sparkSession, path, SPELLS, "end_week")
    drain(
        filter_plays(events, "user_id", "ts").select("user_id", "ts"),
        path,
        partial(fold_spells, table, pause=pause),
    )
    return table
