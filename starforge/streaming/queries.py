"""Streaming queries that process all available data in a landed table and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.tables import read_table, stream_table
from starforge.storage import new_scratch_path
from starforge.streaming import ingest, repeats, spells, summaries


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "activity_log")


def music_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load streamed plays into the music star schema exactly once and return the fact table."""
    star = ingest.StreamedStar(spark, new_scratch_path(spark, "star"))
    ingest.ingest_events(
        _events(spark, data_dir), read_table(spark, data_dir, "song_catalog"), star
    )
    return star.songplays.read()


def stream_user_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each user. Late-arriving plays never overwrite a newer level."""
    users = summaries.maintain_user_levels(
        _events(spark, data_dir), new_scratch_path(spark, "users")
    )
    return users.read().drop("first_play", "last_play")


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate play counts and listening time by hour and level."""
    return summaries.maintain_hourly_plays(
        _events(spark, data_dir), new_scratch_path(spark, "hourly")
    ).read()


def stream_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each incoming log file for missing keys and late events."""
    return summaries.maintain_file_audit(
        _events(spark, data_dir), new_scratch_path(spark, "audit")
    ).read()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the event stream."""
    events = repeats.maintain_distinct_events(
        _events(spark, data_dir), new_scratch_path(spark, "events")
    )
    return events.read().drop("event_month")


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays, starting a new session after a gap of more than 30 minutes."""
    return (
        spells.maintain_spells(
            _events(spark, data_dir), new_scratch_path(spark, "spells")
        )
        .read()
        .drop("end_week")
    )


def stream_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily arrivals per port, deduplicating redelivered records."""
    arrivals = stream_table(spark, data_dir, "arrivals")
    return repeats.maintain_daily_arrivals(
        arrivals, new_scratch_path(spark, "arrivals")
    ).read()
