"""Incrementally load new log files into the music star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.functions.times import WeekdayNumbering
from starforge.operators.joins import has_hot_keys
from starforge.plans import music
from starforge.schemas import DATE, LONG, schema_of
from starforge.session import run_concurrently
from starforge.sinks.files import rebalance
from starforge.sinks.loads import (
    AppendOnlyTable,
    PartitionOverwriteTable,
    SnapshotTable,
)
from starforge.sources.files import scan_text_files, stream_lines
from starforge.sources.json_records import split_rejected_records
from starforge.sources.music import parse_log_lines, parse_song_files
from starforge.sources.tables import LOAD_ORDER
from starforge.storage import cached, materialize
from starforge.streaming.runner import drain
from starforge.streaming.summaries import CURRENT_USERS, fold_users

STREAMED_SONGPLAYS = schema_of(schema_of(load_seq=LONG), schemas.HASHED_SONGPLAYS)


class StreamedStar:
    """Target tables for the log stream, stored under one directory that need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.songplays = AppendOnlyTable(
            spark, f"{folder}/songplays", STREAMED_SONGPLAYS
        )
        self.time = PartitionOverwriteTable(
            spark,
            f"{folder}/time",
            schema_of(schemas.TIME, start_month=DATE),
            "start_month",
        )
        self.users = SnapshotTable(spark, f"{folder}/users", CURRENT_USERS)
        self.rejected_plays = AppendOnlyTable(
            spark, f"{folder}/rejected_plays", schemas.REJECTED_EVENT
        )
        self.rejected_lines = AppendOnlyTable(
            spark, f"{folder}/rejected_lines", schemas.REJECTED_LINE
        )

    def load(
        self, events: DataFrame, catalog: DataFrame, is_catalog_skewed: bool, batch: int
    ) -> None:
        """Write one micro-batch of events, which should be cached. Reloading a batch ID overwrites its output."""
        plays, rejected = music.validate_hashable_plays(events)
        run_concurrently(
            self.spark,
            lambda: self.songplays.append(
                music.fact_plays_hashed(plays, catalog, is_catalog_skewed), batch
            ),
            lambda: self._add_times(
                music.with_hashed_key(plays).select("start_time"), batch
            ),
            lambda: fold_users(self.users, plays, batch),
            lambda: self.rejected_plays.append(rejected, batch),
        )

    def _add_times(self, start_times: DataFrame, batch: int) -> None:
        """Overwrite the time dimension's affected month partitions. Each is bounded at one row per second."""
        month = F.trunc(F.to_date("start_time"), "month")
        affected_months = {
            value
            for (value,) in start_times.select(month.cast("string"))
            .distinct()
            .collect()
        }
        all_start_times = start_times.union(
            self.time.read(batch, affected_months).select("start_time")
        ).distinct()
        time_rows = music.build_time_rows(
            all_start_times, WeekdayNumbering.SUNDAY_0
        ).withColumn("start_month", month)
        self.time.patch(rebalance(time_rows, ["start_month"]), load=batch)


def ingest_events(events: DataFrame, catalog: DataFrame, star: StreamedStar) -> None:
    """Load all available events from a typed stream, joining plays to a static catalog."""
    is_catalog_skewed = has_hot_keys(catalog, music.MatchRule.ROUNDED.keys())

    def process_batch(plays: DataFrame, batch: int) -> None:
        with cached(plays):
            star.load(plays, catalog, is_catalog_skewed, batch)

    drain(music.filter_plays(events), star.folder, process_batch)


def ingest_events_from_files(
    spark: SparkSession, song_folder: str, log_folder: str, star_folder: str
) -> None:
    """Load the JSON log files not processed by a previous run, then stop."""
    star = StreamedStar(spark, star_folder)
    catalog = materialize(
        split_rejected_records(
            parse_song_files(scan_text_files(spark, song_folder, name="*.json"))
        ).accepted
    )
    is_catalog_skewed = has_hot_keys(catalog, music.MatchRule.ROUNDED.keys())

    def process_batch(parsed: DataFrame, batch: int) -> None:
        with cached(parsed):
            events, rejected = split_rejected_records(parsed)
            star.rejected_lines.append(rejected, batch)
            star.load(
                events.withColumn(LOAD_ORDER, F.lit(None).cast(LONG)),
                catalog,
                is_catalog_skewed,
                batch,
            )

    drain(
        parse_log_lines(stream_lines(spark, log_folder, "*.json")),
        star_folder,
        process_batch,
    )
