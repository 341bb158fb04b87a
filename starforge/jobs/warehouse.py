"""Load the music star schema into catalog tables via staging. Plays join to songs on title and artist.

Loads are not idempotent: each one appends to all five star schema tables, so load each batch of files only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge import schemas
from starforge.functions.times import WeekdayNumbering
from starforge.jobs.report import Report, report_metrics
from starforge.jobs.staging import (
    STAGING_EVENTS,
    STAGING_SONGS,
    get_rejects_spec,
    stage_music,
)
from starforge.operators.keys import add_sequential_key
from starforge.plans import music
from starforge.session import run_concurrently
from starforge.sinks.catalog import Database, TableSpec
from starforge.sources.music import scan_delivery

SONGPLAYS = TableSpec(
    "songplays",
    schemas.SONGPLAYS,
    cluster_by=["song_id"],
    sort_by=["start_time", "session_id"],
)
USERS = TableSpec("users", schemas.USERS)
SONGS = TableSpec("songs", schemas.SONGS)
ARTISTS = TableSpec("artists", schemas.ARTISTS)
TIME = TableSpec("time", schemas.TIME)
TABLES = (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

REJECTED_PLAYS = TableSpec("songplays_rejects", schemas.REJECTED_EVENT)


def reset_music_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Drop the rejects tables, then drop and recreate the staging and star schema tables, deleting their data."""
    target = Database(spark, database, location)
    target.drop(
        get_rejects_spec(STAGING_EVENTS),
        get_rejects_spec(STAGING_SONGS),
        REJECTED_PLAYS,
    )
    target.reset(*TABLES)


def load_music_warehouse(
    log_lines: DataFrame, song_files: DataFrame, database: Database
) -> Report:
    """Stage a batch and append it to the star schema. Fact surrogate keys start at 0 and are gapless across loads."""
    database.create(*TABLES, REJECTED_PLAYS)
    events, catalog = stage_music(log_lines, song_files, database)
    plays = music.validate_artist_events(events)

    def load_fact_and_time() -> DataFrame:
        matched_plays = music.fact_plays_matched(plays.accepted, catalog).select(
            SONGPLAYS.schema.names[1:]
        )
        # Keys are gapless, so the next key equals the row count, which is read from the file footers.
        fact = add_sequential_key(
            matched_plays, "songplay_id", start=database.read(SONGPLAYS).count()
        )
        run_concurrently(
            database.spark,
            lambda: database.append(SONGPLAYS, fact.select(SONGPLAYS.schema.names)),
            lambda: database.append(
                TIME, music.build_time_rows(fact, WeekdayNumbering.SUNDAY_0)
            ),
        )
        return fact

    fact, *_ = run_concurrently(
        database.spark,
        load_fact_and_time,
        lambda: database.append(REJECTED_PLAYS, plays.rejected),
        lambda: database.append(USERS, music.get_distinct_users(events)),
        lambda: database.append(SONGS, music.get_distinct_songs(catalog)),
        lambda: database.append(ARTISTS, music.get_distinct_artists(catalog)),
    )
    return report_metrics(
        "music warehouse",
        songplays=fact,
        rejected_plays=plays.rejected,
        rejected_log_lines=database.read(get_rejects_spec(STAGING_EVENTS)),
        rejected_song_lines=database.read(get_rejects_spec(STAGING_SONGS)),
    )


def load_music_warehouse_from_files(
    spark: SparkSession, input_folder: str, database: str
) -> Report:
    """Stage all song and log files in a batch and append them to the warehouse's star schema."""
    return load_music_warehouse(
        *scan_delivery(spark, input_folder), Database(spark, database)
    )
