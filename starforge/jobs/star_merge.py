"""Incremental loads of the music star schema: dimensions are merged by key, and each play adds one fact row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starforge import schemas
from starforge.functions.times import WeekdayNumbering
from starforge.jobs.report import Report, report_metrics
from starforge.jobs.staging import parse_music_batch
from starforge.plans import music
from starforge.reports import music_star
from starforge.session import run_concurrently
from starforge.sinks.loads import AppendOnlyTable, SnapshotTable
from starforge.sinks.merges import append_with_keys, insert_new_keys, upsert_into
from starforge.sources.files import scan_lines, scan_text_files

RECORD_ORDER = ("source_file", "line_no")
PLAY_ORDER = (
    "ts",
    "session_id",
    "item_in_session",
    "level",
    "first_name",
    "last_name",
    "gender",
)


class MusicStar:
    """The five tables of the music star schema, stored in one folder that need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.songplays = AppendOnlyTable(
            spark, f"{folder}/songplays", schemas.SONGPLAYS
        )
        self.users = SnapshotTable(spark, f"{folder}/users", schemas.USERS)
        self.songs = AppendOnlyTable(spark, f"{folder}/songs", schemas.SONGS)
        self.artists = AppendOnlyTable(spark, f"{folder}/artists", schemas.ARTISTS)
        self.time = AppendOnlyTable(spark, f"{folder}/time", schemas.TIME)

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables as DataFrames, keyed by name."""
        return {name: table.read() for name, table in vars(self).items()}


def merge_music_batch(
    log_lines: DataFrame,
    song_files: DataFrame,
    star: MusicStar,
    load: int | None = None,
) -> Report:
    """Merge one batch into the star schema.

    Dimension merges are idempotent and fact rows are appended last, atomically, so referential integrity
    always holds and an interrupted load is safe to retry. Passing a batch id as ``load`` also makes a
    completed load safe to rerun: it is skipped.
    """
    if load in star.songplays.loads():
        return {}
    events, songs = parse_music_batch(log_lines, song_files)
    records = music.validate_catalog_ids(songs.accepted)
    plays = music.validate_keyed_plays(events.accepted)
    appended = merge_records(plays.accepted, records.accepted, star, load)
    return report_metrics(
        "music merge",
        song_files=song_files.select("source_file"),
        log_files=events.accepted.select("source_file")
        .union(events.rejected.select("source_file"))
        .distinct(),
        rejected_lines=events.rejected.unionByName(songs.rejected),
        rejected_songs=records.rejected,
        rejected_plays=plays.rejected,
        songplays=appended,
    )


def merge_records(
    plays: DataFrame,
    records: DataFrame,
    star: MusicStar,
    load: int | None = None,
    play_order: Sequence[str] = PLAY_ORDER,
    record_order: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Merge plays and catalog records with validated keys into the star schema and return the new fact rows."""

    def merge_catalog() -> None:
        # Insert artists first so that a stored song never references a missing artist.
        insert_new_keys(
            star.artists,
            music.rename_artist_columns(records),
            ["artist_id"],
            record_order,
        )
        insert_new_keys(star.songs, records, ["song_id"], record_order)

    run_concurrently(
        plays.sparkSession,
        merge_catalog,
        lambda: star.time.append(
            music.filter_new_times(
                music.build_dim_time(plays, WeekdayNumbering.MONDAY_0), star.time.read()
            )
        ),
        lambda: upsert_into(star.users, plays, ["user_id"], ["level"], play_order),
    )
    fact = music.build_fact_plays_lookup(
        plays, music.join_artist_names(star.songs.read(), star.artists.read())
    )
    return append_with_keys(
        star.songplays,
        fact.select(schemas.SONGPLAYS.names[1:]),
        "songplay_id",
        load=load,
    )


def merge_music_batch_from_files(
    spark: SparkSession,
    song_folder: str,
    log_folder: str,
    star_folder: str,
    load: int | None = None,
) -> Report:
    """Merge all JSON files under the song and log folders into a new or existing star schema."""
    log_lines = scan_lines(spark, log_folder, name="*.json")
    song_files = scan_text_files(spark, song_folder, name="*.json")
    return merge_music_batch(log_lines, song_files, MusicStar(spark, star_folder), load)


def report_on_music_star(
    spark: SparkSession, star_folder: str, top: int | None = None
) -> DataFrame:
    """Report monthly song plays, or the ``top`` songs of all time, from an existing star schema."""
    tables = MusicStar(spark, star_folder).tables()
    return (
        music_star.top_songs(tables, top) if top else music_star.monthly_songs(tables)
    )
