"""Queries that build the listening extract and its lookup tables in scratch space from landed CSV lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.listening import build_listening_tables, load_lookup_table
from starforge.operators.merge import union_all
from starforge.operators.ordering import add_row_number
from starforge.plans import listening
from starforge.plans.listening import (
    SESSION_ITEMS,
    SONG_LISTENERS,
    USER_SESSIONS,
    LookupTable,
)
from starforge.session import run_concurrently
from starforge.sinks.catalog import Database
from starforge.sinks.files import read_csv_quoted
from starforge.sources.delimited import drop_headers
from starforge.sources.tables import LOAD_ORDER, read_table
from starforge.storage import materialize, new_scratch_path


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_headers(read_table(spark, data_dir, "event_csv_lines"))


def _build_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.build_listening_extract(
        listening.parse_exports(_read_records(spark, data_dir))
    ).accepted


def _stored(spark: SparkSession, data_dir: str, table: LookupTable) -> DataFrame:
    database = Database.scratch(spark, "listening")
    extract = _build_extract(spark, data_dir)
    load_lookup_table(
        materialize(extract.select(LOAD_ORDER, *table.schema.names)), database, table
    )
    return database.scan(table.spec)


def listening_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extract and all three lookup tables, and return the extract as read back from its CSV files."""
    path = new_scratch_path(spark, "extract")
    build_listening_tables(
        _read_records(spark, data_dir), path, Database.scratch(spark, "listening")
    )
    return read_csv_quoted(spark, path, listening.EXTRACT_SCHEMA)


def session_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the lookup table of plays by session and item position."""
    return _stored(spark, data_dir, SESSION_ITEMS)


def user_sessions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user sessions lookup table and return it with each session's rows numbered in play order."""
    numbered = add_row_number(
        _stored(spark, data_dir, USER_SESSIONS),
        USER_SESSIONS.group_key,
        [USER_SESSIONS.row_key],
    )
    return numbered.withColumn("position", F.col("position").cast("int"))


def song_listeners_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the lookup table of listeners by song title."""
    return _stored(spark, data_dir, SONG_LISTENERS)


def listening_lookups(
    spark: SparkSession,
    data_dir: str,
    session_and_item: tuple[int, int] = (338, 4),
    user_and_session: tuple[int, int] = (10, 182),
    song: str = "Lanterns over Quelvora",
) -> DataFrame:
    """Run each of the three key lookups directly against the records, without building the tables."""
    key_filter = (
        SESSION_ITEMS.concerns(*session_and_item)
        | USER_SESSIONS.concerns(*user_and_session)
        | SONG_LISTENERS.concerns(song)
    )
    extract = materialize(_build_extract(spark, data_dir).filter(key_filter))
    lookups = {
        "session_item": lambda: listening.get_session_item(
            SESSION_ITEMS.rows(extract), *session_and_item
        ),
        "user_session": lambda: listening.get_session_playlist(
            USER_SESSIONS.rows(extract), *user_and_session
        ),
        "song_listeners": lambda: listening.get_song_listeners(
            SONG_LISTENERS.rows(extract), song
        ),
    }
    results = run_concurrently(spark, *lookups.values())
    return union_all(
        df.select(F.lit(name).alias("lookup"), "*")
        for name, df in zip(lookups, results)
    )


def listening_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three lookup tables and query each with the keys of all error events."""
    parsed = materialize(
        listening.parse_exports(
            _read_records(spark, data_dir), page=listening.PAGE_POSITION
        )
    )
    extract = listening.build_listening_extract(parsed).accepted
    database = Database.scratch(spark, "listening")
    database.create()
    run_concurrently(
        spark,
        *[
            partial(load_lookup_table, extract, database, table)
            for table in listening.LOOKUP_TABLES
        ],
    )

    error_events = parsed.filter(F.col("defect").isNull() & (F.col("page") == "Error"))
    lookups = {
        "session_item": (SESSION_ITEMS, SESSION_ITEMS.key),
        "user_session": (USER_SESSIONS, USER_SESSIONS.group_key),
        "song_listeners": (SONG_LISTENERS, SONG_LISTENERS.group_key),
    }
    results = union_all(
        table.find_all(
            database.scan(table.spec), error_events.select(*key_cols)
        ).withColumn("lookup", F.lit(name))
        for name, (table, key_cols) in lookups.items()
    )
    return results.select(
        "lookup",
        *USER_SESSIONS.key,
        "song",
        "artist",
        "length",
        "first_name",
        "last_name",
    )
