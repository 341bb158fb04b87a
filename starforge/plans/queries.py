"""Queries that build individual fact and dimension tables from the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.times import (
    WeekdayNumbering,
    datetime_text,
    epoch_seconds_text,
    weekday_number,
)
from starforge.operators.cleaning import nans_to_null
from starforge.operators.joins import lookup
from starforge.operators.merge import upsert_columns, upsert_rows
from starforge.operators.profile import drop_sparse_columns
from starforge.operators.ranking import get_top_k
from starforge.plans import arrivals, music
from starforge.schemas import SONGPLAYS, USERS
from starforge.session import create_local_dataframe
from starforge.sources.tables import LOAD_ORDER, read_table, read_tables
from starforge.storage import materialize

_FACT_COLUMNS = [LOAD_ORDER, *SONGPLAYS.names[1:]]


def songs_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct song records in the catalog."""
    return music.get_distinct_songs(read_table(spark, data_dir, "song_catalog"))


def artists_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first catalog record for each artist, with NaNs replaced by nulls."""
    return nans_to_null(
        music.deduplicate_artists(read_table(spark, data_dir, "song_catalog"))
    )


def artists_rounded_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct artist records with whole-number coordinates, as in the scheduled load."""
    return music.get_distinct_artists(
        music.cast_to_whole_numbers(read_table(spark, data_dir, "song_catalog"))
    )


def users_distinct_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct user records across all events, flagging those that appear in a play event."""
    events = read_table(spark, data_dir, "activity_log").filter(
        F.col("user_id").isNotNull()
    )
    return events.groupBy(USERS.names).agg(
        (F.count_if(music.is_play()) > 0).alias("from_play")
    )


def users_current_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert plays into an empty user dimension, keeping each user's earliest name and gender and latest level."""
    plays = music.filter_plays(read_table(spark, data_dir, "activity_log"), "user_id")
    empty_users = create_local_dataframe(spark, [], USERS)
    return upsert_columns(
        empty_users, plays, ["user_id"], ["level"], music.EVENT_ORDER
    ).drop("change")


def songs_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the catalog into the stored songs, replacing entire rows."""
    stored_songs, catalog = read_tables(spark, data_dir, "stored_songs", "song_catalog")
    return upsert_rows(
        stored_songs,
        music.validate_catalog_ids(catalog).accepted,
        ["song_id"],
        music.CATALOG_ORDER,
    )


def songs_with_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table used to match plays: deduplicated songs joined to their artist names."""
    return music.build_song_lookup(read_table(spark, data_dir, "song_catalog"))


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct play timestamps with their date parts and all three weekday numberings."""
    dim_time = music.build_dim_time(
        music.filter_plays(read_table(spark, data_dir, "activity_log")),
        WeekdayNumbering.MONDAY_0,
    )
    numberings = {
        "weekday_sun0": WeekdayNumbering.SUNDAY_0,
        "weekday_sun1": WeekdayNumbering.SUNDAY_1,
    }
    return dim_time.withColumns(
        {
            name: weekday_number(F.col("start_time"), numbering)
            for name, numbering in numberings.items()
        }
    )


def play_local_time_text(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Format each play's timestamp as epoch seconds and as local time in ``zone``."""
    plays = music.filter_plays(read_table(spark, data_dir, "activity_log"))
    ts = F.col("ts")
    return plays.select(
        LOAD_ORDER,
        epoch_seconds_text(ts).alias("epoch_text"),
        datetime_text(ts, zone).alias("local_text"),
    )


def fact_plays_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed star schema's fact table from staged events: one row per play, with ids for exact matches."""
    events, catalog = read_tables(spark, data_dir, "activity_log", "song_catalog")
    plays = music.validate_keyed_plays(events).accepted
    return music.build_fact_plays_lookup(
        plays, music.build_song_lookup(catalog)
    ).select(_FACT_COLUMNS)


def fact_plays_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse fact table from staged events: one row per match on title and artist."""
    events, catalog = read_tables(spark, data_dir, "activity_log", "song_catalog")
    return music.fact_plays_matched(
        music.validate_artist_events(events).accepted, catalog
    ).select(_FACT_COLUMNS)


def fact_plays_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data lake fact table from staged events: one row per match on title only."""
    events, catalog = read_tables(spark, data_dir, "activity_log", "song_catalog")
    return music.build_fact_plays_by_title(music.filter_plays(events), catalog).select(
        _FACT_COLUMNS
    )


def fact_plays_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scheduled load's hash-keyed fact table from staged events, matching lengths in whole seconds."""
    events, catalog = read_tables(spark, data_dir, "activity_log", "song_catalog")
    return music.fact_plays_hashed(
        music.validate_hashable_plays(events).accepted, catalog
    ).select(LOAD_ORDER, *SONGPLAYS.names)


def resolved_plays_preview(
    spark: SparkSession, data_dir: str, rows: int = 50
) -> DataFrame:
    """Return the earliest plays resolved to a song or artist, for spot-checking a new load."""
    events, catalog = read_tables(spark, data_dir, "activity_log", "song_catalog")
    fact = music.build_fact_plays_lookup(
        music.filter_plays(events, "ts"), music.build_song_lookup(catalog)
    )
    earliest = get_top_k(music.filter_resolved(fact), music.EVENT_ORDER, rows)
    return earliest.select(
        "position",
        LOAD_ORDER,
        "start_time",
        "user_id",
        "level",
        *music.SONG_ID_COLUMNS,
        "session_id",
    )


def port_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the port dimension from the distinct entries in the irregularly formatted port list."""
    return arrivals.build_dim_port(
        arrivals.parse_port_entries(read_table(spark, data_dir, "port_lines"))
    )


def cleaned_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per arrival id and drop columns that are too sparse in the raw table."""
    raw_arrivals = read_table(spark, data_dir, "arrivals")
    return arrivals.clean_arrivals(raw_arrivals).select(
        drop_sparse_columns(raw_arrivals.drop(LOAD_ORDER)).columns
    )


def visa_type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visa type with its surrogate key and the number of fact rows that reference it."""
    cleaned = arrivals.clean_arrivals(read_table(spark, data_dir, "arrivals"))
    visa_counts = materialize(
        cleaned.groupBy("visatype").agg(F.count("*").alias("fact_rows"))
    )
    return lookup(
        arrivals.build_dim_visa_type(visa_counts),
        visa_counts,
        [("visa_type", "visatype")],
        ["fact_rows"],
    ).fillna(0)


def fact_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the arrivals fact table with all raw columns, even sparse ones. Visa ids are assigned alphabetically."""
    cleaned = materialize(
        arrivals.clean_arrivals(read_table(spark, data_dir, "arrivals"))
    )
    return arrivals.build_fact_arrivals(cleaned, arrivals.build_dim_visa_type(cleaned))
