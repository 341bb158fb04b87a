"""The music star schema: a song plays fact table with user, song, artist and time dimensions.

A play identifies its song only by title, artist name and length. The four fact builders differ in
the keys they use to join to the catalog, and in how they handle plays with zero or multiple matches:

=================================  ================================  ===========  ================
Builder                            Join keys                         No match     Multiple matches
=================================  ================================  ===========  ================
:func:`build_fact_plays_by_title`  title                             dropped      all
:func:`fact_plays_matched`   title, artist                     dropped      all
:func:`fact_plays_hashed`    title, artist, whole seconds      kept         all
:func:`build_fact_plays_lookup`    title, artist, exact length       kept         lowest id
=================================  ================================  ===========  ================

Each keeps its input columns and adds ``start_time``, ``song_id`` and ``artist_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.hashes import hash_key
from starforge.functions.numbers import whole_decimal, whole_number
from starforge.functions.times import (
    WeekdayNumbering,
    valid_millis_or_null,
    calendar_parts,
    millis_to_second,
    millis_to_timestamp,
)
from starforge.operators.cleaning import ValidationResult, require_values
from starforge.operators.joins import (
    JoinKey,
    deduplicate_by_join_key,
    lookup,
    salted_lookup,
)
from starforge.operators.merge import filter_new_keys
from starforge.operators.ranking import dedup_by_key
from starforge.schemas import ARTISTS, SONGS, USERS

PLAY_PAGE = "NextSong"
UNKNOWN = "None"
"""Placeholder string the app writes for a missing artist or id."""

CATALOG_ORDER = ("source_file",)
EVENT_ORDER = ("ts", "load_seq")
SONG_ID_COLUMNS = ("song_id", "artist_id")
SONG_MATCH_COLUMNS = ("song", "artist", "length")

ARTIST_COLUMN_MAPPING = {
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}


class MatchRule(Enum):
    """Rules for matching a play to catalog rows, from loosest to strictest."""

    TITLE = "title"
    TITLE_ARTIST = "title_artist"
    ROUNDED = "rounded"
    EXACT = "exact"

    def keys(self) -> list[JoinKey]:
        """Return this rule's join keys as (play column, catalog column) pairs."""
        name_keys = [("song", "title"), ("artist", "artist_name")]
        if self is MatchRule.ROUNDED:
            return [
                *name_keys,
                (whole_number(F.col("length")), whole_number(F.col("duration"))),
            ]
        if self is MatchRule.EXACT:
            return [*name_keys, ("length", "duration")]
        return name_keys if self is MatchRule.TITLE_ARTIST else name_keys[:1]


def is_play() -> Column:
    """Return a predicate matching song play events."""
    return F.col("page") == PLAY_PAGE


def filter_plays(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return the play events with no nulls in ``required_columns``."""
    plays = events.filter(is_play())
    for name in required_columns:
        plays = plays.filter(F.col(name).isNotNull())
    return plays


def _validate_events(events: DataFrame, *required_columns: str) -> ValidationResult:
    return require_values(
        events,
        ["ts", *required_columns],
        {"ts_out_of_range": valid_millis_or_null(F.col("ts")).isNotNull()},
    )


def validate_play_timestamps(events: DataFrame) -> ValidationResult:
    """Validate plays, rejecting those with a missing or out-of-range timestamp."""
    return _validate_events(filter_plays(events))


def validate_catalog_ids(catalog: DataFrame) -> ValidationResult:
    """Validate catalog records for the keyed star schema, requiring both a song id and an artist id."""
    return require_values(catalog, SONG_ID_COLUMNS)


def cast_to_whole_numbers(catalog: DataFrame) -> DataFrame:
    """Cast durations and coordinates to whole numbers, as the scheduled load stores them."""
    numeric_columns = ("duration", "artist_latitude", "artist_longitude")
    return catalog.withColumns(
        {name: whole_decimal(F.col(name)) for name in numeric_columns}
    )


def rename_artist_columns(catalog: DataFrame) -> DataFrame:
    """Rename the catalog's artist columns to match the artist dimension."""
    return catalog.withColumnsRenamed(ARTIST_COLUMN_MAPPING)


def _select_distinct(
    df: DataFrame, columns: Sequence[str], require_id: bool
) -> DataFrame:
    distinct_rows = df.select(*columns).distinct()
    return (
        distinct_rows.filter(F.col(columns[0]).isNotNull())
        if require_id
        else distinct_rows
    )


def get_distinct_songs(catalog: DataFrame, require_id: bool = True) -> DataFrame:
    """Return distinct song records. An id with conflicting attributes has multiple rows."""
    return _select_distinct(catalog, SONGS.names, require_id)


def get_distinct_artists(catalog: DataFrame, require_id: bool = True) -> DataFrame:
    """Return distinct artist records. An id with several names or locations has multiple rows."""
    return _select_distinct(rename_artist_columns(catalog), ARTISTS.names, require_id)


def get_distinct_users(events: DataFrame, require_id: bool = True) -> DataFrame:
    """Return distinct user records. A user seen at both the free and paid levels has two rows."""
    return _select_distinct(events, USERS.names, require_id)


def deduplicate_songs(
    catalog: DataFrame, order_by: Sequence[str] = CATALOG_ORDER
) -> DataFrame:
    """Keep the first record per song id, ordered by ``order_by``."""
    return dedup_by_key(
        catalog.filter(F.col("song_id").isNotNull()), ["song_id"], order_by
    ).select(SONGS.names)


def deduplicate_artists(
    catalog: DataFrame, order_by: Sequence[str] = CATALOG_ORDER
) -> DataFrame:
    """Keep the first record per artist id, ordered by ``order_by``. Nulls are not filled from later records."""
    artists = rename_artist_columns(catalog).filter(F.col("artist_id").isNotNull())
    return dedup_by_key(artists, ["artist_id"], order_by).select(ARTISTS.names)


def build_time_rows(df: DataFrame, numbering: WeekdayNumbering) -> DataFrame:
    """Build a time dimension row for each ``start_time``, without deduplicating."""
    start_time = F.col("start_time")
    return df.select(start_time).withColumns(
        {"hour": F.hour(start_time), **calendar_parts(start_time, numbering)}
    )


def build_dim_time(plays: DataFrame, numbering: WeekdayNumbering) -> DataFrame:
    """Build the time dimension with one row per distinct play timestamp, at millisecond precision."""
    timestamps = _validate_events(plays).accepted.select("ts").distinct()
    return build_time_rows(
        timestamps.select(millis_to_timestamp(F.col("ts")).alias("start_time")),
        numbering,
    )


def filter_new_times(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return time rows not yet in the dimension. Existing rows older than the batch are pruned before the shuffle."""
    recent = existing.filter(
        F.col("start_time") >= incoming.agg(F.min("start_time")).scalar()
    )
    return filter_new_keys(
        incoming.dropna(subset=["start_time"]), recent, ["start_time"]
    )


def join_artist_names(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Add ``artist_name`` to songs, dropping those with no matching artist."""
    return salted_lookup(
        songs, artists, ["artist_id"], [F.col("name").alias("artist_name")], "inner"
    )


def build_song_lookup(catalog: DataFrame) -> DataFrame:
    """Build the song lookup by applying :func:`join_artist_names` to the first valid record per song and artist."""
    valid_catalog = validate_catalog_ids(catalog).accepted
    return join_artist_names(
        deduplicate_songs(valid_catalog), deduplicate_artists(valid_catalog)
    )


def deduplicate_song_lookup(songs: DataFrame) -> DataFrame:
    """Deduplicate the song lookup on title, artist name and duration, keeping the lowest song id."""
    return deduplicate_by_join_key(
        songs.filter(F.col("song_id").isNotNull()), MatchRule.EXACT.keys(), ["song_id"]
    )


def resolve_song_ids(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Add song and artist ids from each play's exact match in the song lookup, or nulls if unmatched."""
    return salted_lookup(
        plays, deduplicate_song_lookup(songs), MatchRule.EXACT.keys(), SONG_ID_COLUMNS
    )


def count_plays_per_song(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return ``(song, artist, length, plays, song_id)`` per exactly matched song, aggregating before the join."""
    play_counts = plays.groupBy(*SONG_MATCH_COLUMNS).agg(F.count("*").alias("plays"))
    return lookup(
        play_counts,
        deduplicate_song_lookup(songs),
        MatchRule.EXACT.keys(),
        ["song_id"],
        "inner",
    )


def validate_keyed_plays(events: DataFrame) -> ValidationResult:
    """Validate plays for the keyed star schema, requiring a valid timestamp and a user id."""
    return _validate_events(filter_plays(events), "user_id")


def build_fact_plays_lookup(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Build exactly one fact row per play, with null ids if unmatched. Timestamps keep millisecond precision."""
    return resolve_song_ids(plays, songs).withColumn(
        "start_time", millis_to_timestamp(F.col("ts"))
    )


def build_fact_plays_by_title(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join plays to the catalog on title only, one row per match. Timestamps keep millisecond precision."""
    matched = salted_lookup(
        plays, catalog, MatchRule.TITLE.keys(), SONG_ID_COLUMNS, "inner", many=True
    )
    return matched.withColumn("start_time", millis_to_timestamp(F.col("ts")))


def validate_artist_events(events: DataFrame) -> ValidationResult:
    """Validate warehouse plays (events with an artist, on any page), requiring a valid timestamp and a user id."""
    return _validate_events(events.filter(F.col("artist") != UNKNOWN), "user_id")


def fact_plays_matched(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join plays to the catalog on title and artist name, truncating timestamps to the second."""
    matched = salted_lookup(
        plays,
        catalog,
        MatchRule.TITLE_ARTIST.keys(),
        SONG_ID_COLUMNS,
        "inner",
        many=True,
    )
    return matched.withColumn("start_time", millis_to_second(F.col("ts")))


def validate_hashable_plays(events: DataFrame) -> ValidationResult:
    """Validate plays for the hash-keyed fact table, requiring a valid timestamp, a user id and a session id."""
    return _validate_events(filter_plays(events), "user_id", "session_id")


def with_hashed_key(plays: DataFrame) -> DataFrame:
    """Add ``start_time``, truncated to the second, and a ``songplay_id`` hash of the session id and start time."""
    with_start_time = plays.withColumn("start_time", millis_to_second(F.col("ts")))
    return with_start_time.withColumn(
        "songplay_id", hash_key(F.col("session_id"), F.col("start_time"))
    )


def fact_plays_hashed(
    plays: DataFrame, catalog: DataFrame, skewed_catalog: bool = True
) -> DataFrame:
    """Left join plays to the catalog on title, artist and whole-second length. The hashed key may not be unique.

    Set ``skewed_catalog`` to False to skip hot key detection on a catalog known to have no heavily duplicated songs.
    """
    return with_hashed_key(
        salted_lookup(
            plays,
            catalog,
            MatchRule.ROUNDED.keys(),
            SONG_ID_COLUMNS,
            many=skewed_catalog,
        )
    )


def filter_resolved(fact: DataFrame) -> DataFrame:
    """Keep fact rows with a song id or artist id that is neither null nor the ``UNKNOWN`` placeholder."""
    return fact.filter((F.col("song_id") != UNKNOWN) | (F.col("artist_id") != UNKNOWN))
