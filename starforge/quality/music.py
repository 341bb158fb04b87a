"""Data quality audits for the music star schema: null checks, key constraints and match rule comparison."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.numbers import whole_number
from starforge.functions.times import WeekdayNumbering
from starforge.operators.checks import (
    expect_foreign_key,
    expect_unique,
    find_orphan_keys,
    find_duplicate_keys,
)
from starforge.operators.joins import count_matches, salted_lookup
from starforge.operators.merge import union_all
from starforge.plans import music
from starforge.plans.music import MatchRule

# Columns that must be non-null after a scheduled load.
CHECKED_COLUMNS = (
    ("songplays", "user_id"),
    ("artists", "name"),
    ("songs", "title"),
    ("users", "first_name"),
    ("time", "weekday"),
)

PRIMARY_KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id"}
FOREIGN_KEYS = (
    ("songplays", "user_id", "users"),
    ("songplays", "song_id", "songs"),
    ("songplays", "artist_id", "artists"),
    ("songs", "artist_id", "artists"),
)

NULL_CHECKS = {
    f"{table}.{column}": (f"SELECT count(*) FROM `{table}` WHERE `{column}` IS NULL", 0)
    for table, column in CHECKED_COLUMNS
}

# Expected values for the November 2018 to January 2019 logs, queried from the ``events`` and ``plays`` views.
VALUE_CHECKS = {
    "greatest_level": ("SELECT max(level) FROM plays", "paid"),
    "first_day": ("SELECT date(min(start_time)) FROM plays", date(2018, 11, 1)),
    "last_hour": ("SELECT max(hour_start) FROM plays", datetime(2019, 1, 31, 23)),
    "users_known": ("SELECT count(*) = count(user_id) FROM plays", True),
    "status_number": ("SELECT min(status) FROM plays", 200.0),
    "status_text": ("SELECT min(status) FROM plays", "200"),
    "guest_user": ("SELECT max(user_id) FROM events WHERE auth = 'Logged Out'", None),
    "trial_level": ("SELECT DISTINCT level FROM events WHERE level = 'trial'", None),
}


def build_constraint_checks(star: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Build checks for the primary and foreign key constraints a database would enforce on the star schema."""
    unique_checks = [
        expect_unique(f"{table}.{key} unique", star[table], [key])
        for table, key in PRIMARY_KEYS.items()
    ]
    foreign_key_checks = [
        expect_foreign_key(
            f"{child}.{key} in {parent}", star[child], key, star[parent], key
        )
        for child, key, parent in FOREIGN_KEYS
    ]
    return unique_checks + foreign_key_checks


def build_unvalidated_star(
    events: DataFrame, catalog: DataFrame
) -> dict[str, DataFrame]:
    """Build the scheduled load's tables without rejecting invalid rows."""
    plays = music.filter_plays(events)
    rounded_catalog = music.cast_to_whole_numbers(catalog)
    songplays = music.fact_plays_hashed(plays, catalog)
    return {
        "songplays": songplays,
        "time": music.build_time_rows(songplays, WeekdayNumbering.SUNDAY_0),
        "users": music.get_distinct_users(plays, require_id=False),
        "songs": music.get_distinct_songs(rounded_catalog, require_id=False),
        "artists": music.get_distinct_artists(rounded_catalog, require_id=False),
    }


def find_duplicate_dimension_keys(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find duplicate primary keys in dimensions built from distinct records."""
    dimensions = {
        "users": music.get_distinct_users(events),
        "songs": music.get_distinct_songs(catalog),
        "artists": music.get_distinct_artists(catalog),
    }
    return union_all(
        find_duplicate_keys(dimensions[name], [key]).select(
            F.lit(name).alias("table_name"), _key_as_string(key), "row_count"
        )
        for name, key in PRIMARY_KEYS.items()
    )


def find_orphaned_keys(
    plays: DataFrame, catalog: DataFrame, users: DataFrame, songs: DataFrame
) -> DataFrame:
    """Find foreign keys that would be orphaned if ``plays`` were loaded against the stored users and songs."""
    play_counts = music.count_plays_per_song(plays, catalog)
    orphans = {
        ("songplays", "user_id"): find_orphan_keys(plays, "user_id", users, "user_id"),
        ("songplays", "song_id"): find_orphan_keys(
            play_counts, "song_id", songs, "song_id", copies="plays"
        ),
        ("songs", "artist_id"): find_orphan_keys(
            songs, "artist_id", catalog, "artist_id"
        ),
    }
    return union_all(
        df.select(
            F.lit(f"{table}.{key}").alias("relation"),
            _key_as_string(key),
            "orphan_rows",
        )
        for (table, key), df in orphans.items()
    )


def _key_as_string(key: str) -> Column:
    return F.col(key).cast("string").alias("key_value")


def find_hashed_key_collisions(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find hashed keys shared by multiple fact rows and label the cause: same-second plays, join fan-out or both."""
    grouped_catalog = catalog.groupBy(
        "title", "artist_name", whole_number(F.col("duration")).alias("duration")
    )
    match_counts = grouped_catalog.agg(F.count("*").alias("matches"))
    keyed_plays = music.with_hashed_key(
        salted_lookup(plays, match_counts, MatchRule.ROUNDED.keys(), ["matches"])
    )
    key_counts = keyed_plays.groupBy("songplay_id").agg(
        F.count("*").alias("plays"),
        F.sum(F.greatest("matches", F.lit(1))).alias("fact_rows"),
    )
    cause = F.when(F.col("fact_rows") == F.col("plays"), "same_second").when(
        F.col("plays") == 1, "many_matches"
    )
    return key_counts.filter(F.col("fact_rows") > 1).withColumn(
        "cause", cause.otherwise("both")
    )


def compare_match_rules(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count matched plays, ambiguous plays and fact rows per rule. Both sides are pre-aggregated to avoid fan-out."""
    play_counts = plays.groupBy(*music.SONG_MATCH_COLUMNS).count()
    for rule in MatchRule:
        play_counts = count_matches(play_counts, catalog, rule.keys(), rule.name)

    def sum_over_plays(value_per_play: Column) -> Column:
        return F.coalesce(F.sum(value_per_play.cast("long") * F.col("count")), F.lit(0))

    def summarize_rule(rule: MatchRule) -> Column:
        match_count = F.col(rule.name)
        fact_rows = {
            MatchRule.ROUNDED: F.greatest(match_count, F.lit(1)),
            MatchRule.EXACT: F.lit(1),
        }.get(rule, match_count)
        return F.struct(
            F.lit(rule.value).alias("rule"),
            sum_over_plays(F.lit(1)).alias("plays"),
            sum_over_plays(match_count > 0).alias("matched"),
            sum_over_plays(match_count > 1).alias("ambiguous"),
            sum_over_plays(fact_rows).alias("fact_rows"),
        )

    return play_counts.agg(
        F.array(*map(summarize_rule, MatchRule)).alias("rules")
    ).select(F.inline("rules"))
