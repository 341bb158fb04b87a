"""Reports that read only the stored music star schema (five tables keyed by name), without rematching plays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup, salted_lookup
from starforge.operators.ordering import add_row_number
from starforge.operators.ranking import get_top_k
from starforge.plans.music import join_artist_names
from starforge.storage import materialize, release

_NAME_COLUMNS = ["title", "artist_name"]
_SATURDAY = 5


def monthly_songs(star: Mapping[str, DataFrame]) -> DataFrame:
    """Count plays, weekend plays, listeners and subscribers by month and song, and rank songs within each month.

    Plays with a null song ID are grouped into one unranked row per month. Weekdays are numbered from Monday=0.
    """
    plays = star["songplays"].select("user_id", "song_id", "start_time")
    with_dates = salted_lookup(
        plays, star["time"], ["start_time"], ["year", "month", "weekday"]
    )
    weekend_plays = F.count_if(F.col("weekday") >= _SATURDAY).alias("weekend_plays")
    user_play_counts = materialize(
        with_dates.groupBy("song_id", "year", "month", "user_id").agg(
            F.count("*").alias("plays"), weekend_plays
        )
    )
    totals = (
        salted_lookup(user_play_counts, star["users"], ["user_id"], ["level"])
        .groupBy("year", "month", "song_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("weekend_plays").alias("weekend_plays"),
            F.count("*").alias("listeners"),
            F.count_if(F.col("level") == "paid").alias("subscribers"),
        )
    )
    with_names = materialize(
        lookup(
            totals,
            join_artist_names(star["songs"], star["artists"]),
            ["song_id"],
            _NAME_COLUMNS,
        )
    )
    release(user_play_counts)
    with_sort_keys = with_names.withColumns(
        {"unknown": F.col("song_id").isNull(), "behind": -F.col("plays")}
    )
    ranked = add_row_number(
        with_sort_keys, ["year", "month"], ["unknown", "behind", "song_id"]
    )
    position = F.when(~F.col("unknown"), F.col("position")).alias("position")
    return ranked.select(
        "year", "month", "song_id", *_NAME_COLUMNS, *totals.columns[3:], position
    )


def top_songs(star: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """Return the ``k`` most played songs of all time. Distinct listeners are counted only for those songs."""
    counts = (
        star["songplays"]
        .filter(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count("*").alias("plays"))
    )
    top_k = materialize(get_top_k(counts, [F.desc("plays"), "song_id"], k))
    grouped_plays = (
        star["songplays"].join(F.broadcast(top_k), "song_id").groupBy(top_k.columns)
    )
    songs = join_artist_names(
        star["songs"].join(F.broadcast(top_k), "song_id", "left_semi"), star["artists"]
    )
    with_names = lookup(
        grouped_plays.agg(F.count_distinct("user_id").alias("listeners")),
        songs,
        ["song_id"],
        _NAME_COLUMNS,
    )
    return with_names.select(
        "position", "song_id", *_NAME_COLUMNS, "plays", "listeners"
    )
