"""Song and artist rankings by play count: overall, weekly and per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.times import week_start
from starforge.operators.joins import deduplicate_by_join_key, lookup
from starforge.operators.ordering import add_row_number
from starforge.operators.ranking import top_per_group, get_top_k
from starforge.plans import music
from starforge.storage import materialize


def top_songs(events: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` catalog songs by exactly matched plays, with distinct listener counts.

    Plays are aggregated before the catalog join, and listeners are counted only for the top songs,
    so individual play rows are never shuffled.
    """
    plays = music.filter_plays(events)
    top_k = get_top_k(
        music.count_plays_per_song(plays, music.build_song_lookup(catalog)),
        [F.desc("plays"), "song_id"],
        k,
    )
    return (
        plays.join(F.broadcast(top_k), list(music.SONG_MATCH_COLUMNS))
        .groupBy(
            "position",
            "song_id",
            F.col("song").alias("title"),
            F.col("artist").alias("artist_name"),
            "plays",
        )
        .agg(F.count_distinct("user_id").alias("listeners"))
        .orderBy("position")
        .limit(k)
    )


def weekly_top_artists(events: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's ``k`` most played catalog artists, with their prior-week rank even if it exceeds ``k``."""
    plays = music.filter_plays(events, "ts").filter(F.col("artist") != music.UNKNOWN)
    song_counts = plays.groupBy(
        week_start(F.col("ts")).alias("week_start"), "song", "artist"
    ).count()
    join_keys = music.MatchRule.TITLE_ARTIST.keys()
    artist_lookup = deduplicate_by_join_key(
        catalog.filter(F.col("artist_id").isNotNull()), join_keys, ["artist_id"]
    )
    matched = lookup(song_counts, artist_lookup, join_keys, ["artist_id"], "inner")
    artist_counts = materialize(
        matched.groupBy("week_start", "artist_id").agg(F.sum("count").alias("plays"))
    )

    ranked = add_row_number(
        artist_counts.withColumn("behind", -F.col("plays")),
        ["week_start"],
        ["behind", "artist_id"],
    )
    ranked = ranked.select(
        "week_start", F.col("position").cast("int"), "artist_id", "plays"
    )
    previous_week_keys = [("week_start", F.date_add("week_start", 7)), "artist_id"]
    top_k = ranked.filter(F.col("position") <= k)
    return lookup(
        top_k,
        ranked,
        previous_week_keys,
        [F.col("position").alias("previous_position")],
    )


def user_top_songs(events: DataFrame, k: int = 3) -> DataFrame:
    """Return each user's ``k`` most played songs and their share of that user's plays."""
    plays = music.filter_plays(events, "user_id", "artist", "song")
    counts = plays.groupBy("user_id", "artist", "song").agg(F.count("*").alias("plays"))
    totals = counts.groupBy("user_id").agg(F.sum("plays").alias("total"))
    top_k = top_per_group(counts, ["user_id"], [F.desc("plays"), "artist", "song"], k)
    share = (F.col("plays") / F.col("total")).alias("share")
    return top_k.join(totals, "user_id").select(
        "user_id", "position", "artist", "song", "plays", share
    )


def frequent_songs(events: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return songs with at least 1/``support_denominator`` of all plays. These heavy hitters cause join skew.

    Counts are exact. Partial aggregation emits one count per song per task, costing no more than merging sketches.
    """
    counts = (
        music.filter_plays(events, "artist", "song")
        .groupBy("artist", "song")
        .agg(F.count("*").alias("plays"))
    )
    with_total = counts.withColumn("total_plays", counts.agg(F.sum("plays")).scalar())
    return with_total.filter(
        F.col("plays") * support_denominator >= F.col("total_plays")
    )
