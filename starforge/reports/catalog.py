"""Reports on missing and ambiguous matches between plays and the song catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.graph import connected_components
from starforge.operators.joins import count_matches, lookup, salted_lookup, anti_join
from starforge.plans.music import UNKNOWN, MatchRule, filter_plays
from starforge.storage import materialize


def unmatched_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return songs with plays that have no exact catalog match, and the first join key that fails to match."""
    user_play_counts = (
        filter_plays(events, "song", "artist")
        .groupBy("artist", "song", "length", "user_id")
        .count()
    )
    unmatched = (
        anti_join(
            materialize(user_play_counts), catalog, MatchRule.EXACT.keys(), salted=True
        )
        .groupBy("artist", "song")
        .agg(
            F.sum("count").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )
    unmatched = count_matches(
        materialize(unmatched),
        catalog,
        MatchRule.TITLE.keys(),
        "same_title",
        salted=True,
    )
    unmatched = count_matches(
        unmatched, catalog, MatchRule.TITLE_ARTIST.keys(), "same_artist"
    )
    reason = (
        F.when(F.col("same_title") == 0, "title")
        .when(F.col("same_artist") == 0, "artist")
        .otherwise("duration")
    )
    return unmatched.select(
        "artist", "song", reason.alias("reason"), "plays", "listeners"
    )


def artist_identity_groups(catalog: DataFrame) -> DataFrame:
    """Group artist IDs into connected components linked by shared names, which make play matching ambiguous."""
    with_artist_id = catalog.filter(F.col("artist_id").isNotNull())
    with_known_name = with_artist_id.filter(~F.col("artist_name").isin("", UNKNOWN))
    artist_names = materialize(
        with_known_name.select("artist_name", "artist_id").distinct()
    )
    # Link each ID to the minimum ID with the same name to avoid generating an edge for every pair.
    min_ids = artist_names.groupBy("artist_name").agg(
        F.min("artist_id").alias("least_id")
    )
    components = connected_components(
        salted_lookup(artist_names, min_ids, ["artist_name"], ["least_id"]).drop(
            "artist_name"
        )
    )

    artists = lookup(
        with_artist_id.select("artist_id").distinct(),
        components,
        [("artist_id", "node")],
        ["root"],
    )
    artist_groups = artists.select(
        "artist_id", F.coalesce("root", "artist_id").alias("group_id")
    )
    with_counts = count_matches(
        materialize(artist_groups),
        components,
        [("group_id", "root")],
        "others",
        salted=True,
    )
    return with_counts.select(
        "artist_id", "group_id", (F.col("others") + 1).alias("group_size")
    )
