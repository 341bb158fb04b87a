"""Session-level reports. Session IDs are not unique across users, so sessions are keyed by user and session ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.missing import sum_non_missing
from starforge.functions.times import millis_to_timestamp
from starforge.operators.graph import page_rank
from starforge.operators.keys import collision_free_hash
from starforge.operators.ordering import add_row_number_and_lag
from starforge.operators.overlap import find_cooccurring_pairs
from starforge.plans.music import EVENT_ORDER, UNKNOWN, filter_plays, is_play
from starforge.storage import materialize

SESSION_KEY = ("user_id", "session_id")


def session_summary(events: DataFrame) -> DataFrame:
    """Summarize each session's start and end times, play totals and last event."""
    last_event = F.max_by(F.struct("page", "level"), F.struct(*EVENT_ORDER))
    return (
        events.dropna(subset=[*SESSION_KEY, "ts"])
        .groupBy(*SESSION_KEY)
        .agg(
            millis_to_timestamp(F.min("ts")).alias("started"),
            millis_to_timestamp(F.max("ts")).alias("ended"),
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            F.count_distinct(F.when(is_play(), F.col("artist"))).alias("artists"),
            sum_non_missing(F.when(is_play(), F.col("length"))).alias("seconds"),
            last_event["page"].alias("last_page"),
            last_event["level"].alias("last_level"),
        )
    )


def _select_session_plays(events: DataFrame) -> DataFrame:
    return filter_plays(events, *SESSION_KEY, "ts", "artist", "song").select(
        *SESSION_KEY, *EVENT_ORDER, "artist", "song"
    )


def _song_struct() -> Column:
    return F.struct("artist", "song")


def song_transitions(events: DataFrame) -> DataFrame:
    """Count direct transitions between different songs in a session, as (``source``, ``target``, ``weight``) edges."""
    return _count_transitions(_select_session_plays(events), _song_struct())


def _count_transitions(plays: DataFrame, song: Column) -> DataFrame:
    with_previous = add_row_number_and_lag(
        plays.select(*SESSION_KEY, *EVENT_ORDER, song.alias("target")),
        SESSION_KEY,
        EVENT_ORDER,
        ["target"],
    )
    edges = with_previous.select(F.col("previous.target").alias("source"), "target")
    return (
        edges.filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def likeliest_next_songs(transitions: DataFrame) -> DataFrame:
    """Return each song's most frequent next song and its share of the outgoing transitions."""
    top_target = F.min_by("target", F.struct(-F.col("weight"), "target"))
    return transitions.groupBy("source.artist", "source.song").agg(
        top_target["artist"].alias("next_artist"),
        top_target["song"].alias("next_song"),
        F.max("weight").alias("transitions"),
        (F.max("weight") / F.sum("weight")).alias("share"),
    )


def song_flow_rank(events: DataFrame) -> DataFrame:
    """Score songs by PageRank over the song transition graph, weighted by transition count."""
    plays = _select_session_plays(events)
    songs = materialize(plays.select("artist", "song").distinct())
    # Artist and song names dominate the row size, so rank on numeric IDs and join the names back afterwards.
    node_id = collision_free_hash(songs)
    song_nodes = songs.withColumn("node", node_id)
    ranks = page_rank(
        song_nodes.select("node"), materialize(_count_transitions(plays, node_id))
    )
    return song_nodes.join(ranks, "node").select("artist", "song", "score")


def artist_session_pairs(events: DataFrame) -> DataFrame:
    """Return artist pairs that co-occur in at least two sessions, with the Jaccard similarity of their sessions."""
    plays = filter_plays(events, *SESSION_KEY).filter(
        ~F.col("artist").isin("", UNKNOWN)
    )
    pairs = find_cooccurring_pairs(
        plays.select(
            F.struct(*SESSION_KEY).alias("group"), F.col("artist").alias("item")
        )
    )
    return pairs.select(
        F.col("item_a").alias("artist_a"),
        F.col("item_b").alias("artist_b"),
        F.col("shared").alias("sessions"),
        (F.col("shared") / F.col("either")).alias("overlap"),
    )
