"""Repair the plays fact table when late-arriving songs are added to the catalog.

Rows are partitioned by the load that resolved them. A repair reads and rewrites only the partition of
unresolved plays; resolved rows, which make up most of the table, are never reprocessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import music
from starforge.schemas import DOUBLE, INT, LONG, TEXT, schema_of
from starforge.sinks.loads import PartitionOverwriteTable

UNRESOLVED = -1

PLAY = schema_of(
    load_seq=LONG,
    ts=LONG,
    user_id=LONG,
    level=TEXT,
    session_id=LONG,
    song=TEXT,
    artist=TEXT,
    length=DOUBLE,
)
RESOLVED_PLAY = schema_of(PLAY, song_id=TEXT, artist_id=TEXT, resolved_in=INT)


def open_repairable_fact(spark: SparkSession, path: str) -> PartitionOverwriteTable:
    """Return the fact table. ``resolved_in`` is the id of the load that matched the song, or ``UNRESOLVED``."""
    return PartitionOverwriteTable(spark, path, RESOLVED_PLAY, "resolved_in")


def resolve_plays(
    fact: PartitionOverwriteTable, songs: DataFrame, new_plays: DataFrame | None = None
) -> None:
    """Match unresolved and new plays against ``songs``, which must include artist names, and write the result."""
    load_id = fact.next_load()
    pending = fact.read().filter(F.col("resolved_in") == UNRESOLVED).select(PLAY.names)
    if new_plays is not None:
        pending = pending.unionByName(new_plays.select(PLAY.names))
    resolved_in = F.when(F.col("song_id").isNull(), UNRESOLVED).otherwise(load_id)
    fact.patch(
        music.resolve_song_ids(pending, songs).withColumn("resolved_in", resolved_in),
        [UNRESOLVED],
        load_id,
    )
