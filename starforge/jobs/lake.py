"""Full rebuild of the music star schema from raw JSON into five Parquet tables. Plays join to songs on title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.times import WeekdayNumbering
from starforge.jobs.report import Report, report_metrics
from starforge.operators.keys import add_unique_key
from starforge.plans import music
from starforge.schemas import INT, SONGPLAYS, schema_of
from starforge.session import run_concurrently
from starforge.sinks.files import (
    repartition_by_hour,
    write_parquet,
    write_partitioned,
    write_small_partitions,
)
from starforge.sources.files import scan_lines, scan_text_files
from starforge.sources.json_records import split_rejected_records
from starforge.sources.music import (
    LOG_PATTERN,
    SONG_PATTERN,
    parse_log_lines,
    parse_song_files,
)
from starforge.storage import materialize, release

LAKE_SONGPLAYS = schema_of(SONGPLAYS, year=INT, month=INT)
MONTH_PARTITION_COLS = ("year", "month")
SONG_PARTITION_COLS = ("year", "artist_id")

_MAX_DIR_NAME_BYTES = 255
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""


def build_music_lake(
    log_lines: DataFrame, song_files: DataFrame, output_folder: str
) -> Report:
    """Overwrite ``songs``, ``artists``, ``users``, ``time`` and ``songplays`` in the output folder.

    An artist id that is empty, contains a NUL or exceeds the file name limit is not a valid partition value. Such
    songs are counted as ``unfiled_songs``, and only then does ``songs`` get an ``unfiled_artist_id`` column for the ids.
    """
    spark = log_lines.sparkSession
    is_valid = F.col("rejection").isNull()

    def materialize_and_count(
        parsed: DataFrame, condition: Column
    ) -> tuple[DataFrame, int, int, int]:
        df = materialize(parsed)
        return (
            df,
            *df.agg(
                F.count_if(is_valid),
                F.count_if(~is_valid),
                F.count_if(is_valid & condition),
            ).first(),
        )

    (events, n_events, n_rejected_events, n_plays), (
        songs,
        n_songs,
        n_rejected_songs,
        n_invalid_ids,
    ) = run_concurrently(
        spark,
        lambda: materialize_and_count(parse_log_lines(log_lines), music.is_play()),
        lambda: materialize_and_count(
            parse_song_files(song_files), _is_invalid_artist_partition()
        ),
    )
    catalog = split_rejected_records(songs).accepted
    plays = music.filter_plays(split_rejected_records(events).accepted)

    def write_songs() -> None:
        df = music.get_distinct_songs(catalog, require_id=False)
        if n_invalid_ids:
            df = df.withColumn(
                "unfiled_artist_id",
                F.when(_is_invalid_artist_partition(), F.col("artist_id")),
            )
            df = df.withColumn("artist_id", F.nullif("artist_id", "unfiled_artist_id"))
        write_small_partitions(df, f"{output_folder}/songs", SONG_PARTITION_COLS)

    def write_songplays() -> None:
        fact = music.build_fact_plays_by_title(plays, catalog)
        dated = fact.withColumns(
            {"year": F.year("start_time"), "month": F.month("start_time")}
        )
        keyed = add_unique_key(
            repartition_by_hour(dated.select(LAKE_SONGPLAYS.names[1:]), "start_time"),
            "songplay_id",
        )
        write_parquet(
            keyed.select(LAKE_SONGPLAYS.names),
            f"{output_folder}/songplays",
            MONTH_PARTITION_COLS,
        )

    run_concurrently(
        spark,
        write_songs,
        write_songplays,
        lambda: write_parquet(
            music.get_distinct_artists(catalog, require_id=False),
            f"{output_folder}/artists",
        ),
        lambda: write_parquet(
            music.get_distinct_users(plays, require_id=False), f"{output_folder}/users"
        ),
        lambda: write_partitioned(
            music.build_dim_time(plays, WeekdayNumbering.SUNDAY_1),
            f"{output_folder}/time",
            MONTH_PARTITION_COLS,
        ),
    )
    release(events, songs)
    metrics = {
        "songs": n_songs,
        "events": n_events,
        "plays": n_plays,
        "rejected_lines": n_rejected_events + n_rejected_songs,
    }
    return report_metrics("music lake", **metrics, unfiled_songs=n_invalid_ids)


def _is_invalid_artist_partition() -> Column:
    artist_id = F.col("artist_id")
    name_bytes = (
        len("artist_id=")
        + F.octet_length(artist_id)
        + 2 * F.regexp_count(artist_id, F.lit(_ESCAPED_CHARS_PATTERN))
    )
    return (
        artist_id.isin("", _HIVE_DEFAULT_PARTITION)
        | artist_id.contains("\0")
        | (name_bytes > _MAX_DIR_NAME_BYTES)
    )


def build_music_lake_from_files(
    spark: SparkSession, input_folder: str, output_folder: str
) -> Report:
    """Rebuild the Parquet star schema from the song and log files matching the standard path patterns."""
    log_lines = scan_lines(spark, input_folder, LOG_PATTERN)
    song_files = scan_text_files(spark, input_folder, SONG_PATTERN)
    return build_music_lake(log_lines, song_files, output_folder)
