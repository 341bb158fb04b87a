"""Load a plays fact table partitioned by log file month, so each month can be backfilled independently."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.times import file_date
from starforge.jobs.report import Report, report_metrics
from starforge.jobs.staging import parse_music_batch
from starforge.plans import music
from starforge.schemas import BOOLEAN, INT, LONG, TEXT, TIMESTAMP, schema_of
from starforge.sinks.files import truncate_partition, overwrite_partitions
from starforge.sources.files import month_folders
from starforge.sources.music import LOG_FOLDER, scan_delivery
from starforge.sources.tables import LOAD_ORDER

MONTHLY_PLAYS = schema_of(
    load_seq=LONG,
    file_year=INT,
    file_month=INT,
    start_time=TIMESTAMP,
    user_id=LONG,
    level=TEXT,
    song_id=TEXT,
    artist_id=TEXT,
    session_id=LONG,
    backfilled=BOOLEAN,
)
MONTH_PARTITION_COLS = ("file_year", "file_month")

_DAILY_FILE_PATTERN = rf"\A{LOG_FOLDER}/(\d+)/(\d+)/\d{{4}}-\d\d-\d\d-events\.json\z"


def load_log_months(
    events: DataFrame,
    song_catalog: DataFrame,
    path: str,
    run_date: date,
    backfill: bool = False,
) -> None:
    """Load the daily files dated before ``run_date`` or, with ``backfill``, all files in that month's folders.

    In both modes only the loaded months' partitions are overwritten, so an interrupted load is safe to retry.
    """
    source_file = F.col("source_file")
    if backfill:
        file_filter = reduce(
            or_,
            [
                source_file.startswith(f"{LOG_FOLDER}/{folder}/")
                for folder in month_folders(run_date)
            ],
        )
    else:
        file_filter = file_date(source_file) < run_date
    year, month = (
        F.regexp_extract(source_file, _DAILY_FILE_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    plays = music.validate_hashable_plays(events).accepted.filter(
        file_filter & source_file.rlike(_DAILY_FILE_PATTERN)
    )
    plays_with_month = plays.withColumns(
        {"file_year": year, "file_month": month, "backfilled": F.lit(backfill)}
    )
    fact = music.fact_plays_hashed(plays_with_month, song_catalog).select(
        MONTHLY_PLAYS.names
    )
    if backfill and plays.isEmpty():
        truncate_partition(
            events.sparkSession,
            path,
            MONTHLY_PLAYS,
            dict(zip(MONTH_PARTITION_COLS, (run_date.year, run_date.month))),
        )
    else:
        overwrite_partitions(fact, path, MONTH_PARTITION_COLS)


def load_log_months_from_files(
    spark: SparkSession,
    input_folder: str,
    output_path: str,
    run_date: date,
    backfill: bool = False,
) -> Report:
    """Load raw logs into the monthly plays fact table; a backfill reads only the folders for the run date's month."""
    events, songs = parse_music_batch(
        *scan_delivery(spark, input_folder, run_date if backfill else None)
    )
    valid_events = events.accepted.withColumn(LOAD_ORDER, F.lit(None).cast(LONG))
    load_log_months(valid_events, songs.accepted, output_path, run_date, backfill)
    return report_metrics(
        "monthly plays",
        rejected_lines=events.rejected.unionByName(songs.rejected),
        rejected_plays=music.validate_hashable_plays(events.accepted).rejected,
    )
