"""Archive of all plays, partitioned by month, appended per source file and compacted periodically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.times import millis_to_timestamp
from starforge.jobs.report import Report, report_metrics
from starforge.plans.music import validate_play_timestamps
from starforge.schemas import INT, LONG, TEXT, TIMESTAMP, schema_of
from starforge.sinks.compaction import TARGET_FILE_BYTES, MonthlyTable

ARCHIVED_PLAYS = schema_of(
    load_seq=LONG,
    year=INT,
    month=INT,
    start_time=TIMESTAMP,
    user_id=LONG,
    level=TEXT,
    session_id=LONG,
    artist=TEXT,
    song=TEXT,
    location=TEXT,
    user_agent=TEXT,
)


def open_archive(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the archive table at ``path``, which need not exist yet."""
    return MonthlyTable(spark, path, ARCHIVED_PLAYS)


def archive_plays(events: DataFrame, path: str) -> None:
    """Append plays that have a timestamp, writing separate output files for each source log file."""
    start_time = millis_to_timestamp(F.col("ts"))
    time_cols = {
        "start_time": start_time,
        "year": F.year(start_time),
        "month": F.month(start_time),
    }
    plays = validate_play_timestamps(events).accepted.withColumns(time_cols)
    open_archive(events.sparkSession, path).append(plays, F.col("source_file"))


def compact_archive(
    spark: SparkSession, archive_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, Report]:
    """Compact the small files in each monthly partition and report file and row counts before and after."""
    reports = {}
    for (year, month), (before, after) in (
        open_archive(spark, archive_path).compact(target_bytes).items()
    ):
        year_month = f"{year}-{month:02d}"
        reports[year_month] = report_metrics(
            f"plays of {year_month}",
            files_before=before.files,
            files_after=after.files,
            rows_before=before.rows,
            rows_after=after.rows,
        )
    return reports
