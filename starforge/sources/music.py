"""File layout and key-to-column mappings for the music service's raw JSON."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.schemas import EVENT, SONG_RECORD
from starforge.sources.files import scan_lines, scan_month, scan_text_files, split_lines
from starforge.sources.json_records import parse_records

LOG_FOLDER = "log_data"
SONG_FOLDER = "song_data"
LOG_PATTERN = "log_data/*/*/*.json"
SONG_PATTERN = "song_data/*/*/*/*.json"

# JSON keys of a log record, in the same order as the EVENT columns.
EVENT_PATHS = (
    "artist",
    "auth",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "method",
    "page",
    "registration",
    "sessionId",
    "song",
    "status",
    "ts",
    "userAgent",
    "userId",
)


def scan_delivery(
    spark: SparkSession, input_dir: str, month: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Recursively read a delivery's log lines and song files. If given a date, read only the logs filed under its month."""
    log_lines = (
        scan_month(spark, input_dir, LOG_FOLDER, month)
        if month
        else scan_lines(spark, input_dir, LOG_FOLDER)
    )
    return log_lines, scan_text_files(spark, input_dir, SONG_FOLDER)


def parse_log_lines(log_lines: DataFrame) -> DataFrame:
    """Parse ``(source_file, line)`` rows into typed events with a ``rejection`` column."""
    return parse_records(log_lines, EVENT, EVENT_PATHS)


def parse_song_files(song_files: DataFrame) -> DataFrame:
    """Parse ``(source_file, content)`` rows into typed song records with ``line_no`` and ``rejection`` columns."""
    return parse_records(split_lines(song_files), SONG_RECORD)


def union_datasets(log_report: DataFrame, song_report: DataFrame) -> DataFrame:
    """Union two reports with the same schema, prepending a ``dataset`` column set to ``log`` or ``song``."""
    logs = log_report.select(F.lit("log").alias("dataset"), "*")
    return logs.unionByName(song_report.select(F.lit("song").alias("dataset"), "*"))
