"""Bulk loads of raw files into typed staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.jobs.report import Report, report_metrics
from starforge.operators.cleaning import ValidationResult
from starforge.schemas import (
    ARRIVAL,
    EVENT,
    REJECTED_LINE,
    SONG_RECORD,
    TEXT,
    schema_of,
)
from starforge.session import run_concurrently
from starforge.sinks.catalog import Database, TableSpec
from starforge.sinks.files import write_parquet
from starforge.sources.files import scan_binary_files, split_lines
from starforge.sources.json_records import parse_records, split_rejected_records
from starforge.sources.music import (
    EVENT_PATHS,
    union_datasets,
    parse_log_lines,
    parse_song_files,
)
from starforge.sources.sas import decode_sas7bdat_files, decode_transport_files
from starforge.storage import cached, materialize, release

STAGING_EVENTS = TableSpec("staging_events", EVENT)
STAGING_SONGS = TableSpec("staging_songs", SONG_RECORD)

QUARANTINE = schema_of(schema_of(dataset=TEXT), REJECTED_LINE)
CONVERTED_ARRIVALS = schema_of(schema_of(source_file=TEXT), ARRIVAL)

SasFormat = Literal["xpt", "sas7bdat"]
_SAS_DECODERS = {"xpt": decode_transport_files, "sas7bdat": decode_sas7bdat_files}


def get_rejects_spec(table: TableSpec) -> TableSpec:
    """Return the spec of the table holding the lines rejected by a staging table's latest load."""
    return TableSpec(f"{table.name}_rejects", REJECTED_LINE)


def stage_json(
    lines: DataFrame,
    database: Database,
    table: TableSpec,
    paths: Sequence[str] | None = None,
) -> None:
    """Overwrite a staging table from JSON lines, parsing each line once.

    Table columns already in ``lines``, such as ``source_file``, are passed through. The rest are mapped to
    ``paths`` by position, or to JSON keys by name. Invalid lines go to the table given by :func:`get_rejects_spec`.
    """
    record_schema = StructType(
        [field for field in table.schema if field.name not in lines.columns]
    )
    database.create(table, get_rejects_spec(table))
    parsed = materialize(parse_records(lines, record_schema, paths))
    accepted, rejected = split_rejected_records(parsed)
    run_concurrently(
        database.spark,
        lambda: database.replace(table, accepted.select(table.schema.names)),
        lambda: database.replace(get_rejects_spec(table), rejected),
    )
    release(parsed)


def stage_music(
    log_lines: DataFrame, song_files: DataFrame, database: Database
) -> tuple[DataFrame, DataFrame]:
    """Overwrite both music staging tables and return the staged events and song records."""
    run_concurrently(
        database.spark,
        lambda: stage_json(log_lines, database, STAGING_EVENTS, EVENT_PATHS),
        lambda: stage_json(split_lines(song_files), database, STAGING_SONGS),
    )
    return database.read(STAGING_EVENTS), database.read(STAGING_SONGS)


def parse_music_batch(
    log_lines: DataFrame, song_files: DataFrame
) -> list[ValidationResult]:
    """Parse events and song records once and materialize them in scratch space, for jobs without staging tables."""
    return run_concurrently(
        log_lines.sparkSession,
        lambda: split_rejected_records(materialize(parse_log_lines(log_lines))),
        lambda: split_rejected_records(materialize(parse_song_files(song_files))),
    )


def quarantine_bad_lines(
    log_lines: DataFrame, song_files: DataFrame, path: str
) -> None:
    """Write every line that staging would reject, with the reason, so that it can be repaired before a load."""
    logs = split_rejected_records(parse_log_lines(log_lines))
    songs = split_rejected_records(parse_song_files(song_files))
    write_parquet(union_datasets(logs.rejected, songs.rejected), path)


def convert_arrivals(
    files: DataFrame, output_folder: str, file_format: SasFormat = "xpt"
) -> Report:
    """Convert SAS files to the Parquet table ``arrivals`` and record decoding failures in ``unreadable_files``."""
    with cached(_SAS_DECODERS[file_format](files, ARRIVAL)) as decoded:
        records = decoded.filter(F.col("error").isNull()).drop("error")
        unreadable = decoded.filter(F.col("error").isNotNull()).select(
            "source_file", "error"
        )
        write_parquet(records, f"{output_folder}/arrivals")
        write_parquet(unreadable, f"{output_folder}/unreadable_files")
        return report_metrics(
            "arrival files", records=records, unreadable_files=unreadable
        )


def convert_arrivals_from_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    file_format: SasFormat = "xpt",
) -> Report:
    """Recursively find all SAS files of the given format and convert them into one Parquet table."""
    return convert_arrivals(
        scan_binary_files(spark, input_folder, name=f"*.{file_format}"),
        output_folder,
        file_format,
    )
