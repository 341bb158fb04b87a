"""Queries for profiling raw landed files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.delimited import infer_column_types
from starforge.sources.files import path_matches, split_lines
from starforge.sources.json_records import discover_schema, build_file_inventory
from starforge.sources.labels import parse_code_labels
from starforge.sources.music import LOG_PATTERN, SONG_PATTERN, union_datasets
from starforge.sources.tables import read_table, read_tables


def json_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw JSON files with their record counts and the file discovery methods that would load each."""
    log_lines, song_files = read_tables(spark, data_dir, "log_lines", "song_files")
    return union_datasets(
        build_file_inventory(log_lines, LOG_PATTERN),
        build_file_inventory(split_lines(song_files), SONG_PATTERN),
    )


def log_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the log schema from all records, reporting new, missing and mixed-type keys."""
    return discover_schema(
        read_table(spark, data_dir, "log_lines").filter(path_matches(LOG_PATTERN))
    )


def csv_schema_inference(
    spark: SparkSession, data_dir: str, sep: str = ","
) -> DataFrame:
    """Infer the column types of the CSV exports from all their records."""
    return infer_column_types(read_table(spark, data_dir, "event_csv_lines"), sep)


def code_labels_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the SAS format definitions into one lookup table of countries, ports, travel modes and states."""
    return parse_code_labels(read_table(spark, data_dir, "label_files"))
