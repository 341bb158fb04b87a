"""Schemas and readers for landed tables, stored as ``<table>.parquet`` files or directories in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from starforge.schemas import (
    ARRIVAL,
    CITY_DEMOGRAPHICS,
    EVENT,
    INT,
    LONG,
    SONG_RECORD,
    SONGS,
    TEXT,
    USERS,
    schema_of,
)

LOAD_ORDER = "load_seq"
"""Metadata column that records ingestion order. Used as the tiebreaker between duplicates."""

BATCH_BYTES = 64 << 30

MAX_FILE_AGE = "36500d"
"""``maxFileAge`` for file streams. By default Spark skips a new file that is a week older than the newest it has seen."""

TABLES = {
    "activity_log": schema_of(schema_of(load_seq=LONG, source_file=TEXT), EVENT),
    "song_catalog": schema_of(schema_of(source_file=TEXT), SONG_RECORD),
    "stored_users": USERS,
    "stored_songs": SONGS,
    "log_lines": schema_of(load_seq=LONG, source_file=TEXT, line=TEXT),
    "song_files": schema_of(source_file=TEXT, content=TEXT),
    "event_csv_lines": schema_of(
        load_seq=LONG, source_file=TEXT, line_no=INT, line=TEXT
    ),
    "arrivals": schema_of(schema_of(load_seq=LONG), ARRIVAL),
    "arrival_files": schema_of(source_file=TEXT, content=BinaryType()),
    "city_demographics": schema_of(schema_of(load_seq=LONG), CITY_DEMOGRAPHICS),
    "port_lines": schema_of(line_no=LONG, line=TEXT),
    "label_files": schema_of(source_file=TEXT, content=TEXT),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with an explicit schema, so no file is opened until a query runs."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several landed tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a landed table's files, regardless of age, in micro-batches of about ``batch_bytes``."""
    reader = spark.readStream.schema(TABLES[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
