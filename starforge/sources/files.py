"""Read directories of raw files as one row per line or per file.

Every row includes ``source_file``, the file's path relative to the directory. Files are selected by ``pattern``,
a fixed-depth path glob such as ``log_data/*/*/*.json``, and by ``name``, a file name glob.
Directories that match the pattern are searched recursively.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import storage
from starforge.session import create_local_dataframe
from starforge.sources.tables import MAX_FILE_AGE, BATCH_BYTES, LOAD_ORDER


def source_file(spark: SparkSession, folder: str) -> Column:
    """Return the path of each row's source file, relative to ``folder``."""
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    root = file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    encoded_path = F.regexp_replace("_metadata.file_path", r"\A[^:/]+:(?://[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(root) + 2)).alias("source_file")


def path_matches(pattern: str) -> Column:
    """Check whether ``source_file`` fully matches a glob. The only wildcard is ``*``, which does not match slashes."""
    return F.col("source_file").rlike(
        r"\A" + "[^/]*".join(map(re.escape, pattern.split("*"))) + r"\z"
    )


def scan_order() -> Column:
    """Return a sort key that orders rows by file path and position in the file, regardless of how the scan is split."""
    sort_cols = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    ]
    return F.struct(*sort_cols).alias(LOAD_ORDER)


def _with_recursive_lookup(reader, name: str):
    return reader.options(recursiveFileLookup=True, pathGlobFilter=name)


def scan_lines(
    spark: SparkSession, folder: str, pattern: str = "", name: str = "*"
) -> DataFrame:
    """Read one ``(source_file, line)`` row per line. Large files are split across tasks."""
    lines = _with_recursive_lookup(spark.read, name).text(f"{folder}/{pattern}")
    return lines.select(source_file(spark, folder), F.col("value").alias("line"))


def stream_lines(
    spark: SparkSession, folder: str, name: str = "*", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream ``(source_file, line)`` rows, reading each file once regardless of its age."""
    reader = _with_recursive_lookup(spark.readStream, name).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    return reader.text(folder).select(
        source_file(spark, folder), F.col("value").alias("line")
    )


def scan_text_files(
    spark: SparkSession, folder: str, pattern: str = "", name: str = "*"
) -> DataFrame:
    """Read each small, non-empty text file as a ``(source_file, content)`` row. Each task reads many files."""
    files_df = _with_recursive_lookup(spark.read, name).text(
        f"{folder}/{pattern}", wholetext=True
    )
    return files_df.select(source_file(spark, folder), F.col("value").alias("content"))


def scan_binary_files(
    spark: SparkSession, folder: str, pattern: str = "", name: str = "*"
) -> DataFrame:
    """Read each binary file (up to 2 GB) as a ``(source_file, length, content)`` row."""
    files_df = (
        _with_recursive_lookup(spark.read, name)
        .format("binaryFile")
        .load(f"{folder}/{pattern}")
    )
    return files_df.select(source_file(spark, folder), "length", "content")


def month_folders(day: date) -> list[str]:
    """Return the ``<year>/<month>`` paths for a date. Producers write the month both with and without zero padding."""
    return sorted({f"{day.year}/{day.month}", f"{day.year}/{day.month:02d}"})


def scan_month(spark: SparkSession, folder: str, dataset: str, day: date) -> DataFrame:
    """Read one month's lines from ``<dataset>/<year>/<month>`` without listing other months' directories."""
    pattern = f"{dataset}/{{{','.join(month_folders(day))}}}"
    if not storage.find(spark, f"{folder}/{pattern}"):
        return create_local_dataframe(spark, [], "source_file string, line string")
    return scan_lines(spark, folder, pattern)


def scan_json_inferred(
    spark: SparkSession, folder: str, pattern: str = "", name: str = "*"
) -> DataFrame:
    """Read JSON lines, inferring the schema in an extra full pass. Use to explore files with no declared schema."""
    return (
        _with_recursive_lookup(spark.read, name)
        .json(f"{folder}/{pattern}")
        .select(source_file(spark, folder), "*")
    )


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory. If ``load_seq`` is missing, derive it from the file path and row index."""
    df = spark.read.parquet(path)
    if LOAD_ORDER in df.columns:
        return df
    return df.select(
        F.struct("_metadata.file_path", "_metadata.row_index").alias(LOAD_ORDER), "*"
    )


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode file contents into ``(source_file, line_no, line)`` rows. An empty file yields one empty line."""
    lines = files_df.select(
        "source_file", F.posexplode(F.split("content", "\n")).alias("index", "line")
    )
    return lines.select("source_file", (F.col("index") + 1).alias("line_no"), "line")
