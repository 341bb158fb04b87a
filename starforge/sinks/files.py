"""Read and write tables stored as plain Parquet or CSV directories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.columns import column
from starforge.session import create_local_dataframe, get_shuffle_partitions

# Standard CSV: embedded quotes are doubled and whitespace is preserved.
_QUOTED_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Hadoop's local file system writes a checksum file for every file and, without its native library, spawns a
# process to set the permissions of each. Other file systems ignore these settings.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def rebalance(frame: DataFrame, by: Sequence[str]) -> DataFrame:
    """Colocate the rows of each output partition so that it is written as a few well-sized files.

    Unlike ``repartition``, a rebalance splits a skewed partition across as many tasks as needed.
    """
    return frame.hint("rebalance", *by) if by else frame


def repartition_by_range(
    frame: DataFrame, by: Sequence[str | Column], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows on ``by`` into evenly sized partitions.

    Ties are broken by a row hash, which includes the input partition ID to spread exact duplicates.
    """
    range_keys = [*map(column, by), F.xxhash64(*map(column, frame.columns), "_task")]
    tagged_df = frame.withColumn("_task", F.spark_partition_id())
    repartitioned_df = (
        tagged_df.repartitionByRange(num_partitions, *range_keys)
        if num_partitions
        else tagged_df.repartitionByRange(*range_keys)
    )
    return repartitioned_df.drop("_task")


def repartition_for_small_partitions(frame: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like :func:`rebalance`, but for many small partitions: spread the cost of opening files across all tasks."""
    return repartition_by_range(frame, by, get_shuffle_partitions(frame.sparkSession))


def repartition_by_hour(frame: DataFrame, timestamp_col: str) -> DataFrame:
    """Hash-partition by hour, which needs no sampling. Salting with the input partition ID spreads skewed hours."""
    timestamp = column(timestamp_col)
    return frame.repartition(
        F.to_date(timestamp), F.hour(timestamp), F.spark_partition_id()
    )


def write_parquet(
    frame: DataFrame, path: str, by: Sequence[str] = (), **options: str
) -> None:
    """Overwrite the whole table at ``path``, partitioned on ``by``, without a shuffle."""
    frame.write.options(partitionOverwriteMode="static", **options).parquet(
        path, "overwrite", list(by)
    )


def write_partitioned(frame: DataFrame, path: str, by: Sequence[str]) -> None:
    """Rebalance on the partition columns, then overwrite the whole table at ``path``."""
    write_parquet(rebalance(frame, by), path, by)


def write_small_partitions(frame: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite a table of many small partitions. Skip checksum files, since Parquet has page-level checksums."""
    write_parquet(
        repartition_for_small_partitions(frame, by), path, by, **_NO_CHECKSUM_OPTIONS
    )


def overwrite_partitions(frame: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``frame``, replacing them once all have been written."""
    frame.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(by)
    )


def truncate_partition(
    spark: SparkSession, path: str, schema: StructType, partition: Mapping[str, object]
) -> None:
    """Remove all rows from one partition, which :func:`overwrite_partitions` cannot do."""
    partition_dir = "/".join(f"{name}={value}" for name, value in partition.items())
    write_parquet(
        create_local_dataframe(spark, [], schema).drop(*partition),
        f"{path}/{partition_dir}",
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the types and column order of ``schema``, even if it is partitioned or empty."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select([column(name) for name in schema.names])
    )


def write_csv_quoted(frame: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` as CSV, with a header and every field quoted."""
    frame.write.options(**_QUOTED_CSV_OPTIONS).csv(
        path, mode="overwrite", quoteAll=True
    )


def read_csv_quoted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv_quoted`. CSV cannot distinguish empty strings from null; both become null."""
    return spark.read.options(**_QUOTED_CSV_OPTIONS).csv(path, schema, multiLine=True)
