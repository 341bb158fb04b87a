"""Build the listening extract and three lookup tables from daily CSV exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.report import Report, report_metrics
from starforge.plans.listening import (
    EXTRACT_SCHEMA,
    LOOKUP_TABLES,
    LookupTable,
    build_listening_extract,
    parse_exports,
)
from starforge.session import run_concurrently
from starforge.sinks.catalog import Database
from starforge.sinks.files import write_csv_quoted
from starforge.sources.csv_records import scan_csv_records
from starforge.sources.delimited import scan_csv_shards
from starforge.sources.tables import LOAD_ORDER
from starforge.storage import materialize


def load_lookup_table(
    extract: DataFrame, database: Database, table: LookupTable
) -> Report:
    """Overwrite a lookup table with the latest record per key, bucketed and sorted for its query pattern."""
    database.create(table.spec)
    database.replace(table.spec, table.rows(extract))
    return report_metrics(table.name, rejected_records=table.writes(extract).rejected)


def build_listening_tables(
    records: DataFrame, extract_path: str, database: Database
) -> Report:
    """Overwrite the quoted CSV extract and the three lookup tables."""
    parsed = materialize(parse_exports(records))
    extract, rejected = build_listening_extract(parsed)
    database.create()
    metrics, *_ = run_concurrently(
        database.spark,
        lambda: report_metrics(
            "listening extract", read=parsed, rejected=rejected, written=extract
        ),
        lambda: write_csv_quoted(extract.select(EXTRACT_SCHEMA.names), extract_path),
        *[
            partial(load_lookup_table, extract, database, table)
            for table in LOOKUP_TABLES
        ],
    )
    return metrics


def _read_multiline_records(
    spark: SparkSession, folder: str, name: str = "*.csv"
) -> DataFrame:
    return scan_csv_records(spark, folder, name).withColumn(
        LOAD_ORDER, F.struct("source_file", "record_no")
    )


def read_multiline_exports(
    spark: SparkSession, input_folder: str, name: str = "*.csv"
) -> DataFrame:
    """Read CSV exports whose quoted fields may contain line breaks, numbering the records within each file.

    Malformed records are numbered and counted, but excluded from the result.
    """
    parsed = materialize(
        parse_exports(_read_multiline_records(spark, input_folder, name))
    )
    report_metrics(
        "exports", read=parsed, rejected=parsed.filter(F.col("defect").isNotNull())
    )
    return parsed.filter(F.col("defect").isNull()).select(
        f"{LOAD_ORDER}.*", *EXTRACT_SCHEMA.names
    )


def build_listening_tables_from_files(
    spark: SparkSession,
    input_folder: str,
    extract_path: str,
    database: str,
    multiline: bool = False,
) -> Report:
    """Build the listening extract and the lookup tables from a folder of UTF-8 CSV files with headers."""
    records = (
        _read_multiline_records(spark, input_folder)
        if multiline
        else scan_csv_shards(spark, input_folder)
    )
    return build_listening_tables(records, extract_path, Database(spark, database))


def look_up(
    spark: SparkSession,
    database: str,
    table: str,
    key: Sequence[object] = (),
    keys_path: str | None = None,
) -> DataFrame:
    """Query an existing lookup table by a single ``key`` or by a Parquet table of keys.

    A key is a prefix of the table's primary key. Only the matching bucket is read.
    """
    lookup_table = {t.name: t for t in LOOKUP_TABLES}[table]
    db = Database(spark, database)
    if keys_path:
        return lookup_table.find_all(
            db.scan(lookup_table.spec), spark.read.parquet(keys_path)
        )
    return lookup_table.find(db.read(lookup_table.spec), *key)
