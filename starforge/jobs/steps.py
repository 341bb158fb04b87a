"""Generic tasks on catalog tables that a scheduler can compose into a custom pipeline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Row, SparkSession

from starforge.jobs.report import Report, report_metrics
from starforge.jobs.staging import get_rejects_spec, stage_json
from starforge.operators.checks import Value, run_checks, sql_checks
from starforge.sinks.catalog import Database
from starforge.sources.files import scan_lines


def stage_table(
    spark: SparkSession,
    input_folder: str,
    database: str,
    table: str,
    paths: Sequence[str] | None = None,
) -> Report:
    """Overwrite an existing table from all JSON lines in a folder, mapping fields by column name or JSON path."""
    target = Database(spark, database)
    spec = target.describe(table)
    stage_json(scan_lines(spark, input_folder), target, spec, paths)
    return report_metrics(
        table, staged=target.read(spec), rejected=target.read(get_rejects_spec(spec))
    )


def load_table(
    spark: SparkSession, database: str, table: str, sql: str, mode: str = "append"
) -> None:
    """Run a query over the database's tables and append to or overwrite an existing table with the result."""
    target = Database(spark, database)
    target.load_query(target.describe(table), sql, target.tables(), mode)


def check_tables(
    spark: SparkSession,
    database: str,
    checks: Mapping[str, tuple[str, Value]],
    strict: bool = True,
) -> list[Row]:
    """Run named SQL checks over the database's tables, comparing each query's first value to the expected value."""
    return run_checks(
        sql_checks(spark, checks, Database(spark, database).tables()), strict
    )
