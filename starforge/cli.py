"""Command-line interface: one subcommand per job, plus ``query`` for queries over landed tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs import (
    arrival_months,
    arrivals,
    backfill,
    export,
    hourly,
    lake,
    listening,
    play_archive,
    quarantine,
    staging,
    star_merge,
    steps,
    warehouse,
)
from starforge.operators.checks import CheckFailed
from starforge.plans.listening import LOOKUP_TABLES
from starforge.quality.arrivals import MIN_ARRIVALS
from starforge.registry import QUERIES
from starforge.session import build_session
from starforge.sinks.compaction import TARGET_FILE_BYTES
from starforge.sinks.files import write_parquet
from starforge.streaming import ingest

log = logging.getLogger(__name__)


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a query over a folder of landed tables."""
    return QUERIES[name](spark, data_dir)


def _parse_month(text: str) -> tuple[int, int]:
    month_start = datetime.strptime(text, "%Y-%m")
    return month_start.year, month_start.month


def _load_json_file(path: str) -> object:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from None


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each argument is named after the job parameter it sets."""
    parser = argparse.ArgumentParser(
        prog="starforge", description="Dimensional ETL and data quality on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        subparser.set_defaults(job=job)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    def add_report_command(
        name: str, job: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, job, *positional_args)
        subparser.add_argument(
            "--output",
            help="write all rows there as Parquet, instead of showing the first",
        )
        return subparser

    add_command(
        "music-lake", lake.build_music_lake_from_files, "input_folder", "output_folder"
    )
    add_command("music-reset", warehouse.reset_music_database, "database").add_argument(
        "--location"
    )
    add_command(
        "music-warehouse",
        warehouse.load_music_warehouse_from_files,
        "input_folder",
        "database",
    )

    command = add_command(
        "music-hourly", hourly.run_hourly_load_from_files, "input_folder", "database"
    )
    command.add_argument(
        "run_time", type=datetime.fromisoformat, help="such as 2019-01-12T07:00"
    )
    command.add_argument("--backfill", action="store_true")
    command.add_argument(
        "--replace-fact", action="store_true", help="drop the plays of all earlier runs"
    )

    command = add_command(
        "music-merge",
        star_merge.merge_music_batch_from_files,
        "song_folder",
        "log_folder",
        "star_folder",
    )
    command.add_argument(
        "--load",
        type=int,
        help="the delivery's number; one that is already loaded is skipped",
    )

    command = add_command(
        "music-months",
        backfill.load_log_months_from_files,
        "input_folder",
        "output_path",
    )
    command.add_argument("run_date", type=date.fromisoformat, help="such as 2019-01-12")
    command.add_argument("--backfill", action="store_true")

    add_command(
        "music-ingest",
        ingest.ingest_events_from_files,
        "song_folder",
        "log_folder",
        "star_folder",
    )

    command = add_command(
        "music-export", export.export_dimensions_from_files, "song_folder"
    )
    command.add_argument(
        "connection",
        type=_load_json_file,
        help="a JSON file with url, user, password and other JDBC options",
    )
    command.add_argument(
        "--helper-columns",
        action="store_true",
        help="for a database that refuses NaN and infinity",
    )

    add_report_command(
        "music-report", star_merge.report_on_music_star, "star_folder"
    ).add_argument("--top", type=int)

    command = add_command("music-compact", play_archive.compact_archive, "archive_path")
    command.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)

    for command in (
        add_command(
            "logs-stage",
            quarantine.stage_logs_from_files,
            "log_folder",
            "staging_folder",
        ),
        add_command("logs-replay", quarantine.replay_quarantine, "staging_folder"),
    ):
        command.add_argument(
            "--zero-fractions",
            action="store_true",
            help="accept integers written like 12.0",
        )

    command = add_command(
        "listening",
        listening.build_listening_tables_from_files,
        "input_folder",
        "extract_path",
        "database",
    )
    command.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    add_report_command(
        "listening-read", listening.read_multiline_exports, "input_folder"
    )

    command = add_report_command("listening-find", listening.look_up, "database")
    command.add_argument("table", choices=[table.name for table in LOOKUP_TABLES])
    key_options = command.add_mutually_exclusive_group(required=True)
    key_options.add_argument("--key", nargs="+", default=(), metavar="VALUE")
    key_options.add_argument("--keys-path")

    command = add_command(
        "arrivals-convert",
        staging.convert_arrivals_from_files,
        "input_folder",
        "output_folder",
    )
    command.add_argument("--file-format", choices=["xpt", "sas7bdat"], default="xpt")

    command = add_command(
        "arrivals-star",
        arrivals.build_arrivals_star_from_files,
        "arrivals_path",
        "ports_path",
        "output_folder",
    )
    command.add_argument("--demographics-path")
    command.add_argument("--min-rows", type=int, default=MIN_ARRIVALS)
    command.add_argument(
        "--lenient",
        dest="strict",
        action="store_false",
        help="write even if a check fails",
    )

    command = add_command(
        "demographics",
        arrivals.build_demographics_dimension_from_files,
        "demographics_path",
        "star_folder",
    )
    command.add_argument(
        "--lenient",
        dest="strict",
        action="store_false",
        help="write even if a check fails",
    )

    command = add_report_command(
        "arrivals-report", arrivals.report_on_arrivals_star, "star_folder"
    )
    command.add_argument("--totals", action="store_true", help="one row per state")

    command = add_command(
        "arrivals-months",
        arrival_months.refresh_arrival_months_from_files,
        "arrivals_path",
        "star_folder",
    )
    command.add_argument(
        "--months",
        type=_parse_month,
        nargs="+",
        metavar="YYYY-MM",
        help="by default all that were delivered",
    )

    command = add_command(
        "stage", steps.stage_table, "input_folder", "database", "table"
    )
    command.add_argument(
        "--paths",
        nargs="+",
        metavar="PATH",
        help="one key or JSON path for each column, in order",
    )

    command = add_command("load", steps.load_table, "database", "table", "sql")
    command.add_argument("--mode", choices=["append", "replace"], default="append")

    command = add_command("check", steps.check_tables, "database")
    command.add_argument(
        "checks",
        type=_load_json_file,
        help='a JSON file such as {"name": ["SELECT ...", 0]}',
    )
    command.add_argument(
        "--lenient",
        dest="strict",
        action="store_false",
        help="run all checks and only warn",
    )

    command = add_report_command("query", run_query)
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument("data_dir")
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "queries:\n" + "\n".join(
        f"  {name:<30} {_get_doc_summary(query)}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a data quality check failed the run."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starforge").setLevel(logging.INFO)
    # Use the Hive metastore: tables in Spark's default in-memory catalog do not outlive the process.
    settings = {"spark.sql.catalogImplementation": "hive"} if "database" in args else {}
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    try:
        result = job(spark, **args)
    except CheckFailed as error:
        log.error("%s", error)
        return 1
    if output_path:
        write_parquet(result, output_path)
    elif isinstance(result, DataFrame):
        result.show()
    return int(isinstance(result, hourly.HourlyRun) and result.status == "failed")
