"""Hourly load: stage the input, append all plays with hash keys, rebuild the dimensions and run quality checks.

The fact table, time dimension and audit tables are partitioned by run. A retry with the same run time
overwrites that run's partitions, so retries are idempotent. Scheduling is left to the caller.

Each run appends all logs it is given and builds the dimensions from them. If the input folder retains full history,
overwrite the fact table on each run, or use :mod:`starforge.streaming.ingest` to discover new files.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge import schemas
from starforge.functions.times import WeekdayNumbering
from starforge.jobs.staging import stage_music
from starforge.operators.checks import run_checks, sql_checks
from starforge.plans import music
from starforge.quality.music import NULL_CHECKS
from starforge.schemas import TEXT, WHOLE_DECIMAL, schema_of
from starforge.session import create_local_dataframe, run_concurrently
from starforge.sinks.catalog import Database, TableSpec
from starforge.sources.music import scan_delivery


def _run_partitioned_spec(name: str, schema: StructType) -> TableSpec:
    return TableSpec(name, schema_of(schema, run=TEXT), partition_by=["run"])


SONGPLAYS = _run_partitioned_spec("songplays", schemas.HASHED_SONGPLAYS)
TIME = _run_partitioned_spec("time", schemas.TIME)
USERS = TableSpec("users", schemas.USERS)
SONGS = TableSpec("songs", schema_of(schemas.SONGS, duration=WHOLE_DECIMAL))
ARTISTS = TableSpec(
    "artists",
    schema_of(schemas.ARTISTS, latitude=WHOLE_DECIMAL, longitude=WHOLE_DECIMAL),
)
STAR = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

REJECTED_PLAYS = _run_partitioned_spec("songplays_rejects", schemas.REJECTED_EVENT)
RUN_CHECKS = _run_partitioned_spec("run_checks", schemas.CHECK_RESULT)
RUNS = _run_partitioned_spec("runs", schema_of(status=TEXT))


class HourlyRun(NamedTuple):
    """A run's ID, status (``succeeded`` or ``failed``) and check results."""

    run: str
    status: str
    checks: list[Row]


def run_hourly_load(
    log_lines: DataFrame,
    song_files: DataFrame,
    database: Database,
    run_time: datetime,
    replace_fact: bool = False,
) -> HourlyRun:
    """Load one run's input. With ``replace_fact``, its plays overwrite those of all earlier runs.

    The result is also recorded in the ``run_checks`` and ``runs`` tables. An interrupted run
    keeps the status ``started``.
    """
    spark = database.spark
    run_id = run_time.strftime("%Y%m%dT%H%M%S")
    run_partition = {"run": run_id}

    def record_status(status: str) -> None:
        database.replace(
            RUNS,
            create_local_dataframe(spark, [(status,)], "status string"),
            run_partition,
        )

    def write_run_rows(table: TableSpec, df: DataFrame) -> None:
        if replace_fact:
            database.replace(table, df.withColumn("run", F.lit(run_id)))
        else:
            database.replace(table, df, run_partition)

    database.create(*STAR, REJECTED_PLAYS, RUN_CHECKS, RUNS)
    record_status("started")
    events, song_catalog = stage_music(log_lines, song_files, database)
    plays = music.validate_hashable_plays(events)
    rounded_catalog = music.cast_to_whole_numbers(song_catalog)

    def load_fact_and_time() -> None:
        # Overwrite this run's partition in both tables to keep one time row per fact row without rescanning earlier runs.
        write_run_rows(
            SONGPLAYS,
            music.fact_plays_hashed(plays.accepted, song_catalog).select(
                schemas.SONGPLAYS.names
            ),
        )
        write_run_rows(
            TIME,
            music.build_time_rows(
                database.read(SONGPLAYS).filter(F.col("run") == run_id),
                WeekdayNumbering.SUNDAY_0,
            ),
        )

    run_concurrently(
        spark,
        load_fact_and_time,
        lambda: database.replace(REJECTED_PLAYS, plays.rejected, run_partition),
        lambda: database.replace(
            USERS, music.get_distinct_users(music.filter_plays(events))
        ),
        lambda: database.replace(SONGS, music.get_distinct_songs(rounded_catalog)),
        lambda: database.replace(ARTISTS, music.get_distinct_artists(rounded_catalog)),
    )

    check_results = run_checks(
        sql_checks(
            spark, NULL_CHECKS, {table.name: database.read(table) for table in STAR}
        )
    )
    database.replace(
        RUN_CHECKS,
        create_local_dataframe(spark, check_results, schemas.CHECK_RESULT),
        run_partition,
    )
    status = "succeeded" if all(result.passed for result in check_results) else "failed"
    record_status(status)
    return HourlyRun(run_id, status, check_results)


def run_hourly_load_from_files(
    spark: SparkSession,
    input_folder: str,
    database: str,
    run_time: datetime,
    backfill: bool = False,
    replace_fact: bool = False,
) -> HourlyRun:
    """Load and validate one scheduled run's files; a backfill reads only the logs for the run's month."""
    log_lines, song_files = scan_delivery(
        spark, input_folder, run_time if backfill else None
    )
    return run_hourly_load(
        log_lines, song_files, Database(spark, database), run_time, replace_fact
    )
