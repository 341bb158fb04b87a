"""Profiling, data quality and audit queries over the landing tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.times import millis_to_hour, millis_to_timestamp
from starforge.jobs.report import report_metrics
from starforge.operators import profile
from starforge.operators.checks import expect_value, run_checks, sql_checks
from starforge.operators.difference import diff_tables, count_changes
from starforge.operators.merge import union_all
from starforge.plans.arrivals import clean_arrivals, model_arrivals, parse_port_entries
from starforge.plans.demographics import clean_demographics
from starforge.plans.music import (
    SONG_ID_COLUMNS,
    validate_artist_events,
    get_distinct_artists,
    fact_plays_matched,
    filter_plays,
    deduplicate_songs,
    validate_hashable_plays,
    validate_catalog_ids,
)
from starforge.quality import arrivals, music
from starforge.schemas import CHECK_RESULT
from starforge.session import create_local_dataframe, run_concurrently
from starforge.sources.labels import parse_code_labels
from starforge.sources.tables import LOAD_ORDER, read_table, read_tables
from starforge.storage import materialize

STAGING_MAX_TEXT_BYTES = 256


def _union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in the raw arrivals and demographics columns, flagging those too sparse to keep."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("arrivals", "city_demographics")
    }
    return _union_table_reports(
        {
            name: profile.profile_missing_values(df.drop(LOAD_ORDER))
            for name, df in tables.items()
        }
    )


def column_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cardinality of each arrivals column to identify candidate keys and dimensions."""
    return profile.profile_cardinality(
        read_table(spark, data_dir, "arrivals").drop(LOAD_ORDER)
    )


def staging_length_overflows(
    spark: SparkSession, data_dir: str, max_bytes: int = STAGING_MAX_TEXT_BYTES
) -> DataFrame:
    """Report which string columns in the music data would overflow a database column of ``max_bytes``."""
    tables = {
        name: read_table(spark, data_dir, name).drop("source_file")
        for name in ("activity_log", "song_catalog")
    }
    return _union_table_reports(
        {
            name: profile.profile_string_lengths(df, max_bytes)
            for name, df in tables.items()
        }
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column counts for arrivals and demographics before and after cleaning, with drop reasons."""
    raw_arrivals, raw_demographics = read_tables(
        spark, data_dir, "arrivals", "city_demographics"
    )
    arrivals_report, demographics_report = run_concurrently(
        spark,
        lambda: arrivals.arrivals_cleaning_report(raw_arrivals),
        lambda: arrivals.demographics_cleaning_report(raw_demographics),
    )
    return _union_table_reports(
        {"arrivals": arrivals_report, "city_demographics": demographics_report}
    )


def music_null_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the scheduled load's SQL null checks on a star schema built without rejecting invalid rows."""
    star = music.build_unvalidated_star(
        *read_tables(spark, data_dir, "activity_log", "song_catalog")
    )
    return create_local_dataframe(
        spark,
        run_checks(sql_checks(spark, music.NULL_CHECKS, star), strict),
        CHECK_RESULT,
    )


def sql_value_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run SQL checks on the events against expected string, date, timestamp, boolean, numeric and null values."""
    events = read_table(spark, data_dir, "activity_log")
    ts = F.col("ts")
    plays = filter_plays(events).withColumns(
        {"start_time": millis_to_timestamp(ts), "hour_start": millis_to_hour(ts)}
    )
    views = {"events": events, "plays": plays}
    checks = [
        expect_value(spark, name, *check, views)
        for name, check in music.VALUE_CHECKS.items()
    ]
    results = run_checks(checks, strict)
    schema = "check_name string, observed string, expected string, passed boolean, outcome string"
    return create_local_dataframe(spark, results, schema).drop("passed")


def songs_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs that would be added, removed or changed by rebuilding the stored table from the catalog."""
    stored_songs, catalog = read_tables(spark, data_dir, "stored_songs", "song_catalog")
    diff = materialize(
        diff_tables(
            stored_songs,
            deduplicate_songs(validate_catalog_ids(catalog).accepted),
            ["song_id"],
        )
    )
    report_metrics("songs compared", **count_changes(diff))
    return diff.filter(F.col("change") != "equal")


def music_constraint_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check key constraints on the warehouse's plays and artists combined with the stored users and songs."""
    events, catalog = read_tables(spark, data_dir, "activity_log", "song_catalog")
    users, songs = read_tables(spark, data_dir, "stored_users", "stored_songs")
    songplays = materialize(
        fact_plays_matched(validate_artist_events(events).accepted, catalog).select(
            "user_id", *SONG_ID_COLUMNS
        )
    )
    star = {
        "songplays": songplays,
        "users": users,
        "songs": songs,
        "artists": get_distinct_artists(catalog),
    }
    return create_local_dataframe(
        spark, run_checks(music.build_constraint_checks(star), strict), CHECK_RESULT
    )


def arrivals_star_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the arrivals star schema's quality checks on its keys only, without writing the tables."""
    raw_arrivals, port_lines = read_tables(spark, data_dir, "arrivals", "port_lines")
    ports = parse_port_entries(port_lines)
    star = model_arrivals(clean_arrivals(raw_arrivals), ports)
    checks = [
        arrivals.check_row_count(raw_arrivals),
        *arrivals.build_star_checks(star, ports),
    ]
    return create_local_dataframe(spark, run_checks(checks, strict), CHECK_RESULT)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user, song and artist ids in dimensions built from distinct records."""
    return music.find_duplicate_dimension_keys(
        *read_tables(spark, data_dir, "activity_log", "song_catalog")
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that would be orphaned if the plays were loaded against the stored dimensions."""
    events, *reference_tables = read_tables(
        spark, data_dir, "activity_log", "song_catalog", "stored_users", "stored_songs"
    )
    return music.find_orphaned_keys(filter_plays(events), *reference_tables)


def play_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hashed play keys and the cause of each."""
    events, catalog = read_tables(spark, data_dir, "activity_log", "song_catalog")
    return music.find_hashed_key_collisions(
        validate_hashable_plays(events).accepted, catalog
    )


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many plays each of the four match rules resolves, drops or duplicates."""
    events, catalog = read_tables(spark, data_dir, "activity_log", "song_catalog")
    return music.compare_match_rules(filter_plays(events), catalog)


def state_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states that appear in arrivals but are missing from demographics."""
    raw_arrivals, raw_demographics = read_tables(
        spark, data_dir, "arrivals", "city_demographics"
    )
    return arrivals.find_uncovered_states(
        clean_arrivals(raw_arrivals), clean_demographics(raw_demographics)
    )


def arrival_code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country, port, travel mode and state codes in arrivals that are missing from the code lists."""
    raw_arrivals, label_files = read_tables(spark, data_dir, "arrivals", "label_files")
    return arrivals.find_unknown_codes(raw_arrivals, parse_code_labels(label_files))
