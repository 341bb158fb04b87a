"""Queries that run the arrivals jobs on landed tables, write to a scratch directory and return the output."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.jobs import arrival_months, arrivals, staging
from starforge.operators.joins import salted_lookup
from starforge.plans.arrivals import (
    clean_arrivals,
    build_dim_arrival_date,
    parse_port_entries,
)
from starforge.sinks.files import read_parquet
from starforge.sources.tables import read_table, read_tables
from starforge.storage import new_scratch_path


def arrival_files_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the SAS transport files into one Parquet table."""
    folder = new_scratch_path(spark, "converted")
    staging.convert_arrivals(read_table(spark, data_dir, "arrival_files"), folder)
    return read_parquet(spark, f"{folder}/arrivals", staging.CONVERTED_ARRIVALS)


def arrivals_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema even if checks fail, and return the fact table joined to its visa types."""
    raw_df, port_lines = read_tables(spark, data_dir, "arrivals", "port_lines")
    folder = new_scratch_path(spark, "arrivals")
    arrivals.build_arrivals_star(
        raw_df, parse_port_entries(port_lines), folder, strict=False
    )
    fact = read_parquet(spark, f"{folder}/{arrivals.FACT}", schemas.ARRIVAL_FACT)
    visa_types = read_parquet(
        spark, f"{folder}/{arrivals.VISA_TYPES}", schemas.VISA_TYPES
    )
    return salted_lookup(fact, visa_types, ["visa_type_id"], ["visa_type"])


def _materialize_star(spark: SparkSession, data_dir: str) -> str:
    raw_df, port_lines, census = read_tables(
        spark, data_dir, "arrivals", "port_lines", "city_demographics"
    )
    folder = new_scratch_path(spark, "arrivals")
    lenient_options = {"strict": False, "sparse_share": Fraction(1)}
    arrivals.build_arrivals_star(
        raw_df, parse_port_entries(port_lines), folder, **lenient_options
    )
    fact = read_parquet(spark, f"{folder}/{arrivals.FACT}", schemas.ARRIVAL_FACT)
    arrivals.build_demographics_dimension(census, fact, folder, **lenient_options)
    return folder


def arrivals_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and demographics, then query only those tables for arrivals by state, month and visa type."""
    return arrivals.report_on_arrivals_star(spark, _materialize_star(spark, data_dir))


def arrivals_star_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and demographics, then query only those tables for per-state arrivals and measures."""
    return arrivals.report_on_arrivals_star(
        spark, _materialize_star(spark, data_dir), totals=True
    )


def arrival_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension: distinct arrival dates and their calendar attributes."""
    path = new_scratch_path(spark, "dates")
    arrivals.write_arrival_dates(
        build_dim_arrival_date(clean_arrivals(read_table(spark, data_dir, "arrivals"))),
        path,
    )
    return read_parquet(spark, path, schemas.ARRIVAL_DATES)


def demographics_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the census extract, warning about arrival states it does not cover."""
    census, raw_df = read_tables(spark, data_dir, "city_demographics", "arrivals")
    folder = new_scratch_path(spark, "demographics")
    states = clean_arrivals(raw_df).select(F.col("i94addr").alias("state"))
    arrivals.build_demographics_dimension(census, states, folder, strict=False)
    return read_parquet(
        spark, f"{folder}/{arrivals.DEMOGRAPHICS}", schemas.DEMOGRAPHICS
    )


def arrivals_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier months, load the latest month twice to simulate a redelivery, and return the fact table."""
    raw_df = read_table(spark, data_dir, "arrivals")
    star = arrival_months.MonthlyArrivals(spark, new_scratch_path(spark, "arrivals"))
    latest_month = arrival_months.get_latest_month(raw_df)
    arrival_months.refresh_arrival_months(
        raw_df.filter(~arrival_months.is_in_months(latest_month)), star
    )
    arrival_months.refresh_arrival_months(raw_df, star, latest_month)
    arrival_months.refresh_arrival_months(raw_df, star, latest_month)
    fact = star.read_fact().select(
        "year", "month", "id", "arr_date", "port_code", "state", "visa_type_id"
    )
    return salted_lookup(fact, star.visa_types.read(), ["visa_type_id"], ["visa_type"])
