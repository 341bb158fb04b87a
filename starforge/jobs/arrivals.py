"""Clean, model and validate the arrivals star schema and the demographics dimension before writing them."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.jobs.report import Report, report_metrics
from starforge.operators.checks import expect_coverage, expect_not_null, run_checks
from starforge.operators.cleaning import nullify_columns, conform_to_schema
from starforge.operators.profile import SPARSE_THRESHOLD, measure_sparsity
from starforge.plans.arrivals import (
    FACT_COLUMN_MAPPING,
    clean_arrivals,
    model_arrivals,
    trim_ports,
)
from starforge.plans.demographics import (
    EXTRACT_HEADERS,
    clean_demographics,
    build_dim_demographics,
)
from starforge.quality.arrivals import MIN_ARRIVALS, check_row_count, build_star_checks
from starforge.reports import arrivals_star
from starforge.schemas import ARRIVAL_FACT, CHECK_RESULT, CITY_DEMOGRAPHICS, schema_of
from starforge.session import create_local_dataframe, run_concurrently
from starforge.sinks.files import (
    read_parquet,
    repartition_for_small_partitions,
    write_parquet,
)
from starforge.sources.delimited import scan_csv_text
from starforge.sources.files import scan_parquet
from starforge.sources.tables import LOAD_ORDER
from starforge.storage import materialize, release

FACT = "fact_immigration"
DATES = "dim_arr_date"
VISA_TYPES = "dim_visa_type"
PORTS = "dim_port_code"
DEMOGRAPHICS = "dim_demographic"
CHECKS = "checks"

MONTH_PARTITION_COLS = ("year", "month")
WEEK_PARTITION_COLS = ("arr_year", "arr_month", "arr_week")


def write_arrival_dates(dates: DataFrame, path: str) -> None:
    """Overwrite the date dimension, partitioned by year, month and week."""
    write_parquet(
        repartition_for_small_partitions(dates, WEEK_PARTITION_COLS),
        path,
        WEEK_PARTITION_COLS,
    )


def build_arrivals_star(
    raw_df: DataFrame,
    ports: DataFrame,
    output_folder: str,
    min_rows: int = MIN_ARRIVALS,
    strict: bool = True,
    sparse_share: Fraction = SPARSE_THRESHOLD,
) -> Report:
    """Overwrite the fact table and its date, visa type and port dimensions.

    In strict mode a failed check raises and nothing is written; otherwise the failure is only recorded in
    the ``checks`` table. A column whose fraction of missing values exceeds ``sparse_share`` is dropped from
    the fact table, or set to null if it is part of the declared schema.
    """
    spark = raw_df.sparkSession
    rows_before, sparse_cols = measure_sparsity(raw_df.drop(LOAD_ORDER), sparse_share)
    check_results = run_checks([check_row_count(raw_df, min_rows, rows_before)], strict)
    cols_to_drop = [
        name
        for name in sparse_cols
        if name not in FACT_COLUMN_MAPPING and name not in ARRIVAL_FACT.names
    ]
    clean_df = materialize(
        nullify_columns(clean_arrivals(raw_df), sparse_cols).drop(*cols_to_drop)
    )
    star = model_arrivals(clean_df, ports)
    check_results += run_checks(build_star_checks(star, ports), strict)

    rows_after, *_ = run_concurrently(
        spark,
        lambda: star.fact_keys.agg(F.sum("fact_rows")).first()[0] or 0,
        lambda: write_parquet(
            star.fact, f"{output_folder}/{FACT}", MONTH_PARTITION_COLS
        ),
        lambda: write_arrival_dates(star.dates, f"{output_folder}/{DATES}"),
        lambda: write_parquet(star.visa_types, f"{output_folder}/{VISA_TYPES}"),
        lambda: write_parquet(star.ports, f"{output_folder}/{PORTS}"),
        lambda: write_parquet(
            create_local_dataframe(spark, check_results, CHECK_RESULT),
            f"{output_folder}/{CHECKS}",
        ),
    )
    release(clean_df)
    column_count = len(raw_df.drop(LOAD_ORDER).columns)
    return report_metrics(
        "arrivals star",
        rows_before=rows_before,
        rows_after=rows_after,
        columns_before=column_count,
        columns_after=column_count - len(sparse_cols),
        failed_checks=sum(not result.passed for result in check_results),
    )


def build_demographics_dimension(
    raw_df: DataFrame,
    arrival_states: DataFrame,
    output_folder: str,
    strict: bool = True,
    sparse_share: Fraction = SPARSE_THRESHOLD,
) -> Report:
    """Overwrite the demographics dimension. In strict mode a null state code raises and nothing is written.

    Values in the ``state`` column of ``arrival_states`` that are missing from the dimension only log a warning,
    since travellers are known to report invalid states.
    """
    rows_before, sparse_cols = measure_sparsity(raw_df.drop(LOAD_ORDER), sparse_share)
    dimension = build_dim_demographics(clean_demographics(raw_df, sparse_cols))
    run_checks([expect_not_null("state_code_null", dimension, "state_code")], strict)
    (coverage,), _ = run_concurrently(
        raw_df.sparkSession,
        lambda: run_checks(
            [
                expect_coverage(
                    "state_coverage", arrival_states, "state", dimension, "state_code"
                )
            ]
        ),
        lambda: write_parquet(dimension, f"{output_folder}/{DEMOGRAPHICS}"),
    )
    return report_metrics(
        "demographics",
        rows_before=rows_before,
        rows_after=dimension,
        columns_before=len(CITY_DEMOGRAPHICS),
        columns_after=len(CITY_DEMOGRAPHICS) - len(sparse_cols),
        uncovered_states=coverage.observed,
    )


def build_arrivals_star_from_files(
    spark: SparkSession,
    arrivals_path: str,
    ports_path: str,
    output_folder: str,
    min_rows: int = MIN_ARRIVALS,
    strict: bool = True,
    demographics_path: str | None = None,
) -> dict[str, Report]:
    """Build the arrivals star schema from Parquet, a semicolon-delimited port list and optional demographics."""
    ports = trim_ports(scan_csv_text(spark, ports_path, sep=";", quote=""))
    raw_df = scan_parquet(spark, arrivals_path)
    reports = {
        "arrivals": build_arrivals_star(raw_df, ports, output_folder, min_rows, strict)
    }
    if demographics_path:
        reports["demographics"] = build_demographics_dimension_from_files(
            spark, demographics_path, output_folder, strict
        )
    return reports


def scan_demographics(spark: SparkSession, path: str) -> DataFrame:
    """Read the census extract from semicolon-delimited CSV with either the published headers or schema column names."""
    raw_df = scan_csv_text(spark, path, sep=";").withColumnsRenamed(EXTRACT_HEADERS)
    schema = schema_of(raw_df.select(LOAD_ORDER).schema, CITY_DEMOGRAPHICS)
    return conform_to_schema(raw_df.select(schema.names), schema)


def build_demographics_dimension_from_files(
    spark: SparkSession, demographics_path: str, star_folder: str, strict: bool = True
) -> Report:
    """Load the demographics dimension from semicolon-delimited CSV into an existing arrivals star schema."""
    states = read_parquet(spark, f"{star_folder}/{FACT}", ARRIVAL_FACT).select("state")
    return build_demographics_dimension(
        scan_demographics(spark, demographics_path), states, star_folder, strict
    )


def report_on_arrivals_star(
    spark: SparkSession, star_folder: str, totals: bool = False
) -> DataFrame:
    """Report arrivals by state, month and visa type, or per-state ``totals``, from an existing star schema."""
    table_schemas = {
        FACT: ARRIVAL_FACT,
        DATES: schemas.ARRIVAL_DATES,
        VISA_TYPES: schemas.VISA_TYPES,
        PORTS: schemas.PORTS,
        DEMOGRAPHICS: schema_of(schemas.DEMOGRAPHICS, is_city_row=schemas.BOOLEAN),
    }
    tables = [
        read_parquet(spark, f"{star_folder}/{name}", schema)
        for name, schema in table_schemas.items()
    ]
    star = arrivals_star.StoredArrivalsStar(*tables)
    return (
        arrivals_star.state_totals(star)
        if totals
        else arrivals_star.monthly_states(star)
    )
