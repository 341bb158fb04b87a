"""Incremental monthly loads of the arrivals star schema. Any month can be redelivered and reloaded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.jobs.arrivals import MONTH_PARTITION_COLS, DATES, FACT, VISA_TYPES
from starforge.jobs.report import Report, report_metrics
from starforge.operators.cleaning import nans_to_null, require_values
from starforge.operators.ranking import dedup_by_key
from starforge.plans.arrivals import (
    build_dim_arrival_date,
    build_dim_visa_type,
    build_fact_arrivals,
)
from starforge.session import create_local_dataframe, run_concurrently
from starforge.sinks.files import (
    truncate_partition,
    rebalance,
    read_parquet,
    overwrite_partitions,
)
from starforge.sinks.loads import AppendOnlyTable
from starforge.sources.files import scan_parquet
from starforge.sources.tables import LOAD_ORDER
from starforge.storage import materialize, release

ARRIVAL_RECORD_KEY = ("i94yr", "i94mon", "cicid")
_MONTH_SCHEMA = schemas.schema_of(i94yr=schemas.DOUBLE, i94mon=schemas.DOUBLE)

Month = tuple[float, float]
"""The year and month of a monthly batch."""


class MonthlyArrivals:
    """The tables of a monthly star schema, stored under one folder that need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.fact_path = f"{folder}/{FACT}"
        self.dates = AppendOnlyTable(spark, f"{folder}/{DATES}", schemas.ARRIVAL_DATES)
        self.visa_types = AppendOnlyTable(
            spark, f"{folder}/{VISA_TYPES}", schemas.VISA_TYPES
        )

    def read_fact(self) -> DataFrame:
        """Read all loaded months of the fact table."""
        return read_parquet(self.spark, self.fact_path, schemas.ARRIVAL_FACT)


def is_in_months(months: Sequence[Month]) -> Column:
    """Return a predicate that matches raw records in any of the given months."""
    conditions = [
        F.col("i94yr").eqNullSafe(year) & F.col("i94mon").eqNullSafe(month)
        for year, month in months
    ]
    return reduce(or_, conditions, F.lit(False))


def get_latest_month(raw_df: DataFrame) -> list[Month]:
    """Return a list containing the latest month with a valid record, or an empty list if there is none."""
    latest_month = (
        require_values(raw_df, ARRIVAL_RECORD_KEY)
        .accepted.agg(F.max(F.struct("i94yr", "i94mon")))
        .first()[0]
    )
    return [tuple(latest_month)] if latest_month else []


def refresh_arrival_months(
    raw_df: DataFrame, star: MonthlyArrivals, months: Sequence[Month] | None = None
) -> Report:
    """Load the given months (by default all in ``raw_df``), overwriting only their fact partitions.

    The dimensions are append-only and loaded first, so IDs in other months stay valid and an
    interrupted refresh is safe to retry. A month with no valid records has its partition truncated.
    """
    accepted, rejected = require_values(raw_df, ARRIVAL_RECORD_KEY)
    if months is not None:
        accepted = accepted.filter(is_in_months(months))
        rejected = rejected.filter(
            is_in_months(months) | (F.col("reason") != "missing_cicid")
        )
    clean_df = materialize(
        nans_to_null(dedup_by_key(accepted, ARRIVAL_RECORD_KEY, [LOAD_ORDER]))
    )
    metrics, *_ = run_concurrently(
        star.spark,
        lambda: report_metrics("arrival months", loaded=clean_df, rejected=rejected),
        lambda: star.dates.append(build_dim_arrival_date(clean_df, star.dates.read())),
        lambda: star.visa_types.append(
            build_dim_visa_type(clean_df, star.visa_types.read())
        ),
    )
    fact = build_fact_arrivals(clean_df, star.visa_types.read()).select(
        schemas.ARRIVAL_FACT.names
    )
    is_single_month = months is not None and len(months) == 1
    overwrite_partitions(
        fact if is_single_month else rebalance(fact, MONTH_PARTITION_COLS),
        star.fact_path,
        MONTH_PARTITION_COLS,
    )

    candidate_months = (
        rejected.select(_MONTH_SCHEMA.names).dropna()
        if months is None
        else create_local_dataframe(star.spark, months, _MONTH_SCHEMA)
    )
    for empty_month in (
        candidate_months.subtract(clean_df.select(_MONTH_SCHEMA.names))
        .select(F.array("*").cast("array<string>"))
        .collect()
    ):
        truncate_partition(
            star.spark,
            star.fact_path,
            schemas.ARRIVAL_FACT,
            dict(zip(MONTH_PARTITION_COLS, empty_month[0])),
        )
    release(clean_df)
    return metrics


def refresh_arrival_months_from_files(
    spark: SparkSession,
    arrivals_path: str,
    star_folder: str,
    months: Sequence[Month] | None = None,
) -> Report:
    """Add or overwrite months in the monthly arrivals star schema from Parquet records."""
    return refresh_arrival_months(
        scan_parquet(spark, arrivals_path), MonthlyArrivals(spark, star_folder), months
    )
