"""Arrivals star schema: a border arrivals fact table with date, visa type and port dimensions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.missing import nan_to_null
from starforge.functions.times import WeekdayNumbering, calendar_parts, sas_date
from starforge.operators.cleaning import nans_to_null, require_values
from starforge.operators.keys import replace_with_surrogate_key, build_value_dimension
from starforge.operators.ranking import dedup_by_key
from starforge.schemas import ARRIVAL_DATES, PORTS
from starforge.session import run_concurrently
from starforge.sources.tables import LOAD_ORDER
from starforge.storage import materialize

# Maps raw arrival column names to fact table column names.
FACT_COLUMN_MAPPING = {
    "cicid": "id",
    "i94yr": "year",
    "i94mon": "month",
    "i94cit": "birth_country_code",
    "i94res": "residence_code",
    "i94port": "port_code",
    "i94mode": "arr_mode",
    "i94addr": "state",
    "depdate": "dep_date",
    "i94bir": "age",
    "i94visa": "visa_code",
    "visapost": "visa_post",
    "entdepa": "arr_flag",
    "entdepd": "dep_flag",
    "matflag": "match_flag",
    "biryear": "birth_year",
    "dtaddto": "stay_until",
    "admnum": "adm_num",
    "fltno": "flight_num",
    "visatype": "visa_type",
}


class ArrivalsStar(NamedTuple):
    """The fact table, its row counts by key (``fact_rows``) for cheap validation, and its three dimensions."""

    fact: DataFrame
    fact_keys: DataFrame
    dates: DataFrame
    visa_types: DataFrame
    ports: DataFrame


def clean_arrivals(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by record id, keeping the first row loaded. Drop rows without an id and convert NaN to null."""
    valid_df = require_values(raw_df, ["cicid"]).accepted
    return nans_to_null(
        dedup_by_key(valid_df, ["cicid"], [LOAD_ORDER]).drop(LOAD_ORDER)
    )


def build_dim_visa_type(
    arrivals: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build the visa type dimension with ids, including null. If ``existing`` is given, return only new rows."""
    return build_value_dimension(
        arrivals.select(F.col("visatype").alias("visa_type")),
        "visa_type",
        "visa_type_id",
        existing,
    )


def build_dim_arrival_date(
    arrivals: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build the arrival date dimension with calendar parts and ids. If ``existing`` is given, return only new rows."""
    days = build_value_dimension(
        arrivals.select(nan_to_null(F.col("arrdate")).alias("arrdate")),
        "arrdate",
        "id",
        existing,
    )
    date_parts = calendar_parts(F.col("arr_date"), WeekdayNumbering.SUNDAY_1)
    dates = days.withColumn("arr_date", sas_date(F.col("arrdate")))
    return dates.withColumns(
        {f"arr_{name}": part for name, part in date_parts.items()}
    ).select(ARRIVAL_DATES.names)


def build_fact_arrivals(arrivals: DataFrame, visa_types: DataFrame) -> DataFrame:
    """Build the fact table from cleaned arrivals: rename columns, look up the visa type id and add the arrival date."""
    fact = replace_with_surrogate_key(
        arrivals.withColumnsRenamed(FACT_COLUMN_MAPPING),
        visa_types,
        "visa_type",
        "visa_type_id",
    )
    return fact.withColumn("arr_date", sas_date(F.col("arrdate")))


def parse_port_entries(port_lines: DataFrame) -> DataFrame:
    """Parse the port list into ``line_no`` and trimmed fields, skipping the header and empty lines."""
    header_line_no = port_lines.agg(F.min("line_no")).scalar()
    fields = F.split("line", ";")
    entries = port_lines.filter(
        (F.col("line_no") > header_line_no) & (F.col("line") != "")
    )
    columns = [
        F.get(fields, index).alias(name) for index, name in enumerate(PORTS.names)
    ]
    return trim_ports(entries.select("line_no", *columns))


def trim_ports(entries: DataFrame) -> DataFrame:
    """Trim spaces from port fields and convert empty strings to null."""
    return entries.withColumns(
        {name: F.nullif(F.trim(name), F.lit("")) for name in PORTS.names}
    )


def build_dim_port(entries: DataFrame) -> DataFrame:
    """Build the port dimension from distinct entries. A code listed for two cities has two rows."""
    return entries.select(PORTS.names).distinct()


def model_arrivals(arrivals: DataFrame, ports: DataFrame) -> ArrivalsStar:
    """Build the star schema from cleaned arrivals and port entries.

    Surrogate keys are materialized here, so the fact table and dimensions stay consistent. Dimensions and
    checks derive from one small aggregate. Materialize ``arrivals`` if the fact table will also be written.
    """
    sample_id = F.when(F.count("cicid") == F.count("*"), F.min("cicid")).alias("cicid")
    key_counts = materialize(
        arrivals.groupBy("arrdate", "visatype").agg(
            sample_id, F.count("*").alias("fact_rows")
        )
    )
    dates, visa_types = run_concurrently(
        arrivals.sparkSession,
        lambda: build_dim_arrival_date(key_counts),
        lambda: build_dim_visa_type(key_counts),
    )
    fact = build_fact_arrivals(arrivals, visa_types)
    fact_keys = build_fact_arrivals(key_counts, visa_types)
    return ArrivalsStar(fact, fact_keys, dates, visa_types, build_dim_port(ports))
