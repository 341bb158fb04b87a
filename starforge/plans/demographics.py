"""Model the census extract, which has one row per city and race and repeats city-level measures on each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.cleaning import nullify_columns
from starforge.operators.keys import add_sequential_key
from starforge.operators.ranking import dedup_by_key
from starforge.schemas import CITY_DEMOGRAPHICS, DEMOGRAPHICS
from starforge.sources.tables import LOAD_ORDER

CITY_RACE_KEY = ("city", "state_code", "race")

# Maps the published extract's headers to column names.
EXTRACT_HEADERS = {
    "City": "city",
    "State": "state_name",
    "Median Age": "median_age",
    "Male Population": "male_population",
    "Female Population": "female_population",
    "Total Population": "total_population",
    "Number of Veterans": "number_of_veterans",
    "Foreign-born": "foreign_born",
    "Average Household Size": "average_household_size",
    "State Code": "state_code",
    "Race": "race",
    "Count": "count",
}


def deduplicate_by_city_and_race(
    raw_df: DataFrame, sparse_columns: Sequence[str] = ()
) -> DataFrame:
    """Set ``sparse_columns`` to null, then keep the first row loaded for each city and race."""
    return dedup_by_key(
        nullify_columns(raw_df, sparse_columns), CITY_RACE_KEY, [LOAD_ORDER]
    )


def clean_demographics(
    raw_df: DataFrame, sparse_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate, then drop rows with missing values outside ``sparse_columns``.

    A dropped row is never replaced by a later duplicate.
    """
    required_cols = [
        name for name in CITY_DEMOGRAPHICS.names if name not in sparse_columns
    ]
    return deduplicate_by_city_and_race(raw_df, sparse_columns).dropna(
        subset=required_cols
    )


def _flag_city_rows(clean_df: DataFrame) -> DataFrame:
    is_first_row = (
        F.row_number().over(
            Window.partitionBy("city", "state_code").orderBy(LOAD_ORDER)
        )
        == 1
    )
    return clean_df.withColumn("is_city_row", is_first_row)


def build_dim_demographics(clean_df: DataFrame) -> DataFrame:
    """Build the demographics dimension with a surrogate ``id``.

    ``is_city_row`` flags the first row loaded for each city as its representative row.
    """
    flagged = _flag_city_rows(clean_df).select(*CITY_DEMOGRAPHICS.names, "is_city_row")
    return add_sequential_key(flagged, "id", CITY_RACE_KEY).select(
        *DEMOGRAPHICS.names, "is_city_row"
    )


def aggregate_state_measures(df: DataFrame) -> DataFrame:
    """Aggregate city count, total and foreign-born population, and mean household size by state.

    Accepts either cleaned rows or the demographics dimension.
    """
    return (
        (df if "is_city_row" in df.columns else _flag_city_rows(df))
        .filter("is_city_row")
        .groupBy("state_code")
        .agg(
            F.count("*").alias("cities"),
            F.sum("total_population").alias("total_population"),
            F.sum("foreign_born").alias("foreign_born"),
            F.avg("average_household_size").alias("average_household_size"),
        )
    )
