"""Reports that read only the stored arrivals star schema, without cleaning the data again."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup
from starforge.plans.demographics import aggregate_state_measures
from starforge.reports.arrivals import arrivals_by_state


class StoredArrivalsStar(NamedTuple):
    """The arrivals fact table and its four dimension tables."""

    fact: DataFrame
    dates: DataFrame
    visa_types: DataFrame
    ports: DataFrame
    demographics: DataFrame


def monthly_states(star: StoredArrivalsStar) -> DataFrame:
    """Count arrivals by state, month and visa type, with entries through in-state ports and census measures.

    The fact table is pre-aggregated by its foreign keys to keep the joins small. Each dimension is reduced to one
    row per join key to avoid fan-out.
    """
    counts = star.fact.groupBy("state", "arrdate", "visa_type_id", "port_code").count()
    counts = lookup(counts, star.dates, ["arrdate"], ["arr_year", "arr_month"])
    counts = lookup(counts, star.visa_types, ["visa_type_id"], ["visa_type"])
    port_states = star.ports.select("port_code", "state").distinct()
    counts = lookup(
        counts, port_states, port_states.columns, [F.lit(True).alias("is_local")]
    )
    totals = counts.groupBy("state", "arr_year", "arr_month", "visa_type").agg(
        F.sum("count").alias("arrivals"),
        F.sum(F.when(F.col("is_local"), F.col("count")).otherwise(0)).alias(
            "local_entries"
        ),
    )
    census_columns = ["total_population", "foreign_born"]
    totals = lookup(
        totals,
        aggregate_state_measures(star.demographics),
        [("state", "state_code")],
        census_columns,
    )
    return totals.withColumn(
        "arrivals_per_1000",
        F.try_divide(F.col("arrivals") * 1000.0, "total_population"),
    )


def state_totals(star: StoredArrivalsStar) -> DataFrame:
    """Return total arrivals and census measures for each state in the census."""
    return arrivals_by_state(star.fact, star.demographics, "state")
