"""Reports on traveller origin, destination and length of stay. All functions expect cleaned arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.numbers import has_variance
from starforge.functions.times import sas_date
from starforge.operators.joins import deduplicate_by_join_key, lookup
from starforge.plans.demographics import aggregate_state_measures
from starforge.sources.labels import get_numeric_code_labels

STATE_MEASURES = ("total_population", "foreign_born", "average_household_size")
COUNTRY_LIST = "i94cntyl"

# Maps each visa category to its i94visa code.
VISA_CATEGORIES = {"business": 1, "pleasure": 2, "student": 3}

STAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _arrival_count() -> Column:
    return F.count("*").alias("arrivals")


def arrivals_by_state(
    arrivals: DataFrame, demographics: DataFrame, state_column: str = "i94addr"
) -> DataFrame:
    """Return arrivals and census measures per state in the census. Both sides are aggregated before the join."""
    counts = arrivals.groupBy(state_column).agg(_arrival_count())
    states = lookup(
        aggregate_state_measures(demographics),
        counts,
        [("state_code", state_column)],
        ["arrivals"],
    )
    states = states.fillna(0, ["arrivals"])
    return states.withColumn(
        "arrivals_per_1000",
        F.try_divide(F.col("arrivals") * 1000.0, "total_population"),
    )


def arrival_correlations(by_state: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of state arrivals with each measure, or null if either is constant."""

    def build_correlation_struct(measure: str) -> Column:
        stddev_product = F.when(
            has_variance(F.col("arrivals")) & has_variance(F.col(measure)),
            F.stddev("arrivals") * F.stddev(measure),
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("states"),
            F.try_divide(F.covar_samp("arrivals", measure), stddev_product).alias(
                "correlation"
            ),
        )

    return by_state.agg(
        F.array(*map(build_correlation_struct, STATE_MEASURES)).alias("rows")
    ).select(F.inline("rows"))


def monthly_trend(arrivals: DataFrame) -> DataFrame:
    """Count arrivals by state and arrival month, with month-over-month growth and a running total."""
    month = F.trunc(sas_date(F.col("arrdate")), "month")
    with_month = arrivals.select(
        F.col("i94addr").alias("state"), month.alias("month_start")
    ).dropna(subset=["month_start"])
    # Window partitions stay small because each has at most one row per month.
    state_window = Window.partitionBy("state").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(state_window), 1) == F.col(
        "month_start"
    )
    previous_arrivals = F.when(
        is_consecutive, F.lag("arrivals").over(state_window)
    ).otherwise(0)
    return (
        with_month.groupBy("state", "month_start")
        .agg(_arrival_count())
        .withColumns(
            {
                "previous_arrivals": previous_arrivals,
                "growth": F.try_divide(
                    F.col("arrivals") - previous_arrivals, previous_arrivals
                ),
                "running_arrivals": F.sum("arrivals").over(state_window),
            }
        )
    )


def port_state_flows(arrivals: DataFrame, port_entries: DataFrame) -> DataFrame:
    """Count arrivals by port and destination state, with their share of the port total and the port's location."""
    flows = arrivals.groupBy(
        F.col("i94port").alias("port_code"), F.col("i94addr").alias("state")
    ).agg(_arrival_count())
    # Wrap the key in a struct to make the join null-safe.
    port_key = F.struct("port_code")
    totals = flows.groupBy("port_code").agg(F.sum("arrivals").alias("total"))
    flows = lookup(flows, totals, [(port_key, port_key)], ["total"]).withColumn(
        "share", F.col("arrivals") / F.col("total")
    )
    location_columns = [
        F.col("city").alias("port_city"),
        F.col("state").alias("port_state"),
    ]
    with_location = lookup(
        flows,
        deduplicate_by_join_key(port_entries, ["port_code"], ["line_no"]),
        ["port_code"],
        location_columns,
    )
    return with_location.select(
        "port_code", "state", "port_city", "port_state", "arrivals", "share"
    )


def arrivals_by_country(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Count arrivals by country of residence, with a breakdown by visa category and the mean age."""
    visa, age = F.col("i94visa"), F.col("i94bir")
    counts = arrivals.groupBy(F.col("i94res").alias("residence_code")).agg(
        _arrival_count(),
        *[
            F.count_if(visa == code).alias(name)
            for name, code in VISA_CATEGORIES.items()
        ],
        F.count_if(visa.isNull() | ~visa.isin(*VISA_CATEGORIES.values())).alias(
            "other_visa"
        ),
        F.avg(F.when(age >= 0, age)).alias("mean_age"),
    )
    with_labels = lookup(
        counts,
        get_numeric_code_labels(labels, COUNTRY_LIST),
        [("residence_code", "code")],
        ["label"],
    )
    return with_labels.select(
        "residence_code", F.col("label").alias("country"), *counts.columns[1:]
    )


def arrivals_cube(arrivals: DataFrame) -> DataFrame:
    """Build a cube of arrival and distinct port counts over delivery month, travel mode, visa category and gender.

    ``rolled_up`` is the grouping ID, a bitmask in which 8, 4, 2 and 1 mark the respective dimensions as rolled up.
    Arrivals are pre-aggregated before being expanded into the 16 grouping sets.
    """
    dimensions = ["year", "month", "arr_mode", "visa_code", "gender"]
    counts = arrivals.groupBy(
        "i94yr", "i94mon", "i94mode", "i94visa", "gender", "i94port"
    ).count()
    counts = counts.toDF(*dimensions, "port_code", "count").withColumn(
        "delivery", F.struct("year", "month")
    )
    cube = counts.cube("delivery", *dimensions[2:]).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("arrivals"),
        F.count_distinct("port_code").alias("ports"),
    )
    return cube.select("rolled_up", "delivery.*", *dimensions[2:], "arrivals", "ports")


def stay_length_by_visa(arrivals: DataFrame) -> DataFrame:
    """Compute the mean and exact median length of completed stays, and the overstay count, per visa type.

    The median is computed from a histogram of whole days, so its cost does not grow with the number of arrivals.
    """
    arrival_date = sas_date(F.col("arrdate"))
    departure_date = sas_date(F.col("depdate"))
    stays = arrivals.select(
        F.col("visatype").alias("visa_type"),
        F.when(
            departure_date >= arrival_date, F.datediff(departure_date, arrival_date)
        ).alias("days"),
        (departure_date > _parse_admitted_until_date(F.col("dtaddto"))).alias(
            "overstayed"
        ),
    )
    days, count = F.col("days"), F.col("count")
    completed_count = F.when(days.isNotNull(), count).otherwise(0)
    return (
        stays.groupBy(stays.columns)
        .count()
        .groupBy("visa_type")
        .agg(
            F.sum(count).alias("arrivals"),
            F.sum(completed_count).alias("complete_stays"),
            F.try_divide(F.sum(days * count), F.sum(completed_count)).alias(
                "mean_days"
            ),
            F.percentile(days, 0.5, count).alias("median_days"),
            F.sum(F.when(F.col("overstayed"), completed_count).otherwise(0)).alias(
                "overstays"
            ),
        )
    )


def _parse_admitted_until_date(text: Column) -> Column:
    """Parse an MMddyyyy date. Any other value, such as ``D/S``, returns null, meaning no limit on the stay."""
    iso_date = F.concat_ws("-", text.substr(5, 4), text.substr(1, 2), text.substr(3, 2))
    return F.when(text.rlike(r"\A\d{4}(?!0000)\d{4}\z"), iso_date.try_cast("date"))


def stay_quantiles(arrivals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate median and upper quantiles of stay length in days per port, with rank error at most 1/``accuracy``."""
    days = F.col("depdate") - F.col("arrdate")
    stays = arrivals.filter(
        (F.col("arrdate") != 0) & (F.col("depdate") != 0) & (days >= 0)
    )
    quantiles = F.percentile_approx(days, list(STAY_QUANTILES.values()), accuracy)
    return stays.groupBy(F.col("i94port").alias("port_code")).agg(
        F.count("*").alias("stays"),
        *[quantiles[index].alias(name) for index, name in enumerate(STAY_QUANTILES)],
    )
