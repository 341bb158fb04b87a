"""Forecast daily arrivals per port using a linear trend with day-of-week seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.times import sas_date
from starforge.schemas import DATE, DOUBLE, TEXT, schema_of
from starforge.session import create_local_dataframe
from starforge.storage import materialize

FORECAST = schema_of(port_code=TEXT, forecast_date=DATE, predicted=DOUBLE)
DAYS_PER_WEEK = 7


def forecast_port_arrivals(arrivals: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Return a least-squares forecast per port, or no rows if the history spans less than two weeks.

    All ports share one date range, so the fit has a closed form: the slope comes from regressing daily
    counts on the day index, centered within each weekday. Days without arrivals contribute nothing to
    the sums and need no gap filling, and a single aggregation fits every port.
    """
    epoch_day = F.unix_date(sas_date(F.col("arrdate"))).cast("long").alias("epoch_day")
    daily_counts = materialize(
        arrivals.groupBy(F.col("i94port").alias("port_code"), epoch_day)
        .count()
        .dropna()
    )
    first_day, last_day = daily_counts.agg(
        F.min("epoch_day"), F.max("epoch_day")
    ).first()
    n_days = 0 if first_day is None else last_day - first_day + 1
    if n_days < 2 * DAYS_PER_WEEK:
        return create_local_dataframe(arrivals.sparkSession, [], FORECAST)

    weekday_counts = [
        len(range(weekday, n_days, DAYS_PER_WEEK)) for weekday in range(DAYS_PER_WEEK)
    ]
    weekday_midpoints = [
        weekday + DAYS_PER_WEEK * (n - 1) / 2
        for weekday, n in enumerate(weekday_counts)
    ]
    sum_of_squares = sum(DAYS_PER_WEEK**2 * n * (n**2 - 1) / 12 for n in weekday_counts)

    day, count = F.col("day"), F.col("count")
    centered_day = day - F.lit(weekday_midpoints)[day % DAYS_PER_WEEK]

    def weekday_mean(weekday: int) -> Column:
        return (
            F.sum(F.when(day % DAYS_PER_WEEK == weekday, count).otherwise(0))
            / weekday_counts[weekday]
        )

    coefficients = (
        daily_counts.withColumn("day", F.col("epoch_day") - first_day)
        .groupBy("port_code")
        .agg(
            (F.sum(centered_day * count) / sum_of_squares).alias("slope"),
            F.array(*map(weekday_mean, range(DAYS_PER_WEEK))).alias("levels"),
        )
    )
    future = coefficients.withColumn(
        "day", F.explode(F.sequence(F.lit(n_days), F.lit(n_days + horizon_days - 1)))
    )
    predicted = F.greatest(
        F.col("levels")[day % DAYS_PER_WEEK] + F.col("slope") * centered_day, F.lit(0.0)
    )
    return future.select(
        "port_code", F.date_from_unix_date((day + first_day).cast("int")), predicted
    ).toDF(*FORECAST.names)
