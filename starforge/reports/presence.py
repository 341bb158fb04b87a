"""Daily counts of travellers present in each state.

Stays are never exploded into daily rows. Each contributes +1 on arrival and -1 after departure, and a running sum
of these deltas gives the daily count. Only the first aggregation reads traveller-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.times import sas_date
from starforge.operators.joins import lookup
from starforge.operators.keys import add_sequential_key
from starforge.storage import materialize


def daily_visitors_present(arrivals: DataFrame) -> DataFrame:
    """Count visitors present, arrivals, departures and open-ended stays by state and date.

    Only dates with an arrival in any state are reported. A stay includes its arrival and departure dates, and is
    open-ended if the departure is unknown. Records with no arrival date or a departure before arrival are dropped.
    """
    arrival_date = F.col("first")
    departure_date = F.col("last")
    stays = arrivals.groupBy(
        F.col("i94addr").alias("state"),
        sas_date(F.col("arrdate")).alias("first"),
        sas_date(F.col("depdate")).alias("last"),
    )
    stays = materialize(
        stays.count().filter(arrival_date <= F.coalesce(departure_date, arrival_date))
    )
    calendar = add_sequential_key(
        stays.select(arrival_date.alias("stay_date")).distinct(), "day", ["stay_date"]
    )

    count, day = F.col("count"), F.col("day")
    increments = lookup(stays, calendar, [("first", "stay_date")], ["day"]).select(
        "state",
        day,
        count.alias("change"),
        F.when(departure_date.isNull(), count).alias("opened"),
        count.alias("arrived"),
    )
    completed_stays = lookup(
        stays,
        _index_departure_days(stays, calendar),
        ["last"],
        ["day", "is_listed"],
        "inner",
    )
    departures = completed_stays.filter("is_listed").select(
        "state", day, count.alias("departed")
    )
    decrements = completed_stays.select(
        "state", (day + 1).alias("day"), (-count).alias("change")
    )
    events = increments.unionByName(departures, allowMissingColumns=True).unionByName(
        decrements, allowMissingColumns=True
    )
    deltas = (
        events.fillna(0)
        .groupBy("state", "day")
        .agg(*[F.sum(name).alias(name) for name in events.columns[2:]])
    )

    state_window = Window.partitionBy("state").orderBy("day")
    end_day = F.coalesce(
        F.lead("day").over(state_window) - 1, calendar.agg(F.count("*")).scalar()
    )
    window_columns = {
        "present": F.sum("change").over(state_window),
        "open_stays": F.sum("opened").over(state_window),
        "until": end_day,
    }
    intervals = deltas.withColumns(window_columns).filter(F.col("present") > 0)
    exploded = intervals.withColumn("each", F.explode(F.sequence(day, "until")))
    is_start_day = F.col("each") == day
    daily_counts = [
        F.when(is_start_day, F.col(name)).otherwise(0).alias(name)
        for name in ("arrived", "departed")
    ]
    with_dates = lookup(
        exploded, calendar, [("each", "day")], ["stay_date"], "inner"
    ).filter(F.col("each") >= day)
    return with_dates.select(
        "state", "stay_date", "present", *daily_counts, "open_stays"
    )


def _index_departure_days(stays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Map each departure date to the index of the latest ``calendar`` date on or before it.

    The index is the date's row number in the union of departure and calendar dates, minus its row number among
    departure dates. ``is_listed`` flags departure dates that appear in ``calendar``.
    """
    departures = add_sequential_key(
        stays.select("last").dropna().distinct(), "own", ["last"]
    )
    all_dates = departures.union(calendar.select("stay_date", F.lit(0)))
    ranked = add_sequential_key(all_dates, "place", ["last", "own"]).filter(
        F.col("own") > 0
    )
    flagged = lookup(
        ranked, calendar, [("last", "stay_date")], [F.lit(True).alias("is_listed")]
    )
    return flagged.select(
        "last", (F.col("place") - F.col("own")).alias("day"), "is_listed"
    )
