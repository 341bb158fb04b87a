"""Reports on listener activity, subscription levels and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.missing import sum_non_missing
from starforge.functions.times import (
    hour_of_day,
    millis_to_date,
    millis_to_timestamp,
    week_start,
)
from starforge.operators.ordering import add_row_number_and_lag
from starforge.plans.music import EVENT_ORDER, filter_plays
from starforge.storage import materialize

# 2^13 registers give a standard error of 1.2%. The error is negligible below a few hundred listeners.
HLL_LG_CONFIG_K = 13


def plays_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Aggregate plays, listeners, sessions and listening time by UTC weekday (Monday=0), hour and level."""
    ts = F.col("ts")
    plays = filter_plays(events, "ts").withColumns(
        {"weekday": F.weekday(millis_to_date(ts)), "hour": hour_of_day(ts)}
    )
    group_keys = ["weekday", "hour", "level"]
    session_totals = plays.groupBy(*group_keys, "user_id", "session_id").agg(
        F.count("*").alias("plays"), sum_non_missing(F.col("length")).alias("seconds")
    )
    return session_totals.groupBy(group_keys).agg(
        F.sum("plays").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("seconds").alias("seconds"),
    )


def daily_active_listeners(events: DataFrame) -> DataFrame:
    """Count daily plays, listeners, new listeners and exact distinct listeners over the trailing seven days.

    Each active day is exploded into at most seven dates, stopping before the user's next active day. A user then
    appears at most once per date, so the rolling distinct count reduces to a row count.
    """
    day = F.col("day")
    plays = filter_plays(events, "ts", "user_id")
    user_days = plays.groupBy(
        "user_id", millis_to_date(F.col("ts")).alias("day")
    ).count()
    # Window partitions have at most one row per day, so they stay small even for very active users.
    user_window = Window.partitionBy("user_id").orderBy(day)
    intervals = user_days.withColumns(
        {
            "is_new": F.lag(day).over(user_window).isNull(),
            "days": F.least(F.datediff(F.lead(day).over(user_window), day), F.lit(7)),
        }
    )
    exploded = intervals.withColumn(
        "days_since", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    is_active_day = F.col("days_since") == 0
    return (
        exploded.groupBy(F.date_add(day, "days_since").alias("play_date"))
        .agg(
            F.sum(F.when(is_active_day, F.col("count"))).alias("plays"),
            F.count_if(is_active_day).alias("listeners"),
            F.count_if(is_active_day & F.col("is_new")).alias("new_listeners"),
            F.count("*").alias("listeners_7d"),
        )
        .filter(F.col("listeners") > 0)
    )


def listener_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by the week of their first play.

    Both windows have at most one row per week in each partition, so partitions stay small.
    """
    user_weeks = (
        filter_plays(events, "ts", "user_id")
        .select("user_id", week_start(F.col("ts")).alias("week"))
        .distinct()
    )
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    listener_counts = cohorts.groupBy("cohort_week", week_offset).agg(
        F.count("*").alias("listeners")
    )
    with_cohort_size = listener_counts.withColumn(
        "cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.withColumn(
        "retention", F.col("listeners") / F.col("cohort_size")
    )


def user_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level, with validity intervals and event counts."""
    levels = events.select("user_id", "level", *EVENT_ORDER).dropna(
        subset=["user_id", "level", "ts"]
    )
    with_previous = add_row_number_and_lag(levels, ["user_id"], EVENT_ORDER, ["level"])
    period_starts = with_previous.filter(
        ~F.col("level").eqNullSafe(F.col("previous.level"))
    )
    end_sentinels = levels.groupBy("user_id").agg((F.count("*") + 1).alias("event"))
    boundaries = period_starts.select(
        "user_id", F.col("position").alias("event"), "level", "ts"
    )
    boundaries = materialize(
        boundaries.unionByName(end_sentinels, allowMissingColumns=True)
    )

    # Each boundary after a user's first ends the period that started at the previous boundary.
    periods = add_row_number_and_lag(
        boundaries, ["user_id"], ["event"], ["event", "level", "ts"]
    )
    return periods.filter(F.col("position") > 1).select(
        "user_id",
        (F.col("position") - 1).cast("int").alias("version"),
        "previous.level",
        millis_to_timestamp(F.col("previous.ts")).alias("valid_from"),
        millis_to_timestamp(F.col("ts")).alias("valid_to"),
        (F.col("event") - F.col("previous.event")).alias("events"),
    )


def monthly_artist_sketches(events: DataFrame) -> DataFrame:
    """Compute exact ``plays`` and a HyperLogLog ``sketch`` of listeners per artist and ``yyyy-MM`` period."""
    month = F.trunc(millis_to_date(F.col("ts")), "month").alias("month")
    user_play_counts = (
        filter_plays(events, "artist", "user_id", "ts")
        .groupBy("artist", month, "user_id")
        .count()
    )
    return user_play_counts.groupBy(
        "artist", F.substring(F.col("month").cast("string"), 1, 7).alias("period")
    ).agg(
        F.sum("count").alias("plays"),
        F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"),
    )


def merge_period_sketches(sketches: DataFrame, period: str) -> DataFrame:
    """Merge each artist's sketches into a single period, counting returning listeners once."""
    return sketches.groupBy("artist", F.lit(period).alias("period")).agg(
        F.sum("plays").alias("plays"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Replace each sketch with its estimated count of distinct ``listeners``."""
    return sketches.withColumn("listeners", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )
