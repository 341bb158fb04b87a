"""Entry points that compute each report from the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.arrivals import clean_arrivals, parse_port_entries
from starforge.plans.demographics import clean_demographics
from starforge.reports import arrivals, audience, catalog, charts, presence, sessions
from starforge.sinks.files import read_parquet, write_partitioned
from starforge.sources.labels import parse_code_labels
from starforge.sources.tables import read_table, read_tables
from starforge.storage import new_scratch_path


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_log")


def _read_clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_arrivals(read_table(spark, data_dir, "arrivals"))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs."""
    return charts.top_songs(
        *read_tables(spark, data_dir, "activity_log", "song_catalog")
    )


def weekly_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists of each week, with their prior-week rank."""
    return charts.weekly_top_artists(
        *read_tables(spark, data_dir, "activity_log", "song_catalog")
    )


def user_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three most played songs."""
    return charts.user_top_songs(_events(spark, data_dir))


def approx_frequent_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs with at least 0.2% of all plays."""
    return charts.frequent_songs(_events(spark, data_dir))


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs with no exact catalog match, and the reason for the mismatch."""
    return catalog.unmatched_songs(
        *read_tables(spark, data_dir, "activity_log", "song_catalog")
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs that are ambiguous when matching by name."""
    return catalog.artist_identity_groups(read_table(spark, data_dir, "song_catalog"))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listening activity by weekday, hour and subscription level."""
    return audience.plays_by_weekday_hour(_events(spark, data_dir))


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, new and trailing seven-day listeners."""
    return audience.daily_active_listeners(_events(spark, data_dir))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listener retention by weekly cohort."""
    return audience.listener_retention(_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each user's subscription level history, which the level upsert does not preserve."""
    return audience.user_level_history(_events(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's listeners per month, and overall by merging the stored monthly sketches."""
    path = new_scratch_path(spark, "sketches")
    sketches = audience.monthly_artist_sketches(_events(spark, data_dir))
    write_partitioned(sketches, path, ["period"])
    monthly = read_parquet(spark, path, sketches.schema)
    return audience.estimate_listeners(
        monthly.unionByName(audience.merge_period_sketches(monthly, "all"))
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's start and end times, play totals and last event."""
    return sessions.session_summary(_events(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent next song for each song."""
    return sessions.likeliest_next_songs(
        sessions.song_transitions(_events(spark, data_dir))
    )


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank over the song transition graph."""
    return sessions.song_flow_rank(_events(spark, data_dir))


def artist_session_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist pairs that co-occur in multiple sessions."""
    return sessions.artist_session_pairs(_events(spark, data_dir))


def arrivals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's arrival count, population, foreign-born count and household size."""
    demographics = clean_demographics(read_table(spark, data_dir, "city_demographics"))
    return arrivals.arrivals_by_state(
        _read_clean_arrivals(spark, data_dir), demographics
    )


def arrival_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate state arrivals with population, foreign-born count and household size."""
    return arrivals.arrival_correlations(arrivals_by_state(spark, data_dir))


def arrivals_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly arrivals and month-over-month growth for each state."""
    return arrivals.monthly_trend(_read_clean_arrivals(spark, data_dir))


def port_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by port of entry and destination state."""
    ports = parse_port_entries(read_table(spark, data_dir, "port_lines"))
    return arrivals.port_state_flows(_read_clean_arrivals(spark, data_dir), ports)


def arrivals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by country of residence and visa category."""
    labels = parse_code_labels(read_table(spark, data_dir, "label_files"))
    return arrivals.arrivals_by_country(_read_clean_arrivals(spark, data_dir), labels)


def arrivals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals for every combination of delivery month, travel mode, visa category and gender."""
    return arrivals.arrivals_cube(_read_clean_arrivals(spark, data_dir))


def stay_length_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stay length statistics and overstay counts by visa type."""
    return arrivals.stay_length_by_visa(_read_clean_arrivals(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of stay length for each port."""
    return arrivals.stay_quantiles(_read_clean_arrivals(spark, data_dir))


def daily_visitors_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the travellers present in each state per day."""
    return presence.daily_visitors_present(
        clean_arrivals(read_table(spark, data_dir, "arrivals"))
    )
