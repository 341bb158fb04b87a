"""Test approximate reports against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from starforge.reports import audience, queries
from starforge.statements import load_statement
from tests.comparing import run_reference_sql, solve_stationary_distribution


def test_listener_counts_are_within_tolerance_and_play_counts_are_exact(spark, folder):
    _, exact_rows = run_reference_sql(load_statement("exact_artist_listeners"), folder)
    estimates = sorted(queries.approx_artist_listeners(spark, folder).collect())
    assert [estimate[:3] for estimate in estimates] == [
        row[:3] for row in sorted(exact_rows)
    ]
    assert [estimate.listeners for estimate in estimates] == pytest.approx(
        [row[3] for row in sorted(exact_rows)], rel=0.05
    )


def test_high_cardinality_sketches_merge_without_double_counting(spark):
    user_id = F.when(F.col("id") < 200_000, F.col("id")).otherwise(
        F.col("id") - 100_000
    )
    month_start_ms = F.when(F.col("id") < 200_000, 1541030400000).otherwise(
        1543622400000
    )
    events_df = spark.range(400_000).withColumns(
        {
            "user_id": user_id,
            "ts": month_start_ms,
            "artist": F.lit(""),
            "page": F.lit("NextSong"),
        }
    )
    monthly_df = audience.monthly_artist_sketches(events_df)
    estimates_df = audience.estimate_listeners(
        monthly_df.unionByName(audience.merge_period_sketches(monthly_df, "all"))
    )
    expected = {"2018-11": 200_000, "2018-12": 200_000, "all": 300_000}
    assert dict(estimates_df.select("period", "listeners").collect()) == pytest.approx(
        expected, rel=0.05
    )


def test_stay_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    stays_by_port = dict(run_reference_sql(load_statement("port_stays"), folder)[1])
    estimates = queries.approx_stay_quantiles(spark, folder).collect()
    assert {row.port_code: row.stays for row in estimates} == {
        port: len(stays) for port, stays in stays_by_port.items()
    }
    for port, stay_count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in stays_by_port[port]
            assert (
                bisect_right(stays_by_port[port], value)
                >= (quantile - 0.005) * stay_count - 1
            )
            assert (
                bisect_left(stays_by_port[port], value)
                <= (quantile + 0.005) * stay_count + 1
            )


def test_song_flow_rank_converges_to_stationary_distribution(spark, folder):
    _, transitions = run_reference_sql(load_statement("song_steps"), folder)
    edges = [
        (row[:2], row[2:], 1)
        for row in transitions
        if row[2] is not None and row[:2] != row[2:]
    ]
    scores = {
        row[:2]: row.score for row in queries.song_flow_rank(spark, folder).collect()
    }
    assert scores == pytest.approx(
        solve_stationary_distribution({row[:2] for row in transitions}, edges), rel=1e-3
    )
