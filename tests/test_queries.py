"""Test each query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starforge.registry import QUERIES
from starforge.statements import load_statement
from tests.comparing import assert_matches_sql

# Loads whose output must exactly match the result of a simpler SQL statement.
ROUND_TRIPS = {
    "songplays_clustered_write": "fact_plays_matched",
    "music_stream_ingest": "fact_plays_hashed",
    "songs_database_export": "keyed_songs",
    "arrivals_star_states": "arrivals_by_state",
}

# Loads that generate surrogate keys, mapped to (reference SQL for the non-key columns, first key if gapless).
SURROGATE_KEY_QUERIES = {
    "music_lake_build": ("lake_plays_without_keys", None),
    "music_warehouse_load": ("warehouse_plays_without_keys", 0),
    "music_star_merge": ("merged_plays_without_keys", 1),
}

# Reports that return one row per table, column, check or rule, even on empty input.
EXPECTED_ROW_COUNTS = {
    "star_tables_reset": 7,
    "missing_value_profile": 40,
    "column_cardinality_profile": 28,
    "staging_length_overflows": 16,
    "cleaning_report": 2,
    "music_null_checks": 5,
    "sql_value_checks": 8,
    "music_constraint_checks": 7,
    "arrivals_star_checks": 7,
    "match_rule_comparison": 4,
    "arrival_correlations": 3,
}

SEPARATELY_TESTED_QUERIES = {
    "arrival_files_decode",
    "arrivals_month_refresh",
    "approx_artist_listeners",
    "approx_stay_quantiles",
    "song_flow_rank",
    "state_arrivals_regression",
    "port_arrivals_forecast",
    "paid_level_model",
    "listener_segments",
    "song_recommendations",
}


@pytest.fixture(scope="module")
def started():
    return {}


@pytest.fixture
def result_on(request, spark, started, name):
    """Provide a function that returns the query's column types and rows for a data directory.

    Query planning dominates the runtime on small data, so all selected cases of a test run concurrently.
    """

    def run_query(query_name, data_dir):
        df = QUERIES[query_name](spark, data_dir)
        return df.dtypes, df.collect()

    def get_result(data_dir):
        if (name, data_dir) not in started:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                for query_name in {case.callspec.params["name"] for case in cases}:
                    started[query_name, data_dir] = pool.submit(
                        run_query, query_name, data_dir
                    )
        return started[name, data_dir].result()

    return get_result


@pytest.mark.parametrize("name", SURROGATE_KEY_QUERIES)
def test_fact_matches_reference_sql_and_has_unique_keys(spark, folder, name):
    sql_name, first_key = SURROGATE_KEY_QUERIES[name]
    fact_df = QUERIES[name](spark, folder)
    assert_matches_sql(fact_df.drop("songplay_id"), load_statement(sql_name), folder)
    keys = sorted(row.songplay_id for row in fact_df.collect())
    assert len(set(keys)) == len(keys) > 0
    if first_key is not None:
        assert keys == list(range(first_key, first_key + len(keys)))


def test_monthly_fact_matches_reference_sql_with_one_id_per_visa_type(spark, folder):
    fact_df = QUERIES["arrivals_month_refresh"](spark, folder)
    assert_matches_sql(
        fact_df.drop("visa_type_id"),
        load_statement("monthly_arrivals_without_keys"),
        folder,
    )
    ids, names = zip(*fact_df.select("visa_type_id", "visa_type").distinct().collect())
    assert len(set(ids)) == len(set(names)) == len(ids)
    assert dict(zip(names, ids)).get(None) is None


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(result_on, empty_dir, name):
    _, rows = result_on(empty_dir)
    assert len(rows) == EXPECTED_ROW_COUNTS.get(name, 0)
