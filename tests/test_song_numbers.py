"""Tests for ranking songs using numeric IDs instead of names."""

import pytest
from pyspark.sql import functions as F

from starforge.operators import keys
from starforge.reports import sessions
from starforge.session import create_local_dataframe
from tests.comparing import solve_stationary_distribution


def test_song_graph_uses_numeric_node_ids(spark, monkeypatch):
    names = [("ab", "c"), ("a", "bc"), ("", "abc"), ("abc", "")]
    dtypes = set()
    original_page_rank = sessions.page_rank

    def page_rank_spy(nodes, edges):
        dtypes.update(dtype for _, dtype in nodes.dtypes + edges.dtypes)
        return original_page_rank(nodes, edges)

    monkeypatch.setattr(sessions, "page_rank", page_rank_spy)
    plays = [
        (ts, ts, "NextSong", 1, 1, *names[song_index])
        for ts, song_index in enumerate([0, 1, 1, 0, 1, 2, 3])
    ]
    schema = "load_seq long, ts long, page string, user_id long, session_id long, artist string, song string"
    ranks = sessions.song_flow_rank(
        create_local_dataframe(spark, plays, schema)
    ).collect()
    expected = solve_stationary_distribution(
        range(4), [(0, 1, 2), (1, 0, 1), (1, 2, 1), (2, 3, 1)]
    )
    assert {names.index(row[:2]): row.score for row in ranks} == pytest.approx(
        expected, rel=1e-3
    )
    assert dtypes == {"bigint"}


def test_collision_free_hash_skips_seeds_with_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda seed, name: F.col(name) % (seed + 3))
    df = spark.range(5)
    assert df.select(keys.collision_free_hash(df)).distinct().count() == 5
