"""Test queries on skewed tables where one song, session, artist and name each account for a third of the rows."""

import json
import random
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest

from starforge.registry import QUERIES
from starforge.statements import load_statement
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_tables
from tests.skewed_run import TASKS

EXACT = [
    "unmatched_songs",
    "artist_session_pairs",
    "artist_identity_groups",
    "music_null_checks",
    "music_star_report",
    "fact_plays_hashed",
    "songs_database_export",
]
APPROXIMATE_QUERIES = ["song_flow_rank", "song_recommendations"]
NUM_SONGS = 6000


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write skewed tables: many users play the same hot song plus one other, and one session plays every song."""
    rng = random.Random(0)
    catalog = [
        {
            "source_file": f"{n}",
            "song_id": f"S{n}",
            "title": f"T{n}",
            "artist_id": "prolific" if n % 3 == 1 else f"A{n}",
            "artist_name": "Common" if n % 3 == 2 else f"N{n}",
            "duration": 1.0,
        }
        for n in range(NUM_SONGS)
    ]
    plays = [
        (user, song)
        for user in range(1, NUM_SONGS)
        for song in rng.sample([0, user], 2)
    ]
    plays += [(0, song) for song in rng.sample(range(NUM_SONGS), NUM_SONGS)]
    events = [
        {
            "load_seq": n,
            "source_file": "f",
            "page": "NextSong",
            "ts": n,
            "user_id": user,
            "session_id": user,
        }
        | {
            "song": f"T{song}",
            "artist": catalog[song]["artist_name"],
            "length": 1.0 + (song % 7 == 3),
        }
        for n, (user, song) in enumerate(plays)
    ]
    return write_tables(
        tmp_path_factory.mktemp("skewed"), activity_log=events, song_catalog=catalog
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory, skewed_dir):
    output_dir = tmp_path_factory.mktemp("skewed_output")
    command = [
        sys.executable,
        "-m",
        "tests.skewed_run",
        skewed_dir,
        str(output_dir),
        *APPROXIMATE_QUERIES,
        *EXACT,
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=900)
    return output_dir


@pytest.fixture(scope="module")
def rows_by_task(output):
    """Return the number of shuffle records read by each task, grouped by query and stage."""
    query_by_stage = {}
    shuffle_reads = defaultdict(lambda: defaultdict(list))
    with next(output.glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                query_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ].get("query")
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                shuffle_reads[query_by_stage[event["Stage ID"]]][
                    event["Stage ID"]
                ].append(records_read)
    return shuffle_reads


@pytest.mark.parametrize("name", EXACT + APPROXIMATE_QUERIES)
def test_hot_keys_are_distributed_across_tasks(rows_by_task, name):
    large_stages = [
        counts
        for counts in rows_by_task[name].values()
        if len(counts) >= TASKS and sum(counts) >= NUM_SONGS
    ]
    assert (
        large_stages
        and max(max(counts) / sum(counts) for counts in large_stages) < 0.15
    )


@pytest.mark.parametrize("name", EXACT)
def test_results_match_reference_sql(spark, skewed_dir, output, name):
    actual_df = spark.read.parquet(str(output / name))
    if name == "artist_identity_groups":
        assert dict(actual_df.groupBy("group_size").count().collect()) == {
            NUM_SONGS // 3: NUM_SONGS // 3,
            1: NUM_SONGS // 3 + 1,
        }
    else:
        assert_matches_sql(
            actual_df,
            load_statement("keyed_songs" if name == "songs_database_export" else name),
            skewed_dir,
        )


def test_salted_ranks_match_baseline(spark, skewed_dir, output):
    salted, baseline = spark.read.parquet(str(output / "song_flow_rank")), QUERIES[
        "song_flow_rank"
    ](spark, skewed_dir)
    salted, baseline = (
        dict(ranks_df.select("song", "score").collect())
        for ranks_df in (salted, baseline)
    )
    assert salted == pytest.approx(baseline, rel=0.002)


def test_recommends_ten_unplayed_songs_per_eligible_user(spark, output):
    recommendations_df = (
        spark.read.parquet(str(output / "song_recommendations"))
        .select("user_id", "song_id")
        .distinct()
    )
    assert (
        recommendations_df.count()
        == recommendations_df.filter(
            "song_id NOT IN ('S0', concat('S', user_id))"
        ).count()
        == 10 * (NUM_SONGS - 1)
    )
