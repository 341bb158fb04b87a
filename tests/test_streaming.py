"""Streaming results must match batch results regardless of micro-batch boundaries, arrival order and restarts.

All records and malformed lines are synthetic.
"""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from starforge.cli import main
from starforge.sources.tables import read_table, stream_table
from starforge.statements import inline_dependencies, load_statement
from starforge.streaming import ingest, repeats, runner, spells, summaries
from tests.comparing import assert_matches_sql, assert_same_rows, run_reference_sql
from tests.odd_tables import generate_edge_case_rows, write_table
from tests.raw_files import (
    FRIDAY_TIMESTAMP_MS,
    get_parquet_mtimes,
    make_play_event,
    make_song_record,
    write_files,
)

HALF_HOUR_MS = 1_800_000

STREAMS = {
    "stream_user_levels": ("activity_log", summaries.maintain_user_levels),
    "stream_hourly_plays": ("activity_log", summaries.maintain_hourly_plays),
    "stream_file_audit": ("activity_log", summaries.maintain_file_audit),
    "stream_event_dedup": ("activity_log", repeats.maintain_distinct_events),
    "stream_listening_spells": ("activity_log", spells.maintain_spells),
    "stream_daily_arrivals": ("arrivals", repeats.maintain_daily_arrivals),
}


@pytest.fixture
def in_four_batches(spark, tmp_path, monkeypatch):
    """Stream an edge-case table in three runs. The second fails after writing a micro-batch but before committing it.

    Each file's mtime is 30 days earlier than the previous file's, to simulate moved or restored files.
    """
    original_drain = runner.drain

    def drain_and_fail(stream, folder, load, mode="append"):
        def load_and_fail(batch_df, batch_id):
            load(batch_df, batch_id)
            raise InterruptedError

        original_drain(stream, folder, load_and_fail, mode)

    def run_batches(table_name, stream_job):
        rows = generate_edge_case_rows()[table_name]

        def ingest_parts(*parts):
            for part in parts:
                path = tmp_path / f"{table_name}.parquet" / f"{part}.parquet"
                write_table(path, table_name, rows[part::4])
                os.utime(path, (time.time() - part * 30 * 86_400,) * 2)
            return stream_job(
                stream_table(spark, str(tmp_path), table_name, batch_bytes=1),
                str(tmp_path / "out"),
            )

        ingest_parts(0, 1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            for module in (runner, ingest, repeats, spells, summaries):
                patch.setattr(module, "drain", drain_and_fail)
            ingest_parts(2)
        result = ingest_parts(3)
        assert (tmp_path / "out/_checkpoint/commits/3").exists()
        return result

    return run_batches


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restart(in_four_batches, odd_dir, name):
    actual_df = in_four_batches(*STREAMS[name]).read()
    columns, expected = run_reference_sql(load_statement(name), odd_dir)
    assert_same_rows(actual_df.select([column for column, _ in columns]), expected)


def test_star_schema_matches_batch_result_after_restart(
    spark, in_four_batches, odd_dir
):
    def ingest_star_schema(events_df, output_dir):
        star = ingest.StreamedStar(spark, output_dir)
        ingest.ingest_events(
            events_df, read_table(spark, odd_dir, "song_catalog"), star
        )
        return star

    star = in_four_batches("activity_log", ingest_star_schema)
    assert_matches_sql(
        star.songplays.read(), load_statement("fact_plays_hashed"), odd_dir
    )
    for dimension, key in [(star.users, "user_id"), (star.time, "start_time")]:
        fact_keys_sql = inline_dependencies(
            f"-- uses: fact_plays_hashed\nSELECT DISTINCT {key} FROM fact_plays_hashed"
        )
        assert_matches_sql(dimension.read().select(key), fact_keys_sql, odd_dir)
    audit_sql = inline_dependencies(
        "-- uses: stream_file_audit\nSELECT sum(bad_plays) FROM stream_file_audit"
    )
    _, [(expected_rejected_count,)] = run_reference_sql(audit_sql, odd_dir)
    assert star.rejected_plays.read().count() == expected_rejected_count


def test_only_new_log_files_are_ingested(spark, tmp_path):
    root_dir = write_files(
        tmp_path,
        {
            "songs/1.json": make_song_record(),
            "logs/2018/11/a.json": [make_play_event(level="paid"), "not json"],
        },
    )
    command = [
        "music-ingest",
        f"{root_dir}/songs",
        f"{root_dir}/logs",
        f"{root_dir}/star",
    ]
    assert main(command) == 0
    write_files(
        tmp_path,
        {
            "logs/2018/10/late.json": make_play_event(
                ts=FRIDAY_TIMESTAMP_MS - HALF_HOUR_MS, lastName="Old"
            ),
            "logs/b.json.tmp": make_play_event(),
        },
    )
    assert main(command) == main(command) == 0

    star = ingest.StreamedStar(spark, f"{root_dir}/star")
    assert_same_rows(
        star.songplays.read().select("song_id", "level"),
        [("S1", "paid"), ("S1", "free")],
    )
    assert_same_rows(
        star.users.read().select("last_name", "level", "plays"), [("Old", "paid", 2)]
    )
    assert_same_rows(
        star.rejected_lines.read().select("source_file", "line"),
        [("2018/11/a.json", "not json")],
    )


def test_late_event_merges_sessions_across_weeks_without_rewriting_older_partitions(
    spark, tmp_path
):
    monday_ms = 1546214400000

    def ingest_batch(batch_id, *timestamps):
        rows = [
            {
                "load_seq": 0,
                "source_file": "f",
                "page": "NextSong",
                "user_id": 1,
                "ts": ts,
            }
            for ts in timestamps
        ]
        write_table(
            tmp_path / "activity_log.parquet" / f"{batch_id}.parquet",
            "activity_log",
            rows,
        )
        return spells.maintain_spells(
            stream_table(spark, str(tmp_path), "activity_log"), str(tmp_path / "spells")
        )

    table = ingest_batch(
        0,
        FRIDAY_TIMESTAMP_MS,
        monday_ms - HALF_HOUR_MS,
        monday_ms + HALF_HOUR_MS,
        monday_ms + 2 * HALF_HOUR_MS + 1,
    )
    assert table.read().count() == 4
    table = ingest_batch(1, monday_ms)
    assert [row.plays for row in table.read().orderBy("first_play").collect()] == [
        1,
        3,
        1,
    ]
    assert [
        path.parent.name for path in get_parquet_mtimes(tmp_path / "spells/load=1")
    ] == ["end_week=2018-12-31"]
