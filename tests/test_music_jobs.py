"""Test the music load jobs through the CLI using files of synthetic records and malformed lines."""

import logging
from datetime import datetime
from decimal import Decimal

import pytest

from starforge.cli import main
from starforge.functions.times import WeekdayNumbering
from starforge.jobs import backfill, hourly, repair, star_merge, warehouse
from starforge.jobs.lake import build_music_lake, build_music_lake_from_files
from starforge.jobs.staging import STAGING_EVENTS, get_rejects_spec
from starforge.operators.checks import expect_foreign_key, expect_unique, run_checks
from starforge.plans import music
from starforge.session import create_local_dataframe
from starforge.sinks.files import read_parquet
from starforge.sources.tables import read_tables
from tests.comparing import assert_same_rows
from tests.raw_files import (
    FRIDAY_TIMESTAMP_MS,
    get_parquet_mtimes,
    make_play_event,
    make_song_record,
    write_files,
)

PLAY_TIMESTAMP = datetime(2018, 11, 30, 0, 22, 7, 796000)
TRUNCATED_PLAY_TIMESTAMP = PLAY_TIMESTAMP.replace(microsecond=0)


@pytest.fixture
def delivery(tmp_path):
    """Write raw song and log files and return their directory.

    The log has two plays of one song in the same second, a play of an unknown song, a play without a user ID,
    a non-play page view and a malformed line.
    """
    log_records = [
        make_play_event(),
        make_play_event(
            ts=FRIDAY_TIMESTAMP_MS + 1, level="paid", lastName="Wu", length=200.4
        ),
        make_play_event(userId=2, song="Unlisted"),
        make_play_event(userId=""),
        make_play_event(userId=3, page="Home", artist=None),
        "collector restarted",
    ]
    files = {
        "song_data/A/A/A/1.json": make_song_record(),
        "song_data/A/A/B/2.json": make_song_record(
            song_id="S2", artist_id="A2", artist_name="Bo", year=1999
        ),
        "song_data/A/A/C/3.json": make_song_record(),
        "log_data/2018/11/2018-11-30-events.json": log_records,
    }
    return write_files(tmp_path / "delivery", files)


def stop(*_, **__):
    raise InterruptedError


def test_lake_is_overwritten_on_rerun(spark, delivery, tmp_path, caplog):
    lake_dir = tmp_path / "lake"
    with caplog.at_level(logging.INFO, "starforge"):
        for _ in range(2):
            assert main(["music-lake", delivery, str(lake_dir)]) == 0
    assert "songs=3, events=5, plays=4, rejected_lines=1" in caplog.text
    tables = {path.name: spark.read.parquet(str(path)) for path in lake_dir.iterdir()}
    row_counts = {name: df.count() for name, df in tables.items()}
    assert row_counts == {
        "songs": 2,
        "artists": 2,
        "users": 4,
        "time": 2,
        "songplays": 9,
    }
    assert tables["time"].orderBy("start_time").select(
        "start_time", "weekday"
    ).first() == (PLAY_TIMESTAMP, 6)
    for partition in (
        "songs/year=1999/artist_id=A2",
        "time/year=2018/month=11",
        "songplays/year=2018/month=11",
    ):
        assert (lake_dir / partition).is_dir()


@pytest.mark.parametrize("unfiled", [[], ["", "x" * 246, "/" * 82, "\0"]])
def test_lake_partitions_by_artist_ids_that_form_valid_directory_names(
    spark, tmp_path, unfiled
):
    ids = ["A1", "A 2", "AR&3", "a/b", "a/é=%20", "x" * 245, None]
    files = {
        "song_data/A/A/A/1.json": [
            make_song_record(artist_id=artist_id) for artist_id in ids + unfiled
        ],
        "log_data/1/1/1.json": make_play_event(),
    }
    metrics = build_music_lake_from_files(
        spark, write_files(tmp_path / "raw", files), str(tmp_path / "lake")
    )
    songs_df = spark.read.parquet(str(tmp_path / "lake/songs"))
    assert_same_rows(
        songs_df.select("artist_id"),
        [(artist_id,) for artist_id in ids + [None] * len(unfiled)],
    )
    assert (metrics["unfiled_songs"], len(songs_df.columns)) == (
        len(unfiled),
        5 + bool(unfiled),
    )
    if unfiled:
        assert_same_rows(
            songs_df.select("unfiled_artist_id").dropna(),
            [(artist_id,) for artist_id in unfiled],
        )


def test_microsecond_timestamps_get_unique_keys_and_invalid_timestamps_are_rejected(
    spark,
):
    rows = [
        ("NextSong", ts, 1, 1)
        for ts in (
            FRIDAY_TIMESTAMP_MS * 1000,
            FRIDAY_TIMESTAMP_MS * 1000 + 1000,
            FRIDAY_TIMESTAMP_MS * 10**6,
            -(2**63),
            None,
        )
    ]
    events_df = create_local_dataframe(
        spark, rows, "page string, ts long, user_id long, session_id long"
    )
    valid_df, rejected_df = music.validate_hashable_plays(events_df)
    assert (
        music.with_hashed_key(valid_df)
        .select("songplay_id")
        .dropna()
        .distinct()
        .count()
        == valid_df.count()
        == 2
    )
    assert_same_rows(
        rejected_df.select("reason"),
        [("ts_out_of_range",), ("ts_out_of_range",), ("missing_ts",)],
    )
    assert_same_rows(
        music.build_dim_time(events_df, WeekdayNumbering.MONDAY_0).select("year"),
        [(50882,), (50882,)],
    )


def test_report_reads_stored_star_schema_without_raw_input(spark, delivery, tmp_path):
    star_dir = str(tmp_path / "star")
    output_dir = str(tmp_path / "report")
    assert (
        main(["music-merge", f"{delivery}/song_data", f"{delivery}/log_data", star_dir])
        == 0
    )
    assert main(["music-report", star_dir, "--top", "3", "--output", output_dir]) == 0
    assert_same_rows(spark.read.parquet(output_dir), [(1, "S1", "Tide", "Ana", 1, 1)])


def test_warehouse_appends_until_reset(database, delivery):
    for _ in range(2):
        assert main(["music-warehouse", delivery, database.name]) == 0
    row_counts = {
        table.name: database.read(table).count() for table in warehouse.TABLES
    }
    assert row_counts == {
        "staging_events": 5,
        "staging_songs": 3,
        "songplays": 8,
        "users": 8,
        "songs": 4,
        "artists": 4,
        "time": 8,
    }
    assert sorted(
        row.songplay_id for row in database.read(warehouse.SONGPLAYS).collect()
    ) == list(range(8))
    assert_same_rows(
        database.read(warehouse.TIME),
        [(TRUNCATED_PLAY_TIMESTAMP, 0, 30, 48, 11, 2018, 5)] * 8,
    )
    assert_same_rows(
        database.read(warehouse.REJECTED_PLAYS).select("reason"),
        [("missing_user_id",)] * 2,
    )
    rejected_line = (
        "log_data/2018/11/2018-11-30-events.json",
        "collector restarted",
        "not_json_object",
        None,
    )
    assert_same_rows(database.read(get_rejects_spec(STAGING_EVENTS)), [rejected_line])

    assert main(["music-reset", database.name]) == 0
    assert len(database.spark.catalog.listTables(database.name)) == 7
    assert all(database.read(table).isEmpty() for table in warehouse.TABLES)


def test_hourly_retry_is_idempotent(database, delivery, monkeypatch):
    command = ["music-hourly", delivery, database.name]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(hourly, "run_checks", stop)
        main([*command, "2018-11-30T01:00"])
    assert_same_rows(database.read(hourly.RUNS), [("started", "20181130T010000")])

    assert main([*command, "2018-11-30T01:00"]) == 0
    assert_same_rows(
        database.read(hourly.SONGPLAYS).select("song_id"), [("S1",)] * 4 + [(None,)]
    )
    assert_same_rows(
        database.read(hourly.SONGS).select("duration"), [(Decimal(200),)] * 2
    )
    assert_same_rows(database.read(hourly.RUNS), [("succeeded", "20181130T010000")])

    for args, expected_count in [
        (["2018-11-30T02:00", "--backfill"], 10),
        (["2018-12-01T00:00", "--backfill"], 10),
        (["2018-12-01T01:00", "--replace-fact"], 5),
    ]:
        assert main([*command, *args]) == 0
        assert (
            database.read(hourly.SONGPLAYS).count()
            == database.read(hourly.TIME).count()
            == expected_count
        )
    assert database.read(hourly.USERS).count() == 3


def test_hourly_load_rejects_incompatible_warehouse_schema(database, delivery):
    assert main(["music-reset", database.name]) == 0
    with pytest.raises(ValueError, match="songplays exists with other columns"):
        main(["music-hourly", delivery, database.name, "2018-11-30T01:00"])


def test_failed_quality_check_fails_hourly_run(database, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {
            "song_data/1": make_song_record(),
            "log_data/1": make_play_event(firstName=None),
        },
    )
    assert main(["music-hourly", input_dir, database.name, "2018-11-30T01:00"]) == 1
    checks_df = database.read(hourly.RUN_CHECKS)
    assert checks_df.count() == 5
    assert_same_rows(
        checks_df.filter("NOT passed").select("check_name", "observed"),
        [("users.first_name", 1)],
    )
    assert database.read(hourly.RUNS).first().status == "failed"


def test_merge_preserves_key_integrity_across_loads_and_interruptions(
    spark, delivery, tmp_path, monkeypatch
):
    star_dir = str(tmp_path / "star")
    star = star_merge.MusicStar(spark, star_dir)
    metrics = star_merge.merge_music_batch_from_files(
        spark, f"{delivery}/song_data", f"{delivery}/log_data", star_dir
    )
    assert metrics == dict(
        song_files=3,
        log_files=1,
        rejected_lines=1,
        rejected_songs=0,
        rejected_plays=1,
        songplays=3,
    )

    second_batch = {
        "songs/deep/er/1.json": [
            make_song_record(title="Renamed"),
            make_song_record(song_id="S3", title="Unlisted", artist_name="Other"),
        ],
        "logs/1.json": [
            make_play_event(userId=2, song="Unlisted", firstName="New", level="paid"),
            make_play_event(userId=4, ts=FRIDAY_TIMESTAMP_MS + 2),
        ],
    }
    second_batch_dir = write_files(tmp_path / "later", second_batch)
    command = [
        "music-merge",
        f"{second_batch_dir}/songs",
        f"{second_batch_dir}/logs",
        star_dir,
        "--load",
        "1",
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(star_merge, "append_with_keys", stop)
        main(command)
    assert star.songplays.read().count() == 3
    assert main(command) == main(command) == 0

    fact_df = star.songplays.read()
    assert sorted(row.songplay_id for row in fact_df.collect()) == [1, 2, 3, 4, 5]
    assert_same_rows(
        fact_df.select("user_id", "song_id"),
        [(1, "S1"), (1, None), (2, None), (2, "S3"), (4, "S1")],
    )
    expected_users = [
        (1, "Al", "Vu", "F", "paid"),
        (2, "Al", "Vu", "F", "paid"),
        (4, "Al", "Vu", "F", "free"),
    ]
    assert_same_rows(star.users.read(), expected_users)
    assert_same_rows(
        star.songs.read().select("song_id", "title"),
        [("S1", "Tide"), ("S2", "Tide"), ("S3", "Unlisted")],
    )
    assert_same_rows(star.time.read().select("weekday"), [(4,)] * 3)
    dimensions = {
        "user_id": star.users,
        "song_id": star.songs,
        "artist_id": star.artists,
        "start_time": star.time,
    }
    for key, table in dimensions.items():
        dim_df = table.read()
        run_checks(
            [
                expect_unique(key, dim_df, [key]),
                expect_foreign_key(key, fact_df, key, dim_df, key),
            ],
            strict=True,
        )


def test_backfill_overwrites_only_target_month_partition(spark, tmp_path):
    user_by_day = {
        "2018/12/2018-12-31": 1,
        "2019/1/2019-01-11": 2,
        "2019/01/2019-01-12": 3,
        "2019/11/2018-11-05": 4,
    }
    logs = {
        f"log_data/{day}-events.json": make_play_event(userId=user)
        for day, user in user_by_day.items()
    }
    input_dir = write_files(
        tmp_path / "raw", logs | {"song_data/1.json": make_song_record()}
    )
    table_dir = tmp_path / "fact"

    def run_load(*args):
        assert main(["music-months", input_dir, str(table_dir), *args]) == 0
        return read_parquet(spark, str(table_dir), backfill.MONTHLY_PLAYS).select(
            "user_id", "file_month", "backfilled"
        )

    assert_same_rows(
        run_load("2019-01-12"), [(1, 12, False), (2, 1, False), (4, 11, False)]
    )
    other_month_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(table_dir).items()
        if "file_month=1" not in path.parts
    }
    for _ in range(2):
        assert_same_rows(
            run_load("2019-01-12", "--backfill"),
            [(1, 12, False), (2, 1, True), (3, 1, True), (4, 11, False)],
        )
    assert other_month_mtimes.items() < get_parquet_mtimes(table_dir).items()

    write_files(
        tmp_path / "raw",
        {"log_data/2018/12/2018-12-31-events.json": make_play_event(page="Home")},
    )
    assert_same_rows(
        run_load("2018-12-01", "--backfill"),
        [(2, 1, True), (3, 1, True), (4, 11, False)],
    )


def test_repair_does_not_modify_resolved_plays_or_their_files(spark, tmp_path):
    def make_songs_df(*rows):
        song_rows = [(song_id, "A1", title, "Ana", 1.0) for song_id, title in rows]
        return create_local_dataframe(
            spark,
            song_rows,
            "song_id string, artist_id string, title string, artist_name string, duration double",
        )

    fact_table = repair.open_repairable_fact(spark, str(tmp_path))
    plays = [
        (load_seq, FRIDAY_TIMESTAMP_MS, 1, "free", 5, title, "Ana", 1.0)
        for load_seq, title in enumerate(["Old", "New"])
    ]
    repair.resolve_plays(
        fact_table,
        make_songs_df(("S5", "Old")),
        create_local_dataframe(spark, plays, repair.PLAY),
    )
    initial_mtimes = get_parquet_mtimes(tmp_path / "load=0" / "resolved_in=0")
    for _ in range(2):
        repair.resolve_plays(fact_table, make_songs_df(("S1", "Old"), ("S2", "New")))
        assert_same_rows(
            fact_table.read().select("load_seq", "song_id", "resolved_in"),
            [(0, "S5", 0), (1, "S2", 1)],
        )
    assert (
        initial_mtimes and initial_mtimes.items() < get_parquet_mtimes(tmp_path).items()
    )


def test_lake_song_partitions_contain_only_parquet_files(spark, data_root, tmp_path):
    build_music_lake(
        *read_tables(spark, str(data_root / "sf0.001"), "log_lines", "song_files"),
        str(tmp_path),
    )
    assert {file.suffix for file in tmp_path.glob("songs/year=*/artist_id=*/*")} == {
        ".parquet"
    }
    assert list(tmp_path.glob("artists/.*.crc"))
