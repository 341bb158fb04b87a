"""Test the listening extract and its lookup tables using CSV files of synthetic listener data."""

import pyarrow.parquet as pq

from starforge.cli import main
from starforge.jobs.listening import build_listening_tables_from_files, look_up
from starforge.plans import listening
from starforge.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.raw_files import get_parquet_mtimes, write_files


def make_csv_record(
    artist="Ana", item=0, length="1.5", song="Tide", user=10, last_name="Vu"
):
    return f"{artist},Logged In,Al,F,{item},{last_name},{length},free,Here,PUT,NextSong,1,182,{song},200,1,{user}"


def test_last_write_wins_after_rerun(spark, database, tmp_path):
    shards = {
        "1.csv": [
            "header",
            make_csv_record(item=10),
            make_csv_record(item=2, song="Overwritten"),
            make_csv_record(artist=""),
            "too,short",
        ],
        "later/2.csv": [
            "header",
            make_csv_record('"Bo, ""Jr."""', 2, last_name="Wu"),
            make_csv_record(item=3, length="3m", user=11, last_name="Wu"),
        ],
    }
    input_dir = write_files(tmp_path / "shards", shards)
    extract_dir = tmp_path / "extract"
    assert main(["listening", input_dir, str(extract_dir), database.name]) == 0
    metrics = build_listening_tables_from_files(
        spark, input_dir, str(extract_dir), database.name
    )
    assert metrics == {"read": 6, "rejected": 1, "written": 4}

    extract_text = "".join(path.read_text() for path in extract_dir.glob("*.csv"))
    assert (
        '"Bo, ""Jr.""","Al","F","2","Wu","1.5","free","Here","182","Tide","10"\n'
        in extract_text
    )
    items_df, sessions_df, listeners_df = (
        database.read(table.spec) for table in listening.LOOKUP_TABLES
    )
    assert items_df.count() == 2
    assert_same_rows(
        listening.get_session_item(items_df, 182, 2), [(1, 'Bo, "Jr."', "Tide", 1.5)]
    )
    expected_playlist = [
        (1, 'Bo, "Jr."', "Tide", "Al", "Wu"),
        (2, "Ana", "Tide", "Al", "Vu"),
    ]
    assert_same_rows(
        listening.get_session_playlist(sessions_df, 10, 182), expected_playlist
    )
    assert_same_rows(
        listening.get_song_listeners(listeners_df, "Tide"),
        [(1, "Al", "Wu"), (2, "Al", "Wu")],
    )


def test_stored_tables_support_batch_lookup_and_single_key_bucket_pruning(
    spark, database, tmp_path
):
    records = [make_csv_record(song=f'"Song,\n{i}"', user=i, item=i) for i in range(40)]
    input_dir = write_files(tmp_path / "shards", {"1.csv": ["header", *records]})
    output_dir = str(tmp_path / "answer")
    assert (
        main(
            [
                "listening",
                input_dir,
                str(tmp_path / "extract"),
                database.name,
                "--multiline",
            ]
        )
        == 0
    )
    create_local_dataframe(
        spark, [(3,), (3,), (5,), (99,), (None,)], "user_id long"
    ).write.parquet(str(tmp_path / "keys"))
    matched_df = look_up(
        spark, database.name, "user_sessions", keys_path=str(tmp_path / "keys")
    )
    assert_same_rows(matched_df.select("song"), [("Song,\n3",), ("Song,\n5",)])

    # The other buckets are deliberately corrupted, so the lookup fails if it opens any of them.
    bucket_mtimes = get_parquet_mtimes(tmp_path / "a database" / "user_sessions")
    other_bucket_paths = [
        path
        for path in bucket_mtimes
        if 7 not in pq.read_table(path)["user_id"].to_pylist()
    ]
    for path in other_bucket_paths:
        path.write_bytes(bytes(path.stat().st_size))
    command = [
        "listening-find",
        database.name,
        "user_sessions",
        "--key",
        "7",
        "182",
        "--output",
        output_dir,
    ]
    assert other_bucket_paths and main(command) == 0
    assert_same_rows(
        spark.read.parquet(output_dir).select("song", "position"), [("Song,\n7", 1)]
    )
