"""Tests for quarantine replay, compaction, table diffs and multiline CSV. All test data is synthetic."""

import csv
import io
import random
from math import nan

import pytest
from pyspark.sql import functions as F

from starforge import storage
from starforge.cli import main
from starforge.jobs import play_archive
from starforge.jobs.listening import read_multiline_exports
from starforge.jobs.quarantine import StagedLogs
from starforge.operators.difference import diff_tables, count_changes
from starforge.session import create_local_dataframe
from starforge.sinks import loads
from starforge.sources.csv_records import scan_csv_records
from starforge.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.raw_files import get_parquet_mtimes, write_files


def stop(*_):
    raise InterruptedError


def test_replay_recovers_integral_values_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    recoverable = ['{"ts":9007199254740993.0}', '{"ts":"-2.000","status":200.0}']
    unrecoverable = [
        '{"ts":3.5}',
        '{"ts":4e0}',
        '{"ts":"5."}',
        '{"status":3000000000.0}',
        "",
        "not json",
    ]
    logs_dir = write_files(
        tmp_path / "logs",
        {"a.json": ['{"ts":1}', *recoverable, *recoverable[:1], *unrecoverable]},
    )
    staged = StagedLogs(spark, str(tmp_path / "staged"))
    assert (
        main(["logs-stage", logs_dir, staged.path])
        == main(["logs-replay", staged.path])
        == 0
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "touch", stop)
        staged.replay(zero_fractions=True)
    assert (staged.events().count(), staged.quarantine().count()) == (1, 9)

    for _ in range(2):
        assert main(["logs-replay", staged.path, "--zero-fractions"]) == 0
    assert (
        main(
            [
                "logs-stage",
                write_files(tmp_path / "more", {"b.json": ['{"ts":6}', "{"]}),
                staged.path,
            ]
        )
        == 0
    )
    expected_events = [
        (1, False),
        (9007199254740993, True),
        (9007199254740993, True),
        (-2, True),
        (6, False),
    ]
    assert_same_rows(staged.events().select("ts", "recovered"), expected_events)
    assert_same_rows(
        staged.quarantine().select("line"), [(line,) for line in [*unrecoverable, "{"]]
    )


def test_compaction_preserves_rows_and_recovers_from_failure(
    spark, data_root, tmp_path, monkeypatch
):
    events_df = read_table(spark, str(data_root / "sf0.001"), "activity_log")
    path = str(tmp_path)
    archive = play_archive.open_archive(spark, path)
    play_archive.archive_plays(events_df, path)
    expected = archive.read().collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "touch", stop)
        archive.compact()
    assert_same_rows(archive.read(), expected)

    partition_stats = archive.compact(target_bytes=50_000)
    for before, after in partition_stats.values():
        assert after.files <= -(-before.bytes // 50_000) and after.rows == before.rows
    assert (
        max(before.files for before, _ in partition_stats.values()) > 10
        and archive.superseded()
    )
    assert main(["music-compact", path]) == 0
    compacted_mtimes = get_parquet_mtimes(tmp_path)
    assert (
        main(["music-compact", path]) == 0
        and get_parquet_mtimes(tmp_path) == compacted_mtimes
    )
    assert_same_rows(archive.read(), expected)

    play_archive.archive_plays(
        events_df.filter(F.col("ts").between(1541030400000, 1542030400000)), path
    )
    archive.compact()
    assert {
        file.parent.parent.name
        for file in get_parquet_mtimes(tmp_path / f"load={archive.loads()[-1]}")
    } == {"month=11"}


def test_compaction_write_plan_has_no_sort(spark, data_root, tmp_path, monkeypatch):
    path = str(tmp_path / "archive")
    plans = []
    original_write = loads.write_parquet
    play_archive.archive_plays(
        read_table(spark, str(data_root / "sf0.001"), "activity_log"), path
    )

    def explain_and_write(df, output_dir, by):
        columns = [*(name for name in df.columns if name not in by), *by]
        df.limit(0).write.saveAsTable(
            "merged_plays", partitionBy=by, path=str(tmp_path / "twin")
        )
        plan_df = df.sparkSession.sql(
            "EXPLAIN INSERT INTO merged_plays TABLE {rows}", rows=df.select(columns)
        )
        plans.append(plan_df.first()[0])
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        spark.sql("DROP TABLE merged_plays")
        original_write(df, output_dir, by)

    monkeypatch.setattr(loads, "write_parquet", explain_and_write)
    play_archive.compact_archive(spark, path)
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort [" not in plan


def test_diff_tables_compares_rows_by_key(spark):
    schema = "a int, b string, `x.y` double, old string"
    old_df = create_local_dataframe(
        spark,
        [(1, None, nan, None), (2, "k", 1.0, "é"), (3, "k", None, "a"), (None,) * 4],
        schema,
    )
    new_df = create_local_dataframe(
        spark,
        [
            (1, None, nan, None),
            (2, "k", 1.5, "É"),
            (3, "k", nan, "a"),
            (3, "K", 0.0, ""),
        ],
        schema,
    )
    diff_df = diff_tables(old_df, new_df.select("old", "`x.y`", "b", "a"), ["a", "b"])
    expected = [
        (1, None, "equal", None, nan, nan, None, None),
        (2, "k", "changed", "x.y,old", 1.0, 1.5, "é", "É"),
        (3, "k", "changed", "x.y", None, nan, "a", "a"),
        (3, "K", "added", None, None, 0.0, None, ""),
        (None, None, "removed", None, None, None, None, None),
    ]
    assert_same_rows(diff_df, expected)
    assert count_changes(diff_tables(old_df, old_df, ["a", "b"])) == {
        "added": 0,
        "removed": 0,
        "changed": 0,
        "equal": 4,
    }


def test_multiline_csv_records_are_preserved_across_input_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(0)
    file_contents = {}
    expected = []
    fields = [
        "plain",
        "",
        '5" disk',
        '"a,b"',
        '"one\ntwo"',
        '"\n\n"',
        '"say ""hi""\r\n,"',
        '"é' + "\nlong" * 90 + '"',
    ]
    for name, line_ending in ("a.csv", "\n"), ("deep/b c.csv", "\r\n"):
        records = [",".join(rng.choices(fields, k=3)) for _ in range(30)]
        file_contents[name] = line_ending.join(
            ['"head\ner",b,c', *records[:9], "", *records[9:]]
        )
        assert (
            len(
                [
                    row
                    for row in csv.reader(io.StringIO(file_contents[name], newline=""))
                    if row
                ]
            )
            == 31
        )
        expected += [
            (name, record_no, record) for record_no, record in enumerate(records, 1)
        ]
    assert_same_rows(
        scan_csv_records(spark, write_files(tmp_path, file_contents)), expected
    )


def test_short_and_unterminated_records_are_counted_as_rejected_without_renumbering(
    spark, tmp_path, caplog
):
    lines = ["header", "short", '"Ana,\nBo"' + "," * 16 + "7,extra", '"open' + "," * 20]
    input_dir = write_files(tmp_path, {"a.csv": lines})
    with caplog.at_level("INFO", "starforge"):
        actual_df = read_multiline_exports(spark, input_dir).select(
            "source_file", "record_no", "artist", "song", "user_id"
        )
    assert_same_rows(actual_df, [("a.csv", 2, "Ana,\nBo", None, "7")])
    assert "read=3, rejected=2" in caplog.text


def test_release_deletes_only_library_managed_scratch_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = storage.materialize(external_df)
    scratch_files = materialized_df.inputFiles()
    storage.release(external_df, materialized_df, materialized_df)
    assert external_df.count() == 3 and not storage.find(spark, scratch_files[0])
