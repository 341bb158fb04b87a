"""Tests for individual pipeline steps and other CLI commands, using synthetic tables and files."""

import json
from decimal import Decimal

from starforge.cli import main
from starforge.jobs.music_queries import songs_database_export
from tests.comparing import assert_same_rows
from tests.raw_files import write_files


def test_stage_load_and_check_tables_created_by_plain_sql(spark, database, tmp_path):
    spark.sql(
        f"CREATE TABLE {database.name}.clicks (id int, os varchar(9), seconds decimal(18, 0)) USING parquet"
    )
    spark.sql(
        f"CREATE TABLE {database.name}.visits (id bigint, os string) USING parquet "
        "PARTITIONED BY (os) CLUSTERED BY (id) SORTED BY (id) INTO 3 BUCKETS"
    )
    spec = database.describe("visits")
    assert (spec.partition_by, spec.cluster_by, spec.sort_by, spec.buckets) == (
        ["os"],
        ["id"],
        ["id"],
        3,
    )
    file_contents = {
        "in/a": [
            '{"userId": "7", "device": {"os": "x"}, "length": 152.5}',
            '{"userId": "guest"}',
        ],
        "checks.json": json.dumps({"one visit": ["SELECT count(*) FROM visits", 1]}),
    }
    input_dir = write_files(tmp_path, file_contents)

    assert (
        main(
            [
                "stage",
                f"{input_dir}/in",
                database.name,
                "clicks",
                "--paths",
                "userId",
                "$.device.os",
                "length",
            ]
        )
        == 0
    )
    assert_same_rows(database.tables()["clicks"], [(7, "x", Decimal(153))])
    assert_same_rows(database.tables()["clicks_rejects"].select("field"), [("userId",)])

    load_args = ["load", database.name, "visits", "SELECT id, os FROM Clicks"]
    check_args = ["check", database.name, f"{input_dir}/checks.json"]
    assert main(load_args) == main(load_args) == 0
    assert (main(check_args), main([*check_args, "--lenient"])) == (1, 0)
    assert main([*load_args, "--mode", "replace"]) == main(check_args) == 0


def test_query_command_prints_or_writes_results(spark, data_dir, tmp_path, capsys):
    assert main(["query", "top_songs", data_dir]) == 0
    assert "artist_name" in capsys.readouterr().out
    assert (
        main(["query", "top_songs", data_dir, "--output", str(tmp_path / "chart")]) == 0
    )
    assert [
        row.position for row in spark.read.parquet(str(tmp_path / "chart")).collect()
    ] == list(range(1, 11))
