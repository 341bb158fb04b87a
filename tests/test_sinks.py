"""Tests for table sinks: round trips, load modes, file layout and state after a failed write."""

from math import inf

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starforge.schemas import INT, LONG, TEXT, schema_of
from starforge.session import create_local_dataframe
from starforge.sinks import files
from starforge.sinks.catalog import TableSpec
from starforge.sinks.loads import (
    AppendOnlyTable,
    PartitionOverwriteTable,
    SnapshotTable,
)
from starforge.sinks.merges import append_with_keys, insert_new_keys, upsert_into
from tests.comparing import assert_same_rows

ID_NAME_SCHEMA = schema_of(id=INT, name=TEXT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, ID_NAME_SCHEMA)


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their output."""
    name = F.when(F.col("id") < 99, "x").otherwise(F.raise_error("stopped"))
    return spark.range(100, numPartitions=20).select(
        F.col("id").cast("int"), name.alias("name")
    )


def test_quoted_csv_round_trips_special_characters(spark, pairs, tmp_path):
    texts = [
        " a ",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "#x",
        "\t",
        "a\rb",
        "a\nb",
        "null",
        "﻿é\U0001f3b5",
        None,
    ]
    texts.append('"\0')
    files.write_csv_quoted(pairs(*enumerate(texts)).coalesce(1), str(tmp_path / "out"))
    assert_same_rows(
        files.read_csv_quoted(spark, str(tmp_path / "out"), ID_NAME_SCHEMA),
        list(enumerate(texts)),
    )
    assert (
        next(tmp_path.glob("out/*.csv"))
        .read_text()
        .startswith('"id","name"\n"0"," a "\n')
    )


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    spark, pairs, configure, tmp_path
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    path = str(tmp_path / "out")
    files.write_partitioned(pairs((1, "old")), path, ["name"])
    files.write_partitioned(pairs((2, "007"), (3, None)), path, ["name"])
    assert_same_rows(
        files.read_parquet(spark, path, ID_NAME_SCHEMA), [(2, "007"), (3, None)]
    )


def test_failed_append_adds_no_rows_and_can_be_retried(spark, pairs, failing, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), ID_NAME_SCHEMA)
    table.append(pairs((1, "a")))
    with pytest.raises(Exception, match="stopped"):
        insert_new_keys(table, failing, ["id"], ["name"])
    assert_same_rows(table.read(), [(1, "a")])
    for _ in range(2):
        insert_new_keys(table, pairs((1, "b"), (2, "d"), (2, "c")), ["id"], ["name"])
        assert_same_rows(table.read(), [(1, "a"), (2, "c")])


def test_failed_upsert_leaves_table_unchanged(spark, pairs, failing, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ID_NAME_SCHEMA)
    table.replace(pairs((1, "a")))
    with pytest.raises(Exception, match="stopped"):
        upsert_into(table, failing, ["id"], ["name"], ["name"])
    assert_same_rows(
        SnapshotTable(spark, str(tmp_path), ID_NAME_SCHEMA).read(), [(1, "a")]
    )


def test_snapshot_table_expires_only_versions_it_wrote(spark, pairs, tmp_path):
    SnapshotTable(spark, str(tmp_path), ID_NAME_SCHEMA).replace(
        pairs((0, "earlier run"))
    )
    table = SnapshotTable(spark, str(tmp_path), ID_NAME_SCHEMA)
    for _ in range(4):
        table.replace(table.read().withColumn("id", F.col("id") + 1))
    assert table.loads() == [0, 3, 4]
    assert_same_rows(table.read(), [(4, "earlier run")])


def test_patch_overwrites_or_clears_only_target_partitions(spark, pairs, tmp_path):
    table = PartitionOverwriteTable(spark, str(tmp_path), ID_NAME_SCHEMA, "id")
    table.patch(pairs((1, "a"), (2, "b"), (3, "c")))
    table.patch(pairs((2, "B"), (4, "D")), replacing=[2, 3])
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (4, "D")])
    assert_same_rows(table.read(before=1), [(1, "a"), (2, "b"), (3, "c")])


def test_surrogate_key_sequence_continues_after_empty_append(spark, pairs, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), schema_of(ID_NAME_SCHEMA, key=LONG))
    for batch_df in [pairs((9, "b"), (8, "a")), pairs(), pairs((1, "c"))]:
        append_with_keys(table, batch_df, "key", ["id"])
    assert_same_rows(table.read(), [(8, "a", 1), (9, "b", 2), (1, "c", 3)])


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_failed_query_leaves_catalog_table_unchanged(database, pairs, failing, mode):
    table = TableSpec("pairs", ID_NAME_SCHEMA)
    database.create(table)
    database.append(table, pairs((1, "a")))
    with pytest.raises(Exception, match="stopped"):
        database.load_query(table, "SELECT * FROM source", {"source": failing}, mode)
    database.spark.catalog.refreshTable(f"{database.name}.pairs")
    assert_same_rows(database.read(table), [(1, "a")])


def test_table_can_be_overwritten_by_query_that_reads_it(database, pairs):
    table = TableSpec("pairs", ID_NAME_SCHEMA)
    database.create(table)
    database.append(table, pairs((1, "20")))
    database.load_query(
        table, "SELECT name, id FROM old", {"old": database.read(table)}, "replace"
    )
    assert_same_rows(database.read(table), [(20, "1")])


def test_bucketed_table_colocates_keys_and_sorts_files(spark, database, tmp_path):
    table = TableSpec(
        "plays", ID_NAME_SCHEMA, cluster_by=["name"], sort_by=["id"], buckets=4
    )
    database.create(table)
    database.append(
        table, spark.range(500).selectExpr("id * 7919 % 500", "nullif(id % 20, 0)")
    )
    file_by_key = {}
    for path in tmp_path.glob("a database/plays/*.parquet"):
        columns = pq.read_table(path).to_pydict()
        assert columns["id"] == sorted(columns["id"])
        assert all(
            file_by_key.setdefault(name, path) == path for name in columns["name"]
        )
    assert len(file_by_key) == 20
    counts_df = database.read(table).groupBy("name").count()
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert database.read(table).filter("name = '7'").rdd.getNumPartitions() == 1
