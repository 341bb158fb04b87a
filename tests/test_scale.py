"""Query plan properties that matter only on large, skewed data."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from starforge import storage
from starforge.operators import joins, overlap
from starforge.operators.ordering import add_row_number
from starforge.operators.ranking import dedup_by_key
from starforge.registry import QUERIES
from starforge.schemas import LONG, schema_of
from starforge.sinks.catalog import TableSpec
from starforge.sinks.files import repartition_by_range
from tests.comparing import assert_same_rows

NUM_ROWS = 60_000


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_largest_partition_fraction(df):
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, configure):
    """Disable auto-broadcast and return a DataFrame where a third of rows share one key and a third have a null key."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


@pytest.fixture(scope="module")
def plans_by_query(request, spark, extreme_dir):
    """Capture the physical plans of each selected query's result and of all its writes, via DataFrameWriter or SQL."""
    captured_plans = defaultdict(list)
    original_sql = SparkSession.sql

    def capture_plan(df):
        captured_plans[spark.sparkContext.getLocalProperty("query")].append(
            get_physical_plan(df)
        )

    def make_write_spy(write):
        return lambda writer, *args, **kwargs: capture_plan(writer._df) or write(
            writer, *args, **kwargs
        )

    def sql_spy(session, statement, **kwargs):
        for df in (value for value in kwargs.values() if isinstance(value, DataFrame)):
            capture_plan(df)
        return original_sql(session, statement, **kwargs)

    def run_query(name):
        spark.sparkContext.setLocalProperty("query", name)
        QUERIES[name](spark, extreme_dir).write.format("noop").mode("overwrite").save()
        return captured_plans[name]

    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        for method in (
            "parquet",
            "csv",
            "text",
            "json",
            "jdbc",
            "save",
            "insertInto",
            "saveAsTable",
        ):
            patch.setattr(
                DataFrameWriter,
                method,
                make_write_spy(getattr(DataFrameWriter, method)),
            )
        patch.setattr(SparkSession, "sql", sql_spy)
        return {
            case.callspec.params["name"]: pool.submit(
                run_query, case.callspec.params["name"]
            )
            for case in cases
        }


@pytest.mark.parametrize("name", QUERIES)
def test_plans_avoid_cross_joins_python_udfs_and_single_partition_sorts(
    plans_by_query, name
):
    """Plans are captured from a full run on extreme values, which must not cause the query to fail."""
    for plan in plans_by_query[name].result():
        assert not re.search(
            r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan
        )
        assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
        assert "MapInArrow" not in plan or name == "arrival_files_decode"


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_reduces_skew_without_changing_results(spark, skewed, how):
    lookup_df = spark.range(1000).select(
        (F.col("id") % 900).alias("key"), F.col("id").alias("value")
    )
    unsalted_df = joins.lookup(skewed, lookup_df, ["key"], ["value"], how)
    salted_df = joins.salted_lookup(
        skewed, lookup_df, ["key"], ["value"], how, hot_rows=5000
    )
    assert_same_rows(salted_df, unsalted_df)
    assert (
        get_largest_partition_fraction(salted_df)
        < 0.3
        < get_largest_partition_fraction(unsalted_df)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_reduces_lookup_table_skew(spark, skewed, configure, how):
    configure({"spark.sql.shuffle.partitions": "32"})
    left_df = spark.range(1100).select(F.nullif(F.col("id"), F.lit(0)).alias("key"))
    unsalted_df = joins.lookup(left_df, skewed, ["key"], ["id"], how)
    salted_df = joins.salted_lookup(
        left_df, skewed, ["key"], ["id"], how, many=True, hot_rows=5000
    )
    assert_same_rows(salted_df, unsalted_df)
    assert (
        get_largest_partition_fraction(salted_df)
        < 0.3
        < get_largest_partition_fraction(unsalted_df)
    )


def test_salted_lookup_emits_each_match_once_when_both_sides_are_skewed(skewed):
    left_df = skewed.where("id % 100 = 0")
    lookup_df = skewed.where("id % 100 = 1").withColumnRenamed("id", "other")
    salted_df = joins.salted_lookup(
        left_df, lookup_df, ["key"], ["other"], many=True, hot_rows=10
    )
    assert_same_rows(salted_df, joins.lookup(left_df, lookup_df, ["key"], ["other"]))


def test_aqe_skew_join_applies_between_aggregations(spark, skewed, configure):
    thresholds = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    configure({f"spark.sql.adaptive.{key}": value for key, value in thresholds.items()})
    configure({"spark.sql.shuffle.partitions": "32"})
    match_counts_df = joins.count_matches(
        skewed, spark.range(1000).toDF("key"), ["key"], "matches"
    )
    totals_df = match_counts_df.groupBy("key").agg(F.sum("matches"), F.sum("id"))
    totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)


def test_duplicates_are_dropped_before_shuffle(skewed):
    plan = get_physical_plan(dedup_by_key(skewed, ["key"], ["id"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_add_row_number_splits_hot_key_across_partitions(skewed, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    assert (
        get_largest_partition_fraction(
            add_row_number(skewed, ["key"], ["id"], hot_rows=5000)
        )
        < 0.15
    )


def test_skewed_bucket_is_written_and_scanned_in_parallel(database, skewed):
    table = TableSpec(
        "facts", schema_of(id=LONG, key=LONG), cluster_by=["key"], sort_by=["id"]
    )
    database.create(table)
    database.append(table, skewed)
    assert get_largest_partition_fraction(database.scan(table)) < 0.3


def test_repartition_by_range_spreads_duplicate_rows(skewed):
    assert (
        get_largest_partition_fraction(
            repartition_by_range(skewed.select("key"), ["key"])
        )
        < 0.2
    )


def test_cooccurrence_avoids_pair_explosion_for_large_group(spark, monkeypatch):
    items_df = spark.range(20_000).select(F.col("id").alias("item"))
    members_df = items_df.withColumn(
        "group", F.explode(F.array(F.lit(-1), F.floor(F.col("item") / 2)))
    )
    pair_dfs, generate_pairs = [], overlap._meetings
    monkeypatch.setattr(
        overlap,
        "_meetings",
        lambda *args: pair_dfs.append(generate_pairs(*args)) or pair_dfs[-1],
    )
    assert (
        overlap.find_cooccurring_pairs(members_df).count()
        == pair_dfs[0].count()
        == 10_000
    )


def test_filters_and_projections_are_pushed_down(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    top_songs_plan = get_physical_plan(QUERIES["top_songs"](spark, data_dir))
    assert (
        "EqualTo(page,NextSong)" in top_songs_plan
        and "user_agent" not in top_songs_plan
    )
    arrivals_plan = get_physical_plan(QUERIES["arrivals_by_state"](spark, data_dir))
    assert (
        "ReadSchema: struct<load_seq:bigint,cicid:double,i94addr:string>"
        in arrivals_plan
    )


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    assert (
        storage._get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            storage.new_scratch_path(make_stub_session(master, {}), "frame")
