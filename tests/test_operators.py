"""Test the generic operators against row-by-row Python reference implementations."""

import random
from collections import Counter
from itertools import combinations, groupby
from math import nan

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starforge.operators import joins, merge, profile
from starforge.operators.cleaning import conform_to_schema, require_values
from starforge.operators.graph import connected_components, page_rank
from starforge.operators.keys import (
    replace_with_surrogate_key,
    add_sequential_key,
    build_value_dimension,
)
from starforge.operators.ordering import add_row_number_and_lag
from starforge.operators.overlap import find_cooccurring_pairs
from starforge.operators.views import run_sql_with_views
from starforge.schemas import INT, TEXT, schema_of
from starforge.session import create_local_dataframe
from tests.comparing import assert_same_rows, solve_stationary_distribution

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)
keys = st.sampled_from([None, 1, 2, 3])
texts = st.sampled_from([None, "", "a", "b"])
targets = st.dictionaries(keys, st.tuples(texts, texts))
batches = st.lists(st.tuples(keys, texts, texts), max_size=10)


@few_examples
@given(targets, batches)
@example(
    {1: ("old", "free"), 2: (None, None)},
    [(1, "new", "paid"), (1, "newer", None), (2, "x", None), (3, None, "a")],
)
def test_merges_match_row_by_row_reference(spark, existing, incoming):
    target_df = create_local_dataframe(
        spark,
        [(key, *row) for key, row in existing.items()],
        "key int, name string, level string",
    )
    indexed_rows = [(*row, index) for index, row in enumerate(incoming)]
    batch_df = create_local_dataframe(
        spark, reversed(indexed_rows), "key int, name string, level string, place int"
    )
    ignored = dict(existing)
    overwritten = dict(existing)
    updated = dict(existing)
    for key, name, level in incoming:
        ignored.setdefault(key, (name, level))
        overwritten[key] = (name, level)
        updated[key] = (ignored[key][0], level)

    def get_change_type(key):
        return (
            "inserted"
            if key not in existing
            else "unchanged" if existing[key] == updated[key] else "updated"
        )

    assert_same_rows(
        merge.insert_ignore(target_df, batch_df, ["key"], ["place"]),
        [(k, *v) for k, v in ignored.items()],
    )
    assert_same_rows(
        merge.upsert_rows(target_df, batch_df, ["key"], ["place"]),
        [(k, *v) for k, v in overwritten.items()],
    )
    merged_df = merge.upsert_columns(target_df, batch_df, ["key"], ["level"], ["place"])
    assert_same_rows(
        merged_df, [(k, *v, get_change_type(k)) for k, v in updated.items()]
    )


def test_null_and_nan_join_keys_never_match(spark):
    df = create_local_dataframe(
        spark, [(1, 1.5), (2, nan), (3, None), (4, -0.0)], "id int, length double"
    )
    lookup_df = create_local_dataframe(
        spark,
        [(1.5, "b"), (1.5, "a"), (nan, "c"), (None, "d"), (0.0, "e")],
        "duration double, tag string",
    )
    join_keys = [("length", "duration")]
    assert_same_rows(
        joins.lookup(df, lookup_df, join_keys, ["tag"], "inner").drop("length"),
        [(1, "a"), (1, "b"), (4, "e")],
    )
    first_match_df = joins.lookup(
        df,
        joins.deduplicate_by_join_key(lookup_df, join_keys, ["tag"]),
        join_keys,
        ["tag"],
    )
    assert_same_rows(
        first_match_df.drop("length"), [(1, "a"), (2, None), (3, None), (4, "e")]
    )
    assert_same_rows(
        joins.count_matches(df, lookup_df, join_keys, "n").drop("length"),
        [(1, 2), (2, 0), (3, 0), (4, 1)],
    )
    assert_same_rows(
        joins.anti_join(df, lookup_df, join_keys).drop("length"), [(2,), (3,)]
    )


@pytest.mark.parametrize("hot_rows", [0, 50, 10_000])
def test_row_number_and_lag_are_independent_of_skew_threshold(spark, hot_rows):
    rng = random.Random(1)
    group_keys = [7] * 30 + [None] * 10 + list(range(20))
    rows = [
        (
            rng.choice(group_keys),
            rng.choice([None, 1, 1, 1, 2]),
            index,
            rng.choice(["a", None]),
        )
        for index in range(900)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1] or 0, row[2])),
        lambda row: row[0],
    ):
        previous = None
        for position, row in enumerate(group_rows, start=1):
            expected.append((row[2], position, previous))
            previous = row[2:]
    df = create_local_dataframe(spark, rows, "key int, ts int, place int, value string")
    actual = add_row_number_and_lag(
        df, ["key"], ["ts", "place"], ["place", "value"], hot_rows
    ).collect()
    assert_same_rows(
        [
            (row.place, row.position, row.previous and tuple(row.previous))
            for row in actual
        ],
        expected,
    )


def test_sequential_key_is_gapless_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 5000, numPartitions=13).filter("id % 1000 < 300")
    ordered_rows = (
        add_sequential_key(df, "key", [F.desc("id")], start=10)
        .orderBy(F.desc("id"))
        .collect()
    )
    assert [row.key for row in ordered_rows] == list(range(10, 1510))
    assert sorted(
        row.key for row in add_sequential_key(df, "key", start=0).collect()
    ) == list(range(1500))


def test_dimension_surrogate_keys_continue_from_existing_keys(spark):
    first_batch_df = create_local_dataframe(
        spark, [("b",), (None,), ("b",)], "kind string"
    )
    dim_df = build_value_dimension(first_batch_df, "kind", "id")
    assert_same_rows(dim_df, [(None, 1), ("b", 2)])
    second_batch_df = create_local_dataframe(
        spark, [("c",), ("a",), ("b",), (None,)], "kind string"
    )
    assert_same_rows(
        build_value_dimension(second_batch_df, "kind", "id", dim_df),
        [("a", 3), ("c", 4)],
    )
    assert_same_rows(
        replace_with_surrogate_key(first_batch_df, dim_df, "kind", "id"),
        [(2,), (2,), (None,)],
    )


def test_conform_to_schema_maps_columns_by_position_and_casts_blanks_to_null(
    spark, configure
):
    configure({"spark.sql.ansi.enabled": "false"})
    schema = schema_of(id=INT, year=TEXT)
    valid_df = create_local_dataframe(
        spark, [("7", 1999), (" ", None)], "year string, id int"
    )
    assert_same_rows(conform_to_schema(valid_df, schema), [(7, "1999"), (None, None)])
    invalid_df = create_local_dataframe(spark, [("guest", 0)], "a string, b int")
    assert_same_rows(conform_to_schema(invalid_df, schema, "null"), [(None, "0")])
    with pytest.raises(SparkRuntimeException, match="id is no int: guest"):
        conform_to_schema(invalid_df, schema).collect()
    with pytest.raises(ValueError, match="Expected 2 columns"):
        conform_to_schema(invalid_df.drop("b"), schema)


def test_rejection_reason_names_first_column_with_missing_value(spark):
    valid_df, rejected_df = require_values(
        create_local_dataframe(
            spark, [(1.0, ""), (nan, None), (2.0, None)], "a double, b string"
        ),
        "ab",
    )
    assert_same_rows(valid_df, [(1.0, "")])
    assert_same_rows(rejected_df, [(nan, None, "missing_a"), (2.0, None, "missing_b")])


def test_column_is_sparse_only_above_seventy_percent_missing(spark):
    rows = [(None if n < 63 else 1.0, nan if n < 64 else 1.0, "NaN") for n in range(90)]
    df = create_local_dataframe(
        spark, rows, "`at limit` double, `above.limit` double, `Foreign-born` string"
    )
    assert profile.measure_sparsity(df) == (90, ["above.limit"])
    ranked_df = profile.profile_missing_values(df).select(
        "position", "column_name", "missing", "sparse"
    )
    assert_same_rows(
        ranked_df,
        [
            (1, "above.limit", 64, True),
            (2, "at limit", 63, False),
            (3, "Foreign-born", 0, False),
        ],
    )


def test_views_are_scoped_to_single_query(spark):
    sql = "WITH big AS (SELECT id FROM numbers WHERE id > 0) SELECT id, '{x}' FROM big ORDER BY id DESC -- note\n;"
    assert run_sql_with_views(spark, sql, {"numbers": spark.range(3)}).collect() == [
        (2, "{x}"),
        (1, "{x}"),
    ]
    assert not spark.catalog.tableExists("numbers")


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10_000), 900)
    chain = nodes[:500]
    star = nodes[500:890]
    cycle = nodes[890:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_local_dataframe(spark, edges * 2, "a int, b int")),
        expected,
    )


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(0, 1, 3), (1, 0, 1), (2, 1, 1), (2, 3, 5)],
        [(n, n + 1, 1) for n in range(25)] + [(25, 24, 1)],
        [(n, 0, n) for n in range(1, 30)] + [(0, n, n) for n in range(1, 20)],
    ],
    ids=["no edges", "trap and dead end", "chain", "hub"],
)
def test_page_rank_is_within_tolerance_of_exact_solution(spark, monkeypatch, edges):
    monkeypatch.setattr("starforge.operators.graph.hot_threshold", lambda _: 15)
    nodes_df = spark.range(30).toDF("node")
    scores = dict(
        page_rank(
            nodes_df,
            create_local_dataframe(
                spark, edges, "source long, target long, weight long"
            ),
        ).collect()
    )
    assert scores == pytest.approx(
        solve_stationary_distribution(range(30), edges), rel=1e-3
    )
    assert np.isclose(sum(scores.values()), 1)


@pytest.mark.parametrize("tile_items", [1, 6, 1000])
def test_cooccurring_pairs_are_exact_for_any_tile_size(spark, tile_items):
    rng = random.Random(3)
    groups = [
        rng.sample(range(60), size) for size in (55, 25, 25, 10, 8, 7, 5, 3, 2, 1)
    ]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, count, item_counts[a] + item_counts[b] - count)
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    memberships = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group * 2
    ]
    assert_same_rows(
        find_cooccurring_pairs(
            create_local_dataframe(spark, memberships, "group int, item int"),
            tile_items,
        ),
        expected,
    )
