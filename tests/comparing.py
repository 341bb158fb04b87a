"""Helpers for comparing DataFrames against reference results computed with DuckDB SQL or linear algebra."""

import math
from pathlib import Path

import duckdb
import numpy as np

from starforge.sources.tables import TABLES

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_reference_sql(sql, data_dir):
    """Run ``sql`` in DuckDB and return its columns, in Spark ``dtypes`` format, and its rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.execute(sql)
        dtypes = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return dtypes, result.fetchall()


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of tuples have the same rows, including duplicates, ignoring order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(frame, sql, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as the reference SQL result."""
    expected_dtypes, expected_rows = run_reference_sql(sql, data_dir)
    assert frame.dtypes == expected_dtypes
    assert_same_rows(frame, expected_rows)


def solve_stationary_distribution(nodes, edges, damping=0.85):
    """Compute the exact stationary distribution of a random walk over weighted edges by solving its linear system."""
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        weights[index[source], index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    probabilities = np.linalg.solve(
        np.eye(len(index)) - damping * transition_matrix.T,
        np.full(len(index), (1 - damping) / len(index)),
    )
    return dict(zip(index, probabilities))
