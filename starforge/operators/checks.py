"""Data quality checks for constraints that Parquet tables cannot enforce.

Each ``expect_*`` function returns a lazy DataFrame of ``(check_name, observed, expected, passed)``.
:func:`run_checks` evaluates them and optionally fails the job.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NullType,
    NumericType,
    TimestampType,
)

from starforge.functions.columns import column
from starforge.operators.joins import anti_join
from starforge.operators.merge import union_all
from starforge.operators.views import run_sql_with_views
from starforge.schemas import CHECK_RESULT
from starforge.session import create_local_dataframe

log = logging.getLogger(__name__)

Value = bool | int | float | Decimal | str | date | datetime | None


class CheckFailed(Exception):
    """Raised when a check fails in strict mode. ``result`` holds the check's result row."""

    def __init__(self, result: Row):
        super().__init__(_format_failure(result))
        self.result = result


def _format_failure(result: Row) -> str:
    return f"Check {result.check_name} failed: observed {result.observed}, expected {result.expected}"


def run_checks(checks: Iterable[DataFrame], strict: bool = False) -> list[Row]:
    """Evaluate checks, log a warning for each failure and return all results.

    Checks are batched by default. In strict mode they run sequentially, and the first failure raises
    :class:`CheckFailed` before any later check is evaluated.
    """
    pending = list(checks)
    if not strict:
        pending = [
            union_all(group)
            for _, group in groupby(pending, lambda check: check.dtypes)
        ]
    results = []
    for check in pending:
        for result in check.collect():
            if not result.passed:
                if strict:
                    raise CheckFailed(result)
                log.warning(_format_failure(result))
            results.append(result)
    return results


def _result_columns(
    name: str, observed: Column, expected: Column | int, passed: Column | None = None
) -> list[Column]:
    expected = F.lit(expected).cast("long")
    passed = observed == expected if passed is None else passed
    return [
        F.lit(name).alias("check_name"),
        observed.alias("observed"),
        expected.alias("expected"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    ]


def expect_empty(name: str, violations: DataFrame) -> DataFrame:
    """Check that ``violations`` has no rows."""
    return violations.agg(*_result_columns(name, F.count("*"), 0))


def _compare_query_result(
    spark: SparkSession,
    sql: str,
    expected: Value,
    inputs: Mapping[str, DataFrame] | None,
) -> DataFrame:
    """Compare the query's first value with ``expected``.

    Returns one row with ``cell`` (actual value), ``wanted`` (expected value), ``found`` (whether the query
    returned a row) and ``agrees`` (whether the values match).
    """
    result = run_sql_with_views(spark, sql, inputs or {})
    actual = F.first("cell0")
    expected_col = F.lit(expected)
    if isinstance(result.schema[0].dataType, TimestampType):
        actual = F.timestamp_add(
            "MICROSECOND",
            F.unix_micros(actual),
            F.lit("1970-01-01").cast("timestamp_ntz"),
        )
    if isinstance(expected, datetime):
        expected_col = F.lit(
            str(expected.astimezone(UTC) if expected.tzinfo else expected)
        ).cast("timestamp_ntz")
    renamed = result.toDF(*[f"cell{index}" for index in range(len(result.columns))])
    first = renamed.limit(1).agg(
        actual.alias("cell"),
        expected_col.alias("wanted"),
        (F.count("*") > 0).alias("found"),
    )
    is_comparable = (
        len(
            {_type_family(first.schema[name].dataType) for name in ("cell", "wanted")}
            - {NullType}
        )
        < 2
    )
    is_equal = (
        F.col("cell").eqNullSafe(F.col("wanted")) if is_comparable else F.lit(False)
    )
    return first.withColumn("agrees", F.col("found") & is_equal)


def _type_family(data_type: DataType) -> type:
    return NumericType if isinstance(data_type, NumericType) else type(data_type)


def expect_value(
    spark: SparkSession,
    name: str,
    sql: str,
    expected: Value,
    inputs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Check that the query's first value equals ``expected``, reporting both as strings.

    Adds an ``outcome`` column: ``passed``, ``differs`` or ``no_row``. Numbers are compared by value and timestamps
    in UTC. Values from different type families are never equal. The comparison is null-safe.
    """
    outcome = (
        F.when(F.col("agrees"), "passed")
        .when(F.col("found"), "differs")
        .otherwise("no_row")
    )
    return _compare_query_result(spark, sql, expected, inputs).select(
        F.lit(name).alias("check_name"),
        F.col("cell").cast("string").alias("observed"),
        F.col("wanted").cast("string").alias("expected"),
        F.col("agrees").alias("passed"),
        outcome.alias("outcome"),
    )


def expect_sql(
    spark: SparkSession,
    name: str,
    sql: str,
    expected: Value,
    inputs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Like :func:`expect_value`, but report counts and booleans as numbers, consistent with the other checks."""
    comparison = _compare_query_result(spark, sql, expected, inputs)
    if not isinstance(expected, int) or not isinstance(
        comparison.schema["cell"].dataType, NumericType | BooleanType
    ):
        return expect_value(spark, name, sql, expected, inputs)
    return comparison.select(
        _result_columns(name, F.col("cell").try_cast("long"), expected, F.col("agrees"))
    )


def sql_checks(
    spark: SparkSession,
    checks: Mapping[str, tuple[str, Value]],
    inputs: Mapping[str, DataFrame],
) -> list[DataFrame]:
    """Build an :func:`expect_sql` check for each ``name: (sql, expected)`` entry."""
    return [
        expect_sql(spark, name, sql, expected, inputs)
        for name, (sql, expected) in checks.items()
    ]


def expect_not_null(name: str, df: DataFrame, key: str) -> DataFrame:
    """Check that the ``key`` column contains no nulls."""
    return expect_empty(name, df.filter(column(key).isNull()))


def expect_min_rows(
    name: str, df: DataFrame, threshold: int, count: int | None = None
) -> DataFrame:
    """Check that ``df`` has more than ``threshold`` rows. Pass a precomputed ``count`` to avoid scanning it."""
    if count is not None:
        return create_local_dataframe(
            df.sparkSession, [(name, count, threshold, count > threshold)], CHECK_RESULT
        )
    return df.agg(
        *_result_columns(name, F.count("*"), threshold, F.count("*") > threshold)
    )


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """Return the exact distinct row count as a single ``rows`` value, treating null like any other value."""
    return df.distinct().agg(F.count("*").alias("rows"))


def expect_same_cardinality(
    name: str, fact: DataFrame, key: str, dimension: DataFrame
) -> DataFrame:
    """Check that the fact table's distinct key count, including null, equals the dimension's distinct row count."""
    expected = count_distinct_rows(dimension).scalar()
    return count_distinct_rows(fact.select(key)).select(
        _result_columns(name, F.col("rows"), expected)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def expect_unique(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check primary key uniqueness. The observed value is the number of duplicated keys."""
    return expect_empty(name, find_duplicate_keys(df, keys))


def find_orphan_keys(
    child: DataFrame,
    key: str,
    parent: DataFrame,
    parent_key: str,
    copies: str | None = None,
) -> DataFrame:
    """Return the non-null keys that have no parent row, with their row count as ``orphan_rows``.

    If ``child`` is pre-aggregated, ``copies`` names the column holding its row counts.
    """
    row_count = F.sum(copies) if copies else F.count("*")
    key_counts = (
        child.filter(column(key).isNotNull())
        .groupBy(key)
        .agg(row_count.alias("orphan_rows"))
    )
    return anti_join(key_counts, parent, [(key, parent_key)])


def expect_foreign_key(
    name: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Check that every non-null foreign key has a parent row. The observed value is the number of orphan rows."""
    orphan_count = F.coalesce(F.sum("orphan_rows"), F.lit(0))
    return find_orphan_keys(child, key, parent, parent_key).agg(
        *_result_columns(name, orphan_count, 0)
    )


def expect_coverage(
    name: str, fact: DataFrame, key: str, dimension: DataFrame, dimension_key: str
) -> DataFrame:
    """Check that every non-null fact key is in the dimension. The observed value is the number of missing keys."""
    return expect_empty(name, find_orphan_keys(fact, key, dimension, dimension_key))
