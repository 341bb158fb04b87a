"""Test passing and failing cases for each type of data quality check."""

from datetime import date, datetime

import pytest

from starforge.operators import checks
from starforge.session import create_local_dataframe


@pytest.fixture
def keys(spark):
    return lambda *values: create_local_dataframe(
        spark, [(value,) for value in values], "key int"
    )


def evaluate_check(check):
    (result,) = checks.run_checks([check])
    return result.observed, result.expected, result.passed


@pytest.mark.parametrize(
    ("sql", "expected", "result"),
    [
        ("SELECT count(*), 9 FROM t WHERE key IS NULL", 1, (1, 1, True)),
        ("SELECT key FROM t ORDER BY key DESC", 1, (2, 1, False)),
        ("SELECT key FROM t WHERE key > 5", 0, (None, 0, False)),
        ("SELECT max(key) FROM t WHERE key > 5", 0, (None, 0, False)),
        ("SELECT avg(key) FROM t", 1, (1, 1, False)),
        ("SELECT avg(key) = 1.5 FROM t", True, (1, 1, True)),
        ("SELECT 'paid'", "paid", ("paid", "paid", True)),
        ("SELECT 'paid '", "paid", ("paid ", "paid", False)),
        ("SELECT '2'", 2, ("2", "2", False)),
        ("SELECT max(key) FROM t", "2", ("2", "2", False)),
        ("SELECT max(key) FROM t", 2.0, ("2", "2.0", True)),
        (
            "SELECT DATE '2018-11-01'",
            date(2018, 11, 1),
            ("2018-11-01", "2018-11-01", True),
        ),
        (
            "SELECT timestamp_seconds(3600)",
            datetime(1970, 1, 1, 1),
            ("1970-01-01 01:00:00",) * 2 + (True,),
        ),
        ("SELECT max(key) FROM t WHERE key > 5", None, (None, None, True)),
        ("SELECT key FROM t WHERE key > 5", None, (None, None, False)),
    ],
)
def test_sql_check_compares_first_column_of_first_row(
    spark, keys, sql, expected, result
):
    assert (
        evaluate_check(
            checks.expect_sql(spark, "c", sql, expected, {"t": keys(1, 2, None)})
        )
        == result
    )


def test_checks_of_different_types_run_together(spark):
    mixed_checks = checks.sql_checks(
        spark,
        {"a": ("SELECT 1", 1), "b": ("SELECT 'x'", "y"), "c": ("SELECT 2", 2)},
        {},
    )
    assert {row.check_name: row.passed for row in checks.run_checks(mixed_checks)} == {
        "a": True,
        "b": False,
        "c": True,
    }


def test_row_count_must_exceed_threshold(keys):
    assert evaluate_check(checks.expect_min_rows("c", keys(1, 1), 1)) == (2, 1, True)
    assert evaluate_check(checks.expect_min_rows("c", keys(1, 1), 2)) == (2, 2, False)


def test_not_null_and_uniqueness_checks(keys):
    assert evaluate_check(checks.expect_not_null("c", keys(1, 1), "key")) == (
        0,
        0,
        True,
    )
    assert evaluate_check(checks.expect_not_null("c", keys(None, 1), "key")) == (
        1,
        0,
        False,
    )
    assert evaluate_check(checks.expect_unique("c", keys(None, 1), ["key"])) == (
        0,
        0,
        True,
    )
    assert evaluate_check(checks.expect_unique("c", keys(1, 1, 1, 2), ["key"])) == (
        1,
        0,
        False,
    )


def test_equal_cardinality_does_not_imply_referential_integrity(keys):
    fact_df = keys(1, 2, 2, None)
    dim_df = keys(1, 3, 4)
    assert evaluate_check(
        checks.expect_same_cardinality("c", fact_df, "key", dim_df)
    ) == (3, 3, True)
    assert evaluate_check(
        checks.expect_coverage("c", fact_df, "key", dim_df, "key")
    ) == (1, 0, False)
    assert evaluate_check(
        checks.expect_foreign_key("c", fact_df, "key", dim_df, "key")
    ) == (2, 0, False)


def test_referential_checks_ignore_null_foreign_keys(keys):
    fact_df, dim_df = keys(1, None), keys(1)
    assert evaluate_check(
        checks.expect_foreign_key("c", fact_df, "key", dim_df, "key")
    ) == (0, 0, True)
    assert evaluate_check(
        checks.expect_coverage("c", fact_df, "key", dim_df, "key")
    ) == (0, 0, True)
    assert evaluate_check(
        checks.expect_same_cardinality("c", fact_df, "key", dim_df)
    ) == (2, 1, False)


def test_strict_mode_fails_fast(spark):
    queries = {
        "good": "SELECT 0",
        "bad": "SELECT 1",
        "never_run": "SELECT int(raise_error('ran'))",
    }
    with pytest.raises(checks.CheckFailed, match="bad failed: observed 1, expected 0"):
        checks.run_checks(
            [checks.expect_sql(spark, name, sql, 0) for name, sql in queries.items()],
            strict=True,
        )
