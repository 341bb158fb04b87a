"""Test column expressions with known values and edge cases."""

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from starforge.functions import times
from starforge.functions.hashes import hash_key
from starforge.functions.numbers import (
    number_text,
    parse_number,
    whole_decimal,
    whole_number,
)
from starforge.functions.times import WeekdayNumbering
from starforge.schemas import DOUBLE, INT
from starforge.session import create_local_dataframe


@pytest.fixture
def check(spark):
    def assert_results(function, input_type, cases):
        input_df = create_local_dataframe(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        assert [
            row[0] for row in input_df.select(function(F.col("value"))).collect()
        ] == list(cases.values())

    return assert_results


def test_epoch_millis_conversion_and_truncation(check):
    epoch_ms = 1542837407796
    check(
        times.millis_to_timestamp,
        "long",
        {epoch_ms: datetime(2018, 11, 21, 21, 56, 47, 796000), None: None},
    )
    check(
        times.millis_to_second, "long", {epoch_ms: datetime(2018, 11, 21, 21, 56, 47)}
    )
    check(
        times.millis_to_hour,
        "long",
        {epoch_ms: datetime(2018, 11, 21, 21), -1: datetime(1969, 12, 31, 23)},
    )
    check(
        times.millis_to_date,
        "long",
        {epoch_ms: date(2018, 11, 21), -1: date(1969, 12, 31)},
    )
    check(
        times.epoch_seconds_text,
        "long",
        {epoch_ms: "1542837407", -1999: "-1", None: None},
    )


@pytest.mark.parametrize(
    "function",
    [
        times.millis_to_timestamp,
        times.millis_to_second,
        times.week_start,
        times.datetime_text,
    ],
)
def test_out_of_range_timestamps_return_null(check, function):
    check(function, "long", {2**63 - 1: None, -(2**63): None})


def test_converts_far_past_and_future_dates(check):
    microseconds = 1542837407796000
    check(
        lambda ms: times.millis_to_timestamp(ms).cast("string"),
        "long",
        {microseconds: "+50860-07-27 10:36:36"},
    )
    check(
        lambda days: F.year(times.sas_date(days)),
        "double",
        {146097.0 * 100: 41960, -146097.0 * 10: -2040},
    )


def test_datetime_text_uses_given_timezone_not_session_timezone(check):
    cases = {
        1543000000250: "2018-11-23 14:06:40.250000",
        1543000000005: "2018-11-23 14:06:40.005000",
        1541309400000: "2018-11-04 01:30:00",
        1541313000000: "2018-11-04 01:30:00",
        # This local time does not exist in the session time zone.
        1541305800000: "2018-11-04 00:30:00",
    }
    check(lambda millis: times.datetime_text(millis, "America/New_York"), "long", cases)


def test_sas_date_uses_1960_epoch(check):
    cases = {
        20545.0: date(2016, 4, 1),
        20545.9: date(2016, 4, 1),
        -0.5: date(1959, 12, 31),
    }
    check(times.sas_date, "double", cases | dict.fromkeys([0.0, nan, inf, 1e12, None]))
    check(
        lambda days: times.sas_date(days, zero_is_null=False),
        "double",
        {0.0: date(1960, 1, 1)},
    )


def test_calendar_parts_use_iso_week_and_calendar_year(check):
    cases = {
        date(2018, 12, 31): (31, 1, 12, 2018, 0),
        date(2016, 1, 1): (1, 53, 1, 2016, 4),
    }
    check(
        lambda day: F.struct(
            *times.calendar_parts(day, WeekdayNumbering.MONDAY_0).values()
        ),
        "date",
        cases,
    )


def test_weekday_numbering_conventions(check):
    cases = {date(2018, 11, 30): [4, 5, 6], date(2018, 12, 2): [6, 0, 1]}
    check(
        lambda day: F.array(
            *[times.weekday_number(day, numbering) for numbering in WeekdayNumbering]
        ),
        "date",
        cases,
    )


def test_file_date_requires_valid_date_prefix_in_filename(check):
    cases = {
        "a/2019-01-02-x.json": date(2019, 1, 2),
        "a/2019-02-30-x": None,
        "2019-01-02/x": None,
        "x2019-01-02": None,
    }
    check(times.file_date, "string", cases)


def test_hash_key_matches_known_digest(check):
    start_time = times.millis_to_second(F.lit(1542837407796))
    check(
        lambda session_id: hash_key(session_id, start_time),
        "long",
        {818: "53a6da35b5fb2e5373d4492a592e11c9", None: None},
    )


def test_rounds_half_away_from_zero(check):
    check(
        whole_number,
        "double",
        {
            2.5: 3.0,
            3.5: 4.0,
            -0.5: -1.0,
            0.49999999999999994: 0.0,
            1e300: 1e300,
            inf: inf,
        },
    )
    check(
        whole_decimal,
        "double",
        {
            152.5: Decimal(153),
            152.49: Decimal(152),
            -0.5: Decimal(-1),
            nan: None,
            1e18: None,
        },
    )


def test_parse_number_accepts_only_valid_in_range_values(check):
    invalid_ints = dict.fromkeys(
        ["", " ", "1.0", "1e3", "2147483648", "1\n", "٣", None]
    )
    check(
        lambda text: parse_number(text, INT),
        "string",
        {" +07 ": 7, "-2147483648": -(2**31)} | invalid_ints,
    )
    invalid_doubles = dict.fromkeys(["NaN", "inf", "1e999", "2d", "0x1p3", ".", "1,5"])
    check(
        lambda text: parse_number(text, DOUBLE),
        "string",
        {"-.5": -0.5, "5.": 5.0, " 1E2": 100.0} | invalid_doubles,
    )


def test_number_text_omits_decimal_point_for_integers(check):
    check(
        number_text,
        "double",
        {47.0: "47", -0.0: "0", 2.5: "2.5", 123456789012.0: "123456789012"},
    )
