"""Convert epoch milliseconds and SAS date values to timestamps and dates.

Timestamps are UTC and typed ``timestamp_ntz``. Spark's full range is supported: timestamps within 292,000 years
of 1970, and dates within 5.8 million years. Out-of-range values become null and are rejected during loads.
"""

from __future__ import annotations

from datetime import date
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

SAS_EPOCH = date(1960, 1, 1)

# Both limits leave headroom for time zone conversion, epoch shifts and truncation to the start of a period.
_MAX_MS = 2**63 // 1000 - 2 * DAY_MS
_MAX_DAYS = 2**31 - 4000


class WeekdayNumbering(Enum):
    """Day-of-week numbering conventions. Friday is 4, 5 and 6 respectively."""

    MONDAY_0 = "Monday=0"
    SUNDAY_0 = "Sunday=0"
    SUNDAY_1 = "Sunday=1"


def valid_millis_or_null(millis: Column) -> Column:
    """Return the epoch milliseconds if they are within the timestamp range, otherwise null."""
    return F.when(millis.between(-_MAX_MS, _MAX_MS), millis)


def floor_millis(millis: Column, unit_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``unit_ms``."""
    return valid_millis_or_null(millis) - F.pmod(millis, F.lit(unit_ms))


def _millis_to_timestamp(millis: Column) -> Column:
    return F.timestamp_add(
        "MILLISECOND", millis, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp with millisecond precision."""
    return _millis_to_timestamp(valid_millis_or_null(millis))


def millis_to_second(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the second."""
    return _millis_to_timestamp(floor_millis(millis, SECOND_MS))


def millis_to_hour(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the hour."""
    return _millis_to_timestamp(floor_millis(millis, HOUR_MS))


def millis_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date((floor_millis(millis, DAY_MS) / DAY_MS).cast("int"))


def hour_of_day(millis: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return F.floor(F.pmod(millis, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def week_start(millis: Column) -> Column:
    """Return the Monday of the UTC week that contains ``millis``."""
    return F.trunc(millis_to_date(millis), "week")


def epoch_seconds_text(millis: Column) -> Column:
    """Return epoch seconds, truncated toward zero, as a string."""
    return F.call_function("div", millis, F.lit(SECOND_MS)).cast("string")


def datetime_text(millis: Column, zone: str = "UTC") -> Column:
    """Format epoch milliseconds as local time in ``zone``, with six fractional digits unless the fraction is zero."""
    local_time = F.convert_timezone(
        F.lit("UTC"), F.lit(zone), millis_to_second(millis)
    ).cast("string")
    fraction_ms = F.pmod(millis, F.lit(SECOND_MS))
    fraction_digits = F.lpad((fraction_ms * 1000).cast("string"), 6, "0")
    return F.concat(
        local_time,
        F.when(fraction_ms == 0, "").otherwise(F.concat(F.lit("."), fraction_digits)),
    )


def sas_date(days: Column, zero_is_null: bool = True) -> Column:
    """Convert a SAS date value (days since 1960-01-01, rounded down) to a date.

    NaN becomes null, as does the placeholder 0 by default.
    """
    is_valid = days.between(-_MAX_DAYS, _MAX_DAYS)
    if zero_is_null:
        is_valid &= days != 0
    return F.date_add(F.lit(SAS_EPOCH), F.floor(F.when(is_valid, days)).cast("int"))


def file_date(path: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of a file name, returning null if it is missing or invalid."""
    return F.regexp_extract(
        F.substring_index(path, "/", -1), r"\A\d{4}-\d{2}-\d{2}", 0
    ).try_cast("date")


def weekday_number(date_col: Column, numbering: WeekdayNumbering) -> Column:
    """Return the day of the week of a date or timestamp in the given numbering."""
    if numbering is WeekdayNumbering.MONDAY_0:
        return F.weekday(date_col)
    return (
        F.dayofweek(date_col) - 1
        if numbering is WeekdayNumbering.SUNDAY_0
        else F.dayofweek(date_col)
    )


def calendar_parts(date_col: Column, numbering: WeekdayNumbering) -> dict[str, Column]:
    """Extract the day of the month, ISO week, month, calendar year and weekday from a date or timestamp."""
    return {
        "day": F.dayofmonth(date_col),
        "week": F.weekofyear(date_col),
        "month": F.month(date_col),
        "year": F.year(date_col),
        "weekday": weekday_number(date_col, numbering),
    }
