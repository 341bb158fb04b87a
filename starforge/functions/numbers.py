"""Numeric parsing, formatting and rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from starforge.schemas import WHOLE_DECIMAL

UNSIGNED_DECIMAL = r"(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"


def parse_number(
    text: Column, data_type: NumericType, zero_fractions: bool = False
) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range.

    A sign and surrounding spaces are allowed. This is stricter than a cast, which also accepts ``NaN``,
    ``Infinity``, ``12d`` and hexadecimal floats. With ``zero_fractions``, ``12.00`` is a valid integer.
    """
    if isinstance(data_type, IntegralType):
        if zero_fractions:
            text = F.regexp_replace(text, r"(?<=\d)\.0++(?= *\z)", "")
        return F.when(text.rlike(r"\A *[+-]?\d++ *\z"), text.try_cast(data_type))
    value = text.try_cast(data_type)
    return F.when(
        text.rlike(rf"\A *[+-]?{UNSIGNED_DECIMAL} *\z") & (F.abs(value) < math.inf),
        value,
    )


def whole_number(number: Column) -> Column:
    """Round to the nearest integer, ties away from zero. Matches ``round`` without its slow decimal conversion."""
    rounded = F.rint(number)
    return F.when(
        F.abs(number - rounded) == 0.5, number + F.signum(number) * 0.5
    ).otherwise(rounded)


def whole_decimal(number: Column) -> Column:
    """Cast to ``decimal(18,0)``, rounding ties away from zero. NaN and values over 18 digits become null."""
    return number.try_cast(WHOLE_DECIMAL)


def number_text(number: Column) -> Column:
    """Format a floating-point code as a string, with no decimal point or exponent for integer values."""
    digits = F.when(
        number == F.rint(number), number.try_cast("decimal(38,0)").cast("string")
    )
    return F.coalesce(digits, number.cast("string"))


def has_variance(number: Column) -> Column:
    """Return an aggregate that tests whether the values differ by more than the floating-point error of a mean."""
    return F.max(number) - F.min(number) > 1e-13 * F.max(F.abs(number))
