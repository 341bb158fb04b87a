"""Helpers for missing values: null in any column, and NaN in floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from starforge.functions.columns import column


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type and can therefore contain NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(number), number)


def known_value(field: StructField) -> Column:
    """Normalize missing values to null in a column of any type. Empty strings and the string ``NaN`` are kept."""
    return nan_to_null(column(field.name)) if is_floating(field) else column(field.name)


def sum_non_missing(number: Column) -> Column:
    """Sum the non-missing values, returning 0 if there are none."""
    return F.coalesce(F.sum(nan_to_null(number)), F.lit(0.0))
