"""Cast columns to their declared types and separate out rows that fail validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starforge.functions.columns import column
from starforge.functions.missing import is_floating, known_value


class ValidationResult(NamedTuple):
    """Rows accepted for loading, and rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def require_values(
    df: DataFrame,
    columns: Sequence[str],
    extra_rules: Mapping[str, Column] | None = None,
) -> ValidationResult:
    """Reject rows with null or NaN in any of ``columns``. The ``reason`` names the first missing column.

    ``extra_rules`` maps rejection reasons to additional conditions that those columns must satisfy.
    """
    rules = {
        f"missing_{name}": known_value(df.schema[name]).isNotNull() for name in columns
    } | dict(extra_rules or {})
    accepted = df
    for condition in rules.values():
        accepted = accepted.filter(condition)
    reason = F.coalesce(
        *[F.when(~condition, name) for name, condition in rules.items()]
    )
    return ValidationResult(
        accepted, df.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    )


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {field.name: known_value(field) for field in df.schema if is_floating(field)}
    )


def nullify_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` to null, keeping them in the schema so downstream readers do not break."""
    return df.withColumns(
        {name: F.lit(None).cast(df.schema[name].dataType) for name in columns}
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, on_error: Literal["fail", "null"] = "fail"
) -> DataFrame:
    """Rename and cast columns to ``schema`` by position, like a SQL INSERT.

    Blank strings become null when cast to a non-string type. Any other value that cannot be cast fails
    the query or becomes null, depending on ``on_error`` and regardless of the session's ANSI setting.
    """
    if on_error not in ("fail", "null"):
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    if len(df.columns) != len(schema):
        raise ValueError(
            f"Expected {len(schema)} columns for {schema.names}, got {df.columns}"
        )
    renamed = df.toDF(*schema.names)
    return renamed.select(
        [
            _coerce(source, target, on_error).alias(target.name)
            for source, target in zip(renamed.schema, schema)
        ]
    )


def _coerce(source: StructField, target: StructField, on_error: str) -> Column:
    value = column(source.name)
    if source.dataType == target.dataType:
        return value
    if isinstance(source.dataType, StringType):
        value = F.when(F.trim(value) != "", value)
    converted = value.try_cast(target.dataType)
    if on_error == "null":
        return converted
    message = F.concat(
        F.lit(f"{target.name} is no {target.dataType.simpleString()}: "),
        value.cast("string"),
    )
    return F.when(value.isNotNull(), F.coalesce(converted, F.raise_error(message)))
