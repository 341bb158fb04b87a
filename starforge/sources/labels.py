"""Parse code-to-label mappings from SAS format definitions: ``value <name> <code> = '<label>' ... ;``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.numbers import parse_number
from starforge.schemas import DOUBLE

_COMMENT_PATTERN = r"(?>/\*(?s:.*?)(?:\*/|\z))"
_QUOTED_PATTERN = r"'(?:[^']++|'')*+'"

# Alternatives without a capture group consume text that must be skipped, preventing matches inside it.
_VALUE_LIST_PATTERN = rf"{_COMMENT_PATTERN}|'[^'\r\n]*+'|(?i:\bvalue)(?=[\s$]|/\*)((?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;'/]++|/)*+)"
_ENTRY_PATTERN = rf"({_QUOTED_PATTERN}|[^\s=']++)\s*+=\s*+({_QUOTED_PATTERN})|{_QUOTED_PATTERN}|[^\s=']++"


def parse_code_labels(files: DataFrame) -> DataFrame:
    """Parse ``(source_file, content)`` rows into one ``(source_file, format_name, code, label)`` row per entry."""
    formats = files.select(
        "source_file",
        F.explode(F.regexp_extract_all("content", F.lit(_VALUE_LIST_PATTERN), 1)).alias(
            "text"
        ),
    )
    formats = formats.withColumn(
        "text",
        F.regexp_replace("text", f"({_QUOTED_PATTERN})|{_COMMENT_PATTERN}", "$1 "),
    )
    formats = formats.withColumn(
        "format_name", F.regexp_extract("text", r"\A\s*+\$?(\w+)", 1)
    )
    codes, labels = (
        F.regexp_extract_all("text", F.lit(_ENTRY_PATTERN), group) for group in (1, 2)
    )
    entries = formats.select(
        "*", F.inline(F.arrays_zip(codes, labels)).alias("code", "label")
    )
    return entries.filter((F.col("format_name") != "") & (F.col("label") != "")).select(
        "source_file",
        "format_name",
        _unquote("code").alias("code"),
        _unquote("label").alias("label"),
    )


def _unquote(column_name: str) -> Column:
    return F.trim(
        F.replace(
            F.regexp_replace(column_name, r"\A'|'\z", ""), F.lit("''"), F.lit("'")
        )
    )


def get_numeric_code_labels(labels: DataFrame, format_name: str) -> DataFrame:
    """Return one format as ``(code, label)`` with numeric codes. Duplicate codes keep the minimum label."""
    entries = labels.filter(F.col("format_name") == format_name)
    return entries.groupBy(parse_number(F.col("code"), DOUBLE).alias("code")).agg(
        F.min("label").alias("label")
    )
