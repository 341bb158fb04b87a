"""Comma- and semicolon-separated text: files with headers, ragged records and type inference."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.columns import evaluate_once
from starforge.functions.numbers import UNSIGNED_DECIMAL
from starforge.operators.balance import repartition_small_scan
from starforge.sources.files import scan_order, source_file
from starforge.sources.tables import LOAD_ORDER

# Matches a quoted field, excluding its closing quote. Embedded quotes are doubled.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'


def scan_csv_text(
    spark: SparkSession, path: str, sep: str = ",", quote: str = '"'
) -> DataFrame:
    """Read CSV with a header as strings, preserving leading zeros. Short records are padded with nulls."""
    return spark.read.csv(path, sep=sep, quote=quote, escape='"', header=True).select(
        scan_order(), "*"
    )


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read CSV with a header, inferring the schema in an extra pass over all records."""
    return spark.read.csv(
        path, sep=sep, escape='"', header=True, inferSchema=True
    ).select(scan_order(), "*")


def scan_csv_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``.csv`` files as one ``(load_seq, source_file, line)`` row per record, skipping headers.

    Records are left unparsed so that malformed ones can be reported verbatim.
    """
    # A line never contains a line feed, so using it as the separator keeps each line in a single column.
    read_options = {
        "sep": "\n",
        "quote": "",
        "header": True,
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.csv",
    }
    lines = spark.read.csv(folder, "line string", **read_options)
    return lines.select(scan_order(), source_file(spark, folder), "line")


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, then the ``line_no`` column."""
    return lines.filter(F.col("line_no") > 1).drop("line_no")


def split_fields(records: DataFrame, sep: str = ",") -> DataFrame:
    """Add a ``fields`` array with each record's raw fields. An unclosed quote extends to the end of the line.

    ``from_csv`` cannot distinguish missing fields from empty ones, or detect an unclosed quote.
    """
    field_pattern = (
        rf"{re.escape(sep)}((?:{_OPEN_QUOTE_PATTERN})?[^{re.escape(sep)}]*+)"
    )
    fields = F.regexp_extract_all(F.concat(F.lit(sep), "line"), F.lit(field_pattern), 1)
    return records.withColumn("fields", evaluate_once(fields))


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape embedded ones. Return null for an empty field."""
    unquoted = F.substr(
        F.regexp_replace(field, rf'\A({_OPEN_QUOTE_PATTERN})"', "$1"), F.lit(2)
    )
    value = F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
    return F.when(~field.isin("", '"', '""'), value)


def detect_record_defect(fields: Column, min_fields: int) -> Column:
    """Return ``unclosed_quote`` or ``too_few_fields`` (fewer than ``min_fields``), or null for a valid record."""
    has_unclosed_quote = F.element_at(fields, -1).rlike(rf"\A{_OPEN_QUOTE_PATTERN}\z")
    return F.when(has_unclosed_quote, "unclosed_quote").when(
        F.size(fields) < min_fields, "too_few_fields"
    )


def infer_column_types(lines: DataFrame, sep: str = ",") -> DataFrame:
    """For each column in the first header, infer the narrowest type that fits all records and count values by type."""
    header = lines.filter(F.col("line_no") == 1).agg(
        F.min_by("line", LOAD_ORDER).alias("line")
    )
    records = drop_headers(lines)

    value = F.col("value")
    long_value = F.when(value.rlike(r"\A-?\d++\z"), value.try_cast("long"))
    value_type = (
        F.when(~value.rlike(rf"\A[+-]?{UNSIGNED_DECIMAL}\z"), "text")
        .when(long_value.isNull(), "fraction")
        .when(value.try_cast("long").between(-(2**31), 2**31 - 1), "int")
        .otherwise("bigint")
    )
    type_counts_df = (
        _explode_fields(repartition_small_scan(records), sep)
        .dropna()
        .groupBy("position", value_type.alias("kind"))
        .count()
    )

    def count_values(*value_types: str) -> Column:
        return F.sum(
            F.when(F.col("kind").isin(*value_types), F.col("count")).otherwise(0)
        )

    inferred_type = (
        F.when(count_values("text") > 0, "string")
        .when(count_values("fraction") > 0, "double")
        .when(count_values("bigint") > 0, "bigint")
        .when(count_values("int") > 0, "int")
        .otherwise("string")
    )
    column_stats_df = (
        _explode_fields(header, sep)
        .join(type_counts_df, "position", "left")
        .groupBy("position", value.alias("column_name"))
        .agg(
            inferred_type.alias("inferred_type"),
            count_values("int", "bigint").alias("integers"),
            count_values("fraction").alias("fractions"),
            count_values("text").alias("texts"),
        )
    )
    count_cols = ["integers", "fractions", "texts"]
    missing_count = records.agg(F.count("*")).scalar() - sum(map(F.col, count_cols))
    return column_stats_df.select(
        "position",
        "column_name",
        "inferred_type",
        missing_count.alias("missing"),
        *count_cols,
    )


def _explode_fields(records: DataFrame, sep: str) -> DataFrame:
    fields_df = split_fields(records, sep).select(
        F.posexplode("fields").alias("position", "field")
    )
    return fields_df.select(
        "position", evaluate_once(unquote_field(F.col("field"))).alias("value")
    )
