"""Parse JSON lines into typed records, with a rejection reason for every invalid line."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from starforge.functions.columns import column, evaluate_once
from starforge.functions.numbers import parse_number
from starforge.operators.balance import repartition_small_scan
from starforge.operators.cleaning import ValidationResult
from starforge.schemas import TEXT, schema_of
from starforge.sources.files import path_matches

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "damaged",
}
_PATH_START_PATTERN = re.compile(r"\$(?:\.([^.\[]+)|\['([^']+)'\])")
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_ESCAPED_KEY_PATTERN = r'[^"\\]*+\\u[^"]*+(?<!\\)'
_SENTINEL = f"seal{uuid4().hex[:12]}"


def has_content(line: Column) -> Column:
    """Check whether the line contains a non-whitespace character."""
    return line.rlike(r"\S")


def parse_json_object(line: Column, schema: DataType) -> Column:
    """Parse the line as a struct or map of strings. Return null unless it is exactly one JSON object.

    ``from_json`` ignores anything after the first value, so the line is wrapped as the first of two
    array elements, making trailing text an error. The second is a sentinel with a random key, which a line that
    closes the array early cannot forge. Some malformed values are only reported in the corrupt-record column.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), line, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    element_schema = (
        schema_of(schema, **{_SENTINEL: TEXT})
        if isinstance(schema, StructType)
        else schema
    )
    parsed = F.from_json(
        wrapped,
        schema_of(**{_SENTINEL: ArrayType(element_schema)}, damaged=TEXT),
        _STRICT_JSON_OPTIONS,
    )

    def extract_object(result: Column) -> Column:
        elements = result[_SENTINEL]
        is_valid = (
            result.damaged.isNull()
            & (F.size(elements) == 2)
            & elements[1][_SENTINEL].isNotNull()
        )
        return F.when(
            is_valid,
            (
                elements[0].dropFields(_SENTINEL)
                if isinstance(schema, StructType)
                else elements[0]
            ),
        )

    # Bind the result to a lambda variable so the JSON is parsed once for all three uses.
    return F.transform(F.array(parsed), extract_object)[0]


def _quote_numbers(line: Column, keys: Iterable[str]) -> Column:
    """Quote the numeric literals of ``keys`` so the parser does not normalize them (e.g. 1.10 to 1.1)."""
    key_pattern = "|".join([*(rf"\Q{key}\E" for key in keys), _ESCAPED_KEY_PATTERN])
    return F.regexp_replace(
        line,
        rf'("(?:{key_pattern})"\s*+:\s*+)({_NUMBER_PATTERN})(?=\s*+[,}}])',
        '$1"$2"',
    )


def _split_path(path: str) -> tuple[str, str]:
    """Split a JSON path into its top-level key and subpath. Anything other than a ``$`` path is a literal key."""
    match = _PATH_START_PATTERN.match(path)
    return (match[1] or match[2], path[match.end() :]) if match else (path, "")


def parse_records(
    lines: DataFrame,
    schema: StructType,
    paths: Sequence[str] | None = None,
    allow_zero_fractions: bool = False,
) -> DataFrame:
    """Replace ``line`` with the parsed columns of ``schema`` and a ``rejection`` column, null for valid records.

    ``paths`` (``userId``, ``$['userId']``, ``$.device.os``) map to columns by position; by default each
    column reads the key that exactly matches its name. Numbers may be quoted, and empty ones become null.
    With ``allow_zero_fractions``, integer columns accept values like ``12.0``. Numeric literals in string
    columns are kept verbatim. Blank lines are skipped. Also supports streaming DataFrames.
    """
    return parse_every_line(
        lines.filter(has_content(F.col("line"))), schema, paths, allow_zero_fractions
    )


def parse_every_line(
    lines: DataFrame,
    schema: StructType,
    paths: Sequence[str] | None = None,
    allow_zero_fractions: bool = False,
) -> DataFrame:
    """Like :func:`parse_records`, but reject blank lines so that every input line produces a row."""
    path_parts = (
        [_split_path(path) for path in paths]
        if paths is not None
        else [(name, "") for name in schema.names]
    )
    if len(path_parts) != len(schema):
        raise ValueError(f"Got {len(path_parts)} paths for {len(schema)} columns")
    key_aliases = {
        key: f"key{index}"
        for index, key in enumerate(dict.fromkeys(key for key, _ in path_parts))
    }
    verbatim_keys = [
        re.findall(r"[^.\[\]']+", subpath)[-1] if subpath else key
        for field, (key, subpath) in zip(schema, path_parts)
        if field.dataType == TEXT
        or (allow_zero_fractions and isinstance(field.dataType, IntegralType))
    ]
    record = parse_json_object(
        _quote_numbers(F.col("line"), verbatim_keys), _string_schema(key_aliases)
    ).cast(_string_schema(key_aliases.values()))

    raw_values = {}
    for field, (key, subpath) in zip(schema, path_parts):
        raw_value = F.col("_record")[key_aliases[key]]
        raw_values[field.name] = (
            F.get_json_object(raw_value, "$" + subpath) if subpath else raw_value
        )
    typed_df = (
        repartition_small_scan(lines)
        .select("*", evaluate_once(record).alias("_record"))
        .withColumnRenamed("line", "_line")
        .withColumns(
            {
                field.name: _cast_value(
                    raw_values[field.name], field.dataType, allow_zero_fractions
                )
                for field in schema
            }
        )
    )

    rejection = F.when(
        F.col("_record").isNull(), _rejection_struct("not_json_object", None)
    )
    for field, (key, subpath) in zip(schema, path_parts):
        if field.dataType != TEXT:
            reason = (
                "bad_number" if isinstance(field.dataType, NumericType) else "bad_value"
            )
            cast_failed = column(field.name).isNull() & (raw_values[field.name] != "")
            rejection = rejection.when(
                cast_failed, _rejection_struct(reason, key + subpath)
            )
    return typed_df.withColumn("rejection", rejection).drop("_line", "_record")


def _string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, TEXT) for name in names])


def _cast_value(
    raw_value: Column, data_type: DataType, allow_zero_fractions: bool
) -> Column:
    if isinstance(data_type, NumericType):
        return parse_number(raw_value, data_type, allow_zero_fractions)
    return raw_value.try_cast(data_type)


def _rejection_struct(reason: str, field: str | None) -> Column:
    return F.struct(
        F.col("_line").alias("line"),
        F.lit(reason).alias("reason"),
        F.lit(field).cast(TEXT).alias("field"),
    )


def split_rejected_records(parsed_df: DataFrame) -> ValidationResult:
    """Split :func:`parse_records` output into valid records and rejected ``(source_file, line, reason, field)`` rows."""
    is_rejected = F.col("rejection").isNotNull()
    return ValidationResult(
        parsed_df.filter(~is_rejected).drop("rejection"),
        parsed_df.filter(is_rejected).select("source_file", "rejection.*"),
    )


def build_file_inventory(lines: DataFrame, pattern: str) -> DataFrame:
    """Count non-blank lines and JSON objects per file, and flag paths that end in ``.json`` or match ``pattern``."""
    record = parse_json_object(F.col("line"), MapType(TEXT, TEXT))
    return (
        repartition_small_scan(lines)
        .groupBy("source_file")
        .agg(
            F.count_if(has_content(F.col("line"))).alias("lines"),
            F.count(record).alias("records"),
            F.col("source_file").endswith(".json").alias("in_tree"),
            path_matches(pattern).alias("in_pattern"),
        )
    )


def discover_schema(lines: DataFrame) -> DataFrame:
    """For each top-level key, infer the type that fits all its values and count values by JSON type.

    Unlike Spark's inference, this exposes schema drift: how rare a key is, and how many values widen it to string.
    """
    # 7 and "7" are indistinguishable once parsed as strings, so prefix every JSON string with a marker first.
    marked_line = F.regexp_replace("line", r'"((?:[^"\\]++|\\.)*+)"', '"#$1"')
    records = repartition_small_scan(lines).select(
        evaluate_once(parse_json_object(marked_line, MapType(TEXT, TEXT))).alias(
            "record"
        )
    )
    value = F.col("value")
    first_char = F.substring(value, 1, 1)
    value_type = (
        F.when(value.isNull(), "null")
        .when(first_char == "#", "string")
        .when(first_char == "{", "struct")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(value.rlike(r"\A-?\d++\z"), "integer")
        .otherwise("fraction")
    )
    type_counts_df = (
        records.select(F.inline(_deduplicate_entries(F.col("record"))))
        .groupBy("key", value_type.alias("kind"))
        .count()
    )

    def count_values(*value_types: str) -> Column:
        return F.sum(
            F.when(F.col("kind").isin(*value_types), F.col("count")).otherwise(0)
        )

    non_null_count = F.sum("count") - count_values("null")
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(count_values("integer") == non_null_count, "bigint")
        .when(count_values("integer", "fraction") == non_null_count, "double")
    )
    for type_name in ("boolean", "array", "struct"):
        inferred_type = inferred_type.when(
            count_values(type_name) == non_null_count, type_name
        )
    return type_counts_df.groupBy(F.substr("key", F.lit(2)).alias("field")).agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        F.sum("count").alias("present"),
        count_values("null").alias("nulls"),
        count_values("string").alias("strings"),
        count_values("integer").alias("integers"),
        count_values("fraction").alias("fractions"),
        count_values("boolean", "array", "struct").alias("others"),
    )


def _deduplicate_entries(record: Column) -> Column:
    """Return a parsed object's entries, keeping the last value for each duplicate key."""
    keys = F.map_keys(record)
    entries = F.map_entries(record)
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry.key
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )
