"""Row counts and column profiles. Each profile reads its table once, regardless of the number of columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from starforge.functions.columns import column
from starforge.functions.missing import known_value
from starforge.operators.merge import union_all
from starforge.session import create_local_dataframe

SPARSE_THRESHOLD = Fraction(70, 100)
NOTABLE_THRESHOLD = Fraction(1, 1000)


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each named DataFrame in a single query."""
    counts_df = union_all(
        df.agg(F.lit(name), F.count("*")).toDF("name", "rows")
        for name, df in dfs.items()
    )
    counts_by_name = dict(counts_df.collect())
    return {name: counts_by_name[name] for name in dfs}


class Sparsity(NamedTuple):
    """A table's row count and the columns that exceed the sparsity threshold, sorted alphabetically."""

    rows: int
    sparse_columns: list[str]


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return one row with the row count (``rows``) and each column's name, type and missing count (``columns``)."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            (F.count("*") - F.count(known_value(field))).alias("missing"),
        )
        for field in df.schema
    ]
    return df.agg(F.count("*").alias("rows"), F.array(*column_stats).alias("columns"))


def measure_sparsity(df: DataFrame, threshold: Fraction = SPARSE_THRESHOLD) -> Sparsity:
    """Find the columns whose fraction of missing values is strictly greater than ``threshold``."""
    row_count, column_stats = count_missing_values(df).first()
    return Sparsity(
        row_count,
        sorted(
            stats.column_name
            for stats in column_stats
            if stats.missing > threshold * row_count
        ),
    )


def drop_sparse_columns(
    df: DataFrame, threshold: Fraction = SPARSE_THRESHOLD
) -> DataFrame:
    """Drop sparse columns. Eagerly scans ``df`` once, because the output schema depends on the data."""
    return df.drop(*measure_sparsity(df, threshold).sparse_columns)


def profile_missing_values(
    df: DataFrame,
    sparse_threshold: Fraction = SPARSE_THRESHOLD,
    notable_threshold: Fraction = NOTABLE_THRESHOLD,
) -> DataFrame:
    """Return each column's missing count and percentage, threshold flags, and rank by missing count."""
    missing_count = F.col("entry.missing")
    row_count = F.col("rows")

    def exceeds(threshold: Fraction) -> Column:
        return missing_count * threshold.denominator > row_count * threshold.numerator

    ranked = F.sort_array(
        F.transform(
            "columns", lambda stats: F.struct(-stats.missing, stats.alias("entry"))
        )
    )
    column_stats = count_missing_values(df).select(
        "rows", F.posexplode(ranked["entry"]).alias("index", "entry")
    )
    return column_stats.select(
        "entry.*",
        F.try_divide(missing_count * 100.0, row_count).alias("percent_missing"),
        exceeds(sparse_threshold).alias("sparse"),
        exceeds(notable_threshold).alias("notable"),
        (F.col("index") + 1).alias("position"),
    )


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact distinct count, top value frequency, and whether it is a candidate key.

    Missing values count as one distinct value. Columns of the same data type are unpivoted together, so
    values keep their type and are partially aggregated before the shuffle.
    """
    fields_by_type = defaultdict(list)
    for field in df.schema:
        fields_by_type[field.dataType].append(field)

    def profile_fields(fields: list[StructField]) -> DataFrame:
        unpivoted = df.select(
            F.posexplode(F.array(*map(known_value, fields))).alias("index", "value")
        )
        counts_by_column = unpivoted.groupBy("index", "value").count().groupBy("index")
        return counts_by_column.agg(
            F.lit([field.name for field in fields])[F.col("index")].alias(
                "column_name"
            ),
            F.count("*").alias("distinct_values"),
            F.max("count").alias("top_rows"),
            F.every((F.col("count") == 1) & F.col("value").isNotNull()).alias("is_key"),
        )

    column_names = create_local_dataframe(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    profiles = union_all(map(profile_fields, fields_by_type.values())).drop("index")
    return column_names.join(profiles, "column_name", "left").fillna(0).fillna(True)


def profile_string_lengths(df: DataFrame, max_bytes: int) -> DataFrame:
    """Return each string column's maximum UTF-8 byte length and the number of values over ``max_bytes``."""
    byte_lengths = {
        field.name: F.octet_length(column(field.name))
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    column_stats = F.array(
        *[
            F.struct(F.lit(name), F.max(length), F.count_if(length > max_bytes))
            for name, length in byte_lengths.items()
        ]
    )
    typed_stats = column_stats.cast(
        "array<struct<column_name: string, max_bytes: int, too_long: bigint>>"
    )
    return (
        df.agg(typed_stats.alias("columns"))
        .select(F.inline("columns"))
        .withColumn("passed", F.col("too_long") == 0)
    )
