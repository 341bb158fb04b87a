"""Data quality audits for arrivals: star schema checks, cleaning reports and unknown code detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.missing import is_floating, known_value
from starforge.functions.numbers import number_text, parse_number
from starforge.operators.checks import (
    expect_min_rows,
    expect_not_null,
    expect_same_cardinality,
)
from starforge.operators.cleaning import require_values
from starforge.operators.joins import anti_join
from starforge.operators.profile import Sparsity, measure_sparsity
from starforge.plans.arrivals import ArrivalsStar
from starforge.plans.demographics import (
    clean_demographics,
    deduplicate_by_city_and_race,
)
from starforge.schemas import DOUBLE, TEXT
from starforge.sources.tables import LOAD_ORDER
from starforge.storage import materialize

MIN_ARRIVALS = 1_000_000

# Maps each coded arrivals column to the code list that defines its values.
CODE_LISTS = {
    "i94cit": "i94cntyl",
    "i94res": "i94cntyl",
    "i94port": "i94prtl",
    "i94mode": "i94model",
    "i94addr": "i94addrl",
}


def check_row_count(
    raw: DataFrame, min_rows: int = MIN_ARRIVALS, row_count: int | None = None
) -> DataFrame:
    """Check that the input has more than ``min_rows`` records; otherwise it is assumed to be truncated."""
    return expect_min_rows("min_rows", raw, min_rows, row_count)


def build_star_checks(star: ArrivalsStar, port_entries: DataFrame) -> list[DataFrame]:
    """Build checks that keys are non-null and the fact's date and visa type cardinalities match the dimensions."""
    return [
        expect_not_null("id_null", star.fact_keys, "id"),
        expect_not_null("port_code_null", port_entries, "port_code"),
        expect_not_null("arr_date_null", star.dates, "arr_date"),
        expect_not_null("visa_type_null", star.visa_types, "visa_type"),
        expect_same_cardinality(
            "arr_date_count", star.fact_keys, "arr_date", star.dates
        ),
        expect_same_cardinality(
            "visa_type_count", star.fact_keys, "visa_type_id", star.visa_types
        ),
    ]


def arrivals_cleaning_report(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of what cleaning drops from arrivals: rows without an id first, then duplicates."""
    sparsity = measure_sparsity(raw.drop(LOAD_ORDER))
    rows_with_id = require_values(raw, ["cicid"]).accepted
    counts = rows_with_id.agg(
        F.count("*").alias("identified"), F.count_distinct("cicid").alias("rows_after")
    )
    return _build_cleaning_report(
        raw, sparsity, counts, F.col("identified") - F.col("rows_after")
    )


def demographics_cleaning_report(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of what cleaning drops from demographics: duplicates first, then incomplete rows."""
    sparsity = measure_sparsity(raw.drop(LOAD_ORDER))
    deduplicated_count = (
        deduplicate_by_city_and_race(raw, sparsity.sparse_columns)
        .agg(F.count("*"))
        .scalar()
    )
    counts = clean_demographics(raw, sparsity.sparse_columns).agg(
        F.count("*").alias("rows_after")
    )
    return _build_cleaning_report(
        raw, sparsity, counts, sparsity.rows - deduplicated_count
    )


def _build_cleaning_report(
    raw: DataFrame, sparsity: Sparsity, counts: DataFrame, duplicate_count: Column
) -> DataFrame:
    row_count = F.lit(sparsity.rows).cast("long")
    column_count = len(raw.drop(LOAD_ORDER).columns)
    return counts.withColumn("duplicate_rows", duplicate_count).select(
        row_count.alias("rows_before"),
        "rows_after",
        "duplicate_rows",
        (row_count - F.col("rows_after") - F.col("duplicate_rows")).alias(
            "incomplete_rows"
        ),
        F.lit(column_count).alias("columns_before"),
        F.lit(column_count - len(sparsity.sparse_columns)).alias("columns_after"),
        F.lit(",".join(sparsity.sparse_columns)).alias("dropped_columns"),
    )


def find_uncovered_states(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Find states in the cleaned arrivals that are missing from demographics, with their share of all arrivals."""
    state_counts = materialize(
        arrivals.groupBy(F.col("i94addr").alias("state")).agg(
            F.count("*").alias("arrivals")
        )
    )
    unmatched_states = anti_join(
        state_counts.dropna(), demographics, [("state", "state_code")]
    )
    return unmatched_states.withColumn(
        "share", F.col("arrivals") / state_counts.agg(F.sum("arrivals")).scalar()
    )


def find_unknown_codes(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Find codes missing from their code lists. Numeric codes compare by value; strings must match exactly."""

    def build_code_struct(name: str) -> Column:
        field = raw.schema[name]
        number, text = (
            (known_value(field), None)
            if is_floating(field)
            else (None, known_value(field))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(number).cast(DOUBLE).alias("number"),
            F.lit(text).cast(TEXT).alias("text"),
        )

    unpivoted = raw.select(
        F.inline(F.array(*map(build_code_struct, CODE_LISTS)))
    ).dropna("all", subset=["number", "text"])
    code_counts = unpivoted.groupBy(unpivoted.columns).agg(
        F.count("*").alias("row_count")
    )
    code_list_by_column = F.create_map(
        *[F.lit(name) for pair in CODE_LISTS.items() for name in pair]
    )
    code_counts = code_counts.withColumn(
        "format_name", code_list_by_column[F.col("column_name")]
    )
    for join_key in [("number", parse_number(F.col("code"), DOUBLE)), ("text", "code")]:
        code_counts = anti_join(code_counts, labels, ["format_name", join_key])
    return code_counts.select(
        "column_name",
        F.coalesce("text", number_text(F.col("number"))).alias("code"),
        "row_count",
    )
