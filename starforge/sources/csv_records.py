"""Parallel reader for multiline CSV files, whose quoted fields contain line breaks.

Spark's built-in reader assigns such a file to one task, since a line does not show whether it starts inside quotes.
This reader splits files as usual. Each split computes its record boundaries for both initial quote states, and
one summary row per split is then used to resolve the actual state.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starforge.operators.joins import lookup
from starforge.sources.files import source_file
from starforge.storage import materialize

_SPLIT_KEY = ["source_file", "split"]
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def scan_csv_records(
    spark: SparkSession, folder: str, name: str = "*.csv", sep: str = ","
) -> DataFrame:
    """Recursively read UTF-8 files matching ``name`` as one ``(source_file, record_no, line)`` row per record.

    Records are numbered from 1 after each file's header and kept verbatim, including embedded line breaks. Empty
    lines between records are skipped. A quote opens only at the start of a field; if it is never closed, the
    record extends to the end of the file.
    """
    lines = spark.read.options(recursiveFileLookup=True, pathGlobFilter=name).text(
        folder, lineSep="\n"
    )
    split_offset = F.col("_metadata.file_block_start").alias("split")
    line_id = F.monotonically_increasing_id().alias("place")
    lines = lines.select(
        source_file(spark, folder), split_offset, line_id, F.col("value").alias("line")
    )
    numbered_df = _number_records(lines, sep)

    record_lines = numbered_df.filter(
        (F.col("record_no") > 0) & (F.col("begins_open") | ~_is_blank())
    )
    is_multiline = F.col("begins_open") | F.col("ends_open")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "place", "line")))["line"], "\n"
    )
    multiline_df = (
        record_lines.filter(is_multiline)
        .groupBy("source_file", "record_no")
        .agg(record_text.alias("line"))
    )
    records = multiline_df.union(
        record_lines.filter(~is_multiline).select(multiline_df.columns)
    )
    return records.withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def _is_blank() -> Column:
    return F.col("line").isin("", "\r")


def _compose_quote_transitions(transition: Column, window: WindowSpec) -> Column:
    """Compose the quote-state transitions up to and including the current row.

    A transition holds whether a quote is open afterwards for each prior state: ``[if closed, if open]``.
    It preserves, toggles or resets the state, so only toggles since the last reset matter.
    """
    is_toggled = F.count_if(transition[0] & ~transition[1]).over(window) % 2 == 1
    base_state = F.last(
        F.when(transition[0] == transition[1], transition[0] != is_toggled),
        ignorenulls=True,
    ).over(window)
    return F.array(
        *[
            F.coalesce(base_state, F.lit(is_open)) != is_toggled
            for is_open in (False, True)
        ]
    )


def _number_records(lines: DataFrame, sep: str) -> DataFrame:
    """Add each line's ``record_no`` (0 for the header) and its ``begins_open`` and ``ends_open`` quote flags."""
    field_tail = rf"[^{re.escape(sep)}]*+{re.escape(sep)}"
    unclosed_pattern = rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){field_tail})*+"{_QUOTED_CONTENT_PATTERN}\z'
    transition = F.array(
        F.col("line").rlike(rf"\A{unclosed_pattern}"),
        F.col("line").rlike(
            rf'\A{_QUOTED_CONTENT_PATTERN}(?:\z|"{field_tail}{unclosed_pattern})'
        ),
    )

    split_window = (
        Window.partitionBy(_SPLIT_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    record_counts = [
        F.count_if(~F.col("after")[state] & ~_is_blank()).over(split_window)
        for state in (0, 1)
    ]
    prev_states = F.lag("after").over(Window.partitionBy(_SPLIT_KEY).orderBy("place"))
    states_df = lines.withColumn(
        "after", _compose_quote_transitions(transition, split_window)
    )
    prev_states = F.coalesce(prev_states, F.lit([False, True]))
    states_df = materialize(
        states_df.withColumns({"ended": F.array(*record_counts), "before": prev_states})
    )

    file_window = Window.partitionBy("source_file").orderBy("split")
    splits_df = states_df.groupBy(_SPLIT_KEY).agg(
        *[F.max_by(name, "place").alias(name) for name in ("after", "ended")]
    )
    splits_df = splits_df.withColumn(
        "so_far", _compose_quote_transitions(F.col("after"), file_window)[0].cast("int")
    )
    splits_df = splits_df.withColumn(
        "case", F.lag("so_far", default=0).over(file_window)
    )
    resolved_cols = {
        name: F.col(name)[F.col("case")] for name in ("before", "after", "ended")
    }
    splits_df = splits_df.select(
        *_SPLIT_KEY,
        "case",
        (
            F.sum(resolved_cols["ended"]).over(file_window) - resolved_cols["ended"]
        ).alias("earlier"),
    )

    record_no = (
        F.col("earlier")
        + resolved_cols["ended"]
        - (~resolved_cols["after"] & ~_is_blank()).cast("int")
    )
    resolved_df = lookup(states_df, splits_df, _SPLIT_KEY, ["case", "earlier"], "inner")
    return resolved_df.withColumns(
        {
            "record_no": record_no,
            "begins_open": resolved_cols["before"],
            "ends_open": resolved_cols["after"],
        }
    )
