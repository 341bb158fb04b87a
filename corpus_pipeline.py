"""Build a shuffled training mix from raw documents in five ``starforge.llm`` stages.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last
return only the ``documents`` columns, so extra input columns are ignored regardless of their names.
Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontamination import find_leaks
from starforge.llm.documents import read_table, row_key, small_batches
from starforge.llm.jaccard import link_near_duplicates
from starforge.llm.lines import dedup_lines
from starforge.llm.mixing import mix_sources
from starforge.llm.quality import judge_quality
from starforge.operators.balance import repartition_small_scan
from starforge.operators.joins import salted_lookup
from starforge.operators.ranking import dedup_by_key
from starforge.session import build_session
from starforge.storage import release, settle

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules.

    Null and empty texts are dropped. Duplicate rows are all kept or all dropped.
    """
    return judge_quality(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    Duplicate rows get the same result.
    """
    is_modified = F.size("removed_lines") > 0
    deduped = dedup_lines(docs.select(COLUMNS)).filter(
        ~is_modified | F.col("kept_text").rlike(_NON_WHITESPACE)
    )
    n_chars = F.when(is_modified, F.length("kept_text")).otherwise(F.col("n_chars"))
    return deduped.withColumns({"text": F.col("kept_text"), "n_chars": n_chars}).select(
        COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each group of near duplicates.

    Ties are broken by the remaining columns. Blank texts never match, so they are all kept.
    """
    keyed_docs = docs.select(*COLUMNS, row_key().alias("key"))
    group_cols = ["component_id", "group_key"]
    near_duplicates = link_near_duplicates(
        keyed_docs.filter(F.col("text").rlike(_NON_WHITESPACE))
    ).filter(F.col("n_links") > 0)
    # Only keys are joined against the full set of groups, so documents without near duplicates skip ranking.
    with small_batches(spark):
        group_members = settle(near_duplicates.select("key", *group_cols).distinct())
        docs_with_group = salted_lookup(keyed_docs, group_members, ["key"], group_cols)
    is_unique = F.col("group_key").isNull()
    min_id_docs = docs_with_group.filter(
        ~is_unique & F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    return (
        dedup_by_key(min_id_docs, ["group_key"], COLUMNS)
        .union(docs_with_group.filter(is_unique))
        .select(COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    checked_docs = find_leaks(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return checked_docs.filter(~F.col("contaminated")).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with rebalanced sources, adding ``copy`` and ``shuffle_key``.

    A null source counts as its own source. Null and empty texts are sampled like any other,
    and duplicate rows are sampled identically.
    """
    return mix_sources(docs.select(COLUMNS))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    (_, first_stage), *remaining_stages = STAGES
    docs = first_stage(
        spark, repartition_small_scan(read_table(spark, sf_dir, "documents")), sf_dir
    )
    checkpoints = []
    for _, stage in remaining_stages:
        checkpoints.append(settle(docs))
        release(*checkpoints[:-1])
        docs = stage(spark, checkpoints[-1], sf_dir)
    return docs


def main() -> None:
    """Write a data directory's training mix to a new Parquet directory, with files in shuffled row order."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
