"""Test that materialized census results stay cheap to read regardless of the block count."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starforge.llm import census
from starforge.llm.jaccard import link_near_duplicates
from starforge.llm.repeats import remove_repeats
from tests.llm.corpora import create_documents_df, generate_near_duplicates


@pytest.fixture
def answer_files(monkeypatch):
    """Record ``(block count, number of values to decode)`` for each non-empty result file, grouped by census."""
    file_stats, original_settle = [], census.settle

    def settle_spy(df):
        materialized_df = original_settle(df)
        if materialized_df.columns[-1].startswith("answer"):
            footers = [
                pq.read_metadata(urlparse(uri).path)
                for uri in materialized_df.inputFiles()
            ]
            file_stats.append(
                [
                    (footer.num_rows, footer.row_group(0).column(1).num_values)
                    for footer in footers
                    if footer.num_rows
                ]
            )
        return materialized_df

    monkeypatch.setattr(census, "settle", settle_spy)
    return file_stats


def assert_low_cardinality_per_file(file_stats):
    assert sum(n_blocks for n_blocks, _ in file_stats) > 64
    assert all(n_values == n_blocks <= 32 for n_blocks, n_values in file_stats)


def test_shingle_flag_files_have_bounded_block_count(spark, answer_files):
    link_near_duplicates(
        create_documents_df(spark, generate_near_duplicates(1)), block_bytes=200
    )
    (file_stats,) = answer_files
    assert_low_cardinality_per_file(file_stats)


def test_window_flag_files_have_bounded_block_count(spark, answer_files):
    remove_repeats(
        create_documents_df(spark, generate_near_duplicates(1)), 12, block_bytes=200
    )
    run_file_stats, window_file_stats = answer_files
    assert_low_cardinality_per_file(run_file_stats)
    assert_low_cardinality_per_file(window_file_stats)


def test_pipeline_stores_one_value_per_shingle_block(spark, answer_files):
    docs = create_documents_df(spark, generate_near_duplicates(1)).selectExpr(
        "*", "'en' AS lang", "'web' AS source", "length(text) AS n_chars"
    )
    corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert answer_files == [[(1, 1)]]
