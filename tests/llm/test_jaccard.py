"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from starforge.llm.jaccard import link_near_duplicates
from starforge.llm.queries import near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_documents_df,
    generate_near_duplicates,
    read_table_rows,
    words,
)

REPORT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def test_sample_documents_match_brute_force(spark, data_dir):
    expected = brute_force.find_near_duplicate_components(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(near_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("width", "percent", "shard_postings"), [(5, 80, 50_000), (2, 50, 300)]
)
def test_handles_transitive_links_large_clusters_and_edge_cases(
    spark, width, percent, shard_postings
):
    rng = random.Random(width)
    base_tokens = words(rng, 120)
    large_cluster = [
        (1000 + i, " ".join(apply_random_edits(rng, base_tokens, 1 + i % 5)))
        for i in range(200)
    ]
    rows = generate_near_duplicates(width) + large_cluster + EDGE_CASE_ROWS
    linked_df = link_near_duplicates(
        create_documents_df(spark, rows),
        width,
        percent,
        block_bytes=8000,
        shard_postings=shard_postings,
    )
    assert_same_rows(
        linked_df.select(REPORT_COLUMNS),
        brute_force.find_near_duplicate_components(rows, width, percent),
    )


def test_similarity_threshold_is_inclusive(spark):
    letters = "a b c d e f g h i j k l m n o"
    rows = [(3, letters[:23]), (2, letters[:27]), (1, letters), (4, letters[:19])]
    # Jaccard similarities of 8/10 and 10/11 meet the threshold; 8/11 and 6/8 do not.
    expected = [(3, 8, 1, 1), (2, 10, 1, 2), (1, 11, 1, 1), (4, 6, 4, 0)]
    assert_same_rows(
        link_near_duplicates(create_documents_df(spark, rows)).select(REPORT_COLUMNS),
        expected,
    )
