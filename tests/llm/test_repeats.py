"""Test repeated passage detection and removal against brute-force substring enumeration."""

import random
from collections import defaultdict

import pytest

from starforge.llm.queries import removed_passages
from starforge.llm.repeats import find_maximal_repeats, remove_repeats
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_near_duplicates,
    read_table_rows,
)


def test_sample_documents_match_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            brute_force.sha256(kept_bytes),
        )
        for (_, text), (doc_id, removed_spans, kept_bytes) in zip(
            rows, brute_force.remove_repeated_spans(rows)
        )
    ]
    assert_same_rows(removed_passages(spark, data_dir), expected)


@pytest.mark.parametrize(("width", "depth"), [(50, 512), (12, 30), (7, 7)])
def test_handles_near_duplicates_periodic_text_and_edge_cases(spark, width, depth):
    periodic_rows = [
        (500, "a" * 3000),
        (501, "b" + "a" * 700),
        (502, "abc" * 400 + "x"),
        (503, "y" + "bca" * 900),
    ]
    partial_window = "z" * (width - 1)
    boundary_rows = [
        (510, "q" + partial_window),
        (511, partial_window),
        (512, "q" + partial_window),
        (513, "z" + partial_window),
    ]
    rows = (
        generate_near_duplicates(width) + periodic_rows + boundary_rows + EDGE_CASE_ROWS
    )
    deduped_rows = remove_repeats(
        create_documents_df(spark, rows), width, depth, block_bytes=4000
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in deduped_rows
    ]
    assert_same_rows(actual, brute_force.remove_repeated_spans(rows, width))
    assert all(
        row.kept_text == row.kept_bytes.decode(errors="replace") for row in deduped_rows
    )


def test_finds_maximal_repeats_with_all_occurrences(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("ab", [3, 1], k=rng.randrange(20, 70))))
        for doc_id in range(25)
    ]
    groups = defaultdict(list)
    for row in find_maximal_repeats(
        create_documents_df(spark, rows), 6, block_bytes=500
    ).collect():
        repeat = rows[row.doc_id][1][row.start : row.start + row.length]
        groups[
            repeat, bytes(row.repeat_id), row.n_occurrences, row.first_doc_id
        ].append((row.doc_id, row.start))
        assert row.left_maximal
    assert {
        repeat: sorted(occurrences) for (repeat, *_), occurrences in groups.items()
    } == brute_force.maximal_repeats(rows, 6)
    assert all(
        (count, first_doc_id) == (len(occurrences), min(occurrences)[0])
        for (*_, count, first_doc_id), occurrences in groups.items()
    )
