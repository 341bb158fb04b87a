"""Test benchmark decontamination against a brute-force reference that fingerprints and scores every window."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm.decontamination import find_leaks
from starforge.llm.queries import benchmark_leaks
from starforge.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    SENTENCE,
    apply_random_edits,
    create_documents_df,
    read_table_rows,
    words,
)


def items(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def build_shingles(text, width):
    tokens = re.findall(r"[^\W_]+", text.upper())
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def compute_max_window_similarity(
    spark, rows, benchmark, width, threshold_percent, max_hamming_distance
):
    """Return the maximum weighted Jaccard similarity for each document and benchmark item pair.

    Only windows that meet both the similarity threshold and the SimHash distance limit are considered.
    """
    all_shingles = sorted(
        {
            shingle
            for _, text in rows + benchmark
            for shingle in build_shingles(text, width)
        }
    )
    hashed_df = create_local_dataframe(
        spark, [(list(shingle),) for shingle in all_shingles], "words array<string>"
    ).select("*", F.xxhash64("words"))
    signs = {
        tuple(shingle): (hash_value >> np.arange(64) & 1) * 2 - 1
        for shingle, hash_value in hashed_df.collect()
    }
    item_frequency = Counter(
        shingle for _, text in benchmark for shingle in set(build_shingles(text, width))
    )
    weights = {
        shingle: math.ceil(15 / (1 + math.log2(item_frequency[shingle] or 1)))
        for shingle in all_shingles
    }
    max_similarity = {}
    for item_id, item_text in benchmark:
        window_size, item_shingles = len(build_shingles(item_text, width)), set(
            build_shingles(item_text, width)
        )
        for doc_id, text in rows:
            doc_shingles = build_shingles(text, width)
            for window in (
                set(doc_shingles[start : start + window_size])
                for start in range(max(len(doc_shingles) - window_size, 0) + 1)
            ):
                intersection_weight, union_weight = (
                    sum(map(weights.get, shingles))
                    for shingles in (window & item_shingles, window | item_shingles)
                )
                if 100 * intersection_weight >= threshold_percent * union_weight:
                    window_simhash, item_simhash = (
                        sum(weights[x] * signs[x] for x in shingles) > 0
                        for shingles in (window, item_shingles)
                    )
                    if (window_simhash != item_simhash).sum() <= max_hamming_distance:
                        max_similarity[doc_id, item_id] = max(
                            max_similarity.get((doc_id, item_id), 0),
                            intersection_weight / union_weight,
                        )
    return [(*pair, similarity) for pair, similarity in max_similarity.items()]


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, data_dir
):
    benchmark = [
        text.upper() for (text,) in read_table_rows(data_dir, "benchmark", "text")
    ]
    documents = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text.upper() for item in benchmark))
        for doc_id, text in documents
    ]
    assert_same_rows(
        benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"), expected
    )


@pytest.mark.parametrize(
    ("width", "percent", "radius", "broadcast"), [(5, 80, 15, 10_000), (2, 55, 9, 0)]
)
def test_edited_items_with_shared_template_match_brute_force(
    spark, width, percent, radius, broadcast
):
    rng = random.Random(width)
    questions = [
        "which of these is true of".split() + words(rng, size)
        for size in (6, 6, 15, 40, 90)
    ]
    injected_leaks = [
        apply_random_edits(rng, rng.choice(questions), i % 5) for i in range(120)
    ]
    rows = [
        (
            doc_id,
            " ".join(words(rng, doc_id % 4 * 5) + leak + words(rng, doc_id % 3 * 5)),
        )
        for doc_id, leak in enumerate(injected_leaks)
    ]
    benchmark = list(enumerate(map(" ".join, questions)))
    input_dfs = create_documents_df(spark, rows), items(spark, benchmark)
    actual_df = find_leaks(
        *input_dfs, width, percent, radius, broadcast_entries=broadcast
    )
    expected = compute_max_window_similarity(
        spark, rows, benchmark, width, percent, radius
    )
    assert any(similarity < 1 for *_, similarity in expected) and len(expected) < len(
        rows
    )
    assert_same_rows(
        actual_df.select("doc_id", F.inline("leaks")).select(
            "doc_id", "item_id", "similarity"
        ),
        expected,
    )


def test_handles_reformatted_items_partial_matches_and_edge_cases(spark):
    question = "Wie groß ist die Fläche eines Kreises mit dem Radius zwei?"
    benchmark = [
        (1, f"{question}\nVier mal Pi, also etwa zwölfeinhalb."),
        (None, SENTENCE),
        (None, SENTENCE),
    ]
    benchmark += [(2, None), (3, ""), (4, "too short")]
    cases = [
        (1, f"Intro: {question.upper()} Wer weiß es?", [(1, 1.0, 0, 1, 11)]),
        (None, SENTENCE.replace(" ", ",\n"), [(None, 1.0, 0, 0, 17)]),
        (2, f"so {SENTENCE} {SENTENCE}", [(None, 1.0, 0, 1, 17)]),
        (2, f"so {SENTENCE} {SENTENCE}", [(None, 1.0, 0, 1, 17)]),
        (2, "too short", []),
        (3, None, []),
        (4, "", []),
    ]
    actual = find_leaks(
        create_documents_df(spark, [case[:2] for case in cases]),
        items(spark, benchmark),
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, list(map(tuple, row.leaks))) for row in actual], cases
    )
    assert all(row.contaminated == bool(row.leaks) for row in actual)


def test_empty_benchmark_flags_no_documents(spark):
    assert_same_rows(
        find_leaks(create_documents_df(spark, [(1, SENTENCE)]), items(spark, [])),
        [(1, SENTENCE, False, [])],
    )
