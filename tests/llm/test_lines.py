"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import pytest

from starforge.llm import lines
from starforge.llm.queries import deduplicated_lines
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_near_duplicates,
    read_table_rows,
)


def test_sample_documents_match_brute_force(spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    removed_by_doc = brute_force.removed_lines(rows)
    expected = []
    for doc_id, text in rows:
        kept_lines = [
            line
            for i, line in enumerate(text.split("\n"))
            if i not in removed_by_doc[doc_id]
        ]
        expected.append(
            (
                doc_id,
                text.count("\n") + 1,
                len(removed_by_doc[doc_id]),
                "\n".join(kept_lines),
            )
        )
    assert_same_rows(deduplicated_lines(spark, sample_dir), expected)


@pytest.mark.parametrize(("percent", "slots"), [(80, 1024), (55, 4)])
def test_handles_near_duplicate_chains_and_hot_key(spark, monkeypatch, percent, slots):
    monkeypatch.setattr(lines, "hot_threshold", lambda spark: 50)
    texts = [text for _, text in generate_near_duplicates(percent, families=20)]
    texts += [f"hot rare{i} a b c d e f g h"[: 20 + i % 9] for i in range(1500)]
    rows = [(doc_id, "\n".join(texts[doc_id::200])) for doc_id in range(200)]
    actual_df = lines.dedup_lines(
        create_documents_df(spark, rows), percent, word_slots=slots
    ).select("doc_id", "removed_lines")
    assert dict(actual_df.collect()) == brute_force.removed_lines(rows, percent)


@pytest.mark.parametrize("percent", [80, 30])
def test_lines_at_threshold_match_across_length_bands(spark, percent):
    texts = []
    for size in range(1, 140):
        for n_missing in (0, 1):
            # Worst case for prefix filtering: the shorter line omits the rarest tokens, so the first shared token sorts as late as possible.
            tokens = [f"w{size}.{n_missing}.{i}" for i in range(size)]
            pair = [
                " ".join(tokens),
                " ".join(tokens[: -(-size * percent // 100) - n_missing]),
            ]
            texts.append("\n".join(pair if size % 2 else reversed(pair)))
    rows = list(enumerate(texts))
    actual_df = lines.dedup_lines(create_documents_df(spark, rows), percent).select(
        "doc_id", "removed_lines"
    )
    assert dict(actual_df.collect()) == {
        doc_id: [] if doc_id % 2 else [1] for doc_id, _ in rows
    }


def test_handles_boundaries_and_edge_cases(spark):
    cases = [
        (None, "x y\n\nx y", "x y\n", 3, [2]),
        (1, "a b c d\n \ny\tx x\r\n", "a b c d\n \n", 4, [2]),
        (2, "a b c d e\na b c\nA B C D", "a b c\nA B C D", 3, [0]),
        (3, "twice\nd c b a", "twice", 2, [1]),
        (3, "twice\nd c b a", "twice", 2, [1]),
        (3, "same id", "same id", 1, []),
        (4, "twice", "", 1, [0]),
        (5, None, None, 0, []),
        (6, "", "", 1, []),
        (7, "", "", 1, []),
    ]
    assert_same_rows(
        lines.dedup_lines(
            create_documents_df(spark, [case[:2] for case in cases]), word_slots=64
        ),
        cases,
    )
