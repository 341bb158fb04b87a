"""Test the corpus pipeline by validating each stage's output against its own input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm.documents import TABLES
from starforge.session import create_local_dataframe, run_concurrently
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import SENTENCE, read_table_rows

OTHER_SENTENCE = (
    "a second sentence with quite different words that is also long enough to pass"
)
ROWS = [
    (None, SENTENCE, None, None, None),
    (1, SENTENCE, "en", "a", 1),
    (2, OTHER_SENTENCE, "en", "b", 2),
    (2, OTHER_SENTENCE, "en", "b", 2),
    (2, f"{SENTENCE}\nand its own last line has several more words", "en", "a", 3),
    (3, None, "en", "a", 4),
    (4, "", "en", "a", 0),
    (4, "", "en", "a", 0),
]
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": ROWS[:5],
    "line_dedup": [
        ROWS[0],
        *ROWS[2:4],
        (2, "and its own last line has several more words", "en", "a", 44),
        *ROWS[5:],
    ],
    "jaccard_join": [ROWS[1], *ROWS[3:]],
    "decontamination": ROWS,
}


def test_each_stage_processes_previous_stage_output(spark, data_root, monkeypatch):
    sample_dir = str(data_root / "sf0.001")
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(session, docs, data_dir):
            assert (
                docs.schema.simpleString()
                == create_local_dataframe(
                    spark, [], TABLES["documents"]
                ).schema.simpleString()
            )
            rows = docs.collect()
            assert all(row.n_chars == len(row.text) for row in rows)
            stage_inputs.append({row.doc_id: row.text for row in rows})
            return stage(session, docs, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mixed_rows = (
        corpus_pipeline.run(spark, sample_dir)
        .select("doc_id", "text", "shuffle_key")
        .collect()
    )
    raw, quality_filtered, line_deduped, doc_deduped, decontaminated = stage_inputs

    assert (
        0.7 * len(raw) < len(quality_filtered)
        and quality_filtered.items() < raw.items()
    )
    removed_by_doc = brute_force.removed_lines(quality_filtered.items())
    kept_by_doc = {
        doc_id: [
            line
            for i, line in enumerate(text.split("\n"))
            if i not in removed_by_doc[doc_id]
        ]
        for doc_id, text in quality_filtered.items()
    }
    assert (
        line_deduped
        == {
            doc_id: "\n".join(kept_lines)
            for doc_id, kept_lines in kept_by_doc.items()
            if kept_lines
        }
        != quality_filtered
    )
    assert doc_deduped == {
        component_id: line_deduped[component_id]
        for _, _, component_id, _ in brute_force.find_near_duplicate_components(
            list(line_deduped.items())
        )
    }
    benchmark = [text for (text,) in read_table_rows(sample_dir, "benchmark", "text")]
    assert (
        decontaminated
        == {
            doc_id: text
            for doc_id, text in doc_deduped.items()
            if not any(item in text for item in benchmark)
        }
        != doc_deduped
    )
    assert {row[:2] for row in mixed_rows} <= decontaminated.items()
    source_by_doc = dict(read_table_rows(sample_dir, "documents", "doc_id", "source"))
    chars_by_source = Counter()
    for doc_id, text in decontaminated.items():
        chars_by_source[source_by_doc[doc_id]] += len(text)
    scale = chars_by_source.total() / sum(
        n_chars**0.5 for n_chars in chars_by_source.values()
    )
    expected_count = sum(
        scale / chars_by_source[source_by_doc[doc_id]] ** 0.5
        for doc_id in decontaminated
    )
    assert len(mixed_rows) == pytest.approx(expected_count, abs=4 * expected_count**0.5)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, data_dir, name, stage
):
    def run_stage(rows):
        docs = create_local_dataframe(spark, rows, TABLES["documents"])
        conflicting_columns = {
            column: F.lit(column)
            for column in (
                "kept",
                "kept_text",
                "group_key",
                "contaminated",
                "copy",
                "_rank",
            )
        }
        return stage(spark, docs.withColumns(conflicting_columns), data_dir).collect()

    actual, empty_input_result = run_concurrently(
        spark, lambda: run_stage(ROWS), lambda: run_stage([])
    )
    assert empty_input_result == []
    if name in EXPECTED_ROWS_BY_STAGE:
        assert_same_rows(actual, EXPECTED_ROWS_BY_STAGE[name])
    else:
        assert actual and {row[:5] for row in actual} <= set(ROWS)
