"""Contract tests for all document operators: accept any rows, preserve extra columns and avoid unnecessary Python UDFs."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starforge.llm import (
    decontamination,
    jaccard,
    language,
    lines,
    mixing,
    pii,
    quality,
    repeats,
    secret_scan,
)
from starforge.session import create_local_dataframe
from starforge.storage import new_scratch_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, SENTENCE, create_documents_df


def find_leaks(docs):
    benchmark_df = create_local_dataframe(
        docs.sparkSession, [(1, SENTENCE)], "item_id long, text string"
    )
    return decontamination.find_leaks(docs, benchmark_df)


def find_secrets(docs):
    spark = docs.sparkSession
    return secret_scan.find_secrets(
        docs, secret_scan.ScanLedger(spark, new_scratch_path(spark, "ledger"))
    )


# Two texts over 1 MB that differ only in their suffix. The email address and password are fake.
LONG_TEXT = " ".join(
    f"w{word_id}" for word_id in random.Random(0).sample(range(10**6), 150_000)
)
LONG_ROWS = [
    (1, LONG_TEXT),
    (2, f"{LONG_TEXT} {SENTENCE} me@example.com password=made-up"),
]

# Each operator is paired with a predicate that its output row for the second long text must satisfy.
OPERATORS = {
    "jaccard": (
        jaccard.link_near_duplicates,
        lambda row: (row.n_shingles, row.component_id) == (150_015, 1),
    ),
    "secrets": (find_secrets, lambda row: row.secret_spans[0].end == len(row.text)),
    "quality": (quality.judge_quality, lambda row: row.kept),
    "lines": (lines.dedup_lines, lambda row: row.removed_lines == [0]),
    "mixing": (
        lambda docs: mixing.mix_sources(docs, epochs=12).where("copy = 1"),
        lambda row: row.copy == 1,
    ),
    "repeats": (
        repeats.remove_repeats,
        lambda row: row.kept_text == row.text[len(LONG_TEXT) :],
    ),
    "leaks": (find_leaks, lambda row: row.leaks[0].first_word == 150_000),
    "pii": (
        pii.find_personal_data,
        lambda row: row.redacted_text.endswith("tree [EMAIL] password=made-up"),
    ),
    "language": (
        lambda docs: language.identify_language(
            docs, language.fit_language_model(docs)
        ),
        lambda row: row.lang_pred == "lang",
    ),
}
JVM_ONLY_OPERATORS = ["secrets", "lines", "mixing", "leaks", "pii"]

# Names that collide with the operators' intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "lang source key facts column0 node size line rate label draw text_id blob_id _key0 _salt a.b`c".split()
OVERWRITTEN_COLUMNS = "kept copy score component_id removed_spans leaks pii_spans secret_spans kept_text".split()


def add_conflicting_columns(docs):
    return docs.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS + OVERWRITTEN_COLUMNS}
    )


def run_operators_concurrently(names, run_operator):
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_operator, OPERATORS[name][0]) for name in names}


@pytest.fixture(scope="module")
def on_odd_rows(spark):
    docs = add_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + LONG_ROWS)
    )
    return run_operators_concurrently(
        OPERATORS, lambda operator: operator(docs).collect()
    )


@pytest.fixture(scope="module")
def on_no_rows(spark):
    return run_operators_concurrently(
        OPERATORS,
        lambda operator: operator(
            add_conflicting_columns(create_documents_df(spark, []))
        ).collect(),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_columns_and_processes_long_texts_in_full(on_odd_rows, name):
    rows = on_odd_rows[name].result()
    assert_same_rows(
        [(row.doc_id, row.text) for row in rows], EDGE_CASE_ROWS + LONG_ROWS
    )
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)
    assert len(rows[0].asDict()) == len(rows[0])
    assert OPERATORS[name][1](next(row for row in rows if row.doc_id == 2))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(on_no_rows, name):
    assert on_no_rows[name].result() == []


def test_jvm_only_operators_avoid_python_udfs_and_cross_joins(spark, monkeypatch):
    dfs, original_write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *args: dfs.append(writer._df) or original_write(writer, *args),
    )
    docs = add_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    dfs += [
        future.result()
        for future in run_operators_concurrently(
            JVM_ONLY_OPERATORS, lambda operator: operator(docs)
        ).values()
    ]
    for df in dfs:
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop",
            df._jdf.queryExecution().toString(),
        )
