"""Test that near-duplicate detection holds only a few full texts in memory at a time."""

import corpus_pipeline
from starforge import storage
from starforge.llm.documents import TABLES
from starforge.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import SENTENCE

BATCH_LIMITS = {
    "spark.sql.parquet.columnarReaderBatchSize": 128,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20,
}
UNLINKED_ROWS = [
    (doc_id, f"text number {doc_id}", "en", "a", 0) for doc_id in (None, 1, 2, 7)
] + [(8, None, "en", "a", 0)] * 2
NEAR_DUPLICATE_ROWS = [
    (7, SENTENCE, "en", "a", 0),
    (7, SENTENCE, "en", "b", 0),
    (9, f"{SENTENCE} too", "en", "a", 0),
]


def deduplicate_documents(spark):
    return corpus_pipeline.drop_near_duplicates(
        spark,
        create_local_dataframe(
            spark, UNLINKED_ROWS + NEAR_DUPLICATE_ROWS, TABLES["documents"]
        ),
        "",
    )


def test_limits_batch_sizes_and_restores_session_config(spark, monkeypatch):
    recorded_sizes = []
    original_materialize = storage.materialize

    def get_batch_sizes():
        return {key: spark.conf.get(key) for key in BATCH_LIMITS}

    def materialize_spy(df):
        recorded_sizes.append(get_batch_sizes())
        return original_materialize(df)

    original_sizes = get_batch_sizes()
    monkeypatch.setattr(storage, "materialize", materialize_spy)
    assert_same_rows(
        deduplicate_documents(spark), UNLINKED_ROWS + NEAR_DUPLICATE_ROWS[:1]
    )
    assert recorded_sizes and all(
        int(sizes[key]) <= limit
        for sizes in recorded_sizes
        for key, limit in BATCH_LIMITS.items()
    )
    assert get_batch_sizes() == original_sizes


def test_ranks_only_linked_documents_with_auto_broadcast_disabled(
    spark, configure, monkeypatch
):
    ranked_rows = []
    original_dedup_by_key = corpus_pipeline.dedup_by_key

    def dedup_by_key_spy(df, keys, order):
        ranked_rows.extend(df.select(corpus_pipeline.COLUMNS).collect())
        return original_dedup_by_key(df, keys, order)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus_pipeline, "dedup_by_key", dedup_by_key_spy)
    assert_same_rows(
        deduplicate_documents(spark), UNLINKED_ROWS + NEAR_DUPLICATE_ROWS[:1]
    )
    assert_same_rows(ranked_rows, NEAR_DUPLICATE_ROWS[:2])
