"""Queries that run each text operator on the full tables in a data directory and return a compact report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.arrays import array_sum
from starforge.llm import (
    chat,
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
from starforge.llm.documents import read_table
from starforge.llm.spans import format_spans
from starforge.operators.balance import repartition_small_scan
from starforge.storage import new_scratch_path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _span_report(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    counts = [
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    return [
        *counts,
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count, near-duplicate cluster and number of matching documents."""
    linked = jaccard.link_near_duplicates(read_table(spark, data_dir, "documents"))
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, with the number of lines removed."""
    deduplicated = lines.dedup_lines(_read_documents(spark, data_dir))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "kept_text")


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in passages of 50+ bytes duplicated from an earlier document, and hash the rest."""
    cleaned = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    removed_bytes = array_sum(
        F.transform("removed_spans", lambda span: span["end"] - span["start"])
    )
    return cleaned.select(
        "doc_id",
        (F.octet_length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the count and IDs of matched items and the highest similarity."""
    findings = decontamination.find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return findings.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the three most common kinds, plus all spans."""
    ledger = secret_scan.ScanLedger(spark, new_scratch_path(spark, "ledger"))
    findings = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), ledger
    )
    return findings.select(
        "doc_id", *_span_report(F.col("secret_spans"), ["assign", "access", "hex"])
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the four most common kinds, plus all spans and their scores."""
    findings = pii.find_personal_data(_read_documents(spark, data_dir))
    report_cols = _span_report(F.col("pii_spans"), ["email", "ip", "card", "phone"])
    scores = F.array_join(F.col("pii_spans.score").cast("array<string>"), ",")
    return findings.select("doc_id", *report_cols, scores.alias("scores"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main metrics, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.judge_quality(
        _read_documents(spark, data_dir), measures=measures
    )
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one epoch of documents in shuffled order, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of them, flagging the rest as held out."""
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def chat_digests(rendered: DataFrame) -> DataFrame:
    """Compute sizes and digests of each conversation's turns and loss-span text, parsed from its rendered parts.

    Partial SHA-256 digests cannot be merged, so unlike rendering, this audit needs each conversation in a single row.
    """
    turns = chat.parse_turns(F.col("formatted"))
    serialized_turns = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = chat.extract_trained_text(F.col("formatted"), F.col("loss_spans"))
    conversations = rendered.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "part", serialized_turns.alias("turns"), loss_text.alias("loss")
                )
            )
        ).alias("parts"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    serialized_turns = F.flatten("parts.turns")
    loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        F.size(serialized_turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
