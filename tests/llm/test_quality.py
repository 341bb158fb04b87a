"""Test the quality filter cascade. The low-quality and toxic examples are synthetic."""

import time

from starforge.llm.quality import RULES, Rule, judge_quality, order_rules, run_cascade
from starforge.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SENTENCE,
    create_documents_df,
    read_table_rows,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_sample_documents_match_reference_metrics_and_labels(spark, data_dir):
    results_by_doc = {
        row.doc_id: row for row in quality_verdicts(spark, data_dir).collect()
    }
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        n_words, *_, n_repeat_words = metrics = compute_quality_metrics(text)
        assert results_by_doc[doc_id][1:7] == (
            *metrics,
            n_words < 10 or 100 * n_repeat_words > 20 * n_words,
        )
    assert not any(row.kept and row.base_failed for row in results_by_doc.values())
    for doc_id, is_high_quality, is_toxic in read_table_rows(
        data_dir, "labels", "doc_id", "quality", "toxic"
    ):
        if not is_toxic and not results_by_doc[doc_id].base_failed:
            assert results_by_doc[doc_id].kept == is_high_quality


def test_edge_case_metrics_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + [
        (1, "a a a a a a"),
        (2, "a b c d e x a b c d e"),
        (3, "<a>\n\n<a>\n <a>\n \n \x1c|"),
    ]
    actual_df = judge_quality(
        create_documents_df(spark, rows), measures=METRIC_COLUMNS
    ).select("doc_id", *METRIC_COLUMNS)
    assert_same_rows(
        actual_df, [(doc_id, *compute_quality_metrics(text)) for doc_id, text in rows]
    )


def test_each_rule_rejects_its_target_case_regardless_of_order(spark):
    cases = {
        None: SENTENCE,
        "too_short": "only nine words are not enough for a text",
        "repeated_words": f"{SENTENCE} {SENTENCE}",
        "repeated_lines": f"menu\n{SENTENCE}" + "\nmenu" * 3,
        "symbols": SENTENCE.replace("o", "$"),
        "word_length": " ".join("abcdefghijklm"),
        "few_letters": " ".join(map(str, range(100, 130))),
        "shouting": SENTENCE.upper(),
        "insults": f"{SENTENCE}, you stupid Idiot!",
    }
    for rules in RULES, RULES[::-1]:
        actual_df = run_cascade(
            create_documents_df(spark, [(1, text) for text in cases.values()]), rules
        )
        assert_same_rows(actual_df.select("rejected_by", "text"), cases.items())


def test_orders_rules_by_marginal_rejections_per_cost(spark):
    def make_rule(name, cost_ms, rejected_digits):
        def rejects(text):
            deadline = time.thread_time() + cost_ms / 1000
            while time.thread_time() < deadline:
                pass
            return text.utf8[-1:] in rejected_digits

        return Rule(name, rejects)

    rule_specs = [
        ("slow", 20, b"012345678"),
        ("covered", 1, b"0123"),
        ("narrow", 1, b"56"),
        ("best", 1, b"01234"),
    ]
    rules = [make_rule(*spec) for spec in rule_specs]
    ordered_rules = order_rules(
        create_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(40)]),
        rules,
    )
    assert [rule.name for rule in ordered_rules] == [
        "best",
        "narrow",
        "slow",
        "covered",
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda text: not text.words),
        Rule("needs_a_word", lambda text: text.words[0] == b"no"),
    ]
    actual_df = run_cascade(
        create_documents_df(spark, [(1, None), (2, "no"), (3, "yes")]), rules
    )
    assert_same_rows(
        actual_df.drop("text"),
        [(1, "empty", False), (2, "needs_a_word", False), (3, None, True)],
    )
