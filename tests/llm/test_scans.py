"""Test secret and PII detection against reference implementations using Python regexes.

All credentials, addresses and numbers are synthetic.
"""

import random
from dataclasses import replace

from starforge.llm import queries
from starforge.llm.pii import find_personal_data
from starforge.llm.secret_scan import RULES, ScanLedger, find_secrets, scan_unseen
from starforge.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.brute_force import PII_PATTERNS, SECRET_PATTERNS, summarize_spans, spans
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, read_table_rows


def generate_random_documents(fragments, count=600):
    rng = random.Random(0)
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(count)
    ]


def assert_same_spans(actual_df, rows, patterns):
    actual = [
        (doc_id, [span[:3] for span in doc_spans if span.kind in patterns])
        for doc_id, doc_spans in actual_df.collect()
    ]
    expected = [(doc_id, spans(text, patterns)) for doc_id, text in rows]
    assert {span[0] for _, doc_spans in expected for span in doc_spans} == set(patterns)
    assert_same_rows(actual, expected)


def test_findings_match_reference_on_sample_documents(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    for query, patterns in (queries.secret_findings, SECRET_PATTERNS), (
        queries.personal_data_findings,
        PII_PATTERNS,
    ):
        expected = [(doc_id, *summarize_spans(text, patterns)) for doc_id, text in rows]
        assert_same_rows(query(spark, data_dir).drop("spans", "scores"), expected)


def test_secret_spans_match_reference_on_random_documents(spark, tmp_path):
    fragments = [
        "token",
        "Token=",
        "API_KEY",
        "apikey:",
        "ſecret=",
        "=",
        " ",
        '"',
        "'",
        "AKIA",
        "ABCDEFGH",
        "0123abcd",
    ]
    rows = (
        generate_random_documents([*fragments, "0123abcd", "xy", "😀", "\n"])
        + EDGE_CASE_ROWS
        + [(1000, "token: token = abcdefgh")]
    )
    findings_df = find_secrets(
        create_documents_df(spark, rows), ScanLedger(spark, str(tmp_path))
    )
    assert_same_spans(
        findings_df.select("doc_id", "secret_spans"), rows, SECRET_PATTERNS
    )


def test_detects_additional_secret_types(spark, tmp_path):
    cases = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
        "service_token": "ghp_" + "X" * 36,
        "web_token": "eyJmadeupmadeup.eyJmadeupmadeup." + "x" * 20,
        "url_password": "me:made-up",
    }
    rows = [(1, f"see db://{value}@host") for value in cases.values()]
    findings = find_secrets(
        create_documents_df(spark, rows), ScanLedger(spark, str(tmp_path))
    ).collect()
    assert {
        kind: row.text[start:end]
        for row in findings
        for kind, start, end in row.secret_spans
    } == cases


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    def create_history_df(*rows):
        return create_local_dataframe(
            spark, rows, "path string, commit int, text string"
        )

    def scan_and_count_rules(*args):
        return sorted(len(row.rule_versions) for row in scan_unseen(*args).collect())

    ledger = ScanLedger(spark, str(tmp_path))
    secret = "password=made-up"
    digest = "ab" * 13
    initial_rows = [("a", 1, secret), ("a", 2, "clean"), ("copy", 2, secret)]
    updated_df = create_history_df(
        *initial_rows, ("b", 3, digest), (None, None, secret)
    )
    assert (
        scan_and_count_rules(create_history_df(*initial_rows), ledger)
        == [len(RULES)] * 2
    )
    assert scan_and_count_rules(updated_df, ledger) == [len(RULES)]
    assert scan_and_count_rules(updated_df, ledger) == []

    stricter_rules = [
        replace(rule, pattern="[0-9a-f]{32,}") if rule.kind == "hex" else rule
        for rule in RULES
    ]
    assert scan_and_count_rules(updated_df, ledger, stricter_rules) == [1, 1, 1]
    for rules, extra_rows in (stricter_rules, []), (RULES, [("b", 3)]):
        flagged_df = (
            find_secrets(updated_df, ledger, rules)
            .filter("size(secret_spans) = 1")
            .select("path", "commit")
        )
        assert_same_rows(flagged_df, [("a", 1), ("copy", 2), (None, None), *extra_rows])


def test_interrupted_scan_is_rerun(spark, tmp_path):
    versions_df = create_documents_df(spark, [(1, "password=made-up")])
    scan_unseen(versions_df, ScanLedger(spark, str(tmp_path / "whole"))).write.parquet(
        str(tmp_path / "stopped" / "load=0")
    )
    assert (
        len(
            find_secrets(versions_df, ScanLedger(spark, str(tmp_path / "stopped")))
            .first()
            .secret_spans
        )
        == 1
    )


def test_pii_spans_match_reference_on_random_documents(spark):
    fragments = [
        *"a_@.+ 😀",
        "b.c",
        "1.",
        "25",
        "0007.",
        "256",
        "4111 1111 ",
        "1111-1111",
        "+49 ",
        "(30)",
    ]
    rows = (
        generate_random_documents(fragments, 1500)
        + EDGE_CASE_ROWS
        + [(2000, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 ٣.1.1.1")]
    )
    assert_same_spans(
        find_personal_data(create_documents_df(spark, rows)).select(
            "doc_id", "pii_spans"
        ),
        rows,
        PII_PATTERNS,
    )


def test_pii_scan_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "😀 4111 1111 1111 1111.": ("😀 [CARD].", [0.7]),
        "my CARD: 4111111111111111": ("my CARD: [CARD]", [1.0]),
        "4111111111111111 is the order": ("[CARD] is the order", [0.5]),
        "card 4111111111111112": ("card 4111111111111112", []),
        "to GB82 WEST 1234 5698 7654 32, thanks": ("to [IBAN], thanks", [0.8]),
        "to GB83 WEST 1234 5698 7654 32": ("to GB83 WEST 1234 5698 7654 32", []),
        "SSN 123-45-6789": ("SSN [SSN]", [0.7]),
        "SSN 666-45-6789": ("SSN 666-45-6789", []),
        "part 123-45-6789": ("part 123-45-6789", []),
        "téléphone (202) 555-0100": ("téléphone [LOCAL_PHONE]", [0.6]),
        "x a@10.0.0.1 y 10.0.0.2+1 202 555 0100": (
            "x [EMAIL] y [IP][PHONE]",
            [0.9, 0.7, 0.7, 0.7],
        ),
        "": ("", []),
        None: (None, []),
    }
    findings = find_personal_data(
        create_documents_df(spark, [(1, text) for text in cases])
    ).collect()
    assert {
        row.text: (row.redacted_text, [span.score for span in row.pii_spans])
        for row in findings
    } == cases


def test_pii_scan_handles_long_inputs_and_many_matches(spark):
    rows = [
        (1, "1" * 300_000),
        (2, "a" * 300_000 + "@"),
        (3, "a@b" + ".c" * 100_000),
        (4, "é a@b.c " * 20_000),
    ]
    findings = {
        row.doc_id: row
        for row in find_personal_data(create_documents_df(spark, rows)).collect()
    }
    assert [len(findings[doc_id].pii_spans) for doc_id in (1, 2, 3, 4)] == [
        0,
        0,
        1,
        20_000,
    ]
    assert [span.start for span in findings[4].pii_spans] == list(range(2, 160_000, 8))
    assert findings[4].redacted_text == "é [EMAIL] " * 20_000
