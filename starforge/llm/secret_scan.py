"""Incrementally scan every version of every file for credentials, without rescanning identical content.

Each version's text is a content-addressed blob. A ledger records which rule versions have been run on each
blob, along with their findings. It stores only offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.llm.documents import content_id, text_or_empty, with_lookup_columns
from starforge.llm.spans import find_matches, sort_spans
from starforge.operators.balance import fits_broadcast
from starforge.operators.ranking import dedup_by_key
from starforge.sinks.loads import AppendOnlyTable
from starforge.storage import materialize, release


@dataclass(frozen=True)
class Rule:
    """A detection rule: a ``pattern`` match is a secret of this ``kind`` if it also contains a ``confirm`` match.

    ``needs`` is a literal that every match contains, used as a prefilter.
    """

    kind: str
    pattern: str
    confirm: str = ""
    needs: str = ""

    @property
    def version(self) -> str:
        """An identifier derived from the rule's definition, so editing the rule triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"

    def findings(self, text: Column) -> Column:
        """Return the matching spans in ``text``, each with ``rule_version``, ``kind``, ``start`` and ``end``."""
        labels = F.lit(self.version).alias("rule_version"), F.lit(self.kind).alias(
            "kind"
        )
        candidates = find_matches(text, self.pattern, self.needs)
        confirmed = F.filter(candidates, lambda span: span["value"].rlike(self.confirm))
        return F.transform(
            confirmed,
            lambda span: F.struct(
                *labels, span.start.alias("start"), span.end.alias("end")
            ),
        )


RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++""",
        confirm=r"""^[^:=]++[:=]\x20*+["']?+.{6}""",
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}+", needs="AKIA"),
    Rule("hex", "[0-9a-f]{24,}+"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        needs="PRIVATE KEY",
    ),
    Rule(
        "service_token",
        r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}+|[sr]k_live_[A-Za-z0-9]{24,}+)",
        needs="_",
    ),
    Rule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+",
        needs=".eyJ",
    ),
    Rule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", needs="://"),
)


class ScanLedger(AppendOnlyTable):
    """Scan history with one row per blob and scan, recording the rule versions run and their findings.

    Scans are committed atomically, so an interrupted scan is simply rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        finding_type = (
            "struct<rule_version: string, kind: string, start: long, end: long>"
        )
        schema = f"blob_id binary, rule_versions array<string>, findings array<{finding_type}>"
        super().__init__(spark, path, StructType.fromDDL(schema))

    def by_blob(self, col_name: str) -> DataFrame:
        """Aggregate ``rule_versions`` or ``findings`` per blob across all scans."""
        return (
            self.read()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_list(col_name)).alias(col_name))
        )


def scan_unseen(
    versions: DataFrame, ledger: ScanLedger, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Run each rule on the texts in ``versions`` it has not yet scanned, and return the new ledger rows."""
    rules_by_version = {rule.version: rule for rule in rules}
    blobs = versions.select(
        content_id(text_or_empty()).alias("blob_id"), text_or_empty().alias("text")
    )
    history = (
        blobs.select("blob_id")
        .distinct()
        .join(ledger.by_blob("rule_versions"), "blob_id", "left")
    )
    new_rules = F.array_except(
        F.lit(list(rules_by_version)), F.coalesce("rule_versions", F.array())
    )
    pending = materialize(
        history.select("blob_id", new_rules.alias("rule_versions")).filter(
            F.size("rule_versions") > 0
        )
    )

    # When few blobs are pending, use a broadcast semi join to drop already scanned texts before the shuffle.
    if fits_broadcast(pending):
        blobs = blobs.join(F.broadcast(pending), "blob_id", "left_semi")
    findings = [
        F.when(
            F.array_contains("rule_versions", version), rule.findings(F.col("text"))
        ).otherwise(F.array())
        for version, rule in rules_by_version.items()
    ]
    blobs_to_scan = dedup_by_key(blobs, ["blob_id"], ["blob_id"]).join(
        pending, "blob_id"
    )
    scanned = ledger.append(blobs_to_scan.withColumn("findings", F.concat(*findings)))
    release(pending)
    return scanned


def find_secrets(
    versions: DataFrame, ledger: ScanLedger, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``secret_spans`` to ``versions``, with the ``kind``, ``start`` and ``end`` of each finding in ``text``.

    Other columns, such as a path or commit, pass through unchanged and may hold any value. The ledger is
    updated first; findings from rule versions no longer in use are retained but not reported.
    Spans with the same start offset follow the order of ``rules``.

    Texts are scanned in full. Null text is treated as the empty blob and has no spans. Duplicate texts and rows
    are scanned once and all receive the findings. Empty input produces empty output.
    """
    scan_unseen(versions, ledger, rules)
    active = F.filter(
        "findings",
        lambda finding: finding["rule_version"].isin([rule.version for rule in rules]),
    )
    spans = F.transform(active, lambda finding: finding.dropFields("rule_version"))
    sorted_spans = sort_spans(spans, [rule.kind for rule in rules])
    lookup = (
        ledger.by_blob("findings")
        .filter(F.size("findings") > 0)
        .select("blob_id", sorted_spans.alias("spans"))
    )
    return with_lookup_columns(
        versions,
        content_id(text_or_empty()),
        lookup,
        lambda blob: {"secret_spans": F.coalesce(blob["spans"], F.array())},
    )
