"""Quality filtering with a short-circuiting rule cascade.

Each rule's cost and selectivity are measured on a sample, and the rules are ordered by rejections per
second. Each document is evaluated in that order, stopping at the first rule that rejects it. The order
affects how much work is done, but never which documents are kept.
"""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import text_or_empty, with_derived_columns
from starforge.session import ship_package

SAMPLE_ROWS = 2000

_WINDOW_WORDS = 5
_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()

# Common English insults.
INSULTS = frozenset(
    b"asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers moron morons"
    b" pathetic scum scumbag stupid trash worthless".split()
)


class TextMetrics:
    """Lazily computed metrics for one text. Words are split on ASCII whitespace."""

    def __init__(self, utf8: bytes):
        self.utf8 = utf8

    @cached_property
    def words(self) -> list[bytes]:
        return self.utf8.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.utf8.split(b"\n") if line.strip()]

    @cached_property
    def word_chars(self) -> int:
        """Number of code points in words."""
        return len(
            self.utf8.translate(None, string.whitespace.encode()).decode(
                errors="replace"
            )
        )

    @cached_property
    def n_symbols(self) -> int:
        """Number of characters typical of markup and spam."""
        return len(self.utf8) - len(self.utf8.translate(None, _SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a 5-gram that occurs more than once."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(_WINDOW_WORDS))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return _WINDOW_WORDS + int(np.minimum(np.diff(starts), _WINDOW_WORDS).sum())

    @cached_property
    def bare_words(self) -> list[bytes]:
        """Words after stripping ASCII punctuation and digits and lowercasing ASCII letters."""
        return (
            self.utf8.translate(None, _PUNCTUATION + string.digits.encode())
            .lower()
            .split()
        )

    @cached_property
    def n_shouted_words(self) -> int:
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_insults(self) -> int:
        return sum(map(INSULTS.__contains__, self.bare_words))


@dataclass(frozen=True)
class Rule:
    """A named predicate for rejecting a text."""

    name: str
    rejects: Callable[[TextMetrics], bool]


RULES = (
    Rule("too_short", lambda metrics: metrics.n_words < 10),
    Rule(
        "repeated_words",
        lambda metrics: 100 * metrics.n_repeat_words > 20 * metrics.n_words,
    ),
    Rule(
        "repeated_lines",
        lambda metrics: metrics.n_dup_lines > max(2, 0.3 * len(metrics.lines)),
    ),
    Rule(
        "symbols",
        lambda metrics: metrics.n_symbols > 0
        and metrics.n_symbols > 0.1 * metrics.n_words,
    ),
    Rule(
        "word_length",
        lambda metrics: not 2 * metrics.n_words
        <= metrics.word_chars
        <= 12 * metrics.n_words,
    ),
    Rule(
        "few_letters", lambda metrics: len(metrics.bare_words) < 0.6 * metrics.n_words
    ),
    Rule("shouting", lambda metrics: metrics.n_shouted_words > 0.5 * metrics.n_words),
    Rule(
        "insults", lambda metrics: metrics.n_insults >= max(2, 0.005 * metrics.n_words)
    ),
)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Order ``rules`` to minimize evaluation cost on a sample of about ``sample_rows`` documents.

    Greedily selects the rule with the most rejections per second among the sampled documents not yet
    rejected. Ties go to the cheaper rule.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("rejected array<boolean>, seconds array<double>")
    def profile_rules(texts: pd.Series) -> pd.DataFrame:
        trials = [
            list(zip(*(_time_rule(rule, text) for rule in rules))) for text in texts
        ]
        return pd.DataFrame(trials, columns=["rejected", "seconds"])

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials = sample.select(
        profile_rules(text_or_empty().cast("binary")).alias("trial")
    ).select("trial.*")
    timings = F.array(*[F.sum(F.col("seconds")[i]) for i in range(len(rules))])
    outcomes = (
        trials.groupBy("rejected")
        .agg(F.count("*").alias("texts"), timings.alias("seconds"))
        .collect()
    )

    costs = {
        i: sum(outcome.seconds[i] for outcome in outcomes) or 1e-9
        for i in range(len(rules))
    }
    ordered = []
    while costs:
        rejections = {
            i: sum(outcome.texts for outcome in outcomes if outcome.rejected[i])
            for i in costs
        }
        best_index = max(costs, key=lambda i: (rejections[i] / costs[i], -costs[i]))
        ordered.append(rules[best_index])
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best_index]]
        del costs[best_index]
    return ordered


def _time_rule(rule: Rule, utf8: bytes) -> tuple[bool, float]:
    start_time = time.thread_time()
    return bool(rule.rejects(TextMetrics(utf8))), time.thread_time() - start_time


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], measures: Sequence[str] = ()
) -> DataFrame:
    """Apply ``rules`` in the given order, adding the same columns as :func:`judge_quality`."""
    ship_package(docs.sparkSession)
    output_cols = [*measures, "rejected_by"]

    def evaluate_rules(metrics: TextMetrics) -> list:
        reason = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return [*(getattr(metrics, name) for name in measures), reason]

    @F.pandas_udf(
        ", ".join([*(f"{name} long" for name in measures), "rejected_by string"])
    )
    def evaluate_batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [evaluate_rules(TextMetrics(text)) for text in texts], columns=output_cols
        )

    return with_derived_columns(
        docs,
        evaluate_batch(text_or_empty().cast("binary")),
        lambda result: {name: result[name] for name in output_cols}
        | {"kept": result["rejected_by"].isNull()},
    )


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (the first rule in the cascade to reject the text) to ``docs``.

    If several rules would reject a text, the one reported depends on the profiled order. ``measures`` lists
    :class:`TextMetrics` counts to add as columns; these are computed for rejected texts too.

    Rows are evaluated independently on their full text, so duplicates get the same result and empty input gives
    empty output. Null text is treated as empty, which the default rules reject as too short.
    """
    return run_cascade(docs, order_rules(docs, rules, sample_rows), measures)
