"""Locating pattern matches in a text, and masking them, with built-in functions only.

A span is a struct with ``start`` and ``end``, counted in code points from 0 with the end excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.arrays import let, prefix_sums

CONTEXT_CHARS = 40


def find_matches(text: Column, pattern: str, needs: str = "") -> Column:
    """The leftmost non-overlapping matches of a Java pattern that cannot match the empty text.

    Each is a span with its ``value`` and ``context``: the text on both sides, as far as ``CONTEXT_CHARS``
    or the neighbouring match. A text that lacks the literal ``needs`` is not searched at all.
    """

    def locate(values: Column, gaps: Column) -> Column:
        def span(value: Column, index: Column, end: Column) -> Column:
            reach = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                "\n", F.right(gaps[index], reach), F.left(gaps[index + 1], reach)
            )
            start = end - F.length(value)
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                value.alias("value"),
                context.alias("context"),
            )

        steps = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return let(
            prefix_sums(steps),
            lambda ends: F.transform(values, lambda v, i: span(v, i, ends[i + 1])),
        )

    def locate_if_any(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: locate(values, gaps)),
        )

    found = let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_any)
    return F.coalesce(F.when(text.contains(needs), found), F.array())


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by their start, and then by the place of their ``kind`` in ``kinds``."""

    def rank(span: Column) -> Column:
        return span["start"] * len(kinds) + F.array_position(
            F.lit(list(kinds)), span["kind"]
        )

    return F.array_sort(
        spans, lambda left, right: F.signum(rank(left) - rank(right)).cast("int")
    )


def format_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` in place of each span. Spans that overlap get one mark, that of the first."""

    def edge(span: Column, side: str, step: int) -> Column:
        return F.struct(
            span[side].cast("int").alias("at"),
            F.lit(step).alias("step"),
            span["kind"].alias("kind"),
        )

    def rewrite(characters: Column, edges: Column, depths: Column) -> Column:
        def piece(this: Column, index: Column) -> Column:
            since = F.coalesce(F.get(edges, index - 1)["at"], F.lit(0))
            plain = F.array_join(F.slice(characters, since + 1, this["at"] - since), "")
            return F.when(
                depths[index] == 0,
                F.concat(plain, F.lit("["), F.upper(this["kind"]), F.lit("]")),
            )

        return F.concat(
            F.array_join(F.transform(edges, piece), ""),
            F.substr(text, F.element_at(edges, -1)["at"] + 1),
        )

    def masked(edges: Column) -> Column:
        def with_depths(depths: Column) -> Column:
            return let(
                F.split(text, ""), lambda characters: rewrite(characters, edges, depths)
            )

        return F.when(
            F.size(edges) > 0, let(prefix_sums(edges["step"]), with_depths)
        ).otherwise(text)

    both_ends = F.transform(
        spans, lambda span: F.array(edge(span, "start", 1), edge(span, "end", -1))
    )
    return let(F.sort_array(F.flatten(both_ends)), masked)
