"""Convert chat event logs to training text with a loss mask.

An event has ``conv_id``, an integer ``seq`` that orders it within its conversation, ``message_id``,
``kind``, ``role`` and ``text``. The event kinds are:

- ``message``, ``edit``, ``regenerate``: replace the message's text with ``text``. A regeneration usually
  has no text and is followed by deltas.
- ``delta``: append ``text``.
- ``delete``: drop the message and any later deltas, unless its text is set again.

A turn is rendered as ``<|role|>``, a line feed, the text, ``</s>`` and a line feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.arrays import let, prefix_sums
from starforge.llm.documents import text_or_empty

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
EVENTS_PER_PART = 4096

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")

# Matches the first character of <|, |>, <s>, </s>, [INST] or [/INST], with or without backslashes after it.
_CONTROL_START = r"(<(?=\\*+(?:\||/?s>))|\|(?=\\*+>)|\[(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    """Insert a backslash after the first character of each control token, even if it is already escaped."""
    return F.regexp_replace(text, _CONTROL_START, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`, restoring the original text exactly."""
    return F.regexp_replace(text, _CONTROL_START + r"\\", "$1")


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one ``message`` event each.

    Duplicate rows are kept as separate messages. Rows with the same turn number are ordered by role, then text.
    """
    turn_counts = turns.groupBy("conv_id", "turn", "role", "text").agg(
        F.count("*").alias("copies")
    )
    rank = F.row_number().over(
        Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    )
    exploded = turn_counts.withColumn("rank", rank).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return exploded.select(
        "conv_id",
        F.col("turn").alias("seq"),
        F.struct("turn", "rank", "copy").alias("message_id"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Reduce events to the final state of each message: ``conv_id``, ``seq``, ``message_id``, ``role`` and ``text``.

    A message keeps the ``seq`` of its first event and its first non-null role. Events are deduplicated, and those
    with an unknown or null kind are ignored. At equal ``seq``, deltas sort last and remaining ties are broken by
    kind and text. A null ``seq`` sorts first, a null role or text becomes an empty string, and null ids are grouped
    like any other value. Other columns are dropped.
    """
    kind = F.col("kind")
    event = F.struct(
        "seq",
        (kind == "delta").alias("is_delta"),
        kind,
        text_or_empty().alias("text"),
        "role",
    )
    valid_events = events.filter(kind.isin("delta", *_RESET_EVENT_TYPES))
    logs = valid_events.groupBy("conv_id", "message_id").agg(
        F.sort_array(F.collect_set(event)).alias("log")
    )

    # A reset supersedes all earlier text, so only the last reset and the deltas after it need to be applied.
    log = F.col("log")
    last_reset = F.array_max(
        F.transform(
            log, lambda entry, index: F.when(~entry["is_delta"], index).otherwise(0)
        )
    )
    compacted = logs.withColumn("live", F.slice(log, last_reset + 1, F.size(log)))
    return compacted.filter(F.col("live")[0]["kind"] != "delete").select(
        "conv_id",
        log[0]["seq"].alias("seq"),
        "message_id",
        F.coalesce(F.get(F.array_compact(log["role"]), 0), F.lit("")).alias("role"),
        F.array_join("live.text", "").alias("text"),
    )


def render(
    messages: DataFrame,
    target_role: str = "assistant",
    part_events: int = EVENTS_PER_PART,
) -> DataFrame:
    """Render the output of :func:`fold_events` as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    The loss mask has one span for the text of each ``target_role`` message, with ``start`` and ``end`` as code point
    offsets into ``formatted``. A conversation has one part for each range of ``part_events`` sequence numbers in
    which a message begins, so very long conversations are spread across tasks. Concatenating the parts in order
    gives the full text.
    """
    header = F.concat(F.lit(ROLE_START), escape(F.col("role")), F.lit(ROLE_END))
    is_target = F.col("role") == target_role
    turn = F.struct(
        "seq",
        "message_id",
        header.alias("head"),
        escape(F.col("text")).alias("body"),
        is_target.alias("loss"),
    )
    part = F.floor(F.col("seq") / part_events).alias("part")
    parts = messages.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn["head"], turn["body"], F.lit(TURN_END))

    def build_spans(offsets: Column) -> Column:
        def build_turn_span(turn: Column, index: Column) -> Column:
            start = offsets[index] + F.length(turn["head"])
            end = offsets[index + 1] - len(TURN_END)
            return F.when(
                turn["loss"], F.struct(start.alias("start"), end.alias("end"))
            )

        return F.array_compact(F.transform("turns", build_turn_span))

    lengths = F.transform("turns", lambda turn: F.length(render_turn(turn)))
    formatted = F.array_join(F.transform("turns", render_turn), "")
    return parts.select(
        "conv_id",
        "part",
        formatted.alias("formatted"),
        let(prefix_sums(lengths), build_spans).alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    target_role: str = "assistant",
    part_events: int = EVENTS_PER_PART,
) -> DataFrame:
    """Apply :func:`fold_events`, then :func:`render`. Text is never truncated; conversations left empty are omitted."""
    return render(fold_events(events), target_role, part_events)


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text back into the exact original ``role`` and ``text`` of each turn."""

    def build_turn(fields: Column) -> Column:
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    def split_turn(rendered: Column) -> Column:
        return F.split(
            F.substr(rendered, F.lit(len(ROLE_START) + 1)), rf"\Q{ROLE_END}\E", 2
        )

    return F.transform(
        F.transform(
            F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), split_turn
        ),
        build_turn,
    )


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")
