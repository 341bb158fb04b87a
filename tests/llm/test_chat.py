"""Test chat formatting against an event replay and verify a lossless round trip. All turns are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from starforge.llm import chat
from starforge.llm.documents import TABLES, read_table
from starforge.llm.queries import chat_digests
from starforge.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.brute_force import compute_conversation_digests
from tests.llm.corpora import read_table_rows

EVENT_SCHEMA = (
    "conv_id long, seq long, message_id long, kind string, role string, text string"
)
SPECIAL_TOKEN_FRAGMENTS = [
    *"<|>[\\/sa\n😀",
    "</s>",
    "</s>\n",
    "<|",
    "|>\n",
    "[INST]",
    "[/",
    "INST]",
    "$1",
]


def generate_adversarial_text(rng):
    return "".join(rng.choices(SPECIAL_TOKEN_FRAGMENTS, k=rng.randrange(7)))


def test_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, 10, "message", "user", "Helo"),
        (1, 1, 11, "delta", "assistant", "Wh"),
        (1, 2, 10, "edit", None, "Hello </s>"),
        (1, 3, 11, "regenerate", None, None),
        (1, 3, 11, "delta", None, "Hi "),
        (1, 5, 11, "delta", None, "😀"),
        (1, 5, 11, "delta", None, "😀"),
        (1, 4, 12, "message", "user", "oops"),
        (1, 6, 12, "delete", None, None),
        (1, 7, 11, "rating", None, "5"),
        (1, 8, 11, None, None, "x"),
        (None, None, None, "delta", None, None),
    ]
    events_df = create_local_dataframe(spark, events, EVENT_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("log", "live", "turns", "part")}
    )
    actual = [
        (*row[:3], list(map(tuple, row.loss_spans)))
        for row in chat.format_chats(events_df).collect()
    ]
    expected_text = "<|user|>\nHello <\\/s></s>\n<|assistant|>\nHi 😀</s>\n"
    assert_same_rows(
        actual, [(1, 0, expected_text, [(39, 43)]), (None, None, "<||>\n</s>\n", [])]
    )
    assert (
        chat.format_chats(create_local_dataframe(spark, [], EVENT_SCHEMA)).count() == 0
    )


def test_round_trip_of_random_events_matches_replay(spark):
    rng = random.Random(0)
    events = []
    state = defaultdict(dict)
    for seq in range(3000):
        conv_id = rng.randrange(40)
        message_id = rng.randrange(15)
        text = generate_adversarial_text(rng)
        kind = rng.choice(["message", "edit", "regenerate", "delete", *["delta"] * 6])
        message = state[conv_id].setdefault(
            message_id,
            [rng.choice(["user", "assistant", generate_adversarial_text(rng)]), ""],
        )
        events.append((conv_id, seq, message_id, kind, message[0], text))
        if kind != "delta":
            message[1] = None if kind == "delete" else text
        elif message[1] is not None:
            message[1] += text
    rng.shuffle(events)

    parts_df = chat.format_chats(
        create_local_dataframe(spark, events + events[:100], EVENT_SCHEMA),
        part_events=500,
    ).orderBy("part")
    trained_text_col = chat.extract_trained_text(
        F.col("formatted"), F.col("loss_spans")
    )
    actual = defaultdict(list)
    parsed_df = parts_df.select(
        "conv_id", "formatted", chat.parse_turns(parts_df.formatted), trained_text_col
    )
    for conv_id, text, turns, trained_text in parsed_df.collect():
        actual[conv_id] += map(list, turns)
        assert text.count("</s>") == len(turns) and "[INST]" not in text
        assert trained_text == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
    assert actual == {
        key: [turn for turn in turns.values() if turn[1] is not None]
        for key, turns in state.items()
    }


def test_completed_turns_with_edge_cases_match_brute_force(spark, data_dir):
    edge_case_rows = [
        (-2, 0, "user", None),
        (-2, 1, "assistant", "b"),
        (-2, 1, "assistant", "b"),
        (-2, 1, "assistant", "a"),
    ]
    edge_case_rows += [(None, None, None, "x"), (None, 3, "assistant", "é" * 500_000)]
    edge_case_rows += [(-3, turn, "assistant", str(turn)) for turn in range(10_000)]
    turns_df = read_table(spark, data_dir, "conversations").union(
        create_local_dataframe(spark, edge_case_rows, TABLES["conversations"])
    )
    expected = compute_conversation_digests(
        read_table_rows(data_dir, "conversations", *turns_df.columns) + edge_case_rows
    )
    assert_same_rows(
        chat_digests(chat.format_chats(chat.turns_to_events(turns_df))).drop(
            "formatted_chars"
        ),
        expected,
    )
