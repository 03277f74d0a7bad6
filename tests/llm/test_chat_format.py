"""Test that formatted conversations round-trip exactly, even if texts contain special tokens. All data is synthetic."""

from __future__ import annotations

import math
import random
from hashlib import sha256
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from gatehouse.llm.chat_format import (
    END,
    SEPARATOR,
    START,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from gatehouse.llm.queries import compute_chat_digests
from tests.llm.corpus import table
from tests.support.rows import records, sorted_tuples

TURNS_DDL = (
    "conv_id bigint, turn bigint, role string, text string, part string, pieces string"
)


def edge_case_turns():
    rng = random.Random(6)
    fragments = [
        START,
        SEPARATOR,
        END,
        "<",
        "|",
        "\\",
        "<\\n",
        "\n",
        "assistant",
        " ",
        "é",
        "\U0001f600",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", None, "tool\n<|x", "<\\n"]
    turns = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for conv_id in [None, *range(40)]
        for turn in range(rng.randrange(1, 10))
    ]
    turns += [
        (1, 0, "user", "tie"),
        (2, None, "assistant", None),
        turns[20],
        (3, -1, "assistant", "long " * 300_000),
    ]
    return turns + [
        (50, turn, "assistant" if turn % 3 else "user", str(turn))
        for turn in range(2_500)
    ]


def group_ordered_turns(turns):
    conversations = {}
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    return conversations


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    turns = [
        (1, 2, "assistant", "\U0001f600<|"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "a"),
        (1, 3, "user", None),
    ]
    [row] = records(format_chats(table(spark, TURNS_DDL, turns)))
    assert row["text"] == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\na<|im_sep|>\U0001f600<\\|<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "a",
        "\U0001f600<\\|",
    ]


def test_parts_round_trip_to_original_turns(spark):
    formatted_df = format_chats(
        table(spark, TURNS_DDL, edge_case_turns()), turns_per_part=4
    )
    text = F.col("text")
    parsed_turns = {}
    loss_texts = {}
    turns = parse_turns(text, F.col("open_role"))
    parsed_df = formatted_df.withColumns(
        {"turns": turns, "learned": extract_loss_texts(text, F.col("loss_spans"))}
    )
    for row in sorted(records(parsed_df), key=lambda row: row["part"]):
        assert len(row["turns"]) <= 4 and row["part"] < row["parts"]
        parsed_turns.setdefault(row["conv_id"], []).extend(
            (turn["role"], turn["text"]) for turn in row["turns"]
        )
        loss_texts.setdefault(row["conv_id"], []).extend(row["learned"])
    assert parsed_turns == group_ordered_turns(edge_case_turns())
    assert loss_texts == {
        conv_id: [text for role, text in turns if role == "assistant"]
        for conv_id, turns in parsed_turns.items()
    }


@pytest.mark.parametrize("size", [1, 3, 1_024])
def test_concatenated_text_is_independent_of_part_size(spark, size):
    def escape(text):
        return text.replace("<\\", "<\\\\").replace("<|", "<\\|")

    def format_message(role, turns):
        header = START + escape(role).replace("\n", "<\\n") + "\n"
        return header + SEPARATOR.join(escape(text) for _, text in turns) + END

    turns = edge_case_turns() + [
        (51, turn, "assistant", "more") for turn in range(1_025)
    ]
    concatenated = {}
    formatted_df = format_chats(table(spark, TURNS_DDL, turns), turns_per_part=size)
    for _, conv_id, text in sorted_tuples(formatted_df, "part", "conv_id", "text"):
        concatenated[conv_id] = concatenated.get(conv_id, "") + text
    assert concatenated == {
        conv_id: "".join(
            format_message(*role_group)
            for role_group in groupby(ordered_turns, lambda turn: turn[0])
        )
        for conv_id, ordered_turns in group_ordered_turns(turns).items()
    }


def test_short_conversation_is_not_split_regardless_of_turn_numbers(spark):
    turns = [
        (1, 10**12, "user", "a"),
        (1, 10**12 + 5_000, "user", "b"),
        (1, None, "assistant", "c"),
    ]
    expected_text = (
        "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    )
    assert sorted_tuples(
        format_chats(table(spark, TURNS_DDL, turns)), "part", "parts", "text"
    ) == [(0, 1, expected_text)]


def test_part_size_is_bounded_with_duplicate_or_null_turn_numbers(strained):
    turns = [(1, 7, "user", str(i)) for i in range(250)] + [(2, 0, "user", "short")]
    turns += [(None, None, "assistant", "again")] * 5_050 + [(None, 3, "user", "first")]
    formatted_df = format_chats(table(strained, TURNS_DDL, turns), turns_per_part=100)
    actual = {
        (row["conv_id"], row["part"], row["parts"]): [
            (turn["role"], turn["text"]) for turn in row["turns"]
        ]
        for row in records(
            formatted_df.withColumn(
                "turns", parse_turns(F.col("text"), F.col("open_role"))
            )
        )
    }
    assert actual == {
        (conv_id, part, math.ceil(len(ordered_turns) / 100)): list(part_turns)
        for conv_id, ordered_turns in group_ordered_turns(turns).items()
        for part, part_turns in enumerate(batched(ordered_turns, 100))
    }


def test_digests_match_original_turns(spark):
    expected = set()
    for conv_id, turns in group_ordered_turns(edge_case_turns()).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.add((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    assert (
        set(
            sorted_tuples(
                compute_chat_digests(table(spark, TURNS_DDL, edge_case_turns())).drop(
                    "formatted_chars"
                )
            )
        )
        == expected
    )


def test_empty_input_returns_empty_result(spark):
    assert compute_chat_digests(table(spark, TURNS_DDL, [])).isEmpty()
