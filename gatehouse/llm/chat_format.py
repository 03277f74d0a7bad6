r"""Format conversations as training text with a loss mask, and parse them back, using only Spark SQL.

A message is `<|im_start|>role\ntext<|im_end|>\n`. Adjacent turns with the same role are merged into one message,
separated by `<|im_sep|>`. Texts and roles are escaped by inserting a backslash after any `<` that precedes `|` or a
backslash. This prevents marker injection, leaves all other characters unchanged, and is reversed by removing that
backslash.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.frames import with_global_running_total
from gatehouse.llm.repeats import collapse_duplicates, expand_duplicates
from gatehouse.operators.skew import null_safe_left_join
from gatehouse.sources.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_ESCAPED_ROLE_NEWLINE = "<\\n"
_PART_COLUMNS = ["conv_id", "part", "parts"]
_ADJACENT_ROLE_COLUMNS = ["role_before", "role_after"]


def format_chats(
    turns: DataFrame, learned_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `parts`, `text` and `loss_spans`.

    `loss_spans` holds one half-open code point range of `text` per `learned_role` turn. Conversations are split into a
    zero-based `part` every `turns_per_part` turns, which bounds the turns per row and task regardless of how they are
    numbered. Concatenating the `parts` texts in order gives the full conversation, with the same result for any
    `turns_per_part`. If a part starts mid-message, `open_role` is the role of that message.

    Null roles and texts are treated as empty strings. Duplicate rows are kept as separate turns, ties are broken by
    role and text, and null turn numbers sort last. Rows with a null `conv_id` form a single conversation. Other columns
    are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turn = F.struct(F.col("turn").isNull().alias("is_unnumbered"), "turn", role, text)
    parts_df = _split_into_parts(
        turns.select("conv_id", turn.alias("turn")), turns_per_part
    )

    sorted_turns = F.sort_array(F.collect_list("turn"))
    messages = F.col("messages")
    merged_df = parts_df.groupBy(*_PART_COLUMNS, *_ADJACENT_ROLE_COLUMNS).agg(
        _merge_adjacent_turns(sorted_turns).alias("messages")
    )
    open_role = F.when(
        messages[0]["role"] == F.col("role_before"), F.col("role_before")
    )
    segments_df = merged_df.withColumns(
        {"open_role": open_role, "pieces": _build_turn_segments(messages, learned_role)}
    )
    rendered = F.transform(
        "pieces",
        lambda segment: F.concat(segment["before"], segment["text"], segment["after"]),
    )
    loss_spans = _compute_loss_spans(F.col("pieces")).alias("loss_spans")
    return segments_df.select(
        *_PART_COLUMNS,
        F.array_join(rendered, "").alias("text"),
        loss_spans,
        "open_role",
    )


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse a formatted conversation, or a part with its `open_role`, into each turn's original `role` and `text`."""
    if open_role is not None:
        formatted = F.coalesce(
            F.concat(
                _format_header(open_role),
                F.substr(formatted, F.lit(len(SEPARATOR) + 1)),
            ),
            formatted,
        )

    def parse_message(header_and_body: Column) -> Column:
        role = unescape(
            F.replace(header_and_body[0], F.lit(_ESCAPED_ROLE_NEWLINE), F.lit("\n"))
        ).alias("role")
        texts = F.split(header_and_body[1], re.escape(SEPARATOR))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    messages = F.filter(
        F.split(formatted, re.escape(START)), lambda _, index: index > 0
    )
    split_messages = F.transform(
        messages, lambda message: F.split(F.substring_index(message, END, 1), "\n", 2)
    )
    return F.flatten(F.transform(split_messages, parse_message))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    span_texts = F.transform(
        loss_spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return F.transform(span_texts, unescape)


def escape_markers(text: Column) -> Column:
    """Escape `text` so that it contains no chat markers."""
    return F.replace(
        F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(text: Column) -> Column:
    """Reverse `escape_markers`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _split_into_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Add `part`, `parts`, and the roles of the turns immediately before and after each part.

    Only conversations with more than `part_size` turns go through the distributed sort.
    """
    single_part_columns = {"part": F.lit(0), "parts": F.lit(1).cast("bigint")}
    single_part_columns |= dict.fromkeys(
        _ADJACENT_ROLE_COLUMNS, F.lit(None).cast("string")
    )
    length = F.col("length")
    cumulative_length = F.col("through")
    long_chats_df = materialize(
        df.groupBy("conv_id")
        .agg(F.count("*").alias("length"))
        .where(length > part_size),
        "long_chats",
    )
    if long_chats_df.isEmpty():
        return df.withColumns(single_part_columns)

    # Both running totals span all long conversations, so their difference gives the turn index within a conversation.
    joined_df = null_safe_left_join(
        df,
        with_global_running_total(
            long_chats_df, "through", length, ["conv_id"], materialize
        ),
        ["conv_id"],
    )
    distinct_df = collapse_duplicates(joined_df.where(length.isNotNull()), "repeat")
    ordered_df = with_global_running_total(
        distinct_df, "reached", F.col("repeat"), ["conv_id", "turn"], materialize
    )
    turn_index = F.col("reached") - 1 - F.col("repeat") - (cumulative_length - length)
    parts_df = expand_duplicates(materialize(ordered_df, "ordered_turns"), "repeat")
    parts_df = parts_df.withColumns(
        {
            "part": F.floor(turn_index / part_size).cast("int"),
            "parts": F.ceil(length / part_size),
        }
    )
    role, part = F.col("turn.role"), F.col("part")
    prev_roles_df = parts_df.where(turn_index % part_size == part_size - 1).select(
        "conv_id", (part + 1).alias("part"), role.alias("role_before")
    )
    next_roles_df = parts_df.where(turn_index % part_size == 0).select(
        "conv_id", (part - 1).alias("part"), role.alias("role_after")
    )
    parts_df = null_safe_left_join(
        null_safe_left_join(parts_df, prev_roles_df, ["conv_id", "part"]),
        next_roles_df,
        ["conv_id", "part"],
    )
    return (
        joined_df.where(length.isNull())
        .withColumns(single_part_columns)
        .unionByName(parts_df.drop("reached", "repeat"))
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages, each a struct of `role` and `texts`."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return F.array(F.struct(turn["role"].alias("role"), texts.alias("texts")))

        last_message = F.try_element_at(messages, F.lit(-1))
        new_texts = F.array(turn["text"])
        merged = F.concat(
            F.slice(messages, 1, F.size(messages) - 1),
            build_message(F.concat(last_message["texts"], new_texts)),
        )
        return F.when(last_message["role"] == turn["role"], merged).otherwise(
            F.concat(messages, build_message(new_texts))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _build_turn_segments(messages: Column, learned_role: str) -> Column:
    """Build one struct per turn with its escaped `text`, the markup `before` and `after` it, and a `learned` flag."""

    def build_message_segments(message: Column, message_index: Column) -> Column:
        needs_header = (message_index > 0) | ~message["role"].eqNullSafe(
            F.col("role_before")
        )
        needs_end_marker = (message_index < F.size(messages) - 1) | ~message[
            "role"
        ].eqNullSafe(F.col("role_after"))
        return F.transform(
            message["texts"],
            lambda text, turn_index: F.struct(
                F.when(
                    needs_header & (turn_index == 0), _format_header(message["role"])
                )
                .otherwise(SEPARATOR)
                .alias("before"),
                escape_markers(text).alias("text"),
                F.when(
                    needs_end_marker & (turn_index == F.size(message["texts"]) - 1), END
                )
                .otherwise("")
                .alias("after"),
                (message["role"] == learned_role).alias("learned"),
            ),
        )

    return F.flatten(F.transform(messages, build_message_segments))


def _format_header(role: Column) -> Column:
    return F.concat(
        F.lit(START),
        F.replace(escape_markers(role), F.lit("\n"), F.lit(_ESCAPED_ROLE_NEWLINE)),
        F.lit("\n"),
    )


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["position"] + F.length(segment["before"])
        end = start + F.length(segment["text"])
        extended_spans = F.concat(
            acc["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(segment["learned"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (end + F.length(segment["after"])).alias("position"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        segments,
        F.struct(F.lit(0).alias("position"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
