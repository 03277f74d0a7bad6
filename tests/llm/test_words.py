"""Tests that vectorized tokenization matches regular expressions and that chunking never splits a row or group."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from gatehouse.llm import pieces
from gatehouse.llm.scripts import SCRIPT_RANGES, tokenize_by_script
from gatehouse.llm.words import (
    CASE_SENSITIVE_TABLE,
    LOWERCASE_TABLE,
    STRIP_PUNCTUATION_TABLE,
    TokenizedTexts,
)
from tests.llm.corpus import table
from tests.support.rows import sorted_tuples

TEXTS = st.lists(
    st.text("aZ9 \t\n\x0b\x1c.,_\x00É 中\U0001f600", max_size=12), max_size=6
)
TOKENIZER_CASES = st.sampled_from(
    [
        (CASE_SENSITIVE_TABLE, r"[^\x20\x09-\x0D]+", False),
        (LOWERCASE_TABLE, r"[^\x20\x09-\x0D]+", True),
        (STRIP_PUNCTUATION_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True),
    ]
)


def to_binary_array(texts):
    return pa.array(
        [b"skipped", *(text.encode() for text in texts)], pa.binary()
    ).slice(1)


@given(TEXTS, TOKENIZER_CASES)
def test_tokens_and_spans_match_regex(texts, tokenizer_case):
    translation_table, pattern, lowercase = tokenizer_case
    matches = [
        list(
            re.finditer(pattern, text.encode().lower().decode() if lowercase else text)
        )
        for text in texts
    ]
    tokens = TokenizedTexts.split(to_binary_array(texts), translation_table)

    assert tokens.joined() == [
        " ".join(match[0] for match in text_matches).encode()
        for text_matches in matches
    ]
    spans = tokens.spans(np.arange(len(tokens)), np.arange(len(tokens)) + 1).to_pylist()
    assert spans == [
        [{"start": match.start(), "end": match.end()} for match in text_matches]
        for text_matches in matches
    ]


def test_tokens_split_at_script_boundaries_and_keep_combining_marks():
    tokens, scripts = tokenize_by_script(to_binary_array(["́Café中文 12 Мир", "́"]))
    decoded = [token.decode("utf-32-le") for token in tokens.spelled.to_pylist()]
    assert decoded == ["café", "中文", "мир"]
    assert [list(SCRIPT_RANGES)[script - 1] for script in scripts] == [
        "Latin",
        "Han",
        "Cyrillic",
    ]


def test_chunk_size_is_bounded_unless_single_text_exceeds_limit():
    lengths = [400_000, 400_000, 400_000, 3_000_000, 0, 5]
    batch = pa.record_batch({"text": [b"x" * length for length in lengths]})
    assert [chunk.num_rows for chunk in pieces.iter_chunks([batch])] == [2, 1, 1, 2]


def test_group_is_never_split_across_chunks(spark):
    def count_rows_by_key(chunk):
        keys, counts = np.unique(chunk["key"].to_numpy(), return_counts=True)
        return {"key": keys, "rows": counts}

    df = table(
        spark, "key bigint, text binary", [(i % 20, b"x" * 150_000) for i in range(100)]
    )
    assert sorted_tuples(
        pieces.map_groups(df, "key", count_rows_by_key, "key bigint, rows bigint")
    ) == [(key, 5) for key in range(20)]
