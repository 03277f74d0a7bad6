"""Tests for substring deduplication, checked against a brute-force index of all word windows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from gatehouse.llm import pieces, substring_dedup
from gatehouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    collect_checked_records,
    edge_case_rows,
    random_words,
)

ADDED_COLUMNS = ("n_words", "removed_spans")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    first_doc_by_window = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        words = split(text)
        for start in range(len(words) - window + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, text in rows:
        words, removed_positions = split(text), set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window[tuple(words[start : start + window])] < doc_id:
                removed_positions.update(range(start, start + window))
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, window, **options):
    result = collect_checked_records(
        remove_repeated_passages(documents(spark, rows), window, **options),
        *ADDED_COLUMNS,
    )
    actual = [
        (row["doc_id"], row["n_words"], row["n_removed"], split(row["text"]))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)
    return {row["doc_id"]: row for row in result}


def test_removes_only_passages_of_at_least_fifty_words_seen_in_earlier_document(spark):
    passage = random_words("passage", 60)
    rows = [
        (5, " ".join(passage)),
        (7, "éé a\n" + "\t".join(passage[:50]) + "  b\n\nc"),
        (8, " ".join(passage[:49])),
        (9, " ".join(random_words("own", 60) * 3)),
        (10, " ".join(passage).upper()),
        (None, " ".join(passage)),
        (11, " ".join(random_words("long", 250_000)[-3_000:])),
        *edge_case_rows(100),
    ]
    result = assert_matches_brute_force(spark, rows, 50)
    assert [result[doc_id]["n_removed"] for doc_id in (5, 7, 8, 9, 10, 11, 105)] == [
        0,
        50,
        0,
        0,
        0,
        0,
        3_000,
    ]
    assert result[7]["text"] == "éé a\nb\n\nc"
    assert result[7]["removed_spans"] == [
        {"start": 5, "end": 5 + len(" ".join(passage[:50]))}
    ]
    assert result[100]["text"] is None


@pytest.mark.parametrize("minimiser, bucket_rows", [(1, 2), (3, 1_000), (7, 2)])
def test_salting_and_minimiser_length_do_not_change_the_result(
    strained, minimiser, bucket_rows
):
    rng = random.Random(1)
    shared_words = random_words("common", 15)
    texts = [random_words(i, rng.randrange(60), vocabulary=3) for i in range(60)]
    texts += [
        random_words(i, 9) + shared_words[rng.randrange(5) :] + random_words(-i, 9)
        for i in range(1, 60)
    ]
    texts += [["a"] * 3_000, ["a"] * 2_500, ["a", "b"] * 40]
    rows = [(rng.randrange(100), " ".join(words)) for words in texts]
    assert_matches_brute_force(
        strained, rows + rows[:5], 7, minimiser=minimiser, bucket_rows=bucket_rows
    )


def test_shuffle_volume_is_bounded_when_texts_share_only_short_phrases(
    spark, monkeypatch
):
    phrases = [random_words(f"phrase{i}", 40) for i in range(3)]
    shuffled_chars = []
    texts = [
        [word for j in range(3) for word in random_words((i, j), 60) + phrases[j]]
        for i in range(1_000)
    ]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate([*texts, texts[7][30:]])
    ]

    def map_groups_spy(df, *args):
        shuffled_chars.append(df.agg(F.sum(F.length("text"))).first()[0] or 0)
        return pieces.map_groups(df, *args)

    monkeypatch.setattr(substring_dedup, "map_groups", map_groups_spy)
    assert_matches_brute_force(spark, rows, 50)
    assert len(shuffled_chars) > 1 and sum(shuffled_chars) < 1.5 * sum(
        len(text) for _, text in rows
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 50)
