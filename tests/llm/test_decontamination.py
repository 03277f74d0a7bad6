"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatehouse.llm.automaton import UNKNOWN, AhoCorasickAutomaton
from gatehouse.llm.decontamination import find_benchmark_passages
from tests.llm.corpus import (
    documents,
    collect_checked_records,
    edge_case_rows,
    random_words,
    table,
)
from tests.support.rows import sorted_tuples
from tests.support.workload import collect_total_metrics

ADDED_COLUMNS = ("n_words", "n_hit", "item_ids", "hit_spans", "contaminated")
BENCHMARK_DDL = "item_id bigint, text string"


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(text, items, window):
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        length = min(window, len(split(item)))
        patterns = [
            split(item)[start : start + length]
            for start in range(len(split(item)) - length + 1)
            if length
        ]
        for start in (
            i for i in range(len(words)) if words[i : i + length] in patterns
        ):
            hit_positions.update(range(start, start + length))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("automaton_bytes", [10**6, 150])
def test_hits_match_brute_force_regardless_of_automaton_size(spark, automaton_bytes):
    rng = random.Random(3)
    items = [(i, " ".join(random_words(i, rng.randrange(3, 12), 5))) for i in range(14)]
    items += [
        items[0],
        (2, "W1-w2, w3!"),
        (None, "w4 w4 w4"),
        (20, None),
        (21, "?!"),
        (22, "42"),
    ]
    rows = [
        (i, rng.choice([" ", ", ", "\n"]).join(random_words(-i, i, 5)))
        for i in range(60)
    ]
    docs_df = documents(spark, rows + edge_case_rows(100))
    benchmark_df = table(spark, BENCHMARK_DDL, items)

    result = collect_checked_records(
        find_benchmark_passages(
            docs_df, benchmark_df, window=4, automaton_bytes=automaton_bytes
        ),
        *ADDED_COLUMNS,
    )
    assert len(result) == len(rows + edge_case_rows(100))
    for row in result:
        actual = row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]
        assert actual == brute_force(row["text"], items, 4)


def test_spans_index_original_text_and_respect_word_and_document_boundaries(spark):
    # Synthetic benchmark question and answer.
    benchmark_df = table(
        spark,
        "item_id string, question string, answer string",
        [("q1", "Who built it?", "Zoë Q")],
    )
    rows = [
        (1, "\U0001f600 WHO -- built\nit? ... Zoë, q."),
        (2, "who built"),
        (3, "it"),
        (4, "who built items"),
    ]
    result_df = find_benchmark_passages(
        documents(spark, rows).coalesce(1), benchmark_df, ["question", "answer"]
    )
    excerpts = {
        row["doc_id"]: [
            row["text"][span["start"] : span["end"]] for span in row["hit_spans"]
        ]
        for row in collect_checked_records(result_df, *ADDED_COLUMNS)
    }
    assert excerpts == {1: ["WHO -- built\nit? ... Zoë, q"], 2: [], 3: [], 4: []}


def test_distinguishes_items_that_differ_by_one_word(spark):
    items = [(i, f"w{i} end") for i in range(1_000)] + [
        (-1, " ".join(random_words("others", 3_000)))
    ]
    docs_df = documents(spark, [(i, f"w{i} end") for i in range(0, 5_000, 7)])
    for row in collect_checked_records(
        find_benchmark_passages(docs_df, table(spark, BENCHMARK_DDL, items)),
        *ADDED_COLUMNS,
    ):
        assert row["item_ids"] == [str(row["doc_id"])] * (row["doc_id"] < 1_000)


def test_empty_inputs_produce_no_hits(spark):
    [row] = collect_checked_records(
        find_benchmark_passages(
            documents(spark, [(1, "a b")]), table(spark, BENCHMARK_DDL, [])
        ),
        *ADDED_COLUMNS,
    )
    assert (row["n_words"], row["item_ids"], row["contaminated"]) == (2, [], False)
    assert find_benchmark_passages(
        documents(spark, []), table(spark, BENCHMARK_DDL, [(1, "a")])
    ).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=12),
    st.randoms(),
    st.integers(0, 200),
)
def test_automaton_reports_all_pattern_occurrences(patterns, rng, length):
    tokens = random.Random(rng.random()).choices([UNKNOWN, *[0, 1, 2] * 5], k=length)
    lengths = np.array([*map(len, patterns)], np.int64)
    automaton, end_states = AhoCorasickAutomaton.build(
        np.array(sum(patterns, []), np.int32), np.cumsum(lengths) - lengths, lengths
    )
    actual = [
        pair
        for batch in automaton.matches(np.array(tokens, np.int64))
        for pair in zip(*batch, strict=True)
    ]
    expected = {
        (start + len(pattern) - 1, state)
        for pattern, state in zip(patterns, end_states, strict=True)
        for start in range(length)
        if tokens[start : start + len(pattern)] == pattern
    }
    assert sorted(actual) == sorted(expected)


def test_scans_corpus_once_for_large_benchmark(spark, tmp_path):
    items = [(i, " ".join(random_words(i, 200))) for i in range(6_000)]
    assert sum(len(text) for _, text in items) > 6_500_000
    rows = [
        (i, " ".join(random_words(i, 40)[30 + i % 2 :])) for i in range(0, 6_000, 3)
    ]
    documents(spark, rows).write.parquet(corpus_path := str(tmp_path / "corpus"))
    docs_df = spark.read.parquet(corpus_path)
    benchmark_df = table(spark, BENCHMARK_DDL, items)
    actual = []

    def collect_hits():
        actual.extend(
            sorted_tuples(
                find_benchmark_passages(docs_df, benchmark_df), "doc_id", "item_ids"
            )
        )

    metrics = collect_total_metrics(spark, tmp_path, collect_hits)
    assert actual == [
        (doc_id, [] if doc_id % 2 else [str(doc_id)]) for doc_id, _ in rows
    ]
    assert metrics.rows_scanned == len(rows)
