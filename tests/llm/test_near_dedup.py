"""Tests that near-duplicate groups match the connected components of a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gatehouse.llm import minhash, near_dedup, pieces
from gatehouse.llm.near_dedup import NearDedup
from gatehouse.llm.words import LOWERCASE_TABLE, TokenizedTexts
from tests.llm.corpus import (
    documents,
    replace_random_words,
    collect_checked_records,
    edge_case_rows,
    random_words,
)

ADDED_COLUMNS = ("n_shingles", "component_id", "kept")


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 4 * overlap >= 3 * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


def run_near_dedup(spark, rows, **options):
    result = collect_checked_records(
        NearDedup(**options).group(documents(spark, rows)), *ADDED_COLUMNS
    )
    assert len(result) == len(rows)
    return {row["doc_id"]: tuple(row[name] for name in ADDED_COLUMNS) for row in result}


def make_templated_documents(count, values):
    """Build 200-word documents with eight variable fields. Two that match on at least three are near-duplicates."""
    rng = random.Random(count)
    docs = [random_words("letter", 200, 10**9) for _ in range(count)]
    for words in docs:
        words[12::24] = [
            f"field{field}value{rng.randrange(values)}" for field in range(8)
        ]
    return list(enumerate(map(" ".join, docs)))


@pytest.fixture
def seats(monkeypatch):
    """Record the number of rows sent to the comparison tiles in each round."""
    row_counts = []

    def map_groups_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return pieces.map_groups(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "map_groups", map_groups_spy)
    return row_counts


def test_similarity_threshold_is_inclusive_and_grouping_is_transitive(spark):
    base = random_words("base", 104)
    chain = random_words("chain", 400)
    rows = [
        (1, " ".join(base)),
        (2, " ".join(base[:79])),
        (3, "\n".join(base).upper()),
        (4, " ".join(base[26:])),
    ]
    rows += [(5, "A b"), (6, "a  B"), (7, "a b c"), (8, "É"), (9, "é")]
    rows += [
        (50 - step, " ".join(chain[10 * step : 10 * step + 100])) for step in range(30)
    ] + edge_case_rows(100)
    actual = run_near_dedup(spark, rows)
    assert actual.pop(None) == (None, None, True)
    assert actual == brute_force(rows)
    assert [actual[doc_id][1] for doc_id in (2, 3, 4, 6, 7, 9, 50, 101)] == [
        1,
        1,
        4,
        5,
        7,
        9,
        21,
        101,
    ]


def test_block_splitting_preserves_matches_for_large_groups_and_boilerplate(strained):
    rng = random.Random(2)
    base = random_words("base", 150)
    boilerplate = random_words("boilerplate", 80)
    texts = [replace_random_words(base, i, rng.randrange(2, 7)) for i in range(120)]
    texts += [
        replace_random_words(words, f"again{i}", 1)
        for i, words in enumerate(texts[:40])
    ]
    texts += [
        boilerplate + random_words(i, rng.randrange(8, 60)) for i in range(100)
    ] + [texts[0]] * 30
    texts += [words[rng.randrange(45) :] for words in texts[:60]]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    assert run_near_dedup(strained, rows, block_shingles=2_000) == brute_force(rows)


def test_avoids_all_pairs_comparison_for_shared_template_and_similar_groups(
    spark, seats
):
    template = random_words("template", 104)
    prefix = random_words("opening", 170)
    texts = [template + random_words(i, 18 + i % 12, 10**9) for i in range(1_000)]
    texts += [
        [*prefix, *random_words(f"ending{i % 2}", 32), f"page{i}"] for i in range(600)
    ]
    actual = run_near_dedup(spark, list(enumerate(map(" ".join, texts))))
    assert [actual[doc_id][1] for doc_id in range(len(texts))] == [
        *range(1_000),
        *[1_000, 1_001] * 300,
    ]
    assert len(texts) < seats[0] < 10 * len(texts) and seats[1:] == [0]


def test_matches_templated_documents_on_rare_fields(spark):
    rows = make_templated_documents(500, values=25)
    expected = brute_force(rows)
    assert 50 < sum(is_kept for _, _, is_kept in expected.values()) < 450
    assert run_near_dedup(spark, rows, block_shingles=2_000) == expected


@pytest.mark.parametrize("count", [2_000, 8_000])
def test_templated_documents_are_shuffled_about_once_per_field_at_any_scale(
    spark, seats, count
):
    run_near_dedup(spark, make_templated_documents(count, values=100))
    assert seats[0] < 2 * count and seats[1] < 10 * count


def test_keeps_one_row_per_group_and_id(spark):
    text = " ".join(random_words("text", 50))
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (3, "one"),
        (3, "other"),
        (4, None),
        (None, text),
        (None, text),
    ]
    deduplicated = collect_checked_records(NearDedup().keep_one(documents(spark, rows)))
    assert sorted((row["doc_id"] for row in deduplicated), key=str) == [
        1,
        3,
        4,
        None,
        None,
    ]


def test_handles_empty_input(spark):
    assert run_near_dedup(spark, []) == {}


def test_signature_collision_rates_match_independent_minhashes():
    pairs = [
        (random_words(seed, 104, 10**9), random_words(seed, 79, 10**9))
        for seed in range(1_000)
    ]
    words = TokenizedTexts.split(
        pa.array([" ".join(text).encode() for pair in pairs for text in pair]),
        LOWERCASE_TABLE,
    )
    doc_indices, hashes = minhash.hash_shingles(words, 5)
    signatures = minhash.compute_signatures(
        hashes, np.unique(doc_indices, return_index=True)[1], 160
    )
    band_keys = minhash.compute_band_keys(signatures, 40)
    shared_bands = (band_keys[0::2] == band_keys[1::2]).sum(axis=1)

    assert (signatures[:, 0::2] == signatures[:, 1::2]).mean() == pytest.approx(
        0.75, abs=0.005
    )
    assert shared_bands.mean() == pytest.approx(40 * 0.75**4, rel=0.03)
    assert shared_bands.var() == pytest.approx(40 * 0.75**4 * (1 - 0.75**4), rel=0.15)
