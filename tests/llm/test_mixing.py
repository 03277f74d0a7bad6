"""Tests that source mixing meets its targets, stays proportional throughout, and is independent of partitioning."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gatehouse.llm.mixing import mix_sources, expand_mix, assign_cyclic_weights
from gatehouse.session import temporary_settings
from tests.llm.corpus import documents, collect_checked_records, edge_case_rows, table
from tests.support.rows import collect_as_map, records, sorted_tuples

ADDED_COLUMNS = ("size", "target", "taken", "copies")
WEIGHTS_DDL = "source string, weight double"


def make_document(doc_id, num_words, source):
    return doc_id, "w " * num_words, None, source


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "\U0001f600", "～", "b", ""]
    weights_df = assign_cyclic_weights(
        documents(spark, [make_document(1, 1, source) for source in sources]), (5, 2, 1)
    )
    assert collect_as_map(weights_df, "source", "weight") == {
        "": 5,
        "B": 2,
        "b": 1,
        "～": 5,
        "\U0001f600": 2,
        None: 1,
    }


def test_redistributes_share_of_exhausted_source(spark):
    rng = random.Random(4)
    sources = ["hot"] * 800 + ["small"] * 20 + [None] * 200 + ["unweighted"] * 30
    rows = [
        make_document(doc_id, rng.randrange(1, 20), source)
        for doc_id, source in enumerate(sources)
    ]
    source_sizes = sum(
        (Counter({source: len(text) // 2}) for _, text, _, source in rows), Counter()
    )
    docs_df = documents(spark, rows)
    weights_df = table(spark, WEIGHTS_DDL, [("hot", 2.0), ("small", 5.0), (None, 1.0)])
    mixed_df = mix_sources(docs_df, weights_df)
    result = collect_checked_records(mixed_df, *ADDED_COLUMNS)

    remaining_budget = source_sizes.total() - 3 * source_sizes["small"]
    targets = {
        "small": 3 * source_sizes["small"],
        "hot": remaining_budget * 2 / 3,
        None: remaining_budget / 3,
        "unweighted": 0,
    }
    assert {row["source"]: row["target"] for row in result} == pytest.approx(targets)
    assert {row["source"]: row["source_size"] for row in result} == source_sizes
    for source, target in targets.items():
        copies = [row["copies"] for row in result if row["source"] == source]
        assert max(copies) - min(copies) <= 1 and max(copies) <= 3
        assert (
            abs(sum(row["taken"] for row in result if row["source"] == source) - target)
            < 20
        )

    stream = sorted_tuples(
        expand_mix(mixed_df), "mix_offset", "size", "source", "doc_id"
    )
    emitted_words = Counter()
    for offset, size, source, _ in stream:
        assert offset == emitted_words.total()
        emitted_words[source] += size
        assert abs(emitted_words["hot"] / 2 - emitted_words[None]) < 20
    assert source_sizes.total() - 20 < emitted_words.total() <= source_sizes.total()

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_mix_df = mix_sources(docs_df.repartition(5), weights_df)
    assert (
        sorted_tuples(
            expand_mix(repartitioned_mix_df), "mix_offset", "size", "source", "doc_id"
        )
        == stream
    )


def test_long_documents_do_not_block_targets_and_mix_matches_weighted_fair_queue(spark):
    rng = random.Random(9)
    weights = {"giant": 1.0, "uneven": 2.0, "few": 0.02}
    sizes = [
        ("giant", 250_000),
        *[("giant", 50)] * 2_000,
        *(("few", 9_000) for _ in range(2)),
    ]
    sizes += [("uneven", int(20 * 1_000 ** rng.random())) for _ in range(60)]
    docs_df = documents(
        spark,
        [
            make_document(doc_id, size, source)
            for doc_id, (source, size) in enumerate(sizes)
        ],
    )
    mixed_df = mix_sources(docs_df, table(spark, WEIGHTS_DDL, weights.items()))
    shuffle_keys = F.array(
        *[
            F.xxhash64(F.lit(0), F.lit(epoch).cast("bigint"), "doc_id", F.lit(""))
            for epoch in range(3)
        ]
    )
    rows = records(
        mixed_df.select(
            "doc_id",
            "source",
            "size",
            "target",
            "mix_offsets",
            shuffle_keys.alias("draws"),
        )
    )

    queue, queued_words = [], Counter()
    for _, shuffle_key, row in sorted(
        (epoch, row["draws"][epoch], row) for row in rows for epoch in range(3)
    ):
        source, size, target = row["source"], row["size"], row["target"]
        if queued_words[source] < int(target) and (
            size <= target / 100 or queued_words[source] + size <= target
        ):
            queued_words[source] += size
            queue.append(
                (
                    queued_words[source] / weights[source],
                    shuffle_key,
                    row["doc_id"],
                    size,
                )
            )
    expected_offsets = {row["doc_id"]: [] for row in rows}
    offset = 0
    for _, _, doc_id, size in sorted(queue):
        expected_offsets[doc_id] += (
            [offset] if offset + size <= sum(size for _, size in sizes) else []
        )
        offset += size
    assert {row["doc_id"]: row["mix_offsets"] for row in rows} == expected_offsets

    fill_ratios = dict(
        sorted_tuples(mixed_df.groupBy("source").agg(F.sum("taken") / F.max("target")))
    )
    assert fill_ratios == pytest.approx({"giant": 1, "uneven": 1, "few": 0}, abs=0.01)


def test_single_source_includes_each_nonempty_edge_case_row_once(spark):
    docs_df = documents(spark, edge_case_rows(0))
    result = collect_checked_records(
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (5,))), *ADDED_COLUMNS
    )
    expected = [(0, 0)] * 4 + [(2, 1)] * 2 + [(3, 1)] * 2 + [(250_000, 1)]
    assert sorted((row["size"], row["copies"]) for row in result) == expected


def test_source_with_duplicate_rows_meets_target(spark):
    rows = [make_document(1, 2, "copies")] * 5_000 + [
        make_document(doc_id, 2, "varied") for doc_id in range(10, 5_010)
    ]
    mixed_df = mix_sources(
        documents(spark, rows),
        table(spark, WEIGHTS_DDL, [("copies", 1.0), ("varied", 3.0)]),
    )
    stream = sorted_tuples(expand_mix(mixed_df), "mix_offset", "source")
    assert Counter(source for _, source in stream) == {"copies": 2_500, "varied": 7_500}
    assert [offset for offset, _ in stream] == list(range(0, 20_000, 2))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    mixed_df = mix_sources(
        documents(spark, rows), table(spark, WEIGHTS_DDL, [(None, 1.0)])
    )
    assert sorted_tuples(mixed_df, "target", "taken") == [(0.0, 0)] * len(rows)
