"""Tests that sharding follows jump consistent hash, moves minimal data on growth, and assigns contiguous slots."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import batched, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gatehouse.llm.sharding import (
    assign_shards,
    jump_hash,
    compute_shard_id,
    write_shards,
)
from gatehouse.session import temporary_settings
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    documents,
    collect_checked_records,
    edge_case_rows,
    table,
)
from tests.support.rows import sorted_tuples


def reference_jump_hash(key, num_buckets):
    bucket, next_bucket = -1, 0
    while next_bucket < num_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(5)
    bucket_counts = (1, 2, 8, 1_000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    shard_columns = [
        jump_hash(F.col("key"), count).alias(f"of_{count}") for count in bucket_counts
    ]
    actual = sorted_tuples(
        table(spark, "key bigint", [(key,) for key in keys]).select(
            "key", *shard_columns
        )
    )
    assert actual == sorted(
        (key, *(reference_jump_hash(key, count) for count in bucket_counts))
        for key in keys
    )


def test_adding_shard_stays_balanced_and_moves_rows_only_to_new_shard(spark):
    pairs = sorted_tuples(
        spark.range(18_000).select(
            compute_shard_id("id", 8).alias("old"),
            compute_shard_id("id", 9).alias("new"),
        )
    )
    assert {new for old, new in pairs if new != old} == {8}
    assert [
        sum(new == shard for _, new in pairs) for shard in range(9)
    ] == pytest.approx([2_000] * 9, rel=0.08)


@pytest.mark.parametrize("key", ["doc_id", "source"])
def test_slots_are_contiguous_from_zero_in_every_shard(strained, key):
    rows = [
        (doc_id, "text", None, "hot" if doc_id % 2 else str(doc_id))
        for doc_id in range(400)
    ] + edge_case_rows(500)
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for row in collect_checked_records(
        assign_shards(documents(strained, rows), 3, key), "shard", "slot"
    ):
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_key[row[key]].add(row["shard"])
    assert sum(map(len, slots_by_shard.values())) == len(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_key.values())


def test_duplicate_documents_are_spread_across_their_shard(spark):
    rows = [(doc_id, "text") for doc_id in range(300)] * 3
    ordered_ids = [
        doc_id
        for _, doc_id in sorted_tuples(
            assign_shards(table(spark, DOCUMENTS_DDL, rows), 1), "slot", "doc_id"
        )
    ]
    assert Counter(ordered_ids) == dict.fromkeys(range(300), 3)
    assert (
        sum(current_id == next_id for current_id, next_id in pairwise(ordered_ids)) < 10
    )


def test_hot_key_is_spread_evenly_and_deterministically(spark):
    rows = [(7, "copy")] * 6_000 + [(None, str(i)) for i in range(6_000)]
    rows += [(doc_id, "text") for doc_id in range(10, 6_010)]

    def collect_assignments(input_rows):
        docs_df = table(spark, DOCUMENTS_DDL, input_rows).withColumn(
            "tags", F.create_map(F.lit("text"), "text")
        )
        return sorted_tuples(assign_shards(docs_df, 1), "slot", "doc_id", "text")

    assignments = collect_assignments(rows)
    assert [row[0] for row in assignments] == list(range(len(rows))) and Counter(
        row[1:] for row in assignments
    ) == Counter(rows)
    for batch in batched(assignments, 3_000):
        id_counts = Counter(row[1] for row in batch)
        assert [id_counts[7], id_counts[None]] == pytest.approx([1_000, 1_000], rel=0.1)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_assignments(rows[::-1]) == assignments


def test_written_shards_read_back_in_slot_order(spark, target):
    docs_df = table(spark, DOCUMENTS_DDL, [(doc_id, "text") for doc_id in range(300)])
    write_shards(assign_shards(docs_df, 2), target, rows_per_file=40)
    written_slots = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        for shard_dir in Path(target).glob("shard=*")
    ]
    assert [len(written_slots), sum(map(len, written_slots))] == [2, 300]
    assert all(slots == list(range(len(slots))) for slots in written_slots)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
