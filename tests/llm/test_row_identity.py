"""Tests that rows with duplicate or null IDs stay distinct and keep their own results, even if their hashes collide."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gatehouse.llm.mixing import mix_sources
from gatehouse.llm.repeats import add_disambiguation_key
from gatehouse.llm.sharding import assign_shards
from gatehouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import DOCUMENTS_DDL, table
from tests.support.rows import collect_as_map, sorted_tuples


@pytest.fixture(scope="module")
def look_alikes(spark):
    """Return a four-word text and a one-word text whose 32-bit hashes collide."""
    word = F.md5(F.col("id").cast("string"))
    longer_df = spark.range(200_000).select(
        F.concat(F.lit("a b c "), word).alias("longer")
    )
    shorter_df = spark.range(200_000).select(word.alias("shorter"))
    return longer_df.join(shorter_df, F.hash("longer") == F.hash("shorter")).first()


def test_every_row_gets_a_unique_key(spark):
    rows = [
        (1, None, "b"),
        (1, "null", "b"),
        (1, "a, b", "c"),
        (1, "a", "b, c"),
        (None,),
        (None,),
        (2, "a"),
    ]
    rows += [(3, "a", "b", 1), (3, "a", "b", 2)]
    docs_df = table(
        spark, "doc_id bigint, text string, source string, seen bigint", rows
    )
    docs_df = docs_df.withColumn("seen", F.timestamp_micros("seen"))
    keyed_rows = sorted_tuples(add_disambiguation_key(docs_df, "variant"))
    assert [row[:-1] for row in keyed_rows] == sorted_tuples(docs_df)
    assert len({(row[0], row[-1]) for row in keyed_rows}) == len(rows)
    assert [row[0] for row in keyed_rows if row[-1] == ""] == [2]


def test_duplicate_id_does_not_reorder_other_rows(spark):
    rows = [(doc_id, "text") for doc_id in range(60)]
    baseline_order, order_with_duplicate = (
        [
            doc_id
            for *_, doc_id in sorted_tuples(
                assign_shards(table(spark, DOCUMENTS_DDL, input_rows), 2),
                "shard",
                "slot",
                "doc_id",
            )
        ]
        for input_rows in (rows, rows + rows[:1])
    )
    assert list(filter(None, baseline_order)) == list(
        filter(None, order_with_duplicate)
    )


def test_mixing_keeps_sizes_separate_on_hash_collision(spark, look_alikes):
    docs_df = table(spark, DOCUMENTS_DDL, [(None, text) for text in look_alikes])
    mixed_df = mix_sources(
        docs_df, table(spark, "source string, weight double", [(None, 1.0)])
    )
    assert collect_as_map(mixed_df, "text", "size") == {
        look_alikes.longer: 4,
        look_alikes.shorter: 1,
    }


def test_removes_passage_only_from_matching_text_on_hash_collision(spark, look_alikes):
    docs_df = table(
        spark, DOCUMENTS_DDL, [(1, "a b c"), *((2, text) for text in look_alikes)]
    )
    deduplicated_df = remove_repeated_passages(docs_df, window=3, minimiser=2)
    assert collect_as_map(deduplicated_df, "n_words", "n_removed") == {3: 0, 4: 3, 1: 0}
