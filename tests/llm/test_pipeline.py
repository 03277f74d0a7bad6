"""Tests that each pipeline stage affects only the documents it targets. All texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gatehouse.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    documents,
    replace_random_words,
    collect_checked_records,
    edge_case_rows,
    random_words,
    table,
)
from tests.support.rows import sorted_tuples

QUESTION = random_words("question", 20)
CLEAN_DOCS = {doc_id: random_words(doc_id, 60) for doc_id in range(100)}
TOXIC_DOCS = {
    doc_id: [*random_words(doc_id, 60), "snarf", "blorg"] for doc_id in range(100, 130)
}
DUPLICATE_DOCS = {
    130: CLEAN_DOCS[3],
    131: replace_random_words(CLEAN_DOCS[4], "copy", 1),
}
CONTAMINATED_DOCS = {132: random_words(132, 60) + QUESTION[5:15]}
ROWS = [
    (doc_id, " ".join(words), None, f"s{doc_id % 3}")
    for doc_id, words in (
        CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    ).items()
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(20, 125)]
    table(spark, DOCUMENTS_DDL, ROWS).write.parquet(f"{folder}/documents.parquet")
    table(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(
        spark, "item_id bigint, text string", [(1, " ".join(QUESTION))]
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_shards_contain_weighted_mix_of_clean_documents(
    spark, corpus_dir, target, monkeypatch
):
    monkeypatch.setattr("sys.argv", ["corpus_pipeline", corpus_dir, target])
    corpus_pipeline.main()
    rows = sorted_tuples(
        spark.read.parquet(target), "shard", "slot", "doc_id", "source"
    )
    assert {doc_id for _, _, doc_id, _ in rows} <= set(CLEAN_DOCS)
    assert Counter(row[3] for row in rows) == pytest.approx(
        {"s0": 62.5, "s1": 25, "s2": 12.5}, abs=1
    )
    shard_sizes = Counter(row[0] for row in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]


def test_each_stage_drops_only_targeted_documents_and_preserves_columns(
    spark, corpus_dir
):
    unorderable_columns = {
        "meta": F.parse_json(F.lit('{"a": [1]}')),
        "tags": F.create_map(F.lit("a"), "doc_id"),
    }
    docs_df = documents(spark, ROWS + edge_case_rows(200)).withColumns(
        unorderable_columns
    )
    dropped_ids = {}
    counts_before = Counter(row[0] for row in ROWS + edge_case_rows(200))
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.columns == input_columns or name == "sharding"
        rows = collect_checked_records(
            docs_df.withColumn("meta", F.to_json("meta")),
            *(["shard", "slot"] if name == "sharding" else []),
        )
        assert all(
            row["meta"] == '{"a":[1]}' and row["tags"] == [("a", row["doc_id"])]
            for row in rows
        )
        counts_after = Counter(row["doc_id"] for row in rows)
        dropped_ids[name], counts_before = (
            set(counts_before - counts_after),
            counts_after,
        )
    del dropped_ids["mixing"]
    assert not dropped_ids.pop("sharding")
    assert dropped_ids == {
        "toxicity": {*TOXIC_DOCS},
        "near_dedup": {*DUPLICATE_DOCS, 203},
        "decontamination": {*CONTAMINATED_DOCS},
    }


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input(spark, corpus_dir, stage):
    assert stage(spark, table(spark, DOCUMENTS_DDL, []), corpus_dir).isEmpty()
