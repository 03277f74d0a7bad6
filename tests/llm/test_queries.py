"""Tests for the built-in corpus queries on the sample tables, checked against reference SQL or held-out labels."""

from __future__ import annotations

import zlib
from pathlib import Path

import duckdb
import pytest

from gatehouse.llm import queries

SQL_BY_QUERY = {
    queries.passage_dedup: queries.PASSAGE_DEDUP_SQL,
    queries.nearest_vectors: queries.NEAREST_VECTORS_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
}


@pytest.fixture
def ask(spark, sample_dir):
    """Return a function that runs a Spark query, then runs DuckDB SQL over its `result` and the sample tables."""

    def run_query(query, sql, scale_factor="sf0.01"):
        connection = duckdb.connect()
        folder = str(Path(sample_dir).with_name(scale_factor))
        for name in ("documents", "labels", "benchmark", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        connection.register("result", query(spark, folder).toArrow())
        return connection.execute(sql).fetchall()

    return run_query


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(ask, query):
    diff_sql = "(FROM result EXCEPT ALL FROM wanted) UNION ALL (FROM wanted EXCEPT ALL FROM result)"
    assert (
        ask(query, f"WITH wanted AS MATERIALIZED ({SQL_BY_QUERY[query]}) {diff_sql}")
        == []
    )


def test_each_source_is_within_one_percent_of_target(ask):
    sql = "SELECT abs(sum(taken) / max(target) - 1) < 0.0101, max(taken - 3 * size) <= 0 FROM result GROUP BY source"
    assert set(ask(queries.source_mix, sql)) == {(True, True)}


def test_shard_metadata_matches_documents(ask):
    sql = "SELECT text, size, text_crc32, grown_shard IN (shard, 8) FROM documents LEFT JOIN result USING (doc_id)"
    for text, *actual in ask(queries.document_shards, sql):
        assert actual == [len(text.encode()) + 1, zlib.crc32(text.encode()), True]


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(ask):
    sql = "SELECT avg(predicted) FROM result JOIN labels USING (doc_id) WHERE held_out GROUP BY toxic ORDER BY toxic"
    [(false_positive_rate,), (recall,)] = ask(queries.toxicity_scores, sql)
    assert false_positive_rate <= 0.02 and recall >= 0.8


def test_language_accuracy_on_held_out_documents(ask):
    sql = "SELECT avg((lang = lang_pred)::INT) FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert ask(queries.language_labels, sql)[0][0] >= 0.97


def test_detects_exactly_the_licenses_mentioned_in_each_document(ask):
    license_phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    rows = ask(
        queries.license_report,
        "SELECT text, licenses FROM documents LEFT JOIN result USING (doc_id)",
        "sf0.1",
    )
    assert any(licenses for _, licenses in rows)
    assert [licenses for _, licenses in rows] == [
        ",".join(
            license_id
            for license_id in license_phrases
            if license_phrases[license_id] in text
        )
        for text, _ in rows
    ]
