"""Tests that no step of mixing, chat formatting or sharding runs Python on the executors."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from gatehouse.llm import queries
from tests.support.workload import collect_stage_metrics


def chats(spark, folder):
    return queries.compute_chat_digests(queries.read(spark, folder, "conversations"))


@pytest.mark.parametrize(
    ("query", "is_native"),
    [
        (queries.source_mix, True),
        (chats, True),
        (queries.document_shards, True),
        (queries.secret_report, False),
    ],
)
def test_only_non_native_query_plans_contain_python_nodes(
    spark, sample_dir, tmp_path, query, is_native
):
    folder = str(Path(sample_dir).with_name("sf0.001"))
    collect_stage_metrics(
        spark,
        tmp_path,
        lambda: query(spark, folder).write.format("noop").mode("append").save(),
    )
    [event_log] = tmp_path.glob("events-*")
    plan_nodes = re.findall(r'"nodeName":"([^"]*)"', event_log.read_text())
    assert (
        any(re.search("Python|Pandas|Arrow|RDD", node) for node in plan_nodes)
        != is_native
    )
