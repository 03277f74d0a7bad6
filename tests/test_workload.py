"""Tests for scan volume, shuffle volume and task skew in large-scale plans, using Spark event log metrics."""

from __future__ import annotations

import pytest
from gatehouse.plans import access
from gatehouse.sources.tables import Tables
from tests.support.workload import collect_stage_metrics

EAGER_SPLIT_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def stages_of(strained, tmp_path):
    """Return a function that builds a DataFrame, fully evaluates it and returns task metrics for each stage."""
    return lambda build_df: collect_stage_metrics(
        strained,
        tmp_path,
        lambda: build_df().write.format("noop").mode("append").save(),
    )


@pytest.mark.parametrize("job", [access.access_decision_job])
def test_swipes_are_scanned_four_times_with_hot_keys_and_non_broadcast_roster(
    strained, stages_of, sample_dir, job
):
    rows_per_stage = [
        sum(task.rows_scanned for task in stage)
        for stage in stages_of(lambda: job(strained, sample_dir))
    ]
    swipe_count = Tables(strained, sample_dir).swipes.count()
    assert sum(row_count // swipe_count for row_count in rows_per_stage) == 4
