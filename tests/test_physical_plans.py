"""Tests for the physical plans of queries that process the full event log."""

from __future__ import annotations

import re

import pytest

from gatehouse.plans import access, attendance, directory, feed, security, traffic


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_shuffle_columns(plan):
    """Return the input columns of each shuffle (Exchange node) in the plan."""
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_daily_attendance_shuffles_once_with_column_pruning_and_filter_pushdown(
    spark, sample_dir, explain
):
    plan = explain(attendance.daily_attendance(spark, sample_dir))
    assert len(get_shuffle_columns(plan)) == 1
    assert (
        "ReadSchema: struct<event_id:bigint,employee_id:string,ts:timestamp,direction:string>"
        in plan
    )
    assert "In(direction, [IN,OUT])" in plan


def test_swipes_are_shuffled_once_with_hot_keys_and_non_broadcast_roster(
    strained, sample_dir, explain
):
    plan = explain(attendance.daily_attendance(strained, sample_dir))
    assert "SortMergeJoin" in plan
    assert [
        "_slice" in columns
        for columns in get_shuffle_columns(plan)
        if "direction" in columns
    ] == [True]


def test_valid_swipes_are_shuffled_once_with_non_broadcast_roster(
    strained, sample_dir, explain
):
    plan = explain(traffic.gate_traffic_peaks(strained, sample_dir))
    assert (
        len([columns for columns in get_shuffle_columns(plan) if "event_id" in columns])
        == 1
    )


def test_door_latency_partially_deduplicates_before_shuffle_and_prunes_columns(
    spark, sample_dir, explain
):
    plan = explain(feed.door_latency_target(spark, sample_dir))
    assert "row_number(), 1, Partial" in plan
    assert (
        "ReadSchema: struct<event_id:bigint,queued_at:timestamp,latency_ms:int>" in plan
    )


def test_presence_uses_partial_aggregation_and_timestamp_pushdown(
    spark, sample_dir, explain
):
    plan = explain(access.presence_snapshot(spark, sample_dir))
    assert "partial_max" in plan
    assert "LessThanOrEqual(ts," in plan


@pytest.mark.parametrize(
    "query",
    [directory.latest_users, directory.user_page_by_last_login, access.top_violators],
)
def test_limit_queries_use_top_k_instead_of_global_sort(
    spark, sample_dir, explain, query
):
    plan = explain(query(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_login_bodies_are_parsed_in_the_jvm_and_never_shuffled(
    strained, awkward_dir, explain
):
    plan = explain(security.login_spraying_terminals(strained, awkward_dir))
    assert "Python" not in plan
    assert get_shuffle_columns(plan)
    assert not any(
        re.search("body|form", columns) for columns in get_shuffle_columns(plan)
    )


@pytest.mark.parametrize(
    "query",
    [
        directory.effective_permissions,
        attendance.teammate_overlap,
        security.offsite_logins,
    ],
)
def test_joins_avoid_cartesian_products_and_nested_loops(
    strained, awkward_dir, explain, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop", explain(query(strained, awkward_dir))
    )
