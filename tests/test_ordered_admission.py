"""Tests that jobs relying on broker order return the same rows regardless of micro-batch boundaries."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gatehouse.cli import main
from gatehouse.concurrency import run_concurrently
from gatehouse.plans import live
from gatehouse.sources import feeds
from gatehouse.sources.tables import Tables
from gatehouse.streaming.in_order import InOrderJob, LiveAccess, OverstayAlerts
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import arrow_table, collect_as_map, roster, swipe, sorted_tuples
from tests.support.workload import failing_commit


def write_files(source_dir: Path, employees, *parts):
    """Write a source directory with one swipe file per part, with modification times in the given order."""
    (source_dir / "swipes.parquet").mkdir(parents=True)
    pq.write_table(
        arrow_table("employees", employees), source_dir / "employees.parquet"
    )
    for index, rows in enumerate(parts):
        pq.write_table(
            arrow_table("swipes", rows),
            path := source_dir / "swipes.parquet" / f"part {index}%.parquet",
        )
        os.utime(path, (1e9 + index,) * 2)
    return str(source_dir)


def run_reference_state_machine(swipes, employees):
    """Compute the expected access decisions and overstay alerts by processing swipes sequentially."""
    known_ids = {row["employee_id"] for row in employees}
    max_stay = timedelta(hours=16)
    events = {
        row["event_id"]: row
        for row in swipes
        if row["ts"] and row["direction"] in ("IN", "OUT")
    }
    decisions, open_visits, alerts, latest_ts = {}, {}, set(), None
    for row in sorted(events.values(), key=lambda row: (row["ts"], row["event_id"])):
        event_id = row["event_id"]
        employee_id = row["employee_id"]
        if employee_id not in known_ids:
            continue
        if abs(row["ts"] - row["queued_at"]) > timedelta(minutes=10):
            decisions[event_id] = "OUT_OF_TIME"
            continue
        latest_ts = row["ts"]
        if row["direction"] == "IN":
            decisions[event_id] = (
                "DENIED_PASSBACK" if employee_id in open_visits else "GRANTED"
            )
            open_visits.setdefault(employee_id, row)
        else:
            entry = open_visits.pop(employee_id, None)
            decisions[event_id] = "GRANTED" if entry else "UNMATCHED_EXIT"
            alerts |= (
                {entry["event_id"]}
                if entry and latest_ts > entry["ts"] + max_stay
                else set()
            )
    return decisions, alerts | {
        entry["event_id"]
        for entry in open_visits.values()
        if latest_ts > entry["ts"] + max_stay
    }


def test_unsorted_files_in_small_batches_match_reference_state_machine(
    spark, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables(seed=3)
    batch_counts = Counter()
    original_advance = InOrderJob._advance
    swipes = tables["swipes"]
    employees = tables["employees"]
    source = write_files(tmp_path, employees, *(swipes[part::3] for part in range(3)))
    monkeypatch.setattr(feeds, "BATCH_BYTES", 1_000)
    monkeypatch.setattr(InOrderJob, "least_step_rows", 1)
    monkeypatch.setattr(
        InOrderJob,
        "_advance",
        lambda job, *args: batch_counts.update([type(job)])
        or original_advance(job, *args),
    )

    decisions_df, alerts_df = run_concurrently(
        spark,
        lambda: live.live_access_job(spark, source),
        lambda: live.overstay_alerts_stream(spark, source),
    )
    expected_decisions, expected_alerts = run_reference_state_machine(swipes, employees)
    assert min(batch_counts[LiveAccess], batch_counts[OverstayAlerts]) > 6
    assert collect_as_map(decisions_df, "event_id", "decision") == expected_decisions
    assert (
        sorted_tuples(alerts_df, "in_event_id")
        == sorted((event_id,) for event_id in expected_alerts)
        != []
    )


def test_backlog_is_processed_in_bounded_batches_and_resumes_after_crash(
    spark, tmp_path, target, monkeypatch
):
    swipes = [
        swipe(hour, "A", f"1 {hour:02d}:00", ("IN", "OUT", "IN")[hour % 3])
        for hour in range(18)
    ]
    source = write_files(
        tmp_path / "source", roster("A"), swipes[12:], swipes[6:12], swipes[:6], []
    )
    command = [
        "live",
        "access",
        "--batch-bytes",
        "1",
        "--show",
        "0",
        "--source",
        source,
        "--target",
        target,
    ]
    monkeypatch.setattr(InOrderJob, "least_step_rows", 1)

    job = LiveAccess(spark, target)
    with failing_commit("/inside/_commits/00/00/00/00/01"):
        main(command)
    assert job.result().isEmpty() and sorted_tuples(job.unread_files(), "earliest") == [
        (swipes[0]["queued_at"],)
    ]
    with failing_commit("/inside/_commits/00/00/00/00/03"):
        main(command)
    assert 6 < job.result().count() <= 12
    with pytest.raises(RuntimeError, match="stopped within a micro-batch"):
        job.close()
    main([*command, "--close"])
    assert (
        collect_as_map(job.result(), "event_id", "decision")
        == run_reference_state_machine(swipes, roster("A"))[0]
    )


def test_rejects_file_stream_without_file_feed(spark, awkward_dir, target):
    tables = Tables(spark, awkward_dir)
    with pytest.raises(TypeError, match="FileFeed"):
        LiveAccess(spark, target).start(
            tables.stream("swipes").where("event_id > 0"), tables.employees
        )
