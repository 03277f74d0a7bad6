"""Tests for partition pruning and incremental ingestion on the date-partitioned swipe log."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gatehouse.jobs import decisions
from gatehouse.jobs.swipe_log import compact_log, replay_outage
from gatehouse.jobs.upkeep import LogSnapshot, keep_log
from gatehouse.plans.access import AUDIT_TRAIL_SQL
from gatehouse.plans.feed import REPLAYED_LOG_SQL
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.tables import Tables
from tests.support.compare import assert_matches_sql
from tests.support.rows import (
    arrow_table,
    at,
    message,
    roster,
    swipe,
    sorted_tuples,
    write_tables,
)
from tests.support.workload import corrupt_files, collect_total_metrics

DAYS, PER_DAY, PEOPLE = 10, 16_000, 1_000
LATE_SWIPE = swipe(9 * PER_DAY - 1, "P1", "3 09:00", "IN", queued_at=at("8 23:00"))
RESET_CLOCK_TS = datetime(2000, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def long_source(tmp_path_factory):
    """Write a log with one swipe per day from a badge reader with a reset clock, plus one that arrives five days late."""
    swipes = [
        swipe(
            day * PER_DAY + index,
            f"P{index % PEOPLE}",
            ts,
            "OUT" if index % 3 else "IN",
        )
        | ({} if index else {"ts": RESET_CLOCK_TS})
        for day in range(1, DAYS + 1)
        for index in range(PER_DAY - 2)
        for ts in [at(f"{day} 06:00") + timedelta(seconds=index)]
    ]
    backlog_swipes = [
        swipes[3 * PER_DAY],
        swipe(5 * PER_DAY - 1, "P2", "4 22:00", "IN"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        swipes=[*swipes, LATE_SWIPE],
        swipe_backlog=[
            message(message_id, event)
            for message_id, event in enumerate(backlog_swipes)
        ],
        employees=roster(*(f"P{index}" for index in range(PEOPLE))),
    )


@pytest.fixture(scope="module")
def by_day(spark, long_source, tmp_path_factory):
    """Return tables pinned to the first version of the compacted log."""
    compact_log(
        Tables(spark, long_source), log_dir := str(tmp_path_factory.mktemp("kept"))
    )
    tables = Tables(spark, log_dir, long_source)
    tables.version("swipes")
    return tables


def test_daily_run_reads_only_its_partition_and_those_with_its_late_swipes(
    spark, by_day, tmp_path, target
):
    start = at("3 00:00")
    end = at("4 00:00")
    schedule = decisions.ScheduledDecisions(spark, target)
    input_files = by_day.within(
        "swipes", "ts", PruningFilter.between(start, end)
    ).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {
        "log_date=2025-03-03",
        "log_date=2025-03-08",
    }
    assert (
        collect_total_metrics(
            spark, tmp_path, lambda: schedule.run(by_day, 1, start, end)
        ).rows_scanned
        < 5 * PER_DAY
    )
    decided_ids = sorted_tuples(schedule.decisions.read(), "event_id")
    assert len(decided_ids) == PER_DAY - 2 and (LATE_SWIPE["event_id"],) in decided_ids


def test_small_replay_reads_and_writes_one_partition_of_large_log(
    spark, by_day, long_source, tmp_path
):
    log_dir, results = by_day.folders[0], []
    metrics = collect_total_metrics(
        spark, tmp_path, lambda: results.append(replay_outage(by_day, log_dir))
    )
    assert metrics.rows_scanned < 3 * PER_DAY and metrics.rows_sent < 100
    assert_matches_sql(results[0], long_source, REPLAYED_LOG_SQL)
    assert [
        partition.rows
        for partition in LogSnapshot.open(spark, log_dir).table.partitions().parts
        if partition.version > 1
    ] == [1]
    assert (
        replay_outage(Tables(spark, *by_day.folders), log_dir)
        .where("origin = 'replayed'")
        .isEmpty()
    )


def deliver(inbox, file_name, table_name, rows):
    inbox.mkdir(exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), inbox / file_name)


def test_ingest_without_archive_skips_processed_files_and_unaffected_partitions(
    spark, tmp_path, target
):
    inbox = tmp_path / "inbox"
    deliver(
        inbox,
        "a",
        "swipes",
        [swipe(day, "A", f"{day} 08:00", "IN") for day in range(1, 6)],
    )
    keep_log(spark, str(inbox), target)
    corrupt_files(tmp_path.glob("target/swipes/*/log_date=2025-03-0[234]/*.parquet"))
    deliver(
        inbox,
        "b",
        "swipes",
        [swipe(day, "A", f"{day} 08:00", "IN") for day in (1, 5, 6)],
    )
    assert sorted_tuples(keep_log(spark, str(inbox), target), "name", "added") == [
        ("a", 5),
        ("b", 1),
    ]
    with pytest.raises(ValueError, match="must not lie in the inbox"):
        keep_log(spark, str(inbox), target, f"{inbox}/done")
