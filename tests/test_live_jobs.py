"""Tests for streaming jobs with out-of-order data, redelivery, multiple batches per run, restarts and crashes."""

from __future__ import annotations

import os
import time
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from gatehouse.operators.swipes import dedupe_swipes, validate_swipes
from gatehouse.operators.traffic import aggregate_traffic_windows
from gatehouse.plans import live
from gatehouse.plans.feed import REJECTED_SWIPES_SQL
from gatehouse.plans.shared_sql import REPLAYED_SWIPES_CTE
from gatehouse.sources.snapshots import write_snapshot
from gatehouse.sources.tables import Tables
from gatehouse.streaming.base import running
from gatehouse.streaming.door_health import SlowDoors
from gatehouse.streaming.in_order import InOrderJob, LiveAccess, OverstayAlerts
from gatehouse.streaming.ingest import CleanFeed, SwipeIngest
from gatehouse.streaming.logins import LoginOutcomes
from gatehouse.streaming.roster import RosterFeed, publish_roster
from tests.support.compare import assert_matches_sql
from tests.support.rows import (
    arrow_table,
    at,
    make_df,
    login,
    collect_as_map,
    records,
    roster,
    swipe,
    sorted_tuples,
    user,
)
from tests.support.workload import failing_commit

NUM_BATCHES = 4
ORDER_SENSITIVE_JOBS = (LiveAccess, OverstayAlerts)


class LandingFolders:
    """Per-table landing directories for input files; each file is read as one micro-batch."""

    def __init__(self, spark, folder: Path):
        self.tables = Tables(spark, str(folder))
        self.folder = folder
        self.numbers = count()

    def deliver(self, name, rows, age_days=0):
        file_index = next(self.numbers)
        path = self.folder / f"{name}.parquet" / f"{file_index}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        staging_path = path.with_name(f"_{path.name}")
        pq.write_table(arrow_table(name, rows), staging_path)
        os.utime(staging_path, (time.time() + file_index - age_days * 86_400,) * 2)
        staging_path.rename(path)

    def stream(self, name):
        return self.tables.stream(name, maxFilesPerTrigger="1")

    def input_for(self, job, name):
        return (
            self.tables.feed(name, maxFilesPerTrigger="1")
            if isinstance(job, InOrderJob)
            else self.stream(name)
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolders(spark, tmp_path / "landing")


@pytest.fixture
def feed(spark, landing):
    """Return a function that delivers swipes, runs a job with a roster of employees A and B, and returns its output."""

    def run_batch(job, *swipes):
        landing.deliver("swipes", list(swipes))
        job.start(
            landing.input_for(job, "swipes"),
            make_df(spark, "employees", roster("A", "B")),
        ).awaitTermination()
        return job.result()

    return run_batch


def split(folder, name, in_broker_order):
    """Split a table's shuffled rows into batches. In broker order, the last batch also includes redelivered rows."""
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    if in_broker_order:
        rows = sorted(rows, key=lambda row: row["queued_at"]) + Random(0).sample(
            rows, 60
        )
    return [
        rows[len(rows) * i // NUM_BATCHES : len(rows) * (i + 1) // NUM_BATCHES]
        for i in range(NUM_BATCHES)
    ]


def with_replayed_swipes(sql):
    return (
        f"WITH {REPLAYED_SWIPES_CTE} FROM (WITH swipes AS (FROM replayed) FROM ({sql}))"
    )


def test_roster_update_releases_new_hire_swipes_once_and_rejects_former_employee(
    spark, landing, target
):
    early_swipes = [
        swipe(1, "LEAVER", "1 08:00", "IN"),
        swipe(2, "HIRE", "1 08:00", "IN"),
        swipe(3, "HIRE", "1 09:00", "?"),
    ]
    later_swipes = [
        swipe(4, "LEAVER", "5 00:00", "IN"),
        swipe(5, "HIRE", "5 08:00", "IN"),
        swipe(6, "HIRE", "2 08:00", "IN"),
    ]
    job = RosterFeed(spark, target)
    publish_roster(make_df(spark, "employees", roster("LEAVER")), target)
    landing.deliver("swipes", early_swipes)
    job.start(landing.stream("swipes")).awaitTermination()
    assert collect_as_map(job.quarantine(), "event_id", "reject_reason") == {
        2: "UNKNOWN_EMPLOYEE",
        3: "BAD_DIRECTION",
    }

    publish_roster(make_df(spark, "employees", roster("HIRE")), target, at("5 00:00"))
    landing.deliver("swipes", later_swipes)
    landing.deliver("swipes", early_swipes + later_swipes)
    with failing_commit("/roster_quarantine/"):
        job.start(landing.stream("swipes")).awaitTermination()
    job.start(landing.stream("swipes")).awaitTermination()
    assert sorted_tuples(job.result(), "event_id", "roster_version", "outcome") == [
        (1, 1, "ACCEPTED"),
        (2, 1, "RELEASED"),
        (5, 2, "ACCEPTED"),
        (6, 1, "RELEASED"),
    ]
    assert collect_as_map(job.quarantine(), "event_id", "reject_reason") == {
        3: "BAD_DIRECTION",
        4: "UNKNOWN_EMPLOYEE",
    }


def test_slow_door_monitor_counts_swipes_that_arrive_days_late(spark, landing, target):
    job = SlowDoors(spark, target)
    for event_id, ts in [(1, "5 08:00"), (2, "5 08:01"), (3, "2 08:00")]:
        landing.deliver(
            "swipes", [swipe(event_id, "A", ts, "IN", latency_ms=100 - event_id)]
        )
    job.start(landing.stream("swipes")).awaitTermination()
    assert sorted_tuples(job.result()) == [
        ("G1", at("2 08:00"), 1, 97),
        ("G1", at("5 08:00"), 2, 99),
    ]


@pytest.mark.parametrize(
    "ordered", ORDER_SENSITIVE_JOBS, ids=lambda job_class: job_class.__name__
)
def test_on_time_swipe_behind_watermark_is_reported_but_late_duplicate_is_not(
    spark, feed, target, ordered
):
    job = ordered(spark, target)
    first_swipe = swipe(1, "B", "1 07:00", "IN")
    out_of_order_swipe = swipe(2, "A", "1 08:00", "IN")
    feed(job, first_swipe, swipe(3, "B", "1 09:00", "OUT"))
    result_df = feed(
        job,
        first_swipe,
        out_of_order_swipe,
        out_of_order_swipe,
        swipe(4, "A", "1 06:00", "IN", queued_at=at("1 09:00")),
    )
    assert sorted_tuples(job.missed_turns()) == [tuple(out_of_order_swipe.values())]
    if ordered is LiveAccess:
        assert collect_as_map(result_df, "event_id", "decision") == {
            1: "GRANTED",
            2: "MISSED_TURN",
            4: "OUT_OF_TIME",
        }


def test_running_jobs_accept_new_hire_and_reject_disabled_account(
    spark, landing, tmp_path, target
):
    reference_tables = Tables(spark, str(tmp_path))

    def publish_then_deliver(day, badges, is_active):
        write_snapshot(
            make_df(spark, "employees", roster(*badges)), f"{tmp_path}/employees"
        )
        write_snapshot(
            make_df(spark, "auth_users", [user(1, "A", is_active=is_active)]),
            f"{tmp_path}/auth_users",
        )
        landing.deliver("swipes", [swipe(day, "NEW", f"{day} 08:00", "IN")])
        landing.deliver("login_log", [login(day, f"{day} 08:00", "A")])

    publish_then_deliver(1, ["A"], is_active=True)
    swipe_job, login_job = (
        job_class(spark, target, every="100 milliseconds")
        for job_class in (CleanFeed, LoginOutcomes)
    )
    with (
        running(
            swipe_job.start(
                landing.stream("swipes"), reference_tables.following("employees")
            )
        ),
        running(
            login_job.start(
                landing.stream("login_log"), reference_tables.following("auth_users")
            )
        ),
    ):
        publish_then_deliver(2, ["A", "NEW"], is_active=False)
    assert (
        sorted_tuples(swipe_job.quarantine(), "event_id"),
        sorted_tuples(swipe_job.result(), "event_id"),
    ) == ([(1,)], [(2,)])
    assert collect_as_map(login_job.result(), "hour_start", "succeeded") == {
        at("1 08:00"): 1,
        at("2 08:00"): 0,
    }


def test_retried_batch_uses_original_roster_version(spark, landing, tmp_path, target):
    job = CleanFeed(spark, target)
    employees = Tables(spark, str(tmp_path)).following("employees")
    write_snapshot(make_df(spark, "employees", roster("A")), f"{tmp_path}/employees")
    landing.deliver("swipes", [swipe(1, "NEW", "1 08:00", "IN")])
    with failing_commit("/live_quarantine/"):
        job.start(landing.stream("swipes"), employees).awaitTermination()
    write_snapshot(make_df(spark, "employees", roster("NEW")), f"{tmp_path}/employees")
    job.start(landing.stream("swipes"), employees).awaitTermination()
    assert (
        sorted_tuples(job.quarantine(), "event_id"),
        sorted_tuples(job.result()),
    ) == ([(1,)], [])


def test_decisions_are_deferred_until_watermark_passes_or_job_is_closed(
    spark, feed, target
):
    job = LiveAccess(spark, target)
    assert feed(
        job, swipe(1, "A", "1 08:00", "IN"), swipe(3, "A", "1 08:06", "IN")
    ).isEmpty()
    feed(
        job,
        swipe(2, "A", "1 08:03", "OUT", queued_at=at("1 08:13")),
        swipe(1, "A", "1 08:00", "IN"),
    )
    decisions_df = feed(
        job,
        swipe(4, "A", "1 12:00", "IN"),
        swipe(5, "A", "1 11:00", "OUT", queued_at=at("1 12:00")),
    )
    assert collect_as_map(decisions_df, "event_id", "decision") == {
        1: "GRANTED",
        2: "GRANTED",
        3: "GRANTED",
        5: "OUT_OF_TIME",
    }

    job.close()
    job.close()
    assert collect_as_map(job.result(), "event_id", "decision")[4] == "DENIED_PASSBACK"
    with pytest.raises(RuntimeError, match="was closed"):
        feed(job, swipe(6, "A", "1 13:00", "OUT"))


def test_crash_between_decision_and_state_commits_loses_no_data(spark, feed, target):
    job = LiveAccess(spark, target)
    with failing_commit("/inside/"):
        feed(job, swipe(1, "A", "1 08:00", "IN"), swipe(2, "A", "1 09:00", "IN"))
    decisions_df = feed(job, swipe(3, "B", "1 10:00", "IN"))
    assert collect_as_map(decisions_df, "event_id", "decision") == {
        1: "GRANTED",
        2: "DENIED_PASSBACK",
    }


def test_overstay_alert_is_emitted_once_without_waiting_for_exit(spark, feed, target):
    job = OverstayAlerts(spark, target)
    assert feed(
        job, swipe(1, "A", "1 08:00", "IN"), swipe(2, "A", "1 20:00", "IN")
    ).isEmpty()
    expected_alerts = [(1, "A", at("1 08:00"), at("2 00:00"))]
    assert sorted_tuples(feed(job, swipe(3, "B", "2 00:11", "IN"))) == expected_alerts
    feed(job, swipe(4, "A", "2 05:00", "OUT"))
    job.close()
    assert sorted_tuples(job.result()) == expected_alerts


def test_file_with_old_modification_time_is_still_ingested(spark, landing, target):
    job = SwipeIngest(spark, target)
    for message_id, age_days in [(1, 0), (2, 30)]:
        landing.deliver(
            "swipe_backlog",
            [{"message_id": message_id, "queued_at": at("1 08:00")}],
            age_days,
        )
        job.start(landing.stream("swipe_backlog")).awaitTermination()
    assert sorted_tuples(job.result(), "message_id", "parsed") == [
        (1, False),
        (2, False),
    ]


def test_restart_without_original_checkpoint_raises(spark, feed, target, tmp_path):
    feed(CleanFeed(spark, target), swipe(1, "A", "1 08:00", "IN"))
    with pytest.raises(RuntimeError, match="has run before"):
        feed(
            CleanFeed(spark, target, checkpoint=str(tmp_path / "elsewhere")),
            swipe(2, "A", "1 09:00", "OUT"),
        )


def test_validation_and_window_aggregation_compose_on_streaming_dataframe(
    spark, awkward_dir, landing, tmp_path
):
    tables = Tables(spark, awkward_dir)
    landing.deliver("swipes", records(dedupe_swipes(tables.swipes)))
    validated_df = validate_swipes(landing.stream("swipes"), tables.employees)
    writer = aggregate_traffic_windows(
        validated_df.where(F.col("reject_reason").isNull())
    ).writeStream.format("memory")
    writer = (
        writer.queryName("windows")
        .outputMode("complete")
        .option("checkpointLocation", f"{tmp_path}/progress")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    sql = f"SELECT window_start, entries, exits FROM ({live.SHIFT_TRAFFIC_SQL})"
    assert_matches_sql(spark.table("windows"), awkward_dir, sql)
