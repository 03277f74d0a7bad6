"""Tests that a small micro-batch stays cheap, regardless of how much data a streaming job has accumulated."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
from gatehouse.sources.feeds import FileFeed
from gatehouse.sources.schemas import SCHEMAS
from gatehouse.sources.tables import Tables
from gatehouse.streaming.ingest import SwipeIngest
from gatehouse.streaming.logins import LiveLogins
from tests.support.rows import (
    account,
    arrow_table,
    at,
    login,
    collect_as_map,
    message,
    swipe,
    sorted_tuples,
    user,
)
from tests.support.workload import collect_total_metrics


def deliver(base_dir, file_name, age_days=0, **tables):
    for table_name, rows in tables.items():
        (base_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(table_name, rows),
            path := base_dir / f"{table_name}.parquet" / file_name,
        )
        os.utime(path, (time.time() - age_days * 86_400,) * 2)


def test_late_rename_updates_logins_without_full_scan_of_users(spark, tmp_path, target):
    num_users = 100_000
    tables = Tables(spark, str(tmp_path))
    job = LiveLogins(spark, target)

    def process_available():
        job.start(
            tables.stream("login_log"),
            tables.stream("admin_changes"),
            tables.auth_users,
        ).awaitTermination()

    initial_logins = [
        login(1, "1 08:00", "U7"),
        login(2, "3 08:00", "U7"),
        login(3, "3 08:00", "NEW"),
    ]
    deliver(
        tmp_path,
        "first",
        login_log=initial_logins,
        admin_changes=[],
        auth_users=[user(n, f"U{n}") for n in range(num_users)],
    )
    process_available()
    assert collect_as_map(job.result(), "request_id", "user_id") == {
        1: 7,
        2: 7,
        3: None,
    }

    rename = {
        "change_id": 1,
        "changed_at": at("2 00:00"),
        "entity": "user",
        "op": "change",
        "user_id": 7,
    }
    new_logins = [login(4, "4 08:00", "U50000")]
    deliver(
        tmp_path,
        "second",
        login_log=new_logins,
        admin_changes=[rename | {"account": account("NEW")}],
    )
    metrics = collect_total_metrics(spark, tmp_path, process_available)
    assert collect_as_map(job.result(), "request_id", "user_id") == {
        1: 7,
        2: None,
        3: 7,
        4: 50_000,
    }
    assert metrics.rows_scanned < num_users / 20 and metrics.rows_sent < 200


def test_archiving_keeps_inbox_small_and_old_or_restored_files_are_ingested_once(
    spark, tmp_path, target
):
    inbox = tmp_path / "swipe_backlog.parquet"
    job = SwipeIngest(spark, target)
    feed = FileFeed(
        spark, str(inbox), SCHEMAS["swipe_backlog"], archive=str(tmp_path / "archive")
    )
    deliveries = [
        *((f"day {day}", day, 0) for day in range(2, 6)),
        ("from tape", 1, 400),
        ("day 2 again", 2, 400),
    ]
    for file_name, day, age_days in deliveries:
        deliver(
            tmp_path,
            file_name,
            age_days,
            swipe_backlog=[message(day, swipe(day, "A", f"{day} 08:00", "IN"))],
        )
        job.start(feed).awaitTermination()
        assert len(list(inbox.iterdir())) <= 2
    assert sorted_tuples(job.result(), "message_id") == [(day,) for day in range(1, 6)]
    single_day_df = job.queued_between(at("3 00:00"), at("4 00:00"))
    assert (
        sorted_tuples(single_day_df, "message_id") == [(3,)]
        and len(single_day_df.inputFiles()) == 1
    )
