"""Tests for the side outputs and idempotency of the batch jobs."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatehouse.functions.clock import timestamp_lit
from gatehouse.jobs import (
    attendance,
    decisions,
    directory,
    logins,
    retention,
    seeding,
    swipe_log,
)
from gatehouse.operators.access import apply_anti_passback, pair_visits
from gatehouse.operators.attendance import daily_attendance
from gatehouse.plans.access import AUDIT_TRAIL_SQL
from gatehouse.plans.attendance import (
    ATTENDANCE_CORRECTIONS_SQL,
    LOCAL_ATTENDANCE_SQL,
    SITE_ZONE,
)
from gatehouse.plans.feed import REJECTED_SWIPES_SQL
from gatehouse.sources.snapshots import read_snapshot, snapshot_path
from gatehouse.sources.tables import Tables
from tests.support.compare import assert_matches_sql
from tests.support.rows import (
    account,
    at,
    collect_as_map,
    sorted_tuples,
    user,
    write_tables,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def published(spark, target):
    return lambda name, version=None: read_snapshot(spark, f"{target}/{name}", version)


def tables_with_output(tables, target):
    return Tables(tables.spark, target, *tables.folders)


def test_decide_access_is_idempotent_and_decides_or_quarantines_every_swipe(
    tables, awkward_dir, target, published
):
    first_run_rows = sorted_tuples(decisions.decide_access(tables, target))
    decisions.decide_access(tables, target)
    assert sorted_tuples(published("decisions")) == first_run_rows
    rejected_count = assert_matches_sql(
        published("swipe_quarantine"), awkward_dir, REJECTED_SWIPES_SQL
    )
    assert len(first_run_rows) + rejected_count == tables.swipes.distinct().count()


def test_scheduled_runs_match_full_run_and_are_idempotent(spark, tables, target):
    schedule = decisions.ScheduledDecisions(spark, target)
    with pytest.raises(ValueError, match="needs the state of run 1"):
        schedule.run(tables, 2, at("9 00:00"), None)
    for run_args in [(1, None, at("9 00:00")), (2, at("9 00:00"), None)] * 2:
        schedule.run(tables, *run_args)
    expected_df = apply_anti_passback(tables.swipes, tables.employees)
    assert collect_as_map(
        schedule.decisions.read(), "event_id", "decision"
    ) == collect_as_map(expected_df, "event_id", "decision")


def test_attendance_report_in_site_time_zone_uses_local_dates_and_preserves_totals(
    tables, awkward_dir, target, published
):
    reports = [
        attendance.report_attendance(tables, target, zone=zone)
        for zone in ("UTC", SITE_ZONE)
    ]
    utc_totals, local_totals = (
        sorted_tuples(report_df.groupBy("unit_id").sum("onsite_us"))
        for report_df in reports
    )
    assert utc_totals == local_totals
    assert_matches_sql(
        published("daily_attendance").drop("unit_id", "open_visits"),
        awkward_dir,
        LOCAL_ATTENDANCE_SQL,
    )


def test_replay_outage_is_idempotent(tables, target, published):
    first_run_df = swipe_log.replay_outage(tables, target)
    rerun_df = swipe_log.replay_outage(tables_with_output(tables, target), target)
    assert sorted_tuples(rerun_df.drop("origin")) == sorted_tuples(
        first_run_df.drop("origin")
    )
    assert sorted_tuples(rerun_df.select("origin").distinct()) == [("stored",)]
    reasons_df = published("backlog_quarantine").select(
        "reject_reason", F.col("event_id").isNull().alias("keyless")
    )
    assert sorted_tuples(reasons_df.distinct()) == [
        ("BAD_PAYLOAD", False),
        ("NULL_KEY", True),
    ]


def test_compacted_log_is_partitioned_by_date_and_readable_as_input(
    spark, tables, target
):
    compacted_df = swipe_log.compact_log(tables, target)
    partition_dirs = {
        path.name
        for path in Path(snapshot_path(spark, f"{target}/swipes")).glob("log_date=*")
    }
    assert partition_dirs == {
        f"log_date={day}" for (day,) in sorted_tuples(compacted_df, "log_date")
    }
    assert sorted_tuples(tables_with_output(tables, target).swipes) == sorted_tuples(
        tables.swipes.distinct()
    )


def test_data_loss_check_detects_missing_or_altered_events(tables):
    complete_df = tables.swipes.withColumn("copies", F.lit(1))
    swipe_log.validate_no_data_loss(tables.swipes, complete_df)
    for corrupted_df in (
        complete_df.where("event_id > 0"),
        complete_df.withColumn("event_id", F.abs("event_id")),
    ):
        with pytest.raises(swipe_log.DataLossError):
            swipe_log.validate_no_data_loss(tables.swipes, corrupted_df)


def test_login_audit_publishes_one_table_without_request_bodies(
    tables, target, published
):
    logins.audit_logins(tables, target)
    assert [path.name for path in Path(target).iterdir()] == ["login_audit"]
    assert "*" not in repr(sorted_tuples(published("login_audit")))


def test_user_edits_quarantine_invalid_changes_and_cascade_deletes(
    spark, tmp_path, target, published
):
    edits = [
        (1, "delete", None),
        (1, "add", account("back")),
        (None, "add", account("x")),
        (2, "merge", account("x")),
    ]
    edits = [*edits, (2, "change", None)]
    source_dir = write_tables(
        tmp_path / "source",
        auth_users=[user(1, "a"), user(2, "b")],
        user_groups=[{"user_id": user_id, "group_name": "X"} for user_id in (1, 2)],
        user_permissions=[
            {"user_id": user_id, "codename": "view"} for user_id in (1, 2)
        ],
        admin_changes=[
            {
                "change_id": change_id,
                "entity": "user",
                "user_id": user_id,
                "op": op,
                "account": record,
            }
            for change_id, (user_id, op, record) in [*enumerate(edits)] * 2
        ],
    )
    for _ in range(2):
        directory.apply_user_edits(Tables(spark, target, source_dir), target)
        assert collect_as_map(published("auth_users"), "id", "username") == {
            1: "back",
            2: "b",
        }
        assert (
            sorted_tuples(published("user_groups")),
            sorted_tuples(published("user_permissions")),
        ) == ([(2, "X")], [(2, "view")])
        reasons = collect_as_map(
            published("change_quarantine"), "change_id", "reject_reason"
        )
        assert reasons == {2: "NULL_USER", 3: "BAD_OP", 4: "NO_ACCOUNT"}


def test_group_edits_publish_tables_consistent_with_report(tables, target, published):
    report_df = directory.apply_group_edits(tables, target)
    grant_counts = collect_as_map(
        report_df.where("outcome <> 'deleted'"), "group_name", "grants"
    )
    groups = collect_as_map(published("auth_groups"), "group_name", "codenames")
    assert {name: len(codenames) for name, codenames in groups.items()} == grant_counts
    removed_count = sum(
        collect_as_map(report_df, "group_name", "links_removed").values()
    )
    assert (
        0
        < removed_count
        == tables.user_groups.count() - published("user_groups").count()
    )


def test_creating_group_removes_stale_memberships_with_same_name(
    spark, tmp_path, target, published
):
    edits = [("x", "add"), ("y", "add"), ("y", "delete"), ("z", "delete")]
    source_dir = write_tables(
        tmp_path / "source",
        user_groups=[{"user_id": 1, "group_name": name} for name in "xyz"],
        admin_changes=[
            {"change_id": change_id, "entity": "group", "group_name": name, "op": op}
            for change_id, (name, op) in enumerate(edits)
        ],
    )
    report_df = directory.apply_group_edits(Tables(spark, source_dir), target)
    assert sorted_tuples(report_df) == [
        ("x", "created", 0, 0, 1),
        ("y", "deleted", 0, 0, 1),
        ("z", "deleted", 0, 0, 0),
    ]
    assert sorted_tuples(published("user_groups")) == [(1, "z")]


def test_incremental_or_repeated_expiry_matches_single_run_and_preserves_later_decisions(
    spark, tables, tmp_path
):
    def expire(source, name, cutoff):
        retention.expire_swipes(source, f"{tmp_path}/{name}", cutoff)
        return Tables(spark, f"{tmp_path}/{name}/retained", *tables.folders)

    def read_outputs(retained_tables):
        return [
            sorted_tuples(spark.read.parquet(retained_tables.path(name)))
            for name in ("swipes", "expired_traffic")
        ]

    cutoff = at("10 00:00")
    single_run, incremental = expire(tables, "once", cutoff), tables
    for step_cutoff in (at("1 12:00"), cutoff, cutoff):
        incremental = expire(incremental, "steps", step_cutoff)
    assert (
        read_outputs(incremental)
        == read_outputs(single_run)
        == read_outputs(single_run := expire(tables, "once", cutoff))
    )
    assert len(list(tmp_path.glob("steps/retained/*/swipes.parquet"))) == 1
    assert sum(event_count for _, _, event_count in read_outputs(single_run)[1]) > 0

    full_df, retained_df = (
        apply_anti_passback(source.swipes, tables.employees)
        for source in (tables, single_run)
    )
    assert sorted_tuples(
        retained_df.where(F.col("ts") >= timestamp_lit(cutoff))
    ) == sorted_tuples(full_df.where(F.col("ts") >= timestamp_lit(cutoff)))
    unexpired_visits_df = pair_visits(tables.swipes, tables.employees).where(
        F.coalesce("out_ts", timestamp_lit(cutoff)) >= timestamp_lit(cutoff)
    )
    assert sorted_tuples(
        pair_visits(single_run.swipes, tables.employees)
    ) == sorted_tuples(unexpired_visits_df)


def test_membership_edits_are_idempotent(tables, target, published):
    directory.apply_membership_edits(tables, target)
    rerun_df = directory.apply_membership_edits(
        tables_with_output(tables, target), target
    )
    assert sorted_tuples(rerun_df.select("outcome").distinct()) == [
        ("kept",),
        ("untouched",),
    ]
    assert sorted_tuples(published("user_groups")) == sorted_tuples(
        published("user_groups", 1)
    )


def test_seeding_is_idempotent(tables, target, published):
    first_run_df = seeding.seed_directory(
        tables, target, at("31 00:00"), create_admins=True
    )
    rerun_df = seeding.seed_directory(
        tables_with_output(tables, target), target, at("31 09:00"), create_admins=True
    )
    assert not first_run_df.where("outcome = 'created'").isEmpty()
    assert rerun_df.where("outcome = 'created'").isEmpty()
    assert (
        published("seed_rejects").count()
        == first_run_df.where("outcome = 'rejected'").count()
    )
    for name in ("auth_groups", "auth_users"):
        assert sorted(map(repr, published(name).collect())) == sorted(
            map(repr, published(name, 1).collect())
        )
    admins_only_df = seeding.seed_admins(tables, target, at("31 00:00"))
    assert sorted_tuples(admins_only_df.drop("outcome")) == sorted_tuples(
        published("auth_users", 1)
    )


def test_seeding_from_json_files(spark, empty_dir, tmp_path, target, published):
    documents_dir = tmp_path / "documents"
    documents_dir.mkdir()
    document = {
        "groups": ["Guards", "Guards", " Guards"],
        "default_superuser": {"username": " keeper\t"},
    }
    # Synthetic files: one valid, one empty, one with invalid UTF-8, and one without a .json extension.
    files = {
        "site 1+é%.json": json.dumps(document).encode(),
        "b.json": b"",
        "c.json": b"\xff{}",
        "notes.txt": b"{}",
    }
    for name, content in files.items():
        (documents_dir / name).write_bytes(content)

    tables = Tables(spark, empty_dir)
    actions_df = seeding.seed_directory(
        tables, target, at("31 00:00"), documents=str(documents_dir)
    )
    assert sorted_tuples(actions_df) == [
        ("b.json", "file", 0, None, "rejected"),
        ("c.json", "file", 0, None, "rejected"),
        ("site 1+é%.json", "group", 0, "Guards", "created"),
        ("site 1+é%.json", "group", 1, "Guards", "exists"),
        ("site 1+é%.json", "group", 2, " Guards", "created"),
    ]
    assert snapshot_path(spark, f"{target}/auth_users") is None

    seeding.seed_directory(
        tables,
        target,
        at("31 00:00"),
        create_admins=True,
        documents=str(documents_dir / "site 1+é%.json"),
    )
    assert sorted_tuples(published("auth_users")) == [
        (1, "keeper", "", "", "", True, True, True, None, at("31 00:00"))
    ]
    with pytest.raises(FileNotFoundError):
        seeding.seed_directory(
            tables, target, at("31 00:00"), documents=str(documents_dir / "absent.json")
        )
