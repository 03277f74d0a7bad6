"""Jobs that combine door events, logins and admin edits into one activity table and run audits against it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gatehouse.functions.clock import DAY
from gatehouse.operators.activity import (
    RECORD_COLUMNS,
    build_activity_records,
    build_deletion_cases,
)
from gatehouse.operators.logins import parse_logins
from gatehouse.sources.person_records import NUM_BUCKETS, PersonRecords
from gatehouse.sources.scratch import short_lived_scratch
from gatehouse.sources.snapshots import write_snapshot
from gatehouse.sources.tables import Tables


def store_activity(
    tables: Tables, target: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Publish `activity`: door events, login attempts and admin edits for every account, with sequence numbers."""
    logins = parse_logins(tables.login_log)
    with short_lived_scratch(tables.spark) as materialize_temp:
        inputs = (tables.swipes, tables.employees, logins, tables.admin_changes)
        records = build_activity_records(tables.auth_users, *inputs, materialize_temp)
        return PersonRecords.publish(records, f"{target}/activity", buckets).request()


def activity_of(
    spark: SparkSession,
    target: str,
    employee_id: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read stored activity with `ts` in [`start`, `end`), optionally for one employee, without scanning the raw logs."""
    return _load_person_records(spark, target).request(employee_id, start, end)


def audit_leavers(tables: Tables, target: str, margin: int = 7 * DAY) -> DataFrame:
    """Publish `leaver_audit`: each deleted account's stored activity in the week before and after the deletion.

    A record appears once per matching case and keeps its sequence number and decision from the full history.
    """
    cases = build_deletion_cases(tables.auth_users, tables.admin_changes, margin)
    with short_lived_scratch(tables.spark) as materialize_temp:
        case_records = _load_person_records(tables.spark, target).answer(
            materialize_temp(cases, "cases"), same=["user_id"]
        )
        audit_df = case_records.select(
            "case_id", "employee_id", "seq_no", *RECORD_COLUMNS
        )
        return write_snapshot(audit_df, f"{target}/leaver_audit")


def _load_person_records(spark: SparkSession, target: str) -> PersonRecords:
    if records := PersonRecords.find(spark, f"{target}/activity"):
        return records
    raise FileNotFoundError(f"{target} has no stored activity yet")
