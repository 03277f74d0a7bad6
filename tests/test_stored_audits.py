"""Tests that audits over stored records prune partitions and match the results from the raw logs."""

from __future__ import annotations

import zlib

import pyarrow.parquet as pq
import pytest

from gatehouse.jobs import activity, decisions
from gatehouse.plans.access import AUDIT_TRAIL_SQL
from gatehouse.plans.security import ACTIVITY_RECORDS_SQL, LEAVER_RECORDS_SQL
from gatehouse.sources.tables import Tables
from tests.support.compare import assert_matches_sql
from tests.support.rows import at, write_tables
from tests.support.workload import corrupt_files


def corrupt_other_partitions(table_dir, week, employee_id, num_buckets):
    intact_partition = (
        f"week={week}/bucket={zlib.crc32(employee_id.encode()) % num_buckets}/"
    )
    corrupt_files(
        file
        for file in table_dir.rglob("*.parquet")
        if intact_partition not in str(file)
    )


def test_stored_activity_queries_skip_raw_logs_and_unrelated_partitions(
    spark, awkward_dir, tmp_path
):
    target = str(tmp_path / "target")
    with pytest.raises(FileNotFoundError, match="no stored activity"):
        activity.activity_of(spark, target)
    stored_df = activity.store_activity(Tables(spark, awkward_dir), target, buckets=3)
    assert assert_matches_sql(stored_df, awkward_dir, ACTIVITY_RECORDS_SQL) > 0

    required_tables = ("auth_users", "admin_changes")
    rows_by_table = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in required_tables
    }
    audit_df = activity.audit_leavers(
        Tables(spark, write_tables(tmp_path / "without logs", **rows_by_table)), target
    )
    assert assert_matches_sql(audit_df, awkward_dir, LEAVER_RECORDS_SQL) > 0

    corrupt_other_partitions(tmp_path / "target/activity", "2025-03-03", "E02", 3)
    start, end = at("3 00:00"), at("10 00:00")
    sql = f"FROM ({ACTIVITY_RECORDS_SQL}) WHERE employee_id = 'E02' AND ts >= '{start}' AND ts < '{end}'"
    assert (
        assert_matches_sql(
            activity.activity_of(spark, target, "E02", start, end), awkward_dir, sql
        )
        > 0
    )
