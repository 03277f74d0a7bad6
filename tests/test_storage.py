"""Tests for schema validation, versioned snapshots, incremental tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gatehouse.concurrency import run_concurrently
from gatehouse.functions.clock import DAY
from gatehouse.session import temporary_settings
from gatehouse.sources import commits, files
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.documents import read_seed
from gatehouse.sources.feeds import kafka_to_backlog
from gatehouse.sources.increments import EventLog, KeyedTable
from gatehouse.sources.schemas import SCHEMAS
from gatehouse.sources.scratch import materialize, new_scratch_path, short_lived_scratch
from gatehouse.sources.snapshots import (
    read_snapshot,
    write_bundle,
    write_snapshot,
    write_split,
)
from gatehouse.sources.tables import SchemaMismatch, Tables, read_table
from tests.support.rows import make_df, collect_as_map, roster, sorted_tuples


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("'A' AS employee_id", "unit_id should be bigint but is missing"),
        ("1 AS employee_id, 1L AS unit_id", "employee_id should be string but is int"),
    ],
)
def test_read_table_rejects_schema_mismatch(spark, target, columns, complaint):
    spark.sql(f"SELECT {columns}").write.parquet(target)
    with pytest.raises(SchemaMismatch, match=complaint):
        read_table(spark, target, SCHEMAS["employees"])


def test_extra_columns_and_narrower_integers_are_accepted(spark, target):
    spark.sql(
        "SELECT 7 AS unit_id, 'note' AS remark, 'A' AS employee_id"
    ).write.parquet(target)
    assert sorted_tuples(read_table(spark, target, SCHEMAS["employees"])) == [("A", 7)]


def test_published_table_overrides_source_and_missing_table_raises(
    spark, awkward_dir, target
):
    write_snapshot(make_df(spark, "employees", roster("ONLY")), f"{target}/employees")
    tables = Tables(spark, target, awkward_dir)
    assert sorted_tuples(tables.employees) == [("ONLY", 1)]
    assert not tables.org_units.isEmpty()
    with pytest.raises(FileNotFoundError, match="org_units"):
        Tables(spark, target).path("org_units")


def test_snapshot_is_not_committed_when_write_or_verification_fails(spark, target):
    def fail_verification(_):
        raise ValueError("not good enough")

    write_snapshot(spark.range(1), target)
    with pytest.raises(PySparkException, match="made to fail"):
        write_snapshot(
            spark.range(100).where(
                F.assert_true(F.col("id") < 99, "made to fail").isNull()
            ),
            target,
        )
    with pytest.raises(ValueError, match="not good enough"):
        write_snapshot(spark.range(5), target, verify=fail_verification)
    assert sorted_tuples(read_snapshot(spark, target)) == [(0,)]

    write_snapshot(
        read_snapshot(spark, target).withColumn("id", F.col("id") + 1), target
    )
    assert [
        sorted_tuples(read_snapshot(spark, target, version)) for version in (1, 2, None)
    ] == [[(0,)], [(1,)], [(1,)]]
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, target, 3)


def test_concurrent_write_of_same_version_raises_commit_conflict(spark, target):
    with pytest.raises(commits.CommitConflictError):
        write_snapshot(
            spark.range(5),
            target,
            verify=lambda _: write_snapshot(spark.range(1), target),
        )
    assert sorted_tuples(read_snapshot(spark, target)) == [(0,)]


def test_write_split_publishes_all_tables_including_empty_ones(spark, target):
    df = spark.range(3).withColumn("double", F.col("id") * 2)
    table_name_col = F.when(F.col("id") > 0, "some").otherwise("zero")
    write_split(df, target, table_name_col, some=["double"], zero=["id"], no=["id"])
    actual = [
        sorted_tuples(read_snapshot(spark, f"{target}/{name}"))
        for name in ("some", "zero", "no")
    ]
    assert actual == [[(2,), (4,)], [(0,)], []]


def test_bundle_tables_are_committed_atomically(spark, target):
    def publish(employee_id, verify=lambda **_: None):
        units_df = make_df(
            spark, "org_units", [{"unit_id": 1, "manager_id": employee_id}]
        )
        write_bundle(
            target,
            verify,
            employees=make_df(spark, "employees", roster(employee_id)),
            org_units=units_df,
        )

    publish("A")
    pinned_tables = Tables(spark, target)
    assert sorted_tuples(pinned_tables.employees) == [("A", 1)]
    publish("B")
    with pytest.raises(ZeroDivisionError):
        publish("C", lambda **_: 1 / 0)
    assert sorted_tuples(pinned_tables.org_units, "manager_id") == [("A",)]
    assert sorted_tuples(Tables(spark, target).org_units, "manager_id") == [("B",)]


def test_read_seed_returns_no_rows_for_empty_directory(spark, tmp_path):
    assert read_seed(spark, str(tmp_path)).isEmpty()


def test_read_seed_returns_one_row_per_document_without_python_worker(spark, tmp_path):
    # The third file is deliberately invalid UTF-8.
    contents = {
        "a b+é%20.json": b"{}",
        "empty.json": b"",
        "latin.json": b"\xe9",
        "notes.txt": b"[]",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "old").mkdir()
    (tmp_path / "old/empty.json").write_text("{}")
    documents_df = read_seed(spark, str(tmp_path))
    assert sorted_tuples(documents_df) == [
        ("a b+é%20.json", "{}"),
        ("empty.json", None),
        ("latin.json", None),
    ]
    assert (
        "ExistingRDD"
        not in documents_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted_tuples(read_seed(spark, str(tmp_path / "notes.txt"))) == [
        ("notes.txt", "[]")
    ]


def test_increment_writes_are_idempotent_and_reads_can_exclude_later_batches(
    spark, target
):
    table = EventLog(spark, target, "id bigint")
    assert sorted_tuples(table.read()) == sorted_tuples(table.latest()) == []
    for batch_id, value in [(0, 10), (1, 11), (1, 99), (4, 14)]:
        table.add(spark.range(value, value + 1), batch_id)
    assert sorted_tuples(table.read()) == [(10,), (11,), (14,)]
    assert sorted_tuples(table.latest(before=4)) == [(11,)]


def count_input_folders(df):
    return len({Path(file).parent for file in df.inputFiles()})


def make_daily_rows(spark, *days):
    days_df = spark.range(1).select(F.explode(F.lit(list(days))).alias("id"))
    return days_df.withColumn("ts", F.timestamp_micros(F.col("id") * DAY))


def test_late_row_reads_its_own_day_and_prunes_intervening_days(spark, target):
    log = EventLog(spark, target, "id int, ts timestamp", "ts")
    inserted_ids = []
    for batch_id, days in enumerate(
        [(-5, -3), (2, 3), (10, 12), (12, 14), (-3, -2, 14)]
    ):
        df = make_daily_rows(spark, *days, *days)
        inserted_ids.append(
            sorted_tuples(
                log.add_unseen(df, batch_id, PruningFilter.of(df, "ts"), "id"), "id"
            )
        )
    assert inserted_ids[3:] == [[(14,)], [(-2,)]]
    pruned_df = log.read(within=PruningFilter.of(make_daily_rows(spark, -5, 10), "ts"))
    assert (sorted_tuples(pruned_df, "id"), count_input_folders(pruned_df)) == (
        [(-5,), (10,)],
        2,
    )


def test_pruning_filter_over_many_days_stays_small_and_matches_all_rows(spark):
    df = make_daily_rows(spark, *(day * day for day in range(100)))
    pruning_filter = PruningFilter.of(df, "ts")
    assert (
        len(pruning_filter.parts) < 30
        and df.where(pruning_filter.holds("ts")).count() == 100
    )


def test_pruning_filter_keys_are_pushed_down_to_scan(spark, target, capsys):
    log = EventLog(spark, target, "id bigint, ts timestamp", "ts", bucket_by="id")
    df = log.add(spark.range(5_000).withColumn("ts", F.timestamp_micros(F.lit(0))), 0)
    pruned_df = log.read(within=PruningFilter.of(df.where("id = 7"), "ts", key="id"))
    assert (7,) in sorted_tuples(pruned_df, "id") and pruned_df.count() < 20
    pruned_df.explain("formatted")
    assert "EqualTo(_bucket," in capsys.readouterr().out


@pytest.mark.parametrize("increment_bytes", [1_000, 1 << 29])
def test_per_batch_file_access_stays_bounded_after_hundreds_of_commits(
    spark, monkeypatch, increment_bytes
):
    fake_fs, accessed_paths = {}, []

    def fake_child_names(_, folder):
        children = sorted(
            {
                path.removeprefix(f"{folder}/").split("/")[0]
                for path in fake_fs
                if path.startswith(folder)
            }
        )
        accessed_paths.extend(children)
        return children

    # Mock the file system with a dict and skip data writes so that hundreds of commits run quickly.
    monkeypatch.setattr(
        files, "create", lambda _, path, text: fake_fs.setdefault(path, text) is text
    )
    monkeypatch.setattr(files, "exists", lambda _, path: path in fake_fs)
    monkeypatch.setattr(
        files, "read_text", lambda _, path: accessed_paths.append(path) or fake_fs[path]
    )
    monkeypatch.setattr(files, "size", lambda _, path: increment_bytes)
    monkeypatch.setattr(files, "child_names", fake_child_names)
    log = EventLog(spark, "log", "id int, ts timestamp", "ts")
    df = make_daily_rows(spark, 0)
    log.kept_commits = 600
    monkeypatch.setattr(
        log, "_write", lambda _, batch_id: commits.new_attempt_name("log", batch_id)
    )
    monkeypatch.setattr(
        log, "_scan", lambda folders: accessed_paths.extend(folders) or df
    )
    for batch_id in range(600):
        log.add(df, batch_id, PruningFilter.from_bounds([(batch_id, batch_id)]))

    accessed_paths.clear()
    log.add_unseen(df, 600, PruningFilter.from_bounds([(7, 7), (598, 600)]), "id")
    assert len(accessed_paths) <= 8
    accessed_paths.clear()
    assert log.last_number() == 600 and len(accessed_paths) < 120
    accessed_paths.clear()
    log.read(before=601)
    assert (
        len(accessed_paths) < 20
        if increment_bytes == 1_000
        else len(accessed_paths) > 600
    )


@pytest.mark.parametrize(
    ("clock", "most_merged_bytes"), [(None, 0), ("day", 0), ("day", 1 << 30)]
)
def test_keyed_table_upserts_and_deletes_match_dict_across_compactions(
    spark, target, clock, most_merged_bytes
):
    table = KeyedTable(spark, target, "id int, value int, day date", ["id"], clock)
    rng = Random(2)
    states = {}
    table.fan_in, table.most_merged_bytes, expected = 2, most_merged_bytes, {}
    for batch_id in (0, 1, 2, 3, 107):
        changes = {
            key: rng.choice([batch_id, None, "gone"]) for key in rng.sample(range(8), 4)
        }
        rows = [
            (key, None if value == "gone" else value, value == "gone")
            for key, value in changes.items()
        ]
        changes_df = spark.createDataFrame(rows, "id int, value int, gone boolean")
        table.upsert(
            changes_df.withColumn("day", F.date_from_unix_date("id")),
            batch_id,
            removed=F.col("gone"),
        )
        expected = states[batch_id] = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
    assert {
        batch_id: collect_as_map(table.read(before=batch_id + 1), "id", "value")
        for batch_id in states
    } == states
    assert count_input_folders(table.read()) == (
        1 if clock is None else 2 if most_merged_bytes else 5
    )


def test_scratch_tables_use_checkpoint_dir_and_short_lived_ones_are_deleted(
    spark, tmp_path
):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3), "lasting")
            with short_lived_scratch(spark) as materialize_temp:
                assert materialize_temp(spark.range(2), "brief").count() == 2
    assert materialized_df.count() == 3
    assert [
        folder.name.partition("-")[0] for folder in (tmp_path / "gatehouse").iterdir()
    ] == ["lasting"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "anything")


def test_kafka_records_are_converted_to_backlog_messages(spark):
    records_df = spark.sql(
        """SELECT binary(key) AS key, binary('{}') AS value, partition, offset, timestamp_micros(1) AS timestamp
        FROM VALUES ('7', 0, 1L), ('x', 1, 0L), (NULL, 1, 1L) AS records (key, partition, offset)"""
    )
    messages_df = kafka_to_backlog(records_df)
    assert messages_df.schema.simpleString() == SCHEMAS["swipe_backlog"].simpleString()
    assert collect_as_map(messages_df, "message_id", "event_id") == {
        65_536: 7,
        1: None,
        65_537: None,
    }


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
