"""Versioned tables: every write publishes a full snapshot, and earlier versions stay readable until they expire.

If two jobs try to write the same version, the one that commits later fails with `commits.CommitConflictError`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatehouse.concurrency import run_concurrently
from gatehouse.sources import commits, files
from gatehouse.sources.partitions import PartitionedTable

_SPLIT_COLUMN = "part"


def write_snapshot(
    rows: DataFrame,
    table: str,
    verify: Callable[[DataFrame], None] | None = None,
    **notes: Any,
) -> DataFrame:
    """Publish `rows` as the next version of `table`, with `notes` as commit metadata, and return the written data.

    `rows` may be derived from the current version. That version stays current if the write is interrupted, or if
    `verify` raises on the written data.
    """
    spark = rows.sparkSession
    version = _next_version(spark, table)
    notes |= {
        "folder": commits.new_attempt_name(table, version),
        "schema": rows.schema.jsonValue(),
    }
    rows.write.parquet(f"{table}/{notes['folder']}")
    written_df = read_version(spark, table, commits.Commit(version, notes))
    if verify:
        verify(written_df)
    commits.publish_next(spark, table, version, **notes)
    return written_df


def write_snapshots(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish several independent tables under `folder` concurrently, and return the written data by table name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_snapshot, rows, f"{folder}/{name}")
        for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))


def write_split(
    rows: DataFrame, folder: str, target_table_col: Column, **columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Publish several tables under `folder` in one pass over `rows`, routing each row by `target_table_col`."""
    spark = rows.sparkSession
    versions = {name: _next_version(spark, f"{folder}/{name}") for name in columns}
    with files.temporary_folder(
        spark, f"{folder}/{next(iter(columns))}"
    ) as staging_dir:
        rows.withColumn(_SPLIT_COLUMN, target_table_col).write.partitionBy(
            _SPLIT_COLUMN
        ).parquet(f"{staging_dir}/split")
        for name, version in versions.items():
            table, staged_path = (
                f"{folder}/{name}",
                f"{staging_dir}/split/{_SPLIT_COLUMN}={name}",
            )
            notes = {
                "folder": commits.new_attempt_name(table, version),
                "schema": rows[columns[name]].schema.jsonValue(),
            }
            files.ensure_folder(spark, staged_path)
            files.move_without_overwrite(
                spark, staged_path, f"{table}/{notes['folder']}"
            )
            commits.publish_next(spark, table, version, **notes)
    return {
        name: read_snapshot(spark, f"{folder}/{name}", version)
        for name, version in versions.items()
    }


def write_bundle(
    bundle_path: str, verify: Callable[..., None], **tables: DataFrame
) -> dict[str, DataFrame]:
    """Atomically publish `tables` as one version of a bundle, and return the written data by table name.

    `verify` receives them as keyword arguments before the commit. A bundle can be used as a source folder of `Tables`.
    """
    spark = next(iter(tables.values())).sparkSession
    version = _next_version(spark, bundle_path)
    folder = commits.new_attempt_name(bundle_path, version)

    def write_table(name: str) -> DataFrame:
        tables[name].write.parquet(path := f"{bundle_path}/{folder}/{name}.parquet")
        return spark.read.schema(tables[name].schema).parquet(path)

    written_dfs = dict(
        zip(
            tables,
            run_concurrently(spark, *[partial(write_table, name) for name in tables]),
            strict=True,
        )
    )
    verify(**written_dfs)
    commits.publish_next(spark, bundle_path, version, folder=folder)
    return written_dfs


def find_version(
    spark: SparkSession, table: str, version: int | None = None
) -> commits.Commit | None:
    """Return the commit for `version` (default: current), or None if it was never published. Versions start at 1."""
    return (
        commits.last(spark, table)
        if version is None
        else commits.find(spark, table, version)
    )


def read_version(spark: SparkSession, table: str, commit: commits.Commit) -> DataFrame:
    """Read `table` as of a commit returned by `find_version`."""
    if (partitioned_table := PartitionedTable(spark, table, *commit)).is_partitioned:
        return partitioned_table.partitions().read()
    schema = StructType.fromJson(commit.notes["schema"])
    return (
        spark.read.schema(schema)
        .parquet(f"{table}/{commit.notes['folder']}")
        .select(*schema.names)
    )


def snapshot_path(
    spark: SparkSession, table: str, version: int | None = None
) -> str | None:
    """Return the data directory of `version` (default: current), or None if it was never published."""
    commit = find_version(spark, table, version)
    if commit and not commit.notes["folder"]:
        raise ValueError(
            f"Version {commit.number} of {table} does not lie in one folder"
        )
    return commit and f"{table}/{commit.notes['folder']}"


def read_snapshot(
    spark: SparkSession, table: str, version: int | None = None
) -> DataFrame:
    """Read a version of `table`, by default the current one."""
    commit = find_version(spark, table, version)
    if commit is None:
        raise FileNotFoundError(
            f"{table} has no published version{'' if version is None else f' {version}'}"
        )
    return read_version(spark, table, commit)


def _next_version(spark: SparkSession, table: str) -> int:
    latest_commit = commits.last(spark, table)
    return latest_commit.number + 1 if latest_commit else 1
