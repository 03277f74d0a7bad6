"""Input tables, read with their declared schemas."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from gatehouse.sources import files
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.feeds import FileFeed
from gatehouse.sources.partitions import PartitionedTable
from gatehouse.sources.schemas import SCHEMAS
from gatehouse.sources.snapshots import find_version, snapshot_path


class SchemaMismatch(ValueError):
    """Raised when a stored table is missing a declared column or stores it with an incompatible type."""


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema, raising `SchemaMismatch` rather than filling a column with nulls.

    Extra columns are ignored. Timestamps stored without a time zone are read as UTC, and `int` is widened to `bigint`.
    """
    stored_types = {
        field.name: field.dataType for field in spark.read.parquet(path).schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is "
        + (
            stored_types[field.name].simpleString()
            if field.name in stored_types
            else "missing"
        )
        for field in schema
        if field.name not in stored_types
        or not _is_compatible_type(stored_types[field.name], field.dataType)
    ]
    if mismatches:
        raise SchemaMismatch(f"{path}: {'; '.join(mismatches)}")
    return spark.read.schema(schema).parquet(path).select(*schema.names)


class Tables:
    """A job's input tables as attributes, each loaded and validated against its schema on first access.

    A table resolves to the first of `folders` that contains it, either as `<name>.parquet` or as a versioned table
    `<name>` published by a job. `Tables(spark, target, source)` therefore runs a job on the output of an upstream one.
    A folder may also be a published bundle, in which case all of its tables are read from the same version.
    """

    swipes: DataFrame
    swipe_backlog: DataFrame
    employees: DataFrame
    org_units: DataFrame
    auth_users: DataFrame
    auth_groups: DataFrame
    auth_permissions: DataFrame
    user_groups: DataFrame
    user_permissions: DataFrame
    login_log: DataFrame
    baseline_files: DataFrame
    admin_changes: DataFrame

    def __init__(self, spark: SparkSession, *folders: str) -> None:
        self.spark = spark
        self.folders = [str(folder).rstrip("/") for folder in folders]
        self._versions: dict[str, PartitionedTable] = {}

    def home(self, name: str) -> str:
        """Return the first source folder that contains the table."""
        for folder in self._resolved:
            if files.exists(self.spark, f"{folder}/{name}.parquet") or find_version(
                self.spark, f"{folder}/{name}"
            ):
                return folder
        raise FileNotFoundError(f"No table {name} in {', '.join(self.folders)}")

    def path(self, name: str) -> str:
        """Return the path of the table's Parquet file or directory."""
        table = self.version(name)
        return (
            snapshot_path(self.spark, table.path, table.version)
            if table.version
            else f"{table.path}.parquet"
        )

    def version(self, name: str) -> PartitionedTable:
        """Return the table version that this instance is pinned to. Plain Parquet is version 0."""
        if name not in self._versions:
            path = f"{self.home(name)}/{name}"
            open_table = (
                PartitionedTable
                if files.exists(self.spark, f"{path}.parquet")
                else PartitionedTable.open
            )
            self._versions.setdefault(name, open_table(self.spark, path))
        return self._versions[name]

    def within(
        self, name: str, column: str, pruning_filter: PruningFilter
    ) -> DataFrame:
        """Read rows whose `column` matches `pruning_filter`, skipping partitions that cannot match."""
        schema, table = SCHEMAS[name], self.version(name)
        if table.is_partitioned:
            return (
                table.partitions().within(column, pruning_filter).select(*schema.names)
            )
        return getattr(self, name).where(
            pruning_filter.holds(column, schema[column].dataType)
        )

    def stamp(self, *names: str) -> list[list]:
        """Return a fingerprint that changes whenever one of the tables does, for invalidating derived results."""
        tables = map(self.version, names)
        return [
            [
                table.path,
                table.version or files.stamp(self.spark, f"{table.path}.parquet"),
            ]
            for table in tables
        ]

    def feed(self, name: str, **options: str) -> FileFeed:
        """Return a feed of the table's existing and future files. `options` are passed to Spark's file source."""
        return FileFeed(self.spark, self.path(name), SCHEMAS[name], options)

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read the table's `feed` as a streaming DataFrame."""
        return self.feed(name, **options).stream()

    def following(self, name: str) -> RefreshableTable:
        """Return a lookup table through which a streaming job picks up new versions without a restart."""
        return RefreshableTable(self.spark, tuple(self.folders), name)

    @cached_property
    def _resolved(self) -> list[str]:
        return [snapshot_path(self.spark, folder) or folder for folder in self.folders]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"{name} is not a declared table")
        if self.version(name).is_partitioned:
            df = self.version(name).partitions().read().select(*SCHEMAS[name].names)
        else:
            df = read_table(self.spark, self.path(name), SCHEMAS[name])
        setattr(self, name, df)
        return df


@dataclass(frozen=True)
class RefreshableTable:
    """An input table that may get new versions while a job is running."""

    spark: SparkSession
    folders: tuple[str, ...]
    name: str

    def current_path(self) -> str:
        """Return the path of the table's current version."""
        return Tables(self.spark, *self.folders).path(self.name)

    def read(self, path: str) -> DataFrame:
        """Read the version at a `path` previously returned by `current_path`."""
        return read_table(self.spark, path, SCHEMAS[self.name])


def _is_compatible_type(stored_type: DataType, declared_type: DataType) -> bool:
    actual = re.sub(r"\btimestamp_ntz\b", "timestamp", stored_type.simpleString())
    expected = declared_type.simpleString()
    return actual == expected or (actual, expected) == ("int", "bigint")
