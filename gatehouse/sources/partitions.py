"""Versioned tables that are updated one partition at a time.

Each version lists its partition directories (segments), most of which are shared with the previous version. Adding or
replacing a day therefore writes only that day. The manifest also stores min/max ranges of selected columns per segment,
so a read can prune segments on a non-partition column without listing or opening them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from gatehouse.functions.clock import DAY
from gatehouse.functions.rows import create_empty_df
from gatehouse.sources import commits, files
from gatehouse.sources.covers import PruningFilter, to_span_value

# The partition set that readers of a table see. Its other sets, such as a quarantine, are committed together with it.
MAIN_DATASET = "rows"

_ROWS_PER_PAGE = 2_000
_SIZE_TIER_FACTOR = 4


class WriteLayout(NamedTuple):
    """Partitioning, clustering and statistics settings for a write.

    Data is partitioned by the `by` columns, which must be non-null dates or integers. Within a partition, every file
    and page holds a narrow range of the `clustered` columns, which enables Parquet data skipping. Min/max ranges of the
    `ranged` columns, which must be timestamps, dates or bigints, are recorded for each segment.
    """

    by: Sequence[str]
    clustered: Sequence[str] = ()
    ranged: Sequence[str] = ()


class PartitionSegment(NamedTuple):
    """The directory that a single write created for a single partition."""

    folder: str
    rows: int
    ranges: dict[str, list[list[int]]]

    @property
    def key(self) -> tuple[str, ...]:
        """The partition column values, as strings."""
        return tuple(level.partition("=")[2] for level in self.folder.split("/")[1:])

    @property
    def version(self) -> int:
        """The table version that the segment was written for."""
        return commits.number_in(self.folder.partition("/")[0])


@dataclass(frozen=True)
class PartitionSet:
    """Segments of a table that share a `schema`. Added data is not visible until the table publishes it."""

    table: PartitionedTable
    schema: StructType
    parts: tuple[PartitionSegment, ...] = ()

    @property
    def rows(self) -> int:
        """The total row count."""
        return sum(segment.rows for segment in self.parts)

    def read(self) -> DataFrame:
        """Read all rows in a single scan that supports partition pruning."""
        spark, path = self.table.spark, self.table.path
        if not self.parts:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", path)
        return reader.parquet(
            *[f"{path}/{segment.folder}" for segment in self.parts]
        ).select(*self.schema.names)

    def within(self, column: str, pruning_filter: PruningFilter) -> DataFrame:
        """Read rows whose `column` is in the ranges of `pruning_filter`, skipping segments that cannot match."""
        range_filter = PruningFilter.from_bounds(pruning_filter.bounds)

        def may_match(segment: PartitionSegment) -> bool:
            return column not in segment.ranges or range_filter.overlaps(
                PruningFilter.from_bounds(segment.ranges[column])
            )

        return (
            self.only(may_match)
            .read()
            .where(range_filter.holds(column, self.schema[column].dataType))
        )

    def only(self, predicate: Callable[[PartitionSegment], bool]) -> PartitionSet:
        """Return the subset of segments that satisfy `predicate`."""
        return replace(self, parts=tuple(filter(predicate, self.parts)))

    def plus(
        self,
        df: DataFrame,
        layout: WriteLayout,
        thin_out: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
    ) -> PartitionSet:
        """Write `df` as new segments and return this set with them appended. Columns missing from `df` read as null.

        `thin_out` receives the repartitioned DataFrame and the columns it was repartitioned by, and returns the rows to
        write. This lets it reuse the write's shuffle.
        """
        write_dir = commits.new_attempt_name(
            self.table.path, self.table.version + 1, prefix="write="
        )
        df = df.select(*[name for name in self.schema.names if name in df.columns])
        shuffle_cols = [*layout.by, *layout.clustered]
        # Both shuffles produce few files for a small partition while still spreading a huge one over many tasks.
        df = (
            df.repartitionByRange(*shuffle_cols)
            if layout.clustered
            else df.hint("rebalance", *shuffle_cols)
        )
        df = thin_out(df, shuffle_cols) if thin_out else df
        if layout.clustered:
            writer = df.sortWithinPartitions(*shuffle_cols).write.option(
                "parquet.page.row.count.limit", _ROWS_PER_PAGE
            )
        else:
            writer = df.write
        writer.partitionBy(*layout.by).parquet(f"{self.table.path}/{write_dir}")
        new_segments = self._described(write_dir, layout)
        if not new_segments:
            files.delete_owned_path(self.table.spark, f"{self.table.path}/{write_dir}")
            commits.get_owned_writes(self.table.path).names.discard(write_dir)
        return replace(self, parts=(*self.parts, *new_segments))

    def merged(self, layout: WriteLayout) -> PartitionSet:
        """Compact the small segments of each partition into one and return the resulting set.

        Compaction is size-tiered: a segment is left alone if it is several times larger than all smaller ones combined.
        This keeps the segment count low, and a few late rows never trigger the rewrite of a large segment.
        """
        segments_by_key = defaultdict(list)
        dirs_to_compact = set()
        for segment in sorted(self.parts, key=lambda segment: -segment.rows):
            segments_by_key[segment.key].append(segment)
        for segments in segments_by_key.values():
            while segments and segments[0].rows > _SIZE_TIER_FACTOR * sum(
                segment.rows for segment in segments[1:]
            ):
                del segments[0]
            dirs_to_compact.update(segment.folder for segment in segments)
        if not dirs_to_compact:
            return self
        to_compact_df = self.only(
            lambda segment: segment.folder in dirs_to_compact
        ).read()
        return self.only(lambda segment: segment.folder not in dirs_to_compact).plus(
            to_compact_df, layout
        )

    def _described(self, write_dir: str, layout: WriteLayout) -> list[PartitionSegment]:
        """Compute the segment metadata of one write. Collects a row for each day that a segment's timestamps fall on."""
        written_df = self.table.spark.read.schema(self.schema).parquet(
            f"{self.table.path}/{write_dir}"
        )
        data_types = {name: self.schema[name].dataType for name in layout.ranged}
        numeric_cols = {
            name: to_span_value(name, dtype) for name, dtype in data_types.items()
        }
        min_max_aggs = [
            F.array(F.min(value), F.max(value)).alias(f"_{name}")
            for name, value in numeric_cols.items()
        ]
        grouped = written_df.groupBy(
            *layout.by,
            *[
                _range_bin(numeric_cols[name], dtype)
                for name, dtype in data_types.items()
            ],
        )
        path_levels = [
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in layout.by
        ]
        stats_df = grouped.agg(F.count("*").alias("_rows"), *min_max_aggs).withColumn(
            "_folder", F.concat_ws("/", *path_levels)
        )

        stats_by_dir = defaultdict(list)
        for row in stats_df.select(
            "_folder", "_rows", *[f"_{name}" for name in data_types]
        ).collect():
            stats_by_dir[f"{write_dir}/{row['_folder']}"].append(row)

        def get_ranges(stats: list, name: str) -> list[list[int]]:
            return PruningFilter.from_bounds(
                {tuple(row[f"_{name}"]) for row in stats} - {(None, None)}
            ).bounds

        return [
            PartitionSegment(
                folder,
                sum(row["_rows"] for row in stats),
                {name: get_ranges(stats, name) for name in data_types},
            )
            for folder, stats in sorted(stats_by_dir.items())
        ]


@dataclass(frozen=True)
class PartitionedTable:
    """A single `version` of the table at `path`, with its commit metadata in `notes`. Version 0 is empty."""

    spark: SparkSession
    path: str
    version: int = 0
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PartitionedTable:
        """Open the current version of the table."""
        return cls(spark, path, *(commits.last(spark, path) or ()))

    @property
    def is_partitioned(self) -> bool:
        """Whether this version has a partition manifest. False for single-directory snapshots and unpublished tables."""
        return "partitions" in self.notes

    def has(self, name: str) -> bool:
        """Return whether this version contains the named partition set."""
        return name in self.notes.get("partitions", {})

    def cleared(self) -> PartitionedTable:
        """Return a copy without partitions or metadata, so that the next version is a full overwrite."""
        return replace(self, notes={})

    def partitions(
        self, name: str = MAIN_DATASET, schema: StructType | str | None = None
    ) -> PartitionSet:
        """Return the named partition set, or an empty one with `schema` if it was never published."""
        if self.notes and not self.is_partitioned:
            raise ValueError(f"The current version of {self.path} is not partitioned")
        if self.has(name):
            manifest = self.notes["partitions"][name]
            return PartitionSet(
                self,
                StructType.fromJson(manifest["schema"]),
                tuple(map(PartitionSegment._make, manifest["parts"])),
            )
        if schema is None:
            raise FileNotFoundError(f"{self.path} has no published {name}")
        return PartitionSet(
            self, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

    def publish(
        self, updates: Mapping[str, PartitionSet], **notes: Any
    ) -> PartitionedTable:
        """Atomically commit the next version with the sets in `updates` and `notes`, carrying over everything else.

        Raises `commits.CommitConflictError` if another writer has published a version since this one.
        """
        manifests = {
            name: {"schema": dataset.schema.jsonValue(), "parts": dataset.parts}
            for name, dataset in updates.items()
        }
        notes = {
            **self.notes,
            **notes,
            "partitions": {**self.notes.get("partitions", {}), **manifests},
        }
        # A version produced by a single write can also be read, or streamed, as a plain directory.
        write_dirs = (
            list(
                {
                    segment.folder.partition("/")[0]
                    for segment in updates[MAIN_DATASET].parts
                }
            )
            if MAIN_DATASET in updates
            else []
        )
        notes["folder"] = (
            write_dirs[0]
            if [*map(commits.number_in, write_dirs)] == [self.version + 1]
            else None
        )
        commits.publish_next(self.spark, self.path, self.version + 1, **notes)
        return replace(self, version=self.version + 1, notes=notes)


def _range_bin(value: Column, dtype: DataType) -> Column:
    """Bin distant values separately, so that an outlier such as a reset clock or a stray id does not defeat pruning."""
    return (
        F.length(F.bin(value)) if isinstance(dtype, LongType) else F.floor(value / DAY)
    )
