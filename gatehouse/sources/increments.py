"""Incremental tables that commit one numbered increment per micro-batch or scheduled run.

Writes are idempotent: writing an existing increment is a no-op. Reads can be pinned to the snapshot `before` a commit
number, so a batch retried after a crash sees the same state as its first attempt and produces the same tables.

Each commit lists the *segments* that make up its table. Tiered compaction merges 16 segments of one level into one of
the next, which keeps that list short and the cost per batch roughly constant as history grows. Each process also
expires the files it wrote for old commits, so a long-running job keeps a bounded number of files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, StructType

from gatehouse.functions.clock import to_local_date, start_of_day
from gatehouse.functions.columns import sum_columns
from gatehouse.functions.rows import deduplicate_by_key, create_empty_df
from gatehouse.operators.skew import skew_aware_join
from gatehouse.session import MAX_PUSHDOWN_VALUES
from gatehouse.sources import commits, files
from gatehouse.sources.covers import BUCKET_COLUMN, PruningFilter, compute_bucket
from gatehouse.sources.expiry import LISTING, expire_now_and_then

_NUMBER, _REMOVED = "_increment", "_removed"
_ROWS_PER_INDEX_PAGE = 500


class _Segment(NamedTuple):
    """A data directory, or a manifest file listing segments that are too large to compact into one."""

    name: str
    level: int
    bounds: list[list[int]] | None


class StateTable:
    """Numbered snapshots with a fixed `schema` (a DDL string), each replacing the previous one."""

    # If True, an existing commit number is treated as a retry. If False, it raises `commits.CommitConflictError`.
    repeatable = True
    # Number of past commits that stay readable. Matches Spark's default retention for streaming checkpoints.
    kept_commits = 100

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def add(
        self, df: DataFrame, number: int, cover: PruningFilter | None = None
    ) -> DataFrame:
        """Write the table's columns from `df` as increment `number` unless it exists, and return the stored rows.

        For a table with a `clock` column, passing a precomputed `cover` avoids rescanning the rows for their bounds.
        """
        commit = (
            commits.find(self.spark, self.path, number) if self.repeatable else None
        )
        if commit is None:
            folder = self._write(self._laid_out(df), number)
            commit = commits.publish(
                self.spark,
                self.path,
                number,
                folder=folder,
                **self._notes(folder, number, cover),
            )
            expire_now_and_then(self.spark, self.path, self.kept_commits)
        return self._scan([commit.notes["folder"]]).drop(BUCKET_COLUMN)

    def last_number(self, before: int | None = None) -> int | None:
        """Return the latest increment number, or None if there are no increments."""
        commit = commits.last(self.spark, self.path, before)
        return commit and commit.number

    def latest(self, before: int | None = None) -> DataFrame:
        """Return only the rows of the latest increment."""
        commit = commits.last(self.spark, self.path, before)
        return self._scan([commit.notes["folder"]] if commit else []).drop(
            BUCKET_COLUMN
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names)

    def _notes(self, folder: str, number: int, cover: PruningFilter | None) -> dict:
        return {}

    def _write(self, df: DataFrame, number: int) -> str:
        folder = commits.new_attempt_name(self.path, number)
        df.write.options(**self._write_options()).parquet(f"{self.path}/{folder}")
        return folder

    def _write_options(self) -> dict[str, int]:
        return {}

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if folders:
            return self.spark.read.schema(self.schema).parquet(
                *[f"{self.path}/{folder}" for folder in folders]
            )
        return create_empty_df(self.spark, self.schema)


class EventLog(StateTable):
    """An append-only log whose increments are read together.

    With an event-time column (`clock`), a read with a `PruningFilter` opens only the overlapping segments. With a
    `bucket_by` column, rows are also sorted by day and hash bucket, so the scan can skip other keys. `clock` may also
    be a bigint ID, which makes the log an index: rows are then sorted by that ID and written in small Parquet pages.
    """

    fan_in = 16
    most_merged_bytes = 1 << 30

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        clock: str | None = None,
        bucket_by: str | None = None,
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, {BUCKET_COLUMN} int" if bucket_by else schema
        )
        self.clock = clock
        self.bucket_by = bucket_by
        self.indexed_by = (
            clock if clock and isinstance(self._clock_type, LongType) else None
        )

    def read(
        self, before: int | None = None, within: PruningFilter | None = None
    ) -> DataFrame:
        """Read all increments, or those numbered below `before`, optionally applying the pruning filter `within`."""
        df = self._scan(list(self._folders(self._segments(before), within)))
        return (
            df
            if within is None
            else df.where(within.holds(self.clock, self._clock_type))
        ).drop(BUCKET_COLUMN)

    def cover(self, number: int) -> PruningFilter:
        """Return a pruning filter covering the `clock` values of increment `number`."""
        return PruningFilter.from_bounds(
            commits.find(self.spark, self.path, number).notes["bounds"]
        )

    def add_unseen(
        self, df: DataFrame, number: int, cover: PruningFilter, *keys: str
    ) -> DataFrame:
        """Deduplicate `df` by `keys`, then append and return the rows that are not already in the log.

        A duplicate has the same `clock` value as its original, so only earlier rows within `cover` are checked. Unlike
        watermark-based deduplication, this is exact for any arrival order. History outside `cover` is not scanned.
        """
        return self.add(
            deduplicate_by_key(df, *keys).join(
                self.read(number, cover), list(keys), "left_anti"
            ),
            number,
            cover,
        )

    @property
    def _clock_type(self) -> DataType:
        return self.schema[self.clock].dataType

    @property
    def _instant(self) -> Column:
        return (
            start_of_day(self.clock)
            if isinstance(self._clock_type, DateType)
            else F.col(self.clock)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if self.bucket_by:
            df = df.withColumn(BUCKET_COLUMN, compute_bucket(self.bucket_by))
            df = df.sortWithinPartitions(to_local_date(self._instant), BUCKET_COLUMN)
        return super()._laid_out(
            df.sortWithinPartitions(self.indexed_by) if self.indexed_by else df
        )

    def _write_options(self) -> dict[str, int]:
        return (
            {"parquet.page.row.count.limit": _ROWS_PER_INDEX_PAGE}
            if self.indexed_by
            else {}
        )

    def _notes(self, folder: str, number: int, cover: PruningFilter | None) -> dict:
        bounds = (
            (cover or self._cover_of(self._scan([folder]))).bounds
            if self.clock
            else None
        )
        segments = [*self._carried_over(number), _Segment(folder, 0, bounds)]
        return {"bounds": bounds, "segments": self._compacted(segments, number)}

    def _cover_of(self, df: DataFrame) -> PruningFilter:
        return (
            PruningFilter.of_ids(df, self.clock)
            if self.indexed_by
            else PruningFilter.of(df, self._instant)
        )

    def _carried_over(self, number: int) -> list[_Segment]:
        return self._segments(number)

    def _compacted(self, segments: list[_Segment], number: int) -> list[_Segment]:
        while (
            len(segments) >= self.fan_in
            and segments[-self.fan_in].level == segments[-1].level
        ):
            segments[-self.fan_in :] = [self._merged(segments[-self.fan_in :], number)]
        return segments

    def _merged(self, segments: list[_Segment], number: int) -> _Segment:
        names = [segment.name for segment in segments]
        total_bytes = sum(
            files.size(self.spark, f"{self.path}/{name}") for name in names
        )
        if total_bytes > self.most_merged_bytes or any(
            name.endswith(LISTING) for name in names
        ):
            merged_name = commits.new_attempt_name(self.path, number, suffix=LISTING)
            files.create(self.spark, f"{self.path}/{merged_name}", json.dumps(segments))
        else:
            df = self._condensed(self._scan(names))
            sort_col = self.clock or self.indexed_by
            df = (
                df.repartitionByRange(sort_col).sortWithinPartitions(sort_col)
                if sort_col
                else df
            )
            merged_name = self._write(self._laid_out(df), number)
        bounds = (
            PruningFilter.from_bounds(
                pair for segment in segments for pair in segment.bounds
            ).bounds
            if self.clock
            else None
        )
        return _Segment(merged_name, segments[0].level + 1, bounds)

    def _condensed(self, df: DataFrame) -> DataFrame:
        return df

    def _segments(self, before: int | None) -> list[_Segment]:
        commit = commits.last(self.spark, self.path, before)
        return (
            [_Segment(*entry) for entry in commit.notes["segments"]] if commit else []
        )

    def _folders(
        self, segments: Sequence[Sequence], within: PruningFilter | None
    ) -> Iterator[str]:
        for name, _, bounds in segments:
            if within is not None and not within.overlaps(
                PruningFilter.from_bounds(bounds)
            ):
                continue
            if name.endswith(LISTING):
                yield from self._folders(
                    json.loads(files.read_text(self.spark, f"{self.path}/{name}")),
                    within,
                )
            else:
                yield name


class WatermarkBuffer(EventLog):
    """A log that retains rows until the watermark passes their event time, however many increments that takes.

    Adding an increment evicts earlier segments that lie entirely before `watermark_us` (epoch microseconds).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        clock: str,
        watermark_us: int | None,
    ) -> None:
        super().__init__(spark, path, schema, clock)
        self.passed = watermark_us

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return super()._laid_out(df.sortWithinPartitions(self.clock))

    def _carried_over(self, number: int) -> list[_Segment]:
        non_empty = [segment for segment in self._segments(number) if segment.bounds]
        return [
            segment
            for segment in non_empty
            if self.passed is None or segment.bounds[-1][1] >= self.passed
        ]


class KeyedTable(EventLog):
    """A merge-on-read table with `keys` as its primary key. Each increment holds only the changed rows.

    Reads return the row with the highest `precedence` values for each key, breaking ties by latest increment. A table
    that grows over time needs a `clock` column, which must not change between versions of a row. A table without one
    is assumed to be bounded, like the roster, and is periodically rewritten in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        clock: str | None = None,
        bucket_by: str | None = None,
        precedence: Sequence[str] = (),
    ) -> None:
        super().__init__(
            spark,
            path,
            f"{schema}, {_REMOVED} boolean, {_NUMBER} bigint",
            clock,
            bucket_by,
        )
        self.keys = list(keys)
        self.precedence = list(precedence)

    def read(
        self, before: int | None = None, within: PruningFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one `before` an increment. Key filters are pushed down to the scan."""
        return self._current(super().read(before, within))

    def upsert(
        self,
        df: DataFrame,
        number: int,
        removed: Column | bool = False,
        cover: PruningFilter | None = None,
    ) -> None:
        """Upsert `df` (one row per key) as increment `number`. Rows where `removed` is true become tombstones."""
        self.add(
            df.withColumns(
                {_REMOVED: F.lit(removed), _NUMBER: F.lit(number).cast("long")}
            ),
            number,
            cover,
        )

    def accumulate(
        self,
        counts_df: DataFrame,
        number: int,
        cover: PruningFilter,
        maxima: Sequence[str] = (),
    ) -> None:
        """Add `counts_df`, which must lie within `cover`, to the stored totals per key. Keep the max for `maxima`."""
        sum_cols = [
            name for name in counts_df.columns if name not in (*self.keys, *maxima)
        ]
        combined_df = counts_df.withColumn("_is_new", F.lit(True)).unionByName(
            self.read(number, cover), allowMissingColumns=True
        )
        max_exprs = [F.max(name).alias(name) for name in (*maxima, "_is_new")]
        self.upsert(
            combined_df.groupBy(*self.keys)
            .agg(*sum_columns(*sum_cols), *max_exprs)
            .where("_is_new"),
            number,
            cover=cover,
        )

    def _compacted(self, segments: list[_Segment], number: int) -> list[_Segment]:
        if self.clock or self.indexed_by or len(segments) < self.fan_in:
            return super()._compacted(segments, number)
        snapshot_df = self._condensed(
            self._scan([segment.name for segment in segments])
        ).where(~F.col(_REMOVED))
        return [_Segment(self._write(snapshot_df, number), 0, None)]

    def _condensed(self, df: DataFrame) -> DataFrame:
        ordering = (
            F.struct(*self.precedence, _NUMBER) if self.precedence else F.col(_NUMBER)
        )
        agg_exprs = [
            F.max_by(name, ordering).alias(name)
            for name in df.columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs).select(*df.columns)

    def _current(self, df: DataFrame) -> DataFrame:
        return self._condensed(df).where(~F.col(_REMOVED)).drop(_REMOVED, _NUMBER)


class LookupTable(KeyedTable):
    """A keyed table of any size that supports point lookups on its first key column.

    It is sorted by that key, written in small Parquet pages, and never rewritten or shuffled in full.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema, keys)
        self.indexed_by = keys[0]

    def fetch(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows whose first key appears in the single-column `keys_df`.

        A small key set is pushed down to the scan, which reads about one page per key. A larger one uses a semi join.
        """
        key = self.indexed_by
        distinct_keys_df = keys_df.toDF(key).dropna().distinct()
        stored_df = EventLog.read(self, before)
        key_values = [
            value
            for (value,) in distinct_keys_df.limit(MAX_PUSHDOWN_VALUES + 1).collect()
        ]
        if len(key_values) <= MAX_PUSHDOWN_VALUES:
            return self._current(stored_df.where(F.col(key).isin(key_values)))
        return self._current(
            skew_aware_join(stored_df, distinct_keys_df, [key], "left_semi")
        )
