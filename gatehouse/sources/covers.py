"""Pruning filters for data skipping: compact summaries of the time or ID ranges and key buckets of a set of rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, TimestampType

from gatehouse.functions.clock import (
    DAY,
    END_OF_TIME,
    TimeRange,
    timestamp_lit_from_micros,
    time_bucket_index,
    to_local_date,
    to_epoch_micros,
    start_of_day,
)
from gatehouse.functions.columns import ColumnOrName, any_of

BUCKET_COLUMN = "_bucket"

_NUM_BUCKETS = 1024
_MAX_SPANS = 24
_ID_CELL_BITS = 12

BucketedSpan = tuple[TimeRange, frozenset[int]]


def compute_bucket(key: str) -> Column:
    """Return the hash bucket of a key column, as stored in `BUCKET_COLUMN`."""
    return F.pmod(F.hash(key), F.lit(_NUM_BUCKETS))


def to_span_value(column_name: str, data_type: DataType) -> Column:
    """Convert a column to span units: IDs are unchanged, while dates and timestamps become epoch microseconds."""
    if isinstance(data_type, LongType):
        return F.col(column_name)
    return F.unix_micros(
        start_of_day(column_name) if isinstance(data_type, DateType) else column_name
    )


@dataclass(frozen=True)
class PruningFilter:
    """A small set of spans, each with the hash buckets of its keys. An empty bucket set matches any key.

    With a single min/max range, one late swipe would force a scan of days of history for all keys, so separate days
    get separate spans. The filter may have false positives, but never false negatives.
    """

    parts: tuple[BucketedSpan, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        start_col: ColumnOrName,
        end_col: ColumnOrName | None = None,
        key: str | None = None,
    ) -> PruningFilter:
        """Build a filter covering each row from `start_col` to `end_col` (default `start_col`). Collects a row per day."""
        min_us = F.unix_micros(F.min(start_col))
        max_us = F.unix_micros(F.max(start_col if end_col is None else end_col))
        daily_df = df.groupBy(time_bucket_index(start_col, DAY)).agg(
            min_us, max_us, F.collect_set(compute_bucket(key)) if key else F.array()
        )
        daily_stats = [row[1:] for row in daily_df.collect() if row[1] is not None]
        return cls.around(
            (TimeRange(first, last), frozenset(buckets))
            for first, last, buckets in daily_stats
        )

    @classmethod
    def of_ids(cls, df: DataFrame, id_col: str) -> PruningFilter:
        """Build a filter covering a bigint column. Collects one row for each of at most 4,097 equal-width bins."""
        min_max_exprs = [F.min(id_col), F.max(id_col)]
        min_id, max_id = df.agg(*min_max_exprs).first()
        if min_id is None:
            return cls(())
        bin_index = F.shiftright(
            id_col, max((max_id - min_id).bit_length() - _ID_CELL_BITS, 0)
        )
        bins_df = (
            df.where(F.col(id_col).isNotNull()).groupBy(bin_index).agg(*min_max_exprs)
        )
        return cls.from_bounds(row[1:] for row in bins_df.collect())

    @classmethod
    def between(cls, start: datetime | None, end: datetime | None) -> PruningFilter:
        """Build a filter for timestamps in [`start`, `end`). None leaves that side unbounded."""
        start_us = -END_OF_TIME if start is None else to_epoch_micros(start)
        return cls.from_bounds(
            [(start_us, END_OF_TIME if end is None else to_epoch_micros(end) - 1)]
        )

    @classmethod
    def around(cls, parts: Iterable[BucketedSpan]) -> PruningFilter:
        """Build a filter covering all `parts`, merging across the smallest gaps if there are more than `_MAX_SPANS`."""
        sorted_parts = sorted(parts, key=lambda part: part[0].first)
        indices_by_gap = sorted(
            range(1, len(sorted_parts)),
            key=lambda i: sorted_parts[i - 1][0].last - sorted_parts[i][0].first,
        )
        split_points = sorted(indices_by_gap[: _MAX_SPANS - 1])
        merged_parts = []
        for start, stop in (
            zip([0, *split_points], [*split_points, len(sorted_parts)], strict=True)
            if sorted_parts
            else ()
        ):
            spans, buckets = zip(*sorted_parts[start:stop], strict=True)
            merged_span = TimeRange(spans[0].first, max(span.last for span in spans))
            merged_parts.append(
                (
                    merged_span,
                    frozenset().union(*buckets) if all(buckets) else frozenset(),
                )
            )
        return cls(tuple(merged_parts))

    @classmethod
    def from_bounds(cls, bounds: Iterable[Iterable[int]]) -> PruningFilter:
        """Build a filter for any key from inclusive microsecond or ID ranges, merging adjacent or overlapping ones."""
        spans: list[TimeRange] = []
        for first, last in sorted(map(tuple, bounds)):
            if spans and first <= spans[-1].last + 1:
                first = spans[-1].first
                last = max(last, spans.pop().last)
            spans.append(TimeRange(first, last))
        return cls.around((span, frozenset()) for span in spans)

    @property
    def bounds(self) -> list[list[int]]:
        """The inclusive lower and upper bound of each span, as epoch microseconds or IDs."""
        return [[span.first, span.last] for span, _ in self.parts]

    def widened(self, margin_us: int) -> PruningFilter:
        """Return a copy with every span extended by `margin_us` microseconds at both ends."""
        return PruningFilter(
            tuple((span.widened(margin_us), buckets) for span, buckets in self.parts)
        )

    def overlaps(self, other: PruningFilter) -> bool:
        """Return whether any span overlaps a span of `other`, ignoring buckets."""
        return any(
            span.overlaps(other_span)
            for span, _ in self.parts
            for other_span, _ in other.parts
        )

    def holds(self, range_col: str, data_type: DataType = TimestampType()) -> Column:
        """Return the filter as a row predicate. It compares columns with literals to allow Parquet pushdown."""
        conditions = []
        for span, buckets in self.parts:
            condition = F.col(range_col) <= _from_span_value(span.last, data_type)
            if span.first > -END_OF_TIME or isinstance(data_type, LongType):
                condition &= F.col(range_col) >= _from_span_value(span.first, data_type)
            if 0 < len(buckets) < _NUM_BUCKETS // 4:
                condition &= F.expr(
                    f"{BUCKET_COLUMN} IN ({', '.join(map(str, sorted(buckets)))})"
                )
            conditions.append(condition)
        return any_of(conditions)


def _from_span_value(value: int, data_type: DataType) -> Column:
    if isinstance(data_type, LongType):
        return F.lit(value).cast(data_type)
    return (
        to_local_date(timestamp_lit_from_micros(value))
        if isinstance(data_type, DateType)
        else timestamp_lit_from_micros(value)
    )
