"""Ordered window functions per key that stay parallel under data skew.

`Timeline.scan` evaluates each step within the slices of a key (see `skew`). For hot keys it also pre-aggregates each
slice to one row before any shuffle, then runs the step over those aggregates to get each slice's carry-over from the
other slices. The full table is shuffled once, and the lookup join and deduplication reuse that shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.columns import coalesce_zero
from gatehouse.functions.rows import deduplicate_by_key
from gatehouse.operators.skew import SLICE_COLUMN, HotKeySlicing, null_safe_left_join


class WindowStep(ABC):
    """A window function over `value` that can be computed per slice and merged across consecutive slices."""

    counts_rows = False

    def __init__(self, value: Column) -> None:
        self.value = value

    @abstractmethod
    def within(self, name: str, window: WindowSpec) -> Column:
        """Evaluate the window function over the rows of one slice."""

    @abstractmethod
    def summary(self, name: str, sort_key: Column) -> Column:
        """Return the partial aggregate of a whole slice."""

    def across(self, name: str, window: WindowSpec) -> Column:
        """Compute a slice's carry-over from the partial aggregates of the other slices."""
        return self.within(name, window)

    def combine(self, slice_value: Column, carry_over: Column) -> Column:
        """Merge the results of `within` and `across` into the final value."""
        return F.coalesce(slice_value, carry_over)


class PreviousNonNull(WindowStep):
    """The last non-null value before the current row."""

    def within(self, name: str, window: WindowSpec) -> Column:
        return F.last(name, ignorenulls=True).over(
            window.rowsBetween(W.unboundedPreceding, -1)
        )

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), sort_key))


class NextNonNull(WindowStep):
    """The first non-null value after the current row."""

    def within(self, name: str, window: WindowSpec) -> Column:
        return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), sort_key))


class RunningSum(WindowStep):
    """The cumulative sum up to and including the current row, treating null as zero."""

    counts_rows = True

    def within(self, name: str, window: WindowSpec) -> Column:
        return coalesce_zero(
            F.sum(name).over(window.rowsBetween(W.unboundedPreceding, W.currentRow))
        )

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.sum(name)

    def across(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window.rowsBetween(W.unboundedPreceding, -1))

    def combine(self, slice_value: Column, carry_over: Column) -> Column:
        return slice_value + coalesce_zero(carry_over)


class RunningMax(WindowStep):
    """The maximum up to and including the current row."""

    def within(self, name: str, window: WindowSpec) -> Column:
        return F.max(name).over(window.rowsBetween(W.unboundedPreceding, W.currentRow))

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.max(name)

    def across(self, name: str, window: WindowSpec) -> Column:
        return F.max(name).over(window.rowsBetween(W.unboundedPreceding, -1))

    def combine(self, slice_value: Column, carry_over: Column) -> Column:
        return F.greatest(slice_value, carry_over)


class PrecedingMin(WindowStep):
    """The minimum over all rows before the current row."""

    def within(self, name: str, window: WindowSpec) -> Column:
        return F.min(name).over(window.rowsBetween(W.unboundedPreceding, -1))

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.min(name)

    def combine(self, slice_value: Column, carry_over: Column) -> Column:
        return F.least(slice_value, carry_over)


@dataclass(frozen=True)
class Timeline:
    """A DataFrame prepared for ordered, skew-aware window scans per key."""

    rows: DataFrame
    slicing: HotKeySlicing
    drops_copies: bool = False
    may_drop_copies: bool = False
    joins: tuple[tuple[DataFrame, str], ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline of `df` per `keys`, ascending by `order_by`. Rows that tie on both must be duplicates.

        Hot keys are detected eagerly, on `like` if given: pass the base table there when `df` is expensive to compute.
        """
        slicing = HotKeySlicing.measure(df if like is None else like, keys, order_by)
        return cls(slicing.assign(df), slicing)

    def where(self, condition: Column) -> Timeline:
        """Filter the rows by `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def distinct(self) -> Timeline:
        """Deduplicate the rows during the scan."""
        return replace(self, drops_copies=True, may_drop_copies=True)

    def regardless_of_copies(self) -> Timeline:
        """Declare that duplicates do not affect the result, so they may be dropped. By default all are retained."""
        return replace(self, may_drop_copies=True)

    def join(self, lookup_df: DataFrame, how: str = "inner") -> Timeline:
        """Join a lookup table of any size that has one row per key. Steps cannot reference its columns.

        The join runs after the steps, so it can reuse their partitioning and sort order.
        """
        return replace(self, joins=(*self.joins, (lookup_df, how)))

    def scan(self, **steps: WindowStep) -> DataFrame:
        """Evaluate the window steps and return the rows with one new column per step."""
        partition_by = self.slicing.partition
        order_by = self.slicing.order
        window = W.partitionBy(*partition_by).orderBy(*order_by)
        # Deduplicate heavily duplicated rows map-side so that they are not all shuffled to one task.
        deduplicate_early = self.may_drop_copies and self.slicing.flooded
        df = (
            deduplicate_by_key(self.rows, *partition_by, *order_by)
            if deduplicate_early
            else self.rows
        )
        # Without this, input already partitioned by the key alone would keep all slices of a key in one partition.
        df = df.repartition(*partition_by)
        if self.drops_copies:
            is_first = F.row_number().over(window) == F.rank().over(window)
            df = (
                df.withColumn("_is_first", is_first)
                .where("_is_first")
                .drop("_is_first")
            )

        df = df.withColumns({name: step.value for name, step in steps.items()})
        df = df.withColumns(
            {name: step.within(name, window) for name, step in steps.items()}
        )
        if steps and self.slicing.cuts is not None:
            combined = {
                name: step.combine(F.col(name), F.col("_carried")[name])
                for name, step in steps.items()
            }
            df = (
                null_safe_left_join(df, F.broadcast(self._carried(steps)), partition_by)
                .withColumns(combined)
                .drop("_carried")
            )
        for lookup_df, how in self.joins:
            df = df.join(self.slicing.replicate(lookup_df), partition_by, how)
        return df.drop(SLICE_COLUMN)

    def _carried(self, steps: Mapping[str, WindowStep]) -> DataFrame:
        """Return one row per hot-key slice, with each step's carry-over from the other slices of that key."""
        partition_by = self.slicing.partition
        order_by = self.slicing.order
        values = [step.value.alias(name) for name, step in steps.items()]
        hot_key_rows = self.rows.where(F.col(SLICE_COLUMN) > 0).select(
            *partition_by, *order_by, *values
        )
        if self.drops_copies and any(step.counts_rows for step in steps.values()):
            hot_key_rows = deduplicate_by_key(hot_key_rows, *order_by, *partition_by)
        partial_aggs = [
            step.summary(name, F.struct(*order_by)).alias(name)
            for name, step in steps.items()
        ]
        slice_window = W.partitionBy(*self.slicing.keys).orderBy(SLICE_COLUMN)
        carry_over = F.struct(
            *[
                step.across(name, slice_window).alias(name)
                for name, step in steps.items()
            ]
        )
        return (
            hot_key_rows.groupBy(*partition_by)
            .agg(*partial_aggs)
            .select(*partition_by, carry_over.alias("_carried"))
        )
