"""Timestamped employee records, partitioned so that a lookup by employee or time range scans little other data."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.clock import to_local_date, start_of_week, add_micros
from gatehouse.functions.columns import ColumnOrName
from gatehouse.operators.skew import skew_aware_join
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.partitions import MAIN_DATASET, WriteLayout, PartitionedTable

NUM_BUCKETS = 16

_LAYOUT = WriteLayout(
    by=["week", "bucket"], clustered=["employee_id", "ts"], ranged=["ts"]
)


@dataclass(frozen=True)
class PersonRecords:
    """Records with an `employee_id` and a `ts`, partitioned by UTC week and employee hash bucket.

    Files are sorted by employee and time, so Parquet can skip the other employees in a bucket, and a hot key such as a
    shared badge is spread over as many files as it needs.
    """

    table: PartitionedTable

    @classmethod
    def publish(
        cls, records_df: DataFrame, path: str, buckets: int = NUM_BUCKETS, **notes: Any
    ) -> PersonRecords:
        """Publish `records_df` as the next version of the table at `path`."""
        table = PartitionedTable.open(records_df.sparkSession, path).cleared()
        bucketed_df = records_df.withColumns(
            {"week": _week_start("ts"), "bucket": _employee_bucket(buckets)}
        )
        partitions = table.partitions(MAIN_DATASET, bucketed_df.schema).plus(
            bucketed_df, _LAYOUT
        )
        return cls(table.publish({MAIN_DATASET: partitions}, buckets=buckets, **notes))

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> PersonRecords | None:
        """Return the current version, or None if the table was never published."""
        table = PartitionedTable.open(spark, path)
        return cls(table) if table.version else None

    def request(
        self,
        employee_id: str | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return the records of one or all employees with `ts` in [`start`, `end`). None leaves that side unbounded."""
        partitions = self.table.partitions()
        employee_filter = F.lit(True)
        if employee_id is not None:
            bucket = str(zlib.crc32(employee_id.encode()) % self.table.notes["buckets"])
            partitions = partitions.only(lambda segment: segment.key[1] == bucket)
            employee_filter = F.col("employee_id") == employee_id
        return (
            partitions.within("ts", PruningFilter.between(start, end))
            .where(employee_filter)
            .drop(*_LAYOUT.by)
        )

    def answer(self, requests_df: DataFrame, same: Sequence[str] = ()) -> DataFrame:
        """Join each request (`employee_id`, `start`, `end`) to its matching records.

        `same` lists additional join keys. Only partitions that overlap a request are read, and the join is on employee
        and week, so a request is never compared against an employee's entire history.
        """
        weeks = F.sequence(
            _week_start("start"),
            _week_start(add_micros("end", -1)),
            F.expr("INTERVAL 7 DAYS"),
        )
        weekly_requests_df = requests_df.where(
            F.col("start") < F.col("end")
        ).withColumn("week", F.explode(weeks))
        keys_df = weekly_requests_df.select(
            F.col("week").cast("string"),
            _employee_bucket(self.table.notes["buckets"]).cast("string"),
        )
        partition_keys = set(map(tuple, keys_df.distinct().collect()))
        records_df = (
            self.table.partitions()
            .only(lambda segment: segment.key in partition_keys)
            .read()
        )
        joined_df = skew_aware_join(
            records_df, weekly_requests_df, ["employee_id", "week", *same], "inner"
        )
        return joined_df.where(
            (F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end"))
        ).drop(*_LAYOUT.by)


def _week_start(ts: ColumnOrName) -> Column:
    return start_of_week(to_local_date(ts))


def _employee_bucket(buckets: int) -> Column:
    return (F.crc32("employee_id") % buckets).cast("int")
