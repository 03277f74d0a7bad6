"""Long-term swipe log maintenance: incremental ingestion from the store and the buffer, with audited row counts.

A delivery's new events, quarantined messages and audit record are added to the log in one atomic commit. The delivery
is archived only after that commit, so a job that fails at any point can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatehouse.concurrency import run_concurrently
from gatehouse.functions.clock import to_local_date
from gatehouse.jobs.swipe_log import LOG_LAYOUT, LOG_SCHEMA, with_log_date
from gatehouse.operators.backlog import (
    first_messages,
    message_fault,
    parse_messages,
    unstored,
)
from gatehouse.operators.skew import HotKeySlicing
from gatehouse.operators.swipes import dedupe_swipes
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.expiry import expire
from gatehouse.sources.inbox import Delivery, Inbox
from gatehouse.sources.partitions import (
    MAIN_DATASET,
    WriteLayout,
    PartitionedTable,
    PartitionSet,
)
from gatehouse.sources.schemas import SCHEMAS
from gatehouse.sources.scratch import Materializer, short_lived_scratch
from gatehouse.sources.tables import read_table

_DELIVERY_AUDIT_DDL = (
    "delivery_no int, name string, size bigint, delivered_us bigint, source string, first_queued_us bigint, "
    "received bigint, unusable bigint, added bigint, duplicates bigint, log_events bigint"
)
_QUARANTINE_DDL = (
    "message_id bigint, event_id bigint, queued_at timestamp, payload string, reject_reason string, "
    "delivery_no int, log_date date"
)
_LAYOUTS = {
    MAIN_DATASET: LOG_LAYOUT,
    "quarantine": WriteLayout(["log_date"]),
    "accounts": WriteLayout(["month"], ranged=["delivered_us"]),
}
_DELIVERIES_PER_COMPACTION = 16


def keep_log(
    spark: SparkSession,
    inbox: str,
    target: str,
    archive: str | None = None,
    versions: int = 2,
) -> DataFrame:
    """Ingest the deliveries in `inbox` into the `swipes` log in name order, and return all delivery audit records.

    A delivery is a Parquet file or folder with the `swipes` or `swipe_backlog` schema. Each valid new event is appended
    exactly once; existing events are never updated. Only log partitions that may contain the delivery's ids are read.
    An ingested delivery is moved to `archive` if one is given, and is otherwise skipped by later runs.

    Small partition segments are compacted periodically. Data written by this process is deleted unless one of the last
    `versions` versions or a pinned version references it; see `sources.expiry` for cleaning up the rest.
    """
    snapshot = LogSnapshot.open(spark, target)
    delivery_inbox = Inbox(spark, inbox, archive)
    deliveries = delivery_inbox.deliveries()
    delivery_numbers = snapshot.numbers_of(deliveries)
    for delivery in deliveries:
        if delivery not in delivery_numbers:
            snapshot = snapshot.take_in(delivery, delivery_inbox.path(delivery.name))
            delivery_numbers[delivery] = snapshot.deliveries
        delivery_inbox.put_away(delivery, delivery_numbers[delivery])
        if snapshot.is_untidy:
            snapshot = snapshot.tidy(versions)
    return snapshot.tidy(versions).accounts()


@dataclass(frozen=True)
class LogSnapshot:
    """One version of the log. Recent audit records are buffered in the table metadata until `tidy` flushes them."""

    table: PartitionedTable

    @classmethod
    def open(cls, spark: SparkSession, target: str) -> LogSnapshot:
        """Open the log in `target`, or an empty log if none exists. Logs published by `compact_log` are supported."""
        return cls(PartitionedTable.open(spark, f"{target}/swipes"))

    @property
    def deliveries(self) -> int:
        """The number of deliveries ingested so far."""
        return self.table.notes.get("deliveries", 0)

    @property
    def is_untidy(self) -> bool:
        """Whether enough deliveries have accumulated to trigger compaction with `tidy`."""
        return len(self._unfiled) >= _DELIVERIES_PER_COMPACTION

    def accounts(self) -> DataFrame:
        """Return one audit record per delivery, splitting `received` rows into `unusable`, `added` and `duplicates`."""
        audit_df = self._filed.read().unionByName(self._unfiled_rows()).drop("month")
        timestamp_columns = {
            f"{name}_at": F.timestamp_micros(f"{name}_us")
            for name in ("delivered", "first_queued")
        }
        return audit_df.withColumns(timestamp_columns).drop(
            "delivered_us", "first_queued_us"
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid messages, each with its `reject_reason` and `delivery_no`."""
        return self._quarantine.read()

    def numbers_of(self, deliveries: Sequence[Delivery]) -> dict[Delivery, int]:
        """Return the delivery number for each of the `deliveries` that has already been ingested."""
        time_filter = PruningFilter.from_bounds(
            (delivery.delivered_us,) * 2 for delivery in deliveries
        )
        flushed_records = self._filed.within(
            "delivered_us", time_filter
        ).toLocalIterator()
        ingested = (
            (Delivery(*(row[name] for name in Delivery._fields)), row)
            for row in chain(flushed_records, self._unfiled)
        )
        requested = set(deliveries)
        return {
            delivery: audit_record["delivery_no"]
            for delivery, audit_record in ingested
            if delivery in requested
        }

    def take_in(self, delivery: Delivery, path: str) -> LogSnapshot:
        """Ingest the delivery at `path` and publish a new version of the log."""
        spark = self.table.spark
        delivery_no = self.deliveries + 1
        existing_partitions = self._events
        source = (
            "swipe_backlog"
            if "payload" in spark.read.parquet(path).columns
            else "swipes"
        )
        delivery_df = read_table(spark, path, SCHEMAS[source])
        with short_lived_scratch(spark) as materializer:
            (events_df, quarantine), id_filter, (received_count, first_queued_us) = (
                run_concurrently(
                    spark,
                    lambda: (
                        (_deduplicate_if_skewed(delivery_df), self._quarantine)
                        if source == "swipes"
                        else self._decode(delivery_df, materializer)
                    ),
                    lambda: PruningFilter.of_ids(delivery_df, "event_id"),
                    delivery_df.agg(
                        F.count("*"), F.unix_micros(F.min("queued_at"))
                    ).first,
                )
            )
            new_events_df = unstored(
                events_df, existing_partitions.within("event_id", id_filter)
            )
            updated_partitions = existing_partitions.plus(
                with_log_date(new_events_df), LOG_LAYOUT, thin_out=dedupe_swipes
            )

        added_count = updated_partitions.rows - existing_partitions.rows
        invalid_count = quarantine.rows - self._quarantine.rows
        audit_record = {
            "delivery_no": delivery_no,
            **delivery._asdict(),
            "source": source,
            "first_queued_us": first_queued_us,
            "received": received_count,
            "unusable": invalid_count,
            "added": added_count,
            "duplicates": received_count - invalid_count - added_count,
            "log_events": updated_partitions.rows,
        }
        datasets = {MAIN_DATASET: updated_partitions, "quarantine": quarantine}
        return LogSnapshot(
            self.table.publish(
                datasets, deliveries=delivery_no, unfiled=[*self._unfiled, audit_record]
            )
        )

    def tidy(self, versions: int) -> LogSnapshot:
        """Flush buffered audit records, compact small segments, and expire data the last `versions` do not use."""
        spark, table = self.table.spark, self.table
        if self._unfiled:
            audit_partitions = self._filed.plus(
                self._unfiled_rows(), _LAYOUTS["accounts"]
            )
            datasets = {
                MAIN_DATASET: self._events,
                "quarantine": self._quarantine,
                "accounts": audit_partitions,
            }
            compacted = run_concurrently(
                spark,
                *[
                    partial(datasets[name].merged, layout)
                    for name, layout in _LAYOUTS.items()
                ],
            )
            table = table.publish(
                dict(zip(_LAYOUTS, compacted, strict=True)), unfiled=[]
            )
        expire(spark, table.path, versions)
        return LogSnapshot(table)

    def _decode(
        self, messages_df: DataFrame, materializer: Materializer
    ) -> tuple[DataFrame, PartitionSet]:
        """Parse a backlog delivery and return its valid events and the quarantine with its invalid messages added."""
        is_valid = F.col("reject_reason").isNull()
        parsed_df = parse_messages(messages_df).withColumn(
            "reject_reason", message_fault()
        )
        parsed_df = materializer(
            parsed_df.withColumn("payload", F.when(~is_valid, F.col("payload"))),
            "parsed",
        )
        invalid_df = with_log_date(parsed_df.where(~is_valid)).withColumn(
            "delivery_no", F.lit(self.deliveries + 1)
        )
        events_df = first_messages(parsed_df.where(is_valid), SCHEMAS["swipes"].names)
        return events_df, self._quarantine.plus(invalid_df, _LAYOUTS["quarantine"])

    def _unfiled_rows(self) -> DataFrame:
        schema = StructType.fromDDL(_DELIVERY_AUDIT_DDL)
        audit_df = self.table.spark.createDataFrame(
            pa.Table.from_pylist(self._unfiled, to_arrow_schema(schema)), schema
        )
        return audit_df.withColumn(
            "month", F.trunc(to_local_date(F.timestamp_micros("delivered_us")), "month")
        )

    @property
    def _unfiled(self) -> list[dict]:
        return self.table.notes.get("unfiled", [])

    @property
    def _events(self) -> PartitionSet:
        return self.table.partitions(MAIN_DATASET, LOG_SCHEMA)

    @property
    def _quarantine(self) -> PartitionSet:
        return self.table.partitions("quarantine", _QUARANTINE_DDL)

    @property
    def _filed(self) -> PartitionSet:
        return self.table.partitions("accounts", f"{_DELIVERY_AUDIT_DDL}, month date")


def _deduplicate_if_skewed(swipes_df: DataFrame) -> DataFrame:
    """Deduplicate before the log's write shuffle if one event has enough duplicates to overload a single task."""
    return (
        dedupe_swipes(swipes_df)
        if HotKeySlicing.measure(swipes_df, ["event_id"], ["event_id"]).flooded
        else swipes_df
    )
