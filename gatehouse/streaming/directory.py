"""Streaming replication of account status."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatehouse.functions.rows import select_row_per_key
from gatehouse.operators.changes import FLAGS, account_changes
from gatehouse.sources.increments import KeyedTable
from gatehouse.streaming.base import ReferenceTable, LiveJob


class DirectoryReplica(LiveJob):
    """Maintains `account_status` from admin change events, which may arrive out of order.

    The highest `change_id` per user wins. Deleted users are kept as tombstones, so an older change cannot restore them.
    """

    def start(self, admin_changes: DataFrame, users: ReferenceTable) -> StreamingQuery:
        """Start consuming raw change events. The first run bootstraps the replica from `users`."""
        bootstrap_cols = {
            "user_id": F.col("id"),
            "last_change_id": F.lit(None).cast("long"),
            "deleted": F.lit(False),
        }
        self._replica.upsert(self._as_of(users, 0).withColumns(bootstrap_cols), 0)

        changes_df = account_changes(admin_changes).withColumnRenamed(
            "change_id", "last_change_id"
        )
        status_df = changes_df.select(
            "user_id", "last_change_id", "deleted", "username", *FLAGS
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._replica.upsert(
                select_row_per_key(batch_df, ["user_id"], F.max_by, "last_change_id"),
                batch_id + 1,
            )

        return self._launch(status_df.writeStream.foreachBatch(upsert_batch))

    def result(self) -> DataFrame:
        return self._replica.read()

    @cached_property
    def _replica(self) -> KeyedTable:
        schema = (
            "user_id bigint, last_change_id bigint, deleted boolean, username string, "
            "is_staff boolean, is_superuser boolean, is_active boolean"
        )
        path = f"{self.target}/account_status"
        return KeyedTable(
            self.spark, path, schema, ["user_id"], precedence=["last_change_id"]
        )
