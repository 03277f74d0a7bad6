"""Checkpointing the swipe log by term, so that a query for one period does not scan all earlier history.

A *term* is a fixed window of UTC days. Closing a term stores the balances of the swipes queued during it, grouped by
the term of their event time. The stored balances record which log folders they were computed from, and are used only
while those folders are unchanged. The rest of the log is read directly, so results are never stale.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from gatehouse.functions.clock import (
    DAY,
    END_OF_TIME,
    time_bucket_index,
    to_epoch_micros,
)
from gatehouse.operators.balances import BALANCE_DDL, compute_balances, combine_balances
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.partitions import (
    MAIN_DATASET,
    WriteLayout,
    PartitionSegment,
    PartitionedTable,
    PartitionSet,
)
from gatehouse.sources.tables import Tables

TERM_DAYS = 14

_LAYOUT = WriteLayout(["log_term"], clustered=["employee_id"], ranged=["ts"])
_EPOCH = date(1970, 1, 1)


class SwipeHistory(NamedTuple):
    """The `swipes` from a point in time, and each badge's `opening` balance (None if no earlier history is skipped)."""

    swipes: DataFrame
    opening: DataFrame | None = None


def close_terms(tables: Tables, target: str, term_days: int | None = None) -> DataFrame:
    """Publish `balances` for every term of the log except the current one, to speed up `audit-trail` and `presence`.

    The log must be partitioned by date. Only terms that have ended or changed since the last run are read; if there are
    none, nothing is written. Longer terms produce fewer balances, but leave more swipes for each query to scan.
    `term_days` defaults to the previously used term length, or to `TERM_DAYS` on the first run.
    """
    log_table = tables.version("swipes")
    balances_table = PartitionedTable.open(tables.spark, f"{target}/balances")
    if term_days is None:
        term_days = balances_table.notes.get("term_days", TERM_DAYS)
    if term_days < 1:
        raise ValueError("A term must have at least one day")
    if not log_table.is_partitioned:
        raise ValueError(f"{log_table.path} is not kept by day; compact it first")
    terms = _TermPartitions(log_table.partitions(), balances_table, term_days)
    ended_terms = sorted(terms.digests)[:-1]
    if balances_table.version and terms.closed == set(ended_terms):
        return terms.balances.read()

    swipes_df = terms.unclosed.only(
        lambda segment: terms.term_of(segment) in ended_terms
    ).read()
    bucketed_df = swipes_df.withColumns(
        {
            "log_term": time_bucket_index("queued_at", terms.width),
            "term": time_bucket_index("ts", terms.width),
        }
    )
    balance_partitions = terms.balances.plus(
        compute_balances(bucketed_df, "log_term", "term"), _LAYOUT
    )
    balances_table.publish(
        {MAIN_DATASET: balance_partitions},
        term_days=term_days,
        closed=[[term, terms.digests[term]] for term in ended_terms],
    )
    return balance_partitions.read()


def load_swipe_history(
    tables: Tables, target: str, start: datetime | None, end: datetime | None
) -> SwipeHistory:
    """Load the history needed to compute decisions and sequence numbers for swipes with `ts` in [`start`, `end`).

    A bound of None is unbounded. If `target` has closed terms, the swipes begin at the term containing `start`.
    Otherwise all swipes before `end` are returned.
    """
    log_table = tables.version("swipes")
    balances_table = PartitionedTable.open(tables.spark, f"{target}/balances")
    if start is None or not (balances_table.version and log_table.is_partitioned):
        return SwipeHistory(
            tables.swipes
            if end is None
            else tables.within("swipes", "ts", PruningFilter.between(None, end))
        )
    terms = _TermPartitions(
        log_table.partitions(), balances_table, balances_table.notes["term_days"]
    )
    term_start_us = to_epoch_micros(start) // terms.width * terms.width
    opening_filter = PruningFilter.from_bounds([(-END_OF_TIME, term_start_us - 1)])
    swipes_filter = PruningFilter.from_bounds(
        [(term_start_us, END_OF_TIME if end is None else to_epoch_micros(end) - 1)]
    )
    closed_balances_df = terms.balances.within("ts", opening_filter).drop("log_term")
    unclosed_swipes_df = terms.unclosed.within("ts", opening_filter)
    return SwipeHistory(
        tables.within("swipes", "ts", swipes_filter),
        combine_balances(
            closed_balances_df.unionByName(compute_balances(unclosed_swipes_df))
        ),
    )


@dataclass(frozen=True)
class _TermPartitions:
    """Groups the `log` partitions into terms of `days` days and tracks which terms have valid `stored` balances."""

    log: PartitionSet
    stored: PartitionedTable
    days: int

    @property
    def width(self) -> int:
        return self.days * DAY

    def term_of(self, segment: PartitionSegment) -> int:
        return (date.fromisoformat(segment.key[0]) - _EPOCH).days // self.days

    @cached_property
    def digests(self) -> dict[int, str]:
        """A digest of each term's folder names. Folders are immutable, so a name identifies the folder's contents."""
        folders_by_term = defaultdict(list)
        for segment in self.log.parts:
            folders_by_term[self.term_of(segment)].append(segment.folder)
        listings = {
            term: "\n".join([str(self.days), *sorted(folders)])
            for term, folders in folders_by_term.items()
        }
        return {
            term: hashlib.sha256(listing.encode()).hexdigest()
            for term, listing in listings.items()
        }

    @cached_property
    def closed(self) -> set[int]:
        return {
            term
            for term, digest in self.stored.notes.get("closed", [])
            if self.digests.get(term) == digest
        }

    @property
    def balances(self) -> PartitionSet:
        stored_partitions = self.stored.partitions(
            MAIN_DATASET, f"{BALANCE_DDL}, log_term bigint"
        )
        return stored_partitions.only(
            lambda segment: int(segment.key[0]) in self.closed
        )

    @property
    def unclosed(self) -> PartitionSet:
        return self.log.only(lambda segment: self.term_of(segment) not in self.closed)
