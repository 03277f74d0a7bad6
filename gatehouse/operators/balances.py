"""Balances: mergeable per-badge state that summarizes a segment of the swipe log for incremental processing.

An access decision depends only on the badge's previous swipe, and an audit sequence number only on the count of earlier
swipes. A *balance* is therefore a badge's last swipe in a segment plus that segment's `swipe_count`. Balances of
disjoint segments can be merged in any order, so a late-arriving swipe just adds a balance and no stored rows need
renumbering. Balances cover every badge, on the roster or not, so they remain valid after roster or name changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.swipes import SWIPE_COLUMNS, SWIPE_DDL, is_well_formed

BALANCE_DDL = f"{SWIPE_DDL}, swipe_count bigint"


def compute_balances(swipes: DataFrame, *by: str) -> DataFrame:
    """Compute one balance per badge and `by` group from the deduplicated, well-formed swipes."""
    events = swipes.where(is_well_formed()).select(*SWIPE_COLUMNS, *by).distinct()
    return combine_balances(events.withColumn("swipe_count", F.lit(1)), *by)


def combine_balances(balances: DataFrame, *by: str) -> DataFrame:
    """Merge balances into one per badge and `by` group. Map-side aggregation limits skew from shared badges."""
    last_swipe = F.max(F.struct("ts", "event_id", "direction", "gate_id")).alias("last")
    combined = balances.groupBy("employee_id", *by).agg(
        last_swipe, F.sum("swipe_count").alias("swipe_count")
    )
    return combined.select("*", "last.*").select(*SWIPE_COLUMNS, "swipe_count", *by)
