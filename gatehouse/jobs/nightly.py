"""The end-to-end nightly pipeline, from ingesting inbox deliveries to refreshing the executive reports.

Steps pass no state to each other. Each derives its pending work from the published tables and commits independently,
so a run that fails at any point can be retried, or left for the next nightly run to complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatehouse.concurrency import run_concurrently
from gatehouse.jobs.current_reports import refresh_reports
from gatehouse.jobs.refresh import refresh_attendance, release_hires
from gatehouse.jobs.swipe_log import compact_log
from gatehouse.jobs.terms import close_terms
from gatehouse.jobs.upkeep import LogSnapshot, keep_log
from gatehouse.sources.tables import Tables


def run_night(
    tables: Tables,
    inbox: str,
    target: str,
    archive: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Ingest new deliveries, refresh balances, attendance and reports, and return the recomputed reports.

    `tables` provides the roster and the team hierarchy. If `target` has no date-partitioned log yet, `tables` must also
    provide the existing `swipes` to bootstrap it. Deliveries are moved from `inbox` to `archive`, if one is given.
    """
    spark = tables.spark
    folders = [target, *tables.folders]
    if not LogSnapshot.open(spark, target).table.is_partitioned:
        compact_log(Tables(spark, *folders), target)
    keep_log(spark, inbox, target, archive)
    updated_tables = Tables(spark, *folders)

    def run_reporting() -> DataFrame:
        refresh_attendance(updated_tables, target, zone=zone)
        release_hires(updated_tables, target, zone)
        return refresh_reports(updated_tables, target, zone)

    refreshed_df, _ = run_concurrently(
        spark, run_reporting, lambda: close_terms(updated_tables, target)
    )
    return refreshed_df
