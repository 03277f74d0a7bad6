"""The data retention job, which expires old records of personal movement."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.concurrency import run_concurrently
from gatehouse.functions.clock import to_local_date, timestamp_lit
from gatehouse.functions.columns import coalesce_zero, sum_columns
from gatehouse.jobs.swipe_log import DataLossError
from gatehouse.operators.access import pair_visits
from gatehouse.operators.swipes import dedupe_swipes
from gatehouse.sources import files
from gatehouse.sources.expiry import expire
from gatehouse.sources.scratch import materialize
from gatehouse.sources.snapshots import write_bundle
from gatehouse.sources.tables import Tables


def expire_swipes(tables: Tables, target: str, cut: datetime) -> DataFrame:
    """Publish the log without events older than `cut`, and return it with each event's retention reason in `kept_as`.

    A retained event is either `recent` or `carried`: an older entry whose visit was still open at the cutoff. Retaining
    those entries leaves all later decisions and visits unchanged. A null `ts` falls back to the broker timestamp.

    The `retained` bundle contains the log as `swipes`, and `expired_traffic`, the anonymous count of expired `events`
    per gate and UTC day. Counts stored alongside the source log are added to the totals, so the job can be rerun on its
    source or run on its own output without double counting.

    Earlier versions of the bundle still contain the expired events. Those written by this process are deleted unless
    they are pinned. To complete the purge, delete the source and what `sources.expiry.leftovers` lists for the bundle.
    """
    spark, source_df = tables.spark, tables.swipes
    event_time = F.coalesce("ts", "queued_at")
    is_before_cutoff = event_time < timestamp_lit(cut)
    open_visits_df = pair_visits(
        source_df.where(F.col("ts") < timestamp_lit(cut)), tables.employees
    ).where(F.col("out_ts").isNull())
    carried_ids_df = materialize(
        open_visits_df.select(F.col("in_event_id").alias("event_id")), "carried"
    )

    old_df = source_df.where(is_before_cutoff)
    recent_and_carried_df = source_df.where(~is_before_cutoff).unionByName(
        old_df.join(carried_ids_df, "event_id", "left_semi")
    )
    retained_df = dedupe_swipes(recent_and_carried_df).withColumn(
        "kept_as", F.when(is_before_cutoff, "carried").otherwise("recent")
    )
    expired_df = dedupe_swipes(old_df).join(carried_ids_df, "event_id", "left_anti")
    counts_df = expired_df.select(
        "gate_id",
        to_local_date(event_time).alias("log_date"),
        F.lit(1).cast("long").alias("events"),
    )
    prior_counts_path = f"{tables.home('swipes')}/expired_traffic.parquet"
    prior_counts_df = (
        spark.read.parquet(prior_counts_path)
        if files.exists(spark, prior_counts_path)
        else counts_df.limit(0)
    )

    def reconcile_event_counts(swipes: DataFrame, expired_traffic: DataFrame) -> None:
        retained_count, expired_count, prior_expired_count, source_count = (
            run_concurrently(
                spark,
                swipes.count,
                lambda: _sum_event_counts(expired_traffic),
                lambda: _sum_event_counts(prior_counts_df),
                source_df.select("event_id").distinct().count,
            )
        )
        if retained_count + expired_count - prior_expired_count != source_count:
            raise DataLossError(
                f"Of {source_count} events, {retained_count} were retained and {expired_count - prior_expired_count} expired"
            )

    totals_df = (
        counts_df.unionByName(prior_counts_df)
        .groupBy("gate_id", "log_date")
        .agg(*sum_columns("events"))
    )
    bundle = write_bundle(
        f"{target}/retained",
        reconcile_event_counts,
        swipes=retained_df,
        expired_traffic=totals_df,
    )
    expire(spark, f"{target}/retained")
    return bundle["swipes"]


def _sum_event_counts(counts_df: DataFrame) -> int:
    return counts_df.agg(coalesce_zero(F.sum("events"))).first()[0]
