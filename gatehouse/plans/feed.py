"""Queries for swipe log maintenance, data quality, and badge reader and broker health."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gatehouse.jobs.retention import expire_swipes
from gatehouse.jobs.swipe_log import compact_log, replay_outage
from gatehouse.operators import backlog, feed_health, sketches
from gatehouse.operators.swipes import get_rejected_swipes
from gatehouse.plans.shared_sql import REPLAYED_SWIPES_CTE, VALID_SWIPES_CTE, VISITS_CTE
from gatehouse.sources.scratch import new_scratch_path
from gatehouse.sources.tables import Tables

RETENTION_CUTOFF = datetime(2025, 3, 10, tzinfo=UTC)


def compact_swipe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw log and rewrite it partitioned by day for the reporting jobs."""
    return compact_log(Tables(spark, data_dir), new_scratch_path(spark, "compaction"))


COMPACT_LOG_SQL = (
    "SELECT *, count(*) AS copies, queued_at::DATE AS log_date FROM swipes GROUP BY ALL"
)


def outage_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing events from the broker backlog into the log after a storage outage."""
    return replay_outage(Tables(spark, data_dir), new_scratch_path(spark, "replay"))


REPLAYED_LOG_SQL = f"WITH {REPLAYED_SWIPES_CTE} SELECT * FROM replayed"


def swipe_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old swipes, keeping anonymous aggregates and the entries needed for later access decisions and visits."""
    return expire_swipes(
        Tables(spark, data_dir), new_scratch_path(spark, "retention"), RETENTION_CUTOFF
    )


RETAINED_LOG_SQL = f"""WITH {VISITS_CTE}
SELECT DISTINCT *, if(coalesce(ts, queued_at) < '{RETENTION_CUTOFF}', 'carried', 'recent') AS kept_as FROM swipes
WHERE kept_as = 'recent'
    OR event_id IN (SELECT in_event_id FROM visits WHERE (out_ts < '{RETENTION_CUTOFF}') IS NOT TRUE)"""


def swipe_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid swipes with their reject reasons, to help fix badge readers and employee records."""
    tables = Tables(spark, data_dir)
    return get_rejected_swipes(tables.swipes, tables.employees)


REJECTED_SWIPES_SQL = """
SELECT DISTINCT event_id, employee_id, ts, direction, gate_id,
    CASE WHEN employee_id IS NULL THEN 'NULL_KEY' WHEN ts IS NULL THEN 'BAD_TIME'
        WHEN direction IS NULL OR direction NOT IN ('IN', 'OUT') THEN 'BAD_DIRECTION'
        WHEN employee_id NOT IN (SELECT employee_id FROM employees) THEN 'UNKNOWN_EMPLOYEE' END AS reject_reason
FROM swipes WHERE reject_reason IS NOT NULL"""


def store_buffer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored swipes with the broker backlog by hour, to locate outages and the events to replay."""
    tables = Tables(spark, data_dir)
    return backlog.reconcile(tables.swipes, tables.swipe_backlog)


RECONCILIATION_SQL = """WITH
sightings AS (
    SELECT event_id, queued_at, 'stored_only' AS place FROM swipes
    UNION ALL SELECT event_id, queued_at, 'buffer_only' FROM swipe_backlog WHERE event_id IS NOT NULL),
placed AS (
    SELECT min(queued_at) AS queued_at, if(count(DISTINCT place) = 2, 'in_both', min(place)) AS kind
    FROM sightings GROUP BY event_id
    UNION ALL SELECT queued_at, 'keyless' FROM swipe_backlog WHERE event_id IS NULL)
SELECT date_trunc('hour', queued_at) AS hour_start, count(*) FILTER (kind = 'stored_only') AS stored_only,
    count(*) FILTER (kind = 'buffer_only') AS buffer_only, count(*) FILTER (kind = 'in_both') AS in_both,
    count(*) FILTER (kind = 'keyless') AS keyless
FROM placed GROUP BY 1"""


def gate_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over three hours in each gate's feed and count delayed swipes, which indicate an offline reader."""
    return feed_health.find_gate_silences(Tables(spark, data_dir).swipes)


GATE_SILENCES_SQL = """WITH
pauses AS (
    SELECT gate_id, lag(queued_at) OVER (PARTITION BY gate_id ORDER BY queued_at) AS silent_from,
        queued_at AS silent_to,
        epoch_us(silent_to) - epoch_us(silent_from) AS silence_us
    FROM swipes WHERE gate_id IS NOT NULL QUALIFY silence_us > epoch_us(INTERVAL 3 HOURS))
SELECT p.*, count(DISTINCT event_id) AS held_back
FROM pauses p
LEFT JOIN swipes s ON s.gate_id = p.gate_id AND ts > silent_from AND ts < silent_to AND queued_at >= silent_to
GROUP BY ALL"""


def door_latency_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure door latency against the under-50 ms target in 15-minute windows."""
    return feed_health.compute_door_latency(Tables(spark, data_dir).swipes)


DOOR_LATENCY_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTES, queued_at) AS window_start, count(*) AS measured,
    count(*) FILTER (latency_ms >= 50) AS missed, missed / measured AS missed_share,
    list(latency_ms ORDER BY latency_ms)[(measured * 95 + 99) // 100] AS p95_ms, max(latency_ms) AS max_ms
FROM (SELECT DISTINCT * FROM swipes WHERE latency_ms IS NOT NULL) GROUP BY 1"""


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, invalid, late and future-dated events per gate and day, with subtotals."""
    tables = Tables(spark, data_dir)
    return feed_health.compute_feed_quality(tables.swipes, tables.employees)


FEED_QUALITY_SQL = f"""WITH {VALID_SWIPES_CTE},
deliveries AS (SELECT *, queued_at::DATE AS log_date, event_id IN (SELECT event_id FROM valid) AS is_valid FROM swipes)
SELECT CASE grouping(gate_id, log_date)
        WHEN 0 THEN 'gate_day' WHEN 1 THEN 'gate' WHEN 2 THEN 'day' ELSE 'all' END AS grain,
    gate_id, log_date, count(DISTINCT event_id) AS event_count, count(*) - event_count AS redelivered,
    count(DISTINCT event_id) FILTER (NOT is_valid) AS invalid,
    count(DISTINCT event_id) FILTER (queued_at > ts + INTERVAL 10 MINUTES) AS late,
    count(DISTINCT event_id) FILTER (ts > queued_at) AS ahead
FROM deliveries GROUP BY CUBE (gate_id, log_date) HAVING count(*) > 0"""


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delivery lag from each gate to the broker, to help choose streaming watermark delays."""
    return sketches.estimate_delivery_lag(Tables(spark, data_dir).swipes)


def approx_heavy_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with at least 0.2% of raw swipes, such as shared, cloned or stuck badges."""
    return sketches.find_heavy_hitter_badges(Tables(spark, data_dir).swipes)
