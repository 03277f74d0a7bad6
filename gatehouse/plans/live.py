"""Queries that backfill a streaming job from the stored tables and return its final output.

Historical data is split into `BACKFILL_BATCHES` batches in arrival order. The job processes each batch, stops, and
restarts from its checkpoint for the next one, as a scheduled job would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gatehouse.plans.shared_sql import (
    LOGIN_ATTEMPTS_CTE,
    USER_CHANGES_CTE,
    DAILY_CTE,
    MESSAGES_CTE,
    REPLAYED_SWIPES_CTE,
    VALID_SWIPES_CTE,
    VISITS_FROM_DECISIONS_CTE,
    decision_sql,
)
from gatehouse.sources.feeds import FileFeed, LandingZone, backfill
from gatehouse.sources.scratch import new_scratch_path
from gatehouse.sources.tables import Tables
from gatehouse.streaming.attendance import LiveAttendance, LivePresence
from gatehouse.streaming.base import running
from gatehouse.streaming.directory import DirectoryReplica
from gatehouse.streaming.door_health import SlowDoors
from gatehouse.streaming.in_order import LiveAccess, OverstayAlerts
from gatehouse.streaming.ingest import CleanFeed, SwipeIngest
from gatehouse.streaming.logins import EntryLoginMatches, LiveLogins, LoginOutcomes
from gatehouse.streaming.recovery import LiveRecovery
from gatehouse.streaming.traffic import GateSurges, RepeatedTaps, ShiftTraffic

BACKFILL_BATCHES = 2
FAST_TRIGGER_INTERVAL = "100 milliseconds"

_ON_TIME_CTES = f"""{VALID_SWIPES_CTE},
timely AS (FROM valid WHERE ts BETWEEN queued_at - INTERVAL 10 MINUTES AND queued_at + INTERVAL 10 MINUTES),
decided AS (SELECT *, {decision_sql()} AS decision FROM timely)"""


def swipe_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker backlog into a durable raw log, with exactly-once semantics across restarts."""
    job = SwipeIngest(spark, new_scratch_path(spark, "ingest"))
    for messages in _backfill_streams(
        Tables(spark, data_dir).swipe_backlog, "queued_at"
    ):
        job.start(messages).awaitTermination()
    return job.result().drop("latency_ms")


RAW_LOG_SQL = f"WITH {MESSAGES_CTE} SELECT * EXCLUDE (latency_ms) FROM messages"


def clean_swipes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the swipe stream, and enrich it with each employee's unit."""
    tables = Tables(spark, data_dir)
    job = CleanFeed(spark, new_scratch_path(spark, "clean-feed"))
    for swipes in _backfill_streams(tables.swipes, "queued_at"):
        job.start(swipes, tables.employees).awaitTermination()
    return job.result().drop("queued_at")


CLEAN_SWIPES_SQL = f"WITH {VALID_SWIPES_CTE} SELECT event_id, employee_id, ts, direction, gate_id, unit_id FROM valid"


def live_access_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply anti-passback to the stream, allowing swipes ten minutes out of order and keeping state across restarts."""
    tables = Tables(spark, data_dir)
    job = LiveAccess(spark, new_scratch_path(spark, "live-access"))
    for swipe_feed in _backfill_feeds(tables.swipes, "queued_at"):
        job.start(swipe_feed, tables.employees).awaitTermination()
    job.close()
    return job.result().select("event_id", "employee_id", "ts", "direction", "decision")


LIVE_DECISIONS_SQL = f"""WITH {_ON_TIME_CTES}
SELECT event_id, v.employee_id, v.ts, v.direction, coalesce(decision, 'OUT_OF_TIME') AS decision
FROM valid v LEFT JOIN decided USING (event_id)"""


def overstay_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an employee has been on site for over 16 hours, even if they never swipe again."""
    tables = Tables(spark, data_dir)
    job = OverstayAlerts(spark, new_scratch_path(spark, "overstays"))
    for swipe_feed in _backfill_feeds(tables.swipes, "queued_at"):
        job.start(swipe_feed, tables.employees).awaitTermination()
    job.close()
    return job.result()


OVERSTAYS_SQL = f"""WITH {_ON_TIME_CTES}, {VISITS_FROM_DECISIONS_CTE}
SELECT in_event_id, employee_id, in_ts, in_ts + INTERVAL 16 HOURS AS due_ts
FROM visits WHERE coalesce(out_ts, (SELECT max(ts) FROM timely)) > due_ts"""


def presence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each employee's latest presence status (inside or outside) from the swipe stream."""
    tables = Tables(spark, data_dir)
    job = LivePresence(spark, new_scratch_path(spark, "presence"))
    for swipes in _backfill_streams(tables.swipes, "queued_at"):
        job.start(swipes, tables.employees).awaitTermination()
    return job.result()


LATEST_PRESENCE_SQL = f"""WITH {VALID_SWIPES_CTE}
SELECT employee_id, direction = 'IN' AS inside, event_id AS last_event_id, ts AS last_ts, gate_id AS last_gate_id
FROM valid QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ts DESC, event_id DESC) = 1"""


def daily_attendance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily attendance table from the swipe stream, updating affected days when late swipes arrive."""
    tables = Tables(spark, data_dir)
    job = LiveAttendance(spark, new_scratch_path(spark, "live-attendance"))
    for swipes in _backfill_streams(tables.swipes, "queued_at"):
        job.start(swipes, tables.employees).awaitTermination()
    return job.result().drop("first_in", "last_out")


DAILY_TOTALS_SQL = f"WITH {DAILY_CTE} SELECT employee_id, work_date, visits, open_visits, onsite_us FROM daily"


def live_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the broker backlog into a running job to correct attendance, presence and traffic without a rebuild."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "recovery")
    replay = LandingZone(spark, f"{output_path}/replay", tables.swipe_backlog.schema)
    batches = _backfill_streams(tables.swipes, "queued_at")
    job = LiveRecovery(spark, output_path)
    with running(
        replace(job, every=FAST_TRIGGER_INTERVAL).start(
            next(batches), replay.stream(), tables.employees
        )
    ):
        replay.deliver(tables.swipe_backlog)
    for swipes in batches:
        job.start(swipes, replay.stream(), tables.employees).awaitTermination()
    return job.result().select(
        "employee_id",
        "work_date",
        "entries",
        "exits",
        "recovered",
        "onsite_us",
        "inside_after",
    )


RECOVERED_DAYS_SQL = f"""WITH {REPLAYED_SWIPES_CTE}, {DAILY_CTE.replace("FROM swipes s", "FROM replayed s")},
tallies AS (
    SELECT employee_id, ts::DATE AS work_date, count(*) FILTER (direction = 'IN') AS entries,
        count(*) FILTER (direction = 'OUT') AS exits, count(*) FILTER (origin = 'replayed') AS recovered,
        last(direction ORDER BY ts, event_id) = 'IN' AS inside_after
    FROM valid GROUP BY 1, 2)
SELECT employee_id, work_date, coalesce(entries, 0) AS entries, coalesce(exits, 0) AS exits,
    coalesce(recovered, 0) AS recovered, coalesce(onsite_us, 0) AS onsite_us,
    last_value(inside_after IGNORE NULLS) OVER (PARTITION BY employee_id ORDER BY work_date) AS inside_after
FROM tallies FULL JOIN daily USING (employee_id, work_date)"""


def shift_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and exits per 15-minute window and flag daily shift-change peaks for the traffic dashboard."""
    tables = Tables(spark, data_dir)
    job = ShiftTraffic(spark, new_scratch_path(spark, "traffic"))
    for swipes in _backfill_streams(tables.swipes, "queued_at"):
        job.start(swipes, tables.employees).awaitTermination()
    return job.result()


SHIFT_TRAFFIC_SQL = f"""WITH {VALID_SWIPES_CTE},
counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, ts) AS window_start,
        count(*) FILTER (direction = 'IN') AS entries, count(*) FILTER (direction = 'OUT') AS exits
    FROM valid GROUP BY 1)
SELECT *,
    (row_number() OVER (PARTITION BY window_start::DATE ORDER BY entries + exits DESC, window_start))::INT AS day_rank,
    day_rank <= 3 AS is_peak
FROM counts"""


def gate_surge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic surges at gates using 15-minute windows that slide every five minutes."""
    tables = Tables(spark, data_dir)
    job = GateSurges(spark, new_scratch_path(spark, "surges"))
    for swipes in _backfill_streams(tables.swipes, "queued_at"):
        job.start(swipes, tables.employees).awaitTermination()
    return job.result()


GATE_SURGES_SQL = f"""WITH {VALID_SWIPES_CTE},
placed AS (
    SELECT gate_id, direction, time_bucket(INTERVAL 5 MINUTES, ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM valid WHERE gate_id IS NOT NULL)
SELECT gate_id, window_start,
    count(*) FILTER (direction = 'IN') AS entries, count(*) FILTER (direction = 'OUT') AS exits
FROM placed GROUP BY 1, 2 HAVING count(*) >= 10"""


def repeated_taps_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect repeated taps of a badge at the same gate, which suggest a stuck door or badge passback."""
    tables = Tables(spark, data_dir)
    job = RepeatedTaps(spark, new_scratch_path(spark, "taps"))
    for swipes in _backfill_streams(tables.swipes, "queued_at"):
        job.start(swipes, tables.employees).awaitTermination()
    return job.result()


REPEATED_TAPS_SQL = f"""WITH {VALID_SWIPES_CTE},
marked AS (
    SELECT *, (ts <= lag(ts) OVER (PARTITION BY employee_id, gate_id ORDER BY ts) + INTERVAL 30 SECONDS)
        IS NOT TRUE AS opens
    FROM valid WHERE gate_id IS NOT NULL)
SELECT employee_id, gate_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS taps,
    count(*) FILTER (direction = 'IN') AS entries
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY employee_id, gate_id ORDER BY ts) AS run FROM marked)
GROUP BY employee_id, gate_id, run HAVING taps >= 3"""


def slow_doors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and maximum latency of swipes that miss the 50 ms target, per gate and 15-minute window."""
    job = SlowDoors(spark, new_scratch_path(spark, "slow-doors"))
    for swipes in _backfill_streams(Tables(spark, data_dir).swipes, "queued_at"):
        job.start(swipes).awaitTermination()
    return job.result()


SLOW_DOORS_SQL = """
SELECT gate_id, time_bucket(INTERVAL 15 MINUTES, queued_at) AS window_start, count(DISTINCT event_id) AS missed,
    max(latency_ms) AS max_ms
FROM swipes WHERE latency_ms >= 50 GROUP BY 1, 2"""


def login_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and malformed requests per hour in the login stream."""
    tables = Tables(spark, data_dir)
    job = LoginOutcomes(spark, new_scratch_path(spark, "login-outcomes"))
    for requests in _backfill_streams(tables.login_log, "ts"):
        job.start(requests, tables.auth_users).awaitTermination()
    return job.result()


LOGIN_OUTCOMES_SQL = f"""WITH {LOGIN_ATTEMPTS_CTE}
SELECT date_trunc('hour', r.ts) AS hour_start, count(*) AS requests, count(*) FILTER (a.succeeded) AS succeeded,
    count(*) FILTER (NOT a.succeeded) AS failed, count(*) FILTER (a.succeeded IS NULL) AS malformed
FROM requests r LEFT JOIN attempts a USING (request_id) GROUP BY 1"""


def live_login_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate streaming logins against the directory as of each attempt, so account edits take effect immediately."""
    tables = Tables(spark, data_dir)
    job = LiveLogins(spark, new_scratch_path(spark, "live-logins"))
    batches = zip(
        _backfill_streams(tables.login_log, "ts"),
        _backfill_streams(tables.admin_changes, "changed_at"),
        strict=True,
    )
    for requests, edits in batches:
        job.start(requests, edits, tables.auth_users).awaitTermination()
    return job.result()


LIVE_LOGINS_SQL = f"""WITH {LOGIN_ATTEMPTS_CTE}, {USER_CHANGES_CTE},
versions AS (
    SELECT id AS user_id, NULL AS change_id, NULL AS changed_at, username, is_active, is_staff FROM auth_users
    UNION ALL
    SELECT user_id, change_id, changed_at, if(op = 'delete', NULL, account.username), account.is_active,
        account.is_staff
    FROM changes),
holders AS (
    SELECT request_id, v.* FROM claims c JOIN versions v ON v.username = c.employee_id
    WHERE (v.changed_at > c.ts) IS NOT TRUE AND NOT EXISTS (
        FROM changes later WHERE later.user_id = v.user_id AND later.changed_at <= c.ts
            AND (later.change_id <= v.change_id) IS NOT TRUE)
    QUALIFY user_id = min(user_id) OVER (PARTITION BY request_id))
SELECT request_id, ts, employee_id, user_id, change_id,
    CASE WHEN user_id IS NULL THEN 'UNKNOWN_USER' WHEN is_active IS NOT TRUE THEN 'INACTIVE'
        WHEN credential_ok IS NOT TRUE THEN 'BAD_CREDENTIAL' ELSE 'OK' END AS outcome,
    if(outcome = 'OK', is_staff, NULL) AS is_staff
FROM claims LEFT JOIN holders USING (request_id) WHERE employee_id <> ''"""


def entry_login_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify badge entries by joining them to the same employee's successful logins in the next 30 minutes."""
    tables = Tables(spark, data_dir)
    job = EntryLoginMatches(spark, new_scratch_path(spark, "matches"))
    batches = zip(
        _backfill_streams(tables.swipes, "queued_at"),
        _backfill_streams(tables.login_log, "ts"),
        strict=True,
    )
    for swipes, requests in batches:
        job.start(
            swipes, requests, tables.employees, tables.auth_users
        ).awaitTermination()
    return job.result()


ENTRY_LOGIN_MATCHES_SQL = f"""WITH {VALID_SWIPES_CTE}, {LOGIN_ATTEMPTS_CTE}
SELECT event_id, request_id, employee_id, v.ts AS entry_ts, a.ts AS login_ts
FROM valid v JOIN attempts a USING (employee_id)
WHERE direction = 'IN' AND succeeded AND a.ts BETWEEN v.ts AND v.ts + INTERVAL 30 MINUTES"""


def directory_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an account status replica from the admin edit stream, handling out-of-order and duplicate events."""
    tables = Tables(spark, data_dir)
    job = DirectoryReplica(spark, new_scratch_path(spark, "replica"))
    for edits in _backfill_streams(tables.admin_changes, "changed_at"):
        job.start(edits, tables.auth_users).awaitTermination()
    return job.result()


ACCOUNT_STATUS_SQL = f"""WITH {USER_CHANGES_CTE},
winners AS (
    SELECT user_id, change_id, op = 'delete' AS deleted, if(deleted, NULL, account) AS kept
    FROM changes QUALIFY change_id = max(change_id) OVER (PARTITION BY user_id))
SELECT user_id, change_id AS last_change_id, deleted, kept.username, kept.is_staff, kept.is_superuser, kept.is_active
FROM winners
UNION ALL
SELECT id, NULL, false, username, is_staff, is_superuser, is_active
FROM auth_users WHERE id NOT IN (SELECT user_id FROM winners)"""


def _backfill_streams(history_df: DataFrame, clock: str) -> Iterator[DataFrame]:
    return (feed.stream() for feed in _backfill_feeds(history_df, clock))


def _backfill_feeds(history_df: DataFrame, clock: str) -> Iterator[FileFeed]:
    return backfill(
        history_df,
        clock,
        new_scratch_path(history_df.sparkSession, "landing"),
        BACKFILL_BATCHES,
    )
