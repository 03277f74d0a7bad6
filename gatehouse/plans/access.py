"""Queries on access decisions: anti-passback, presence, violations, audits and companions."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from gatehouse.jobs.decisions import (
    ScheduledDecisions,
    decide_access,
    export_audit_trail,
)
from gatehouse.jobs.swipe_log import compact_log
from gatehouse.jobs.terms import close_terms
from gatehouse.operators import access, audit, companions
from gatehouse.operators.swipes import get_swipe_period
from gatehouse.plans.shared_sql import DECISIONS_CTE, VALID_SWIPES_CTE, decision_sql
from gatehouse.sources.scratch import new_scratch_path
from gatehouse.sources.tables import Tables

PRESENCE_AS_OF = datetime(2025, 3, 18, 14, tzinfo=UTC)
RUN_BOUNDARIES = (datetime(2025, 3, 10, tzinfo=UTC), datetime(2025, 3, 24, tzinfo=UTC))
AUDITED_DAYS = 7


def access_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the authoritative anti-passback decision for every valid swipe: re-entry without an exit is denied."""
    return decide_access(Tables(spark, data_dir), new_scratch_path(spark, "decisions"))


ACCESS_DECISIONS_SQL = f"WITH {DECISIONS_CTE} SELECT event_id, employee_id, ts, direction, gate_id, decision FROM decided"


def incremental_access_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the log in three incremental runs, each from the previous state, and count decisions per run and employee."""
    tables = Tables(spark, data_dir)
    job = ScheduledDecisions(spark, new_scratch_path(spark, "runs"))
    for run_no, (start, end) in enumerate(pairwise([None, *RUN_BOUNDARIES, None]), 1):
        job.run(tables, run_no, start, end)
    return job.states.read()


DECISIONS_PER_RUN_SQL = f"""WITH {DECISIONS_CTE},
in_runs AS (
    SELECT *, 1 + (ts >= '{RUN_BOUNDARIES[0]}')::INT + (ts >= '{RUN_BOUNDARIES[1]}')::INT AS own_run FROM decided),
so_far AS (SELECT *, unnest(generate_series(own_run, 3))::INT AS run_no FROM in_runs)
SELECT run_no, employee_id,
    coalesce(last(direction = 'IN' ORDER BY ts, event_id) FILTER (own_run < run_no), false) AS inside_before,
    count(*) FILTER (own_run = run_no AND decision = 'GRANTED') AS granted,
    count(*) FILTER (own_run = run_no AND decision = 'DENIED_PASSBACK') AS denied,
    count(*) FILTER (own_run = run_no AND decision = 'UNMATCHED_EXIT') AS unmatched_exits,
    last(direction = 'IN' ORDER BY ts, event_id) AS inside_after
FROM so_far GROUP BY run_no, employee_id"""


def presence_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's presence at `PRESENCE_AS_OF`, used to rebuild the doors' anti-passback cache."""
    tables = Tables(spark, data_dir)
    return access.get_presence(tables.swipes, tables.employees, PRESENCE_AS_OF)


PRESENCE_SQL = f"""WITH {VALID_SWIPES_CTE}
SELECT e.employee_id, coalesce(direction = 'IN', false) AS inside,
    event_id AS last_event_id, ts AS last_ts, gate_id AS last_gate_id
FROM employees e LEFT JOIN valid v ON v.employee_id = e.employee_id AND ts <= '{PRESENCE_AS_OF}'
QUALIFY row_number() OVER (PARTITION BY e.employee_id ORDER BY ts DESC, event_id DESC) = 1"""


def audit_trail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each employee's entry and exit history for auditors, with sequence numbers, names and decisions."""
    return export_audit_trail(Tables(spark, data_dir), new_scratch_path(spark, "audit"))


AUDIT_TRAIL_SQL = f"""WITH {DECISIONS_CTE}
SELECT employee_id, row_number() OVER (PARTITION BY employee_id ORDER BY ts, event_id) AS seq_no,
    event_id, ts, direction, gate_id, decision, first_name, last_name
FROM decided LEFT JOIN auth_users ON username = employee_id"""


def weekly_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last week's audit trail, resuming sequence numbers and decisions from earlier terms' closing balances."""
    source_tables = Tables(spark, data_dir)
    target_dir = new_scratch_path(spark, "weekly-audit")
    compact_log(source_tables, target_dir)
    compacted_tables = Tables(spark, target_dir, data_dir)
    close_terms(compacted_tables, target_dir)
    _, last_week = get_swipe_period(
        source_tables.swipes, source_tables.employees
    ).split_off(AUDITED_DAYS)
    return export_audit_trail(compacted_tables, target_dir, last_week)


WEEKLY_AUDIT_SQL = f"FROM ({AUDIT_TRAIL_SQL}) QUALIFY ts::DATE > max(ts::DATE) OVER () - {AUDITED_DAYS}"


def top_violators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 employees with the most anti-passback violations."""
    return audit.get_top_violators(_decisions(spark, data_dir), 50)


TOP_VIOLATORS_SQL = f"""WITH {DECISIONS_CTE},
tallies AS (
    SELECT employee_id, count(*) AS swipe_count, count(*) FILTER (decision = 'DENIED_PASSBACK') AS denied,
        count(*) FILTER (decision = 'UNMATCHED_EXIT') AS unmatched_exits
    FROM decided GROUP BY employee_id)
SELECT (row_number() OVER (ORDER BY denied DESC, unmatched_exits DESC, employee_id))::INT AS row_no, *
FROM tallies WHERE denied + unmatched_exits > 0 QUALIFY row_no <= 50"""


def violations_by_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count denials and unmatched exits per gate, to identify doors that people pass without swiping."""
    return audit.summarize_violations(_decisions(spark, data_dir), "gate_id")


VIOLATIONS_BY_GATE_SQL = f"""WITH {DECISIONS_CTE}
SELECT gate_id, count(*) AS swipe_count, count(*) FILTER (decision = 'DENIED_PASSBACK') AS denied,
    count(*) FILTER (decision = 'UNMATCHED_EXIT') AS unmatched_exits,
    count(DISTINCT employee_id) FILTER (decision <> 'GRANTED') AS violators,
    (denied + unmatched_exits) / swipe_count AS violation_rate
FROM decided GROUP BY gate_id"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of ten swipes per gate and decision, for manual review."""
    return audit.sample_decisions(_decisions(spark, data_dir), 10)


def late_decision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swipes whose decision differs in arrival order, to measure the impact of late and out-of-order events."""
    tables = Tables(spark, data_dir)
    return audit.find_late_decision_changes(tables.swipes, tables.employees)


LATE_DECISION_CHANGES_SQL = f"""WITH {DECISIONS_CTE}
SELECT event_id, employee_id, ts, queued_at, {decision_sql("queued_at")} AS arrival_decision, decision AS final_decision
FROM decided QUALIFY arrival_decision <> final_decision"""


def close_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find badge pairs that repeatedly pass a gate seconds apart, suggesting close following or one person carrying both."""
    tables = Tables(spark, data_dir)
    return companions.find_close_followers(tables.swipes, tables.employees)


CLOSE_FOLLOWERS_SQL = f"""WITH {VALID_SWIPES_CTE},
queued AS (
    SELECT employee_id, ts, lag(employee_id) OVER w AS leader, lag(ts) OVER w AS leader_ts
    FROM valid WHERE gate_id IS NOT NULL WINDOW w AS (PARTITION BY gate_id, direction ORDER BY ts, event_id))
SELECT least(leader, employee_id) AS employee_a, greatest(leader, employee_id) AS employee_b, count(*) AS passages,
    count(DISTINCT ts::DATE) AS day_count, count(*) FILTER (leader < employee_id) AS a_first
FROM queued WHERE leader <> employee_id AND ts <= leader_ts + INTERVAL 5 SECONDS GROUP BY 1, 2 HAVING day_count >= 5"""


def companion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the close-follower graph, for contact tracing."""
    return companions.find_companion_clusters(close_followers(spark, data_dir))


COMPANION_CLUSTERS_SQL = f"""WITH RECURSIVE pairs AS ({CLOSE_FOLLOWERS_SQL}),
links AS (SELECT employee_a AS a, employee_b AS b FROM pairs UNION ALL SELECT employee_b, employee_a FROM pairs),
connected AS (SELECT a, a AS b FROM links UNION SELECT c.a, l.b FROM connected c JOIN links l ON l.a = c.b)
SELECT a AS employee_id, min(b) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM links l WHERE l.a = c.a) AS links
FROM connected c GROUP BY a"""


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return access.apply_anti_passback(tables.swipes, tables.employees)
