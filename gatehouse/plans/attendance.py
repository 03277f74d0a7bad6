"""Queries on per-employee attendance."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gatehouse.concurrency import run_concurrently
from gatehouse.jobs.refresh import correct_attendance, refresh_attendance, revised_days
from gatehouse.operators import access, attendance, companions
from gatehouse.operators.period import Period
from gatehouse.operators.swipes import get_swipe_period
from gatehouse.plans.shared_sql import (
    CALENDAR_CTE,
    DAILY_CTE,
    REPLAYED_SWIPES_CTE,
    VISITS_CTE,
    daily_cte,
)
from gatehouse.sources.scratch import new_scratch_path
from gatehouse.sources.tables import Tables

SITE_ZONE = "America/Chicago"
NIGHTLY_CUTOFFS = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (27, 28, 29))


def pair_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each granted entry with its exit and return one row per visit, with its duration."""
    visits = _load_visits(Tables(spark, data_dir))
    return visits.select(
        "in_event_id", "employee_id", "in_ts", "out_event_id", "out_ts", "duration_us"
    )


VISITS_SQL = f"WITH {VISITS_CTE} SELECT in_event_id, employee_id, in_ts, out_event_id, out_ts, duration_us FROM visits"


def daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's first entry, last exit, visit count and time on site for every UTC day present."""
    return attendance.daily_attendance(
        _load_visits(Tables(spark, data_dir)).drop("unit_id")
    )


DAILY_ATTENDANCE_SQL = f"WITH {DAILY_CTE} SELECT * EXCLUDE (unit_id) FROM daily"


def daily_attendance_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily attendance in the `SITE_ZONE` time zone, where DST transition days last 23 or 25 hours."""
    return attendance.daily_attendance(
        _load_visits(Tables(spark, data_dir)).drop("unit_id"), SITE_ZONE
    ).drop("open_visits")


LOCAL_ATTENDANCE_SQL = (
    f"WITH {daily_cte(SITE_ZONE)} SELECT * EXCLUDE (unit_id, open_visits) FROM daily"
)


def monthly_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each employee's monthly timesheet, with daily time on site and overtime beyond eight hours a day."""
    tables = Tables(spark, data_dir)
    daily, period = _load_daily_attendance_and_period(tables)
    return attendance.build_monthly_timesheet(daily, tables.employees, period)


MONTHLY_TIMESHEET_SQL = f"""WITH {DAILY_CTE},
month_days AS (
    SELECT unnest(generate_series(date_trunc('month', min(ts))::DATE, last_day(max(ts)::DATE), INTERVAL 1 DAY))::DATE
        AS work_date
    FROM valid)
SELECT employee_id, date_trunc('month', work_date)::DATE AS month_start, count(d.onsite_us)::INT AS days_present,
    coalesce(sum(d.onsite_us), 0)::BIGINT AS onsite_us,
    sum(greatest(d.onsite_us - epoch_us(INTERVAL 8 HOURS), 0))::BIGINT AS extra_us,
    list(coalesce(d.onsite_us, 0) ORDER BY work_date) AS daily_us
FROM (SELECT employee_id, work_date FROM employees, month_days) LEFT JOIN daily d USING (employee_id, work_date)
GROUP BY 1, 2"""


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every streak of five or more consecutive days on which an employee was not on site."""
    tables = Tables(spark, data_dir)
    daily, period = _load_daily_attendance_and_period(tables)
    return attendance.find_absence_streaks(daily, tables.employees, period)


ABSENCE_STREAKS_SQL = f"""WITH {DAILY_CTE}, {CALENDAR_CTE},
absences AS (SELECT employee_id, work_date FROM employees, calendar EXCEPT SELECT employee_id, work_date FROM daily),
streaks AS (
    SELECT *, work_date - (row_number() OVER (PARTITION BY employee_id ORDER BY work_date))::INT AS streak
    FROM absences)
SELECT employee_id, min(work_date) AS first_date, max(work_date) AS last_date, count(*)::INT AS absent_days,
    max(work_date) = (SELECT max(work_date) FROM calendar) AS ongoing
FROM streaks GROUP BY employee_id, streak HAVING absent_days >= 5"""


def work_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize visits into work shifts, allowing breaks of up to two hours, and report break and rest times."""
    return attendance.merge_visits_into_shifts(_load_visits(Tables(spark, data_dir)))


WORK_SHIFTS_SQL = f"""WITH {VISITS_CTE},
paused AS (
    SELECT *,
        epoch_us(in_ts) - epoch_us(lag(out_ts) OVER (PARTITION BY employee_id ORDER BY in_ts, in_event_id)) AS pause,
        coalesce(pause > epoch_us(INTERVAL 2 HOURS), true) AS opens
    FROM visits WHERE out_ts IS NOT NULL),
shifts AS (SELECT *, sum(opens::INT) OVER (PARTITION BY employee_id ORDER BY in_ts, in_event_id) AS shift FROM paused)
SELECT employee_id, shift::BIGINT AS shift_no, min(in_ts) AS start_ts, max(out_ts) AS end_ts, count(*) AS visits,
    sum(duration_us)::BIGINT AS onsite_us, coalesce(sum(pause) FILTER (NOT opens), 0)::BIGINT AS break_us,
    max(pause) FILTER (opens) AS rest_before_us
FROM shifts GROUP BY 1, 2"""


def teammate_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and how long each pair of teammates was on site together."""
    tables = Tables(spark, data_dir)
    return companions.compute_teammate_overlap(_load_visits(tables), tables.employees)


TEAMMATE_OVERLAP_SQL = f"""WITH {VISITS_CTE}
SELECT a.employee_id AS employee_a, b.employee_id AS employee_b, a.unit_id, count(*) AS meetings,
    sum(epoch_us(least(a.out_ts, b.out_ts)) - epoch_us(greatest(a.in_ts, b.in_ts)))::BIGINT AS overlap_us,
    max(least(a.out_ts, b.out_ts)) AS last_together
FROM visits a JOIN visits b ON a.unit_id = b.unit_id AND a.employee_id < b.employee_id
WHERE a.duration_us > 0 AND b.duration_us > 0 AND a.in_ts < b.out_ts AND b.in_ts < a.out_ts GROUP BY 1, 2, 3"""


def replay_attendance_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stored daily attendance after an outage replay and return the employee-days whose time on site changed."""
    return correct_attendance(
        Tables(spark, data_dir), new_scratch_path(spark, "corrections")
    )


ATTENDANCE_CORRECTIONS_SQL = f"""WITH {REPLAYED_SWIPES_CTE},
before_replay AS ({DAILY_ATTENDANCE_SQL}),
after_replay AS (WITH swipes AS (SELECT * FROM replayed), {DAILY_CTE} SELECT * FROM daily)
SELECT employee_id, work_date,
    CASE WHEN b.onsite_us IS NULL THEN 'inserted' WHEN a.onsite_us IS NULL THEN 'deleted' ELSE 'updated' END AS action,
    b.onsite_us AS old_onsite_us, a.onsite_us AS new_onsite_us
FROM before_replay b FULL JOIN after_replay a USING (employee_id, work_date)
WHERE b.onsite_us IS DISTINCT FROM a.onsite_us"""


def attendance_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh stored attendance with each nightly batch of swipes and return the revised days."""
    tables = Tables(spark, data_dir)
    target_dir = new_scratch_path(spark, "refresh")
    for cutoff in (*NIGHTLY_CUTOFFS, None):
        refresh_attendance(tables, target_dir, cutoff)
    return revised_days(spark, target_dir)


_DAILY_PER_RUN_SQL = " UNION ALL ".join(
    f"(WITH swipes AS (FROM log WHERE queued_at < '{cutoff}'), {DAILY_CTE} SELECT {run_no} AS run_no, * FROM daily)"
    for run_no, cutoff in enumerate([*NIGHTLY_CUTOFFS, "infinity"], 1)
)

REVISED_DAYS_SQL = f"""WITH log AS (FROM swipes),
after_run AS (
    SELECT run_no, employee_id, work_date, onsite_us, (first_in, last_out, visits, open_visits, onsite_us) AS figures
    FROM ({_DAILY_PER_RUN_SQL})),
before_run AS (SELECT * REPLACE (run_no + 1 AS run_no) FROM after_run WHERE run_no <= {len(NIGHTLY_CUTOFFS)})
SELECT run_no, work_date, count(*) - count(b.onsite_us) AS inserted,
    count(a.onsite_us + b.onsite_us) FILTER (a.figures IS DISTINCT FROM b.figures) AS updated,
    count(*) - count(a.onsite_us) AS deleted, count(a.onsite_us) AS present,
    coalesce(sum(a.onsite_us), 0)::BIGINT AS onsite_us
FROM before_run b FULL JOIN after_run a USING (run_no, employee_id, work_date)
GROUP BY 1, 2 HAVING inserted + updated + deleted > 0"""


def _load_visits(tables: Tables) -> DataFrame:
    return access.pair_visits(tables.swipes, tables.employees)


def _load_daily_attendance_and_period(tables: Tables) -> tuple[DataFrame, Period]:
    visits, period = run_concurrently(
        tables.spark,
        lambda: _load_visits(tables),
        lambda: get_swipe_period(tables.swipes, tables.employees),
    )
    return attendance.daily_attendance(visits.drop("unit_id")), period
