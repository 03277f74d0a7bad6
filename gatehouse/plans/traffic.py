"""Queries on door traffic and occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import occupancy, traffic
from gatehouse.operators.access import apply_anti_passback, pair_visits
from gatehouse.operators.sketches import estimate_rolling_gate_users
from gatehouse.operators.swipes import get_swipe_period, get_valid_swipes
from gatehouse.plans.shared_sql import CALENDAR_CTE, VALID_SWIPES_CTE, VISITS_CTE
from gatehouse.sources.tables import Tables


def gate_traffic_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest 15-minute windows per gate and day, used to size doors for shift changes."""
    tables = Tables(spark, data_dir)
    valid_swipes_df = get_valid_swipes(tables.swipes, tables.employees)
    peaks_df = traffic.find_traffic_peaks(
        traffic.aggregate_traffic_windows(valid_swipes_df, ["gate_id"]), ["gate_id"]
    )
    return peaks_df.select(
        "gate_id", "window_start", "day_rank", "entries", "exits", "day_share"
    )


GATE_TRAFFIC_PEAKS_SQL = f"""WITH {VALID_SWIPES_CTE},
counts AS (
    SELECT gate_id, time_bucket(INTERVAL 15 MINUTES, ts) AS window_start, count(*) AS total,
        count(*) FILTER (direction = 'IN') AS entries, count(*) FILTER (direction = 'OUT') AS exits
    FROM valid GROUP BY 1, 2)
SELECT gate_id, window_start, (row_number() OVER (d ORDER BY total DESC, window_start))::INT AS day_rank,
    entries, exits,
    total / sum(total) OVER d AS day_share
FROM counts WINDOW d AS (PARTITION BY gate_id, window_start::DATE) QUALIFY day_rank <= 3"""


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a heat map of door traffic by weekday and 15-minute slot, which shows recurring shift changes."""
    tables = Tables(spark, data_dir)
    windows_df = traffic.aggregate_traffic_windows(
        get_valid_swipes(tables.swipes, tables.employees)
    )
    return traffic.build_weekly_profile(
        windows_df, get_swipe_period(tables.swipes, tables.employees)
    )


WEEKLY_TRAFFIC_PROFILE_SQL = f"""WITH {VALID_SWIPES_CTE}, {CALENDAR_CTE},
slots AS (SELECT work_date, unnest(range(96))::INT AS slot_no FROM calendar),
counts AS (
    SELECT work_date, slot_no,
        count(*) FILTER (direction = 'IN') AS entries, count(*) FILTER (direction = 'OUT') AS exits
    FROM slots LEFT JOIN valid ON ts::DATE = work_date AND hour(ts) * 4 + minute(ts) // 15 = slot_no GROUP BY 1, 2)
SELECT isodow(work_date)::INT AS weekday_no, slot_no, count(*)::INT AS day_count,
    avg(entries) AS mean_entries, avg(exits) AS mean_exits, max(entries + exits) AS max_swipes
FROM counts GROUP BY 1, 2"""


def gate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits by entry gate and exit gate to show how people move through the site."""
    tables = Tables(spark, data_dir)
    return traffic.compute_gate_flows(pair_visits(tables.swipes, tables.employees))


GATE_FLOWS_SQL = f"""WITH {VISITS_CTE}
SELECT in_gate_id, out_gate_id, count(*) AS visits, count(DISTINCT employee_id) AS people,
    avg(duration_us) / 1e6 AS mean_duration_s, count(*) / sum(count(*)) OVER (PARTITION BY in_gate_id) AS entry_share
FROM visits WHERE out_ts IS NOT NULL GROUP BY 1, 2"""


def occupancy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of people on site at 15-minute intervals."""
    tables = Tables(spark, data_dir)
    return occupancy.build_occupancy_timeline(
        apply_anti_passback(tables.swipes, tables.employees)
    )


OCCUPANCY_TIMELINE_SQL = f"""WITH {VISITS_CTE},
marks AS (
    SELECT unnest(range(time_bucket(INTERVAL 15 MINUTES, min(ts)), max(ts) + INTERVAL 15 MINUTES, INTERVAL 15 MINUTES))
        AS at_ts
    FROM valid)
SELECT at_ts, count(in_ts) AS inside, inside - lag(inside, 1, 0) OVER (ORDER BY at_ts) AS net_change
FROM marks LEFT JOIN visits ON in_ts <= at_ts AND at_ts < coalesce(out_ts, 'infinity') GROUP BY at_ts"""


def approx_rolling_gate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users per gate and day over a rolling seven-day window."""
    tables = Tables(spark, data_dir)
    valid_swipes_df = get_valid_swipes(tables.swipes, tables.employees)
    return estimate_rolling_gate_users(valid_swipes_df, days=7).withColumnRenamed(
        "people", "people_7d"
    )
