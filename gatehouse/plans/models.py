"""Queries that fit models to swipe data. The forecasts hold out the last week of the log for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import anomalies, forecasts, missed_exits, shift_patterns
from gatehouse.operators.access import apply_anti_passback
from gatehouse.operators.swipes import (
    get_entry_days,
    is_entry,
    get_swipe_period,
    get_valid_swipes,
)
from gatehouse.sources.tables import Tables

HOLDOUT_DAYS = 7


def shift_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into four shift patterns by entry time, since no shift schedule is recorded."""
    tables = Tables(spark, data_dir)
    return shift_patterns.shift_patterns(
        get_valid_swipes(tables.swipes.where(is_entry()), tables.employees)
    )


def gate_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly traffic per gate, to scale the door service ahead of shift changes."""
    tables = Tables(spark, data_dir)
    train_period, holdout_period = get_swipe_period(
        tables.swipes, tables.employees
    ).split_off(HOLDOUT_DAYS)
    valid_swipes = get_valid_swipes(tables.swipes, tables.employees)
    return forecasts.forecast_gate_traffic(valid_swipes, train_period, holdout_period)


def attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each employee's next-day attendance probability for staff planning."""
    tables = Tables(spark, data_dir)
    train_period, holdout_period = get_swipe_period(
        tables.swipes, tables.employees
    ).split_off(HOLDOUT_DAYS)
    entry_days = get_entry_days(tables.swipes, tables.employees)
    return forecasts.forecast_attendance(
        entry_days, tables.employees, train_period, holdout_period
    )


def missed_exit_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the exit time for each entry with a missing exit swipe, to correct inflated hours."""
    tables = Tables(spark, data_dir)
    return missed_exits.estimate_missed_exits(tables.swipes, tables.employees)


def badge_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each employee-day by its deviation from employee and team baselines, to detect badge misuse."""
    tables = Tables(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        apply_anti_passback(tables.swipes, tables.employees)
    )
