"""SparkSession factory and configuration helpers for the CLI and tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_PUSHDOWN_VALUES = 256

# Performance tuning only: every operator returns the same rows with Spark's default configuration.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # IN lists up to this size are pushed down to Parquet per value. Longer lists skip pages only by their min/max.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_VALUES),
}
_BASE_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Every micro-batch runs the same few dozen plans. These two settings allow codegen reuse, even across restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. Cluster configuration and `settings` take precedence over `SQL_DEFAULTS`."""
    builder = SparkSession.builder.appName("gatehouse").config(
        map={**_BASE_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply(spark, get_unset_defaults(spark, SQL_DEFAULTS))
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `defaults` that are not already set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, changes: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore their previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in changes}
    _apply(spark, changes)
    try:
        yield
    finally:
        _apply(spark, previous_settings)


def _apply(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
