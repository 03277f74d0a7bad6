"""Helpers for collecting scan and shuffle metrics from the Spark event log and for injecting storage failures."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from gatehouse.sources import files

COUNTERS = [
    ("Input Metrics", "Records Read"),
    ("Shuffle Write Metrics", "Shuffle Records Written"),
    ("Shuffle Read Metrics", "Total Records Read"),
]


class Task(NamedTuple):
    rows_scanned: int
    rows_sent: int
    rows_received: int


def collect_stage_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[list[Task]]:
    """Run `action` and return its task metrics, grouped by stage.

    Uses a temporary listener because enabling Spark's own event logging would capture the whole test session.
    """
    jvm = spark.sparkContext._jvm
    scala_sc = spark.sparkContext._jsc.sc()
    log_name = f"events-{uuid.uuid4().hex}"
    conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    scala_sc.addSparkListener(listener)
    try:
        action()
    finally:
        scala_sc.listenerBus().waitUntilEmpty()
        scala_sc.removeSparkListener(listener)
        listener.stop()

    tasks_by_stage = defaultdict(list)
    for line in (log_dir / log_name).read_text().splitlines():
        if line.startswith('{"Event":"SparkListenerTaskEnd"') and "Task Metrics" in (
            event := json.loads(line)
        ):
            tasks_by_stage[event["Stage ID"]].append(
                Task(
                    *[
                        event["Task Metrics"][group][metric]
                        for group, metric in COUNTERS
                    ]
                )
            )
    return list(tasks_by_stage.values())


def collect_total_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> Task:
    """Run `action` and return its metrics summed over all tasks."""
    return Task(
        *map(
            sum,
            zip(
                *(
                    task
                    for stage in collect_stage_metrics(spark, log_dir, action)
                    for task in stage
                ),
                strict=True,
            ),
        )
    )


def corrupt_files(paths: Iterable[Path]) -> None:
    """Overwrite files with invalid data so that any job reading them fails. `paths` must not be empty."""
    assert [path.write_bytes(b"damaged on purpose") for path in paths]


@contextmanager
def failing_commit(marker_part: str) -> Iterator[None]:
    """Inject a write failure for marker paths containing `marker_part` and assert that the block raises it."""
    original_create = files.create

    def create_or_fail(spark: SparkSession, path: str, text: str) -> bool:
        if marker_part in path:
            raise OSError("made-up disk failure")
        return original_create(spark, path, text)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="made-up disk failure"
    ):
        monkeypatch.setattr(files, "create", create_or_fail)
        yield
