"""Scratch storage in the cluster's shared checkpoint directory, where intermediate data survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gatehouse.sources import files

Materializer = Callable[[DataFrame, str], DataFrame]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under `spark.checkpoint.dir`."""
    return f"{_get_scratch_root(spark)}/gatehouse/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage, enables column pruning, and gives the optimizer accurate sizes for join planning. As
    with Spark's own checkpoints, the files remain until the directory's retention policy removes them.
    """
    return _parquet_round_trip(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` variant whose tables are deleted on exit, so a long-running stream does not leak files."""
    with files.temporary_folder(
        spark, f"{_get_scratch_root(spark)}/gatehouse"
    ) as temp_dir:
        yield lambda rows, purpose: _parquet_round_trip(rows, f"{temp_dir}/{purpose}")


def _parquet_round_trip(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="gatehouse-")).as_uri()
