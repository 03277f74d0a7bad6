"""Hadoop FileSystem helpers that work on any storage Spark supports."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_RENAME_LOCK = threading.Lock()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists as a file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def stamp(spark: SparkSession, path: str) -> list[int]:
    """Return the size and modification time (epoch microseconds) of a file or directory, for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return [
        size(spark, path),
        fs.getFileStatus(hadoop_path).getModificationTime() * 1000,
    ]


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants."""
    resolved_paths = [
        _resolve_hadoop_path(spark, path),
        _resolve_hadoop_path(spark, folder),
    ]
    path_uri, folder_uri = (
        fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved_paths
    )
    return f"{path_uri}/".startswith(f"{folder_uri}/")


def touch(spark: SparkSession, path: str) -> None:
    """Set a file's modification time to now, if it still exists and the file system supports it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        fs.setTimes(hadoop_path, time.time_ns() // 1_000_000, -1)
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            raise


def move_without_overwrite(spark: SparkSession, path: str, target: str) -> str:
    """Move a file or directory to `target`, adding a random suffix if that exists, and return the final path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    ensure_folder(spark, target.rpartition("/")[0])
    if exists(spark, target):
        target = f"{target}.{uuid.uuid4().hex[:8]}"
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {path} to {target}")
    return target


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. The caller must ensure that this process created it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a file containing `text`. If it already exists, leave it unchanged and return False.

    Cross-process safety depends on the file system's rename, which on HDFS is atomic and never overwrites a file.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    with _RENAME_LOCK:
        if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
            return True
    fs.delete(temp_path, False)
    if not fs.exists(hadoop_path):
        raise OSError(f"Could not create {path}")
    return False


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory under `parent` and delete it on exit."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
