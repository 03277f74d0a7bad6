"""Atomic commits on plain Parquet.

A table is a directory of numbered *commits*. Each write attempt uses its own directory and then publishes a small JSON
marker in `_commits` that points to it. Readers only follow markers, so partial writes are never visible, data is never
overwritten, and the second of two writers with the same commit number fails. Markers are nested by the digits of the
commit number, so finding the latest one lists a few directories of at most 100 entries, regardless of history length.
"""

from __future__ import annotations

import json
import re
import textwrap
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from gatehouse.sources import files

MAX_COMMIT_NUMBER = 9_999_999_999
MARKERS_DIR = "_commits"

_ATTEMPT_NAME_PATTERN = re.compile(r"(?:\w+=)?(\d{10})-[0-9a-f]{8}(?:\.\w+)?")


class CommitConflictError(RuntimeError):
    """Raised when another writer has already published this commit of the table, or a later one."""


class Commit(NamedTuple):
    """A completed write. `notes` holds the metadata stored in its marker."""

    number: int
    notes: dict[str, Any]


class OwnedWrites(NamedTuple):
    """The commit `numbers` and attempt `names` that this process has written to a table."""

    numbers: set[int]
    names: set[str]


_OWNED_WRITES_BY_TABLE: dict[str, OwnedWrites] = {}


def get_owned_writes(table: str) -> OwnedWrites:
    """Return this process's writes to `table`. Only the writes tracked here may be deleted."""
    return _OWNED_WRITES_BY_TABLE.setdefault(table, OwnedWrites(set(), set()))


def new_attempt_name(
    table: str, number: int, prefix: str = "", suffix: str = ""
) -> str:
    """Generate and register a unique file or directory name in `table` for an attempt at commit `number`."""
    name = f"{prefix}{number:010d}-{uuid.uuid4().hex[:8]}{suffix}"
    get_owned_writes(table).names.add(name)
    return name


def number_in(name: str) -> int | None:
    """Parse the commit number from a name generated by `new_attempt_name`. Return None for any other name."""
    match = _ATTEMPT_NAME_PATTERN.fullmatch(name)
    return match and int(match[1])


def publish(spark: SparkSession, table: str, number: int, **notes: Any) -> Commit:
    """Write the marker for commit `number`, or raise `CommitConflictError` if it already exists."""
    if not files.create(spark, get_marker_path(table, number), json.dumps(notes)):
        raise CommitConflictError(
            f"Commit {number} of {table} was published by another writer"
        )
    get_owned_writes(table).numbers.add(number)
    return Commit(number, notes)


def publish_next(spark: SparkSession, table: str, number: int, **notes: Any) -> Commit:
    """Like `publish`, but also fail if a later commit exists, even if the marker for `number` has since expired."""
    latest_commit = last(spark, table)
    if latest_commit and latest_commit.number > number:
        raise CommitConflictError(
            f"Commit {number} of {table} was overtaken by another writer"
        )
    return publish(spark, table, number, **notes)


def find(spark: SparkSession, table: str, number: int) -> Commit | None:
    """Return commit `number` of `table`, or None if it does not exist."""
    path = get_marker_path(table, number)
    return (
        Commit(number, json.loads(files.read_text(spark, path)))
        if files.exists(spark, path)
        else None
    )


def last(spark: SparkSession, table: str, before: int | None = None) -> Commit | None:
    """Return the latest commit of `table`, optionally limited to commit numbers below `before`."""
    max_number = MAX_COMMIT_NUMBER if before is None else before - 1
    if max_number < 0:
        return None
    if commit := find(spark, table, max_number):
        return commit
    digits = _find_latest_marker(
        spark, f"{table}/{MARKERS_DIR}", "", f"{max_number:010d}"
    )
    return find(spark, table, int(digits)) if digits else None


def get_marker_path(table: str, number: int) -> str:
    """Return the marker path for commit `number`."""
    return "/".join([table, MARKERS_DIR, *textwrap.wrap(f"{number:010d}", 2)])


def _find_latest_marker(
    spark: SparkSession, folder: str, prefix: str, limit: str
) -> str | None:
    """Return the highest zero-padded commit number up to `limit` under `folder`, whose path encodes `prefix`."""
    if len(prefix) == len(limit):
        return prefix
    names = [
        name
        for name in files.child_names(spark, folder)
        if name.isdigit() and prefix + name <= limit
    ]
    candidates = (
        _find_latest_marker(spark, f"{folder}/{name}", prefix + name, limit)
        for name in reversed(names)
    )
    return next(filter(None, candidates), None)
