"""Helpers for building small test tables and collecting results. Rows are dicts; omitted columns are null."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gatehouse.sources.schemas import SCHEMAS

Record = dict[str, Any]


def at(text: str) -> datetime:
    """Parse a day and time such as `"3 08:00"` into a UTC timestamp in March 2025."""
    day, time = text.split()
    return datetime.fromisoformat(f"2025-03-{int(day):02d}T{time}").replace(tzinfo=UTC)


def swipe(
    event_id: int,
    employee_id: str | None,
    ts: str | datetime,
    direction: str | None,
    **overrides: Any,
) -> Record:
    """Build a swipe record. Unless overridden, the gate is `G1` and `queued_at` equals the event time."""
    event_time = at(ts) if isinstance(ts, str) else ts
    fields = {
        "event_id": event_id,
        "employee_id": employee_id,
        "ts": event_time,
        "direction": direction,
    }
    return {**fields, "gate_id": "G1", "queued_at": event_time, **overrides}


def message(message_id: int, event: Record) -> Record:
    """Build the backlog message for a swipe event."""
    fields = {name: event[name] for name in ("employee_id", "direction", "gate_id")} | {
        "ts": event["ts"].isoformat()
    }
    metadata = {
        "message_id": message_id,
        "event_id": event["event_id"],
        "queued_at": event["queued_at"],
    }
    return {**metadata, "payload": json.dumps(fields)}


def roster(*employee_ids: str, unit_id: int | None = 1) -> list[Record]:
    """Build employee records that all belong to the same unit."""
    return [
        {"employee_id": employee_id, "unit_id": unit_id} for employee_id in employee_ids
    ]


def account(username: str, **overrides: Any) -> Record:
    """Build an account record, active and unprivileged by default."""
    flags = {"is_staff": False, "is_superuser": False, "is_active": True}
    profile = {"username": username, "email": "", "first_name": "", "last_name": ""}
    return {
        **profile,
        **flags,
        "last_login": None,
        "date_joined": datetime(2024, 1, 1, tzinfo=UTC),
        **overrides,
    }


def user(user_id: int, username: str, **overrides: Any) -> Record:
    """Build an `auth_users` row."""
    return {"id": user_id, **account(username, **overrides)}


def login(
    request_id: int,
    ts: str | datetime,
    employee_id: Any,
    credential_ok: bool | None = True,
    **overrides: Any,
) -> Record:
    """Build a well-formed login request. The password is a placeholder, not a real credential."""
    body = json.dumps({"employeeId": employee_id, "password": "***"}).encode()
    event_time = at(ts) if isinstance(ts, str) else ts
    return {
        "request_id": request_id,
        "ts": event_time,
        "body": body,
        "credential_ok": credential_ok,
        "terminal": "T1",
        **overrides,
    }


def arrow_table(table_name: str, rows: list[Record]) -> pa.Table:
    """Convert `rows` to an Arrow table with the declared schema of `table_name`."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[Record]) -> DataFrame:
    """Create a DataFrame from `rows` with the declared schema of `table_name`."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(folder: Path, **tables: list[Record]) -> str:
    """Write every declared table to `folder` as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def records(df: DataFrame) -> list[Record]:
    """Collect the rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(record.values())
        for record in records(df.select(*(columns or df.columns)))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a dict mapping `key_col` to `value_col`, asserting that the keys are unique."""
    pairs = sorted_tuples(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats"
    return dict(pairs)
