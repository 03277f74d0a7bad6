"""Declared schemas of all input tables. Timestamps are absolute instants, and an employee id is a username."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampType()


def _build_struct(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


ACCOUNT_SCHEMA = _build_struct(
    username=_TEXT,
    email=_TEXT,
    first_name=_TEXT,
    last_name=_TEXT,
    is_staff=_FLAG,
    is_superuser=_FLAG,
    is_active=_FLAG,
    last_login=_TIME,
    date_joined=_TIME,
)
ACCOUNT_COLUMNS = tuple(ACCOUNT_SCHEMA.fieldNames())

SCHEMAS = {
    # The persisted log of badge swipes. Rows with the same event_id are exact duplicates.
    "swipes": _build_struct(
        event_id=_ID,
        employee_id=_TEXT,
        ts=_TIME,
        direction=_TEXT,
        gate_id=_TEXT,
        queued_at=_TIME,
        latency_ms=IntegerType(),
    ),
    # The message broker's backlog, one row per message_id. The payload is a JSON-encoded swipe.
    "swipe_backlog": _build_struct(
        message_id=_ID, event_id=_ID, queued_at=_TIME, payload=_TEXT
    ),
    # The employee roster, one row per employee_id.
    "employees": _build_struct(employee_id=_TEXT, unit_id=_ID),
    # The org hierarchy, one row per unit_id.
    "org_units": _build_struct(
        unit_id=_ID, parent_id=_ID, manager_id=_TEXT, unit_name=_TEXT
    ),
    # The account directory: users, groups with their grants, permissions, and the join tables between them.
    "auth_users": StructType([StructField("id", _ID), *ACCOUNT_SCHEMA.fields]),
    "auth_groups": _build_struct(group_name=_TEXT, codenames=ArrayType(_TEXT)),
    "auth_permissions": _build_struct(codename=_TEXT, title=_TEXT),
    "user_groups": _build_struct(user_id=_ID, group_name=_TEXT),
    "user_permissions": _build_struct(user_id=_ID, codename=_TEXT),
    # Requests to the login endpoint. Rows with the same request_id are exact duplicates.
    "login_log": _build_struct(
        request_id=_ID, ts=_TIME, body=BinaryType(), credential_ok=_FLAG, terminal=_TEXT
    ),
    # Baseline configuration files, one row per file_name.
    "baseline_files": _build_struct(file_name=_TEXT, content=_TEXT),
    # Change events from the admin site. Rows with the same change_id are exact duplicates.
    "admin_changes": _build_struct(
        change_id=_ID,
        changed_at=_TIME,
        actor_id=_ID,
        entity=_TEXT,
        op=_TEXT,
        user_id=_ID,
        account=ACCOUNT_SCHEMA,
        group_names=ArrayType(_TEXT),
        group_name=_TEXT,
    ),
}
