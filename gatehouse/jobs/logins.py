"""The login audit job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatehouse.operators.logins import classify_logins, parse_logins
from gatehouse.sources.snapshots import write_snapshot
from gatehouse.sources.tables import Tables


def audit_logins(tables: Tables, target: str) -> DataFrame:
    """Publish `login_audit`: each request with the outcome and status that the login route returns for it.

    A malformed request body is recorded as an outcome and does not fail the job. Request bodies and passwords are
    never written, and the directory is not modified.
    """
    requests_df = classify_logins(parse_logins(tables.login_log), tables.auth_users)
    audit_df = requests_df.select(
        "request_id", "ts", "employee_id", "outcome", "status", "is_staff"
    )
    return write_snapshot(audit_df, f"{target}/login_audit")
