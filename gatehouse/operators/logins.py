"""Login request classification, and detection of brute-force and password-spraying patterns.

The result of the password check is an input (`credential_ok`). Request bodies are dropped right after parsing, before
any shuffle, and passwords are only checked for presence.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clock import (
    HOUR,
    MINUTE,
    time_bucket_index,
    floor_time,
    add_micros,
)
from gatehouse.functions.columns import evaluate_once, is_true, sum_columns
from gatehouse.functions.rows import deduplicate_by_key
from gatehouse.functions.strict_json import (
    as_string,
    as_text,
    is_non_object_json,
    with_json_object,
)
from gatehouse.functions.text import strip
from gatehouse.operators.directory import get_accounts_by_badge
from gatehouse.operators.sessions import sessionize
from gatehouse.operators.skew import skew_aware_join
from gatehouse.sources.scratch import materialize

# HTTP status and message returned by the login route for each outcome. Server errors have no message.
STATUS_BY_OUTCOME = {
    "OK": 200,
    "INVALID_JSON": 400,
    "MISSING_FIELD": 400,
    "REJECTED": 401,
    "NOT_AN_OBJECT": 500,
}
MESSAGE_BY_OUTCOME = {
    "OK": "登入成功。",
    "INVALID_JSON": "Invalid JSON payload.",
    "MISSING_FIELD": "employeeId and password are required.",
    "REJECTED": "帳號或密碼錯誤。",
}


def parse_logins(login_log: DataFrame) -> DataFrame:
    """Parse `body`, replacing it with the stripped `employee_id`, an `error` and `is_attempt`.

    The error is `INVALID_JSON`, `NOT_AN_OBJECT`, `MISSING_FIELD` or null. The route coerces values of any type to
    text; a request is an *attempt* only if it has no error and both the id and the password are JSON strings.
    """
    body_text = F.try_validate_utf8(F.col("body").cast("string"))
    form = F.col("form")
    submitted_id = F.col("form.employeeId")
    password = F.col("form.password")
    error = F.when(
        form.isNull(),
        F.when(is_non_object_json(body_text), "NOT_AN_OBJECT").otherwise(
            "INVALID_JSON"
        ),
    ).when(
        F.col("employee_id").isNull() | ~is_true(as_text(password) != ""),
        "MISSING_FIELD",
    )
    has_string_credentials = as_string(submitted_id).isNotNull() & is_true(
        as_string(password) != ""
    )
    return (
        with_json_object(login_log, "form", body_text, ["employeeId", "password"])
        .withColumn("employee_id", evaluate_once(strip(as_text(submitted_id))))
        .withColumn("employee_id", F.nullif("employee_id", F.lit("")))
        .withColumns(
            {
                "error": error,
                "is_attempt": F.col("employee_id").isNotNull() & has_string_credentials,
            }
        )
        .drop("body", "form")
    )


def classify_logins(parsed_logins: DataFrame, users: DataFrame) -> DataFrame:
    """Return deduplicated requests with the route's `outcome` and `status`, plus the user's `is_staff` when `OK`.

    A request without an error is `OK` if the credential was valid and its id exactly matches an active username, and
    `REJECTED` otherwise.
    """
    active_accounts = get_accounts_by_badge(
        users.where("is_active"), "is_staff", "is_active"
    )
    is_accepted = F.col("error").isNull() & F.col("credential_ok") & F.col("is_active")
    classified = skew_aware_join(
        parsed_logins, active_accounts, ["employee_id"], "left"
    ).select(
        "request_id",
        "ts",
        "employee_id",
        "terminal",
        "is_attempt",
        F.coalesce("error", F.when(is_accepted, "OK").otherwise("REJECTED")).alias(
            "outcome"
        ),
        F.when(is_accepted, F.col("is_staff")).alias("is_staff"),
    )
    return deduplicate_by_key(classified, "request_id").withColumn(
        "status", _map_outcome(STATUS_BY_OUTCOME)
    )


def login_response() -> Column:
    """Build a classified request's JSON response: a `message`, plus the `user` on success. Null if it has no body."""
    user = F.struct(
        F.col("employee_id").alias("username"), F.col("is_staff").alias("isStaff")
    )
    body = F.struct(
        _map_outcome(MESSAGE_BY_OUTCOME).alias("message"),
        F.when(F.col("outcome") == "OK", user).alias("user"),
    )
    return F.when(
        F.col("outcome").isin(list(MESSAGE_BY_OUTCOME)),
        F.to_json(body, {"ignoreNullFields": "true"}),
    )


def extract_login_attempts(login_log: DataFrame, users: DataFrame) -> DataFrame:
    """Return deduplicated login attempts with `request_id`, `ts`, `employee_id`, `terminal` and `succeeded`."""
    requests = classify_logins(parse_logins(login_log).where("is_attempt"), users)
    return requests.select(
        "request_id",
        "ts",
        "employee_id",
        "terminal",
        (F.col("outcome") == "OK").alias("succeeded"),
    )


def count_hourly_outcomes(requests: DataFrame) -> DataFrame:
    """Count classified `requests` per UTC hour, split into `succeeded` and `failed` attempts and `malformed` ones."""
    is_attempt = F.col("is_attempt")
    is_ok = F.col("outcome") == "OK"
    return requests.groupBy(floor_time("ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("requests"),
        F.count_if(is_attempt & is_ok).alias("succeeded"),
        F.count_if(is_attempt & ~is_ok).alias("failed"),
        F.count_if(~is_attempt).alias("malformed"),
    )


def find_failure_bursts(
    attempts: DataFrame, max_gap_us: int = 5 * MINUTE, min_failures: int = 5
) -> DataFrame:
    """Return bursts of at least `min_failures` failures on one id, each within `max_gap_us` microseconds of the last.

    `terminals` counts the distinct source terminals. `then_succeeded` flags a success during the burst or within
    `max_gap_us` after it. Attempts are pre-aggregated to the first and last timestamp per time bucket of that width.
    This is lossless: all failures in a bucket belong to the same session, and the interval in which a success counts
    is too long to fall between two successes in one bucket.
    """
    buckets = materialize(
        attempts.groupBy(
            "employee_id",
            time_bucket_index("ts", max_gap_us).alias("cell"),
            "succeeded",
            "terminal",
        ).agg(
            F.min("ts").alias("earliest"),
            F.max("ts").alias("latest"),
            F.count("*").alias("attempts"),
        ),
        "login-cells",
    )
    is_failure = ~F.col("succeeded")
    sessions = sessionize(
        buckets.where(is_failure),
        ["employee_id"],
        "earliest",
        "latest",
        max_gap_us,
        failures=F.col("attempts"),
    )
    covered_buckets = F.explode(
        F.sequence(
            time_bucket_index("first_ts", max_gap_us),
            time_bucket_index("last_ts", max_gap_us) + 1,
        )
    )
    bursts = sessions.where(F.col("failures") >= min_failures).withColumn(
        "cell", covered_buckets
    )

    def has_attempt_in_range(end_ts: Column) -> Column:
        return F.col("earliest").between(F.col("first_ts"), end_ts) | F.col(
            "latest"
        ).between(F.col("first_ts"), end_ts)

    return (
        bursts.join(buckets, ["employee_id", "cell"])
        .groupBy("employee_id", "first_ts", "last_ts", "failures")
        .agg(
            F.count_distinct(
                F.when(
                    is_failure & has_attempt_in_range(F.col("last_ts")),
                    F.col("terminal"),
                )
            ).alias("terminals"),
            F.bool_or(
                ~is_failure & has_attempt_in_range(add_micros("last_ts", max_gap_us))
            ).alias("then_succeeded"),
        )
    )


def find_spraying_terminals(attempts: DataFrame, min_failed_ids: int = 8) -> DataFrame:
    """Return terminal-hours with failures on at least `min_failed_ids` ids and in which most attempts failed.

    The second condition excludes shared proxies, which see many ids but mostly successful logins.
    """
    counts_per_id = (
        attempts.where(F.col("terminal").isNotNull())
        .groupBy("terminal", floor_time("ts", HOUR).alias("hour_start"), "employee_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~F.col("succeeded")).alias("failures"),
        )
    )
    terminal_hours = counts_per_id.groupBy("terminal", "hour_start").agg(
        *sum_columns("attempts", "failures"),
        F.count_if(F.col("failures") > 0).alias("failed_ids"),
    )
    return terminal_hours.where(
        (F.col("failed_ids") >= min_failed_ids)
        & (F.col("failures") * 2 > F.col("attempts"))
    )


def _map_outcome(mapping: Mapping[str, int | str]) -> Column:
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair]),
        "outcome",
    )
