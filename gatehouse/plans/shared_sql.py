"""Common table expressions (CTEs) and SQL expression builders shared by multiple queries."""

VALID_SWIPES_CTE = """
valid AS (
    SELECT DISTINCT s.*, e.unit_id FROM swipes s JOIN employees e USING (employee_id)
    WHERE s.ts IS NOT NULL AND s.direction IN ('IN', 'OUT'))"""

CALENDAR_CTE = """
calendar AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS work_date FROM valid)"""


def decision_sql(order_col: str = "ts") -> str:
    """Return SQL for a swipe's anti-passback decision, ordering each employee's swipes by `order_col`."""
    prev_direction = f"lag(direction, 1, 'OUT') OVER (PARTITION BY employee_id ORDER BY {order_col}, event_id)"
    return f"""CASE {prev_direction} || '>' || direction
        WHEN 'IN>IN' THEN 'DENIED_PASSBACK' WHEN 'OUT>OUT' THEN 'UNMATCHED_EXIT' ELSE 'GRANTED' END"""


DECISIONS_CTE = f"""{VALID_SWIPES_CTE},
decided AS (SELECT *, {decision_sql()} AS decision FROM valid)"""

VISITS_FROM_DECISIONS_CTE = """
visits AS (
    SELECT event_id AS in_event_id, employee_id, unit_id, ts AS in_ts, gate_id AS in_gate_id,
        lead(event_id) OVER w AS out_event_id, lead(ts) OVER w AS out_ts, lead(gate_id) OVER w AS out_gate_id,
        epoch_us(lead(ts) OVER w) - epoch_us(ts) AS duration_us
    FROM decided WHERE decision = 'GRANTED'
    WINDOW w AS (PARTITION BY employee_id ORDER BY ts, event_id) QUALIFY direction = 'IN')"""

VISITS_CTE = f"{DECISIONS_CTE},{VISITS_FROM_DECISIONS_CTE}"


def daily_cte(tz: str = "UTC") -> str:
    """Return `VISITS_CTE` plus a `daily` CTE with one row per employee and day on site, in time zone `tz`."""
    return f"""{VISITS_CTE},
visit_days AS (
    SELECT *, unnest(generate_series(
        timezone('{tz}', in_ts)::DATE, timezone('{tz}', coalesce(out_ts, in_ts))::DATE, INTERVAL 1 DAY))
        AS local_day
    FROM visits),
visit_parts AS (
    SELECT *, timezone('{tz}', local_day) AS day_start, timezone('{tz}', local_day + INTERVAL 1 DAY) AS day_end,
        greatest(in_ts, day_start) AS since, CASE WHEN out_ts IS NOT NULL THEN least(out_ts, day_end) END AS until
    FROM visit_days),
daily AS (
    SELECT employee_id, unit_id, local_day::DATE AS work_date, min(since) AS first_in, max(until) AS last_out,
        count(*) AS visits, count(*) - count(out_ts) AS open_visits,
        coalesce(sum(epoch_us(until) - epoch_us(since)), 0)::BIGINT AS onsite_us
    FROM visit_parts WHERE in_ts >= day_start OR out_ts > day_start GROUP BY ALL)"""


DAILY_CTE = daily_cte()

# Requires WITH RECURSIVE.
ORG_CLOSURE_CTE = """
closure AS (
    SELECT unit_id AS ancestor_id, unit_id, 0 AS depth, parent_id AS next_id, [unit_id] AS seen FROM org_units
    UNION ALL
    SELECT o.unit_id, c.unit_id, c.depth + 1, o.parent_id, list_append(c.seen, o.unit_id)
    FROM closure c JOIN org_units o ON o.unit_id = c.next_id WHERE NOT list_contains(c.seen, o.unit_id))"""

MANAGER_SCOPE_CTE = f"""{ORG_CLOSURE_CTE},
reach AS (
    SELECT o.manager_id, c.unit_id, min(c.depth) AS levels_up
    FROM closure c JOIN org_units o ON o.unit_id = c.ancestor_id WHERE o.manager_id IS NOT NULL GROUP BY ALL)"""

USER_CHANGES_CTE = """
changes AS (
    SELECT DISTINCT * FROM admin_changes WHERE entity = 'user' AND user_id IS NOT NULL
        AND (op = 'delete' OR op IN ('add', 'change') AND account IS NOT NULL))"""


def strip_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from `expr`."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def parse_json_sql(expr: str) -> str:
    """Return SQL that parses `expr` as strict JSON, or null if invalid.

    DuckDB's own parser accepts trailing commas and NaN, so these are rejected explicitly.
    """
    strings_blanked = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({strings_blanked}, ',\s*[\]}}]|(?i:nan|inf)')"
    return (
        f"CASE WHEN json_valid({expr}) AND NOT {is_nonstandard} THEN ({expr})::JSON END"
    )


def json_member_sql(json_obj: str, key: str) -> str:
    """Return SQL that extracts the last occurrence of `key` in `json_obj` as JSON, or null if the key is missing."""
    return f"list_reverse(json_extract({json_obj}, '$.*'))[list_position(list_reverse(json_keys({json_obj})), '{key}')]"


def json_string_sql(json_value: str) -> str:
    """Return SQL that extracts the text of `json_value` if it is a JSON string, or null otherwise."""
    return f"CASE WHEN json_type({json_value}) = 'VARCHAR' THEN json_extract_string({json_value}, '$') END"


MESSAGES_CTE = rf"""
payloads AS (SELECT *, {parse_json_sql("payload")} AS doc FROM swipe_backlog),
payload_members AS (
    SELECT *, {json_string_sql(json_member_sql("doc", "ts"))} AS ts_text, {json_member_sql("doc", "latency_ms")} AS latency
    FROM payloads),
messages AS (
    SELECT message_id, event_id, queued_at, payload, coalesce(json_type(doc) = 'OBJECT', false) AS parsed,
        {json_string_sql(json_member_sql("doc", "employee_id"))} AS employee_id,
        CASE WHEN regexp_full_match(ts_text, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(ts_text AS TIMESTAMPTZ) END AS ts,
        {json_string_sql(json_member_sql("doc", "direction"))} AS direction,
        {json_string_sql(json_member_sql("doc", "gate_id"))} AS gate_id,
        CASE WHEN json_type(latency) IN ('BIGINT', 'UBIGINT') THEN try_cast(latency AS INTEGER) END AS latency_ms
    FROM payload_members)"""

REPLAYED_SWIPES_CTE = f"""{MESSAGES_CTE},
replayed AS (
    SELECT DISTINCT *, 'stored' AS origin FROM swipes
    UNION ALL
    SELECT event_id, employee_id, ts, direction, gate_id, queued_at, latency_ms, 'replayed' FROM messages
    WHERE parsed AND event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM swipes)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id) = 1)"""

LOGIN_REQUESTS_CTE = f"""
bodies AS (SELECT DISTINCT request_id, ts, credential_ok, terminal, try(decode(body)) AS body FROM login_log),
documents_sent AS (SELECT * EXCLUDE (body), {parse_json_sql("body")} AS doc FROM bodies),
requests AS (
    SELECT *, {json_member_sql("doc", "employeeId")} AS id_value, {json_member_sql("doc", "password")} AS password_value
    FROM documents_sent)"""

LOGIN_ATTEMPTS_CTE = f"""{LOGIN_REQUESTS_CTE},
claims AS (
    SELECT *, {strip_sql(json_string_sql("id_value"))} AS employee_id
    FROM requests WHERE {json_string_sql("password_value")} <> ''),
attempts AS (
    SELECT request_id, ts, terminal, employee_id,
        credential_ok IS TRUE AND employee_id IN (SELECT username FROM auth_users WHERE is_active) AS succeeded
    FROM claims WHERE employee_id <> '')"""
