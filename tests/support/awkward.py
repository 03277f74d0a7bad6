"""Generators for small random tables with a high density of edge cases.

Timestamps fall on a coarse grid with jitter as small as a microsecond, so ties, midnights and exact thresholds are
common. The data is skewed: one badge accounts for a third of the swipes, and one event for a large share of the
duplicates. The dates span a month boundary and a daylight saving time transition. All names, request bodies,
passwords and malformed payloads are synthetic.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from gatehouse.operators.skew import MAX_BROADCAST_BYTES, MIN_HOT_KEY_ROWS
from tests.support.rows import Record, account, login, swipe

# Force large-table code paths on small inputs (hot-key splitting, no broadcast joins) and use an unusual time zone.
STRESS_SETTINGS = {
    MIN_HOT_KEY_ROWS: "4",
    MAX_BROADCAST_BYTES: "-1",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
}

EMPLOYEE_IDS = [f"E{number:02d}" for number in range(24)] + ["é1", "嵐", "None", "1008"]
SHARED_BADGE = "SHARED"
GROUPS = [
    "All Staff",
    "Team Leads",
    "Report Readers",
    "report readers",
    " Report Readers",
    "Crew",
    "夜班",
    "Empty",
]
CODENAMES = ["view_report", "export_report", "add_user", "delete_user", "unused"]

_DAYS = [
    datetime(2025, 2, 27, tzinfo=UTC) + timedelta(days)
    for days in (0, 1, 2, 9, 10, 11, 19, 24, 25, 27)
]
_TIMES = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 30, 300, 360, 480, 600, 780, 840, 960, 1425)
]
_JITTERS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 1e-6, -1e-6, 5, 30, 60, 60.000001, 300)
]
_INVALID_TIMESTAMPS = [
    "2025-02-30T08:00:00Z",
    "2025-03-01T08:00:00",
    "2025-03-01",
    1740816000,
    None,
]
_LAGS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1, 1, 45, 600, -600, 600.000001, -600.000001, 12e3, 18e5)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate all input tables, with their rows in random order."""
    rng = Random(seed)
    tables = {
        "swipes": _generate_swipes(rng),
        "swipe_backlog": _generate_backlog(rng),
        "login_log": _generate_logins(rng),
        "baseline_files": _generate_documents(rng),
        "admin_changes": _generate_admin_changes(rng),
        **_generate_org_tables(rng),
        **_generate_auth_tables(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(_DAYS) + rng.choice(_TIMES) + rng.choice(_JITTERS)


def _with_duplicates(rng: Random, rows: list[Record]) -> list[Record]:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 4)


def _generate_swipes(rng: Random) -> list[Record]:
    badges = [
        *EMPLOYEE_IDS[:-1],
        *[SHARED_BADGE] * 15,
        None,
        "",
        "e01",
        "E01 ",
        "STRANGER",
    ]
    events = [(SHARED_BADGE, _random_timestamp(rng), "IN", "G1")]
    for _ in range(900):
        direction = rng.choice(["IN", "OUT"] * 12 + ["in", "OUT ", None])
        events.append(
            (
                rng.choice(badges),
                _random_timestamp(rng),
                direction,
                rng.choice(["G1", "G1", "G2", "G3", None]),
            )
        )
    for day in _DAYS[:6]:
        for position, badge in enumerate(
            ["E05", "E02", "E09", "E01", "E07", None, "E11", "E10"]
        ):
            events.append(
                (badge, day + timedelta(hours=3, seconds=5 * position), "IN", "SIDE")
            )

    rows = []
    for event_id, (badge, ts, direction, gate) in zip(
        rng.sample(range(-50, 2000), len(events)), events, strict=True
    ):
        latency = rng.choice([None, 3, 20, 49, 50, 51, 900])
        queued_at = ts + rng.choice(_LAGS)
        row = swipe(
            event_id,
            badge,
            ts,
            direction,
            gate_id=gate,
            queued_at=queued_at,
            latency_ms=latency,
        )
        rows.append(
            {**row, "ts": None}
            if rows and gate != "SIDE" and rng.random() < 0.02
            else row
        )
    return _with_duplicates(rng, rows)


def _generate_backlog(rng: Random) -> list[Record]:
    rows = []
    for message_id in rng.sample(range(1000), 200):
        tz = timezone(timedelta(minutes=rng.choice([0, 480, -330])))
        valid_timestamps = [
            _random_timestamp(rng).astimezone(tz).isoformat().replace("+00:00", "Z")
        ] * 8
        fields = {
            "employee_id": rng.choice(
                [*EMPLOYEE_IDS[:8], SHARED_BADGE, 1008, None, {"id": "E01"}]
            ),
            "ts": rng.choice([*valid_timestamps, *_INVALID_TIMESTAMPS]),
            "direction": rng.choice(["IN", "OUT"] * 5 + ["in", True]),
            "gate_id": rng.choice(["G1", "G2", 'a "quoted": null gate\\', 7, None]),
            "latency_ms": rng.choice(
                [12, -1, 2**31 - 1, 2**31, "12", 12.5, None, True]
            ),
        }
        text = json.dumps(
            {name: value for name, value in fields.items() if rng.random() < 0.95}
        )
        payload = rng.choice(
            [text] * 16 + [None, "", text[:-9], f"[{text}]", f"{text} x", "null", "{}"]
        )
        event_id = rng.choice(
            [None, rng.randrange(2000), *rng.sample(range(2000, 2100), 6)]
        )
        rows.append(
            {
                "message_id": message_id,
                "event_id": event_id,
                "queued_at": _random_timestamp(rng),
                "payload": payload,
            }
        )
    return rows


def _generate_logins(rng: Random) -> list[Record]:
    claimed_ids = [
        *EMPLOYEE_IDS,
        *["E01"] * 12,
        SHARED_BADGE,
        " E02\t",
        "\u3000E03\x1c",
        "e04",
        " ",
        None,
        1008,
        True,
        ["E01"],
    ]
    malformed_bodies = [
        None,
        b"",
        b"[1]",
        b"null",
        b"{}",
        b'{"employeeId":"E01\xff","password":"*"}',
        b"{'employeeId':'E01','password':'*'}",
        b'{"employeeId":"E01","password":"*"} x',
        b'{"employeeId":"E01","password":"*",}',
        b'{"employeeId":"E01","password":""}',
        b'{"employeeId":"E01","password":null}',
        b'{"employeeId":"nobody","employeeId":"E01","password":" "}',
        b'{"employeeid":"E01","password":"*"}',
    ]
    rows = []
    for _ in range(500):
        credential_ok = rng.choice([True, True, False, None])
        terminal = rng.choice(["T1", "T2", "PROXY", None])
        row = login(
            len(rows),
            _random_timestamp(rng),
            rng.choice(claimed_ids),
            credential_ok,
            terminal=terminal,
        )
        rows.append(
            {**row, "body": rng.choice(malformed_bodies)}
            if rows and rng.random() < 0.15
            else row
        )
    for targeted_id in ["E01", "E01", "E02", "E03", "nobody"] * 2:
        ts = _random_timestamp(rng)
        for _ in range(14):
            ts += timedelta(
                seconds=rng.choice([0, 1, 1, 100, 299, 300, 300, 300.000001])
            )
            rows.append(
                login(
                    len(rows),
                    ts,
                    targeted_id,
                    rng.random() < 0.1,
                    terminal=rng.choice(["T1", "T2", None]),
                )
            )
    for hour, count in enumerate((7, 8, 12)):
        ts = _DAYS[0] + timedelta(hours=hour)
        for employee_id in EMPLOYEE_IDS[:count]:
            rows.append(login(len(rows), ts, employee_id, False, terminal="KIOSK"))
    return _with_duplicates(rng, rows)


def _generate_documents(rng: Random) -> list[Record]:
    flag_values = [True, False, None, 0, 1, 0.0, "", "false", [], [0], {}]
    rows = []
    for number in range(120):
        admin = {
            "username": rng.choice(
                [
                    "E01",
                    " E02\xa0",
                    "e01",
                    "root",
                    "root",
                    f"new{number % 9}",
                    " ",
                    7,
                    None,
                ]
            ),
            "email": rng.choice([f" ops{number}@example.test\n", "", None, 3]),
            "is_staff": rng.choice(flag_values),
            "is_superuser": rng.choice(flag_values),
        }
        admin = {name: value for name, value in admin.items() if rng.random() < 0.85}
        group_names = rng.choices(
            [*GROUPS, "New", " New", "", "null"], k=rng.randrange(5)
        )
        fields = {
            "groups": rng.choice(
                [group_names] * 12 + [None, "Crew", ["Crew", None], ["Crew", 1]]
            ),
            "default_superuser": rng.choice(
                [admin] * 12 + [None, {}, json.dumps(admin), [admin]]
            ),
        }
        text = json.dumps(
            {name: value for name, value in fields.items() if rng.random() < 0.9},
            indent=1,
        )
        content = rng.choice(
            [text] * 20 + [None, "", text[:-1], f"[{text}]", text * 2, '"text"']
        )
        rows.append(
            {"file_name": f"{rng.choice('aZé')}{number}.json", "content": content}
        )
    return rows


def _generate_admin_changes(rng: Random) -> list[Record]:
    rows = []
    for change_id in rng.sample(range(-20, 1000), 260):
        flags = {
            name: rng.choice([True, True, False, None])
            for name in ("is_staff", "is_superuser", "is_active")
        }
        account_record = account(rng.choice(["renamed", "E01", None]), **flags)
        group_names = rng.choices([*GROUPS, "Unknown", None], k=rng.randrange(4))
        rows.append(
            {
                "change_id": change_id,
                "changed_at": _random_timestamp(rng),
                "actor_id": rng.choice([1, 2, None]),
                "entity": rng.choice(["user"] * 12 + ["group", "group", None]),
                "op": rng.choice(
                    [
                        "add",
                        "add",
                        "change",
                        "change",
                        "change",
                        "delete",
                        "DELETE",
                        None,
                    ]
                ),
                "user_id": rng.choice(
                    [None, 1, 1, 1, rng.randrange(500, 506), *rng.sample(range(30), 5)]
                ),
                "account": rng.choice([account_record] * 9 + [None]),
                "group_names": rng.choice([group_names, None]),
                "group_name": rng.choice(
                    [*GROUPS[3:], "New", "Newer", "Unknown", None]
                ),
            }
        )
    rows[0].update(entity="user", op="change", user_id=2, account=account("E02"))
    return _with_duplicates(rng, rows)


def _generate_org_tables(rng: Random) -> dict[str, list[Record]]:
    chain = {unit: unit - 1 for unit in range(2, 32)}
    siblings = dict.fromkeys(range(95, 105), 1)
    cycles_and_orphans = {
        40: 40,
        41: 42,
        42: 43,
        43: 41,
        44: 41,
        45: 44,
        50: 999,
        51: 50,
        52: 51,
    }
    parents = {1: None, -3: None, 60: -3, **chain, **siblings, **cycles_and_orphans}
    managers = [*EMPLOYEE_IDS[:6], "LEFT", None]
    unit_ids = [31, 31, 31, 31, 12, 1, 95, 96, 97, 100, 60, 40, 43, 45, 52, 777, None]
    return {
        "org_units": [
            {
                "unit_id": unit,
                "parent_id": parent,
                "manager_id": rng.choice(managers),
                "unit_name": "Team",
            }
            for unit, parent in parents.items()
        ],
        "employees": [
            {"employee_id": SHARED_BADGE, "unit_id": 31},
            *[
                {"employee_id": employee_id, "unit_id": rng.choice(unit_ids)}
                for employee_id in [*EMPLOYEE_IDS, "IDLE"]
            ],
        ],
    }


def _generate_auth_tables(rng: Random) -> dict[str, list[Record]]:
    users = []
    for user_id, username in enumerate(
        [
            *EMPLOYEE_IDS,
            SHARED_BADGE,
            "e01",
            *[f"svc_{number}" for number in range(130)],
        ]
    ):
        fields = {
            "email": rng.choice(
                ["", "mina@plant.example", "ren@WORKS.example", "100%@works.example"]
            ),
            "first_name": rng.choice(["", "Renée", "ÉMI", "Emi", "zu", "嵐"]),
            "last_name": rng.choice(["", "zu Kamp", "Ka", "N"]),
            "is_staff": rng.random() < 0.7,
            "is_superuser": rng.random() < 0.2,
            "is_active": username == "E01" or rng.random() < 0.8,
            "last_login": rng.choice(
                [None, _DAYS[0], _DAYS[2], _random_timestamp(rng)]
            ),
            "date_joined": _DAYS[0] - timedelta(rng.randrange(4)),
        }
        users.append({"id": user_id, **account(username, **fields)})

    def generate_link_rows(column: str, choices: list[str]) -> list[Record]:
        user_ids = [*range(len(users)), 500, 900]
        return [
            {"user_id": uid, column: name}
            for uid in user_ids
            for name in rng.sample(choices, rng.randrange(6))
        ]

    grants = [*CODENAMES[:-1], "unknown", None]
    return {
        "auth_users": users,
        "auth_groups": [
            {"group_name": name, "codenames": rng.choices(grants, k=len(name) % 5)}
            for name in GROUPS
        ],
        "auth_permissions": [{"codename": name, "title": name} for name in CODENAMES],
        "user_groups": generate_link_rows("group_name", [*GROUPS[:-1], "Unknown"]),
        "user_permissions": generate_link_rows(
            "codename", [*CODENAMES[:-1], "unknown"]
        ),
    }
