"""Command-line interface: one subcommand per batch job, `live` for streaming jobs and `query` for predefined queries."""

from __future__ import annotations

import inspect
import json
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from gatehouse.jobs import (
    activity,
    attendance,
    database,
    decisions,
    directory,
    logins,
    nightly,
    refresh,
    retention,
    seeding,
    swipe_log,
    terms,
    upkeep,
)
from gatehouse.jobs.current_reports import current_reports, refresh_reports
from gatehouse.jobs.stored_days import report_periods
from gatehouse.operators.directory import NEWEST_FIRST, PAGE_SIZE, UserFilter
from gatehouse.operators.period import GRAINS, Period
from gatehouse.plans.catalog import all_queries
from gatehouse.session import build_session
from gatehouse.sources import expiry
from gatehouse.sources.database import Database
from gatehouse.sources.snapshots import write_snapshot
from gatehouse.sources.tables import Tables
from gatehouse.streaming.attendance import LiveAttendance, LivePresence
from gatehouse.streaming.directory import DirectoryReplica
from gatehouse.streaming.door_health import SlowDoors
from gatehouse.streaming.in_order import InOrderJob, LiveAccess, OverstayAlerts
from gatehouse.streaming.ingest import CleanFeed, SwipeIngest
from gatehouse.streaming.logins import EntryLoginMatches, LiveLogins, LoginOutcomes
from gatehouse.streaming.recovery import LiveRecovery
from gatehouse.streaming.roster import RosterFeed, publish_roster
from gatehouse.streaming.traffic import GateSurges, RepeatedTaps, ShiftTraffic

Command = Callable[[Tables, Namespace], DataFrame | None]

# Batch jobs that only need the input tables and a target directory.
_BATCH_JOBS = {
    "decide-access": decisions.decide_access,
    "manager-views": attendance.publish_manager_views,
    "compact-log": swipe_log.compact_log,
    "replay-outage": swipe_log.replay_outage,
    "store-audit-trail": decisions.store_audit_trail,
    "store-activity": activity.store_activity,
    "audit-leavers": activity.audit_leavers,
    "audit-logins": logins.audit_logins,
    "publish-directory": directory.publish_directory,
    "apply-user-edits": directory.apply_user_edits,
    "apply-group-edits": directory.apply_group_edits,
    "apply-membership-edits": directory.apply_membership_edits,
    "apply-edits": directory.apply_all_edits,
    "user-history": directory.publish_user_history,
}

# Streaming jobs, as name -> (job class, streaming source tables, lookup tables).
_STREAMING_JOBS = {
    "ingest": (SwipeIngest, ["swipe_backlog"], []),
    "clean-feed": (CleanFeed, ["swipes"], ["employees"]),
    "rostered-feed": (RosterFeed, ["swipes"], []),
    "access": (LiveAccess, ["swipes"], ["employees"]),
    "overstays": (OverstayAlerts, ["swipes"], ["employees"]),
    "presence": (LivePresence, ["swipes"], ["employees"]),
    "attendance": (LiveAttendance, ["swipes"], ["employees"]),
    "recovery": (LiveRecovery, ["swipes", "swipe_backlog"], ["employees"]),
    "traffic": (ShiftTraffic, ["swipes"], ["employees"]),
    "surges": (GateSurges, ["swipes"], ["employees"]),
    "repeated-taps": (RepeatedTaps, ["swipes"], ["employees"]),
    "slow-doors": (SlowDoors, ["swipes"], []),
    "login-outcomes": (LoginOutcomes, ["login_log"], ["auth_users"]),
    "logins": (LiveLogins, ["login_log", "admin_changes"], ["auth_users"]),
    "entry-logins": (
        EntryLoginMatches,
        ["swipes", "login_log"],
        ["employees", "auth_users"],
    ),
    "account-status": (DirectoryReplica, ["admin_changes"], ["auth_users"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    result = args.run(Tables(build_session(), *args.source), args)
    if args.show and result is not None:
        result.show(args.show, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in `args.run`."""
    parser = ArgumentParser(
        prog="gatehouse",
        description="Badge-access, attendance and directory jobs on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Command,
        doc_source: object,
        choices: Mapping[str, object] | None = None,
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=_get_doc_summary(doc_source),
            description=inspect.getdoc(doc_source),
            epilog="\n".join(
                f"{choice}: {_get_doc_summary(obj)}"
                for choice, obj in (choices or {}).items()
            ),
            formatter_class=RawDescriptionHelpFormatter,
        )
        if choices:
            sub.add_argument(
                "name",
                choices=choices,
                metavar="NAME",
                help="one of those listed below",
            )
        sub.add_argument(
            "--source",
            action="append",
            default=[],
            help="folder of input tables; the first given wins",
        )
        sub.add_argument(
            "--target", required=True, help="folder of the published tables"
        )
        sub.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        sub.set_defaults(run=handler)
        return sub

    sub = add_command(
        "attendance-report", _run_attendance_report, attendance.report_attendance
    )
    _add_period_args(sub)
    sub.add_argument("--zone", default="UTC", help="time zone whose days are reported")

    sub = add_command("period-report", _run_period_report, report_periods)
    _add_report_args(sub)
    sub.add_argument("--zone", default="UTC", help="time zone of the stored days")

    sub = add_command("refresh-reports", _refresh_reports, refresh_reports)
    sub.add_argument("--zone", default="UTC", help="time zone of the stored days")
    sub.add_argument(
        "--restate",
        action="store_true",
        help="also redo what was reported with another roster or tree",
    )

    _add_report_args(add_command("reports", _read_current_reports, current_reports))

    sub = add_command("expire-swipes", _expire_swipes, retention.expire_swipes)
    sub.add_argument(
        "cut", type=datetime.fromisoformat, help="the first instant to keep"
    )

    sub = add_command("publish-roster", _publish_roster, publish_roster)
    sub.add_argument(
        "--effective-from",
        type=datetime.fromisoformat,
        help="in UTC unless it has an offset",
    )

    for name, job in _BATCH_JOBS.items():
        add_command(name, _run_batch_job, job)

    add_command(
        "manager-view", _read_manager_view, attendance.manager_view
    ).add_argument("manager", help="an employee id")

    sub = add_command(
        "correct-attendance", _correct_attendance, refresh.correct_attendance
    )
    sub.add_argument("--zone", default="UTC", help="time zone of the stored days")

    sub = add_command(
        "refresh-attendance", _refresh_attendance, refresh.refresh_attendance
    )
    sub.add_argument(
        "--cut",
        type=datetime.fromisoformat,
        help="take swipes queued before this; by default all",
    )
    sub.add_argument("--zone", default="UTC", help="time zone of the stored days")

    sub = add_command("release-hires", _release_hires, refresh.release_hires)
    sub.add_argument("--zone", default="UTC", help="time zone of the stored days")

    sub = add_command("night", _run_nightly, nightly.run_night)
    sub.add_argument("inbox", help="folder in which deliveries arrive")
    sub.add_argument("--archive", help="folder to move them to once they are taken in")
    sub.add_argument("--zone", default="UTC", help="time zone of the stored days")

    sub = add_command("keep-log", _maintain_log, upkeep.keep_log)
    sub.add_argument("inbox", help="folder in which deliveries arrive")
    sub.add_argument("--archive", help="folder to move them to once they are taken in")

    sub = add_command("close-terms", _close_terms, terms.close_terms)
    sub.add_argument(
        "--term-days",
        type=int,
        help="the length of a term; by default as before, at first 14",
    )

    sub = add_command("presence", _publish_presence, decisions.publish_presence)
    sub.add_argument(
        "as_of",
        type=datetime.fromisoformat,
        help="the instant, in UTC unless it has an offset",
    )

    sub = add_command("activity", _activity, activity.activity_of)
    sub.add_argument("--employee", help="show only this person")
    sub.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="first instant, in UTC unless it has an offset",
    )
    sub.add_argument(
        "--end", type=datetime.fromisoformat, help="first instant that is left out"
    )

    sub = add_command("pin", _pin_version, expiry.pin)
    sub.add_argument("table", help="a table in the target")
    sub.add_argument("version", type=int)
    sub.add_argument("--release", action="store_true", help="unpin it instead")

    sub = add_command("leftovers", _list_orphan_files, _list_orphan_files)
    sub.add_argument(
        "table",
        nargs="?",
        default="",
        help="a table in the target; by default all of them",
    )
    sub.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many last versions are wanted; a live job needs two",
    )

    sub = add_command("audit-trail", _export_audit_trail, decisions.export_audit_trail)
    _add_period_args(sub)
    sub.add_argument("--employee", help="export only this employee")

    sub = add_command(
        "decide-run", _run_scheduled_decisions, decisions.ScheduledDecisions
    )
    sub.add_argument("number", type=int, help="the run's number, from 1")
    sub.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="first instant, in UTC unless it has an offset",
    )
    sub.add_argument(
        "--end", type=datetime.fromisoformat, help="first instant of the next run"
    )

    sub = add_command("list-users", _list_users, directory.list_accounts)
    for flag in ("staff", "superuser", "active"):
        sub.add_argument(
            f"--{flag}", action=BooleanOptionalAction, help=f"filter on is_{flag}"
        )
    sub.add_argument(
        "--group", action="append", default=[], help="keep members of any group given"
    )
    sub.add_argument("--search", default="", help="terms and quoted phrases")
    sub.add_argument(
        "--order",
        default=",".join(NEWEST_FIRST),
        help="columns, as in --order=last_name,-date_joined",
    )
    sub.add_argument("--page-size", type=int, default=PAGE_SIZE)

    sub = add_command("seed", _seed_directory, seeding.seed_directory)
    sub.add_argument("--documents", help="a JSON file or a folder of them")
    sub.add_argument(
        "--create-admins",
        action="store_true",
        help="also create or update the administrators",
    )
    sub.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="when new accounts join; by default now",
    )

    sub = add_command("sync-database", _sync_database, database.sync_directory)
    sub.add_argument("url", help="the JDBC URL of the store")
    sub.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of connection properties, such as the password",
    )
    sub.add_argument(
        "--read-prefix", default="", help="what the names of the live tables start with"
    )
    sub.add_argument(
        "--write-prefix",
        required=True,
        help="what the names of the new tables will start with",
    )

    sub = add_command(
        "live",
        _run_streaming_job,
        _run_streaming_job,
        {name: job for name, (job, _, _) in _STREAMING_JOBS.items()},
    )
    sub.add_argument(
        "--checkpoint", help="where progress is kept; by default in the target"
    )
    sub.add_argument(
        "--every",
        help='keep running, with a micro-batch every so often, as in "1 minute"',
    )
    sub.add_argument(
        "--batch-bytes",
        help="the most input that one micro-batch takes, in bytes; by default 4 GiB",
    )
    sub.add_argument(
        "--archive",
        help="folder to move files to once they are read, if no other job needs them",
    )
    sub.add_argument(
        "--close",
        action="store_true",
        help="the stream has ended for good: release what is held back",
    )

    add_command("query", _run_query, _run_query, all_queries())
    return parser


def _run_batch_job(tables: Tables, args: Namespace) -> DataFrame:
    return _BATCH_JOBS[args.command](tables, args.target)


def _run_attendance_report(tables: Tables, args: Namespace) -> DataFrame:
    return attendance.report_attendance(
        tables, args.target, Period(args.first_day, args.last_day), args.zone
    )


def _run_period_report(tables: Tables, args: Namespace) -> DataFrame:
    grains = [grain for grain in GRAINS if grain in (args.grain or GRAINS)]
    return report_periods(
        tables,
        args.target,
        Period(args.first_day, args.last_day),
        grains,
        args.manager,
        args.zone,
    )


def _refresh_reports(tables: Tables, args: Namespace) -> DataFrame:
    return refresh_reports(tables, args.target, args.zone, args.restate)


def _read_current_reports(tables: Tables, args: Namespace) -> DataFrame:
    period = Period(args.first_day, args.last_day)
    return current_reports(
        tables.spark, args.target, period, args.grain or GRAINS, args.manager
    )


def _expire_swipes(tables: Tables, args: Namespace) -> DataFrame:
    return retention.expire_swipes(tables, args.target, args.cut)


def _publish_roster(tables: Tables, args: Namespace) -> DataFrame:
    return publish_roster(tables.employees, args.target, args.effective_from)


def _read_manager_view(tables: Tables, args: Namespace) -> DataFrame:
    return attendance.manager_view(tables.spark, args.target, args.manager)


def _correct_attendance(tables: Tables, args: Namespace) -> DataFrame:
    return refresh.correct_attendance(tables, args.target, args.zone)


def _refresh_attendance(tables: Tables, args: Namespace) -> DataFrame:
    return refresh.refresh_attendance(tables, args.target, args.cut, args.zone).orderBy(
        "work_date"
    )


def _release_hires(tables: Tables, args: Namespace) -> DataFrame:
    return refresh.release_hires(tables, args.target, args.zone).orderBy("work_date")


def _run_nightly(tables: Tables, args: Namespace) -> DataFrame:
    return nightly.run_night(tables, args.inbox, args.target, args.archive, args.zone)


def _maintain_log(tables: Tables, args: Namespace) -> DataFrame:
    return upkeep.keep_log(tables.spark, args.inbox, args.target, args.archive).orderBy(
        "delivery_no", ascending=False
    )


def _close_terms(tables: Tables, args: Namespace) -> DataFrame:
    return terms.close_terms(tables, args.target, args.term_days)


def _publish_presence(tables: Tables, args: Namespace) -> DataFrame:
    return decisions.publish_presence(tables, args.target, args.as_of)


def _activity(tables: Tables, args: Namespace) -> DataFrame:
    records = activity.activity_of(
        tables.spark, args.target, args.employee, args.start, args.end
    )
    return records.orderBy("user_id", "seq_no")


def _pin_version(tables: Tables, args: Namespace) -> None:
    (expiry.unpin if args.release else expiry.pin)(
        tables.spark, f"{args.target}/{args.table}", args.version
    )


def _list_orphan_files(tables: Tables, args: Namespace) -> None:
    """List files and directories not referenced by any recent or pinned table version. Nothing is deleted."""
    for table in expiry.tables_in(
        tables.spark, f"{args.target}/{args.table}".rstrip("/")
    ):
        for path in expiry.leftovers(tables.spark, table, args.keep):
            print(path)


def _export_audit_trail(tables: Tables, args: Namespace) -> DataFrame:
    return decisions.export_audit_trail(
        tables, args.target, Period(args.first_day, args.last_day), args.employee
    )


def _run_scheduled_decisions(tables: Tables, args: Namespace) -> DataFrame:
    return decisions.ScheduledDecisions(tables.spark, args.target).run(
        tables, args.number, args.start, args.end
    )


def _list_users(tables: Tables, args: Namespace) -> DataFrame:
    user_filter = UserFilter(
        args.staff, args.superuser, args.active, args.group, args.search
    )
    accounts = directory.list_accounts(
        tables, user_filter, args.order.split(","), args.page_size
    )
    return write_snapshot(accounts, f"{args.target}/user_list").orderBy("row_no")


def _seed_directory(tables: Tables, args: Namespace) -> DataFrame:
    as_of = args.as_of or datetime.now(UTC)
    return seeding.seed_directory(
        tables, args.target, as_of, args.create_admins, args.documents
    )


def _sync_database(tables: Tables, args: Namespace) -> DataFrame:
    db = Database(
        args.url, json.loads(args.properties.read_text()) if args.properties else {}
    )
    return database.sync_directory(
        db, tables.admin_changes, args.target, args.read_prefix, args.write_prefix
    )


def _run_streaming_job(tables: Tables, args: Namespace) -> DataFrame:
    """Run a streaming job on the files added to the source tables since its last run."""
    job_class, stream_tables, lookup_tables = _STREAMING_JOBS[args.name]
    job = job_class(tables.spark, args.target, args.checkpoint, args.every)
    options = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    accepts_feeds = isinstance(job, InOrderJob | SwipeIngest)
    if args.archive and not accepts_feeds:
        raise SystemExit(
            "only ingest, access and overstays can archive the files that they read"
        )
    feeds = [
        replace(tables.feed(name, **options), archive=args.archive)
        for name in stream_tables
    ]
    inputs = feeds if accepts_feeds else [feed.stream() for feed in feeds]
    job.start(*inputs, *map(tables.following, lookup_tables)).awaitTermination()
    if args.close and isinstance(job, InOrderJob):
        job.close()
    return job.result()


def _run_query(tables: Tables, args: Namespace) -> DataFrame:
    """Run a predefined query against a single source and publish the result under the query's name."""
    if len(args.source) != 1:
        raise SystemExit("query takes exactly one --source")
    return write_snapshot(
        all_queries()[args.name](tables.spark, args.source[0]),
        f"{args.target}/{args.name}",
    )


def _add_period_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="by default the first day of the log",
    )
    parser.add_argument(
        "--last-day",
        type=date.fromisoformat,
        help="inclusive; by default the last day of the log",
    )


def _add_report_args(parser: ArgumentParser) -> None:
    _add_period_args(parser)
    parser.add_argument(
        "--grain",
        action="append",
        choices=GRAINS,
        help="may be repeated; by default all three",
    )
    parser.add_argument("--manager", help="report only on this manager's people")


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).partition("\n")[0]
