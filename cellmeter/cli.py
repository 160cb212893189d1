"""Run the metering jobs on a workspace, or any job or report on a directory of input tables."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cellmeter.catalog import discover_jobs
from cellmeter.functions.clock import DAY, HOUR, hours_since_epoch
from cellmeter.operators.users import get_closed_accounts
from cellmeter.plans.compaction import compact
from cellmeter.plans.history import (
    DETAIL_RETENTION,
    apply_retention,
    daily_totals_table,
    erase_accounts,
    run_maintenance,
)
from cellmeter.plans.hourly import backfill, reprocess_hours
from cellmeter.plans.ingest import run_all_stages
from cellmeter.plans.provisioning import provision
from cellmeter.plans.users import apply_user_changes
from cellmeter.schemas import MESSAGE_SCHEMA
from cellmeter.serving.jdbc import JdbcStore
from cellmeter.serving.parquet import ParquetStore
from cellmeter.serving.tables import ALL_TABLES
from cellmeter.session import build_session
from cellmeter.sources.kafka import Topic
from cellmeter.sources.partitioned import PartitionedTable
from cellmeter.sources.tables import stream_parquet
from cellmeter.streaming.live import LIVE_VIEWS, subscribe_from_latest, start_live_job
from cellmeter.streaming.runs import await_queries
from cellmeter.workspace import Workspace

# Read JDBC credentials from environment variables so they don't appear in the process list.
_JDBC_ENV_VARS = {"user": "CELLMETER_JDBC_USER", "password": "CELLMETER_JDBC_PASSWORD"}


def _build_workspace(args: argparse.Namespace) -> Workspace:
    spark = build_session()
    if not args.jdbc_url:
        return Workspace.at(spark, args.workspace)
    credentials = {
        option: os.environ[env_var]
        for option, env_var in _JDBC_ENV_VARS.items()
        if env_var in os.environ
    }
    options = dict(args.jdbc_option) | credentials
    store = JdbcStore(
        spark,
        args.jdbc_url,
        options,
        dict(args.table_name),
        text_length=args.text_length,
    )
    return Workspace.at(spark, args.workspace, store)


def _read_message_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.kafka:
        return Topic(args.kafka, args.topic, dict(args.kafka_option)).stream(spark)
    return stream_parquet(spark, args.messages, MESSAGE_SCHEMA)


def _provision(args: argparse.Namespace) -> None:
    """Create the serving tables and load the users if the user table is empty."""
    workspace = _build_workspace(args)
    loaded = provision(workspace.store, workspace.spark.read.parquet(args.users))
    print("users loaded" if loaded else "no users loaded")


def _stream(args: argparse.Namespace) -> None:
    """Stream 5-minute totals to the serving store and archive every event until stopped."""
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    workspace = replace(_build_workspace(args), trigger=trigger)
    messages = _read_message_stream(workspace.spark, args)
    if args.skip_backlog and args.messages:
        messages = subscribe_from_latest(
            messages,
            workspace.spark.read.schema(MESSAGE_SCHEMA).parquet(args.messages),
            workspace,
        )
    await_queries(
        start_live_job(
            messages,
            workspace,
            args.view,
            None if args.alert_hours is None else args.alert_hours * HOUR,
        )
    )


def _hourly(args: argparse.Namespace) -> None:
    """Compute totals and breaches for one archived hour, overwriting that hour in the serving store."""
    workspace = _build_workspace(args)
    reprocess_hours(
        workspace.archived_hour(args.at), workspace.store, [hours_since_epoch(args.at)]
    )


def _backfill(args: argparse.Namespace) -> None:
    """Run the hourly job for each archived hour before the cutoff that is new or has late-arriving events."""
    workspace = _build_workspace(args)
    print(
        f"{backfill(workspace.archive.read(), workspace.store, args.before)} hours stored"
    )


def _ingest(args: argparse.Namespace) -> None:
    """Provision the serving tables, ingest pending messages, then report on one hour."""
    workspace = _build_workspace(args)
    run_all_stages(
        _read_message_stream(workspace.spark, args),
        workspace.spark.read.parquet(args.users),
        workspace,
        args.at,
    )


def _update_users(args: argparse.Namespace) -> None:
    """Apply a batch from the change feed to the user table."""
    workspace = _build_workspace(args)
    apply_user_changes(workspace.store, workspace.spark.read.parquet(args.updates))


def _snapshot(args: argparse.Namespace) -> None:
    """Overwrite the history table with a snapshot of the archive."""
    workspace = _build_workspace(args)
    workspace.history.overwrite(workspace.archive.read())


def _compact(args: argparse.Namespace) -> None:
    """Compact the archive's hourly partitions into a new directory and verify the copy."""
    workspace = _build_workspace(args)
    print(
        f"{compact(workspace.archive, PartitionedTable(workspace.spark, args.to)).count()} hours copied"
    )


def _apply_retention(args: argparse.Namespace) -> None:
    """Roll up history table traffic before the cutoff date into daily totals and drop the detail rows."""
    workspace = _build_workspace(args)
    apply_retention(workspace.history, daily_totals_table(workspace), args.keep_from)


def _erase(args: argparse.Namespace) -> None:
    """Erase the traffic of closed accounts from the history table."""
    workspace = _build_workspace(args)
    closed_accounts = get_closed_accounts(workspace.spark.read.parquet(args.updates))
    print(f"{erase_accounts(workspace.history, closed_accounts)} rows erased")


def _run_maintenance(args: argparse.Namespace) -> None:
    """Add new events to the history table, erase closed accounts, and roll up expired detail rows."""
    workspace = _build_workspace(args)
    events, updates = map(workspace.spark.read.parquet, (args.events, args.updates))
    run_maintenance(workspace, events, updates, args.at, args.keep_days * DAY)


def _list_orphan_files(args: argparse.Namespace) -> None:
    """List orphan files and directories that no table references, for manual cleanup."""
    workspace = _build_workspace(args)
    paths = workspace.history.left_to_owner()
    if isinstance(workspace.store, ParquetStore):
        paths += [
            path
            for table in ALL_TABLES
            for path in workspace.store.left_to_owner(table)
        ]
    for path in paths:
        print(path)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs and reports that run on a directory of input tables."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run a job or report by name, and show its result or write it to Parquet."""
    result = discover_jobs()[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    workspace_parser, source_parser, users_parser, updates_parser, hour_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    workspace_parser.add_argument(
        "--workspace", required=True, help="shared folder for archives and checkpoints"
    )
    workspace_parser.add_argument(
        "--jdbc-url",
        help="database for the serving tables (default: Parquet in the workspace)",
    )
    _add_key_value_option(
        workspace_parser, "--jdbc-option", "option for Spark's JDBC source"
    )
    _add_key_value_option(
        workspace_parser, "--table-name", "a serving table and its name in the database"
    )
    workspace_parser.add_argument(
        "--text-length", type=int, help="store text as VARCHAR of this length"
    )
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--messages", help="Parquet file or folder of stored messages"
    )
    source_parser.add_argument(
        "--topic", default="devices", help="Kafka topic (default: %(default)s)"
    )
    _add_key_value_option(
        source_parser, "--kafka-option", "option for Spark's Kafka source"
    )
    users_parser.add_argument("--users", required=True, help="Parquet table of users")
    updates_parser.add_argument(
        "--updates", required=True, help="Parquet table of changes to the users"
    )
    hour_parser.add_argument(
        "--at",
        required=True,
        type=datetime.fromisoformat,
        help="a time in the hour; UTC by default",
    )

    parser = argparse.ArgumentParser(prog="cellmeter", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("provision", _provision, workspace_parser, users_parser)
    stream_parser = add_command("stream", _stream, workspace_parser, source_parser)
    stream_parser.add_argument(
        "--every",
        default="1 minute",
        help="time between micro-batches (default: %(default)s)",
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="take in what is waiting, then stop"
    )
    stream_parser.add_argument(
        "--view",
        action="append",
        default=[],
        choices=LIVE_VIEWS,
        help="a further table to keep up",
    )
    stream_parser.add_argument(
        "--skip-backlog",
        action="store_true",
        help="start a folder feed at its newest messages",
    )
    stream_parser.add_argument(
        "--alert-hours",
        type=float,
        help="how long alerts remember an hour (default: for good)",
    )
    add_command("hourly", _hourly, workspace_parser, hour_parser)
    add_command("backfill", _backfill, workspace_parser).add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="the first hour that may still be filling",
    )
    add_command(
        "ingest", _ingest, workspace_parser, source_parser, users_parser, hour_parser
    )
    add_command("update-users", _update_users, workspace_parser, updates_parser)
    add_command("snapshot", _snapshot, workspace_parser)
    add_command("compact", _compact, workspace_parser).add_argument(
        "--to", required=True, help="folder that does not exist yet"
    )
    add_command("retain", _apply_retention, workspace_parser).add_argument(
        "--keep-from", required=True, type=date.fromisoformat
    )
    add_command("erase", _erase, workspace_parser, updates_parser)
    maintenance_parser = add_command(
        "upkeep", _run_maintenance, workspace_parser, updates_parser, hour_parser
    )
    maintenance_parser.add_argument(
        "--events", required=True, help="Parquet table of decoded events"
    )
    maintenance_parser.add_argument(
        "--keep-days",
        type=int,
        default=DETAIL_RETENTION.days,
        help="of detail (default: %(default)s)",
    )
    add_command("leftovers", _list_orphan_files, workspace_parser)
    add_command("list", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("name", choices=sorted(discover_jobs()), metavar="NAME")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("cellmeter").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)
