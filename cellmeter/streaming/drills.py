"""Recovery drills: run the streams over stored data through a stop or a failure.

They show, on a cluster's own storage and at its own scale, that a restart loses and doubles nothing.
"""

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from cellmeter.operators.events import decode_events
from cellmeter.schemas import BY_APP
from cellmeter.serving.parquet import ParquetStore
from cellmeter.serving.tables import WINDOW_METRICS, ServingTable
from cellmeter.sources.replay import Replay, split_by_date, split_at
from cellmeter.sources.tables import Tables
from cellmeter.streaming.runs import Job, running
from cellmeter.streaming.usage import start_archive, start_window_totals
from cellmeter.workspace import Workspace

STOP_AT = datetime(2024, 3, 11, 19, 2, 30, tzinfo=UTC)


class PlannedFailure(RuntimeError):
    """The failure that a drill brings about."""


@dataclass(frozen=True)
class _FailsAfterStoring(ParquetStore):
    """Stores rows and then fails, which leaves the stream's batch stored but not recorded."""

    def append(self, table: ServingTable, rows: DataFrame) -> None:
        super().append(table, rows)
        if not self.is_empty(table):
            raise PlannedFailure(
                "recovery drill: rows are stored, progress is not recorded"
            )


def _run_with_restart(job: Job, tables: Tables, stop_at: datetime) -> Workspace:
    """Runs a job on the events received before a moment, stops it, and resumes it on the rest."""
    workspace = Workspace.fresh(tables, "device_messages")
    replay = Replay(tables.device_messages, split_at(stop_at), workspace.path("replay"))
    for delivery in (0, 1):
        with running(job(decode_events(replay.stream()), workspace)) as queries:
            replay.feed(queries, through=delivery)
    return workspace


def stream_archive_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Archives the stored messages across a stop and returns the archive: one row per message."""
    return _run_with_restart(
        start_archive, Tables(spark, data_dir), stop_at
    ).archive.read()


def stream_usage_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Serves 5-minute totals across a stop: open windows keep their sums and closed ones stay as they are."""
    return _run_with_restart(
        start_window_totals, Tables(spark, data_dir), stop_at
    ).store.read(WINDOW_METRICS)


def stream_sink_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serves 5-minute app totals day by day, through a failure between storing rows and recording that."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(tables, "usage_events")
    replay = Replay(
        tables.usage_events.drop("id", "antenna_id"),
        split_by_date(),
        workspace.path("replay"),
    )

    def run(in_workspace: Workspace) -> None:
        with running(
            start_window_totals(replay.stream(), in_workspace, BY_APP)
        ) as queries:
            replay.feed(queries)

    try:
        run(replace(workspace, store=_FailsAfterStoring(spark, workspace.store.folder)))
    except StreamingQueryException as failure:
        if PlannedFailure.__name__ not in str(failure):
            raise
        run(workspace)
    return workspace.store.read(WINDOW_METRICS)
