"""Streaming job that writes byte totals as their windows close and archives every event by hour."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cellmeter.functions.clock import HOUR
from cellmeter.operators.events import decode_events, to_archive_rows
from cellmeter.operators.totals import totals_per_window
from cellmeter.operators.windows import WATERMARK_DELAY, WINDOW_DURATION
from cellmeter.schemas import ALL_DIMENSIONS, PERIOD_METRIC_SUFFIX, Dimensions
from cellmeter.serving.tables import HOURLY_METRICS, WINDOW_METRICS
from cellmeter.sources.replay import split_by_date
from cellmeter.sources.tables import Tables
from cellmeter.streaming.runs import (
    Queries,
    run_as_single_batch,
    replay_table,
    starting,
)
from cellmeter.streaming.sinks import start_append_sink, start_partitioned_table_sink
from cellmeter.workspace import ARCHIVE_FOLDER, Workspace


def start_window_totals(
    events: DataFrame,
    workspace: Workspace,
    dimensions: Dimensions = ALL_DIMENSIONS,
    width: timedelta = WINDOW_DURATION,
    allowance: timedelta = WATERMARK_DELAY,
) -> Queries:
    """Append each window's totals to the window metrics table once the window has closed."""
    totals_df = totals_per_window(events, dimensions, width, allowance)
    return [start_append_sink(totals_df, WINDOW_METRICS, workspace, "window_totals")]


def start_hourly_totals(
    events: DataFrame, workspace: Workspace, allowance: timedelta = WATERMARK_DELAY
) -> Queries:
    """Append each hour's totals to the hourly metrics table once the hourly window has closed."""
    totals_df = totals_per_window(
        events, width=HOUR, allowance=allowance, label=PERIOD_METRIC_SUFFIX
    )
    return [start_append_sink(totals_df, HOURLY_METRICS, workspace, "hourly_totals")]


def start_archive(
    events: DataFrame, workspace: Workspace, keep_timestamp: bool = False
) -> Queries:
    """Append every event, including late and invalid ones, to the archive partition for its event hour."""
    archive_df = to_archive_rows(events, keep_timestamp)
    return [
        start_partitioned_table_sink(
            archive_df,
            replace(workspace.archive, schema=archive_df.schema),
            workspace,
            ARCHIVE_FOLDER,
        )
    ]


def start_usage_job(messages: DataFrame, workspace: Workspace) -> Queries:
    """Decode messages and start the totals (all dimensions) and archive queries. Event times are not validated."""
    events = decode_events(messages)
    with starting() as queries:
        queries += start_window_totals(events, workspace)
        queries += start_archive(events, workspace)
    return queries


def stream_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job over the stored messages and return the 5-minute totals from the serving table."""
    return run_as_single_batch(
        start_usage_job, Tables(spark, data_dir), "device_messages"
    ).store.read(WINDOW_METRICS)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored events and return the 5-minute totals for closed windows only."""
    return run_as_single_batch(
        start_window_totals, Tables(spark, data_dir), "usage_events"
    ).store.read(WINDOW_METRICS)


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events in daily batches and return the 5-minute totals. Late events for closed windows are dropped."""
    workspace = replay_table(
        start_window_totals, Tables(spark, data_dir), "usage_events", split_by_date()
    )
    return workspace.store.read(WINDOW_METRICS)


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored events and return hourly totals without waiting for the batch job."""
    return run_as_single_batch(
        start_hourly_totals, Tables(spark, data_dir), "usage_events"
    ).store.read(HOURLY_METRICS)
