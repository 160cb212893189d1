"""Protect the watermark from device clock skew.

The watermark follows the maximum event time seen. One event dated years ahead closes every window, and
the stream then drops all valid events as late. Event times are validated against the broker's arrival time.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cellmeter.functions.clock import MINUTE, shift_timestamp
from cellmeter.operators.events import decode_events
from cellmeter.operators.totals import totals_per_window
from cellmeter.schemas import BY_ANTENNA
from cellmeter.serving.tables import WINDOW_METRICS
from cellmeter.sources.replay import split_at
from cellmeter.sources.tables import Tables
from cellmeter.streaming.runs import Queries, replay_table, starting
from cellmeter.streaming.sinks import start_append_sink, start_file_sink
from cellmeter.workspace import Workspace

MAX_CLOCK_LEAD = 5 * MINUTE
CLOCK_QUARANTINE = "clock_quarantine"


def has_plausible_timestamp(max_lead: timedelta = MAX_CLOCK_LEAD) -> Column:
    """Check that an event has a timestamp at most ``max_lead`` after its arrival time. The result is never null."""
    return coalesce(
        col("timestamp") <= shift_timestamp("received_at", max_lead), lit(False)
    )


def start_guarded_totals(
    messages: DataFrame, workspace: Workspace, max_lead: timedelta = MAX_CLOCK_LEAD
) -> Queries:
    """Write antenna totals for messages with plausible timestamps. Quarantine the rest unchanged, with a reason."""
    events = decode_events(messages)
    totals = totals_per_window(
        events.filter(has_plausible_timestamp(max_lead)), BY_ANTENNA
    )

    reason = when(col("timestamp").isNull(), "no_timestamp").otherwise("clock_ahead")
    rejected = events.filter(~has_plausible_timestamp(max_lead)).select(
        *messages.columns, reason.alias("reason")
    )
    with starting() as queries:
        queries.append(
            start_append_sink(totals, WINDOW_METRICS, workspace, "guarded_totals")
        )
        queries.append(start_file_sink(rejected, workspace, CLOCK_QUARANTINE))
    return queries


def stream_clock_guard(
    spark: SparkSession,
    data_dir: str,
    split_time: datetime = datetime(2024, 3, 12, 12, tzinfo=UTC),
) -> DataFrame:
    """Replay the stored messages in two deliveries and return 5-minute antenna totals after timestamp validation."""
    workspace = replay_table(
        start_guarded_totals,
        Tables(spark, data_dir),
        "device_messages",
        split_at(split_time),
    )
    return workspace.store.read(WINDOW_METRICS)
