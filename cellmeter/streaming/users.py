"""Real-time user views for billing and support. Events with a null user ID or timestamp are ignored."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from cellmeter.functions.clock import MINUTE, SECOND, shift_timestamp
from cellmeter.operators.events import filter_not_null
from cellmeter.operators.windows import WATERMARK_DELAY, aggregate_by_session
from cellmeter.serving.tables import USER_SESSIONS, USER_STATUS
from cellmeter.sources.tables import Tables
from cellmeter.streaming.runs import Queries, run_as_single_batch, replay_table
from cellmeter.streaming.sinks import start_append_sink, start_upsert_sink
from cellmeter.workspace import Workspace

SESSION_GAP = 10 * MINUTE
_WATERMARK_RESOLUTION = SECOND / 1000

# Session state is partitioned by user. Each task merges its events into sessions before the shuffle,
# so even a hot key such as a gateway account shuffles only a few rows per task.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_sessions(
    events: DataFrame,
    workspace: Workspace,
    gap: timedelta = SESSION_GAP,
    allowance: timedelta = WATERMARK_DELAY,
) -> Queries:
    """Append each session once it has closed. Inactivity longer than ``gap`` starts a new session."""
    aggregations = [
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        count("*").alias("event_count"),
        F.sum("bytes").alias("total_bytes"),
    ]
    sessions_df = aggregate_by_session(
        filter_not_null(events, "id", "timestamp"), ["id"], aggregations, gap, allowance
    )
    return [
        start_append_sink(
            sessions_df, USER_SESSIONS, workspace, "sessions", _MERGE_BEFORE_SHUFFLE
        )
    ]


def start_user_status(events: DataFrame, workspace: Workspace) -> Queries:
    """Upsert one status row per user. A late event adds to the totals but never moves ``last_seen`` back."""
    status_df = (
        filter_not_null(events, "id", "timestamp")
        .groupBy("id")
        .agg(
            F.max(struct("timestamp", "antenna_id")).alias("last"),
            count("*").alias("event_count"),
            F.sum("bytes").alias("total_bytes"),
        )
        .withColumns(
            {
                "last_seen": col("last.timestamp"),
                "last_antenna_id": col("last.antenna_id"),
            }
        )
    )
    return [start_upsert_sink(status_df, USER_STATUS, workspace, "user_status")]


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored events and return the closed usage sessions.

    Spark's watermark has millisecond precision, and no later event will arrive to close a session it narrowly
    misses. The delay is therefore reduced by 1 ms, and the exact maximum timestamp determines the cutoff.
    """
    tables = Tables(spark, data_dir)
    workspace = run_as_single_batch(
        partial(start_sessions, allowance=WATERMARK_DELAY - _WATERMARK_RESOLUTION),
        tables,
        "usage_events",
    )
    max_timestamp = (
        filter_not_null(tables.usage_events, "id").agg(F.max("timestamp")).scalar()
    )
    return workspace.store.read(USER_SESSIONS).filter(
        shift_timestamp("last_event", SESSION_GAP + WATERMARK_DELAY) <= max_timestamp
    )


def stream_user_last_seen(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Stream the stored events and return where each user was last seen, with their running totals."""
    return replay_table(
        start_user_status, Tables(spark, data_dir), "usage_events", num_batches
    ).store.read(USER_STATUS)
