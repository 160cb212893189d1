"""Live antenna metrics for the network operations dashboard. Null antenna IDs form their own group."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate

from cellmeter.functions.clock import HOUR, MINUTE
from cellmeter.functions.sketches import distinct_sketch
from cellmeter.operators.totals import totals_per_window
from cellmeter.operators.windows import WINDOW_DURATION, aggregate_by_window
from cellmeter.schemas import BY_ANTENNA
from cellmeter.serving.tables import ANTENNA_AUDIENCE, ANTENNA_LOAD, WINDOW_METRICS
from cellmeter.sources.tables import Tables
from cellmeter.streaming.runs import Queries, run_as_single_batch, replay_table
from cellmeter.streaming.sinks import start_append_sink, start_upsert_sink
from cellmeter.workspace import Workspace


def start_live_windows(
    events: DataFrame, workspace: Workspace, allowance: timedelta | None = None
) -> Queries:
    """Upsert window totals per antenna, so open windows appear immediately and late events update stored totals.

    If ``allowance`` is None, no event is too late, but one state row per antenna and window is kept indefinitely.
    """
    totals = totals_per_window(events, BY_ANTENNA, allowance=allowance)
    return [start_upsert_sink(totals, WINDOW_METRICS, workspace, "live_windows")]


def start_sliding_load(
    events: DataFrame,
    workspace: Workspace,
    width: timedelta = 15 * MINUTE,
    step: timedelta = WINDOW_DURATION,
) -> Queries:
    """Append each antenna's throughput over windows of length ``width`` that slide every ``step``."""
    aggregates = [count("*").alias("event_count"), F.sum("bytes").alias("total_bytes")]
    throughput = col("total_bytes") * 8.0 / width.total_seconds()
    load = aggregate_by_window(
        events, ["antenna_id"], aggregates, width, step
    ).withColumn("bits_per_second", throughput)
    return [start_append_sink(load, ANTENNA_LOAD, workspace, "sliding_load")]


def start_audience_estimates(events: DataFrame, workspace: Workspace) -> Queries:
    """Append each antenna's distinct user count per closed hour, estimated with a bounded-size HyperLogLog sketch."""
    active_users = hll_sketch_estimate(distinct_sketch("id", precision=13))
    aggregates = [count("*").alias("event_count"), active_users.alias("active_users")]
    user_counts = aggregate_by_window(
        events, ["antenna_id"], aggregates, HOUR
    ).withColumnRenamed("window_start", "hour_start")
    return [start_append_sink(user_counts, ANTENNA_AUDIENCE, workspace, "audience")]


def stream_live_windows(
    spark: SparkSession, data_dir: str, num_deliveries: int = 2
) -> DataFrame:
    """Replay the stored events and return the live 5-minute antenna totals, including open windows."""
    workspace = replay_table(
        start_live_windows, Tables(spark, data_dir), "usage_events", num_deliveries
    )
    return workspace.store.read(WINDOW_METRICS)


def stream_sliding_antenna_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored events and return each antenna's load per closed 15-minute window."""
    return run_as_single_batch(
        start_sliding_load, Tables(spark, data_dir), "usage_events"
    ).store.read(ANTENNA_LOAD)


def stream_approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored events and return each antenna's approximate distinct user count per closed hour."""
    return run_as_single_batch(
        start_audience_estimates, Tables(spark, data_dir), "usage_events"
    ).store.read(ANTENNA_AUDIENCE)
