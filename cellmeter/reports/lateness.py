"""Reports on the data that streaming window totals lose to late events, based on arrival times.

Events are grouped into one-minute batches by ``received_at``. An event is dropped if the maximum
event time of all earlier batches is past the end of its window by at least the allowed lateness.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from cellmeter.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    shift_timestamp,
    slot,
)
from cellmeter.functions.numbers import safe_ratio, total
from cellmeter.operators.events import filter_not_null
from cellmeter.operators.joins import join_lookup
from cellmeter.operators.ordering import MAX, with_preceding_aggregates
from cellmeter.operators.windows import WATERMARK_DELAY, WINDOW_DURATION
from cellmeter.session import materialize
from cellmeter.sources.tables import Tables

ALLOWED_LATENESS_MINUTES = (1, 5, 15, 60, 360, 1440)


def with_stream_time(events: DataFrame) -> DataFrame:
    """Add ``stream_time``, the maximum event time of all earlier batches. Events without a timestamp are dropped."""
    batched_events = filter_not_null(events, "timestamp").withColumn(
        "delivery", floor_time("received_at", MINUTE)
    )
    batches = materialize(
        batched_events.groupBy("delivery").agg(F.max("timestamp").alias("newest"))
    )
    stream_times = with_preceding_aggregates(
        batches,
        col("delivery"),
        slot("delivery", DAY),
        {"stream_time": (MAX, "newest")},
    )
    return join_lookup(
        batched_events, stream_times.select("delivery", "stream_time"), ["delivery"]
    )


def _is_window_closed(stream_time: Column, allowance: timedelta) -> Column:
    window_end = shift_timestamp(
        floor_time("timestamp", WINDOW_DURATION), WINDOW_DURATION
    )
    return coalesce(
        micros_between(window_end, stream_time) >= to_micros(allowance), lit(False)
    )


def reconcile_windows(
    events: DataFrame, allowance: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Split each antenna's hourly bytes into served, dropped as late, and pending in open windows."""
    max_event_time = events.agg(F.max("timestamp")).scalar()
    event_status = (
        when(_is_window_closed(col("stream_time"), allowance), "dropped")
        .when(_is_window_closed(max_event_time, allowance), "served")
        .otherwise("pending")
    )
    bytes_by_status = [
        total(when(col("fate") == status, col("bytes"))).alias(f"{status}_bytes")
        for status in ("served", "dropped", "pending")
    ]
    dropped_events = count_if(col("fate") == "dropped").alias("dropped_events")
    return (
        with_stream_time(events)
        .withColumn("fate", event_status)
        .groupBy(floor_time("timestamp", HOUR).alias("hour_start"), "antenna_id")
        .agg(total("bytes").alias("total_bytes"), *bytes_by_status, dropped_events)
    )


def compute_loss_by_allowed_lateness(
    events: DataFrame, allowance_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Compute the events and bytes that would be dropped at each allowed lateness, in a single pass."""

    def build_loss_metrics(minutes: int) -> Column:
        is_dropped = _is_window_closed(col("stream_time"), minutes * MINUTE)
        return struct(
            lit(minutes).alias("allowance_minutes"),
            count_if(is_dropped).alias("dropped_events"),
            total(when(is_dropped, col("bytes"))).alias("dropped_bytes"),
            safe_ratio(count_if(is_dropped), count("*")).alias("dropped_share"),
        )

    losses = with_stream_time(events).agg(
        array(*map(build_loss_metrics, allowance_minutes)).alias("losses")
    )
    return losses.select(inline("losses"))


def window_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streaming window totals with the complete totals, per hour and antenna."""
    return reconcile_windows(Tables(spark, data_dir).usage_events)


def lateness_allowance_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic the 5-minute totals would lose with an allowed lateness from one minute to one day."""
    return compute_loss_by_allowed_lateness(Tables(spark, data_dir).usage_events)
