"""Event-time window aggregations for streaming and batch DataFrames. Events with a null timestamp are excluded.

In streaming queries, ``allowance`` is the watermark delay: a window closes once the latest event time
is that far past its end, and subsequent events for it are dropped. Without an allowance, windows
never close. Batch queries never drop late events.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import session_window, window

from cellmeter.functions.clock import DAY, MINUTE, to_interval_string, shift_timestamp

# Duration of the served windows, and how long after its end a window accepts late events.
WINDOW_DURATION = 5 * MINUTE
WATERMARK_DELAY = MINUTE

# Spark's watermark starts at the Unix epoch, so a new stream would drop events from a clock reset to
# just before 1970. To avoid this, event time is shifted forward about 2,000 years before windowing.
_EVENT_TIME_OFFSET = 730_000 * DAY


def aggregate_by_window(
    events: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    width: timedelta = WINDOW_DURATION,
    slide: timedelta | None = None,
    allowance: timedelta | None = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate by key and ``window_start``. Windows are epoch-aligned, and tumbling unless ``slide`` is given."""
    slide = slide or width
    offset = _EVENT_TIME_OFFSET // slide * slide
    windows = _with_watermark(events, offset, allowance).groupBy(
        window("clock", to_interval_string(width), to_interval_string(slide)), *keys
    )
    return (
        windows.agg(*agg_exprs)
        .withColumn("window_start", shift_timestamp("window.start", -offset))
        .drop("window")
    )


def aggregate_by_session(
    events: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    gap: timedelta,
    allowance: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate by key and session window. Inactivity longer than ``gap`` starts a new session."""
    sessions = _with_watermark(events, _EVENT_TIME_OFFSET, allowance).groupBy(
        *keys, session_window("clock", to_interval_string(gap))
    )
    return sessions.agg(*agg_exprs).drop("session_window")


def _with_watermark(
    events: DataFrame, offset: timedelta, allowance: timedelta | None
) -> DataFrame:
    events = events.withColumn("clock", shift_timestamp("timestamp", offset))
    return (
        events
        if allowance is None
        else events.withWatermark("clock", to_interval_string(allowance))
    )
