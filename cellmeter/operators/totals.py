"""Byte totals per user, antenna and app, as metric rows: ``timestamp, id, value, type``.

All dimensions share one scan and one shuffle. Map-side partial aggregation reduces a hot key to one
row per task before the shuffle. Null keys form their own group. Duplicate events and negative
corrections are included, and a group whose bytes are all null has a null total.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, stack

from cellmeter.functions.clock import HOUR, floor_time, timestamp_literal
from cellmeter.operators.events import with_hour_start, filter_not_null
from cellmeter.operators.windows import (
    WATERMARK_DELAY,
    WINDOW_DURATION,
    aggregate_by_window,
)
from cellmeter.schemas import (
    ALL_DIMENSIONS,
    PERIOD_METRIC_SUFFIX,
    WINDOW_METRIC_SUFFIX,
    Dimensions,
)


def unpivot_dimensions(
    df: DataFrame, keep_cols: Sequence[str], dimensions: Dimensions = ALL_DIMENSIONS
) -> DataFrame:
    """Unpivot to one row per input row and dimension, with ``keep_cols``, ``dimension``, and its value as ``id``."""
    stack_args = (
        expr
        for name, column in dimensions.items()
        for expr in (lit(name), col(column).cast("string"))
    )
    return df.select(
        *keep_cols, stack(lit(len(dimensions)), *stack_args).alias("dimension", "id")
    )


def to_metric_rows(totals: DataFrame, timestamp: Column, label: str) -> DataFrame:
    """Convert ``dimension, id, value`` rows to the metric schema."""
    return totals.select(
        timestamp.alias("timestamp"),
        "id",
        "value",
        concat("dimension", lit(label)).alias("type"),
    )


def totals_per_window(
    events: DataFrame,
    dimensions: Dimensions = ALL_DIMENSIONS,
    width: timedelta = WINDOW_DURATION,
    allowance: timedelta | None = WATERMARK_DELAY,
    label: str = WINDOW_METRIC_SUFFIX,
) -> DataFrame:
    """Sum bytes per event-time window. In streaming queries, late events for closed windows are dropped."""
    unpivoted = unpivot_dimensions(events, ["timestamp", "bytes"], dimensions)
    totals = aggregate_by_window(
        unpivoted,
        ["dimension", "id"],
        [F.sum("bytes").alias("value")],
        width,
        allowance=allowance,
    )
    return to_metric_rows(totals, col("window_start"), label)


def totals_per_hour(
    archive: DataFrame,
    dimensions: Dimensions = ALL_DIMENSIONS,
    unarchived: DataFrame | None = None,
) -> DataFrame:
    """Sum bytes per hour across the archive and any ``unarchived`` events. Rows without a valid hour are skipped."""
    traffic = with_hour_start(archive)
    if unarchived is not None:
        events = filter_not_null(unarchived, "timestamp").withColumn(
            "hour_start", floor_time("timestamp", HOUR)
        )
        traffic = traffic.unionByName(events, allowMissingColumns=True)
    totals = (
        unpivot_dimensions(traffic, ["hour_start", "bytes"], dimensions)
        .groupBy("hour_start", "dimension", "id")
        .agg(F.sum("bytes").alias("value"))
    )
    return to_metric_rows(totals, col("hour_start"), PERIOD_METRIC_SUFFIX)


def totals_for_period(
    traffic: DataFrame, run_time: datetime, dimensions: Dimensions = ALL_DIMENSIONS
) -> DataFrame:
    """Sum bytes over all input rows, using ``run_time`` as the metric timestamp."""
    totals = (
        unpivot_dimensions(traffic, ["bytes"], dimensions)
        .groupBy("dimension", "id")
        .agg(F.sum("bytes").alias("value"))
    )
    return to_metric_rows(totals, timestamp_literal(run_time), PERIOD_METRIC_SUFFIX)
