"""Windowed totals that route late events to a separate table for billing instead of dropping them.

Spark's watermark drops late rows without exposing them, and a second query could have different micro-batch
boundaries and disagree about which rows were late. A single query therefore produces both outputs. It persists
the totals of the few open windows between batches in a small state table alongside its checkpoint.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from cellmeter.functions.clock import floor_time, to_micros
from cellmeter.operators.events import filter_not_null
from cellmeter.operators.totals import to_metric_rows, unpivot_dimensions
from cellmeter.operators.windows import WATERMARK_DELAY, WINDOW_DURATION
from cellmeter.schemas import BY_APP, WINDOW_METRIC_SUFFIX, Dimensions, build_schema
from cellmeter.serving.tables import LATE_EVENTS, WINDOW_METRICS
from cellmeter.sources.replay import split_by_date
from cellmeter.sources.tables import Tables
from cellmeter.streaming.runs import Queries, replay_table
from cellmeter.streaming.sinks import (
    IdempotentAppender,
    get_checkpoint_location,
    start_foreach_batch,
)
from cellmeter.workspace import Workspace

_QUERY_NAME = "late_capture"
_WINDOW_SUMS_SCHEMA = build_schema(
    window_start="timestamp",
    dimension="string",
    id="string",
    value="long",
    newest="timestamp",
)


class _LateEventHandler:
    """Splits each micro-batch into late events and window totals, and writes the windows that the batch closes."""

    def __init__(self, workspace: Workspace, dimensions: Dimensions):
        self._sums_folder = (
            f"{get_checkpoint_location(workspace, _QUERY_NAME)}/window_sums"
        )
        self._dimensions = dimensions
        self._late_events = IdempotentAppender(workspace.store, LATE_EVENTS)
        self._metrics = IdempotentAppender(workspace.store, WINDOW_METRICS)

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        events = filter_not_null(events, "timestamp").withColumn(
            "window_start", floor_time("timestamp", WINDOW_DURATION)
        )
        usage = unpivot_dimensions(
            events, ["window_start", "bytes", "timestamp"], self._dimensions
        )
        usage = usage.withColumnsRenamed({"bytes": "value", "timestamp": "newest"})
        if batch_id > 0:
            previous_totals, was_closed = self._sums_after(
                events.sparkSession, batch_id - 1
            )
            self._late_events.write(
                events.filter(was_closed).withColumn(
                    "batch_id", lit(batch_id).cast("long")
                )
            )
            usage = usage.unionByName(previous_totals).filter(~was_closed)

        totals = usage.groupBy("window_start", "dimension", "id").agg(
            F.sum("value").alias("value"), F.max("newest").alias("newest")
        )
        totals.write.mode("overwrite").parquet(self._sums_path(batch_id))
        totals, is_closed = self._sums_after(events.sparkSession, batch_id)
        self._metrics.write(
            to_metric_rows(
                totals.filter(is_closed), col("window_start"), WINDOW_METRIC_SUFFIX
            )
        )

    def _sums_after(
        self, spark: SparkSession, batch_id: int
    ) -> tuple[DataFrame, Column]:
        """Return the window totals saved by a batch and a predicate for the windows closed as of that batch."""
        totals = spark.read.schema(_WINDOW_SUMS_SCHEMA).parquet(
            self._sums_path(batch_id)
        )
        max_event_micros = totals.agg(F.max(unix_micros("newest"))).first()[0]
        if max_event_micros is None:
            return totals, lit(False)
        return totals, unix_micros("window_start") <= max_event_micros - to_micros(
            WINDOW_DURATION + WATERMARK_DELAY
        )

    def _sums_path(self, batch_id: int) -> str:
        """Return a batch's state path. Two paths alternate so that a retried batch finds the previous state intact."""
        return f"{self._sums_folder}/{batch_id % 2}"


def start_late_capture(
    events: DataFrame, workspace: Workspace, dimensions: Dimensions = BY_APP
) -> Queries:
    """Route each timestamped event to either its window's total or the late events table, never both."""
    return [
        start_foreach_batch(
            events,
            "append",
            _LateEventHandler(workspace, dimensions),
            workspace,
            _QUERY_NAME,
        )
    ]


def stream_late_event_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored events day by day and return those that arrive after their 5-minute window has closed."""
    workspace = replay_table(
        start_late_capture, Tables(spark, data_dir), "usage_events", split_by_date()
    )
    return workspace.store.read(LATE_EVENTS).drop("batch_id")
