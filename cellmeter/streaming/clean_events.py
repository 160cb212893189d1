"""Deduplicate usage events resent by devices to prevent double billing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.serving.tables import CLEAN_EVENTS
from cellmeter.sources.tables import Tables
from cellmeter.streaming.runs import Queries, replay_table
from cellmeter.streaming.sinks import start_foreach_batch
from cellmeter.workspace import Workspace


def start_clean_events(events: DataFrame, workspace: Workspace) -> Queries:
    """Append events that are not yet in the clean table, each with its earliest arrival time.

    Duplicates can arrive arbitrarily far apart, so streaming state could never be evicted. Batches are deduplicated
    against the table instead. Duplicates share a timestamp, so only the hours present in the batch are checked.
    """
    workspace.store.create(CLEAN_EVENTS)

    def append_new_events(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = batch_df.groupBy(*CLEAN_EVENTS.key).agg(
            F.min("received_at").alias("received_at")
        )
        workspace.store.append_missing(CLEAN_EVENTS, deduplicated_df)

    return [
        start_foreach_batch(
            events, "append", append_new_events, workspace, "clean_events"
        )
    ]


def stream_deduplicate_events(
    spark: SparkSession, data_dir: str, num_deliveries: int = 2
) -> DataFrame:
    """Replay the stored events and return the clean table, with one row per distinct event."""
    workspace = replay_table(
        start_clean_events, Tables(spark, data_dir), "usage_events", num_deliveries
    )
    return workspace.store.read(CLEAN_EVENTS)
