"""Alert users as soon as their hourly usage exceeds their quota, without waiting for the hourly job."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least, lit, when

from cellmeter.functions.clock import HOUR
from cellmeter.operators.joins import join_lookup
from cellmeter.operators.quotas import (
    USER_HOUR_KEYS,
    filter_billable_events,
    first_crossings,
    user_quotas,
)
from cellmeter.operators.windows import aggregate_by_window
from cellmeter.plans.provisioning import provision
from cellmeter.serving.tables import QUOTA_ALERTS, USERS
from cellmeter.session import cached, materialize
from cellmeter.sources.tables import Tables
from cellmeter.streaming.runs import Queries, replay_table
from cellmeter.streaming.sinks import start_foreach_batch
from cellmeter.workspace import Workspace


def _get_candidate_quotas(charges: DataFrame, users: DataFrame) -> DataFrame:
    """Return the ``quota`` of each user-hour that could exceed it if the batch's negative corrections arrive last.

    An hour whose total was evicted from state has no known peak, so it is kept if any of the user's hours qualifies.
    """
    is_total_row = col("moment").isNull()
    corrections = least("bytes", lit(0))
    peak_usage = F.sum(when(is_total_row, col("bytes")).otherwise(-corrections))
    may_exceed_quota = col("peak") > col("quota")
    return (
        charges.groupBy(*USER_HOUR_KEYS)
        .agg(peak_usage.alias("peak"), bool_or(is_total_row).alias("has_sum"))
        .join(user_quotas(users), "id")
        .withColumn(
            "user_within_reach",
            bool_or(may_exceed_quota).over(Window.partitionBy("id")),
        )
        .filter(
            when(col("has_sum"), may_exceed_quota).otherwise(col("user_within_reach"))
        )
        .select(*USER_HOUR_KEYS, "quota")
    )


def start_quota_alerts(
    events: DataFrame, workspace: Workspace, allowance: timedelta | None = None
) -> Queries:
    """Append one alert per user and hour, for the first event in arrival order that takes usage over the quota.

    Streaming state holds one total per user and hour. Each micro-batch contains both the updated totals
    and its own events, which determines the usage before the batch and thus the exact event that exceeded
    the quota. Quotas are reloaded for every batch.

    ``allowance`` is the allowed lateness. If it is None, no event is too late and state is kept indefinitely.
    Otherwise, an hour's total is evicted that long after the hour ends, and later events are evaluated
    using only their own batch.
    """
    store = workspace.store
    store.create(USERS)
    store.create(QUOTA_ALERTS)
    billable = filter_billable_events(events)
    charges = billable.select(
        *USER_HOUR_KEYS, col("received_at").alias("moment"), "bytes"
    )
    totals = aggregate_by_window(
        billable, ["id"], [F.sum("bytes").alias("bytes")], HOUR, allowance=allowance
    )

    def write_alerts(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            # Each step scans the batch once. Two scans in one plan would race to fill the cache and compute it twice.
            quotas = _get_candidate_quotas(batch_df, store.read(USERS))
            candidates = materialize(
                join_lookup(batch_df, quotas, USER_HOUR_KEYS, "inner")
            )
            breaches = first_crossings(
                candidates.drop("quota"), user_quotas(candidates)
            )
            store.append_missing(
                QUOTA_ALERTS, breaches.withColumnRenamed("moment", "alerted_at")
            )

    combined_df = charges.unionByName(
        totals.withColumnRenamed("window_start", "hour_start"), allowMissingColumns=True
    )
    return [
        start_foreach_batch(
            combined_df, "update", write_alerts, workspace, "quota_alerts"
        )
    ]


def stream_quota_alerts(
    spark: SparkSession, data_dir: str, num_deliveries: int = 2
) -> DataFrame:
    """Replay the stored events against the stored user quotas and return the resulting alerts."""
    tables = Tables(spark, data_dir)

    def provision_and_start(events: DataFrame, workspace: Workspace) -> Queries:
        provision(workspace.store, tables.user_metadata)
        return start_quota_alerts(events, workspace)

    return replay_table(
        provision_and_start, tables, "usage_events", num_deliveries
    ).store.read(QUOTA_ALERTS)
