"""Hourly batch job: write an archived hour's byte totals to the serving store and report quota breaches.

The archive includes the late events that the stream dropped, so these totals are complete.
"""

import itertools
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cellmeter.functions.clock import HOUR, calendar_of, timestamp_literal, slot
from cellmeter.operators.events import filter_to_hour, to_archive_rows, with_hour_start
from cellmeter.operators.quotas import find_breaches
from cellmeter.operators.totals import totals_for_period, totals_per_hour
from cellmeter.plans.provisioning import provision
from cellmeter.schemas import CALENDAR_COLUMNS
from cellmeter.serving.store import Hours, ServingStore, collect_distinct_hours
from cellmeter.serving.tables import FINISHED_HOURS, HOURLY_METRICS, QUOTA_REPORT, USERS
from cellmeter.session import cached, materialize
from cellmeter.sources.partitioned import in_partitions
from cellmeter.sources.replay import split_into_equal_intervals
from cellmeter.sources.tables import Tables
from cellmeter.workspace import Workspace

RUN_TIME = datetime(2024, 2, 29, 19, tzinfo=UTC)
BACKFILL_STEP_HOURS = 24 * 14


def run_hourly_job(archive: DataFrame, store: ServingStore, run_time: datetime) -> None:
    """Append the totals and breaches for the hour containing ``run_time``, using it as their timestamp.

    The hour is scanned once. To rerun an hour without writing duplicates, use ``reprocess_hours``.
    """
    with cached(
        totals_for_period(filter_to_hour(archive, run_time), run_time)
    ) as totals:
        store.append(HOURLY_METRICS, totals)
        store.append(QUOTA_REPORT, find_breaches(totals, store.read(USERS)))


def correct_totals(archive: DataFrame, events: DataFrame, store: ServingStore) -> None:
    """Overwrite the totals for the hours affected by unarchived events. Reported breaches are not updated."""
    affected_hours = collect_distinct_hours(events, "timestamp") - {None}
    store.replace_hours(
        HOURLY_METRICS,
        totals_per_hour(
            _filter_archive_by_hours(archive, affected_hours), unarchived=events
        ),
        affected_hours,
    )


def reprocess_hours(archive: DataFrame, store: ServingStore, hours: Hours) -> None:
    """Recompute and overwrite the totals and breaches for the given hours in a single pass."""
    with cached(totals_per_hour(_filter_archive_by_hours(archive, hours))) as totals:
        store.replace_hours(HOURLY_METRICS, totals, hours)
        store.replace_hours(
            QUOTA_REPORT, find_breaches(totals, store.read(USERS)), hours
        )


def backfill(
    archive: DataFrame,
    store: ServingStore,
    before: datetime | None = None,
    step_hours: int = BACKFILL_STEP_HOURS,
) -> int:
    """Process pending hours (only those starting before ``before``, if set), oldest first, and return their count.

    An hour counts as finished while its archive row count matches the count at its last run, so late
    events trigger reprocessing. An interruption loses at most one batch, which the next run overwrites.
    """
    store.create(FINISHED_HOURS)
    hourly_counts = with_hour_start(
        archive.groupBy(*CALENDAR_COLUMNS).agg(count("*").alias("row_count"))
    )
    eligible = (
        hourly_counts
        if before is None
        else hourly_counts.filter(col("hour_start") < timestamp_literal(before))
    )
    pending = materialize(
        eligible.join(store.read(FINISHED_HOURS), ["hour_start", "row_count"], "anti")
    )
    hours = sorted(collect_distinct_hours(pending, "hour_start"))
    for batch in itertools.batched(hours, step_hours):
        reprocess_hours(archive, store, batch)
        store.upsert(
            FINISHED_HOURS,
            pending.filter(slot("hour_start", HOUR).between(batch[0], batch[-1])),
        )
    return len(hours)


def _filter_archive_by_hours(archive: DataFrame, hours: Hours) -> DataFrame:
    return archive.filter(in_partitions([calendar_of(hour) for hour in hours]))


def _create_provisioned_store(tables: Tables) -> ServingStore:
    store = Workspace.fresh(tables, "usage_archive").store
    provision(store, tables.user_metadata)
    return store


def _provision_and_run_hour(tables: Tables, run_time: datetime) -> ServingStore:
    store = _create_provisioned_store(tables)
    run_hourly_job(tables.usage_archive, store, run_time)
    return store


def hourly_usage_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the hourly job on one archived hour and return the hourly metrics table."""
    return _provision_and_run_hour(Tables(spark, data_dir), run_time).read(
        HOURLY_METRICS
    )


def hourly_quota_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the hourly job on one archived hour and return the quota report."""
    return _provision_and_run_hour(Tables(spark, data_dir), run_time).read(QUOTA_REPORT)


def hourly_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2024, 2, 26, tzinfo=UTC),
) -> DataFrame:
    """Backfill the hours before ``stop_at``, resume over the full archive, and return all breaches."""
    tables = Tables(spark, data_dir)
    store = _create_provisioned_store(tables)
    backfill(tables.usage_archive, store, before=stop_at)
    backfill(tables.usage_archive, store)
    return store.read(QUOTA_REPORT)


def hourly_late_catch_up(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Archive the stored events in arrival order, backfill after each batch, and return all breaches.

    Hours that receive late events after being reported are reprocessed, so the final report is complete.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(tables, "usage_events")
    provision(workspace.store, tables.user_metadata)
    batch_id_col = split_into_equal_intervals(tables.usage_events, num_batches)
    for batch_id in range(num_batches):
        workspace.history.append(
            to_archive_rows(tables.usage_events.filter(batch_id_col == batch_id))
        )
        backfill(workspace.history.read(), workspace.store)
    return workspace.store.read(QUOTA_REPORT)


def hourly_rerun_upsert(
    spark: SparkSession, data_dir: str, reruns: int = 2
) -> DataFrame:
    """Write the archive's hourly totals, correct the hours affected by newer events, and return all totals."""
    tables = Tables(spark, data_dir)
    store = Workspace.fresh(tables, "usage_archive").store
    store.create(HOURLY_METRICS)
    store.append(HOURLY_METRICS, totals_per_hour(tables.usage_archive))
    for _ in range(reruns):
        correct_totals(tables.usage_archive, tables.usage_events, store)
    return store.read(HOURLY_METRICS)
