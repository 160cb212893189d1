"""Byte totals per window, hour and period, computed directly from stored tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_utc_timestamp

from cellmeter.functions.clock import calendar_parts, timestamp_literal, month_start
from cellmeter.functions.numbers import total
from cellmeter.operators.events import to_archive_rows, with_hour_start, filter_not_null
from cellmeter.operators.totals import (
    totals_for_period,
    totals_per_hour,
    totals_per_window,
)
from cellmeter.schemas import BY_ANTENNA, BY_APP, BY_USER
from cellmeter.sources.tables import Tables
from cellmeter.workspace import Workspace


def compute_totals_by_local_hour(events: DataFrame, zone: str) -> DataFrame:
    """Aggregate events and bytes per app and local hour in ``zone``. An hour repeated by DST yields one row."""
    local_time = from_utc_timestamp("timestamp", zone)
    return events.groupBy(*calendar_parts(local_time), "app").agg(
        count("*").alias("event_count"), F.sum("bytes").alias("total_bytes")
    )


def compute_month_to_date_usage(
    archive: DataFrame, events: DataFrame, cut_over: datetime
) -> DataFrame:
    """Sum bytes per user and month, using the archive before ``cut_over`` and recent events from then on."""
    archived = with_hour_start(archive).filter(
        col("hour_start") < timestamp_literal(cut_over)
    )
    recent = events.filter(col("timestamp") >= timestamp_literal(cut_over))
    combined = archived.select(
        "id", col("hour_start").alias("timestamp"), col("bytes").alias("settled")
    ).unionByName(
        recent.select("id", "timestamp", col("bytes").alias("recent")),
        allowMissingColumns=True,
    )
    return (
        filter_not_null(combined, "id")
        .groupBy(month_start("timestamp").alias("month_start"), "id")
        .agg(
            total("settled").alias("settled_bytes"),
            total("recent").alias("recent_bytes"),
        )
        .withColumn("total_bytes", col("settled_bytes") + col("recent_bytes"))
    )


def window_totals_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the complete 5-minute totals, including the late events and open windows that the stream omits."""
    return totals_per_window(Tables(spark, data_dir).usage_events)


def window_bytes_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes per user and 5-minute window."""
    return totals_per_window(Tables(spark, data_dir).usage_events, BY_USER)


def window_bytes_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes per antenna and 5-minute window."""
    return totals_per_window(Tables(spark, data_dir).usage_events, BY_ANTENNA)


def window_bytes_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes per app and 5-minute window."""
    return totals_per_window(Tables(spark, data_dir).usage_events, BY_APP)


def hourly_bytes_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes per user for each archived hour."""
    return totals_per_hour(Tables(spark, data_dir).usage_archive, BY_USER)


def hourly_bytes_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes per antenna for each archived hour."""
    return totals_per_hour(Tables(spark, data_dir).usage_archive, BY_ANTENNA)


def hourly_bytes_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes per app for each archived hour."""
    return totals_per_hour(Tables(spark, data_dir).usage_archive, BY_APP)


def period_totals(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2024, 3, 4, 6, 17, 45, 250_000, tzinfo=UTC),
) -> DataFrame:
    """Sum bytes per user, antenna and app over the whole archive, using ``run_time`` as the timestamp."""
    return totals_for_period(Tables(spark, data_dir).usage_archive, run_time)


def local_calendar_totals(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Report traffic per app by the operator's local calendar hour, accounting for daylight saving time."""
    return compute_totals_by_local_hour(Tables(spark, data_dir).usage_events, zone)


def combined_usage_view(
    spark: SparkSession,
    data_dir: str,
    cut_over: datetime = datetime(2024, 3, 4, tzinfo=UTC),
) -> DataFrame:
    """Report each user's month-to-date usage without double counting any period."""
    tables = Tables(spark, data_dir)
    return compute_month_to_date_usage(
        tables.usage_archive, tables.usage_events, cut_over
    )


def calendar_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events as archive rows, with UTC year, month, day and hour partition columns."""
    return to_archive_rows(Tables(spark, data_dir).usage_events)


def archive_hour_scan(
    spark: SparkSession,
    data_dir: str,
    timestamp: datetime = datetime(2024, 3, 6, 19, tzinfo=UTC),
) -> DataFrame:
    """Archive all stored events by hour, then read back the partition containing ``timestamp``."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(tables, "usage_events")
    workspace.archive.append(to_archive_rows(tables.usage_events))
    return workspace.archived_hour(timestamp)
