"""Serving table definitions: schemas and keys."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from cellmeter.schemas import (
    EVENT_FIELDS,
    METRIC_SCHEMA,
    RECEIVED_EVENT_SCHEMA,
    USER_SCHEMA,
    build_schema,
)


@dataclass(frozen=True)
class ServingTable:
    """Backend-independent definition of a serving table.

    ``key`` lists the columns used to match rows for upserts and deduplication; the comparison is null-safe.
    ``time_column`` is used to filter reads, and is part of the key if the table has one. File-based
    stores partition on it at the granularity of ``period``: year, month, day or hour.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    time_column: str | None = None
    period: str = "day"


_METRIC_KEY = ("timestamp", "type", "id")

USERS = ServingTable("user_metadata", USER_SCHEMA, ("id",))
WINDOW_METRICS = ServingTable("window_metrics", METRIC_SCHEMA, _METRIC_KEY, "timestamp")
HOURLY_METRICS = ServingTable(
    "hourly_metrics", METRIC_SCHEMA, _METRIC_KEY, "timestamp", period="hour"
)
QUOTA_REPORT = ServingTable(
    "quota_report",
    build_schema(email="string", usage="long", quota="long", timestamp="timestamp"),
    time_column="timestamp",
)
CORE_TABLES = (USERS, WINDOW_METRICS, HOURLY_METRICS, QUOTA_REPORT)

FINISHED_HOURS = ServingTable(
    "finished_hours",
    build_schema(hour_start="timestamp", row_count="long"),
    ("hour_start",),
    "hour_start",
    period="year",
)
USER_VERSIONS = ServingTable(
    "user_versions",
    build_schema(id="string", changed_at="timestamp", update_id="long"),
    ("id",),
)
USER_STATUS = ServingTable(
    "user_status",
    build_schema(
        id="string",
        last_seen="timestamp",
        last_antenna_id="string",
        event_count="long",
        total_bytes="long",
    ),
    ("id",),
)
USER_SESSIONS = ServingTable(
    "user_sessions",
    build_schema(
        id="string",
        first_event="timestamp",
        last_event="timestamp",
        event_count="long",
        total_bytes="long",
    ),
    ("id", "first_event"),
    "first_event",
)
QUOTA_ALERTS = ServingTable(
    "quota_alerts",
    build_schema(
        id="string",
        hour_start="timestamp",
        alerted_at="timestamp",
        usage="long",
        quota="long",
    ),
    ("id", "hour_start"),
    "hour_start",
)
CLEAN_EVENTS = ServingTable(
    "clean_events",
    RECEIVED_EVENT_SCHEMA,
    tuple(EVENT_FIELDS),
    "timestamp",
    period="hour",
)
LATE_EVENTS = ServingTable(
    "late_events",
    build_schema(
        **EVENT_FIELDS,
        received_at="timestamp",
        window_start="timestamp",
        batch_id="long"
    ),
    time_column="received_at",
)
ANTENNA_LOAD = ServingTable(
    "antenna_load",
    build_schema(
        window_start="timestamp",
        antenna_id="string",
        event_count="long",
        total_bytes="long",
        bits_per_second="double",
    ),
    ("window_start", "antenna_id"),
    "window_start",
)
ANTENNA_AUDIENCE = ServingTable(
    "antenna_audience",
    build_schema(
        hour_start="timestamp",
        antenna_id="string",
        event_count="long",
        active_users="long",
    ),
    ("hour_start", "antenna_id"),
    "hour_start",
)

ALL_TABLES = (
    *CORE_TABLES,
    FINISHED_HOURS,
    USER_VERSIONS,
    USER_STATUS,
    USER_SESSIONS,
    QUOTA_ALERTS,
    CLEAN_EVENTS,
    LATE_EVENTS,
    ANTENNA_LOAD,
    ANTENNA_AUDIENCE,
)
