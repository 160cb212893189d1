"""Tests for calendar arithmetic, byte aggregations and quota breach detection."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

from cellmeter.functions.clock import (
    HOUR,
    MINUTE,
    calendar_of,
    calendar_parts,
    time_bucket_start,
)
from cellmeter.operators.events import filter_to_hour, to_archive_rows, with_hour_start
from cellmeter.operators.quotas import (
    find_breaches,
    hourly_usage,
    hourly_usage_from_metrics,
)
from cellmeter.operators.totals import (
    totals_for_period,
    totals_per_hour,
    totals_per_window,
)
from cellmeter.reports.totals import compute_totals_by_local_hour
from cellmeter.schemas import BY_APP, PERIOD_METRIC_SUFFIX
from cellmeter.sources.tables import Tables
from tests.awkward import INVALID_CALENDAR_HOURS
from tests.support import (
    ARCHIVE_ARROW_SCHEMA,
    EVENTS_ARROW_SCHEMA,
    LONG,
    METRICS_ARROW_SCHEMA,
    USERS_ARROW_SCHEMA,
    assert_rows_equal,
    at,
    event,
    make_df,
    collect_rows,
)


def test_events_are_assigned_to_correct_hour_partition(spark):
    times = [
        "1969-12-31 23:59:59.999999",
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00",
        "2024-02-29 00:00",
    ]
    archive_df = to_archive_rows(
        make_df(spark, EVENTS_ARROW_SCHEMA, [event(time, user=time) for time in times])
    )
    for time in times:
        assert_rows_equal(filter_to_hour(archive_df, at(time)).select("id"), [(time,)])


def test_run_time_defaults_to_utc_unless_timezone_aware(spark):
    archive_df = to_archive_rows(make_df(spark, EVENTS_ARROW_SCHEMA, [event("10:30")]))
    assert filter_to_hour(archive_df, datetime(2024, 1, 1, 10)).count() == 1
    assert (
        filter_to_hour(
            archive_df, datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
        ).count()
        == 1
    )


def test_with_hour_start_drops_invalid_calendar_hours(spark):
    hours = [
        *INVALID_CALENDAR_HOURS,
        (2**31 - 1,) * 4,
        (-(2**31),) * 4,
        (2024, 2, 29, 23),
    ]
    archive_df = make_df(
        spark, ARCHIVE_ARROW_SCHEMA, [("u", "a", 1, "app", *hour) for hour in hours]
    )
    assert_rows_equal(
        with_hour_start(archive_df).select("hour_start"), [(at("2024-02-29 23:00"),)]
    )


def test_python_and_spark_calendar_parts_match_for_extreme_timestamps(spark):
    hours = [-20_000_000, -1, 0, 474_787, 473_362_000]
    parts_df = make_df(spark, {"number": LONG}, [(hour,) for hour in hours]).select(
        *calendar_parts(time_bucket_start(col("number"), HOUR))
    )
    assert_rows_equal(parts_df, map(calendar_of, hours))


def test_window_totals_support_custom_dimension_and_width(spark):
    events_df = make_df(
        spark,
        EVENTS_ARROW_SCHEMA,
        [event("10:00", size=1), event("10:00:59", size=1), event("10:01", size=4)],
    )
    assert_rows_equal(
        totals_per_window(events_df, {"size": "bytes"}, width=MINUTE),
        [
            (at("10:00"), "1", 2, "size_total_bytes"),
            (at("10:01"), "4", 4, "size_total_bytes"),
        ],
    )


def test_window_totals_sum_to_hourly_archive_totals(spark, data_dirs):
    events_df = Tables(spark, data_dirs["awkward"]).usage_events
    window_totals_df = totals_per_window(events_df, BY_APP).withColumnsRenamed(
        {"id": "app", "value": "bytes"}
    )
    hourly_totals_df = totals_per_window(
        window_totals_df, BY_APP, width=HOUR, label=PERIOD_METRIC_SUFFIX
    )
    assert_rows_equal(
        hourly_totals_df,
        collect_rows(totals_per_hour(to_archive_rows(events_df), BY_APP)),
    )


def test_hourly_usage_from_metrics_matches_archive(spark, data_dirs):
    archive_df = Tables(spark, data_dirs["awkward"]).usage_archive
    assert_rows_equal(
        hourly_usage_from_metrics(totals_per_hour(archive_df)),
        collect_rows(hourly_usage(archive_df)),
    )


def test_totals_raise_on_long_overflow(spark):
    events_df = make_df(spark, EVENTS_ARROW_SCHEMA, [event("10:00", size=2**62)] * 2)
    with pytest.raises(ArithmeticException):
        totals_for_period(events_df, at("11:00")).collect()


def test_local_hour_totals_handle_both_dst_transitions(spark):
    times = [
        "2024-03-10 06:59",
        "2024-03-10 07:00",
        "2024-11-03 05:30",
        "2024-11-03 06:30",
    ]
    totals_df = compute_totals_by_local_hour(
        make_df(spark, EVENTS_ARROW_SCHEMA, map(event, times)), "America/New_York"
    )
    assert_rows_equal(
        totals_df.select("month", "hour", "event_count"),
        [(3, 1, 1), (3, 3, 1), (11, 1, 2)],
    )


def test_breach_requires_matching_user_and_usage_strictly_above_quota(spark):
    usage = {
        "over": 101,
        "equal": 100,
        "unknown": 500,
        "no quota": 500,
        "no usage": None,
        "twice": 150,
        None: 900,
    }
    quotas = [
        ("over", 100),
        ("equal", 100),
        ("no quota", None),
        ("no usage", 0),
        ("twice", 100),
        ("twice", 120),
    ]
    totals = [
        (at("10:00"), user, value, "user_bytes_total") for user, value in usage.items()
    ]
    users = [
        (user, None, user, quota) for user, quota in [*quotas, ("an app", 0), (None, 0)]
    ]

    breaches_df = find_breaches(
        make_df(
            spark,
            METRICS_ARROW_SCHEMA,
            [*totals, (at("10:00"), "an app", 9, "app_bytes_total")],
        ),
        make_df(spark, USERS_ARROW_SCHEMA, users),
    )
    assert_rows_equal(
        breaches_df.drop("timestamp"),
        [("over", 101, 100), ("twice", 150, 100), ("twice", 150, 120)],
    )
