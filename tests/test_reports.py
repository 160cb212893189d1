"""Tests for the reports: hand-computed cases and invariants that hold for any input."""

import math
from datetime import date

import pytest

from cellmeter.catalog import discover_jobs
from cellmeter.functions.clock import MICROSECOND
from cellmeter.reports import breaches
from cellmeter.reports.mobility import find_coverage_areas, count_handovers
from cellmeter.session import bind_to_session, clone_session
from cellmeter.sources.tables import Tables
from tests.support import (
    EVENTS_ARROW_SCHEMA,
    USERS_ARROW_SCHEMA,
    assert_rows_equal,
    at,
    event,
    make_df,
    get_physical_plan,
    collect_rows,
    write_tables,
)

KM_PER_DEGREE = 6371 * math.pi / 180
FIRST_DAY = date(2024, 1, 1)


@pytest.fixture
def report(spark, tmp_path):
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def usage(size, hour=0, day=1, user="u", antenna="a", app="app"):
    return user, antenna, size, app, 2024, 1, day, hour


def users(**quotas):
    return [(user, None, None, quota) for user, quota in quotas.items()]


def test_surge_requires_load_over_twenty_mads_above_median(report):
    loads = {
        "over": [10, 11, 12, 13, 14, 15, 54],
        "at": [10, 11, 12, 13, 14, 15, 53],
        "few": [1, 2, 3, 4, 5, 999],
    }
    archive = [
        usage(size, day=day, antenna=antenna)
        for antenna in loads
        for day, size in enumerate(loads[antenna], 1)
    ]
    assert_rows_equal(
        report("antenna_load_surges", usage_archive=archive),
        [("over", at("2024-01-07"), 54, 13, 2)],
    )


def test_p95_load_is_fifteenth_busiest_window_of_day(report):
    active_hours = {"busy": range(15), "quiet": range(14)}
    events = [
        event(f"{hour:02}:00", antenna=antenna, size=300 + hour)
        for antenna in active_hours
        for hour in active_hours[antenna]
    ]
    assert_rows_equal(
        report("antenna_p95_load", usage_events=events),
        [
            ("busy", date(2024, 1, 1), 15, 300, 314, 8.0),
            ("quiet", date(2024, 1, 1), 14, 0, 313, 0.0),
        ],
    )


def test_quota_what_if_evaluates_each_quota_against_every_user_hour(report):
    archive = [
        usage(10),
        usage(30, hour=1),
        usage(11, user="stranger"),
        usage(1, user="v"),
    ]
    assert_rows_equal(
        report(
            "quota_what_if", usage_archive=archive, user_metadata=users(u=10, v=30, w=0)
        ),
        [(10, 2, 2, 21, 0.5), (30, 0, 0, 0, 0.0)],
    )


def test_quota_period_ends_only_on_quota_change_or_account_closure(report):
    changes = [("01:00", False, 5), ("02:00", False, 6), ("02:00", False, 7)]
    changes += [("03:00", True, None), ("04:00", False, 7)]
    updates = [
        (n, at(time), closed, "u", None, None, quota)
        for n, (time, closed, quota) in enumerate(changes)
    ]
    assert_rows_equal(
        report("user_quota_history", user_metadata=users(u=5), user_updates=updates),
        [
            ("u", None, at("02:00"), 5),
            ("u", at("02:00"), at("03:00"), 7),
            ("u", at("04:00"), None, 7),
        ],
    )


def test_reports_count_fast_and_reset_clocks_and_include_all_delays(report):
    events = [
        event(time, received="12:00")
        for time in ("12:01", "12:01:30", "11:58", "2023-12-22 12:00", None)
    ]
    assert_rows_equal(
        report("device_clock_audit", usage_events=events),
        [("u", 4, 1, 1, 90, at("12:00"))],
    )
    assert_rows_equal(
        report("antenna_delivery_delay", usage_events=events),
        [("a", date(2024, 1, 1), 4, 2, 2, 1, 1, 864_000, 0.5)],
    )


def test_quota_rollover_does_not_overflow_near_int64_limit(spark, tmp_path):
    quota = 10**18
    data_dir = write_tables(
        tmp_path,
        usage_archive=[usage(0, hour) for hour in range(12)],
        user_metadata=users(u=quota),
    )
    balances_df = discover_jobs()["quota_rollover_balance"](
        spark, data_dir, carry_limit=2
    )
    expected = [(quota, quota), (2 * quota, 2 * quota)] + [(3 * quota, 2 * quota)] * 10
    assert_rows_equal(balances_df.select("available", "credit_after"), expected)


def test_impossible_journey_must_exceed_distance_and_speed_thresholds(report):
    sites = [
        (1, "a", 0.0, 179.5, 1),
        (2, "near", 0.0, 179.9, 1),
        (3, "far", 0.0, -179.5, 1),
        (4, "lost", None, 0.0, 1),
    ]
    route = [
        ("10:00", "a"),
        ("10:00", "near"),
        ("10:01", "a"),
        ("10:02", "lost"),
        ("10:08", "far"),
        ("10:16", "a"),
    ]
    events = [event(time, antenna=antenna) for time, antenna in route]
    assert_rows_equal(
        report(
            "impossible_journeys",
            usage_events=events[:4],
            relay_events=events[2:],
            antenna_sites=sites,
        ),
        [("u", at("10:01"), "a", at("10:08"), "far", KM_PER_DEGREE)],
    )


def test_overload_relief_selects_nearest_antenna_with_capacity_across_antimeridian(
    report,
):
    longitudes = {
        "a": 179.99,
        "busy": 180.0,
        "twin": -179.99,
        "Twin": -179.99,
        "beyond": -179.98,
        "lost": None,
    }
    sites = [
        (asset_id, antenna, 0.0, longitude, 10)
        for asset_id, (antenna, longitude) in enumerate(longitudes.items())
    ]
    archive = [
        usage(20),
        usage(-20),
        usage(1, antenna="busy"),
        usage(21, hour=1),
        usage(11, antenna="lost"),
    ]
    assert_rows_equal(
        report("antenna_overload_relief", usage_archive=archive, antenna_sites=sites),
        [
            ("a", at("00:00"), 20, 10, 3, "Twin", 0.02 * KM_PER_DEGREE),
            ("a", at("01:00"), 21, 11, 3, None, None),
            ("lost", at("00:00"), 11, 1, 0, None, None),
        ],
    )


def test_rollup_counts_distinct_users_per_period(report):
    archive = [
        usage(1),
        usage(2, app="other"),
        usage(4, hour=1),
        usage(8, day=2),
        usage(16, user=None),
    ]
    rollup_df = report("usage_calendar_rollup", usage_archive=archive).filter(
        "all_apps"
    )
    assert_rows_equal(
        rollup_df.select("grain", "total_bytes", "active_users"),
        [("hour", 19, 1), ("hour", 4, 1), ("hour", 8, 1), ("day", 23, 1), ("day", 8, 1)]
        + [("month", 31, 1), ("all", 31, 1)],
    )


def test_rollup_counts_distinct_users_per_app_and_separates_null_app_from_total(report):
    archive = [
        usage(1),
        usage(2, hour=1),
        usage(4, app=None),
        usage(8, user="v", app=None),
    ]
    rollup_df = report("usage_calendar_rollup", usage_archive=archive).filter(
        "grain = 'day'"
    )
    assert_rows_equal(
        rollup_df.select("all_apps", "app", "row_count", "total_bytes", "active_users"),
        [(False, "app", 2, 3, 1), (False, None, 2, 12, 2), (True, None, 4, 15, 2)],
    )


def test_app_lift_is_antenna_share_divided_by_overall_share(report):
    archive = [
        usage(30),
        usage(10, app="mail"),
        usage(60, antenna="b", app="mail", user=None),
        usage(-5, user="v"),
    ]
    assert_rows_equal(
        report("antenna_app_mix", usage_archive=archive),
        [
            ("a", "app", 30, 1, 0.75, 2.5),
            ("a", "mail", 10, 1, 0.25, 0.25 / 0.7),
            ("b", "mail", 60, 0, 1.0, 1 / 0.7),
        ],
    )


def test_busy_hour_breaks_ties_by_earliest_hour(report):
    archive = [
        usage(3, 5),
        usage(5, 5, user="v"),
        usage(8, 9),
        usage(4, 10),
        usage(None, 7, antenna="b"),
    ]
    assert_rows_equal(
        report("antenna_busy_hour", usage_archive=archive),
        [("a", FIRST_DAY, 5, 8, 2, 20, 0.4), ("b", FIRST_DAY, 7, 0, 1, 0, None)],
    )


def test_silence_gap_requires_six_hours_and_may_be_ongoing(report):
    events = [
        event("00:00"),
        event("06:00"),
        event("11:59:59"),
        event("18:00", antenna="b"),
    ]
    assert_rows_equal(
        report(
            "antenna_silence_gaps",
            usage_events=[*events, event("2000-01-01", received="01:00")],
        ),
        [
            ("a", at("00:00"), at("06:00"), 21_600, False),
            ("a", at("11:59:59"), at("18:00"), 21_601, True),
        ],
    )


def test_heavy_user_has_at_least_five_percent_of_antenna_traffic(report):
    archive = [
        usage(92),
        usage(5, user="v"),
        usage(3, user="w"),
        usage(500, user=None),
        usage(-5, user="v"),
    ]
    assert_rows_equal(
        report("approx_heavy_users", usage_archive=archive),
        [("a", "u", 100, 92), ("a", "v", 100, 5)],
    )


def test_monthly_statement_sums_overage_and_returns_null_without_quota(report):
    archive = [usage(10), usage(15, 1), usage(15, 2), usage(7, user="stranger")]
    assert_rows_equal(
        report(
            "monthly_usage_statement",
            usage_archive=archive,
            user_metadata=users(u=10) + users(u=99),
        ),
        [
            ("u", FIRST_DAY, 10, 40, 3, 15, at("01:00"), 2, 10),
            ("stranger", FIRST_DAY, None, 7, 1, 7, at("00:00"), None, None),
        ],
    )


def test_top_app_is_decisive_when_remaining_usage_is_within_quota(report):
    archive = [
        usage(10, app=None),
        usage(10),
        usage(8, 1, app="b"),
        usage(8, 1, app="a"),
        usage(4, 1),
    ]
    assert_rows_equal(
        report(
            "breach_app_attribution", usage_archive=archive, user_metadata=users(u=10)
        ),
        [
            ("u", at("00:00"), 20, 10, "app", 10, 0.5, True),
            ("u", at("01:00"), 20, 10, "a", 8, 0.4, False),
        ],
    )


def test_breach_caused_only_by_duplicates_is_false_positive(report):
    events = [
        event("00:10", size=6),
        event("00:10", size=6, received="03:00"),
        event("02:00", size=50),
    ]
    assert_rows_equal(
        report(
            "duplicate_event_overcount",
            usage_events=events + [event("01:10", size=11)] * 3,
            user_metadata=users(u=10),
        ),
        [("u", at("00:00"), 1, 12, 6, True), ("u", at("01:00"), 2, 33, 11, False)],
    )


def test_breaches_use_quota_as_of_hour_start(report):
    updates = [
        (1, at("00:30"), False, "u", None, None, 7),
        (2, at("02:00"), True, "u", None, None, None),
    ]
    archive = [usage(8, hour) for hour in range(3)]
    assert_rows_equal(
        report(
            "quota_breaches_as_of",
            usage_archive=archive,
            user_metadata=users(u=5),
            user_updates=updates,
        ),
        [("u", at("00:00"), 8, 5), ("u", at("01:00"), 8, 7)],
    )


def test_sliding_window_detects_breach_across_hour_boundary(report):
    events = [event("10:50", size=6), event("11:10", size=6)]
    assert_rows_equal(
        report("rolling_hour_breaches", usage_events=events, user_metadata=users(u=10)),
        [("u", 10, 8, 12, at("10:15"), True)],
    )


def test_sliding_window_includes_corrections_and_skips_empty_windows(report):
    events = [
        event("10:00", "idle", size=0),
        event("11:00", "idle", size=0),
        event("14:00", "idle", size=0),
    ]
    events += [event("10:05", "u", size=11), event("10:30", "u", size=-(2**63))]
    assert_rows_equal(
        report(
            "rolling_hour_breaches",
            usage_events=events,
            user_metadata=users(idle=-1, u=10),
        ),
        [("idle", -1, 36, 0, at("09:05"), False), ("u", 10, 5, 11, at("09:10"), True)],
    )


def test_sliding_window_avoids_row_explosion_and_scales_partitions_with_event_count(
    spark, monkeypatch
):
    events_df = make_df(
        spark, EVENTS_ARROW_SCHEMA, [event("10:50"), event("11:10")] * 150
    )
    quotas_df = make_df(spark, USERS_ARROW_SCHEMA, users(u=200))
    assert_rows_equal(
        breaches.find_sliding_window_breaches(events_df, quotas_df, step=MICROSECOND),
        [("u", 200, 40 * 60 * 10**6, 300, at("10:10:00.000001"), True)],
    )
    monkeypatch.setattr(breaches, "_EVENTS_PER_TASK", 1)
    assert (
        get_physical_plan(
            breaches.find_sliding_window_breaches(events_df, quotas_df)
        ).count(", 300), REPARTITION_BY_NUM")
        == 2
    )


def test_offset_audit_reports_gaps_only_within_partition(report):
    offsets = [(0, 5, "01:00"), (0, 6, "02:00"), (0, 10, "03:00"), (1, 8, "04:00")]
    messages = [
        (partition, offset, at(time), None) for partition, offset, time in offsets
    ]
    assert_rows_equal(
        report("message_offset_audit", device_messages=messages),
        [(0, 7, 9, 3, at("02:00"), at("03:00"))],
    )


def test_late_events_are_dropped_after_window_closes(report):
    events = [
        event("10:00", size=1),
        event("10:20", size=2),
        event("10:04", size=4, received="10:30"),
    ]
    short_allowances = (1, 5, 15)
    long_allowances = (60, 360, 1440)
    assert_rows_equal(
        report("lateness_allowance_loss", usage_events=events),
        [(minutes, 1, 4, 1 / 3) for minutes in short_allowances]
        + [(minutes, 0, 0, 0.0) for minutes in long_allowances],
    )
    assert_rows_equal(
        report("window_total_reconciliation", usage_events=events),
        [(at("10:00"), "a", 7, 1, 4, 2, 1)],
    )


def test_completeness_reports_empty_hours_and_rows_with_invalid_hour(report):
    archive = [
        usage(-1, user=None),
        usage(None, app=None, antenna=""),
        usage(1, hour=24),
    ]
    empty_hours = [(at(f"{hour:02}:00"), 0, 0, 0, 0, 0, 0) for hour in range(1, 24)]
    assert_rows_equal(
        report("archive_hour_completeness", usage_archive=archive),
        [(at("00:00"), 2, 1, 0, 1, 1, 1), (None, 1, 0, 0, 0, 0, 0), *empty_hours],
    )


def test_user_dimension_audit_reports_every_issue_per_user(report):
    # The email addresses are synthetic test data.
    user_rows = [
        ("u", None, "a@example.org", 1),
        ("u", None, " ", 0),
        ("v", None, " A@example.org", None),
    ]
    assert_rows_equal(
        report(
            "user_dimension_audit",
            user_metadata=[*user_rows, (None, None, "a@example.org", 1)],
        ),
        [
            ("u", "repeated_id", 2),
            ("u", "conflicting_quota", 2),
            ("u", "nonpositive_quota", 1),
        ]
        + [
            ("u", "missing_email", 1),
            ("u", "shared_email", 1),
            ("v", "shared_email", 1),
            ("v", "missing_quota", 1),
        ]
        + [(None, "null_id", 1)],
    )


def test_traffic_and_users_are_matched_by_exact_id(report):
    archive = [usage(1), usage(2, user="U"), usage(None, user=None)]
    assert_rows_equal(
        report(
            "user_traffic_mismatches",
            usage_archive=archive,
            user_metadata=users(u=1, idle=1) * 2,
        ),
        [
            ("U", "unknown_user", 1, 2),
            (None, "no_id", 1, None),
            ("idle", "no_traffic", 0, None),
        ],
    )


def test_suggested_quota_covers_p95_hourly_usage(report):
    archive = [usage(hour + 1, hour) for hour in range(20)] + [usage(99, user="v")]
    assert_rows_equal(
        report(
            "quota_right_sizing",
            usage_archive=archive,
            user_metadata=users(u=5, v=19, w=20),
        ),
        [("u", 5, 20, 19, 19), ("v", 19, 1, 99, None)],
    )


def test_concentration_computes_cumulative_share_in_descending_usage_order(report):
    archive = [
        usage(10),
        usage(70, user="v"),
        usage(20, user="w"),
        usage(900, user=None),
    ]
    assert_rows_equal(
        report("usage_concentration", usage_archive=archive),
        [(34, 1, 70, 70, 70, 0.7), (67, 1, 20, 20, 20, 0.9), (100, 1, 10, 10, 10, 1.0)],
    )


def test_combined_view_uses_archive_before_cutover_and_events_after(report):
    archive = [
        ("u", "a", 1, "app", 2024, 3, 3, 23),
        ("u", "a", 2, "app", 2024, 3, 4, 0),
    ]
    events = [event("2024-03-03 23:59", size=4), event("2024-03-04 00:00", size=8)]
    assert_rows_equal(
        report("combined_usage_view", usage_archive=archive, usage_events=events),
        [(date(2024, 3, 1), "u", 1, 8, 9)],
    )


def test_app_trend_computes_week_over_week_growth_including_null_app(report):
    archive = [usage(10, app=None), usage(15, day=8, app=None), usage(5, day=8)]
    week_later = date(2024, 1, 8)
    assert_rows_equal(
        report("app_share_trend", usage_archive=archive),
        [(FIRST_DAY, None, 10, 1.0, None, None), (week_later, None, 15, 0.75, 10, 0.5)]
        + [(week_later, "app", 5, 0.25, None, None)],
    )


def test_null_user_is_excluded_from_ranking_but_included_in_share_total(report):
    archive = [usage(1, user=user) for user in "abcdefghijk"] + [usage(9, user=None)]
    assert_rows_equal(
        report("hourly_top_consumers", usage_archive=archive).filter(
            "dimension = 'user'"
        ),
        [
            (at("00:00"), "user", rank, user, 1, 0.05)
            for rank, user in enumerate("abcdefghij", 1)
        ],
    )


def test_precomputed_handover_counts_produce_same_clusters_as_events(spark, data_dirs):
    events_df = Tables(spark, data_dirs["awkward"]).usage_events
    assert_rows_equal(
        find_coverage_areas(events_df, 20, count_handovers(events_df)),
        collect_rows(find_coverage_areas(events_df, 20)),
    )


def test_cloned_session_does_not_modify_shared_session_config(spark):
    original_conf = spark.conf.getAll
    df = bind_to_session(
        spark.range(3), clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    )
    assert (
        df.count() == 3
        and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "false"
    )
    assert spark.conf.getAll == original_conf
