"""Check that approximate aggregates stay within their error bounds, even for sets too large to count exactly."""

import bisect
import itertools
import random

import pytest

from cellmeter.reports.audiences import (
    approx_active_users,
    approx_app_audience_overlap,
    approx_event_size_quantiles,
)
from cellmeter.streaming.antennas import stream_approx_active_users
from tests.support import event, collect_rows, run_sql, write_tables

DATED_ARCHIVE_SQL = """(SELECT *, TRY(make_date(year, month, day)) AS usage_date FROM usage_archive
            WHERE hour BETWEEN 0 AND 23 AND usage_date IS NOT NULL)"""


@pytest.fixture(scope="module", params=["realistic", "awkward", "crowded"])
def data_dir(request, data_dirs, tmp_path_factory):
    if request.param in data_dirs:
        return data_dirs[request.param]
    rng = random.Random(0)
    usage_rows = [
        (
            f"user {rng.randrange(60_000)}",
            rng.choice("aab"),
            int(rng.lognormvariate(10, 3)),
            rng.choice("wxxyyyz"),
        )
        for _ in range(120_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        usage_archive=[(*row, 2024, 1, rng.randint(1, 3), 0) for row in usage_rows],
        usage_events=[event(f"1{rng.randrange(5)}:30", *row) for row in usage_rows],
    )


def assert_close(estimates, max_bound, p95_bound):
    """Assert that all (estimate, exact, scale) triples are within ``max_bound`` and at least 95% within ``p95_bound``.

    Each bound is (tolerance relative to the scale, absolute tolerance); the larger tolerance applies.
    """

    def within_bound(bound):
        return [
            abs(estimate - exact) <= max(bound[0] * scale, bound[1])
            for estimate, exact, scale in estimates
        ]

    assert estimates and all(within_bound(max_bound))
    assert sum(within_bound(p95_bound)) >= 0.95 * len(estimates)


def assert_counts_close(result, expected, max_bound, p95_bound):
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in collect_rows(table)}
        for table in (result, expected)
    )
    assert estimates.keys() == exact_counts.keys()
    assert_close(
        [(estimates[key], exact, exact) for key, exact in exact_counts.items()],
        max_bound,
        p95_bound,
    )


def test_approx_active_users_for_every_grouping_set(spark, data_dir):
    exact_sql = f"""
        SELECT ['antenna_day', 'antenna', 'day', 'all'][grouping(antenna_id, usage_date) + 1],
               antenna_id, usage_date, count(*), count(DISTINCT id)
        FROM {DATED_ARCHIVE_SQL} WHERE id IS NOT NULL AND antenna_id IS NOT NULL GROUP BY CUBE (antenna_id, usage_date)"""
    assert_counts_close(
        approx_active_users(spark, data_dir),
        run_sql(exact_sql, data_dir),
        (0.1, 3),
        (0.03, 1),
    )


def test_streaming_approx_active_users_per_closed_hourly_window(spark, data_dir):
    exact_sql = """
        SELECT make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour_start,
               antenna_id, count(*), count(DISTINCT id)
        FROM usage_events
        WHERE epoch_us(hour_start + INTERVAL 61 MINUTE) <= (SELECT max(epoch_us("timestamp")) FROM usage_events)
        GROUP BY ALL"""
    assert_counts_close(
        stream_approx_active_users(spark, data_dir),
        run_sql(exact_sql, data_dir),
        (0.15, 5),
        (0.05, 1),
    )


def test_approx_audience_overlap_for_every_app_pair(spark, data_dir):
    audiences_sql = "SELECT app, list(id) FROM usage_archive WHERE id IS NOT NULL AND app IS NOT NULL GROUP BY app"
    audiences = {
        app: set(users) for app, users in collect_rows(run_sql(audiences_sql, data_dir))
    }
    overlaps = collect_rows(approx_app_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in overlaps) == list(
        itertools.combinations(sorted(audiences), 2)
    )
    assert all(
        0 <= intersection_size <= union_size
        for *_, union_size, intersection_size in overlaps
    )

    for column_index, set_op in ((2, set.union), (3, set.intersection)):
        cases = [
            (row[column_index], audiences[row[0]], audiences[row[1]])
            for row in overlaps
        ]
        assert_close(
            [(estimate, len(set_op(a, b)), len(a | b)) for estimate, a, b in cases],
            (0.1, 3),
            (0.04, 1),
        )


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    sizes_sql = f"SELECT usage_date, app, list(bytes ORDER BY bytes) FROM {DATED_ARCHIVE_SQL} WHERE bytes IS NOT NULL GROUP BY ALL"
    sizes_by_group = {
        row[:2]: row[2] for row in collect_rows(run_sql(sizes_sql, data_dir))
    }
    result = collect_rows(approx_event_size_quantiles(spark, data_dir))
    assert len(result) == len(sizes_by_group)

    for day, app, count, max_size, *quantiles in result:
        sizes = sizes_by_group[day, app]
        assert (count, max_size) == (len(sizes), sizes[-1]) and quantiles == sorted(
            quantiles
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect.bisect_left(sizes, value) + 1
            max_rank = bisect.bisect(sizes, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
