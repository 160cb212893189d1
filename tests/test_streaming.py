"""End-to-end streaming tests on handcrafted micro-batches: window finalization, late data and restart recovery."""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col, unix_seconds

from cellmeter.functions.clock import HOUR, MINUTE
from cellmeter.operators.quotas import first_crossings
from cellmeter.plans.ingest import run_all_stages
from cellmeter.plans.provisioning import provision
from cellmeter.schemas import BY_APP
from cellmeter.serving import tables as served
from cellmeter.sources.files import Folder, JsonStateFile
from cellmeter.sources.replay import Replay
from cellmeter.sources.tables import Tables
from cellmeter.sql_definitions import load_sql_definitions
from cellmeter.streaming import drills
from cellmeter.streaming.alerts import start_quota_alerts, stream_quota_alerts
from cellmeter.streaming.antennas import start_live_windows, stream_live_windows
from cellmeter.streaming.clean_events import (
    start_clean_events,
    stream_deduplicate_events,
)
from cellmeter.streaming.clock_guard import CLOCK_QUARANTINE, start_guarded_totals
from cellmeter.streaming.late_events import start_late_capture
from cellmeter.streaming.live import subscribe_from_latest, start_live_job
from cellmeter.streaming.runs import run_as_single_batch, running
from cellmeter.streaming.usage import (
    start_archive,
    start_usage_job,
    start_window_totals,
)
from cellmeter.streaming.users import (
    start_sessions,
    start_user_status,
    stream_user_last_seen,
    stream_user_sessions,
)
from tests.support import (
    EVENTS_ARROW_SCHEMA,
    MESSAGES_ARROW_SCHEMA,
    USERS_ARROW_SCHEMA,
    assert_rows_equal,
    at,
    event,
    make_df,
    get_physical_plan,
    collect_rows,
    write_tables,
)

# One list of (event time, app, bytes) tuples per micro-batch.
DELIVERIES = [
    [
        ("10:00", "a", 1),
        ("10:04:59", "a", 2),
        ("10:05", "a", 4),
        (None, "a", 1000),
        ("10:01", None, 7),
    ],
    [("10:05:30", "a", 8), ("10:02", "z", None)],
    # The first event is behind the watermark, but its window is still open. The second closes that window.
    [("10:00:30", "a", 16), ("10:06", "a", 32)],
    [("10:07", "a", 64), ("10:03", "a", 128)],
    [("10:11", "a", 256)],
]
CLOSED_WINDOWS = [
    (at(start), app, value, "app_total_bytes")
    for start, app, value in [
        ("10:00", "a", 19),
        ("10:00", None, 7),
        ("10:00", "z", None),
        ("10:05", "a", 108),
    ]
]
start_app_totals = partial(start_window_totals, dimensions=BY_APP)


def make_replay(workspace, batches):
    """Build a replay whose batches arrive one minute apart, starting at 12:00."""
    rows = [
        event(time, size=size, app=app, received=f"12:{minute:02}")
        for minute, batch in enumerate(batches)
        for time, app, size in batch
    ]
    return make_replay_by_arrival(
        workspace, make_df(workspace.spark, EVENTS_ARROW_SCHEMA, rows)
    )


def make_replay_by_arrival(workspace, df):
    minutes_after_noon = (
        unix_seconds("received_at") - int(at("12:00").timestamp())
    ) / 60
    return Replay(df, minutes_after_noon.cast("int"), workspace.path("replay"))


def run(job, replay, workspace, through=None):
    with running(job(replay.stream(), workspace)) as queries:
        replay.feed(queries, through)


def run_with_injected_failure(job, replay, workspace, monkeypatch, method_name, table):
    """Run a job and inject a failure right after the first write that changes the table."""
    original_write = getattr(type(workspace.store), method_name)

    def write_then_fail(store, target, *args):
        rows_before = sorted(map(repr, collect_rows(store.read(table))))
        original_write(store, target, *args)
        assert (
            sorted(map(repr, collect_rows(store.read(table)))) == rows_before
        ), "failure for the test"

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="failure for the test"
    ):
        patch.setattr(type(workspace.store), method_name, write_then_fail)
        run(job, replay, workspace)


def test_closed_windows_are_written_exactly_once_despite_post_write_failure(
    workspace, store, monkeypatch
):
    workspace = replace(workspace, store=store)
    replay = make_replay(workspace, DELIVERIES)
    run(start_app_totals, replay, workspace, through=1)
    assert store.is_empty(served.WINDOW_METRICS)

    run_with_injected_failure(
        start_app_totals,
        replay,
        workspace,
        monkeypatch,
        "append",
        served.WINDOW_METRICS,
    )
    assert_rows_equal(store.read(served.WINDOW_METRICS), CLOSED_WINDOWS[:3])
    run(start_app_totals, replay, workspace)
    assert_rows_equal(store.read(served.WINDOW_METRICS), CLOSED_WINDOWS)


def test_archive_writes_events_exactly_once_across_restarts(spark, workspace):
    replay = make_replay(workspace, DELIVERIES)
    for through in (1, None, None):
        run(partial(start_archive, keep_timestamp=True), replay, workspace, through)
    archive_df = spark.read.parquet(workspace.archive.path).select(
        "timestamp", "bytes", "hour"
    )
    assert_rows_equal(
        archive_df,
        [
            (time and at(time), size, time and 10)
            for batch in DELIVERIES
            for time, _, size in batch
        ],
    )


@pytest.mark.parametrize(
    "failing", [served.LATE_EVENTS, served.WINDOW_METRICS], ids=lambda table: table.name
)
def test_events_are_aggregated_or_captured_as_late_despite_failure(
    workspace, monkeypatch, failing
):
    replay = make_replay(
        workspace, [[(None, "a", 1)], *DELIVERIES, [("10:03", "a", 128)] * 2]
    )
    run_with_injected_failure(
        start_late_capture, replay, workspace, monkeypatch, "append", failing
    )
    run(start_late_capture, replay, workspace)

    assert_rows_equal(workspace.store.read(served.WINDOW_METRICS), CLOSED_WINDOWS)
    assert_rows_equal(
        workspace.store.read(served.LATE_EVENTS).select("bytes", "window_start"),
        [(128, at("10:00"))] * 3,
    )


def test_live_windows_are_emitted_immediately_and_updated_by_late_events(
    workspace, store, monkeypatch
):
    workspace = replace(workspace, store=store)
    replay = make_replay(
        workspace, [[("10:00", "a", 1), ("11:59", "a", 2)], [("10:04", "a", 4)]]
    )
    run(start_live_windows, replay, workspace, through=0)
    assert_rows_equal(
        store.read(served.WINDOW_METRICS).select("timestamp", "value"),
        [(at("10:00"), 1), (at("11:55"), 2)],
    )

    run_with_injected_failure(
        start_live_windows,
        replay,
        workspace,
        monkeypatch,
        "upsert",
        served.WINDOW_METRICS,
    )
    run(start_live_windows, replay, workspace)
    assert_rows_equal(
        store.read(served.WINDOW_METRICS).select("timestamp", "value"),
        [(at("10:00"), 5), (at("11:55"), 2)],
    )


def test_alert_is_emitted_exactly_once_in_triggering_batch(
    spark, workspace, monkeypatch
):
    provision(
        workspace.store,
        make_df(
            spark, USERS_ARROW_SCHEMA, [("u", None, None, 10), ("u", None, None, 99)]
        ),
    )
    bytes_by_batch = [[10], [50, -50], [1], [-9], [20]]
    replay = make_replay(
        workspace,
        [[("10:00", "a", size) for size in batch] for batch in bytes_by_batch],
    )
    expected_alert = ("u", at("10:00"), at("12:02"), 11, 10)

    run_with_injected_failure(
        start_quota_alerts,
        replay,
        workspace,
        monkeypatch,
        "append",
        served.QUOTA_ALERTS,
    )
    assert_rows_equal(workspace.store.read(served.QUOTA_ALERTS), [expected_alert])
    run(start_quota_alerts, replay, workspace)
    assert_rows_equal(workspace.store.read(served.QUOTA_ALERTS), [expected_alert])


@pytest.mark.parametrize("allowance, alerts", [(HOUR, [(12,)]), (MINUTE, [])])
def test_hourly_usage_state_is_retained_for_allowed_lateness(
    spark, workspace, allowance, alerts
):
    provision(
        workspace.store, make_df(spark, USERS_ARROW_SCHEMA, [("u", None, None, 10)])
    )
    replay = make_replay(
        workspace, [[("10:00", "a", 6), ("11:30", "a", 1)], [("10:30", "a", 6)]]
    )
    run(partial(start_quota_alerts, allowance=allowance), replay, workspace)
    assert_rows_equal(workspace.store.read(served.QUOTA_ALERTS).select("usage"), alerts)


def test_alerts_scan_batch_once_per_step_and_check_only_candidate_hours(
    spark, workspace, monkeypatch
):
    provision(
        workspace.store,
        make_df(
            spark, USERS_ARROW_SCHEMA, [("u", None, None, 10), ("v", None, None, 10)]
        ),
    )
    usage = [("10:00", "u", 11), ("11:00", "u", 10), ("10:00", "v", 1)]
    events_df = make_df(
        spark,
        EVENTS_ARROW_SCHEMA,
        [event(time, user, size=size, received="12:00") for time, user, size in usage],
    )
    original_checkpoint = type(events_df).checkpoint
    scan_counts = []
    checked_user_hours = set()

    def checkpoint_spy(df):
        scan_counts.append(get_physical_plan(df).count("InMemoryTableScan"))
        return original_checkpoint(df)

    def first_crossings_spy(charges_df, quotas_df):
        checked_user_hours.update(collect_rows(charges_df.select("id", "hour_start")))
        return first_crossings(charges_df, quotas_df)

    monkeypatch.setattr(type(events_df), "checkpoint", checkpoint_spy)
    monkeypatch.setattr(
        "cellmeter.streaming.alerts.first_crossings", first_crossings_spy
    )
    run(start_quota_alerts, make_replay_by_arrival(workspace, events_df), workspace)
    assert [count for count in scan_counts if count] == [1, 1]
    assert checked_user_hours == {("u", at("10:00"))}


def test_alerts_skip_nulls_count_duplicates_and_remain_after_corrections(
    spark, tmp_path
):
    quotas = [
        ("twice", 10),
        ("twice", 10),
        ("twice", None),
        ("undone", 10),
        ("", -1),
        ("free", None),
        (None, 0),
    ]
    events = [event("10:00", user, size=99) for user in ("free", "unknown", None)]
    events += [event("10:00", "twice", size=6)] * 2 + [event("10:00", "", size=0)]
    events += [
        event("10:00", "undone", size=None),
        event(None, "undone", size=99, received="10:00"),
    ]
    events += [event("10:40", "undone", size=11), event("10:50", "undone", size=-11)]
    users = [(user, None, None, quota) for user, quota in quotas]
    data_dir = write_tables(tmp_path, usage_events=events, user_metadata=users)
    assert_rows_equal(
        stream_quota_alerts(spark, data_dir).drop("hour_start"),
        [
            ("twice", at("10:00"), 12, 10),
            ("", at("10:00"), 0, -1),
            ("undone", at("10:40"), 11, 10),
        ],
    )


def test_alerts_use_only_current_batch_for_evicted_hour_of_candidate_user(
    spark, workspace
):
    provision(
        workspace.store, make_df(spark, USERS_ARROW_SCHEMA, [("u", None, None, 10)])
    )
    replay = make_replay(
        workspace,
        [
            [("10:00", "a", 6), ("11:30", "a", 1)],
            [("10:30", "a", 12), ("11:31", "a", 10)],
        ],
    )
    run(partial(start_quota_alerts, allowance=MINUTE), replay, workspace)
    alerts_df = workspace.store.read(served.QUOTA_ALERTS)
    assert_rows_equal(
        alerts_df.select("hour_start", "usage"), [(at("10:00"), 12), (at("11:00"), 11)]
    )


def test_redelivered_events_are_deduplicated(workspace, store):
    workspace = replace(workspace, store=store)
    batch = [
        ("10:00", "a", 1),
        ("10:00", "a", 1),
        ("2000-01-01", None, None),
        (None, "a", 1),
    ]
    run(start_clean_events, make_replay(workspace, [batch, batch]), workspace)
    assert_rows_equal(
        store.read(served.CLEAN_EVENTS).select("received_at"), [(at("12:00"),)] * 3
    )


def test_session_spans_ten_minute_gap_and_closes_after_eleven_minutes(workspace):
    times_by_batch = [
        ["10:00", "10:20:00.000001"],
        ["10:29", "10:39"],
        ["10:49:59.999"],
        ["10:50"],
    ]
    replay = make_replay(
        workspace, [[(time, "a", 1) for time in batch] for batch in times_by_batch]
    )
    first_session = ("u", at("10:00"), at("10:00"), 1, 1)
    second_session = ("u", at("10:20:00.000001"), at("10:39"), 3, 3)

    run(start_sessions, replay, workspace, through=2)
    assert_rows_equal(workspace.store.read(served.USER_SESSIONS), [first_session])
    run(start_sessions, replay, workspace)
    assert_rows_equal(
        workspace.store.read(served.USER_SESSIONS), [first_session, second_session]
    )


def test_late_event_updates_user_totals_but_not_last_seen(spark, workspace):
    rows = [
        event("10:00", antenna=antenna, received="12:00")
        for antenna in (None, "a", "b")
    ]
    rows.append(event("09:00", antenna="z", received="12:01"))
    run(
        start_user_status,
        make_replay_by_arrival(workspace, make_df(spark, EVENTS_ARROW_SCHEMA, rows)),
        workspace,
    )
    assert_rows_equal(
        workspace.store.read(served.USER_STATUS), [("u", at("10:00"), "b", 4, 4)]
    )


def test_far_future_timestamp_is_quarantined_without_advancing_watermark(
    spark, workspace
):
    epoch_millis = int(at("12:00").timestamp() * 1000)
    times = [
        ("12:00", epoch_millis),
        ("12:00", None),
        ("12:01", "2024-01-01 11:59"),
        ("12:01", "2024-01-01 12:06"),
    ]
    rows = [
        (
            0,
            offset,
            at(received),
            json.dumps({"timestamp": time, "antenna_id": "a", "bytes": 5}).encode(),
        )
        for offset, (received, time) in enumerate(times)
    ]
    run(
        start_guarded_totals,
        make_replay_by_arrival(workspace, make_df(spark, MESSAGES_ARROW_SCHEMA, rows)),
        workspace,
    )

    assert_rows_equal(
        workspace.store.read(served.WINDOW_METRICS),
        [(at("11:55"), "a", 5, "antenna_total_bytes")],
    )
    quarantine_df = spark.read.parquet(workspace.path(CLOCK_QUARANTINE))
    assert_rows_equal(
        quarantine_df, [(*rows[0], "clock_ahead"), (*rows[1], "no_timestamp")]
    )


def test_stream_failure_skips_reporting_and_stops_queries(spark, data_dirs, workspace):
    tables = Tables(spark, data_dirs["awkward"])
    failing_stream = tables.stream("device_messages").filter(
        assert_true(col("msg_offset") < 0).isNull()
    )
    with pytest.raises(StreamingQueryException):
        run_all_stages(
            failing_stream, tables.user_metadata, workspace, at("2024-03-11 19:00")
        )
    assert workspace.store.is_empty(served.HOURLY_METRICS) and not spark.streams.active


def test_startup_failure_stops_queries_and_restores_conf(spark, data_dirs, workspace):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError):
        start_live_job(
            Tables(spark, data_dirs["awkward"]).stream("device_messages"),
            workspace,
            ["no such view"],
        )
    assert not spark.streams.active and spark.conf.getAll == original_conf


def make_message_feed(workspace, *event_times):
    """Build a replay with one message per event time, arriving each minute from 12:00 with bytes set to its offset."""
    rows = [
        (
            0,
            offset,
            at(f"12:{offset:02}"),
            json.dumps({"timestamp": time, "bytes": offset}).encode(),
        )
        for offset, time in enumerate(event_times)
    ]
    return make_replay_by_arrival(
        workspace, make_df(workspace.spark, MESSAGES_ARROW_SCHEMA, rows)
    )


def test_nanosecond_timestamp_does_not_advance_watermark(workspace):
    run(
        start_usage_job,
        make_message_feed(
            workspace, 1710183600 * 10**9, "2024-01-01 12:00", "2024-01-01 12:06"
        ),
        workspace,
    )
    assert_rows_equal(
        workspace.store.read(served.WINDOW_METRICS).select("timestamp", "value"),
        [(at("12:00"), 1)] * 3,
    )


def test_subscription_skips_backlog_only_on_first_start(workspace):
    replay = make_message_feed(workspace, *["2024-01-01 12:00"] * 5)

    def subscribe(messages_df, workspace):
        return start_live_job(
            subscribe_from_latest(messages_df, replay.published(), workspace), workspace
        )

    replay.feed([], through=1)
    run(subscribe, replay, workspace, through=2)
    replay.feed([], through=3)
    run(subscribe, replay, workspace)
    assert_rows_equal(workspace.archive.read().select("bytes"), [(2,), (3,), (4,)])


@pytest.mark.parametrize(
    "failing",
    [(JsonStateFile, "write"), (Folder, "move_data_into"), (Folder, "discard")],
)
def test_archive_writes_batch_exactly_once_when_any_commit_step_fails(
    workspace, monkeypatch, failing
):
    replay = make_replay(
        workspace, [[("10:00", "a", 1), ("11:00", "a", 2)], [("10:30", "a", 4)]]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(*failing, None)
        run(start_archive, replay, workspace)
    run(start_archive, replay, workspace)

    assert_rows_equal(workspace.archive.read().select("bytes"), [(1,), (2,), (4,)])
    assert [
        len(workspace.archived_hour(at(time)).inputFiles())
        for time in ("10:59", "11:00", "12:00")
    ] == [2, 1, 0]


def test_sink_replay_fails_once_and_restarts(spark, data_dirs, monkeypatch):
    store_types = []

    def start_window_totals_spy(*args):
        store_types.append(type(args[1].store).__name__)
        return start_window_totals(*args)

    monkeypatch.setattr(drills, "start_window_totals", start_window_totals_spy)
    drills.stream_sink_replay(spark, data_dirs["awkward"])
    assert store_types == ["_FailsAfterStoring", "ParquetStore"]


def test_backlog_sessions_close_with_microsecond_precision(spark, tmp_path):
    events = [
        event("10:00:00.000500", "due"),
        event("10:00:00.000501", "open"),
        event("10:11:00.000500", "last"),
    ]
    assert_rows_equal(
        stream_user_sessions(spark, write_tables(tmp_path, usage_events=events)).select(
            "id"
        ),
        [("due",)],
    )


def test_small_run_uses_rocksdb_state_store(spark, data_dirs):
    workspace = run_as_single_batch(
        start_app_totals, Tables(spark, data_dirs["awkward"]), "usage_events"
    )
    assert any(Path(workspace.folder).rglob("*.changelog"))
