"""Tests that the Parquet and JDBC stores behave consistently and that batch jobs run against both."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from cellmeter.functions.clock import EPOCH, HOUR
from cellmeter.plans.hourly import (
    backfill,
    correct_totals,
    reprocess_hours,
    run_hourly_job,
)
from cellmeter.plans.provisioning import provision
from cellmeter.plans.users import apply_user_changes
from cellmeter.serving.jdbc import JdbcStore
from cellmeter.serving.tables import (
    CLEAN_EVENTS,
    CORE_TABLES,
    FINISHED_HOURS,
    HOURLY_METRICS,
    QUOTA_REPORT,
    WINDOW_METRICS,
)
from cellmeter.serving.tables import USERS as USER_TABLE
from cellmeter.session import overridden
from tests.support import (
    ARCHIVE_ARROW_SCHEMA,
    EVENTS_ARROW_SCHEMA,
    METRICS_ARROW_SCHEMA,
    UPDATES_ARROW_SCHEMA,
    USERS_ARROW_SCHEMA,
    assert_rows_equal,
    at,
    list_data_files,
    event,
    make_df,
    get_physical_plan,
    collect_rows,
    sum_shuffle_metric,
)

# Synthetic test data.
EDGE_CASE_USERS = [
    ("0a", "Zoë", " A@example.com", 10),
    ("0a", "Zoë", " A@example.com", 10),
    ("8b", "x" * 9000, "", -1),
    ("ff", None, None, None),
    ("", "", "it's@example.com", 0),
    (None, None, None, 2**62),
]
TRAFFIC = [
    ("0a", "a", size, "app", 2024, 1, 1, hour)
    for hour, size in [(9, 5), (10, 11), (11, 12), (12, 13)]
]


def hour(time):
    return (at(time) - EPOCH) // HOUR


def metrics(*rows):
    return [(at(time), key, value, "t") for time, key, value in rows]


def test_provision_loads_users_once_without_modification(spark, store):
    assert not provision(store, make_df(spark, USERS_ARROW_SCHEMA, []))
    assert all(store.is_empty(table) for table in CORE_TABLES)
    assert provision(store, make_df(spark, USERS_ARROW_SCHEMA, EDGE_CASE_USERS))
    assert not provision(
        store, make_df(spark, USERS_ARROW_SCHEMA, [("other", None, None, 1)])
    )
    assert_rows_equal(store.read(USER_TABLE), EDGE_CASE_USERS)


def test_append_allows_duplicates_and_append_missing_skips_existing_rows(spark, store):
    initial_rows = metrics(("10:00:00.25", None, 1), ("10:05", "", None))
    new_rows = metrics(("10:05", None, 3))
    store.create(WINDOW_METRICS)
    for _ in range(2):
        store.append(WINDOW_METRICS, make_df(spark, METRICS_ARROW_SCHEMA, initial_rows))
    store.append_missing(
        WINDOW_METRICS, make_df(spark, METRICS_ARROW_SCHEMA, initial_rows + new_rows)
    )
    assert_rows_equal(
        store.read(WINDOW_METRICS), initial_rows + initial_rows + new_rows
    )


def test_append_missing_adds_only_missing_duplicates_to_keyless_table(spark, store):
    table = replace(WINDOW_METRICS, key=())
    row = metrics(("10:00", None, 1))
    store.create(table)
    for num_copies in (1, 3, 2):
        store.append_missing(
            table, make_df(spark, METRICS_ARROW_SCHEMA, row * num_copies)
        )
    assert_rows_equal(store.read(table), row * 3)


def test_append_missing_shuffles_only_rows_in_existing_hours(
    spark, parquet_store, monkeypatch
):
    existing_rows = [event("10:00")]
    late_rows = [event("10:30")]
    new_rows = [event("11:00", size=size) for size in range(100)]
    parquet_store.append(
        CLEAN_EVENTS, make_df(spark, EVENTS_ARROW_SCHEMA, existing_rows)
    )

    shuffled_row_counts = []
    monkeypatch.setattr(
        type(parquet_store),
        "append",
        lambda _, __, df: shuffled_row_counts.append(sum_shuffle_metric(df)),
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        parquet_store.append_missing(
            CLEAN_EVENTS,
            make_df(spark, EVENTS_ARROW_SCHEMA, existing_rows + late_rows + new_rows),
        )
    assert shuffled_row_counts == [len(existing_rows) + len(existing_rows + late_rows)]


@pytest.mark.parametrize(
    "table", [WINDOW_METRICS, HOURLY_METRICS, replace(HOURLY_METRICS, key=())]
)
def test_append_missing_handles_nulls_and_duplicates_in_existing_and_new_hours(
    spark, store, table
):
    existing_rows = metrics(("23:59:59.999999", None, 1))
    null_rows = [(None, None, None, None)]
    duplicate_rows = (
        metrics(
            ("23:00", "", 2),
            ("2024-01-02 00:00", None, 3),
            ("1969-12-31 23:59", "a", None),
        )
        * 2
    )
    later_rows = metrics(("2024-01-03 00:00", "a", 4))
    store.create(table)
    for rows in (
        existing_rows,
        [],
        existing_rows + null_rows,
        existing_rows + duplicate_rows,
        null_rows + later_rows,
        later_rows,
    ):
        store.append_missing(table, make_df(spark, METRICS_ARROW_SCHEMA, rows))
    assert_rows_equal(
        store.read(table), existing_rows + null_rows + duplicate_rows + later_rows
    )


def test_append_missing_detects_hour_written_only_by_upsert(spark, store):
    appended_rows = metrics(("10:00", "a", 1))
    upserted_rows = metrics(("11:00", "a", 2))
    store.create(HOURLY_METRICS)
    store.append(HOURLY_METRICS, make_df(spark, METRICS_ARROW_SCHEMA, appended_rows))
    store.upsert(HOURLY_METRICS, make_df(spark, METRICS_ARROW_SCHEMA, upserted_rows))
    store.append_missing(
        HOURLY_METRICS, make_df(spark, METRICS_ARROW_SCHEMA, upserted_rows)
    )
    assert_rows_equal(store.read(HOURLY_METRICS), appended_rows + upserted_rows)


def test_upsert_distinguishes_null_empty_and_whitespace_keys(spark, store):
    unchanged_rows = metrics(("10:00", "", 2), ("10:05", " ", 3))
    upserted_rows = metrics(("10:00", None, 7), ("10:05", "", 8))
    store.create(WINDOW_METRICS)
    store.upsert(
        WINDOW_METRICS,
        make_df(
            spark, METRICS_ARROW_SCHEMA, unchanged_rows + metrics(("10:00", None, 1))
        ),
    )
    store.upsert(WINDOW_METRICS, make_df(spark, METRICS_ARROW_SCHEMA, upserted_rows))
    assert_rows_equal(store.read(WINDOW_METRICS), unchanged_rows + upserted_rows)


@pytest.mark.parametrize(
    "table", [WINDOW_METRICS, HOURLY_METRICS], ids=lambda table: table.period
)
def test_replace_hours_overwrites_hours_even_without_new_rows(spark, store, table):
    unchanged_rows = [
        *metrics(("09:59:59.999999", "a", 1), ("11:00", "a", 3)),
        (None, "a", 0, "t"),
    ]
    new_rows = metrics(("10:30", "b", 9))
    store.create(table)
    store.append(
        table,
        make_df(
            spark,
            METRICS_ARROW_SCHEMA,
            unchanged_rows + metrics(("10:00", "a", 2), ("2024-01-05 00:00", "a", 4)),
        ),
    )
    store.replace_hours(
        table,
        make_df(spark, METRICS_ARROW_SCHEMA, new_rows),
        [hour("10:00"), hour("2024-01-05 00:00")],
    )

    assert_rows_equal(store.read(table), unchanged_rows + new_rows)
    assert_rows_equal(
        store.read(table, [None, hour("10:00")]), [unchanged_rows[-1], *new_rows]
    )
    assert_rows_equal(store.read(table, []), [])


def test_failed_jdbc_upsert_rolls_back_and_drops_staging_table(spark, jdbc_store):
    store = replace(jdbc_store, names={WINDOW_METRICS.name: "renamed"})
    store.create(WINDOW_METRICS)
    statement = spark._jvm.java.sql.DriverManager.getConnection(
        store.url
    ).createStatement()
    statement.execute('ALTER TABLE renamed ADD CHECK ("value" > 0)')
    store.append(
        WINDOW_METRICS, make_df(spark, METRICS_ARROW_SCHEMA, metrics(("10:00", "a", 1)))
    )

    with pytest.raises(Py4JJavaError):
        store.upsert(
            WINDOW_METRICS,
            make_df(spark, METRICS_ARROW_SCHEMA, metrics(("10:00", "a", -1))),
        )
    assert_rows_equal(store.read(WINDOW_METRICS), metrics(("10:00", "a", 1)))
    assert not statement.executeQuery(
        "SELECT 1 FROM sys.systables WHERE tablename LIKE 'STAGED%'"
    ).next()


def test_oversized_string_is_rejected_instead_of_truncated(spark, jdbc_store):
    store = replace(jdbc_store, text_length=5)
    store.create(WINDOW_METRICS)
    with pytest.raises(SparkRuntimeException, match="id is longer than 5"):
        store.append(
            WINDOW_METRICS,
            make_df(spark, METRICS_ARROW_SCHEMA, metrics(("10:00", "sixsix", 1))),
        )
    assert store.is_empty(WINDOW_METRICS)


def test_duplicates_from_task_retry_are_not_written_to_jdbc_target(
    spark, jdbc_store, monkeypatch
):
    jdbc_store.create(WINDOW_METRICS)
    original_writer = JdbcStore._writer
    first_table = {}

    def duplicate_first_write(self, df, name):
        return original_writer(
            self,
            df.union(df) if first_table.setdefault("name", name) == name else df,
            name,
        )

    monkeypatch.setattr(JdbcStore, "_writer", duplicate_first_write)
    jdbc_store.append(
        WINDOW_METRICS, make_df(spark, METRICS_ARROW_SCHEMA, metrics(("10:00", "a", 1)))
    )
    assert_rows_equal(jdbc_store.read(WINDOW_METRICS), metrics(("10:00", "a", 1)))


def test_hourly_job_writes_totals_and_breaches(spark, store):
    provision(store, make_df(spark, USERS_ARROW_SCHEMA, EDGE_CASE_USERS))
    run_hourly_job(make_df(spark, ARCHIVE_ARROW_SCHEMA, TRAFFIC), store, at("03:00"))
    assert store.is_empty(HOURLY_METRICS) and store.is_empty(QUOTA_REPORT)

    run_hourly_job(make_df(spark, ARCHIVE_ARROW_SCHEMA, TRAFFIC), store, at("10:20"))
    ids_by_metric = {
        "user_bytes_total": "0a",
        "antenna_bytes_total": "a",
        "app_bytes_total": "app",
    }
    assert_rows_equal(
        store.read(HOURLY_METRICS),
        [(at("10:20"), key, 11, metric) for metric, key in ids_by_metric.items()],
    )
    assert_rows_equal(
        store.read(QUOTA_REPORT), [(" A@example.com", 11, 10, at("10:20"))] * 2
    )


def test_reprocessing_removes_breach_resolved_by_correction(spark, store):
    provision(store, make_df(spark, USERS_ARROW_SCHEMA, EDGE_CASE_USERS))
    run_hourly_job(make_df(spark, ARCHIVE_ARROW_SCHEMA, TRAFFIC), store, at("10:20"))
    reprocess_hours(
        make_df(
            spark,
            ARCHIVE_ARROW_SCHEMA,
            [*TRAFFIC, ("0a", "a", -1, "app", 2024, 1, 1, 10)],
        ),
        store,
        [hour("10:00")],
    )
    assert_rows_equal(
        store.read(HOURLY_METRICS).select("timestamp", "value"), [(at("10:00"), 10)] * 3
    )
    assert store.is_empty(QUOTA_REPORT)


def test_backfill_resumes_without_duplicates_after_failing_to_record_progress(
    spark, store, monkeypatch
):
    archive_df = make_df(spark, ARCHIVE_ARROW_SCHEMA, TRAFFIC)
    provision(store, make_df(spark, USERS_ARROW_SCHEMA, EDGE_CASE_USERS[1:]))
    assert backfill(archive_df, store, before=at("10:00")) == 1

    def raise_connection_error(self, table, df):
        assert table is FINISHED_HOURS
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(type(store), "upsert", raise_connection_error)
        backfill(archive_df, store, step_hours=2)

    assert backfill(archive_df, store) == 3
    assert backfill(archive_df, store) == 0
    assert_rows_equal(store.read(QUOTA_REPORT).select("usage"), [(11,), (12,), (13,)])
    assert store.read(HOURLY_METRICS).count() == 12


def test_backfill_reprocesses_finished_hour_with_late_events(spark, store):
    provision(store, make_df(spark, USERS_ARROW_SCHEMA, EDGE_CASE_USERS[1:]))
    backfill(make_df(spark, ARCHIVE_ARROW_SCHEMA, TRAFFIC), store)
    assert (
        backfill(
            make_df(
                spark,
                ARCHIVE_ARROW_SCHEMA,
                [*TRAFFIC, ("0a", "a", 20, "app", 2024, 1, 1, 9)],
            ),
            store,
        )
        == 1
    )
    assert_rows_equal(
        store.read(QUOTA_REPORT).select("usage"), [(25,), (11,), (12,), (13,)]
    )


def test_corrections_rewrite_only_affected_partitions(spark, parquet_store):
    archive_df = make_df(spark, ARCHIVE_ARROW_SCHEMA, TRAFFIC)
    provision(parquet_store, make_df(spark, USERS_ARROW_SCHEMA, EDGE_CASE_USERS))
    backfill(archive_df, parquet_store)
    files_before = set(parquet_store.read(HOURLY_METRICS).inputFiles())

    correct_totals(
        archive_df,
        make_df(spark, EVENTS_ARROW_SCHEMA, [event("10:30", user="0a", size=4)]),
        parquet_store,
    )
    (replaced_file,) = files_before - set(
        parquet_store.read(HOURLY_METRICS).inputFiles()
    )
    assert "/hour=10/" in replaced_file
    assert_rows_equal(
        parquet_store.read(HOURLY_METRICS).select("value"),
        [(5,), (15,), (12,), (13,)] * 3,
    )


def test_apply_user_changes_handles_out_of_order_and_replayed_batches(spark, store):
    newer_changes = [
        (1, at("12:00"), True, "8b", None, None, None),
        (2, at("12:00"), False, "0a", "new", None, 1),
    ]
    late_changes = [
        (3, at("11:00"), False, user, "old", None, 2)
        for user in ("8b", "0a", "c3", None)
    ]
    provision(store, make_df(spark, USERS_ARROW_SCHEMA, EDGE_CASE_USERS))
    for batch in (newer_changes, late_changes, newer_changes):
        apply_user_changes(store, make_df(spark, UPDATES_ARROW_SCHEMA, batch))
    assert_rows_equal(
        store.read(USER_TABLE),
        [("0a", "new", None, 1), ("c3", "old", None, 2), *EDGE_CASE_USERS[3:]],
    )


def test_deleting_the_only_user_leaves_the_table_empty(spark, store):
    provision(store, make_df(spark, USERS_ARROW_SCHEMA, EDGE_CASE_USERS[:2]))
    apply_user_changes(
        store,
        make_df(
            spark,
            UPDATES_ARROW_SCHEMA,
            [(1, at("12:00"), True, "0a", None, None, None)],
        ),
    )
    assert collect_rows(store.read(USER_TABLE)) == [] and store.is_empty(USER_TABLE)


def test_persistent_store_excludes_retracted_breach_and_deleted_user(spark, lasting):
    store = lasting.store
    provision(store, make_df(spark, USERS_ARROW_SCHEMA, EDGE_CASE_USERS[:1]))
    backfill(make_df(spark, ARCHIVE_ARROW_SCHEMA, TRAFFIC[:2]), store)
    for expected_hours in (1, 0):
        assert (
            backfill(
                make_df(
                    spark,
                    ARCHIVE_ARROW_SCHEMA,
                    [*TRAFFIC[:2], ("0a", "a", -5, "app", 2024, 1, 1, 10)],
                ),
                store,
            )
            == expected_hours
        )
    assert store.is_empty(QUOTA_REPORT) and len(store.left_to_owner(QUOTA_REPORT)) == 1

    apply_user_changes(
        store,
        make_df(
            spark,
            UPDATES_ARROW_SCHEMA,
            [(1, at("12:00"), True, "0a", None, None, None)],
        ),
    )
    assert store.is_empty(USER_TABLE)
    store.compact(USER_TABLE)
    assert store.is_empty(USER_TABLE) and len(store.left_to_owner(USER_TABLE)) == 1


def test_small_upserts_are_idempotent_and_do_not_rewrite_other_rows(
    spark, parquet_store
):
    store = replace(parquet_store, max_pending=3)
    users = {str(i): (str(i), f"name {i**7}", None, 1) for i in range(20_000)}
    provision(store, make_df(spark, USERS_ARROW_SCHEMA, users.values()))
    files_before = list_data_files(store.folder)
    for user, quota in [("1", 2), ("2", 3), ("2", 3), ("1", 4), ("new", 5), ("1", 6)]:
        users[user] = (user, None, None, quota)
        store.upsert(USER_TABLE, make_df(spark, USERS_ARROW_SCHEMA, [users[user]]))

    added_files = [
        f"{store.folder}/{file}"
        for file in list_data_files(store.folder) - files_before
    ]
    assert (
        files_before < list_data_files(store.folder)
        and spark.read.parquet(*added_files).count() == 4
    )
    assert_rows_equal(store.read(USER_TABLE), users.values())
    store.append(USER_TABLE, make_df(spark, USERS_ARROW_SCHEMA, [users["1"]]))
    assert_rows_equal(store.read(USER_TABLE), [*users.values(), users["1"]])


def test_reading_hours_prunes_partitions_and_pushes_down_time_ranges(
    spark, parquet_store
):
    events = [event(f"{hour_of_day}:30") for hour_of_day in (10, 11, 12, 13)]
    parquet_store.append(CLEAN_EVENTS, make_df(spark, EVENTS_ARROW_SCHEMA, events))
    filtered_df = parquet_store.read(
        CLEAN_EVENTS, [hour("10:00"), hour("11:00"), hour("13:00")]
    )
    assert len(filtered_df.inputFiles()) == 3
    assert (
        "GreaterThanOrEqual(timestamp"
        in get_physical_plan(filtered_df).partition("PushedFilters")[2]
    )
    assert_rows_equal(filtered_df, events[:2] + events[3:])


def test_jdbc_upsert_filters_to_affected_hours(spark, jdbc_store, monkeypatch):
    captured_sql = []
    monkeypatch.setattr(
        JdbcStore,
        "_transact",
        lambda self, *statements: captured_sql.extend(statements),
    )
    jdbc_store.upsert(
        WINDOW_METRICS, make_df(spark, METRICS_ARROW_SCHEMA, metrics(("10:05", "a", 1)))
    )
    assert (
        """WHERE ("timestamp" >= CAST('2024-01-01 10:00:00' AS TIMESTAMP) AND "timestamp" <"""
        in captured_sql[0]
    )


def test_jdbc_driver_is_inferred_from_url_unless_specified(spark):
    url = "jdbc:postgresql://db.example.com/usage"
    assert JdbcStore(spark, url).spark_options()["driver"] == "org.postgresql.Driver"
    assert (
        JdbcStore(spark, url, {"driver": "other"}).spark_options()["driver"] == "other"
    )
