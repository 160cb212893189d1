"""Tests for the history table: overwrites, late events, retention, erasure and compaction."""

import itertools
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lpad

from cellmeter.operators.joins import BROADCAST_BYTES
from cellmeter.plans.compaction import (
    CompactionMismatchError,
    compute_partition_stats,
    compact,
    compare_partition_stats,
)
from cellmeter.plans.history import (
    IncompleteRetentionError,
    apply_retention,
    daily_totals_table,
    erase_accounts,
    merge_new_events,
    run_maintenance,
    traffic_by_tier,
)
from cellmeter.schemas import CALENDAR_COLUMNS
from cellmeter.session import get_run_dir
from cellmeter.sources import partitioned
from cellmeter.sources.files import Folder, JsonStateFile, PathNotOwnedError
from cellmeter.sources.partitioned import PartitionedTable, in_partitions
from cellmeter.workspace import Workspace
from tests.support import (
    ARCHIVE_ARROW_SCHEMA,
    EVENTS_ARROW_SCHEMA,
    TEXT,
    UPDATES_ARROW_SCHEMA,
    assert_rows_equal,
    at,
    list_data_files,
    event,
    make_df,
    collect_rows,
)

NULL_HOUR_PARTITION = (None,) * 4


def row(day, hour, user="u", size=1):
    return user, "a", size, "app", 2024, 1, day, hour


@pytest.fixture
def history(workspace):
    return workspace.history


def test_overwrite_replaces_table_and_replace_partitions_preserves_other_partitions(
    spark, history
):
    history.append(make_df(spark, ARCHIVE_ARROW_SCHEMA, [row(1, 1), row(1, 2)]))
    history.replace_partitions(make_df(spark, ARCHIVE_ARROW_SCHEMA, [row(1, 2, "new")]))
    assert_rows_equal(history.read(), [row(1, 1), row(1, 2, "new")])

    rows = [row(9, 5), row(9, 5), ("u", None, None, "", *NULL_HOUR_PARTITION)]
    history.overwrite(make_df(spark, ARCHIVE_ARROW_SCHEMA, rows))
    assert_rows_equal(history.read(), rows)
    assert any(
        path.startswith("year=2024/month=1/day=9/hour=5/")
        for path in list_data_files(history.path)
    )


@pytest.mark.parametrize("entry", ["thesis", "_spark_metadata"])
def test_overwrite_rejects_directory_with_unrelated_content(spark, tmp_path, entry):
    (tmp_path / entry).mkdir()
    with pytest.raises(ValueError):
        PartitionedTable(spark, str(tmp_path)).overwrite(
            make_df(spark, ARCHIVE_ARROW_SCHEMA, [row(1, 1)])
        )
    assert (tmp_path / entry).exists()


def test_partition_filter_matches_only_listed_partitions(spark):
    partitions = [
        (2024, month, day, hour)
        for month in (1, None)
        for day in (1, 2, None)
        for hour in (-1, 0, None)
    ]
    selected_partitions = partitions[::2] + partitions[:3]
    archive_df = make_df(
        spark,
        ARCHIVE_ARROW_SCHEMA,
        [("u", "a", 1, "app", *partition) for partition in partitions],
    )
    assert_rows_equal(
        archive_df.filter(in_partitions(selected_partitions)).select(*CALENDAR_COLUMNS),
        set(selected_partitions),
    )


def test_drop_partitions_preserves_other_partitions_with_special_characters_in_path(
    spark, workspace
):
    table = PartitionedTable(spark, workspace.path("it's 100% here"))
    retained_rows = [row(1, None), row(3, 0)]
    dropped_rows = [
        row(1, 0),
        row(1, -1),
        row(2, 0),
        row(2, 1),
        ("u", "a", 1, "app", *NULL_HOUR_PARTITION),
    ]
    table.append(make_df(spark, ARCHIVE_ARROW_SCHEMA, retained_rows + dropped_rows))
    table.drop_partitions([record[4:] for record in dropped_rows] + [(1999, 1, 1, 1)])
    assert_rows_equal(table.read(), retained_rows)


def test_retention_soft_deletes_preexisting_files_and_lists_them_for_owner(
    spark, lasting
):
    lasting.history.append(make_df(spark, ARCHIVE_ARROW_SCHEMA, [row(1, 5), row(2, 0)]))
    original_files = list_data_files(lasting.history.path)
    for _ in range(2):
        apply_retention(lasting.history, daily_totals_table(lasting), date(2024, 1, 2))

    (expired_file,) = lasting.history.left_to_owner()
    assert expired_file.startswith(
        f"{lasting.history.path}/year=2024/month=1/day=1/hour=5/"
    )
    assert list_data_files(lasting.history.path) == original_files
    assert_rows_equal(lasting.history.read(), [row(2, 0)])
    assert_rows_equal(
        daily_totals_table(lasting).read().select("row_count"), [(1,)] * 3
    )


def test_retention_counts_each_row_once_after_erasure_and_workspace_copy(
    spark, lasting, tmp_path
):
    rows = [row(1, 5, size=5), row(1, 5, "gone", 2), row(2, 0, "gone"), row(2, 1)]
    lasting.history.append(make_df(spark, ARCHIVE_ARROW_SCHEMA, rows))
    apply_retention(lasting.history, daily_totals_table(lasting), date(2024, 1, 2))
    assert (
        erase_accounts(lasting.history, make_df(spark, {"id": TEXT}, [("gone",)])) == 1
    )

    workspace_copy = Workspace.at(
        spark,
        str(
            shutil.copytree(
                lasting.folder, tmp_path / "copy", copy_function=shutil.copy
            )
        ),
    )
    workspace_copy.history.append(
        make_df(spark, ARCHIVE_ARROW_SCHEMA, [row(1, 5, size=10)])
    )
    apply_retention(
        workspace_copy.history, daily_totals_table(workspace_copy), date(2024, 1, 2)
    )
    assert_rows_equal(workspace_copy.history.read(), [row(2, 1)])
    app_totals_df = (
        daily_totals_table(workspace_copy).read().filter("dimension = 'app'")
    )
    assert_rows_equal(app_totals_df.select("row_count", "total_bytes"), [(3, 17)])
    assert compact(workspace_copy.history, workspace_copy.archive).count() == 1


@pytest.mark.parametrize(
    "failing", [None, (Folder, "move_data_into"), (PartitionedTable, "drop_files")]
)
def test_maintenance_is_idempotent_across_reruns_and_failures(
    spark, lasting, monkeypatch, failing
):
    lasting.history.append(
        make_df(
            spark,
            ARCHIVE_ARROW_SCHEMA,
            [row(1, 0, "leaver", 1), row(5, 0, "leaver", 2)],
        )
    )
    events = [
        event("2024-01-09", size=4),
        event("2024-01-01", size=8, received="2024-01-10"),
    ]
    events = make_df(
        spark,
        EVENTS_ARROW_SCHEMA,
        [*events, event(None, size=16, received="2024-01-02")],
    )
    updates_df = make_df(
        spark,
        UPDATES_ARROW_SCHEMA,
        [(1, at("2024-01-10"), True, "leaver", None, None, None)],
    )
    if failing:
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(*failing, None)
            run_maintenance(lasting, events, updates_df, at("2024-01-10"))
    for now in ("2024-01-10", "2024-01-15", "2024-01-15"):
        run_maintenance(lasting, events, updates_df, at(now))

    assert_rows_equal(
        traffic_by_tier(lasting).drop("antenna_id", "app"),
        [
            ("daily", date(2024, 1, 1), 2, 9),
            ("detail", date(2024, 1, 9), 1, 4),
            ("detail", None, 1, 16),
        ],
    )


def test_state_file_returns_previous_value_after_partial_write(spark, tmp_path):
    state_file = JsonStateFile(spark, str(tmp_path))
    assert state_file.read() is None
    for value in ({"a": 1}, None, ["b"]):
        state_file.write(value)
        assert state_file.read() == value
    Folder(spark, f"{tmp_path}/1.json").write_bytes(b'[3, ["c"')
    assert state_file.read() == ["b"]


def test_discard_rejects_paths_outside_run_dir(spark):
    for path in (f"{get_run_dir(spark)}/../other", f"{get_run_dir(spark)}-other"):
        Folder(spark, path).create()
        with pytest.raises(PathNotOwnedError):
            Folder(spark, path).discard()
        assert Folder(spark, path).exists()


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, history):
    existing_rows = [row(1, 1), row(1, 2)]
    new_rows = [row(1, 2), row(1, 3), ("u", "a", 1, "app", *NULL_HOUR_PARTITION)]
    history.append(make_df(spark, ARCHIVE_ARROW_SCHEMA, existing_rows))
    unaffected_files = {
        path for path in list_data_files(history.path) if "hour=1/" in path
    }
    for _ in range(2):
        merge_new_events(
            history,
            make_df(spark, ARCHIVE_ARROW_SCHEMA, existing_rows),
            make_df(spark, ARCHIVE_ARROW_SCHEMA, new_rows),
        )
    assert_rows_equal(history.read(), existing_rows + new_rows)
    assert unaffected_files < list_data_files(history.path)


def test_merge_writes_one_file_per_partition_clustered_by_key(spark, history):
    rows = [
        (f"user {n % 7}", f"antenna {n % 3}", n, f"app {n % 2}", 2024, 1, 1, n % 5)
        for n in range(2100)
    ]
    merge_new_events(
        history,
        make_df(spark, ARCHIVE_ARROW_SCHEMA, []),
        make_df(spark, ARCHIVE_ARROW_SCHEMA, rows).coalesce(1),
    )

    assert_rows_equal(history.read(), rows)
    assert len(list_data_files(history.path)) == 5
    for file in list_data_files(history.path):
        keys = collect_rows(
            pq.ParquetFile(f"{history.path}/{file}").read(["antenna_id", "id", "app"])
        )
        assert len(list(itertools.groupby(keys))) == len(set(keys)) == 42


def test_erasure_drops_emptied_partitions_and_skips_unaffected_ones(spark, history):
    retained_rows = [row(1, 1), row(1, 2, None), row(1, 2, "GONE")]
    history.append(
        make_df(
            spark,
            ARCHIVE_ARROW_SCHEMA,
            [
                *retained_rows,
                row(1, 2, "gone"),
                row(1, 3, "gone"),
                ("gone", "a", 1, "", *NULL_HOUR_PARTITION),
            ],
        )
    )
    unaffected_files = {
        path for path in list_data_files(history.path) if "hour=1/" in path
    }
    accounts_df = make_df(spark, {"id": TEXT}, [("gone",), ("gone",), (None,)])

    assert erase_accounts(history, accounts_df) == 3
    files_after_erasure = list_data_files(history.path)
    assert erase_accounts(history, accounts_df) == 0
    assert_rows_equal(history.read(), retained_rows)
    assert (
        unaffected_files < files_after_erasure == list_data_files(history.path)
        and len(files_after_erasure) == 2
    )


@pytest.mark.parametrize(
    ("more_accounts", "shuffles"), [(0, 0), (BROADCAST_BYTES // 1000, 1)]
)
def test_erasure_repartitions_only_when_accounts_exceed_broadcast_threshold(
    spark, history, monkeypatch, more_accounts, shuffles
):
    retained_rows = [row(1, hour, f"user {n}") for hour in range(3) for n in range(20)]
    history.append(
        make_df(
            spark,
            ARCHIVE_ARROW_SCHEMA,
            retained_rows + [row(1, hour, "gone") for hour in range(3)],
        )
    )
    extra_accounts_df = spark.range(more_accounts).select(
        lpad(col("id").cast("string"), 1000, "0")
    )
    repartition_calls = []
    original_by_folder = partitioned.by_folder

    def by_folder_spy(df, columns):
        repartition_calls.append(df)
        return original_by_folder(df, columns)

    monkeypatch.setattr(partitioned, "by_folder", by_folder_spy)
    assert (
        erase_accounts(
            history, make_df(spark, {"id": TEXT}, [("gone",)]).union(extra_accounts_df)
        )
        == 3
    )
    assert_rows_equal(history.read(), retained_rows)
    assert (
        len(repartition_calls) == shuffles and len(list_data_files(history.path)) == 3
    )


def test_retention_counts_each_row_once_after_failure_and_late_data(
    spark, workspace, history, monkeypatch
):
    daily_table = daily_totals_table(workspace)
    retained_rows = [row(2, 0), row(1, 24), row(1, None)]
    history.append(
        make_df(
            spark,
            ARCHIVE_ARROW_SCHEMA,
            [row(1, 0, size=1), row(1, 23, size=2), *retained_rows],
        )
    )
    original_drop_files = PartitionedTable.drop_files

    def drop_first_file_then_fail(table, files):
        original_drop_files(table, files[:1])
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "drop_files", drop_first_file_then_fail)
        apply_retention(history, daily_table, date(2024, 1, 2))
    with pytest.raises(IncompleteRetentionError):
        erase_accounts(history, make_df(spark, {"id": TEXT}, [("u",)]))
    history.append(make_df(spark, ARCHIVE_ARROW_SCHEMA, [row(1, 23, size=4)]))
    apply_retention(history, daily_table, date(2024, 1, 2))
    files_after_retention = list_data_files(workspace.folder)
    apply_retention(history, daily_table, date(2024, 1, 2))

    assert_rows_equal(history.read(), retained_rows)
    assert_rows_equal(
        daily_table.read().select("id", "row_count", "total_bytes"),
        [("u", 3, 7), ("a", 3, 7), ("app", 3, 7)],
    )
    assert list_data_files(workspace.folder) == files_after_retention


def test_compaction_writes_one_file_per_small_partition_and_preserves_source(
    spark, workspace, history
):
    rows = [
        row(1, 1, size=2),
        row(1, 2, size=None),
        ("u", "a", 1, "app", *NULL_HOUR_PARTITION),
    ]
    for _ in range(3):
        workspace.archive.append(make_df(spark, ARCHIVE_ARROW_SCHEMA, rows))
    source_files = list_data_files(workspace.archive.path)

    report_df = compact(workspace.archive, history)
    assert_rows_equal(
        report_df,
        [
            (2024, 1, 1, 1, 3, 6, 3, 1),
            (2024, 1, 1, 2, 3, None, 3, 1),
            (*NULL_HOUR_PARTITION, 3, 3, 3, 1),
        ],
    )
    assert_rows_equal(history.read(), rows * 3)
    assert list_data_files(workspace.archive.path) == source_files


def test_compaction_splits_large_partition_of_identical_rows_into_multiple_files(
    spark, workspace, history
):
    workspace.archive.append(make_df(spark, ARCHIVE_ARROW_SCHEMA, [row(1, 1)] * 500))
    ((row_count, file_count),) = collect_rows(
        compact(workspace.archive, history, 200).select("row_count", "files_after")
    )
    assert row_count == 500 and file_count > 1


def test_compare_partition_stats_rejects_different_rows_with_equal_counts(
    spark, workspace, history
):
    workspace.archive.append(make_df(spark, ARCHIVE_ARROW_SCHEMA, [row(1, 1, "one")]))
    history.append(make_df(spark, ARCHIVE_ARROW_SCHEMA, [row(1, 1, "other")]))
    partition_cols = list(CALENDAR_COLUMNS)
    with pytest.raises(CompactionMismatchError):
        compare_partition_stats(
            compute_partition_stats(workspace.archive.read(), partition_cols),
            compute_partition_stats(history.read(), partition_cols),
            partition_cols,
        )
