"""End-to-end CLI tests covering the workspace lifecycle."""

from dataclasses import replace

import pytest

from cellmeter import cli
from cellmeter.serving import tables as served
from cellmeter.session import new_temp_path
from cellmeter.sources.tables import Tables
from cellmeter.sql_definitions import load_sql_definitions
from cellmeter.streaming.live import LIVE_VIEWS
from cellmeter.workspace import Workspace
from tests.support import (
    ARCHIVE_ARROW_SCHEMA,
    assert_rows_equal,
    make_df,
    collect_rows,
    run_sql,
)


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run_cli


def test_workspace_lifecycle_from_provisioning_to_retention(spark, data_dirs, command):
    tables = Tables(spark, data_dirs["awkward"])
    workspace = Workspace.fresh(tables, "device_messages")
    workspace_arg = f"--workspace={workspace.folder}"
    for expected_output in ("users loaded", "no users loaded"):
        assert (
            command("provision", workspace_arg, "--users", tables.path("user_metadata"))
            == expected_output
        )

    view_args = [f"--view={name}" for name in LIVE_VIEWS]
    command(
        "stream",
        workspace_arg,
        "--messages",
        tables.path("device_messages"),
        "--once",
        *view_args,
    )
    assert workspace.archive.read().count() == tables.device_messages.count()
    assert all(
        spark.read.parquet(workspace.path(f"serving/{name}")).count()
        for name in LIVE_VIEWS
    )

    for _ in range(2):
        command("hourly", workspace_arg, "--at", "2024-03-11T20:30+01:00")
    expected_breaches = run_sql(
        load_sql_definitions()["ingest_and_report"], tables.data_dir
    )
    assert_rows_equal(
        workspace.store.read(served.QUOTA_REPORT), collect_rows(expected_breaches)
    )
    assert (
        command("backfill", workspace_arg, "--before", "2024-03-12") != "0 hours stored"
    )
    assert (
        command("backfill", workspace_arg, "--before", "2024-03-12") == "0 hours stored"
    )

    command("update-users", workspace_arg, "--updates", tables.path("user_updates"))
    expected_users = run_sql(
        load_sql_definitions()["user_dimension_merge"], tables.data_dir
    )
    assert_rows_equal(workspace.store.read(served.USERS), collect_rows(expected_users))

    command("compact", workspace_arg, "--to", workspace.history.path)
    command("snapshot", workspace_arg)
    erased_count = int(
        command(
            "erase", workspace_arg, "--updates", tables.path("user_updates")
        ).split()[0]
    )
    assert (
        workspace.history.read().count()
        == tables.device_messages.count() - erased_count
    )
    command("retain", workspace_arg, "--keep-from", "2024-03-12")
    assert_rows_equal(
        workspace.history.read().select("day").distinct(), [(12,), (None,)]
    )


def test_ingest_writes_to_jdbc_with_custom_table_names(
    spark, data_dirs, jdbc_store, command
):
    tables = Tables(spark, data_dirs["awkward"])
    command(
        "ingest",
        f"--workspace={new_temp_path(spark)}",
        f"--jdbc-url={jdbc_store.url}",
        f"--text-length={jdbc_store.text_length}",
        "--jdbc-option=batchsize=50",
        "--table-name=quota_report=over_quota",
        f"--messages={tables.path('device_messages')}",
        f"--users={tables.path('user_metadata')}",
        "--at=2024-03-11T19:00",
    )
    report_df = replace(jdbc_store, names={"quota_report": "over_quota"}).read(
        served.QUOTA_REPORT
    )
    assert_rows_equal(
        report_df,
        collect_rows(
            run_sql(load_sql_definitions()["ingest_and_report"], tables.data_dir)
        ),
    )


def test_leftovers_lists_directories_not_owned_by_current_run(spark, tmp_path, command):
    Workspace.at(spark, str(tmp_path)).history.append(
        make_df(spark, ARCHIVE_ARROW_SCHEMA, [("u", "a", 1, "app", 2024, 1, 1, 5)])
    )
    command("retain", "--workspace", tmp_path, "--keep-from", "2024-01-02")
    assert "historical/year=2024/month=1/day=1/hour=5" in command(
        "leftovers", "--workspace", tmp_path
    )


def test_upkeep_initializes_historical_table_from_events(
    spark, data_dirs, lasting, command
):
    tables = Tables(spark, data_dirs["awkward"])
    input_args = (
        "--events",
        tables.path("usage_events"),
        "--updates",
        tables.path("user_updates"),
    )
    command(
        "upkeep",
        "--workspace",
        lasting.folder,
        *input_args,
        "--at",
        "2024-03-12",
        "--keep-days",
        2,
    )
    assert_rows_equal(lasting.history.read().select("day").distinct(), [(10,), (None,)])


def test_listed_report_runs_and_writes_output(spark, data_dirs, tmp_path, command):
    assert "\nbreach_streaks: " in command("list")
    command(
        "run",
        "breach_streaks",
        "--data",
        data_dirs["awkward"],
        "--output",
        tmp_path / "out",
    )
    expected = run_sql(load_sql_definitions()["breach_streaks"], data_dirs["awkward"])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), collect_rows(expected))
