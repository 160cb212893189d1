"""End-to-end pipeline as one bounded run: provision, drain the message stream, and run the hourly job."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cellmeter.plans.hourly import run_hourly_job
from cellmeter.plans.provisioning import provision
from cellmeter.serving.tables import QUOTA_REPORT
from cellmeter.sources.tables import Tables
from cellmeter.streaming.runs import await_queries
from cellmeter.streaming.usage import start_usage_job
from cellmeter.workspace import Workspace


def run_all_stages(
    messages: DataFrame, users: DataFrame, workspace: Workspace, run_time: datetime
) -> None:
    """Ingest all available messages, then run the hourly job on the archive.

    If a streaming query fails, its exception propagates and no report is built from the incomplete archive.
    """
    provision(workspace.store, users)
    await_queries(start_usage_job(messages, workspace.draining()))
    run_hourly_job(workspace.archived_hour(run_time), workspace.store, run_time)


def ingest_and_report(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2024, 3, 11, 19, tzinfo=UTC),
) -> DataFrame:
    """Run all stages on the stored messages and users, and return the quota report."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(tables, "device_messages")
    run_all_stages(
        tables.stream("device_messages"), tables.user_metadata, workspace, run_time
    )
    return workspace.store.read(QUOTA_REPORT)
