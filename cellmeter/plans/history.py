"""Maintenance of the history table: ingestion of new and late events, retention and erasure.

Each job is idempotent, relies only on persisted state, and rewrites only the affected hourly partitions.
Files dropped from an older table are retired rather than physically deleted; see ``drop_files``.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_date, timestamp_micros

from cellmeter.functions.clock import (
    DAY,
    EPOCH,
    as_utc,
    hour_start_from_partitions,
    timestamp_literal,
    to_micros,
    utc_date,
)
from cellmeter.operators.events import to_archive_rows
from cellmeter.operators.joins import fits_broadcast, join_lookup
from cellmeter.operators.totals import unpivot_dimensions
from cellmeter.operators.users import get_closed_accounts
from cellmeter.schemas import CALENDAR_COLUMNS, build_schema
from cellmeter.session import materialize
from cellmeter.sources.partitioned import (
    Partition,
    PartitionedTable,
    in_partitions,
    partition_of,
    collect_partitions,
)
from cellmeter.sources.tables import Tables
from cellmeter.workspace import Workspace

MAINTENANCE_RUN_TIMES = (
    datetime(2024, 3, 6, tzinfo=UTC),
    datetime(2024, 3, 13, tzinfo=UTC),
)
DETAIL_RETENTION = 7 * DAY

_DAY_PARTITION_COLUMNS = CALENDAR_COLUMNS[:3]
_DAILY_FIELDS = {
    "row_count": "long",
    "total_bytes": "long",
    "rollup": "string",
    **dict.fromkeys(_DAY_PARTITION_COLUMNS, "integer"),
}


class IncompleteRetentionError(RuntimeError):
    """Raised when an interrupted retention job must be rerun first, as a rewrite could double-count daily totals."""


def _require_finished_retention(history: PartitionedTable) -> None:
    if history.note("rollup").read():
        raise IncompleteRetentionError(
            f"a retention run on {history.path} was interrupted; repeat it first"
        )


def merge_new_events(
    history: PartitionedTable, archived_rows: DataFrame, new_rows: DataFrame
) -> None:
    """Overwrite each hourly partition present in ``new_rows`` with the union of its archived and new rows.

    Identical rows may be distinct events, so previously merged rows can't be identified in the table.
    Rebuilding the partitions from both sources makes the merge idempotent.
    """
    _require_finished_retention(history)
    partition_filter = in_partitions(collect_partitions(new_rows))
    history.replace_partitions(
        archived_rows.filter(partition_filter).unionByName(new_rows)
    )


def daily_totals_table(workspace: Workspace) -> PartitionedTable:
    """Return the rollup table for expired traffic, aggregated by day, dimension and key."""
    schema = build_schema(dimension="string", id="string", **_DAILY_FIELDS)
    return PartitionedTable(
        workspace.spark, workspace.path("daily_totals"), schema, _DAY_PARTITION_COLUMNS
    )


def daily_network_table(workspace: Workspace) -> PartitionedTable:
    """Return the rollup table for expired traffic by day, antenna and app. It has no user ids, so it needs no erasure."""
    schema = build_schema(antenna_id="string", app="string", **_DAILY_FIELDS)
    return PartitionedTable(
        workspace.spark,
        workspace.path("daily_network_totals"),
        schema,
        _DAY_PARTITION_COLUMNS,
    )


def _finish_rollup(history: PartitionedTable, daily_table: PartitionedTable) -> None:
    """Run or resume the pending rollup recorded in the history table's metadata, if any."""
    daily_table.create()
    manifest = history.note("rollup").read()
    if not manifest:
        return
    day_by_file = {
        file: partition_of(file)[: len(_DAY_PARTITION_COLUMNS)]
        for file in manifest["files"]
    }
    completed_days = collect_partitions(
        daily_table.read(set(day_by_file.values())).filter(
            col("rollup") == manifest["id"]
        ),
        _DAY_PARTITION_COLUMNS,
    )
    if pending_days := set(day_by_file.values()).difference(completed_days):
        detail = history.read_files(
            [file for file, day in day_by_file.items() if day in pending_days]
        )
        keys = [name for name in daily_table.schema.names if name not in _DAILY_FIELDS]
        keyed_detail = (
            unpivot_dimensions(detail, [*_DAY_PARTITION_COLUMNS, "bytes"])
            if "dimension" in keys
            else detail
        )
        increments = keyed_detail.select(
            *_DAY_PARTITION_COLUMNS,
            *keys,
            lit(1).alias("row_count"),
            col("bytes").alias("total_bytes"),
        )
        grouped = (
            daily_table.read(pending_days)
            .drop("rollup")
            .unionByName(increments)
            .groupBy(*_DAY_PARTITION_COLUMNS, *keys)
        )
        totals = grouped.agg(
            *(F.sum(name).alias(name) for name in ("row_count", "total_bytes"))
        )
        daily_table.replace_partitions(totals.withColumn("rollup", lit(manifest["id"])))
    history.drop_files(manifest["files"])
    history.note("rollup").write(None)


def apply_retention(
    history: PartitionedTable, daily_table: PartitionedTable, keep_from: date | datetime
) -> None:
    """Roll up hourly partitions starting before ``keep_from`` into daily totals, then drop them.

    Partitions with a null or invalid date or hour are retained.

    Each run first records a manifest of its input files, and tags each day it writes with its id. The next
    run can then resume an interrupted rollup without double-counting a file, and still add newly arrived detail.
    """
    cutoff = as_utc(
        keep_from
        if isinstance(keep_from, datetime)
        else datetime.combine(keep_from, time())
    )

    def is_expired(partition: Partition) -> bool:
        try:
            return None not in partition and datetime(*partition, tzinfo=UTC) < cutoff
        except ValueError:
            return False

    _finish_rollup(history, daily_table)
    if expired_files := history.files(set(filter(is_expired, history.partitions()))):
        history.note("rollup").write({"id": uuid.uuid4().hex, "files": expired_files})
        _finish_rollup(history, daily_table)


def erase_accounts(history: PartitionedTable, accounts: DataFrame) -> int:
    """Delete all rows for the given account ids from the stored files and return the number of rows deleted.

    A scan of the id column finds the affected partitions; all other partitions are left untouched.
    Each task writes back the rows it read, unless the account ids are too large to broadcast and require a shuffle.
    """
    _require_finished_retention(history)
    account_ids = materialize(
        accounts.select("id", lit(True).alias("erased")).dropna().distinct()
    )
    flagged_rows = join_lookup(history.read(), account_ids, ["id"])
    partition_counts = flagged_rows.groupBy(*CALENDAR_COLUMNS).agg(
        count("erased").alias("erased"), count("*").alias("stored")
    )
    affected_partitions = {
        row[: len(CALENDAR_COLUMNS)]: row
        for row in partition_counts.filter(col("erased") > 0).collect()
    }
    if affected_partitions:
        retained_rows = flagged_rows.filter(
            in_partitions(affected_partitions) & col("erased").isNull()
        )
        history.replace_partitions(
            retained_rows, gather=not fits_broadcast(account_ids)
        )
        history.drop_partitions(
            [
                partition
                for partition, counts in affected_partitions.items()
                if counts.erased == counts.stored
            ]
        )
    return sum(counts.erased for counts in affected_partitions.values())


def run_maintenance(
    workspace: Workspace,
    events: DataFrame,
    updates: DataFrame,
    run_time: datetime,
    detail_retention: timedelta = DETAIL_RETENTION,
) -> None:
    """Ingest events received since the last run, erase closed accounts, and roll up expired detail.

    Only events and updates from before ``run_time`` are processed. The table stores an ingestion high-water mark.
    """
    history = workspace.history
    daily_table = daily_network_table(workspace)
    history.create()
    _finish_rollup(history, daily_table)

    ingest_checkpoint = history.note("intake")
    new_events = events.filter(col("received_at") < timestamp_literal(run_time))
    if (high_water_mark := history.appended_through(ingest_checkpoint)) is not None:
        new_events = new_events.filter(
            col("received_at") >= timestamp_micros(lit(high_water_mark))
        )
    history.append_once(
        to_archive_rows(new_events),
        to_micros(as_utc(run_time) - EPOCH),
        ingest_checkpoint,
    )

    erase_accounts(
        history,
        get_closed_accounts(
            updates.filter(col("changed_at") < timestamp_literal(run_time))
        ),
    )
    apply_retention(history, daily_table, run_time - detail_retention)


def traffic_by_tier(workspace: Workspace) -> DataFrame:
    """Return row counts and byte totals per date, antenna and app for the detail and daily rollup tiers."""
    grouped = workspace.history.read().groupBy(
        utc_date(hour_start_from_partitions()).alias("usage_date"), "antenna_id", "app"
    )
    detail_totals = grouped.agg(
        count("*").alias("row_count"), F.sum("bytes").alias("total_bytes")
    )
    daily_totals = (
        daily_network_table(workspace)
        .read()
        .withColumn("usage_date", make_date(*_DAY_PARTITION_COLUMNS))
    )
    return detail_totals.select(lit("detail").alias("tier"), "*").union(
        daily_totals.select(lit("daily"), *detail_totals.columns)
    )


def _workspace_with_history(tables: Tables) -> Workspace:
    workspace = Workspace.fresh(tables, "usage_archive")
    workspace.history.append(tables.usage_archive)
    return workspace


def archive_late_merge(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Merge the stored events into a history table seeded from the archive, and return its contents."""
    tables = Tables(spark, data_dir)
    history = _workspace_with_history(tables).history
    for _ in range(runs):
        merge_new_events(
            history, tables.usage_archive, to_archive_rows(tables.usage_events)
        )
    return history.read()


def archive_retention_rollup(
    spark: SparkSession,
    data_dir: str,
    keep_from: date = date(2024, 2, 26),
    runs: int = 2,
) -> DataFrame:
    """Apply retention to a history table seeded from the archive, and return the resulting daily totals."""
    workspace = _workspace_with_history(Tables(spark, data_dir))
    daily_table = daily_totals_table(workspace)
    for _ in range(runs):
        apply_retention(workspace.history, daily_table, keep_from)
    return daily_table.read().select(
        make_date(*_DAY_PARTITION_COLUMNS).alias("usage_date"),
        "dimension",
        "id",
        "row_count",
        "total_bytes",
    )


def archive_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from a history table seeded from the archive, and return the remaining rows."""
    tables = Tables(spark, data_dir)
    history = _workspace_with_history(tables).history
    erase_accounts(history, get_closed_accounts(tables.user_updates))
    return history.read()


def archive_upkeep_job(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = MAINTENANCE_RUN_TIMES
) -> DataFrame:
    """Run weekly maintenance on a history table seeded from the archive, and summarise both storage tiers."""
    tables = Tables(spark, data_dir)
    workspace = _workspace_with_history(tables)
    for run_time in runs:
        run_maintenance(workspace, tables.usage_events, tables.user_updates, run_time)
    return traffic_by_tier(workspace)
