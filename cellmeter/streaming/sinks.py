"""Exactly-once streaming sinks for files and serving tables.

A query is identified by its name within a workspace, and restarting it resumes from its checkpoint.
If it fails after writing a batch but before committing it, that batch is replayed, so every sink
here is idempotent.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellmeter.serving.store import ServingStore
from cellmeter.serving.tables import ServingTable
from cellmeter.session import SHUFFLE_PARTITIONS_KEY, overridden
from cellmeter.sources.files import JsonStateFile
from cellmeter.sources.partitioned import (
    PartitionedTable,
    by_folder,
    get_write_settings,
)
from cellmeter.workspace import Workspace

Settings = Mapping[str, str]

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class IdempotentAppender:
    """Appends micro-batches idempotently for a single run of a streaming query.

    Only the first batch of a run can be a replay, so only that batch is deduplicated against existing rows.
    """

    def __init__(self, store: ServingStore, table: ServingTable):
        store.create(table)
        self._store = store
        self._table = table
        self._may_be_repeat = True

    def write(self, batch_df: DataFrame) -> None:
        if self._may_be_repeat:
            self._store.append_missing(self._table, batch_df)
        else:
            self._store.append(self._table, batch_df)
        self._may_be_repeat = False


def start_append_sink(
    df: DataFrame,
    table: ServingTable,
    workspace: Workspace,
    name: str,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Start a query that appends each finalized row to a serving table exactly once."""
    sink = IdempotentAppender(workspace.store, table)
    return start_foreach_batch(
        df,
        "append",
        lambda batch_df, _: sink.write(batch_df),
        workspace,
        name,
        settings,
    )


def start_upsert_sink(
    df: DataFrame, table: ServingTable, workspace: Workspace, name: str
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a streaming aggregation into a serving table."""
    workspace.store.create(table)
    return start_foreach_batch(
        df,
        "update",
        lambda batch_df, _: workspace.store.upsert(table, batch_df),
        workspace,
        name,
    )


def start_partitioned_table_sink(
    df: DataFrame, table: PartitionedTable, workspace: Workspace, name: str
) -> StreamingQuery:
    """Append a stateless stream to a table whose partitions can be read independently."""
    progress_file = JsonStateFile(
        workspace.spark, f"{get_checkpoint_location(workspace, name)}/appended"
    )
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.append_once(batch_df, batch_id, progress_file)
    )
    table.create()
    return _start_query(writer, workspace, name, {})


def start_file_sink(
    df: DataFrame, workspace: Workspace, name: str, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stateless stream to the Parquet directory ``name`` in the workspace."""
    partitioned_df = by_folder(df, partition_by)
    writer = (
        partitioned_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", workspace.path(name))
    )
    return _start_query(writer, workspace, name, {})


def start_foreach_batch(
    df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    workspace: Workspace,
    name: str,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``, which must be idempotent.

    Spark runs stateful queries with a fixed partition count. The batch is already planned when the
    callback runs, so adaptive query execution (AQE) is re-enabled there to split skewed joins and size files.
    """
    batch_settings = {
        "spark.sql.adaptive.enabled": "true",
        SHUFFLE_PARTITIONS_KEY: workspace.spark.conf.get(SHUFFLE_PARTITIONS_KEY),
    }

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with overridden(batch_df.sparkSession, batch_settings):
            process_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch_with_aqe)
    return _start_query(
        writer,
        workspace,
        name,
        {**_get_state_store_settings(workspace), **(settings or {})},
    )


def get_checkpoint_location(workspace: Workspace, name: str) -> str:
    """Return the checkpoint directory for the named query."""
    return workspace.path(f"checkpoints/{name}")


def _get_state_store_settings(workspace: Workspace) -> Settings:
    """Return the state store settings, preferring values already set on the session.

    State grows with the number of users, so it is stored off-heap by default. It uses the session's shuffle
    partition count. Each partition costs a commit per batch, so local mode defaults to one per core.
    """
    spark = workspace.spark
    is_local = spark.sparkContext.master.startswith("local")
    partition_settings = (
        {SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
        if is_local
        else {}
    )
    return {
        key: spark.conf.get(key, default)
        for key, default in (_ROCKSDB_STATE_SETTINGS | partition_settings).items()
    }


def _start_query(
    writer: DataStreamWriter, workspace: Workspace, name: str, settings: Settings
) -> StreamingQuery:
    """Start a query. It copies the session config at startup, so ``settings`` apply only to this query."""
    if workspace.trigger:
        writer = writer.trigger(**workspace.trigger)
    with overridden(
        workspace.spark,
        {**get_write_settings(workspace.spark, workspace.input_bytes), **settings},
    ):
        return writer.option(
            "checkpointLocation", get_checkpoint_location(workspace, name)
        ).start()
