"""Serving tables as Parquet directories on shared storage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, desc, lit, pmod, split_part
from pyspark.sql.types import StructType

from cellmeter.functions.clock import calendar_of, calendar_parts
from cellmeter.operators.joins import join_null_safe
from cellmeter.schemas import CALENDAR_COLUMNS, build_schema
from cellmeter.serving.store import Hours, ServingStore, build_changeset, in_hours
from cellmeter.serving.tables import ServingTable
from cellmeter.session import materialize
from cellmeter.sources.files import Folder, new_run_scoped_name
from cellmeter.sources.partitioned import (
    Partition,
    PartitionedTable,
    partition_of,
    collect_partitions,
)

# Upserts trigger compaction only once the change log reaches this fraction of the base table's size.
_COMPACTION_THRESHOLD = 0.25


class _ChangeLog:
    """Upserts not yet compacted into the base files: one directory each, listed oldest first in a manifest."""

    def __init__(self, table: ServingTable, files: PartitionedTable):
        self._table = table
        self._spark = files.spark
        self._folder = files.bookkeeping("changes")
        self._note = files.note("pending")
        self.pending: list[str] = self._note.read() or []

    def latest(self) -> DataFrame:
        """Return the rows from the latest upsert of each key. Rows with ``stays`` = 0 are tombstones."""
        schema = StructType([*self._table.schema]).add("stays", "integer")
        changes_df = self._spark.read.schema(schema).parquet(
            *map(self._path, self.pending)
        )
        log_position = array_position(
            lit(self.pending), split_part("_metadata.file_path", lit("/"), lit(-2))
        )
        rank = F.rank().over(Window.partitionBy(*self._table.key).orderBy(desc("age")))
        return (
            changes_df.withColumn("age", log_position)
            .withColumn("rank", rank)
            .filter("rank = 1")
            .select(*schema.names)
        )

    def size(self) -> int:
        return sum(
            Folder(self._spark, self._path(name)).size() for name in self.pending
        )

    def add(self, changes_df: DataFrame, replacing_all: bool = False) -> None:
        name = new_run_scoped_name()
        changes_df.hint("rebalance").write.parquet(self._path(name))
        self.keep_only([name] if replacing_all else [*self.pending, name])

    def keep_only(self, names: list[str]) -> None:
        self._note.write(names)
        obsolete_dirs = (
            Folder(self._spark, self._path(name))
            for name in set(self.pending).difference(names)
        )
        for directory in filter(Folder.is_from_this_run, obsolete_dirs):
            directory.discard()
        self.pending = names

    def spent(self) -> list[str]:
        return [
            self._path(name)
            for name in Folder(self._spark, self._folder).find("*")
            if name not in self.pending
        ]

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}"


@dataclass(frozen=True)
class ParquetStore(ServingStore):
    """Merge-on-read serving store that keeps each table as partitioned base files plus a change log.

    The cost of an upsert therefore depends only on its own rows. After ``max_pending`` upserts, the changesets
    are merged into one or, if they are large enough, compacted into the affected partitions.

    Tables with a time column are partitioned by calendar period. Others are hash-partitioned by key into
    ``key_shards`` partitions; that number must not change for the lifetime of the store.
    """

    spark: SparkSession
    folder: str
    key_shards: int = 16
    max_pending: int = 16

    def create(self, table: ServingTable) -> None:
        self._files(table).create()

    def read(self, table: ServingTable, hours: Hours | None = None) -> DataFrame:
        def filter_by_hours(df: DataFrame) -> DataFrame:
            return (
                df if hours is None else df.filter(in_hours(table.time_column, hours))
            )

        files = self._files(table)
        base_df = filter_by_hours(
            files.read(None if hours is None else _hours_to_partitions(table, hours))
        ).select(*table.schema.names)
        change_log = _ChangeLog(table, files)
        return (
            _apply_changes(base_df, filter_by_hours(change_log.latest()), table)
            if change_log.pending
            else base_df
        )

    def is_empty(self, table: ServingTable) -> bool:
        files = self._files(table)
        return (
            self.read(table).isEmpty()
            if _ChangeLog(table, files).pending
            else files.is_empty()
        )

    def unused_hours(self, table: ServingTable, hours: Hours) -> set[int | None]:
        files = self._files(table)
        if _ChangeLog(table, files).pending:
            return set()
        existing_partitions = set(
            map(partition_of, files.files(_hours_to_partitions(table, hours)))
        )
        return {
            hour
            for hour in hours
            if existing_partitions.isdisjoint(_hours_to_partitions(table, [hour]))
        }

    def append(self, table: ServingTable, df: DataFrame) -> None:
        self._files(table).append(
            self._with_folder(table, self._after_compaction(table, df))
        )

    def upsert(
        self, table: ServingTable, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        files = self._files(table)
        change_log = _ChangeLog(table, files)
        if not change_log.pending and files.is_empty():
            files.append(self._with_folder(table, df.select(*table.schema.names)))
            return
        change_log.add(build_changeset(table, df, deleted))
        if len(change_log.pending) >= self.max_pending:
            if (
                change_log.size()
                >= _COMPACTION_THRESHOLD * Folder(self.spark, files.path).size()
            ):
                self.compact(table)
            else:
                change_log.add(change_log.latest(), replacing_all=True)

    def compact(self, table: ServingTable) -> None:
        """Merge pending changes into the base files. If interrupted, the changes are still applied on read."""
        files = self._files(table)
        change_log = _ChangeLog(table, files)
        if change_log.pending:
            changes_df = materialize(self._with_folder(table, change_log.latest()))
            has_upserts = {
                row[:-1]: row[-1]
                for row in changes_df.groupBy(*files.partition_by)
                .agg(F.max("stays"))
                .collect()
            }
            _overwrite_partitions(
                files,
                _apply_changes(files.read(has_upserts), changes_df, table),
                {partition for partition in has_upserts if not has_upserts[partition]},
            )
            change_log.keep_only([])

    def left_to_owner(self, table: ServingTable) -> list[str]:
        """List files and directories created by earlier runs that the table no longer references."""
        files = self._files(table)
        return files.left_to_owner() + _ChangeLog(table, files).spent()

    def replace_hours(self, table: ServingTable, df: DataFrame, hours: Hours) -> None:
        files = self._files(table)
        df = self._after_compaction(table, df)
        existing_partitions = set(
            map(partition_of, files.files(_hours_to_partitions(table, hours)))
        )
        output_df = self._with_folder(table, df.select(*table.schema.names))
        if existing_partitions and table.period != "hour":
            output_df = output_df.unionByName(
                files.read(existing_partitions).filter(
                    ~in_hours(table.time_column, hours)
                )
            )
        _overwrite_partitions(files, output_df, existing_partitions)

    def _after_compaction(self, table: ServingTable, df: DataFrame) -> DataFrame:
        """Compact so older changes can't mask ``df``, materializing it first as it may read from the same table."""
        if _ChangeLog(table, self._files(table)).pending:
            df = materialize(df)
            self.compact(table)
        return df

    def _files(self, table: ServingTable) -> PartitionedTable:
        partition_columns = _get_partition_columns(table)
        schema = StructType(
            [
                *table.schema,
                *build_schema(**dict.fromkeys(partition_columns, "integer")),
            ]
        )
        return PartitionedTable(
            self.spark,
            f"{self.folder}/{table.name}",
            schema,
            partition_columns,
            table.time_column,
        )

    def _with_folder(self, table: ServingTable, df: DataFrame) -> DataFrame:
        if table.time_column:
            return df.select(
                "*",
                *calendar_parts(table.time_column)[
                    : len(_get_partition_columns(table))
                ],
            )
        return df.withColumn("shard", pmod(F.hash(*table.key), lit(self.key_shards)))


def _apply_changes(
    base_df: DataFrame, changes_df: DataFrame, table: ServingTable
) -> DataFrame:
    unchanged_df = join_null_safe(
        base_df, changes_df.select(*table.key), table.key, "anti"
    )
    return unchanged_df.unionByName(changes_df.filter("stays = 1").drop("stays"))


def _get_partition_columns(table: ServingTable) -> tuple[str, ...]:
    return (
        CALENDAR_COLUMNS[: CALENDAR_COLUMNS.index(table.period) + 1]
        if table.time_column
        else ("shard",)
    )


def _hours_to_partitions(table: ServingTable, hours: Hours) -> set[Partition]:
    depth = len(_get_partition_columns(table))
    return {
        (None,) * depth if hour is None else calendar_of(hour)[:depth] for hour in hours
    }


def _overwrite_partitions(
    files: PartitionedTable, df: DataFrame, drop_candidates: set[Partition]
) -> None:
    """Overwrite the partitions present in ``df`` and drop any ``drop_candidates`` for which it has no rows."""
    if drop_candidates:
        df = materialize(df)
        drop_candidates = drop_candidates - set(
            collect_partitions(df, files.partition_by)
        )
    files.replace_partitions(df)
    files.drop_partitions(drop_candidates)
