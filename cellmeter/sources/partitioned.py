"""Parquet tables partitioned by integer columns, such as the hourly archive."""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from cellmeter.functions.clock import HOUR, slot
from cellmeter.schemas import ARCHIVE_SCHEMA, CALENDAR_COLUMNS
from cellmeter.session import overridden
from cellmeter.sources.files import Folder, JsonStateFile, new_run_scoped_name

log = logging.getLogger(__name__)

Partition = tuple[int | None, ...]

# Spark's placeholder for null partition values, and the non-data files created by streaming and batch writers.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_SINK_METADATA_DIR = "_spark_metadata"
_TABLE_METADATA_DIR = "_cellmeter"
_WRITER_FILES = (
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
    _TABLE_METADATA_DIR,
)

# Above this many directories, Spark launches a job to list files in parallel.
_MAX_LISTED_PARTITIONS = 32

_MIN_TASK_BYTES = 2 << 20
_DEFAULT_TASK_BYTES = 64 << 20
# Clustered rows are many times larger in memory than on disk or in a shuffle, and each task sorts its entire input.
_CLUSTERED_TASK_BYTES = 16 << 20


def get_write_settings(
    spark: SparkSession, stored_bytes: int | None = None, task_bytes: int | None = None
) -> dict[str, str]:
    """Return Spark settings that let a small write to many partitions use all cores.

    Opening a file costs more than writing a small one, so small tasks are not coalesced. If there is too
    little data to give each core a normal-sized task, skewed partitions are split at a lower threshold.
    ``task_bytes`` sets an approximate limit on each task's file or shuffle input.
    """
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    if task_bytes is not None:
        settings["spark.sql.files.maxPartitionBytes"] = str(task_bytes)
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(task_bytes)
    if stored_bytes is not None:
        # Shuffle data is roughly twice the size of the same rows in Parquet, or more.
        bytes_per_core = 2 * stored_bytes // spark.sparkContext.defaultParallelism
        if bytes_per_core < (task_bytes or _DEFAULT_TASK_BYTES):
            settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(
                max(bytes_per_core, _MIN_TASK_BYTES)
            )
    return settings


def collect_partitions(
    rows: DataFrame, columns: Sequence[str] = CALENDAR_COLUMNS
) -> list[Partition]:
    """Collect the distinct partition values. The result has one entry per partition, regardless of row count."""
    return [tuple(row) for row in rows.select(*columns).distinct().collect()]


def partition_of(path: str) -> Partition:
    """Parse the partition values from a directory or file path relative to the table root."""
    values = (
        segment.partition("=")[2] for segment in path.split("/") if "=" in segment
    )
    return tuple(
        None if value == _NULL_PARTITION_VALUE else int(value) for value in values
    )


def in_partitions(
    partitions: Collection[Partition], columns: Sequence[str] = CALENDAR_COLUMNS
) -> Column:
    """Build a null-safe filter on the partition columns that Spark can use for partition pruning."""
    return expr(_build_partition_predicate(partitions, columns))


def _build_partition_predicate(
    partitions: Collection[Partition], columns: Sequence[str]
) -> str:
    """Build a SQL predicate nested one level per column. Values with the same sub-predicate share a branch."""
    if not partitions or not columns:
        return "true" if partitions else "false"
    suffixes_by_value = defaultdict(set)
    for value, *suffix in partitions:
        suffixes_by_value[value].add(tuple(suffix))
    branches = defaultdict(set)
    for value, suffix in suffixes_by_value.items():
        branches[_build_partition_predicate(suffix, columns[1:])].add(value)
    return " OR ".join(
        f"{_build_in_predicate(columns[0], values)} AND ({predicate})"
        for predicate, values in sorted(branches.items())
    )


def _build_in_predicate(column: str, values: set[int | None]) -> str:
    in_list = ", ".join(f"{value:d}" for value in sorted(values - {None}))
    return f"(`{column}` IN ({in_list or 'NULL'})" + (
        f" OR `{column}` IS NULL)" if None in values else ")"
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table. Defaults to the archive schema, partitioned by calendar hour.

    Appends and overwrites use Spark's writer, which only commits the output of successful tasks.
    If ``time_column`` is set, each partition's rows are split by hour and written in parallel.
    ``expected_bytes`` is the estimated output size of one write, if known.
    ``cluster_by`` lists columns with repeated values. Rows sharing them are co-located in the shuffle and on disk.
    """

    spark: SparkSession
    path: str
    schema: StructType = ARCHIVE_SCHEMA
    partition_by: tuple[str, ...] = CALENDAR_COLUMNS
    time_column: str | None = None
    expected_bytes: int | None = None
    cluster_by: tuple[str, ...] = ()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        Folder(self.spark, self.path).create()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read all rows, or read only the given partitions without listing every file in the table."""
        reader = self.spark.read.schema(self.schema)
        if partitions is None:
            df = reader.parquet(self.path)
        elif folders := self._folders_around(partitions):
            df = reader.option("basePath", self.path).parquet(*folders)
            df = df.filter(in_partitions(partitions, self.partition_by))
        else:
            df = reader.parquet()
        tombstoned_files = self._retired()
        return df.filter(~self._in_files(tombstoned_files)) if tombstoned_files else df

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read only the given data files, identified by their paths relative to the table root."""
        return self.read(set(map(partition_of, files))).filter(self._in_files(files))

    def files(self, partitions: Collection[Partition]) -> list[str]:
        """List the active data files in the given partitions, as paths relative to the table root."""
        return sorted(self._stored_files(set(partitions)).difference(self._retired()))

    def partitions(self) -> set[Partition]:
        """Return the partitions that have a directory in storage."""
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        return set(map(partition_of, Folder(self.spark, self.path).find(pattern)))

    def is_empty(self) -> bool:
        """Return whether the table has no rows. Relies on Spark not writing files for empty partitions."""
        return (
            self.read().isEmpty()
            if self._retired()
            else not Folder(self.spark, self.path).has_data_file()
        )

    def bookkeeping(self, name: str) -> str:
        """Return a path in the metadata directory, which is copied with the table but ignored by readers."""
        return f"{self.path}/{_TABLE_METADATA_DIR}/{name}"

    def note(self, name: str) -> JsonStateFile:
        return JsonStateFile(self.spark, self.bookkeeping(name))

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._write(rows, "append")

    def appended_through(self, progress_file: JsonStateFile) -> int | None:
        """Return the last position ``append_once`` committed to this file, first completing any interrupted append."""
        last_commit = progress_file.read()
        if last_commit is None:
            return None
        staging_dir = Folder(self.spark, self.bookkeeping(last_commit["staged"]))
        staging_dir.move_data_into(self.path)
        if staging_dir.is_from_this_run():
            staging_dir.discard()
        return last_commit["position"]

    def append_once(
        self, rows: DataFrame, position: int, progress_file: JsonStateFile
    ) -> None:
        """Idempotently append a source's rows up to ``position``, skipping positions that are already committed.

        Rows are staged, committed to ``progress_file`` and only then moved into the table. Every file in a
        partition is therefore committed, so readers do not need a transaction log.
        """
        committed_position = self.appended_through(progress_file)
        if committed_position is None or committed_position < position:
            self._require_own_layout()
            staging_path = f"staged/{new_run_scoped_name()}"
            replace(self, path=self.bookkeeping(staging_path)).append(rows)
            progress_file.write({"position": position, "staged": staging_path})
            self.appended_through(progress_file)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._require_own_layout()
        self._write(rows, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        The rows may be derived from this table, since partitions are swapped in after all rows are written.
        Rows read from its files without a shuffle are already grouped by partition, so ``gather`` can be False.
        """
        self._require_own_layout()
        self._write(rows, "overwrite", gather, partitionOverwriteMode="dynamic")

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop entire partitions, with the same deletion rules as ``drop_files``."""
        if partitions:
            self.drop_files(self.files(partitions))

    def drop_files(self, files: Collection[str]) -> None:
        """Drop files from the table. They are physically deleted only if this run created the table.

        Otherwise they are tombstoned in the ``retired`` list, excluded from reads and reported by ``left_to_owner``.
        """
        if Folder(self.spark, self.path).is_from_this_run():
            for file in files:
                Folder(self.spark, f"{self.path}/{file}").discard()
        elif files:
            self.note("retired").write(sorted({*self._retired_and_stored(), *files}))
            log.warning(
                "%d files of %s are retired, and left for its owner to remove",
                len(files),
                self.path,
            )

    def left_to_owner(self) -> list[str]:
        """List the tombstoned files still in storage. Other tools can read them until they are deleted."""
        return [f"{self.path}/{file}" for file in sorted(self._retired_and_stored())]

    def _retired(self) -> list[str]:
        return self.note("retired").read() or []

    def _retired_and_stored(self) -> set[str]:
        tombstoned_files = self._retired()
        return self._stored_files(
            set(map(partition_of, tombstoned_files))
        ).intersection(tombstoned_files)

    def _stored_files(self, partitions: set[Partition]) -> set[str]:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        folders = self._folders_around(partitions)
        file_uris = reader.parquet(*folders).inputFiles() if folders else []
        files = (
            "/".join(uri.split("/")[-len(self.partition_by) - 1 :]) for uri in file_uris
        )
        return {file for file in files if partition_of(file) in partitions}

    def _in_files(self, files: Collection[str]) -> Column:
        """Build a file path filter. Spark applies it during file listing, so no other files are opened."""
        return substring_index(
            "_metadata.file_path", "/", -len(self.partition_by) - 1
        ).isin(*files)

    def _folder_of(self, prefix: Partition) -> str:
        """Return the directory for the given values of the leading partition columns."""
        values = (
            _NULL_PARTITION_VALUE if value is None else f"{value:d}" for value in prefix
        )
        return "/".join(
            [self.path, *map("=".join, zip(self.partition_by, values, strict=False))]
        )

    def _folders_around(self, partitions: Collection[Partition]) -> list[str]:
        """Return the deepest directories that cover the partitions within the listing limit.

        For a streaming file sink, return the table root, since it must be read through its metadata log.
        """
        if Folder(self.spark, f"{self.path}/{_SINK_METADATA_DIR}").exists():
            return [self.path]
        prefixes = set(partitions)
        while len(prefixes) > _MAX_LISTED_PARTITIONS:
            prefixes = {prefix[:-1] for prefix in prefixes}
        return [
            path
            for path in map(self._folder_of, prefixes)
            if Folder(self.spark, path).exists()
        ]

    def _write(
        self, rows: DataFrame, mode: str, gather: bool = True, **options: str
    ) -> None:
        rows = rows.select(*self.schema.names)
        task_bytes = None
        if self.cluster_by:
            task_bytes, options["compression"] = _CLUSTERED_TASK_BYTES, "zstd"
        output_df = self._gathered(rows) if gather else rows
        with overridden(
            rows.sparkSession,
            get_write_settings(self.spark, self.expected_bytes, task_bytes),
        ):
            output_df.write.partitionBy(*self.partition_by).mode(mode).options(
                **options
            ).parquet(self.path)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        if self.cluster_by:
            rows = _cluster_within_partitions(rows, self.partition_by, self.cluster_by)
        if self.time_column:
            return by_folder(
                rows.withColumn("lot", slot(self.time_column, HOUR)), ["lot"]
            ).drop("lot")
        return by_folder(rows, self.partition_by)

    def _require_own_layout(self) -> None:
        """Validate the directory layout so that a mistyped path cannot destroy unrelated files."""
        entries = Folder(self.spark, self.path).find("*")
        if _SINK_METADATA_DIR in entries:
            raise ValueError(
                f"{self.path} belongs to a streaming file sink; copy it to a table of its own first"
            )
        unexpected = [
            entry
            for entry in entries
            if not entry.startswith((f"{self.partition_by[0]}=", *_WRITER_FILES))
        ]
        if unexpected:
            raise ValueError(
                f"{self.path} is not a table divided by {self.partition_by[0]}: it holds {unexpected[0]}"
            )


def _cluster_within_partitions(
    rows: DataFrame, partition_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Cluster each task's rows by table partition and ``columns`` to improve compression.

    The sort key packs the column hashes into one long, which sorts faster than strings. Collisions only cost space.
    """
    bits_per_hash = 63 // (len(columns) + 1)
    sort_key = lit(0).cast("long")
    for column_hash in (xxhash64(*partition_columns), *map(xxhash64, columns)):
        sort_key = shiftleft(sort_key, bits_per_hash) + shiftrightunsigned(
            column_hash, 64 - bits_per_hash
        )
    # The inline() generator stops the optimizer from eliminating a sort that is followed by a shuffle.
    return rows.sortWithinPartitions(sort_key).select(inline(array(struct("*"))))


def by_folder(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by ``columns`` to write few files per partition. Spark splits large partitions across tasks."""
    return rows.hint("rebalance", *columns)
