"""Storage locations and streaming settings for one deployment of the jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cellmeter.functions.clock import calendar_of, hours_since_epoch
from cellmeter.serving.parquet import ParquetStore
from cellmeter.serving.store import ServingStore
from cellmeter.session import new_temp_path
from cellmeter.sources.files import Folder
from cellmeter.sources.partitioned import PartitionedTable
from cellmeter.sources.tables import Tables

ARCHIVE_FOLDER = "archive"


@dataclass(frozen=True)
class Workspace:
    """A directory on shared storage for archives and checkpoints, and a store for the serving tables.

    ``trigger`` holds the arguments to ``DataStreamWriter.trigger``; if empty, a query starts a
    micro-batch as soon as data is available. ``input_bytes`` is the input size when reading a stored
    table, and is used to choose the number of write tasks.
    """

    spark: SparkSession
    folder: str
    store: ServingStore
    trigger: Mapping[str, str | bool] = field(default_factory=dict)
    input_bytes: int | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, store: ServingStore | None = None
    ) -> Self:
        """Return the workspace rooted at ``folder``. The store defaults to Parquet tables under that directory."""
        return cls(spark, folder, store or ParquetStore(spark, f"{folder}/serving"))

    @classmethod
    def fresh(cls, tables: Tables, input_table: str) -> Self:
        """Create an empty workspace in the cluster's shared directory, sized for a run over ``input_table``."""
        input_bytes = Folder(tables.spark, tables.path(input_table)).size()
        return replace(
            cls.at(tables.spark, new_temp_path(tables.spark)), input_bytes=input_bytes
        )

    def draining(self) -> Self:
        """Return a copy of this workspace whose queries process all available data and then stop."""
        return replace(self, trigger={"availableNow": True})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @property
    def archive(self) -> PartitionedTable:
        """The event archive. The streaming job appends to it and must be its only writer."""
        return PartitionedTable(
            self.spark, self.path(ARCHIVE_FOLDER), expected_bytes=self.input_bytes
        )

    def archived_hour(self, timestamp: datetime) -> DataFrame:
        """Read the archive partition for the UTC hour containing ``timestamp``, without listing other partitions."""
        return self.archive.read([calendar_of(hours_since_epoch(timestamp))])

    @property
    def history(self) -> PartitionedTable:
        """The long-term copy of the archive, maintained by batch jobs."""
        return PartitionedTable(
            self.spark,
            self.path("historical"),
            expected_bytes=self.input_bytes,
            cluster_by=("antenna_id", "id", "app"),
        )
