"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

import posixpath
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellmeter.schemas import (
    ANTENNA_SITE_SCHEMA,
    ARCHIVE_SCHEMA,
    MESSAGE_SCHEMA,
    RECEIVED_EVENT_SCHEMA,
    USER_SCHEMA,
    USER_UPDATE_SCHEMA,
)

SCHEMAS = {
    "device_messages": MESSAGE_SCHEMA,
    "usage_events": RECEIVED_EVENT_SCHEMA,
    "usage_archive": ARCHIVE_SCHEMA,
    "user_metadata": USER_SCHEMA,
    "user_updates": USER_UPDATE_SCHEMA,
    "relay_events": RECEIVED_EVENT_SCHEMA,
    "antenna_sites": ANTENNA_SITE_SCHEMA,
}


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a single Parquet file, or a directory including any files added later."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    parent_dir, name = posixpath.split(path.rstrip("/"))
    return spark.readStream.schema(schema).parquet(
        posixpath.join(parent_dir, f"{{{name}}}")
    )


@dataclass
class Tables:
    """Lazily loads the tables in a data directory. A table may be a single file or a directory of files."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Stream the table without copying it, reading all existing data in a single micro-batch."""
        return stream_parquet(self.spark, self.path(name), SCHEMAS[name])

    @cached_property
    def device_messages(self) -> DataFrame:
        """Raw topic messages, as received by the broker."""
        return self.read("device_messages")

    @cached_property
    def usage_events(self) -> DataFrame:
        """Decoded events with their arrival times."""
        return self.read("usage_events")

    @cached_property
    def usage_archive(self) -> DataFrame:
        """Historical events, with calendar hour columns instead of a timestamp."""
        return self.read("usage_archive")

    @cached_property
    def user_metadata(self) -> DataFrame:
        """The initial snapshot of the user dimension. It has no primary key, and quotas are in bytes per hour."""
        return self.read("user_metadata")

    @cached_property
    def user_updates(self) -> DataFrame:
        """The change feed of the user dimension."""
        return self.read("user_updates")

    @cached_property
    def relay_events(self) -> DataFrame:
        """Additional decoded events from a second collector."""
        return self.read("relay_events")

    @cached_property
    def antenna_sites(self) -> DataFrame:
        """The antenna inventory: one row per antenna, with its location and its capacity in bytes per hour."""
        return self.read("antenna_sites")
