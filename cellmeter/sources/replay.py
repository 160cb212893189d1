"""Replay stored rows to a streaming job in arrival order.

Which rows a job drops as late depends on micro-batch boundaries, so a replay publishes rows in
numbered batches, called deliveries, and waits for the job to process each before publishing the next.
"""

from collections import deque
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.clock import DAY, timestamp_literal, slot
from cellmeter.functions.numbers import floor_div
from cellmeter.sources.files import Folder


def split_by_date() -> Column:
    """Assign one delivery ID per UTC date of ``received_at``."""
    return slot("received_at", DAY)


def split_at(cutoff: datetime) -> Column:
    """Assign rows received before ``cutoff`` to delivery 0 and the rest to delivery 1."""
    return (col("received_at") >= timestamp_literal(cutoff)).cast("int")


def split_into_equal_intervals(df: DataFrame, num_intervals: int) -> Column:
    """Assign delivery IDs by splitting the ``received_at`` range into ``num_intervals`` equal intervals."""
    received_micros = unix_micros("received_at")
    min_micros, max_micros = df.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if min_micros is None:
        return lit(0)
    return floor_div(
        received_micros - min_micros, (max_micros - min_micros) // num_intervals + 1
    )


class Replay:
    """Stages all deliveries in one parallel write, then publishes them one by one to the stream's input directory.

    A delivery is a directory with any number of files. It is published by a rename, which is atomic
    on any file system suitable for streaming checkpoints.
    """

    def __init__(self, df: DataFrame, delivery_id: Column, base_dir: str):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._staged = f"{base_dir}/staged"
        self._inbox = f"{base_dir}/inbox"
        df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
            self._staged
        )
        Folder(self._spark, self._inbox).create()
        partition_dirs = Folder(self._spark, self._staged).find("delivery=*")
        self._waiting = deque(
            sorted(int(name.partition("=")[2]) for name in partition_dirs)
        )

    def stream(self) -> DataFrame:
        """Read the published rows as a stream."""
        return (
            self._spark.readStream.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._inbox)
        )

    def published(self) -> DataFrame:
        """Read the rows published so far as a batch DataFrame."""
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._inbox)
        )

    def feed(
        self, queries: Sequence[StreamingQuery], through: int | None = None
    ) -> None:
        """Wait for the queries to catch up, then publish pending deliveries up to and including ID ``through``."""
        self._catch_up(queries)
        while self._waiting and (through is None or self._waiting[0] <= through):
            delivery_id = self._waiting.popleft()
            Folder(self._spark, f"{self._staged}/delivery={delivery_id}").rename(
                f"{self._inbox}/{delivery_id}"
            )
            self._catch_up(queries)

    @staticmethod
    def _catch_up(queries: Sequence[StreamingQuery]) -> None:
        for query in queries:
            query.processAllAvailable()
