"""Kafka source for live device messages. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. ``options``, such as security settings or ``maxOffsetsPerTrigger``, are passed to the reader."""

    servers: str
    name: str = "devices"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, parallelism: int) -> dict[str, str]:
        """Return the Kafka reader options.

        A new job starts from the latest offsets; a restarted job resumes from its checkpoint.
        ``minPartitions`` splits the backlog of a busy topic partition across multiple tasks.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "minPartitions": str(parallelism),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe to the topic and return a streaming DataFrame of device messages."""
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return records_to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )


def records_to_messages(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the stored device message schema so jobs can consume either source."""
    return records_df.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("received_at"),
        "value",
    )
