"""Validate messages against the event schema (all five fields required) and quarantine invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from cellmeter.operators.events import decode_events
from cellmeter.schemas import EVENT_FIELDS
from cellmeter.session import new_temp_path
from cellmeter.sources.tables import Tables


def get_rejection_reason() -> Column:
    """Return a decoded message's first validation error, or null. Unusual values such as negative bytes are valid."""
    missing_fields = (when(col(name).isNull(), f"bad_{name}") for name in EVENT_FIELDS)
    return coalesce(when(col("malformed"), "malformed"), *missing_fields)


def split_valid_and_quarantined(
    messages: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid events and quarantined messages to a new directory, then read back and return both.

    They are two partitions of a single write, so each message is decoded once and lands in exactly
    one of them. Only quarantined rows retain the raw ``value``.
    """
    validated = (
        decode_events(messages)
        .withColumn("reason", get_rejection_reason())
        .drop("malformed")
    )
    is_rejected = col("reason").isNotNull()
    classified = validated.withColumns(
        {
            "value": when(is_rejected, col("value")),
            "outcome": when(is_rejected, "quarantine").otherwise("valid"),
        }
    )
    classified.write.partitionBy("outcome").parquet(path)

    stored = messages.sparkSession.read.schema(classified.schema).parquet(path)
    valid = stored.filter(col("outcome") == "valid").drop("value", "reason", "outcome")
    quarantined = stored.filter(col("outcome") == "quarantine").select(
        *messages.columns, "reason"
    )
    return valid, quarantined


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored messages and return the partition, offset and reason for each rejected one."""
    _, quarantined = split_valid_and_quarantined(
        Tables(spark, data_dir).device_messages, new_temp_path(spark)
    )
    return quarantined.select("partition_id", "msg_offset", "reason")
