"""Reports on the device topic: decoded events, offset gaps and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    map_keys,
    max_by,
    min_by,
    posexplode,
    reverse,
    shiftright,
    size,
)

from cellmeter.functions.clock import utc_date
from cellmeter.functions.payload import (
    decode_utf8,
    json_kind,
    prefix_json_strings,
    strip_string_prefix,
)
from cellmeter.operators.events import decode_events, with_parsed_json
from cellmeter.operators.joins import join_lookup
from cellmeter.operators.ordering import with_neighbours
from cellmeter.schemas import EVENT_FIELDS
from cellmeter.session import materialize
from cellmeter.sources.tables import Tables

_BLOCK_BITS = 10
_REGION_BITS = 18


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between two stored messages in a topic partition.

    Offsets are counted per block. A block without gaps collapses to a single range, so only messages
    in the few blocks with gaps are shuffled.
    """
    block_keys = ["partition_id", "block"]
    messages = messages.withColumn("block", shiftright("msg_offset", _BLOCK_BITS))
    blocks = materialize(
        messages.groupBy(*block_keys).agg(
            F.min("msg_offset").alias("first"),
            min_by("received_at", "msg_offset").alias("first_at"),
            F.max("msg_offset").alias("last"),
            max_by("received_at", "msg_offset").alias("last_at"),
            (F.max("msg_offset") - F.min("msg_offset") >= count("*")).alias("has_hole"),
        )
    )
    range_columns = {
        "first": "msg_offset",
        "first_at": "received_at",
        "last": "msg_offset",
        "last_at": "received_at",
    }
    single_offset_ranges = join_lookup(
        messages, blocks.filter("has_hole").select(*block_keys), block_keys, "semi"
    ).select(
        "partition_id",
        *(col(column).alias(name) for name, column in range_columns.items())
    )
    offset_ranges = single_offset_ranges.unionByName(
        blocks.filter(~col("has_hole")).select(*single_offset_ranges.columns)
    )

    region = shiftright("first", _REGION_BITS)
    adjacent_ranges = with_neighbours(
        offset_ranges, ["partition_id"], ["first"], ["first", "first_at"], [region]
    )
    return adjacent_ranges.filter(col("following.first") - 1 > col("last")).select(
        "partition_id",
        (col("last") + 1).alias("first_missing"),
        (col("following.first") - 1).alias("last_missing"),
        (col("following.first") - 1 - col("last")).alias("missing_count"),
        col("last_at").alias("received_before"),
        col("following.first_at").alias("received_after"),
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count well-formed messages per date, top-level field and JSON type. Duplicate keys use the last value."""
    parsed = with_parsed_json(
        messages,
        "fields",
        prefix_json_strings(decode_utf8(col("value"))),
        "map<string, string>",
    )
    # The parsed map preserves duplicate keys in payload order.
    fields = parsed.withColumn("names_backwards", reverse(map_keys("fields"))).select(
        "received_at",
        "names_backwards",
        posexplode("fields").alias("position", "name", "content"),
    )
    last_position = size("names_backwards") - array_position(
        "names_backwards", col("name")
    )
    return (
        fields.filter(col("position") == last_position)
        .groupBy(
            utc_date("received_at").alias("received_date"),
            strip_string_prefix(col("name")).alias("field_name"),
            json_kind(col("content")).alias("json_kind"),
        )
        .agg(
            count("*").alias("message_count"), F.min("received_at").alias("first_seen")
        )
        .withColumn("in_schema", col("field_name").isin(*EVENT_FIELDS))
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored message into a typed usage event, with nulls for unparseable fields."""
    return decode_events(Tables(spark, data_dir).device_messages).select(
        "partition_id", "msg_offset", *EVENT_FIELDS
    )


def message_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which offsets were lost between the topic and the stored feed, and when."""
    return find_offset_gaps(Tables(spark, data_dir).device_messages)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: new, renamed and retyped fields that the fixed event schema silently ignores."""
    return profile_payload_fields(Tables(spark, data_dir).device_messages)
