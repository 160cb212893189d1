"""Convert raw messages to usage events and archive rows. All functions support streaming and batch DataFrames."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, struct

from cellmeter.functions.clock import (
    DAY,
    as_utc,
    hour_start_from_partitions,
    calendar_parts,
    shift_timestamp,
)
from cellmeter.functions.payload import (
    raw_field_text,
    decode_utf8,
    parse_event_time,
    parse_json_with_sentinel,
    extract_valid_object,
)
from cellmeter.schemas import (
    CALENDAR_COLUMNS,
    EVENT_FIELDS,
    TRAFFIC_FIELDS,
    build_schema,
)

# A larger gap between event time and arrival time is treated as clock skew rather than late data.
MAX_DELAY = 7 * DAY


def with_parsed_json(
    df: DataFrame, output_col: str, json_text: Column, schema: str
) -> DataFrame:
    """Parse JSON into a struct or map column, which is null unless the input is a single complete object."""
    # A generator stops the optimizer from inlining the parse into every downstream filter and projection.
    parsed = df.withColumn(
        output_col, explode(array(parse_json_with_sentinel(json_text, schema)))
    )
    return parsed.withColumn(output_col, extract_valid_object(col(output_col)))


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode the binary ``value``, adding the five event fields and a ``malformed`` flag. One row per message.

    A missing or unparseable field is null and does not affect the others. A payload that is not a single
    complete UTF-8 JSON object is malformed, and all its fields are null.
    """
    json_text = decode_utf8(col("value"))
    event = col("event")
    parsed = with_parsed_json(
        messages,
        "event",
        json_text,
        build_schema(timestamp="string", **TRAFFIC_FIELDS).simpleString(),
    )
    traffic_cols = (
        (
            raw_field_text(event[name], json_text, name)
            if data_type == "string"
            else event[name]
        ).alias(name)
        for name, data_type in TRAFFIC_FIELDS.items()
    )
    fields = struct(
        parse_event_time(event["timestamp"], json_text).alias("timestamp"),
        *traffic_cols
    )
    return parsed.select(
        *messages.columns, inline(array(fields)), event.isNull().alias("malformed")
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def is_within_max_delay() -> Column:
    """Check whether an event's ``timestamp`` is within ``MAX_DELAY`` of ``received_at``."""
    return col("timestamp").between(
        shift_timestamp("received_at", -MAX_DELAY),
        shift_timestamp("received_at", MAX_DELAY),
    )


def to_archive_rows(events: DataFrame, keep_timestamp: bool = False) -> DataFrame:
    """Select the archive fields and UTC year, month, day and hour partition columns (null without a timestamp)."""
    fields = EVENT_FIELDS if keep_timestamp else TRAFFIC_FIELDS
    return events.select(*fields, *calendar_parts("timestamp"))


def filter_to_hour(archive: DataFrame, timestamp: datetime) -> DataFrame:
    """Filter the archive to the UTC hour containing ``timestamp``, pruning all other partitions."""
    for partition_col in CALENDAR_COLUMNS:
        archive = archive.filter(
            col(partition_col) == getattr(as_utc(timestamp), partition_col)
        )
    return archive


def with_hour_start(archive: DataFrame) -> DataFrame:
    """Add ``hour_start`` from the partition columns, dropping rows where they do not form a valid hour."""
    return filter_not_null(
        archive.withColumn("hour_start", hour_start_from_partitions()), "hour_start"
    )
