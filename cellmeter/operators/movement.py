"""Detect user movement between antennas. Each user's events are ordered by timestamp, then antenna."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from cellmeter.functions.clock import MINUTE, to_micros, micros_between
from cellmeter.operators.events import filter_not_null
from cellmeter.operators.joins import find_hot_keys, split_by_hot_keys
from cellmeter.operators.ordering import time_blocks, with_neighbours

MAX_HANDOVER_GAP = 10 * MINUTE

_LOCATION_COLUMNS = ["timestamp", "antenna_id"]


def filter_located_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null user id, antenna and timestamp."""
    return filter_not_null(events, "id", *_LOCATION_COLUMNS)


def find_moves(events: DataFrame) -> DataFrame:
    """Return ``id, left_at, source, arrived_at, target`` for each pair of consecutive events at different antennas.

    ``back_at`` is the timestamp of the immediately following event if it is at the source antenna.

    Most users' events are sorted in a single window. To handle skew, events of hot-key users are
    deduplicated by timestamp and antenna, then sorted in short time blocks. If a move's arrival event
    had duplicates, its next event is one of those duplicates, so ``back_at`` is null.
    """
    located_events = filter_located_events(events).select("id", *_LOCATION_COLUMNS)
    hot_events, other_events = split_by_hot_keys(
        located_events, ["id"], find_hot_keys(events, ["id"])
    )
    deduplicated = hot_events.groupBy(*located_events.columns).agg(
        (count("*") > 1).alias("repeated")
    )
    sequenced_events = with_neighbours(
        deduplicated,
        ["id"],
        _LOCATION_COLUMNS,
        _LOCATION_COLUMNS,
        time_blocks("timestamp"),
    ).unionByName(
        with_neighbours(
            other_events, ["id"], _LOCATION_COLUMNS, _LOCATION_COLUMNS
        ).withColumn("repeated", lit(False))
    )
    source = col("previous.antenna_id")
    returns_to_source = ~col("repeated") & (source == col("following.antenna_id"))
    return sequenced_events.filter(source != col("antenna_id")).select(
        "id",
        col("previous.timestamp").alias("left_at"),
        source.alias("source"),
        col("timestamp").alias("arrived_at"),
        col("antenna_id").alias("target"),
        when(returns_to_source, col("following.timestamp")).alias("back_at"),
    )


def find_handovers(events: DataFrame) -> DataFrame:
    """Return moves within ``MAX_HANDOVER_GAP``, flagged ``bounced`` if the user moved straight back within that limit."""
    max_gap_micros = to_micros(MAX_HANDOVER_GAP)
    bounced = coalesce(
        micros_between("arrived_at", "back_at") <= max_gap_micros, lit(False)
    )
    return (
        find_moves(events)
        .filter(micros_between("left_at", "arrived_at") <= max_gap_micros)
        .withColumn("bounced", bounced)
    )
