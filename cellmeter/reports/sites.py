"""Reports that use antenna positions and capacities to detect cloned accounts and find offload targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from cellmeter.functions.clock import HOUR, to_micros, micros_between
from cellmeter.functions.geography import (
    distance_km,
    grid_cell,
    position,
    neighbouring_cells,
)
from cellmeter.operators.events import with_hour_start, filter_not_null
from cellmeter.operators.joins import join_lookup
from cellmeter.operators.movement import find_moves
from cellmeter.session import materialize
from cellmeter.sources.tables import Tables

MIN_JOURNEY_KM = 50.0
MAX_SPEED_KMH = 900.0
RELIEF_RADIUS_KM = 3.0

_ANTENNA_HOUR_KEY = ["antenna_id", "hour_start"]


def _get_site_positions(sites: DataFrame) -> DataFrame:
    return filter_not_null(
        sites.select("antenna_id", "capacity_bytes", position().alias("place")), "place"
    )


def detect_impossible_travel(
    events: DataFrame,
    sites: DataFrame,
    min_km: float = MIN_JOURNEY_KM,
    max_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Return moves longer than ``min_km`` with an implied speed above ``max_kmh``.

    Events at antennas without a valid position are skipped, so the surrounding events become consecutive.
    """
    positions = materialize(_get_site_positions(sites).drop("capacity_bytes"))
    moves = find_moves(
        join_lookup(events, positions.select("antenna_id"), ["antenna_id"], "semi")
    )
    for endpoint in ("source", "target"):
        moves = join_lookup(
            moves, positions.toDF(endpoint, f"{endpoint}_place"), [endpoint], "inner"
        )
    max_distance_km = (
        max_kmh * micros_between("left_at", "arrived_at") / to_micros(HOUR)
    )
    return (
        moves.withColumn(
            "distance_km", distance_km(col("source_place"), col("target_place"))
        )
        .filter(col("distance_km") > greatest(max_distance_km, lit(min_km)))
        .selectExpr(
            "id",
            "left_at",
            "source AS from_antenna",
            "arrived_at",
            "target AS to_antenna",
            "distance_km",
        )
    )


def _find_neighbours(
    antennas: DataFrame, candidates: DataFrame, radius_km: float
) -> DataFrame:
    """Pair each antenna with all others within the radius, comparing only the same or adjacent grid cells."""
    cell = grid_cell(col("place"), radius_km + 0.001)
    search_cells = antennas.select(
        "antenna_id", "place", explode(neighbouring_cells(cell)).alias("cell")
    )
    candidates = candidates.select("*", cell).toDF(
        "neighbour", "neighbour_capacity", "neighbour_place", "cell"
    )
    pairs = search_cells.join(candidates, "cell").withColumn(
        "km", distance_km(col("place"), col("neighbour_place"))
    )
    nearby_pairs = pairs.filter(
        (col("antenna_id") != col("neighbour")) & (col("km") <= radius_km)
    )
    return nearby_pairs.select("antenna_id", "neighbour", "neighbour_capacity", "km")


def find_overloads_with_relief(
    archive: DataFrame, sites: DataFrame, radius_km: float = RELIEF_RADIUS_KM
) -> DataFrame:
    """Find each hour in which an antenna exceeded its capacity, and the nearest one with enough spare capacity.

    Load is the sum of positive byte counts. Only antennas with a positive capacity are included. Each
    overload is evaluated independently, so several may share the same relief antenna.
    """
    rated_sites = sites.filter(col("capacity_bytes") > 0)
    traffic = with_hour_start(
        filter_not_null(archive, "antenna_id").filter(col("bytes") > 0)
    )
    loads = materialize(
        traffic.groupBy(*_ANTENNA_HOUR_KEY).agg(F.sum("bytes").alias("load_bytes"))
    )
    excess_bytes = (col("load_bytes") - col("capacity_bytes")).alias("excess_bytes")
    overloads = materialize(
        loads.join(rated_sites, "antenna_id")
        .select(*loads.columns, excess_bytes)
        .filter("excess_bytes > 0")
    )

    neighbours = _find_neighbours(
        _get_site_positions(rated_sites.join(overloads, "antenna_id", "semi")),
        _get_site_positions(rated_sites),
        radius_km,
    )
    has_spare_capacity = col("neighbour_capacity") - zeroifnull(
        "neighbour_load"
    ) >= col("excess_bytes")
    nearest = F.min(when(has_spare_capacity, struct("km", "neighbour")))
    return (
        overloads.join(neighbours, "antenna_id", "left")
        .join(
            loads.toDF("neighbour", "hour_start", "neighbour_load"),
            ["neighbour", "hour_start"],
            "left",
        )
        .groupBy(*overloads.columns)
        .agg(
            count("neighbour").alias("neighbour_count"),
            nearest["neighbour"].alias("relief_antenna"),
            nearest["km"].alias("relief_km"),
        )
    )


def impossible_journeys(
    spark: SparkSession,
    data_dir: str,
    min_km: float = MIN_JOURNEY_KM,
    max_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Report impossible travel in the events from both collectors, as evidence of account cloning."""
    tables = Tables(spark, data_dir)
    return detect_impossible_travel(
        tables.usage_events.unionByName(tables.relay_events),
        tables.antenna_sites,
        min_km,
        max_kmh,
    )


def antenna_overload_relief(
    spark: SparkSession, data_dir: str, radius_km: float = RELIEF_RADIUS_KM
) -> DataFrame:
    """Report hourly antenna overloads, each with the nearest antenna that had spare capacity for the excess."""
    tables = Tables(spark, data_dir)
    return find_overloads_with_relief(
        tables.usage_archive, tables.antenna_sites, radius_km
    )
