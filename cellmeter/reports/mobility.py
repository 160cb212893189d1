"""Reports on user movement between antennas and the resulting handover graph.

A user's events are ordered by timestamp, then antenna. A handover is two consecutive events at different
antennas, at most ten minutes apart. Events without a user, antenna or timestamp are excluded.
The graph reports accept a stored ``count_handovers`` result as ``counts`` to avoid sorting the events again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, greatest, least

from cellmeter.functions.numbers import total
from cellmeter.operators.graph import connected_components, nearest_origins, page_rank
from cellmeter.operators.movement import find_handovers, filter_located_events
from cellmeter.session import materialize
from cellmeter.sources.tables import Tables

MIN_LINK_HANDOVERS = 3


def _build_antenna_nodes(events: DataFrame) -> DataFrame:
    return (
        filter_located_events(events)
        .groupBy(col("antenna_id").alias("node"))
        .agg(total("bytes").alias("total_bytes"))
    )


def _edges(events: DataFrame, counts: DataFrame | None) -> DataFrame:
    """Return directed edges weighted by handover count, from ``counts`` if given, otherwise from ``events``."""
    if counts is None:
        return (
            find_handovers(events)
            .groupBy("source", "target")
            .agg(count("*").alias("weight"))
        )
    return counts.selectExpr(
        "from_antenna AS source", "to_antenna AS target", "handover_count AS weight"
    )


def _build_undirected_edges(edges: DataFrame, min_handovers: int) -> DataFrame:
    """Return antenna pairs with at least ``min_handovers`` handovers, summed over both directions."""
    endpoints = [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]
    return (
        edges.groupBy(*endpoints)
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") >= min_handovers)
    )


def count_handovers(events: DataFrame) -> DataFrame:
    """Count handovers, distinct users and bounces (ping-pong handovers) per ordered pair of antennas."""
    return (
        find_handovers(events)
        .groupBy(col("source").alias("from_antenna"), col("target").alias("to_antenna"))
        .agg(
            count("*").alias("handover_count"),
            count_distinct("id").alias("user_count"),
            count_if("bounced").alias("bounce_count"),
        )
    )


def find_coverage_areas(
    events: DataFrame,
    min_handovers: int = MIN_LINK_HANDOVERS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return each antenna's connected component, labelled by its smallest antenna ID, and the component's size."""
    edges = _build_undirected_edges(_edges(events, counts), min_handovers)
    components = connected_components(
        materialize(_build_antenna_nodes(events).select("node")), edges
    )
    component_sizes = components.groupBy("component").agg(
        count("*").alias("cluster_size")
    )
    return components.join(component_sizes, "component").select(
        col("node").alias("antenna_id"),
        col("component").alias("cluster_id"),
        "cluster_size",
    )


def compute_antenna_centrality(
    events: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Compute each antenna's PageRank, with edges weighted by handover count."""
    edges = materialize(_edges(events, counts))
    return page_rank(
        materialize(_build_antenna_nodes(events).select("node")), edges
    ).withColumnRenamed("node", "antenna_id")


def find_offload_routes(
    events: DataFrame,
    min_handovers: int = MIN_LINK_HANDOVERS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Find each antenna's hop count to the nearest spare antenna (one carrying less than half the mean bytes)."""
    antennas = materialize(_build_antenna_nodes(events))
    antenna_count, total_bytes = antennas.agg(count("*"), total("total_bytes")).first()
    spare_threshold_bytes = (total_bytes - 1) // (2 * max(antenna_count, 1))
    edges = _build_undirected_edges(_edges(events, counts), min_handovers)
    routes = nearest_origins(
        antennas.filter(col("total_bytes") <= spare_threshold_bytes), edges
    )
    return antennas.join(routes, "node", "left").withColumnsRenamed(
        {"node": "antenna_id", "origin": "nearest_spare"}
    )


def antenna_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report handovers between antennas and how often users bounce straight back."""
    return count_handovers(Tables(spark, data_dir).usage_events)


def antenna_handover_clusters(
    spark: SparkSession, data_dir: str, min_handovers: int = MIN_LINK_HANDOVERS
) -> DataFrame:
    """Report the coverage areas within which users are regularly handed over."""
    return find_coverage_areas(Tables(spark, data_dir).usage_events, min_handovers)


def antenna_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each antenna's centrality in the handover graph, to prioritize maintenance and repairs."""
    return compute_antenna_centrality(Tables(spark, data_dir).usage_events)


def antenna_offload_hops(
    spark: SparkSession, data_dir: str, min_handovers: int = MIN_LINK_HANDOVERS
) -> DataFrame:
    """Report the hop count from each antenna to the nearest lightly loaded antenna it could offload to."""
    return find_offload_routes(Tables(spark, data_dir).usage_events, min_handovers)
