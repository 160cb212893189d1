"""Segment users by their time-of-day usage pattern, to target off-peak offers."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
)

from cellmeter.operators.events import filter_not_null
from cellmeter.session import materialize
from cellmeter.sources.tables import Tables

NUM_SEGMENTS = 5

# Maps the share column of each six-hour day part to its start hour.
DAY_PARTS = {
    "night_share": 0,
    "morning_share": 6,
    "afternoon_share": 12,
    "evening_share": 18,
}


def compute_day_part_shares(archive: DataFrame) -> DataFrame:
    """Compute the share of each user's rows in each six-hour day part."""
    shares = (
        (count_if(col("hour").between(start_hour, start_hour + 5)) / count("*")).alias(
            name
        )
        for name, start_hour in DAY_PARTS.items()
    )
    return (
        filter_not_null(archive, "id")
        .filter(col("hour").between(0, 23))
        .groupBy("id")
        .agg(*shares)
    )


def segment_users(
    archive: DataFrame, n_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Return each user's day-part shares and k-means ``segment``. Segments are numbered from early to late in the day.

    Centroids are fitted on the exact shares, with identical share vectors deduplicated into one weighted point.
    Each user is then assigned to the nearest centroid.
    """
    user_shares = materialize(compute_day_part_shares(archive))
    deduped = user_shares.groupBy(array(*DAY_PARTS).alias("point")).agg(
        count("*").alias("users")
    )
    points = materialize(deduped.orderBy("point"))
    if points.isEmpty():
        return user_shares.withColumn("segment", lit(0))
    k_means = KMeans(
        k=n_segments, weightCol="users", seed=seed, maxIter=50, tol=2e-3, solver="row"
    )
    model = k_means.fit(points.withColumn("features", array_to_vector("point")))
    centroids = sorted(
        model.clusterCenters(),
        key=lambda centroid: centroid.dot(list(DAY_PARTS.values())),
    )

    def compute_squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (col(name) - float(share)) ** 2
            for name, share in zip(DAY_PARTS, centroid, strict=True)
        )

    distances = array(*map(compute_squared_distance, centroids))
    return user_shares.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def user_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's segment and shares of night, morning, afternoon and evening traffic."""
    return segment_users(Tables(spark, data_dir).usage_archive)
