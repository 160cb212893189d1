"""Audience and event size reports, built on summaries whose size is bounded regardless of traffic volume."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    grouping_id,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
)

from cellmeter.functions.clock import utc_date
from cellmeter.functions.numbers import ceil_div
from cellmeter.functions.sketches import distinct_sketch
from cellmeter.operators.events import with_hour_start, filter_not_null
from cellmeter.operators.ordering import top_n_per_key
from cellmeter.session import materialize, new_temp_path
from cellmeter.sources.tables import Tables

QUANTILE_PERCENTS = (50, 95, 99)
QUANTILE_ACCURACY = 2000
HEAVY_USER_SHARE_DENOMINATOR = 20
_APPS_PER_TILE = 64


def build_daily_antenna_summaries(archive: DataFrame) -> DataFrame:
    """Return a row count and an HLL sketch of users (at most 16 KB) per antenna and day."""
    return (
        with_hour_start(filter_not_null(archive, "id", "antenna_id"))
        .groupBy("antenna_id", utc_date("hour_start").alias("usage_date"))
        .agg(count("*").alias("row_count"), distinct_sketch("id").alias("users"))
    )


def estimate_active_users_per_scope(summaries: DataFrame) -> DataFrame:
    """Estimate distinct users per antenna and day, per antenna, per day and overall by merging the sketches."""
    scopes = array(*map(lit, ("antenna_day", "antenna", "day", "all")))
    return (
        summaries.cube("antenna_id", "usage_date")
        .agg(
            get(scopes, grouping_id().cast("int")).alias("scope"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
        )
        .select("scope", "antenna_id", "usage_date", "row_count", "active_users")
    )


def estimate_event_size_quantiles(
    archive: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate event size quantiles per day and app, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        "bytes", [percent / 100 for percent in QUANTILE_PERCENTS], accuracy
    )
    return (
        with_hour_start(filter_not_null(archive, "bytes"))
        .groupBy(utc_date("hour_start").alias("usage_date"), "app")
        .agg(
            count("*").alias("row_count"),
            F.max("bytes").alias("max_bytes"),
            *(
                quantiles[index].alias(f"p{percent}_bytes")
                for index, percent in enumerate(QUANTILE_PERCENTS)
            ),
        )
    )


def find_heavy_users(
    archive: DataFrame, share_denominator: int = HEAVY_USER_SHARE_DENOMINATOR
) -> DataFrame:
    """Find heavy hitters: users with at least ``1 / share_denominator`` of an antenna's positive bytes.

    At most ``share_denominator`` users can qualify, so each task emits only that many per antenna.
    Like a sketch, this bounds the data for skewed antennas, but the result is exact.
    """
    traffic = filter_not_null(archive, "id", "antenna_id").filter(col("bytes") > 0)
    user_totals = traffic.groupBy("antenna_id", "id").agg(
        F.sum("bytes").alias("user_bytes")
    )
    antenna_totals = user_totals.groupBy("antenna_id").agg(
        F.sum("user_bytes").alias("antenna_bytes")
    )
    return (
        top_n_per_key(
            user_totals, ["antenna_id"], [desc("user_bytes")], share_denominator
        )
        .join(antenna_totals, "antenna_id")
        .filter(col("user_bytes") >= ceil_div(col("antenna_bytes"), share_denominator))
        .select("antenna_id", "id", "antenna_bytes", "user_bytes")
    )


def estimate_audience_overlaps(archive: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of apps.

    Traffic is aggregated to one sketch per app, which avoids a user-level self-join. The app-by-app
    matrix is computed in square tiles to limit the number of sketches each task needs.
    """
    app_sketches = materialize(
        filter_not_null(archive, "id", "app")
        .groupBy("app")
        .agg(distinct_sketch("id").alias("users"))
    )
    num_buckets = max(1, math.ceil(app_sketches.count() / _APPS_PER_TILE))
    app_bucket = pmod(F.hash("app"), lit(num_buckets))
    all_buckets = explode(sequence(lit(0), lit(num_buckets - 1)))

    def replicate_sketches(suffix: str, bucket_col: str, replica_col: str) -> DataFrame:
        suffixed_cols = (
            col(name).alias(f"{name}_{suffix}") for name in ("app", "users")
        )
        return app_sketches.select(
            *suffixed_cols, app_bucket.alias(bucket_col), all_buckets.alias(replica_col)
        )

    app_pairs = replicate_sketches("a", "tile_row", "tile_column").join(
        replicate_sketches("b", "tile_column", "tile_row"), ["tile_row", "tile_column"]
    )
    size_a = hll_sketch_estimate("users_a")
    size_b = hll_sketch_estimate("users_b")
    intersection_size = least(
        greatest(size_a + size_b - col("either_users"), lit(0)), "either_users"
    )
    return (
        app_pairs.filter(col("app_a") < col("app_b"))
        .withColumn(
            "either_users", hll_sketch_estimate(hll_union("users_a", "users_b"))
        )
        .select("app_a", "app_b", "either_users", intersection_size.alias("both_users"))
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily antenna summaries and use them to estimate distinct users at every aggregation level."""
    summaries = build_daily_antenna_summaries(Tables(spark, data_dir).usage_archive)
    path = f"{new_temp_path(spark)}/antenna_day_users"
    summaries.write.parquet(path)
    return estimate_active_users_per_scope(
        spark.read.schema(summaries.schema).parquet(path)
    )


def approx_event_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles and the maximum of bytes per event for each app and day."""
    return estimate_event_size_quantiles(Tables(spark, data_dir).usage_archive)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users who account for at least 5% of an antenna's traffic."""
    return find_heavy_users(Tables(spark, data_dir).usage_archive)


def approx_app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of apps, used to design bundles."""
    return estimate_audience_overlaps(Tables(spark, data_dir).usage_archive)
