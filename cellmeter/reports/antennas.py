"""Antenna capacity planning and fault detection. Rows with a null ``antenna_id`` are excluded."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    element_at,
    lead,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from cellmeter.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    hour_of_day,
    to_micros,
    micros_between,
    slot,
    utc_date,
)
from cellmeter.functions.numbers import ceil_div, floor_div, safe_ratio, total
from cellmeter.operators.events import (
    is_within_max_delay,
    with_hour_start,
    filter_not_null,
)
from cellmeter.operators.windows import WINDOW_DURATION
from cellmeter.session import materialize
from cellmeter.sources.tables import Tables

MIN_INACTIVITY_GAP = 6 * HOUR
SPIKE_MAD_THRESHOLD = 20
MIN_BASELINE_SAMPLES = 7


def compute_app_mix(archive: DataFrame) -> DataFrame:
    """Compute bytes, users, traffic share and ``lift`` over the app's network-wide share, per antenna and app."""
    antenna_app_totals = materialize(
        filter_not_null(archive, "antenna_id", "app")
        .filter(col("bytes") > 0)
        .groupBy("antenna_id", "app")
        .agg(
            F.sum("bytes").alias("total_bytes"),
            count_distinct("id").alias("active_users"),
        )
    )
    network_bytes = antenna_app_totals.agg(F.sum("total_bytes")).scalar()
    antenna_totals = antenna_app_totals.groupBy("antenna_id").agg(
        F.sum("total_bytes").alias("antenna_bytes")
    )
    app_totals = antenna_app_totals.groupBy("app").agg(
        F.sum("total_bytes").alias("app_bytes")
    )
    antenna_share = col("total_bytes") / col("antenna_bytes")
    lift = antenna_share / (col("app_bytes") / network_bytes)
    return (
        antenna_app_totals.join(antenna_totals, "antenna_id")
        .join(app_totals, "app")
        .select(
            *antenna_app_totals.columns,
            antenna_share.alias("antenna_share"),
            lift.alias("lift")
        )
    )


def find_peak_hours(archive: DataFrame) -> DataFrame:
    """Return the hour with the most bytes per antenna and day, breaking ties by earliest hour."""
    hourly_totals = (
        with_hour_start(filter_not_null(archive, "antenna_id"))
        .groupBy("antenna_id", "hour_start")
        .agg(
            total("bytes").alias("busy_bytes"), count_distinct("id").alias("busy_users")
        )
        .withColumn("busy_hour", hour_of_day("hour_start"))
    )
    peak_hour = max_by(
        struct("busy_hour", "busy_bytes", "busy_users"),
        struct("busy_bytes", -col("busy_hour")),
    )
    return (
        hourly_totals.groupBy("antenna_id", utc_date("hour_start").alias("usage_date"))
        .agg(peak_hour.alias("busiest"), F.sum("busy_bytes").alias("day_bytes"))
        .select("antenna_id", "usage_date", "busiest.*", "day_bytes")
        .withColumn("busy_share", safe_ratio(col("busy_bytes"), col("day_bytes")))
    )


def compute_daily_p95_load(events: DataFrame) -> DataFrame:
    """Compute each antenna's p95 and peak load over the 288 windows of a day, counting empty windows as 0."""
    windows_per_day = DAY // WINDOW_DURATION
    p95_rank = -(-95 * windows_per_day // 100)
    daily_loads = (
        filter_not_null(events, "antenna_id", "timestamp")
        .groupBy(
            "antenna_id",
            utc_date("timestamp").alias("usage_date"),
            slot("timestamp", WINDOW_DURATION),
        )
        .agg(total("bytes").alias("load"))
        .groupBy("antenna_id", "usage_date")
        .agg(count("*").alias("active_windows"), collect_list("load").alias("loads"))
    )
    zero_padding = array_repeat(lit(0).cast("long"), windows_per_day - size("loads"))
    return (
        daily_loads.withColumn("loads", sort_array(concat("loads", zero_padding)))
        .withColumns(
            {
                "p95_bytes": element_at("loads", p95_rank),
                "peak_bytes": element_at("loads", -1),
            }
        )
        .withColumn(
            "p95_bits_per_second",
            col("p95_bytes") * 8.0 / WINDOW_DURATION.total_seconds(),
        )
        .drop("loads")
    )


def find_inactivity_gaps(
    events: DataFrame, min_gap: timedelta = MIN_INACTIVITY_GAP
) -> DataFrame:
    """Find intervals of at least ``min_gap`` in which an antenna had no events.

    Such a gap can't fit inside a time bucket of size ``min_gap``, so only each bucket's first and last
    events are needed. Events timestamped more than a week from their arrival are dropped as clock skew.
    """
    buckets = materialize(
        filter_not_null(events, "antenna_id")
        .filter(is_within_max_delay())
        .groupBy("antenna_id", slot("timestamp", min_gap).alias("slot"))
        .agg(
            F.min("timestamp").alias("first_event"),
            F.max("timestamp").alias("silent_from"),
        )
    )
    max_event_time = buckets.agg(F.max("silent_from")).scalar()
    gap_micros = micros_between("silent_from", "silent_until")
    return (
        buckets.withColumn(
            "next_event",
            lead("first_event").over(Window.partitionBy("antenna_id").orderBy("slot")),
        )
        .withColumn("silent_until", coalesce("next_event", max_event_time))
        .filter(gap_micros >= to_micros(min_gap))
        .select(
            "antenna_id",
            "silent_from",
            "silent_until",
            floor_div(gap_micros, to_micros(SECOND)).alias("silent_seconds"),
            col("next_event").isNull().alias("ongoing"),
        )
    )


def detect_traffic_spikes(
    archive: DataFrame,
    mad_threshold: float = SPIKE_MAD_THRESHOLD,
    min_samples: int = MIN_BASELINE_SAMPLES,
) -> DataFrame:
    """Find hours with bytes more than ``mad_threshold`` median absolute deviations above the baseline.

    The baseline is the antenna's median for that hour of day, with one sample per day that had traffic then.
    """
    baseline_window = Window.partitionBy("antenna_id", "time_of_day")

    def with_lower_median(df: DataFrame, name: str, value: Column) -> DataFrame:
        is_median_row = row_number().over(baseline_window.orderBy(value)) == ceil_div(
            col("peer_count"), 2
        )
        return df.withColumn(name, when(is_median_row, value)).withColumn(
            name, F.max(name).over(baseline_window)
        )

    hourly_totals = (
        with_hour_start(filter_not_null(archive, "antenna_id"))
        .groupBy("antenna_id", "hour_start")
        .agg(total("bytes").alias("total_bytes"))
        .withColumn("time_of_day", hour_of_day("hour_start"))
        .withColumn("peer_count", count("*").over(baseline_window))
        .filter(col("peer_count") >= min_samples)
    )
    deviation = col("total_bytes") - col("usual_bytes")
    hourly_totals = with_lower_median(hourly_totals, "usual_bytes", col("total_bytes"))
    hourly_totals = with_lower_median(hourly_totals, "spread_bytes", F.abs(deviation))
    return hourly_totals.filter(
        (col("spread_bytes") > 0) & (deviation > col("spread_bytes") * mad_threshold)
    ).select("antenna_id", "hour_start", "total_bytes", "usual_bytes", "spread_bytes")


def antenna_app_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each antenna's app mix with the network's, for cache placement and capacity planning."""
    return compute_app_mix(Tables(spark, data_dir).usage_archive)


def antenna_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each antenna's daily peak hour, used for capacity planning."""
    return find_peak_hours(Tables(spark, data_dir).usage_archive)


def antenna_p95_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each antenna's daily 95th-percentile throughput, used for link sizing and billing."""
    return compute_daily_p95_load(Tables(spark, data_dir).usage_events)


def antenna_silence_gaps(
    spark: SparkSession, data_dir: str, min_gap: timedelta = MIN_INACTIVITY_GAP
) -> DataFrame:
    """Report likely outages: long intervals in which an antenna had no events."""
    return find_inactivity_gaps(Tables(spark, data_dir).usage_events, min_gap)


def antenna_load_surges(
    spark: SparkSession, data_dir: str, mad_threshold: float = SPIKE_MAD_THRESHOLD
) -> DataFrame:
    """Report hours in which an antenna's traffic far exceeded its baseline for that hour of day."""
    return detect_traffic_spikes(Tables(spark, data_dir).usage_archive, mad_threshold)
