"""Reports on the causes of incorrect timestamps and late events: device clock skew and antenna delivery delays."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cellmeter.functions.clock import HOUR, SECOND, to_micros, micros_between, utc_date
from cellmeter.functions.numbers import floor_div, total
from cellmeter.operators.events import MAX_DELAY, filter_not_null
from cellmeter.operators.windows import WATERMARK_DELAY
from cellmeter.sources.tables import Tables


def detect_clock_skew(
    events: DataFrame, tolerance: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Find users with event times more than ``tolerance`` after arrival, or more than ``MAX_DELAY`` before it.

    A clock that is ahead by more than the watermark delay closes windows early for all users.
    """
    skew_micros = micros_between("received_at", "timestamp")
    is_fast = skew_micros > to_micros(tolerance)
    is_reset = skew_micros < -to_micros(MAX_DELAY)
    events_by_user = filter_not_null(events, "id", "timestamp").groupBy("id")
    skew_stats = events_by_user.agg(
        count("*").alias("event_count"),
        count_if(is_fast).alias("fast_events"),
        count_if(is_reset).alias("reset_events"),
        floor_div(F.max(when(is_fast, skew_micros)), to_micros(SECOND)).alias(
            "greatest_lead_seconds"
        ),
        F.max(when(is_fast | is_reset, col("received_at"))).alias("last_wrong_at"),
    )
    return filter_not_null(skew_stats, "last_wrong_at")


def summarize_delivery_delays(
    events: DataFrame, allowance: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Summarize timestamped events delayed by more than ``allowance``, per antenna and arrival date.

    Outliers are included. ``events_over_a_week`` counts those so late that a clock reset is the more likely cause.
    """
    delay_micros = micros_between("timestamp", "received_at")
    is_late = delay_micros > to_micros(allowance)
    return (
        filter_not_null(events, "antenna_id", "timestamp")
        .groupBy("antenna_id", utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("event_count"),
            count_if(is_late).alias("slow_events"),
            total(when(is_late, col("bytes"))).alias("slow_bytes"),
            count_if(delay_micros > to_micros(HOUR)).alias("events_over_an_hour"),
            count_if(delay_micros > to_micros(MAX_DELAY)).alias("events_over_a_week"),
            floor_div(F.max(when(is_late, delay_micros)), to_micros(SECOND)).alias(
                "longest_delay_seconds"
            ),
        )
        .withColumn("slow_share", col("slow_events") / col("event_count"))
    )


def device_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose device clocks run fast or were reset, causing traffic to be billed to the wrong hour."""
    return detect_clock_skew(Tables(spark, data_dir).usage_events)


def antenna_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily late traffic per antenna, to identify the links that cause the stream to drop events."""
    return summarize_delivery_delays(Tables(spark, data_dir).usage_events)
