"""Customer-facing usage statements and balances.

``user_hours`` is the output of ``hourly_usage`` or ``hourly_usage_from_metrics``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_multiply,
    try_subtract,
    unix_seconds,
    when,
)

from cellmeter.functions.clock import HOUR, month_start, slot
from cellmeter.functions.numbers import clamp, floor_div
from cellmeter.operators.quotas import hourly_usage, user_quotas
from cellmeter.sources.tables import Tables

MAX_ROLLOVER_MULTIPLE = 3
_HOURS_PER_CHUNK = 64


def build_monthly_statements(user_hours: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate traffic, peak hour and overage per user and month. The overage columns are null without a quota."""
    is_over_quota = col("usage") > col("quota")
    excess = when(is_over_quota, col("usage") - col("quota")).when(~is_over_quota, 0)
    return (
        user_hours.join(user_quotas(users), "id", "left")
        .groupBy("id", month_start("hour_start").alias("month_start"), "quota")
        .agg(
            F.sum("usage").alias("total_bytes"),
            count("*").alias("active_hours"),
            F.max("usage").alias("peak_usage"),
            max_by("hour_start", struct("usage", -unix_seconds("hour_start"))).alias(
                "peak_hour"
            ),
            F.sum(is_over_quota.cast("int")).alias("breach_hours"),
            F.sum(excess).alias("excess_bytes"),
        )
    )


def build_rollover_ledger(
    user_hours: DataFrame,
    users: DataFrame,
    max_rollover_multiple: int = MAX_ROLLOVER_MULTIPLE,
) -> DataFrame:
    """Compute each active hour's balance, rolling over unused quota up to ``max_rollover_multiple`` times the quota.

    Each balance depends on the previous one, but any sequence of hours composes into one transition:
    add a delta, then clamp between two bounds. Each user's hours are therefore split into small
    chunks, each chunk is reduced to its transition, and folding the preceding transitions gives a
    chunk's opening credit. Idle hours only accrue quota, so they need no rows.
    """
    quota = col("quota")
    zero_credit = lit(0).cast("long")
    max_credit = coalesce(
        try_multiply(quota, lit(max_rollover_multiple)), lit(2**63 - 1)
    )

    def get_available_bytes(credit: Column, hour: Column) -> Column:
        return credit + least(hour["idle"] * quota, max_credit - credit) + quota

    def apply_hour(credit: Column, hour: Column) -> Column:
        return greatest(
            least(
                try_subtract(get_available_bytes(credit, hour), hour["usage"]),
                max_credit,
            ),
            zero_credit,
        )

    def append_next_credit(credits: Column, hour: Column) -> Column:
        return array_append(credits, apply_hour(element_at(credits, -1), hour))

    def apply_transition(credit: Column, transition: Column) -> Column:
        return clamp(
            credit + transition["change"], transition["low"], transition["high"]
        ).cast("long")

    user_window = Window.partitionBy("id").orderBy("hour_start")
    epoch_hour = slot("hour_start", HOUR)
    idle_hours = least(
        coalesce(epoch_hour - lag(epoch_hour).over(user_window) - 1, lit(0)),
        lit(max_rollover_multiple),
    )
    chunks = (
        user_hours.join(user_quotas(users).filter(quota > 0), "id")
        .withColumns(
            {
                "idle": idle_hours,
                "page": floor_div(row_number().over(user_window), _HOURS_PER_CHUNK),
            }
        )
        .groupBy("id", "quota", "page")
        .agg(
            sort_array(collect_list(struct("hour_start", "idle", "usage"))).alias(
                "hours"
            ),
            F.sum(
                (col("idle") + 1) * quota.cast("decimal(19, 0)") - col("usage")
            ).alias("change"),
        )
    )

    transition = struct(
        "change",
        aggregate("hours", zero_credit, apply_hour).alias("low"),
        aggregate("hours", max_credit, apply_hour).alias("high"),
    )
    preceding_chunks = (
        Window.partitionBy("id")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_credit = aggregate("earlier_effects", zero_credit, apply_transition)
    credits = aggregate("hours", array(opening_credit), append_next_credit)
    ledger = (
        chunks.withColumn(
            "earlier_effects", collect_list(transition).over(preceding_chunks)
        )
        .withColumn("credits", credits)
        .select("id", "quota", "credits", posexplode("hours").alias("line", "hour"))
        .withColumn(
            "available", get_available_bytes(get("credits", "line"), col("hour"))
        )
    )
    return ledger.select(
        "id",
        "hour.hour_start",
        "hour.usage",
        "available",
        greatest(col("hour.usage") - col("available"), lit(0)).alias("excess_bytes"),
        get("credits", col("line") + 1).alias("credit_after"),
    )


def monthly_usage_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's monthly traffic, peak hour and overage."""
    tables = Tables(spark, data_dir)
    return build_monthly_statements(
        hourly_usage(tables.usage_archive), tables.user_metadata
    )


def quota_rollover_balance(
    spark: SparkSession,
    data_dir: str,
    max_rollover_multiple: int = MAX_ROLLOVER_MULTIPLE,
) -> DataFrame:
    """Report each user's hourly balance under a tariff in which unused quota rolls over."""
    tables = Tables(spark, data_dir)
    return build_rollover_ledger(
        hourly_usage(tables.usage_archive), tables.user_metadata, max_rollover_multiple
    )
