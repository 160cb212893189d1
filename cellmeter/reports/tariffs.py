"""Reports for tariff design. Quota tiers are the distinct positive quotas assigned to users.

The number of tiers is unbounded, so usage is never cross joined with them. Instead, usage and tiers
are unioned and ordered by byte amount, and the results are computed with running aggregates.
``user_hours`` is the result of ``hourly_usage`` or ``hourly_usage_from_metrics``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from cellmeter.functions.numbers import (
    ceil_div,
    floor_div,
    log_bucket,
    safe_ratio,
    total,
)
from cellmeter.operators.events import filter_not_null
from cellmeter.operators.joins import join_lookup
from cellmeter.operators.ordering import (
    MIN,
    SUM,
    AggregateSpecs,
    with_preceding_aggregates,
)
from cellmeter.operators.quotas import hourly_usage, user_quotas
from cellmeter.session import materialize
from cellmeter.sources.tables import Tables

TARGET_COVERAGE_PERCENT = 95


def _get_quota_tiers(users: DataFrame) -> DataFrame:
    return (
        users.filter(col("quota") > 0)
        .select(col("quota").alias("amount"), "quota")
        .distinct()
    )


def _aggregate_greater_amounts(
    amounts: DataFrame, aggregates: AggregateSpecs
) -> DataFrame:
    """For each row, compute ``aggregates`` over all rows with a greater ``amount``."""
    return with_preceding_aggregates(
        amounts, col("amount").desc(), -log_bucket("amount"), aggregates
    )


def compute_breaches_per_quota_tier(
    user_hours: DataFrame, users: DataFrame
) -> DataFrame:
    """For each quota tier, compute the hours, users and bytes that would be in breach if all users had that quota."""
    tiers = _get_quota_tiers(users)
    is_peak = row_number().over(Window.partitionBy("id").orderBy(desc("usage"))) == 1
    bucketed_usage = user_hours.withColumns(
        {"is_peak": is_peak, "band": log_bucket("usage")}
    )

    # Exact amounts are only needed in buckets that contain a tier; there are at most 16,500 such buckets.
    tier_buckets = tiers.select(
        log_bucket("amount").alias("band"), lit(True).alias("fine")
    ).distinct()
    usage_histogram = (
        bucketed_usage.join(broadcast(tier_buckets), "band", "left")
        .groupBy("band", when(col("fine"), col("usage")))
        .agg(
            F.min("usage").alias("amount"),
            count("*").alias("hours"),
            count_if("is_peak").alias("users"),
            F.sum("usage").alias("bytes"),
        )
        .select("amount", "hours", "users", "bytes")
    )
    amounts = materialize(
        usage_histogram.unionByName(tiers, allowMissingColumns=True)
        .groupBy("amount")
        .agg(
            F.max("quota").alias("quota"),
            *(total(name).alias(name) for name in ("hours", "users", "bytes")),
        )
    )
    breach_aggregates = {
        "breach_hours": (SUM, "hours"),
        "breaching_users": (SUM, "users"),
        "breach_bytes": (SUM, "bytes"),
    }
    return filter_not_null(
        _aggregate_greater_amounts(amounts, breach_aggregates), "quota"
    ).select(
        "quota",
        "breach_hours",
        "breaching_users",
        (col("breach_bytes") - col("breach_hours") * col("quota")).alias(
            "excess_bytes"
        ),
        safe_ratio(col("breach_hours"), amounts.agg(F.sum("hours")).scalar()).alias(
            "breach_share"
        ),
    )


def suggest_quotas(
    user_hours: DataFrame, users: DataFrame, percent: int = TARGET_COVERAGE_PERCENT
) -> DataFrame:
    """For each known user with traffic, find the smallest quota tier that covers ``percent`` of their active hours."""
    user_window = Window.partitionBy("id")
    ranked_hours = user_hours.withColumns(
        {
            "active_hours": count("*").over(user_window),
            "position": row_number().over(user_window.orderBy("usage")),
        }
    )
    percentile_usage = materialize(
        ranked_hours.filter(
            col("position") == ceil_div(col("active_hours") * percent, 100)
        )
        .join(user_quotas(users), "id")
        .select(
            "id",
            col("quota").alias("current_quota"),
            "active_hours",
            col("usage").alias("amount"),
        )
    )
    amounts = materialize(
        _get_quota_tiers(users)
        .unionByName(percentile_usage.select("amount"), allowMissingColumns=True)
        .groupBy("amount")
        .agg(F.max("quota").alias("quota"))
    )
    suggested_tiers = _aggregate_greater_amounts(
        amounts, {"next_offer": (MIN, "quota")}
    ).select("amount", coalesce("quota", "next_offer").alias("suggested_quota"))
    return join_lookup(percentile_usage, suggested_tiers, ["amount"]).withColumnRenamed(
        "amount", f"p{percent}_usage"
    )


def compute_traffic_by_percentile(archive: DataFrame) -> DataFrame:
    """Rank users by total bytes in descending order and aggregate their traffic per percentile.

    Tied users are ranked as one group, which is split if it spans several percentiles.
    """
    user_totals = (
        filter_not_null(archive, "id").groupBy("id").agg(total("bytes").alias("amount"))
    )
    tie_groups = materialize(
        user_totals.groupBy("amount").agg(count("*").alias("users"))
    )
    total_users, total_bytes = tie_groups.agg(
        total("users"), total(col("users") * col("amount"))
    ).first()

    first_rank = col("heavier") + 1
    last_rank = col("heavier") + col("users")
    percentiles = sequence(
        ceil_div(first_rank * 100, total_users), ceil_div(last_rank * 100, total_users)
    )
    percentile = col("percentile")
    from_rank = greatest(first_rank, floor_div((percentile - 1) * total_users, 100) + 1)
    to_rank = least(last_rank, floor_div(percentile * total_users, 100))
    summary = (
        _aggregate_greater_amounts(tie_groups, {"heavier": (SUM, "users")})
        .withColumn("percentile", explode(percentiles))
        .withColumn("members", to_rank - from_rank + 1)
        .filter(col("members") > 0)
        .groupBy(percentile.cast("int").alias("top_percentile"))
        .agg(
            F.sum("members").alias("user_count"),
            F.sum(col("members") * col("amount")).alias("total_bytes"),
            F.min("amount").alias("min_user_bytes"),
            F.max("amount").alias("max_user_bytes"),
        )
    )
    cumulative_bytes = F.sum("total_bytes").over(Window.orderBy("top_percentile"))
    return summary.withColumn(
        "cumulative_share", safe_ratio(cumulative_bytes, lit(total_bytes))
    )


def quota_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users and hours would be in breach under each quota tier."""
    tables = Tables(spark, data_dir)
    return compute_breaches_per_quota_tier(
        hourly_usage(tables.usage_archive), tables.user_metadata
    )


def quota_right_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the smallest quota tier that covers 95% of each user's active hours."""
    tables = Tables(spark, data_dir)
    return suggest_quotas(hourly_usage(tables.usage_archive), tables.user_metadata)


def usage_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the heaviest users' share of traffic by percentile, to inform fair-use policies."""
    return compute_traffic_by_percentile(Tables(spark, data_dir).usage_archive)
