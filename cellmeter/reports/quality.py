"""Data quality checks to run before relying on a quota report: archive completeness and user dimension validity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    lit,
    lower,
    nullif,
    sequence,
    transform,
    trim,
    when,
)

from cellmeter.functions.clock import (
    DAY,
    HOUR,
    hour_start_from_partitions,
    slot,
    time_bucket_start,
)
from cellmeter.functions.numbers import total
from cellmeter.operators.events import filter_not_null
from cellmeter.operators.joins import join_lookup
from cellmeter.sources.tables import Tables


def compute_hourly_completeness(archive: DataFrame) -> DataFrame:
    """Count rows and invalid values for all 24 hours of each date with traffic, and for rows with a null hour."""
    count_exprs = {
        "row_count": count("*"),
        "null_ids": count_if(col("id").isNull()),
        "null_antennas": count_if(col("antenna_id").isNull()),
        "null_apps": count_if(col("app").isNull()),
        "null_bytes": count_if(col("bytes").isNull()),
        "negative_bytes": count_if(col("bytes") < 0),
    }
    hourly_counts = archive.groupBy(hour_start_from_partitions().alias("seen")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )

    first_hour = slot("seen", DAY) * 24
    day_hours = transform(
        sequence(first_hour, first_hour + 23),
        lambda hour: time_bucket_start(hour, HOUR),
    )
    is_observed_hour = col("hour_start").eqNullSafe(col("seen"))
    return (
        hourly_counts.withColumn("hour_start", explode_outer(day_hours))
        .groupBy("hour_start")
        .agg(
            *(
                total(when(is_observed_hour, col(name))).alias(name)
                for name in count_exprs
            )
        )
    )


def audit_users(users: DataFrame) -> DataFrame:
    """Return one row per ID and failed check, with the number of affected user rows. Null IDs form one group."""
    normalized_users = users.withColumn(
        "mailbox", nullif(lower(trim("email")), lit(""))
    )
    shared_emails = (
        filter_not_null(normalized_users, "id", "mailbox")
        .groupBy("mailbox")
        .agg((F.min("id") != F.max("id")).alias("shared"))
        .filter("shared")
    )
    has_id = col("id").isNotNull()

    def count_group_if(condition: Column) -> Column:
        return when(condition, count("*"))

    checks = {
        "null_id": count_group_if(~has_id),
        "repeated_id": count_group_if(has_id & (count("*") > 1)),
        "conflicting_quota": count_group_if(
            has_id & (F.min("quota") != F.max("quota"))
        ),
        "missing_quota": count_if(col("quota").isNull()),
        "nonpositive_quota": count_if(col("quota") <= 0),
        "missing_email": count_if(col("mailbox").isNull()),
        "shared_email": count_if(has_id & col("shared")),
    }
    return (
        join_lookup(normalized_users, shared_emails, ["mailbox"])
        .groupBy("id")
        .agg(*(expr.alias(name) for name, expr in checks.items()))
        .unpivot("id", list(checks), "problem", "row_count")
        .filter(col("row_count") > 0)
    )


def find_unmatched_ids(archive: DataFrame, users: DataFrame) -> DataFrame:
    """Find IDs with traffic but no user row, or vice versa, using one aggregation instead of a full outer join."""
    traffic = archive.select("id", "bytes", lit(False).alias("is_user_row"))
    accounts = filter_not_null(users, "id").select("id", lit(True).alias("is_user_row"))
    totals_by_id = (
        traffic.unionByName(accounts, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("is_user_row").alias("registered"),
            count_if(~col("is_user_row")).alias("row_count"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
    status = (
        when(col("id").isNull(), "no_id")
        .when(~col("registered"), "unknown_user")
        .when(col("row_count") == 0, "no_traffic")
    )
    return filter_not_null(
        totals_by_id.select("id", status.alias("status"), "row_count", "total_bytes"),
        "status",
    )


def archive_hour_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's empty hours and the number of null or invalid values in each hour."""
    return compute_hourly_completeness(Tables(spark, data_dir).usage_archive)


def user_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user rows that would cause duplicate, missing or misaddressed quota reports."""
    return audit_users(Tables(spark, data_dir).user_metadata)


def user_traffic_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic with no matching user row, which the quota report misses, and users without traffic."""
    tables = Tables(spark, data_dir)
    return find_unmatched_ids(tables.usage_archive, tables.user_metadata)
