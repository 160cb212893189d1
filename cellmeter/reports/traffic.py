"""Traffic reports: calendar rollups, top consumers and app share trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    inline,
    lag,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from cellmeter.functions.clock import (
    DAY,
    floor_time,
    start_of_day,
    month_start,
    utc_date,
)
from cellmeter.functions.numbers import safe_ratio, total
from cellmeter.operators.events import with_hour_start, filter_not_null
from cellmeter.operators.joins import find_hot_keys
from cellmeter.operators.ordering import top_n_per_key
from cellmeter.operators.totals import unpivot_dimensions
from cellmeter.session import SHUFFLE_PARTITIONS_KEY
from cellmeter.sources.tables import Tables

TOP_COUNT = 10

# Maps each rollup grain to a function that truncates an hour to the start of its period.
_GRAINS = {
    "hour": lambda hour: hour,
    "day": lambda hour: floor_time(hour, DAY),
    "month": lambda hour: start_of_day(month_start(hour)),
    "all": lambda hour: lit(None).cast("timestamp"),
}
_SCOPE_COLUMNS = ["all_apps", "app"]


def _build_user_activity(archive: DataFrame) -> DataFrame:
    """Return users' hourly traffic in per-app and all-apps scopes, with the previous row's hour as ``before``.

    A row is shuffled once for both scopes, so ``all_apps`` stays null until the user's rows are in one partition.
    Hot keys are exploded up front instead, and each scope gets its own salt (``lane``) with one row per hour.
    """
    all_apps = col("all_apps")
    both_scopes = lit([False, True])
    scoped_app = when(all_apps, None).otherwise(col("app"))
    # The row count doubles after the shuffle, so double the partitions to keep each sort at its usual size.
    num_partitions = 2 * int(archive.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    usage = (
        with_hour_start(archive)
        .join(find_hot_keys(archive, ["id"]), xxhash64("id") == col("hot_key"), "left")
        .withColumn(
            "all_apps", explode_outer(when(col("hot_key").isNotNull(), both_scopes))
        )
        .withColumn("app", scoped_app)
        .groupBy("id", *_SCOPE_COLUMNS, "hour_start")
        .agg(count("*").alias("row_count"), F.sum("bytes").alias("total_bytes"))
    )
    return (
        usage.withColumn("lane", when(all_apps.isNotNull(), F.hash(*_SCOPE_COLUMNS)))
        .repartition(num_partitions, "id", "lane")
        .withColumn(
            "all_apps",
            explode(when(all_apps.isNull(), both_scopes).otherwise(array(all_apps))),
        )
        .withColumn("app", scoped_app)
        .withColumn(
            "before",
            lag("hour_start").over(
                Window.partitionBy("id", "lane", *_SCOPE_COLUMNS).orderBy("hour_start")
            ),
        )
    )


def compute_calendar_rollup(archive: DataFrame) -> DataFrame:
    """Roll up rows, bytes and exact active users by hour, day, month and overall, per app and for all apps.

    Distinct counts are not additive, and computing them for eight grouping sets would shuffle the users
    eight times. Instead, each user is counted in their first active hour of each period. These counts
    are additive, so every grain is derived from one small aggregate by hour and app.
    """
    hour = col("hour_start")
    previous_hour = col("before")

    def is_first_in_period(grain: str) -> Column:
        period_start = _GRAINS[grain]
        return col("id").isNotNull() & (
            previous_hour.isNull() | (period_start(previous_hour) != period_start(hour))
        )

    def build_grain_struct(grain: str) -> Column:
        active_users = col(f"first_in_{grain}").alias("active_users")
        return struct(
            lit(grain).alias("grain"),
            _GRAINS[grain](hour).alias("period_start"),
            active_users,
        )

    sum_exprs = [F.sum(name).alias(name) for name in ("row_count", "total_bytes")]
    hourly_totals = (
        _build_user_activity(archive)
        .groupBy(*_SCOPE_COLUMNS, hour)
        .agg(
            *sum_exprs,
            *(
                count_if(is_first_in_period(grain)).alias(f"first_in_{grain}")
                for grain in _GRAINS
            ),
        )
    )
    return (
        hourly_totals.select(
            *_SCOPE_COLUMNS,
            "row_count",
            "total_bytes",
            inline(array(*map(build_grain_struct, _GRAINS))),
        )
        .groupBy("grain", "period_start", *_SCOPE_COLUMNS)
        .agg(*sum_exprs, F.sum("active_users").alias("active_users"))
    )


def find_top_consumers(archive: DataFrame, top_n: int = TOP_COUNT) -> DataFrame:
    """Find each hour's top users, antennas and apps by bytes. Rows with a null key still count in the hourly total."""
    group_keys = ["hour_start", "dimension"]
    consumer_totals = (
        unpivot_dimensions(
            with_hour_start(filter_not_null(archive, "bytes")), ["hour_start", "bytes"]
        )
        .groupBy(*group_keys, "id")
        .agg(F.sum("bytes").alias("total_bytes"))
    )
    top_consumers = top_n_per_key(
        consumer_totals,
        group_keys,
        [col("id").isNull(), desc("total_bytes"), asc("id")],
        top_n,
    )
    hourly_totals = consumer_totals.groupBy(*group_keys).agg(
        F.sum("total_bytes").alias("hour_bytes")
    )
    hour_share = safe_ratio(col("total_bytes"), col("hour_bytes")).alias("hour_share")
    return (
        filter_not_null(top_consumers, "id")
        .join(hourly_totals, group_keys)
        .select(*group_keys, "place", "id", "total_bytes", hour_share)
    )


def compute_daily_app_shares(archive: DataFrame) -> DataFrame:
    """Compute each app's daily bytes, traffic share and growth over the same day of the previous week."""
    daily_app_totals = (
        with_hour_start(archive)
        .groupBy(utc_date("hour_start").alias("usage_date"), "app")
        .agg(total("bytes").alias("total_bytes"))
    )
    daily_totals = daily_app_totals.groupBy("usage_date").agg(
        F.sum("total_bytes").alias("day_bytes")
    )
    week_ago_window = (
        Window.partitionBy("app").orderBy(unix_date("usage_date")).rangeBetween(-7, -7)
    )
    return (
        daily_app_totals.join(daily_totals, "usage_date")
        .withColumn("day_share", safe_ratio(col("total_bytes"), col("day_bytes")))
        .withColumn("week_ago_bytes", F.max("total_bytes").over(week_ago_window))
        .withColumn(
            "growth",
            safe_ratio(
                col("total_bytes") - col("week_ago_bytes"), col("week_ago_bytes")
            ),
        )
        .drop("day_bytes")
    )


def usage_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and active users by hour, day, month and overall, per app and for all apps, in one table."""
    return compute_calendar_rollup(Tables(spark, data_dir).usage_archive)


def hourly_top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hour's top ten users, antennas and apps, with their share of that hour's traffic."""
    return find_top_consumers(Tables(spark, data_dir).usage_archive)


def app_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each app's daily traffic share and week-over-week growth."""
    return compute_daily_app_shares(Tables(spark, data_dir).usage_archive)
