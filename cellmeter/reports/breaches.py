"""Quota breach analysis: timing, duration and root cause.

Each report pre-aggregates a user's traffic into time buckets of an hour or less, so per-user sorts
are bounded by the time range rather than the event count. ``user_hours`` is the output of
``hourly_usage`` or ``hourly_usage_from_metrics``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    every,
    inline,
    last,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
)

from cellmeter.functions.clock import (
    HOUR,
    MICROSECOND,
    floor_time,
    shift_timestamp,
    slot,
    time_bucket_start,
)
from cellmeter.functions.numbers import safe_ratio
from cellmeter.operators.quotas import (
    USER_HOUR_KEYS,
    filter_billable_events,
    filter_billable_rows,
    find_breaches,
    first_crossings,
    hourly_usage,
    user_quotas,
)
from cellmeter.operators.totals import totals_per_hour
from cellmeter.operators.users import get_latest_changes
from cellmeter.operators.windows import WINDOW_DURATION
from cellmeter.schemas import BY_USER, EVENT_FIELDS
from cellmeter.session import estimate_max_tasks
from cellmeter.sources.tables import Tables

_EVENTS_PER_TASK = 250_000


def find_breaches_by_effective_quota(
    user_hours: DataFrame, users: DataFrame, updates: DataFrame
) -> DataFrame:
    """Find hours whose usage exceeds the quota as of the start of the hour. Deleted users have no quota."""
    effective_hour = floor_time(shift_timestamp("changed_at", HOUR - MICROSECOND), HOUR)
    changes = get_latest_changes(
        updates.drop("name", "email").withColumn("hour_start", effective_hour),
        "hour_start",
    )
    new_quota = struct(when(~col("is_deleted"), col("quota")).alias("quota"))
    initial_quotas = user_quotas(users).select("id", struct("quota").alias("terms"))
    quota_history = changes.select(
        *USER_HOUR_KEYS, new_quota.alias("terms")
    ).unionByName(initial_quotas, allowMissingColumns=True)
    timeline = user_hours.unionByName(quota_history, allowMissingColumns=True)
    # Nulls sort first, so initial quotas (null hour) and quota changes (null usage) precede the usage they apply to.
    running_window = (
        Window.partitionBy("id")
        .orderBy("hour_start", "usage")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "quota", last("terms", ignorenulls=True).over(running_window)["quota"]
        )
        .filter(col("usage") > col("quota"))
        .select(*USER_HOUR_KEYS, "usage", "quota")
    )


def find_first_quota_crossings(events: DataFrame, users: DataFrame) -> DataFrame:
    """Find when a user first exceeded the quota in each hour, and the bytes a cutoff then would have saved."""
    billable_events = filter_billable_events(events).select(
        *USER_HOUR_KEYS, col("timestamp").alias("moment"), "bytes"
    )
    return first_crossings(billable_events, user_quotas(users)).select(
        *USER_HOUR_KEYS,
        "quota",
        col("moment").alias("crossed_at"),
        col("usage").alias("usage_at_crossing"),
        (col("hour_total") - col("usage")).alias("bytes_after"),
    )


def find_sliding_window_breaches(
    events: DataFrame, users: DataFrame, step: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Summarize each user's 60-minute sliding windows over quota. The slide interval ``step`` must divide an hour.

    Usage changes only when a time bucket enters or exits the window. A running sum over these boundaries
    (a sweep line) evaluates all windows between two boundaries at once, avoiding one row per window.
    """
    steps_per_hour = HOUR // step
    bucketed_events = filter_billable_events(events).withColumn(
        "slot", slot("timestamp", step)
    )
    bucket_totals = bucketed_events.groupBy("id", "slot").agg(
        F.sum("bytes").alias("bytes")
    )
    entry_boundary = struct(
        (col("slot") - (steps_per_hour - 1)).alias("start"), lit(1).alias("sign")
    )
    exit_boundary = struct((col("slot") + 1).alias("start"), lit(-1).alias("sign"))
    # Repartition both sides, otherwise the join falls back to the session's fixed shuffle partition count.
    num_partitions = estimate_max_tasks(events, _EVENTS_PER_TASK)
    boundaries = (
        bucket_totals.repartition(num_partitions, "id")
        .join(user_quotas(users).repartition(num_partitions, "id"), "id")
        .select("id", "quota", "bytes", inline(array(entry_boundary, exit_boundary)))
    )
    user_window = Window.partitionBy("id", "quota").orderBy("start", "sign")
    running_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    intervals = boundaries.withColumns(
        {
            # Sum as decimals so intermediate values can't overflow; only a window's final usage can.
            "usage": F.sum(col("bytes").cast("decimal(19, 0)") * col("sign")).over(
                running_window
            ),
            "slots": F.sum("sign").over(running_window),
            "windows": lead("start").over(user_window) - col("start"),
        }
    )
    earliest_peak = max_by("start", struct("usage", -col("start")))
    steps_to_hour_boundary = pmod(-col("start"), lit(steps_per_hour))
    return (
        intervals.filter(
            (col("windows") > 0) & (col("slots") > 0) & (col("usage") > col("quota"))
        )
        .groupBy("id", "quota")
        .agg(
            F.sum("windows").alias("breaching_windows"),
            F.max("usage").cast("long").alias("peak_usage"),
            time_bucket_start(earliest_peak, step).alias("peak_start"),
            every(steps_to_hour_boundary >= col("windows")).alias("missed_by_hourly"),
        )
    )


def find_breach_incidents(user_hours: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per run of consecutive hours in which a user was over quota."""
    breaches = user_hours.join(user_quotas(users), "id").filter(
        col("usage") > col("quota")
    )
    # Gaps and islands: the hour minus the row number is constant across consecutive hours.
    incident_key = slot("hour_start", HOUR) - row_number().over(
        Window.partitionBy("id").orderBy("hour_start")
    )
    return (
        breaches.withColumn("run", incident_key)
        .groupBy("id", "run")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            count("*").alias("hour_count"),
            F.max("usage").alias("peak_usage"),
            F.sum(col("usage") - col("quota")).alias("excess_bytes"),
        )
        .drop("run")
    )


def find_top_app_per_breach(archive: DataFrame, users: DataFrame) -> DataFrame:
    """Return each breach's top app by bytes, and whether the user would have stayed within quota without it.

    Null apps are grouped as one app. Ties are broken by app name ascending, nulls last.
    """
    app_totals = (
        filter_billable_rows(archive)
        .groupBy(*USER_HOUR_KEYS, "app")
        .agg(F.sum("bytes").alias("bytes"))
    )
    sort_key = struct(
        bitwise_not("bytes").alias("heaviest"),
        col("app").isNull().alias("unnamed"),
        "app",
    )
    hourly_totals = app_totals.groupBy(*USER_HOUR_KEYS).agg(
        F.sum("bytes").alias("usage"),
        F.min(sort_key)["app"].alias("top_app"),
        F.max("bytes").alias("top_app_bytes"),
    )
    return (
        hourly_totals.join(user_quotas(users), "id")
        .filter(col("usage") > col("quota"))
        .select(
            *USER_HOUR_KEYS,
            "usage",
            "quota",
            "top_app",
            "top_app_bytes",
            safe_ratio(col("top_app_bytes"), col("usage")).alias("top_app_share"),
            (col("usage") - col("top_app_bytes") <= col("quota")).alias("decisive"),
        )
    )


def find_overcounted_hours(events: DataFrame, users: DataFrame) -> DataFrame:
    """Find user hours with duplicate events, and flag breaches caused solely by the duplicates."""
    deduplicated = (
        filter_billable_events(events)
        .groupBy(*EVENT_FIELDS, "hour_start")
        .agg(count("*").alias("copies"))
    )
    hourly_totals = deduplicated.groupBy(*USER_HOUR_KEYS).agg(
        F.sum(col("copies") - 1).alias("extra_rows"),
        F.sum(col("copies") * col("bytes")).alias("metered_bytes"),
        F.sum("bytes").alias("distinct_bytes"),
    )
    is_false_breach = (col("metered_bytes") > col("quota")) & (
        col("distinct_bytes") <= col("quota")
    )
    return (
        hourly_totals.filter(col("extra_rows") > 0)
        .join(user_quotas(users), "id", "left")
        .withColumn("false_breach", coalesce(is_false_breach, lit(False)))
        .drop("quota")
    )


def quota_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quota report for all archived hours in a single pass, without writing any output."""
    tables = Tables(spark, data_dir)
    return find_breaches(
        totals_per_hour(tables.usage_archive, BY_USER), tables.user_metadata
    )


def quota_breaches_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report breaches for all archived hours, using the quota as of the start of each hour."""
    tables = Tables(spark, data_dir)
    return find_breaches_by_effective_quota(
        hourly_usage(tables.usage_archive), tables.user_metadata, tables.user_updates
    )


def quota_crossing_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when a user first exceeded the quota in each hour, and the traffic that followed."""
    tables = Tables(spark, data_dir)
    return find_first_quota_crossings(tables.usage_events, tables.user_metadata)


def rolling_hour_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users over quota in a 60-minute sliding window, including those missed by hourly tumbling windows."""
    tables = Tables(spark, data_dir)
    return find_sliding_window_breaches(tables.usage_events, tables.user_metadata)


def breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive hours over quota into one incident, so the user is notified only once."""
    tables = Tables(spark, data_dir)
    return find_breach_incidents(
        hourly_usage(tables.usage_archive), tables.user_metadata
    )


def breach_app_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top app in each hour over quota, and whether excluding it would have avoided the breach."""
    tables = Tables(spark, data_dir)
    return find_top_app_per_breach(tables.usage_archive, tables.user_metadata)


def duplicate_event_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate events inflate hourly usage, and which breaches are false positives as a result."""
    tables = Tables(spark, data_dir)
    return find_overcounted_hours(tables.usage_events, tables.user_metadata)
