"""Daily per-user anomaly scores for detecting shared, cloned or abused accounts.

Each signal is compared, on a log scale, with the user's leave-one-out median. This avoids flagging a
consistently busy gateway, even if a few of its days contain only late events. For users with little
history, the baseline shrinks towards the population mean. Residuals are scaled by their standard
deviation over all user-days. Only positive residuals count, since low usage does not indicate abuse.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    greatest,
    least,
    lit,
    log1p,
    shiftright,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cellmeter.functions.clock import MINUTE, floor_time, shift_timestamp, utc_date
from cellmeter.functions.numbers import safe_ratio, total
from cellmeter.operators.events import is_within_max_delay, filter_not_null
from cellmeter.operators.joins import join_lookup
from cellmeter.operators.movement import find_handovers
from cellmeter.operators.quotas import user_quotas
from cellmeter.session import materialize
from cellmeter.sources.tables import Tables

ANOMALY_THRESHOLD = 4.0

# Maps each signal's reason label to its metric column.
SIGNALS = {
    "volume": "total_bytes",
    "activity": "event_count",
    "apps": "app_count",
    "movement": "antenna_count",
    "two_places": "two_place_minutes",
}

# Weight of the population mean in a user's baseline, in days of the user's own history.
_POPULATION_PRIOR_DAYS = 0.5
# Floor on the standard deviation, so that a single event cannot trigger an alert on a low-variance signal.
_MIN_SPREAD = 0.3


def _impossible_travel_minutes(events: DataFrame) -> DataFrame:
    """Count the distinct minutes with an impossible handover, per user and date.

    A handover is impossible if it takes at most a minute and no other user has one between the same antennas.
    """
    pair_key = xxhash64(least("source", "target"), greatest("source", "target"))
    handovers = materialize(
        find_handovers(events).select(
            "id", "left_at", "arrived_at", pair_key.alias("pair")
        )
    )
    pairs = handovers.groupBy("pair").agg(
        (F.min(xxhash64("id")) == F.max(xxhash64("id"))).alias("of_one_user")
    )
    fast_handovers = handovers.filter(
        col("arrived_at") <= shift_timestamp("left_at", MINUTE)
    )
    impossible_handovers = join_lookup(
        fast_handovers, pairs.filter("of_one_user").select("pair"), ["pair"], "semi"
    )
    minute_count = count_distinct(floor_time("arrived_at", MINUTE)).alias(
        "two_place_minutes"
    )
    return impossible_handovers.groupBy(
        "id", utc_date("arrived_at").alias("usage_date")
    ).agg(minute_count)


def compute_daily_user_signals(events: DataFrame) -> DataFrame:
    """Aggregate signals per user and UTC date, using arrival time where the event time is missing or implausible."""
    dated_events = (
        filter_not_null(events, "id")
        .withColumn(
            "timestamp",
            when(is_within_max_delay(), col("timestamp")).otherwise(col("received_at")),
        )
        .withColumn("usage_date", utc_date("timestamp"))
    )
    keys = ["id", "usage_date"]
    usage = dated_events.groupBy(*keys).agg(
        total("bytes").alias("total_bytes"),
        count("*").alias("event_count"),
        count_distinct("app").alias("app_count"),
        count_distinct("antenna_id").alias("antenna_count"),
    )
    return usage.join(_impossible_travel_minutes(dated_events), keys, "left").fillna(
        {"two_place_minutes": 0}
    )


def _leave_one_out_median(excluded: Column, values: Column) -> Column:
    """Return the median of a sorted array with one occurrence of ``excluded`` removed, or null if nothing remains."""

    def get_remaining(index: Column) -> Column:
        return when(get(values, index) < excluded, get(values, index)).otherwise(
            get(values, index + 1)
        )

    size = F.size(values)
    return when(
        size > 1,
        (
            get_remaining(shiftright(size - 2, 1))
            + get_remaining(shiftright(size - 1, 1))
        )
        / 2,
    )


def score_user_days(
    events: DataFrame, users: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each user-day with its anomaly ``score``, its top signal as ``reason`` and an ``abnormal`` flag.

    To support triage, ``registered`` indicates whether the user is known, and ``quota_hours`` is the
    day's usage as a multiple of the hourly quota.
    """
    user_days = materialize(compute_daily_user_signals(events))
    log_signals = [log1p(greatest(column, lit(0))) for column in SIGNALS.values()]
    population_means = user_days.agg(*map(avg, log_signals)).first()

    user_window = Window.partitionBy("id")
    n_other_days = count("*").over(user_window) - 1

    def compute_residual(log_signal: Column, population_mean: float | None) -> Column:
        median = _leave_one_out_median(
            log_signal, sort_array(collect_list(log_signal).over(user_window))
        )
        weighted_sum = n_other_days * zeroifnull(median) + _POPULATION_PRIOR_DAYS * (
            population_mean or 0.0
        )
        return log_signal - weighted_sum / (n_other_days + _POPULATION_PRIOR_DAYS)

    residuals = user_days.withColumns(
        dict(
            zip(
                SIGNALS,
                map(compute_residual, log_signals, population_means),
                strict=True,
            )
        )
    )
    stddevs = residuals.agg(
        *(stddev_pop(reason).alias(reason) for reason in SIGNALS)
    ).first()
    z_scores = {
        reason: greatest(
            col(reason) / max(stddevs[reason] or 0.0, _MIN_SPREAD), lit(0.0)
        )
        for reason in SIGNALS
    }
    top_signal = greatest(
        *(
            struct(z.alias("z"), lit(reason).alias("reason"))
            for reason, z in z_scores.items()
        )
    )
    return (
        residuals.join(
            user_quotas(users).withColumn("registered", lit(True)), "id", "left"
        )
        .withColumn("score", sqrt(sum(z**2 for z in z_scores.values())))
        .select(
            *user_days.columns,
            col("registered").isNotNull().alias("registered"),
            safe_ratio(col("total_bytes"), col("quota")).alias("quota_hours"),
            "score",
            when(col("score") > 0, top_signal["reason"]).alias("reason"),
            (col("score") >= threshold).alias("abnormal"),
        )
    )


def abnormal_user_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user-day for anomalies in volume, app usage and movement."""
    tables = Tables(spark, data_dir)
    return score_user_days(tables.usage_events, tables.user_metadata)
