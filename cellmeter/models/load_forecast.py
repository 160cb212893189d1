"""Forecast each antenna's hourly traffic.

Loads are modelled as ``ln(1 + bytes)``, with 0 for an hour without traffic. A forecast is the sum of
the antenna's level, network-wide seasonality by hour and day type (weekday or weekend), and the
antenna's residuals, both across all days and for that day type. Residuals are noisy, so they are
shrunk towards zero by the fraction of their variance that day-to-day noise explains.
"""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    date_diff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from cellmeter.functions.clock import (
    DAY,
    HOUR,
    hour_of_day,
    timestamp_literal,
    slot,
    time_bucket_start,
    utc_date,
)
from cellmeter.functions.numbers import clamp, total
from cellmeter.operators.events import with_hour_start, filter_not_null
from cellmeter.operators.joins import join_lookup
from cellmeter.session import materialize
from cellmeter.sources.tables import Tables

log = logging.getLogger(__name__)

HORIZON_HOURS = 48
HALF_LIFE = 28 * DAY
_SATURDAY = 5
# Exponent that controls how sharply a day is down-weighted when its trailing week has little traffic.
_STEEPNESS = 10
_SEASONAL_KEYS = ["antenna_id", "weekend", "time_of_day"]


def forecast_loads(
    archive: DataFrame,
    start: datetime,
    hours: int = HORIZON_HOURS,
    half_life: timedelta = HALF_LIFE,
) -> DataFrame:
    """Return hourly forecast and actual bytes from ``start``, for every antenna seen before it.

    The model is trained on all prior days, with a weight that halves every ``half_life``.
    """
    loads = materialize(
        with_hour_start(filter_not_null(archive, "antenna_id"))
        .filter(col("hour_start") < timestamp_literal(start + hours * HOUR))
        .groupBy("antenna_id", "hour_start")
        .agg(total(greatest("bytes", lit(0))).alias("actual_bytes"))
    )
    history = loads.filter(col("hour_start") < timestamp_literal(start)).withColumn(
        "day", utc_date("hour_start")
    )
    buckets = _with_expected_load(
        materialize(
            _cells(history, materialize(_day_weights(history, start, half_life)))
        )
    )

    def is_in_bucket(hour: Column) -> Column:
        return (hour % 24 == col("time_of_day")) & (
            _is_weekend(utc_date(time_bucket_start(hour, HOUR))) == col("weekend")
        )

    first_hour = slot(timestamp_literal(start), HOUR)
    return (
        buckets.withColumn(
            "hour",
            explode(
                F.filter(sequence(first_hour, first_hour + hours - 1), is_in_bucket)
            ),
        )
        .withColumn("hour_start", time_bucket_start(col("hour"), HOUR))
        .withColumn("forecast_bytes", expm1(greatest("expected", lit(0.0))))
        .join(loads, ["antenna_id", "hour_start"], "left")
        .fillna({"actual_bytes": 0})
        .select("antenna_id", "hour_start", "actual_bytes", "forecast_bytes")
    )


def _is_weekend(day: Column | str) -> Column:
    return weekday(day) >= _SATURDAY


def _day_weights(
    history: DataFrame, start: datetime, half_life: timedelta
) -> DataFrame:
    """Compute the archive ``coverage`` of each ``day``, and a ``weight`` that combines coverage with time decay.

    Coverage is based on the busiest day of the trailing week. Low-traffic weekends therefore get full coverage,
    while days before the archive began, which contain only late events and clock resets, get almost none.
    """
    daily_counts = history.groupBy("day").count()
    typical_count = daily_counts.agg(F.sum(col("count") ** 2) / F.sum("count")).scalar()
    trailing_counts = daily_counts.withColumn(
        "day", explode(sequence("day", date_add("day", 6)))
    )
    age_days = date_diff(utc_date(timestamp_literal(start - HOUR)), "day")
    coverage = least(F.max("count") / typical_count, lit(1.0)) ** _STEEPNESS
    daily_coverage = (
        trailing_counts.filter(age_days >= 0)
        .groupBy("day")
        .agg(coverage.alias("coverage"))
    )
    weight = col("coverage") * 0.5 ** (age_days / (half_life / DAY))
    return daily_coverage.withColumns({"weight": weight, "weekend": _is_weekend("day")})


def _cells(history: DataFrame, day_weights: DataFrame) -> DataFrame:
    """Compute the weighted ``mean`` and mean ``square`` of log load by day type and hour (48 buckets per antenna).

    Each row also has its day type's total ``weight`` and coverage-adjusted number of ``days``.
    """
    log_load = log1p("actual_bytes")
    observed = join_lookup(history, day_weights, ["day"], "inner").withColumn(
        "time_of_day", hour_of_day("hour_start")
    )
    observed = observed.select(
        *_SEASONAL_KEYS,
        (col("weight") * log_load).alias("mean"),
        (col("weight") * log_load**2).alias("square")
    )
    antenna_day_types = (
        history.select("antenna_id")
        .distinct()
        .withColumn("weekend", explode(lit([False, True])))
    )
    full_grid = antenna_day_types.withColumn(
        "time_of_day", explode(sequence(lit(0), lit(23)))
    )

    totals_by_day_type = {
        row[0]: row[1:]
        for row in day_weights.groupBy("weekend").sum("weight", "coverage").collect()
    }
    weekday_totals, weekend_totals = (
        lit(list(totals_by_day_type.get(is_weekend, (0.0, 0.0))))
        for is_weekend in (False, True)
    )
    totals = when(col("weekend"), weekend_totals).otherwise(weekday_totals)
    means = (
        zeroifnull(try_divide(F.sum(name), totals[0])).alias(name)
        for name in ("mean", "square")
    )
    buckets = (
        observed.unionByName(full_grid, allowMissingColumns=True)
        .groupBy(*_SEASONAL_KEYS)
        .agg(*means)
    )
    return buckets.withColumns({"weight": totals[0], "days": totals[1]})


def _with_expected_load(buckets: DataFrame) -> DataFrame:
    """Add the ``expected`` log load of each seasonal bucket."""
    antenna_hour_window = Window.partitionBy("antenna_id", "time_of_day")
    antenna_window = Window.partitionBy("antenna_id")

    def pool_day_types(name: str) -> Column:
        weighted_sum = F.sum(col("weight") * col(name)).over(antenna_hour_window)
        return zeroifnull(
            try_divide(weighted_sum, F.sum("weight").over(antenna_hour_window))
        )

    buckets = buckets.repartition("antenna_id").withColumns(
        {
            "any_mean": pool_day_types("mean"),
            "any_square": pool_day_types("square"),
            "any_days": F.sum("days").over(antenna_hour_window),
        }
    )
    buckets = buckets.withColumn("level", avg("any_mean").over(antenna_window))
    # A day type with almost no history falls back to the seasonality pooled over all days.
    day_type_effect = avg(
        least("days", lit(1.0)) * (col("mean") - col("any_mean"))
    ).alias("of_kind")
    seasonality = buckets.groupBy(_SEASONAL_KEYS[1:]).agg(
        avg(col("any_mean") - col("level")).alias("usual"), day_type_effect
    )
    buckets = join_lookup(buckets, seasonality, _SEASONAL_KEYS[1:], "inner")

    pooled_residual = col("any_mean") - col("level") - col("usual")
    pooled_shrinkage = buckets.agg(
        _shrinkage_factor(pooled_residual, "any_mean", "any_square", "any_days")
    ).first()[0]
    pooled_estimate = (
        col("level")
        + col("usual")
        + col("of_kind")
        + pooled_shrinkage * pooled_residual
    )
    residual = col("mean") - pooled_estimate
    shrinkage_factors = dict(
        buckets.groupBy("weekend")
        .agg(_shrinkage_factor(residual, "mean", "square", "days"))
        .collect()
    )
    shrinkage = when(col("weekend"), shrinkage_factors.get(True, 0.0)).otherwise(
        shrinkage_factors.get(False, 0.0)
    )
    return buckets.withColumn("expected", pooled_estimate + shrinkage * residual)


def _shrinkage_factor(
    residual: Column, mean_col: str, square_col: str, days_col: str
) -> Column:
    """Estimate the fraction of residual variance not explained by sampling noise, given the number of days observed."""
    sampling_variance = when(
        col(days_col) > 1.5,
        (col(square_col) - col(mean_col) ** 2) / (col(days_col) - 1),
    )
    return clamp(
        zeroifnull(1 - try_divide(avg(sampling_variance), avg(residual**2))), 0.0, 1.0
    )


def mean_squared_log_error(forecasts: DataFrame) -> float | None:
    """Return the mean squared difference between forecast and actual ``ln(1 + bytes)``."""
    return forecasts.agg(
        avg((log1p("forecast_bytes") - log1p("actual_bytes")) ** 2)
    ).first()[0]


def antenna_load_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 2, tzinfo=UTC),
) -> DataFrame:
    """Forecast each antenna's hourly traffic for the two days from ``start`` and log the error on those held-out days."""
    forecasts = forecast_loads(Tables(spark, data_dir).usage_archive, start)
    log.info(
        "mean squared log error on the held-out hours: %s",
        mean_squared_log_error(forecasts),
    )
    return forecasts
