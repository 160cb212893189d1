"""UTC time arithmetic.

Spark's ``year``, ``hour`` and ``date_trunc`` use the session time zone. These functions use epoch
offsets instead, so an event is assigned to the same hour regardless of which session processes it.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    date_from_unix_date,
    dayofmonth,
    lit,
    make_date,
    month,
    pmod,
    timestamp_micros,
    trunc,
    try_add,
    unix_date,
    unix_micros,
    when,
    year,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_HOURS_IN_400_YEARS = 146_097 * 24


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def hours_since_epoch(dt: datetime) -> int:
    """Return the number of hours from the epoch to ``dt``, rounded down."""
    return (as_utc(dt) - EPOCH) // HOUR


def calendar_of(hour: int) -> tuple[int, int, int, int]:
    """Convert an epoch hour to ``(year, month, day, hour)``, supporting years beyond Python's limit of 9999."""
    cycles, remaining_hours = divmod(hour, _HOURS_IN_400_YEARS)
    dt = EPOCH + remaining_hours * HOUR
    return dt.year + 400 * cycles, dt.month, dt.day, dt.hour


def timestamp_literal(dt: datetime) -> Column:
    """Return a datetime as a UTC timestamp literal."""
    return lit(as_utc(dt))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, returning null on overflow."""
    return timestamp_micros(try_add(unix_micros(timestamp), lit(to_micros(duration))))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the time bucket containing a timestamp. Bucket 0 starts at the epoch."""
    epoch_micros = unix_micros(timestamp)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return timestamp_micros(bucket_index.cast("long") * to_micros(width))


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned time bucket."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def month_start(timestamp: Column | str) -> Column:
    """Return the first date of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def start_of_day(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC on a date."""
    return time_bucket_start(unix_date(date), DAY)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(slot(timestamp, HOUR), lit(24)).cast("int")


def calendar_parts(timestamp: Column | str) -> list[Column]:
    """Return the UTC ``year``, ``month``, ``day`` and ``hour`` columns for a timestamp."""
    date = utc_date(timestamp)
    return [
        year(date).alias("year"),
        month(date).alias("month"),
        dayofmonth(date).alias("day"),
        hour_of_day(timestamp).alias("hour"),
    ]


def hour_start_from_partitions() -> Column:
    """Return the start of the hour given by ``year``, ``month``, ``day`` and ``hour``, or null if they are invalid.

    The expression references only partition columns, so filtering the archive on it enables partition pruning.
    """

    def null_if_out_of_range(col_name: str, lower: int, upper: int) -> Column:
        return when(col(col_name).between(lower, upper), col(col_name))

    first_of_month = make_date(
        null_if_out_of_range("year", 1, 9999),
        null_if_out_of_range("month", 1, 12),
        lit(1),
    )
    date = date_add(first_of_month, null_if_out_of_range("day", 1, 31) - 1)
    is_valid_day = (col("day") <= 28) | (dayofmonth(date) == col("day"))
    return when(
        is_valid_day,
        time_bucket_start(
            unix_date(date) * 24 + null_if_out_of_range("hour", 0, 23), HOUR
        ),
    )
