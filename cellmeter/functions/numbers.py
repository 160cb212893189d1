"""Arithmetic on byte counts that avoids precision loss and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    log2,
    signum,
    when,
)

_BUCKETS_PER_DOUBLING = 256


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative integer and round down, without the precision loss of ``/``."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide like ``floor_div``, but round up."""
    return floor_div(dividend + divisor - 1, divisor)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to the range ``[lower, upper]``."""
    return least(greatest(value, lit(lower)), lit(upper))


def log_bucket(value: Column | str) -> Column:
    """Map a 64-bit integer to one of at most 33,000 ordered log-scale buckets, each about 0.3% wide.

    Byte counts are heavy-tailed, so log-scale buckets distribute them evenly without sampling the data.
    """
    return (signum(value) * log2(F.abs(value) + 1.0) * _BUCKETS_PER_DOUBLING).cast(
        "int"
    )
