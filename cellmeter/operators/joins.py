"""Null-safe joins and helpers for handling skewed join keys."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from cellmeter.functions.numbers import total
from cellmeter.session import materialize

BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 50_000
MIN_HOT_ROWS = 2_000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe key equality, so null matches null. Supports inner, left, semi and anti joins."""
    right_key_aliases = {key: f"{key}_{uuid.uuid4().hex}" for key in on}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_condition, how
    ).drop(*right_key_aliases.values())


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hashes of keys with too many rows for a single task, as ``hot_key``.

    A hot key accounts for more than ``1 / MAX_HOT_KEYS`` of all rows, so the result has fewer than
    ``MAX_HOT_KEYS`` rows and is safe to broadcast regardless of input size.
    """
    key_counts = df.groupBy(xxhash64(*on).alias("hot_key")).count()
    is_hot = col("count") > greatest(
        key_counts.agg(F.sum("count")).scalar() / MAX_HOT_KEYS, lit(MIN_HOT_ROWS)
    )
    return broadcast(materialize(key_counts.filter(is_hot).select("hot_key")))


def split_by_hot_keys(
    df: DataFrame, on: Sequence[str], hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into hot-key rows and all other rows without a shuffle. ``hot`` comes from ``find_hot_keys``."""
    is_hot = xxhash64(*on) == col("hot_key")
    return df.join(hot, is_hot, "semi"), df.join(hot, is_hot, "anti")


def fits_broadcast(lookup: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether the lookup is small enough for ``join_lookup`` to broadcast it and avoid a shuffle."""
    return (
        lookup.select(total(octet_length(to_json(struct("*"))))).first()[0]
        <= broadcast_bytes
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Null-safe join unaggregated rows to a lookup table with one row per key and matching key types.

    The lookup is broadcast if its measured size is within ``broadcast_bytes``. Otherwise, hot keys use
    a broadcast join against their bounded subset of the lookup, and only the remaining rows are shuffled.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup, broadcast_bytes):
        return join_null_safe(df, broadcast(lookup), on, how)

    hot_keys = find_hot_keys(df, on)
    hot_rows, other_rows = split_by_hot_keys(df, on, hot_keys)
    hot_lookup, other_lookup = split_by_hot_keys(lookup, on, hot_keys)
    return join_null_safe(hot_rows, broadcast(hot_lookup), on, how).unionByName(
        join_null_safe(other_rows, other_lookup.hint("merge"), on, how)
    )
