"""Mergeable, bounded-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64


def distinct_sketch(column: str, precision: int = 14) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values, using at most ``2 ** precision`` bytes.

    The standard error is about ``1 / sqrt(2 ** precision)``, and small sets are counted exactly.
    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), precision)
