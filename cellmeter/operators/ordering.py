"""Order-dependent operators that avoid sorting an entire key or table in a single task.

A window function shuffles all rows of a key to one task. These operators split the sort range into
blocks, process the blocks in parallel, and resolve cross-block results from one or two rows per block.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    zeroifnull,
)

from cellmeter.functions.clock import MINUTE, SECOND, slot

# A tick contains at most 20,000 distinct timestamps, regardless of the event rate.
TICK = SECOND / 50


def time_blocks(timestamp_col: str) -> list[Column]:
    """Return block expressions for ordering by time: single ticks, then intervals of 30,000 ticks."""
    return [slot(timestamp_col, TICK), slot(timestamp_col, 10 * MINUTE)]


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    blocks: Sequence[Column] = (),
) -> DataFrame:
    """Add ``previous`` and ``following`` structs holding the lag and lead of ``value_cols`` within each key.

    ``blocks`` partition the sort range from finest to coarsest, and only the first and last row of each
    block are passed to the next level. This requires rows to be unique on ``keys`` and ``order_by``.
    Without blocks, each key's rows are sorted in a single task.
    """
    value_struct = struct(*value_cols)
    is_boundary = col("previous").isNull() | col("following").isNull()
    unresolved = df.withColumns({"previous": lit(None), "following": lit(None)})

    def fill_neighbours(*block_cols: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *block_cols).orderBy(*order_by)
        return unresolved.withColumns(
            {
                "previous": coalesce("previous", lag(value_struct).over(window)),
                "following": coalesce("following", lead(value_struct).over(window)),
            }
        )

    resolved_parts = []
    for block in blocks:
        filled = fill_neighbours(block)
        resolved_parts.append(filled.filter(~is_boundary))
        unresolved = filled.filter(is_boundary)
    return reduce(DataFrame.unionByName, resolved_parts, fill_neighbours())


class Aggregator(NamedTuple):
    """An aggregate function paired with a function that merges two of its partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))
MAX = Aggregator(F.max, greatest)
MIN = Aggregator(F.min, least)

# Maps each output column name to its aggregator and input column.
AggregateSpecs = Mapping[str, tuple[Aggregator, str]]


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Column,
    block: Column,
    agg_specs: AggregateSpecs,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running aggregate per key for each entry in ``agg_specs``, excluding the current row.

    ``order_by`` must be unique within a key, and neither it nor the keys may be null. ``block`` must be
    non-decreasing in ``order_by`` and have bounded cardinality, because one task sorts a key's blocks.
    The input is read twice, so it should be materialized.
    """
    df = df.withColumn("block", block)
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_blocks = preceding_frame.partitionBy(*keys).orderBy("block")
    preceding_rows = preceding_frame.partitionBy(*keys, "block").orderBy(order_by)
    block_offsets = (
        df.groupBy(*keys, "block")
        .agg(
            *(
                aggregator.aggregate(input_col).alias(name)
                for name, (aggregator, input_col) in agg_specs.items()
            )
        )
        .withColumns(
            {
                name: aggregator.aggregate(name).over(preceding_blocks)
                for name, (aggregator, _) in agg_specs.items()
            }
        )
    )
    running_aggs = {
        name: aggregator.combine(
            col(name), aggregator.aggregate(input_col).over(preceding_rows)
        )
        for name, (aggregator, input_col) in agg_specs.items()
    }
    return (
        df.join(block_offsets, [*keys, "block"]).withColumns(running_aggs).drop("block")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based row number in ``place``.

    Spark optimizes this pattern into a limit that each task applies before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
