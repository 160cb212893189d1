"""Mixes sources to target weights by Poisson replication, with built-in functions only."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cellmeter.llm.expressions import index_range, let, text_or_empty
from cellmeter.llm.tables import stored, temp_column_name
from cellmeter.operators.joins import join_lookup
from cellmeter.session import SHUFFLE_PARTITIONS_KEY

COPIES_PER_BLOCK = 256
# A Poisson variable strays further from its mean than this many deviations far less often than once in 2**53.
_MAX_STDDEVS = 10


def poisson_quantile(probability: Column, rate: Column) -> Column:
    """The least count whose cumulative Poisson probability exceeds ``probability``.

    The terms are taken relative to the least plausible count, because exp(-rate) underflows from 746 on.
    """
    spread = _MAX_STDDEVS * (sqrt(rate) + 1)
    least = greatest(floor(rate - spread), lit(0))

    def walk(limit: Column) -> Column:
        def step(state: Column, count: Column) -> Column:
            mass = state["mass"] + state["term"]
            below = state["below"] + (mass <= limit).cast("long")
            next_term = state["term"] * rate / (count + 1)
            return struct(
                next_term.alias("term"), mass.alias("mass"), below.alias("below")
            )

        start = struct(
            lit(1.0).alias("term"), lit(0.0).alias("mass"), least.alias("below")
        )
        return aggregate(sequence(least, ceil(rate + spread)), start, step)

    return let(probability * walk(lit(0.0))["mass"], lambda limit: walk(limit)["below"])


def compute_sampling_rates(
    docs: DataFrame,
    size: Column,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Each ``source`` with the mean number of copies, ``rate``, that gives it its share of the mixture."""
    sources = stored(docs.groupBy("source").agg(F.sum(size.cast("long")).alias("size")))
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        given = (
            when(col("source").eqNullSafe(source), float(share))
            for source, share in weights.items()
        )
        weight = coalesce(*given, lit(0.0))
    sources = sources.filter(col("size") > 0).withColumn("weight", weight)
    size_per_weight = (
        sources.agg(try_divide(epochs * F.sum("size"), F.sum("weight"))).first()[0]
        or 0.0
    )
    return sources.select(
        "source", (size_per_weight * col("weight") / col("size")).alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeats and thins documents so that each source has its target share, and shuffles them globally.

    ``weights`` are relative shares by source; a source that is not named gets none. Without them, shares
    follow each source's size to the power 1 / ``temperature``. The mixture is ``epochs`` times as large
    as the input, in expectation, measured by ``size``: UTF-8 bytes by default, or a column of token counts.

    Adds the source's ``rate``, the document's ``n_copies``, this ``copy`` from 0, and the ``shuffle_key``
    by which the result is ordered. All come from hashes of ``seed``, id and text, so a retried task
    draws the same. Equal rows draw equal counts, and each gets its copies. A null source is a source like
    any other. Null and empty texts have size 0, and a source of only these is left out.
    """
    if temperature <= 0 or not all(
        0 <= number < math.inf for number in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    rates = compute_sampling_rates(
        docs,
        octet_length(text_or_empty()) if size is None else size,
        weights,
        temperature,
        epochs,
    )
    draw = temp_column_name()
    block = temp_column_name()
    drawn = docs.withColumn(draw, xxhash64(lit(seed), "doc_id", "text")).drop("rate")
    count = poisson_quantile(shiftrightunsigned(draw, 11) / float(1 << 53), col("rate"))
    counted = join_lookup(drawn, rates, ["source"], "inner").withColumn(
        "n_copies", count
    )

    blocks = counted.withColumn(
        block, explode(index_range(ceil(col("n_copies") / COPIES_PER_BLOCK)))
    )
    if not rates.filter(col("rate") > COPIES_PER_BLOCK).isEmpty():
        # The few documents of a tiny source with a large weight would otherwise be copied by one task.
        blocks = blocks.repartition(
            int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)), draw, block
        )
    first = col(block) * COPIES_PER_BLOCK
    copies = blocks.withColumn(
        "copy",
        explode(sequence(first, F.least(first + COPIES_PER_BLOCK, "n_copies") - 1)),
    )
    return (
        copies.withColumn("shuffle_key", xxhash64(draw, "copy"))
        .drop(draw, block)
        .orderBy("shuffle_key")
    )
