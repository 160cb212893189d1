"""Test Poisson counts against the exact distribution and source mixtures against their target shares."""

import itertools
import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cellmeter.llm.mixing import mix_sources, poisson_quantile
from tests.llm.support import DOCUMENTS_ARROW_SCHEMA
from tests.support import make_df, collect_rows

SOURCE_SIZES = {"big": 9_000, None: 1_000, "tiny": 1, "unwanted": 100}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return make_df(
        spark,
        DOCUMENTS_ARROW_SCHEMA,
        [(doc_id, "text", "en", source, 4) for doc_id, source in enumerate(sources)],
    )


def test_poisson_quantile_inverts_cdf_across_rates(spark):
    def compute_exact_quantile(probability, rate):
        pmf = (
            math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
            for count in itertools.count()
        )
        cdf = enumerate(itertools.accumulate(pmf))
        return (
            next(
                count for count, cumulative_prob in cdf if cumulative_prob > probability
            )
            if rate
            else 0
        )

    cases = list(
        itertools.product(
            [1e-6, 0.3, 0.5, 0.9, 0.999999],
            [0.0, 0.001, 1.0, 7.5, 130.0, 800.0, 20_000.0],
        )
    )
    input_df = make_df(spark, {"u": pa.float64(), "rate": pa.float64()}, cases)
    counts_df = input_df.select(poisson_quantile(col("u"), col("rate")))
    assert collect_rows(counts_df) == [
        (compute_exact_quantile(*case),) for case in cases
    ]


def test_shuffled_mixture_matches_weights_and_is_independent_of_partitioning(docs):
    def collect_mixture(df):
        mixed_df = mix_sources(
            df, {"big": 2, None: 2, "tiny": 1, "absent": 9}, epochs=2
        )
        return collect_rows(
            mixed_df.select("shuffle_key", "source", "doc_id", "copy", "n_copies")
        )

    mixed_rows = collect_mixture(docs)
    assert mixed_rows == sorted(mixed_rows) == collect_mixture(docs.repartition(5))
    assert len(mixed_rows) == pytest.approx(2 * sum(SOURCE_SIZES.values()), rel=0.03)
    for sample in (mixed_rows, mixed_rows[:4_000]):
        shares = {
            source: count / len(sample)
            for source, count in Counter(row[1] for row in sample).items()
        }
        assert shares == pytest.approx({"big": 0.4, None: 0.4, "tiny": 0.2}, abs=0.025)
    copy_counts = {row[2]: row[4] for row in mixed_rows}
    assert sorted(row[2:4] for row in mixed_rows) == [
        (doc_id, copy)
        for doc_id in sorted(copy_counts)
        for copy in range(copy_counts[doc_id])
    ]


def test_uses_temperature_sampling_when_weights_are_omitted(docs):
    rates = dict(
        collect_rows(
            mix_sources(docs, temperature=2).select("source", "rate").distinct()
        )
    )
    assert rates[None] == pytest.approx(3 * rates["big"])


def test_zero_weights_return_no_rows_and_negative_weights_raise(docs):
    assert mix_sources(docs, {"big": 0}).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(docs, {"big": -1})
