"""Check text statistics against a brute-force reference and robust distances against the generating distribution."""

import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest

from cellmeter.llm import covariance, quality
from cellmeter.llm.expressions import text_or_empty
from cellmeter.llm.quality import REPORTED_STATISTICS, judge_quality
from tests.llm.brute_force import text_statistics
from tests.llm.support import (
    DOCUMENTS_ARROW_SCHEMA,
    documents,
    collect_sorted_by_doc_id,
    generate_prose,
    words,
)
from tests.support import LONG, TEXT, make_df

POINT_FIELDS = {
    "doc_id": LONG,
    "cohorts": pa.list_(TEXT),
    "vector": pa.list_(pa.float64()),
}


def test_statistics_and_base_rules_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A\n", "\n", "#|", "😀", "\t", "\r\n", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    texts += [" ".join(words(5, 0) * 2 + words(size, 1)) for size in (39, 40)]
    texts += [None, "a " * 6, generate_prose(9, 2), generate_prose(10, 2)]
    expected = [
        (*counts, counts[0] < 10 or 5 * counts[4] > counts[0])
        for counts in map(text_statistics, texts)
    ]
    assert (
        collect_sorted_by_doc_id(
            judge_quality(documents(spark, texts), min_cohort=1_000),
            *REPORTED_STATISTICS,
            "base_failed",
        )
        == expected
    )


def test_counts_uppercase_and_non_letters_across_unicode_scripts(spark):
    texts = [
        "".join(random.Random(seed).choices("az AZ\t\n.7éÉΣσ漢😀\u0301\xa0", k=seed))
        for seed in range(60)
    ]
    categories_per_text = [
        [unicodedata.category(char) for char in text if char not in " \t\n"]
        for text in texts
    ]
    expected = [
        (
            categories.count("Lu"),
            sum(category[0] not in "LM" for category in categories),
        )
        for categories in categories_per_text
    ]
    stats_df = documents(spark, texts).withColumn(
        "counts", quality.text_statistics(text_or_empty())
    )
    assert (
        collect_sorted_by_doc_id(
            stats_df.select("doc_id", "counts.*"), "n_capitals", "n_non_letters"
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [covariance.BROADCAST_BYTES, 200])
def test_covariance_estimate_is_robust_to_one_third_outliers(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(covariance, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(0)
    standard_normal = rng.normal(size=(2_000, 3))
    inliers = standard_normal @ np.array([[1, 0.9, 0], [0, 0.3, 0.5], [0, 0, 2]]) + 5
    outliers = rng.normal([8, 2, 5], 0.5, size=(1_000, 3))
    points = np.concatenate([inliers, outliers]).tolist()
    rows = [
        (doc_id, ["tiny" if doc_id < 5 else "main", "all"], point)
        for doc_id, point in enumerate(points)
    ]

    distances_df = covariance.with_robust_distances(
        make_df(spark, POINT_FIELDS, rows), [0.01] * 3, support=0.6, min_cohort=50
    )
    distances = np.ravel(collect_sorted_by_doc_id(distances_df, "distance"))
    assert distances[:2_000] == pytest.approx(
        np.linalg.norm(standard_normal, axis=1), abs=0.3
    )
    assert np.mean(distances[2_000:] > 7) > 0.99


def test_quality_outliers_are_detected_per_source(spark):
    def make_table_text(seed):
        return " | ".join(words(80, seed))

    repetitive_text = " ".join(f"{word} " * 3 for word in words(30, 0))
    low_quality_texts = [
        make_table_text(0),
        generate_prose(80, 0).upper(),
        "$$$ ".join(words(80, 0)),
        repetitive_text,
    ]
    cases = [("web", generate_prose(12 + 9 * seed, seed), True) for seed in range(80)]
    cases += [("web", text, False) for text in low_quality_texts * 4]
    cases += [("tables", make_table_text(seed), True) for seed in range(50)] + [
        ("tables", generate_prose(80, 0), False)
    ]
    rows = [
        (doc_id, text, "en", source, None)
        for doc_id, (source, text, _) in enumerate(cases)
    ]
    assert collect_sorted_by_doc_id(
        judge_quality(make_df(spark, DOCUMENTS_ARROW_SCHEMA, rows)), "kept"
    ) == [(should_keep,) for *_, should_keep in cases]
