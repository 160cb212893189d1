"""Test HyperMinHash sketches against their error bounds and near-duplicate groups against an all-pairs comparison."""

import random

import numpy as np
import pytest

from cellmeter.llm import hyperminhash, near_duplicates
from tests.llm.brute_force import find_near_duplicate_components, shingles
from tests.llm.support import (
    DOCUMENTS_ARROW_SCHEMA,
    documents,
    collect_sorted_by_doc_id,
    words,
)
from tests.support import assert_rows_equal, make_df


def sketch(hashes):
    return hyperminhash.build_sketch(np.sort(hashes))


def apply_random_edits(tokens, num_edits, seed):
    edited, rng = list(tokens), random.Random(seed)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{seed}"
    return edited


@pytest.mark.parametrize("size", [40, 1_000, 100_000])
def test_similarity_estimates_are_unbiased(size):
    estimates = []
    for seed in range(20):
        hashes = np.random.default_rng(seed).integers(
            1 << 64, size=size * 5 // 4, dtype=np.uint64
        )
        left_sketch = sketch(hashes[:size])
        right_sketch = sketch(hashes[-size:])
        estimates.append(
            hyperminhash.estimate_similarity(
                left_sketch, size, right_sketch[None], np.array([size])
            )[0]
        )
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.025)


def test_expected_collisions_match_observed_for_disjoint_sets():
    hash_sets = np.random.default_rng(0).integers(
        1 << 64, size=(300, 2_000), dtype=np.uint64
    )
    sketches = np.array([sketch(hashes) for hashes in hash_sets])
    collisions = (sketches[:150, None] == sketches[None, 150:]) & (sketches[150:] > 0)
    (expected,) = hyperminhash.expected_collisions(2_000, np.array([2_000]))
    assert collisions.sum(axis=2).mean() == pytest.approx(expected, rel=0.15)


@pytest.mark.parametrize(
    "similarity, tile_load", [(0.85, near_duplicates.TILE_LOAD), (0.8, 20_000)]
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, tile_load):
    monkeypatch.setattr(near_duplicates, "TILE_LOAD", tile_load)
    chain = [words(600, 1)[start : start + 200] for start in range(0, 400, 12)]
    edited_variants = [
        apply_random_edits(words(150, 2), 1 + seed % 4, seed) for seed in range(200)
    ]
    boilerplate = [
        words(100, 3) + words(14 + seed % 30, 1000 + seed) for seed in range(120)
    ]
    near_threshold = [
        words(104, 10 + seed)[:length]
        for seed in range(40)
        for length in (104, 82 + seed % 9)
    ]
    texts = [
        " ".join(tokens)
        for tokens in chain
        + edited_variants
        + boilerplate
        + near_threshold
        + [words(50, 4)] * 250
    ]
    texts += [
        "Two  words",
        "two\twords\n",
        "two",
        "É x",
        "é x",
        "a\N{NO-BREAK SPACE}b",
        "a b",
        None,
        None,
        "",
        " \n",
    ]
    random.Random(0).shuffle(texts)

    result = near_duplicates.group_near_duplicates(documents(spark, texts), similarity)
    expected = enumerate(
        zip(texts, find_near_duplicate_components(texts, similarity), strict=True)
    )
    assert collect_sorted_by_doc_id(result, "n_shingles", "component_id", "kept") == [
        (len(shingles(text)), component_id, component_id == doc_id)
        for doc_id, (text, component_id) in expected
    ]


def test_deduplicates_identical_rows_and_keeps_rows_with_null_id(spark):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [(1, "a"), (1, "a"), (2, "A"), (None, "a"), (3, None)]
    ]
    assert_rows_equal(
        near_duplicates.drop_near_duplicates(
            make_df(spark, DOCUMENTS_ARROW_SCHEMA, rows)
        ),
        [rows[0], rows[3], rows[4]],
    )
