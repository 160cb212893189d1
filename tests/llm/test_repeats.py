"""Check suffix arrays against a naive sort and substring deduplication against brute-force window counts."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm import repeats
from cellmeter.llm.suffix_array import sort_suffixes
from tests.llm.brute_force import count_words_in_repeats, remove_repeated_spans
from tests.llm.support import documents, collect_sorted_by_doc_id, generate_prose, words


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.sampled_from([0, 1, 97, 97, 98, 255]), min_size=8).map(bytes),
    st.integers(1, 8),
    st.data(),
)
def test_sorts_any_suffix_subset_and_computes_lcp(block, depth, data):
    starts = sorted(data.draw(st.sets(st.integers(0, len(block) - depth), min_size=1)))
    suffix_array, lcp = sort_suffixes(block, np.array(starts), depth)
    prefixes = [block[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == starts and prefixes == sorted(prefixes)
    assert list(lcp) == [
        len(os.path.commonprefix(prefixes[index : index + 2]))
        for index in range(len(suffix_array) - 1)
    ]


def assert_matches_brute_force(spark, texts, width):
    deduplicated_df = repeats.remove_repeats(documents(spark, texts), width)
    rows = collect_sorted_by_doc_id(
        deduplicated_df, "removed_spans", "n_removed", "kept_bytes"
    )
    actual = [
        ([(span["start"], span["end"]) for span in spans], n_removed, kept_bytes)
        for spans, n_removed, kept_bytes in rows
    ]
    expected = remove_repeated_spans(texts, width)
    assert actual == [
        (spans, sum(end - start for start, end in spans), kept_bytes)
        for spans, kept_bytes in expected
    ]
    return actual


def test_removes_repeats_of_at_least_400_bytes_within_and_across_documents(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=1000))
    texts = [f"1{passage[:400]}2", f"3{passage[:400]}4", f"5{passage[:399]}6"]
    texts += [
        passage[500:750],
        passage[750:],
        passage[500:],
        generate_prose(90, 1) + "|" + generate_prose(90, 1),
    ]
    texts += [
        "ab" * 201,
        "x" * 400,
        "y" * 401,
        "é" + generate_prose(90, 2),
        "©" + generate_prose(90, 2),
    ]
    texts += [
        None,
        "",
        generate_prose(40_000, 3),
        generate_prose(40_000, 3)[70_000:200_000],
        "z" * 300_000,
    ]
    actual = assert_matches_brute_force(spark, texts, 400)
    assert (
        actual[0] == ([(1, 401)], 400, b"12")
        and [n_removed for _, n_removed, _ in actual[2:6]] == [0] * 4
    )


@pytest.mark.parametrize("width", [1, 14])
def test_splitting_skewed_anchors_finds_all_repeats(spark, monkeypatch, width):
    monkeypatch.setattr(repeats, "MAX_PIECES_PER_ANCHOR", 3)
    rng = random.Random(width)
    fragments = [*"a" * 9, *"b" * 9, "c", "common passage"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(150)]
    assert_matches_brute_force(spark, [*texts, "?"], width)


def run_repeated_word_count(spark, texts, width):
    counts_df = repeats.remove_repeats(documents(spark, texts), report_words=width)
    return [
        count for (count,) in collect_sorted_by_doc_id(counts_df, "n_repeated_words")
    ]


def test_counts_repeated_words_regardless_of_length_and_spacing(spark):
    passage = words(51, 1)
    split_passage = words(60, 2)
    repeated_passage = words(55, 3)
    long_passage = words(120_000, 4)
    texts = [
        " ".join(passage),
        "\t\r\n ".join(passage),
        " ".join(passage).upper(),
        "\u00a0".join(passage),
    ]
    texts += map(
        " ".join,
        [
            split_passage,
            split_passage[:30],
            split_passage[30:],
            [*repeated_passage, "|", *repeated_passage],
            long_passage,
            long_passage[90_000:110_000],
        ],
    )
    texts += [None, "", " \n", "z" * 1_000, "a " * 51, "b " * 52]
    expected = [51, 51, 0, 0, 0, 0, 0, 110, 20_000, 20_000, 0, 0, 0, 0, 0, 52]
    assert run_repeated_word_count(spark, texts, 51) == expected


@pytest.mark.parametrize("width", [1, 14])
def test_splitting_skewed_anchors_preserves_repeated_word_counts(
    spark, monkeypatch, width
):
    monkeypatch.setattr(repeats, "MAX_PIECES_PER_ANCHOR", 3)
    rng = random.Random(width)
    fragments = [*"a" * 9, *"b" * 9, "c", " ".join("commonpassages")]
    texts = [
        *(" ".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(150)),
        "?",
    ]
    assert run_repeated_word_count(spark, texts, width) == list(
        count_words_in_repeats(texts, width)
    )
