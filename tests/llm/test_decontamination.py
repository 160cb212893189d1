"""Test that the prefix-filtered join finds exactly the same matches as a brute-force sliding window."""

from cellmeter.llm import decontamination
from cellmeter.llm.decontamination import find_contamination
from tests.llm.brute_force import contamination
from tests.llm.support import (
    ITEMS_ARROW_SCHEMA,
    documents,
    collect_sorted_by_doc_id,
    words,
)
from tests.support import make_df

BENCHMARK_ITEM = words(30, "item")


def test_hits_match_brute_force_for_items_of_every_length(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHINGLES_PER_BROADCAST", 40)
    items = [
        (length, " ".join(words(length, length)))
        for length in (1, 2, 4, 5, 6, 12, 13, 14)
    ]
    items += [
        (100, " ".join(BENCHMARK_ITEM)),
        (9, ", ".join(BENCHMARK_ITEM[10:])),
        (20, "la " * 15),
    ]
    items += [(21, None), (22, "?!"), (None, "no id")]
    texts = [
        f"{text} {' '.join(words(9, item_id))} {text}" for item_id, text in items
    ] + [text for _, text in items]
    texts += [
        " ".join(BENCHMARK_ITEM[start : start + length])
        for start in (0, 5, 17)
        for length in (12, 13, 20)
    ]
    texts += [
        "_".join(BENCHMARK_ITEM).title(),
        " ".join(BENCHMARK_ITEM).upper(),
        " ".join(reversed(BENCHMARK_ITEM)),
        "la " * 5_000,
        "la " * 12,
        "",
    ]

    result = find_contamination(
        documents(spark, texts), make_df(spark, ITEMS_ARROW_SCHEMA, items + items[:2])
    )
    assert collect_sorted_by_doc_id(result, "n_words", "n_hit", "item_ids") == list(
        contamination(texts, items)
    )


def test_flags_document_when_at_least_five_percent_of_words_match(spark):
    texts = [
        " ".join(BENCHMARK_ITEM[:13] + words(filler_count, 0))
        for filler_count in (247, 248)
    ] + [None]
    result = find_contamination(
        documents(spark, texts),
        make_df(spark, ITEMS_ARROW_SCHEMA, [(1, " ".join(BENCHMARK_ITEM))]),
    )
    assert collect_sorted_by_doc_id(result, "n_hit", "contaminated") == [
        (13, True),
        (13, False),
        (0, False),
    ]


def test_lower_containment_threshold_tolerates_changed_word_near_window_boundary(spark):
    texts = [
        " ".join([*BENCHMARK_ITEM[:index], "changed", *BENCHMARK_ITEM[index + 1 : 13]])
        for index in (0, 1, 2, 6, 11, 12)
    ]
    benchmark_df = make_df(
        spark, ITEMS_ARROW_SCHEMA, [(1, " ".join(BENCHMARK_ITEM[:13]))]
    )
    result = find_contamination(documents(spark, texts), benchmark_df, containment=0.75)
    assert collect_sorted_by_doc_id(result, "n_hit") == [
        (13,),
        (13,),
        (0,),
        (0,),
        (13,),
        (13,),
    ]


def test_empty_benchmark_produces_no_hits(spark):
    result = find_contamination(
        documents(spark, ["one two"]), make_df(spark, ITEMS_ARROW_SCHEMA, [])
    )
    assert collect_sorted_by_doc_id(
        result, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]
