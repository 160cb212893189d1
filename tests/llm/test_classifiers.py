"""Test the trained filters on held-out examples. All URLs, insults and license notices are synthetic."""

import random

import pyarrow as pa
import pytest

from cellmeter.llm.licenses import scan_licenses
from cellmeter.llm.queries import URL_RULES
from cellmeter.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from cellmeter.llm.urls import (
    Rule,
    apply_rules,
    filter_urls,
    lexical_features,
    train_url_model,
)
from tests.llm.support import documents, collect_sorted_by_doc_id, generate_prose, words
from tests.support import INT, LONG, TEXT, make_df, collect_rows

LABEL_FIELDS = {"doc_id": LONG, "toxic": INT}
URL_FIELDS = {"url": TEXT, "blocked": pa.bool_()}


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/1": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "x\n://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://É.org:80/": ("É.org:80", "/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result = apply_rules(
        make_df(spark, {"url": TEXT}, [(url,) for url in cases]), URL_RULES
    )
    assert {url: tuple(rest) for url, *rest in collect_rows(result)} == cases


def test_lexical_features_match_hand_computed_values(spark):
    urls_df = make_df(spark, {"url": TEXT}, [("x://a.a1/b/b?utm_a=1&c=%20",)])
    ((features,),) = collect_rows(urls_df.select(lexical_features(urls_df["url"])))
    assert features[:7] + features[8:] == pytest.approx(
        [26, 4, 4, 14, 4 / 26, 0.25, 0, 1.5, 1, 2, 2, 2, 1, 0, 1]
    )


def test_url_model_blocks_unseen_generated_hosts_unless_overridden_by_rule(spark):
    def make_labeled_url(seed):
        name, *path = words(4, seed)
        if seed % 3:
            return f"https://{name}.example/{'/'.join(path[: seed % 4])}", False
        return (
            f"http://{name}-{random.Random(seed).getrandbits(32):x}.example/{path[0]}",
            True,
        )

    train_df = make_df(
        spark, URL_FIELDS, [*map(make_labeled_url, range(900)), ("unlabelled", None)]
    )
    model = train_url_model(train_df, max_examples=400, n_trees=8)
    holdout_df = make_df(
        spark,
        URL_FIELDS,
        [
            *map(make_labeled_url, range(1_000, 1_300)),
            ("http://ab-0123abcd.trusted.test/a", False),
        ],
    )
    predictions = collect_rows(
        filter_urls(holdout_df, [Rule("allow", "trusted.test")], model).select(
            "blocked", "verdict", "rule"
        )
    )
    assert (
        sum(blocked == (verdict == "block") for blocked, verdict, _ in predictions)
        >= 295
    )
    assert (False, "allow", "trusted.test/") in predictions


def test_model_trained_on_document_labels_locates_toxic_sentences(spark):
    def make_insult(seed):
        return f"{' '.join(words(3, seed))} {['dolt', 'NINNY', 'oaf'][seed % 3]} {words(1, -seed)[0]}!"

    insults = {seed: make_insult(seed + 1) for seed in range(0, 500, 5)}
    texts = [
        f"{generate_prose(24, seed)} {insults.get(seed, '')} {generate_prose(seed, seed + 7)}"
        for seed in range(500)
    ]
    docs = documents(spark, [*texts, generate_prose(20_000, 0), None, ""])
    labels = [(seed, int(seed % 5 == 0)) for seed in range(400)] + [
        (401, None),
        (9_999, 1),
        (None, 1),
    ]
    model = train_toxicity_model(
        docs, make_df(spark, LABEL_FIELDS, labels), max_documents=500
    )

    predictions = collect_sorted_by_doc_id(
        score_toxicity(docs, model), "predicted", "offending", "score"
    )
    assert [predicted for predicted, *_ in predictions[400:]] == [
        int(seed % 5 == 0) for seed in range(400, 500)
    ] + [0] * 3
    for seed in range(400, 500, 5):
        assert [
            texts[seed][span["start"] : span["end"]] for span in predictions[seed][1]
        ] == [make_insult(seed + 1)]
    assert predictions[-2:] == [(0, [], 0.0)] * 2


def test_combines_sentence_scores_with_noisy_or():
    assert ToxicityModel({"oaf": 50.0}, -50.0).judge("Oaf. Fine. Oaf oaf!", 0.3) == (
        0.75,
        [(0, 4, 0.5), (11, 19, 0.5)],
    )


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, label):
    docs = documents(spark, [generate_prose(20, 0), generate_prose(20, 1)])
    model = train_toxicity_model(docs, make_df(spark, LABEL_FIELDS, [(0, label)]))
    assert (
        collect_sorted_by_doc_id(score_toxicity(docs, model), "predicted")
        == [(label,)] * 2
    )


def test_classifies_reworded_notices_and_marks_unrecognized_licenses_unknown(spark):
    cases = {
        "Our code is offered to you under the MIT licence.": ["MIT"],
        "# Covered by the GNU Lesser General\n# Public License, version 2.1.": ["LGPL"],
        "You may copy it under the GNU GENERAL PUBLIC LICENSE.": ["GPL"],
        "The server is under the GNU Affero General Public License v3.": ["AGPL"],
        "Photos: CC BY-SA 2.5.\nCode: Apache License 2.0.": ["CC-BY-SA", "Apache"],
        "Shared under CC BY-NC-SA 3.0 terms.": ["CC-BY-NC"],
        "Text under CC BY 4.0.": ["CC-BY"],
        "(c) 2020 Example Ltd. All rights reserved.": ["proprietary"],
        "Licensed under the Frobnitz Community License.": ["unknown"],
        "He lost his fishing license.": [],
        "MIT researchers reserved a table for the general meeting.": [],
        "": [],
    }
    texts = [
        f"{generate_prose(40, seed)}\n{notice}\n{generate_prose(40, -seed)}"
        for seed, notice in enumerate(cases)
    ]
    actual = collect_sorted_by_doc_id(
        scan_licenses(documents(spark, texts)), "notices.family", "licenses"
    )
    assert actual == [
        (families, sorted(set(families) - {"unknown"})) for families in cases.values()
    ]
