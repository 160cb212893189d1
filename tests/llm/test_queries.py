"""Check the reports and pipeline on realistic data against reference SQL, brute-force results or labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cellmeter.llm import queries
from tests.llm import brute_force
from tests.llm.support import DOCUMENTS_ARROW_SCHEMA, collect_sorted_by_doc_id
from tests.support import make_arrow_table, assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def folder(data_dirs):
    return data_dirs["realistic"]


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(collect_rows(table.select([0, table.column_names.index(column)])))
    )


@pytest.mark.parametrize("name", sorted(queries.sql_definitions()))
def test_report_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
        expected = conn.sql(queries.sql_definitions()[name]).to_arrow_table()
    result = getattr(queries, name)(spark, folder).toArrow()
    assert (
        result.column_names == expected.column_names
        and result.schema.types == expected.schema.types
    )
    assert_rows_equal(result, collect_rows(expected))


def test_repeated_passages_report_matches_brute_force(spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    deduplicated = brute_force.remove_repeated_spans(texts.values(), 400)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), deduplicated, strict=True
        )
    ]
    counts = brute_force.count_words_in_repeats(texts.values(), 51)
    expected = [(*row, count) for row, count in zip(expected, counts, strict=True)]
    assert_rows_equal(queries.repeated_passages(spark, folder), expected)


def test_reports_repeats_over_50_words_even_below_removal_threshold(spark, tmp_path):
    over_limit, at_limit = (
        " ".join(f"{letter}{index}" for index in range(count))
        for letter, count in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit} four",
        f"five {at_limit} six",
        f"seven {at_limit} eight",
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    pq.write_table(
        make_arrow_table(DOCUMENTS_ARROW_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    report_df = queries.repeated_passages(spark, str(tmp_path))
    assert collect_sorted_by_doc_id(report_df, "n_removed", "n_repeated_words") == [
        (0, 51),
        (0, 51),
        (0, 0),
        (0, 0),
    ]


def test_personal_data_report_matches_brute_force(spark, folder):
    def summarize_spans(spans):
        counts = (
            sum(kind == target_kind for kind, *_ in spans)
            for target_kind in brute_force.PII_PATTERNS
        )
        return (
            *counts,
            hashlib.sha256(
                ",".join("{}:{}:{}".format(*span) for span in spans).encode()
            ).hexdigest(),
        )

    expected = [
        summarize_spans(brute_force.base_personal_data(text))
        for text in read_column_by_id(folder, "documents", "text").values()
    ]
    report_df = queries.personal_data(spark, folder)
    assert (
        collect_sorted_by_doc_id(
            report_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
        )
        == expected
    )


def test_toxicity_scores_separate_classes_on_held_out_documents(spark, data_dirs):
    labels = read_column_by_id(data_dirs["large"], "labels", "toxic")
    scored_rows = collect_rows(
        queries.toxicity_scores(spark, data_dirs["large"]).select(
            "doc_id", "held_out", "score"
        )
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _ in scored_rows
    )
    held_out_rows = [
        (labels.get(doc_id), score)
        for doc_id, held_out, score in scored_rows
        if held_out
    ]
    clean_scores, toxic_scores = (
        np.array([score for label, score in held_out_rows if label == target_label])
        for target_label in (0, 1)
    )
    assert (
        np.mean(toxic_scores[:, None] > clean_scores) > 0.9
        and np.mean(toxic_scores >= 0.3) > 0.8
        and np.mean(clean_scores >= 0.3) < 0.02
    )


def test_pipeline_filters_deduplicates_decontaminates_and_redacts(spark, folder):
    texts = dict(
        collect_rows(corpus_pipeline.run(spark, folder).select("doc_id", "text"))
    )
    quality_labels = [
        label
        for doc_id, label in read_column_by_id(folder, "labels", "quality").items()
        if doc_id in texts
    ]
    hits = brute_force.contamination(
        texts.values(), read_column_by_id(folder, "benchmark", "text").items()
    )

    assert len(texts) > 400 and np.mean(quality_labels) > 0.97
    assert brute_force.find_near_duplicate_components(
        list(texts.values()), 0.8
    ) == list(range(len(texts)))
    assert all(20 * n_hit < n_words for n_words, n_hit, _ in hits)
    assert not any(map(brute_force.base_personal_data, texts.values()))
