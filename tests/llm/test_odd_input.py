"""Edge cases for every operator and stage: nulls, empty and long texts, duplicates, name collisions and empty input."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

import corpus_pipeline
from cellmeter.llm.decontamination import find_contamination
from cellmeter.llm.licenses import scan_licenses
from cellmeter.llm.mixing import mix_sources
from cellmeter.llm.near_duplicates import group_near_duplicates
from cellmeter.llm.pii import find_personal_data
from cellmeter.llm.quality import judge_quality
from cellmeter.llm.queries import URL_RULES
from cellmeter.llm.repeats import remove_repeats
from cellmeter.llm.tokens import count_tokens
from cellmeter.llm.toxicity import score_toxicity, train_toxicity_model
from cellmeter.llm.urls import filter_urls
from tests.llm.support import (
    DOCUMENTS_ARROW_SCHEMA,
    ITEMS_ARROW_SCHEMA,
    generate_prose,
    vocabulary,
)
from tests.support import make_arrow_table, make_df, get_physical_plan, collect_rows

EDGE_CASE_ROWS = [
    *[(1, generate_prose(80, 1), "en", "web", 1)] * 2,
    (2, generate_prose(80, 1), "en", None, None),
    (3, generate_prose(60_000, 3), None, "web", -1),
    (4, "", "", "", 0),
    (5, None, "en", "web", 5),
    (5, " \n", "en", "web", 5),
    (None, generate_prose(30, 6), "en", "web", 6),
    *[(None,) * 5] * 2,
]
BENCHMARK = [(1, generate_prose(16, 1))]
# Names of the operators' intermediate columns and of some of their output columns.
INTERNAL_COLUMN_NAMES = (
    "row doc draw size weight words node component bytes origin a.b".split()
)
INTERNAL_COLUMN_NAMES += ["label", "features", "probability", "prediction"]
OUTPUT_COLUMN_NAMES = "kept copy rate score n_words n_hit n_removed spans verdict host n_tokens licenses".split()

OPERATORS = {
    "urls": lambda docs: filter_urls(
        docs.withColumn("url", expr("'x://example.org/en/' || doc_id")), URL_RULES
    ),
    "repeats": remove_repeats,
    "licenses": scan_licenses,
    "near_duplicates": group_near_duplicates,
    "tokens": lambda docs: count_tokens(docs, vocabulary("word_bpe_49k.json")),
    "contamination": lambda docs: find_contamination(
        docs, make_df(docs.sparkSession, ITEMS_ARROW_SCHEMA, BENCHMARK)
    ),
    "personal_data": find_personal_data,
    "quality": judge_quality,
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, docs.withColumn("toxic", col("doc_id") % 2))
    ),
    "mixing": lambda docs: mix_sources(docs, epochs=20),
}
JVM_ONLY_OPERATORS = ("contamination", "quality", "mixing")
STAGES = dict(corpus_pipeline.STAGES)
# The doc_ids from EDGE_CASE_ROWS that each filtering stage should retain.
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [1, 1, 2, 3, None],
    "near_duplicates": [1, 3, 4, 5, 5, None, None],
    "decontamination": [3, 4, 5, 5, None, None, None],
    "personal_data": [row[0] for row in EDGE_CASE_ROWS],
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run all operators and stages in a thread pool and yield (plan, table) futures keyed by (name, input row count)."""
    data_dir = tmp_path_factory.mktemp("benchmark")
    pq.write_table(
        make_arrow_table(ITEMS_ARROW_SCHEMA, BENCHMARK), data_dir / "benchmark.parquet"
    )
    transforms = OPERATORS | {
        f"stage {name}": partial(stage, spark, sf_dir=str(data_dir))
        for name, stage in STAGES.items()
    }
    colliding_columns = dict.fromkeys(
        INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES, lit("mine")
    )

    def run_transform(transform, rows):
        result_df = transform(
            make_df(spark, DOCUMENTS_ARROW_SCHEMA, rows).withColumns(colliding_columns)
        )
        return get_physical_plan(result_df), result_df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, len(rows)): pool.submit(run_transform, transform, rows)
            for name, transform in transforms.items()
            for rows in (EDGE_CASE_ROWS, [])
        }


def check_edge_case_and_empty_results(outcomes, name):
    (plan, edge_case_result), (_, empty_result) = (
        outcomes[name, row_count].result() for row_count in (len(EDGE_CASE_ROWS), 0)
    )
    assert (
        empty_result.num_rows == 0
        and empty_result.column_names == edge_case_result.column_names
    )
    return plan, edge_case_result


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_input_rows_and_columns(outcomes, name):
    plan, result = check_edge_case_and_empty_results(outcomes, name)
    actual_rows = collect_rows(result.select(DOCUMENTS_ARROW_SCHEMA.names))
    assert len(set(result.column_names)) == result.num_columns
    assert set(collect_rows(result.select(INTERNAL_COLUMN_NAMES))) == {
        ("mine",) * len(INTERNAL_COLUMN_NAMES)
    }
    assert not re.search(
        "Cartesian|NestedLoop"
        + "|Python|InArrow|Pandas" * (name in JVM_ONLY_OPERATORS),
        plan,
    )
    if name == "mixing":
        assert set(actual_rows) == set(EDGE_CASE_ROWS) - {(4, "", "", "", 0)}
    else:
        first, second = (row for row in result.to_pylist() if row["doc_id"] == 1)
        assert Counter(actual_rows) == Counter(EDGE_CASE_ROWS) and first == second


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_expected_rows_and_schema(outcomes, name):
    _, result = check_edge_case_and_empty_results(outcomes, f"stage {name}")
    if name in EXPECTED_IDS_BY_STAGE:
        assert (
            result.schema.names == DOCUMENTS_ARROW_SCHEMA.names
            and result.schema.types == DOCUMENTS_ARROW_SCHEMA.types
        )
        assert Counter(result["doc_id"].to_pylist()) == Counter(
            EXPECTED_IDS_BY_STAGE[name]
        )
    else:
        assert result.column_names == [
            *DOCUMENTS_ARROW_SCHEMA.names,
            "rate",
            "n_copies",
            "copy",
            "shuffle_key",
        ]
