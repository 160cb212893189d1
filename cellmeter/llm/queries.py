"""Runs each corpus operator on a data directory with production settings, producing a flat row per document.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels``, each as ``<name>.parquet``.
Large results are reported as digests so that runs can be compared.
"""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from cellmeter.llm.decontamination import find_contamination
from cellmeter.llm.expressions import text_or_empty
from cellmeter.llm.licenses import UNKNOWN, scan_licenses
from cellmeter.llm.mixing import mix_sources
from cellmeter.llm.near_duplicates import group_near_duplicates
from cellmeter.llm.pii import BASE_KINDS, find_personal_data
from cellmeter.llm.quality import REPORTED_STATISTICS, judge_quality
from cellmeter.llm.repeats import remove_repeats
from cellmeter.llm.tables import read_table
from cellmeter.llm.tokens import count_tokens
from cellmeter.llm.toxicity import score_toxicity, train_toxicity_model
from cellmeter.llm.urls import Rule, filter_urls

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _n_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long").alias("n_bytes")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds one shuffled epoch where each source's byte share is proportional to the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), temperature=2.0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks each page by ``URL_RULES``, falling back to a tree model trained on the rule-labeled URLs."""
    classified = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports how much of each document is in repeated 400-byte substrings, with a digest of the remaining bytes.

    ``n_repeated_words`` counts its words in repeated passages of over 50 words, even those too short to be removed.
    """
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400, report_words=51
    ).select(
        "doc_id",
        _n_bytes(),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_repeated_words",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents into connected components, linking pairs whose five-word shingles are at least 85% similar."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts each document's words in 13-grams shared with the benchmark, with a digest of the matched item ids."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        read_table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports each document's license families as a comma-separated list, with its number of unknown notices."""
    unknown_notices = F.filter("notices", lambda notice: notice["family"] == UNKNOWN)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("notices").cast("long").alias("n_notices"),
        size(unknown_notices).cast("long").alias("n_unknown"),
        array_max("notices.probability").alias("probability"),
        array_max("notices.template_match").alias("template_match"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2_048,
) -> DataFrame:
    """Counts tokens per document and flags counts over ``limit``. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    vocabulary_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path)
    return counts.select(
        "doc_id", _n_bytes(), "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports each document's PII spans as ``kind:start:end``, with counts and a digest for ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports each document's text statistics and whether it passes the base rules and its cohort's outlier check."""
    results = judge_quality(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *REPORTED_STATISTICS, "base_failed", "kept", "distance"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity_model(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    sentences = transform(
        "offending", lambda sentence: concat_ws(":", sentence["start"], sentence["end"])
    )
    return score_toxicity(docs, model, threshold=0.3).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        array_join(sentences, ",").alias("offending"),
    )


def sql_definitions() -> dict[str, str]:
    """Returns DuckDB queries, keyed by name, for the exact parts of these reports. They read the tables as views."""
    sql_dir = files("cellmeter.llm").joinpath("sql")
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_dir.iterdir()
    }
