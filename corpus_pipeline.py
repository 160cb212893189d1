"""Build a training mixture from raw documents with quality filtering, deduplication, decontamination and PII redaction.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last
return only ``DOCUMENT_COLUMNS``. Every stage accepts empty input. See each operator for how it handles
nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cellmeter.llm.decontamination import find_contamination
from cellmeter.llm.mixing import mix_sources
from cellmeter.llm.near_duplicates import drop_near_duplicates
from cellmeter.llm.pii import redact_personal_data
from cellmeter.llm.quality import judge_quality
from cellmeter.llm.tables import read_table, stored

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including all with null or empty text."""
    return judge_quality(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group, and deduplicate identical rows."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), similarity=0.8, shingle_words=5
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark in ``sf_dir``."""
    contamination_df = find_contamination(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return contamination_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII in every document and recompute ``n_chars``, which is null for null text."""
    return (
        redact_personal_data(docs)
        .withColumn("n_chars", length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, with each source's share of bytes proportional to the square root of its size."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), temperature=2.0)


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
