"""Intermediate tables in shared storage and common joins for the corpus operators."""

import gc
import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, isnull, struct, xxhash64

from cellmeter.session import new_temp_path, estimate_max_tasks
from cellmeter.sources.files import Folder

MAX_HOT_GROUPS = 10_000
MIN_HOT_MEMBERS = 200
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<name>.parquet``.

    A single small file may be one row group and so run as one task. It is repartitioned to use all cores.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    files = df.inputFiles()
    if (
        len(files) == 1
        and Folder(spark, f"{data_dir}/{name}.parquet").size() <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def _write_and_reread(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materializes a DataFrame as compressed Parquet in shared storage, so it survives executor loss."""
    return _write_and_reread(df, new_temp_path(df.sparkSession))


class ScratchDir:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_temp_path(spark)
        self._tasks: int | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        Folder(self._spark, self._path).discard()

    def size_like(self, table: DataFrame, rows_per_task: int) -> None:
        """Caps the task count of later writes based on the materialized ``table``, whose size they scale with."""
        self._tasks = estimate_max_tasks(table, rows_per_task)

    def store(self, df: DataFrame) -> DataFrame:
        coalesced = df.coalesce(self._tasks) if self._tasks else df
        return _write_and_reread(coalesced, f"{self._path}/{uuid.uuid4().hex}")

    def release_shuffles(self) -> None:
        """Triggers garbage collection, which Spark needs before it can delete the shuffle files of finished stages."""
        gc.collect()
        self._spark._jvm.System.gc()


def row_key(*columns: str) -> Column:
    """Builds a document's join key from its id and a hash of ``columns``, since ids may be null or duplicated."""
    content_hash = xxhash64(*columns, *(isnull(name) for name in columns))
    # Make the hash nullable to match the schema read from Parquet. Otherwise joins would cast the key and reshuffle.
    return struct("doc_id", content_hash.try_cast("long").alias("content")).alias("row")


def temp_column_name() -> str:
    """Returns a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Evaluates a struct once per row and adds its fields as columns."""
    name = temp_column_name()
    df = df.withColumn(name, struct_column)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def join_document_results(
    docs: DataFrame, key: Column, results: DataFrame
) -> DataFrame:
    """Left-joins ``results`` to the documents by matching ``key`` to its ``row`` column, which must be unique.

    The results are never broadcast: they grow with the corpus, and compressed size is a poor estimate of memory use.
    """
    key_name = temp_column_name()
    keyed_docs = docs.withColumn(key_name, key).drop(
        *(column for column in results.columns if column != "row")
    )
    return keyed_docs.join(
        results.withColumnRenamed("row", key_name).hint("merge"), key_name, "left"
    ).drop(key_name)


def join_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner-joins ``df`` to ``groups`` on ``key``, handling skewed keys separately.

    ``groups`` is a materialized table with one narrow row per key and that key's row count in ``members``.
    Up to ``MAX_HOT_GROUPS`` of the largest groups use a broadcast join to avoid a shuffle. A shuffled key
    therefore has at most ``1 / MAX_HOT_GROUPS`` of the rows or ``MIN_HOT_MEMBERS`` rows, whichever is larger.
    """
    hot_groups = (
        groups.filter(col("members") > MIN_HOT_MEMBERS)
        .orderBy(desc("members"), key)
        .limit(MAX_HOT_GROUPS)
    )
    non_skewed = df.join(broadcast(hot_groups.select(key)), key, "anti").join(
        groups.hint("merge"), key
    )
    return df.join(broadcast(hot_groups), key).unionByName(non_skewed)
