"""Small-file compaction: copy an archive fragmented by appends into a few files per hourly partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, struct, xxhash64

from cellmeter.functions.numbers import ceil_div, total
from cellmeter.operators.joins import join_null_safe, join_lookup
from cellmeter.session import materialize
from cellmeter.sources.partitioned import PartitionedTable

TARGET_FILE_BYTES = 256 << 20


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted table's rows don't match the source."""


def compute_partition_stats(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Return the number of ``files``, their ``size`` and an order-independent ``content`` fingerprint per Parquet partition."""
    file_stats = df.groupBy(
        *partition_cols, "_metadata.file_name", "_metadata.file_size"
    ).agg(
        count("*").alias("row_count"),
        F.sum("bytes").alias("total_bytes"),
        F.sum(F.hash(*df.columns).cast("decimal(18, 0)")).alias("checksum"),
    )
    fingerprint = struct(
        *(F.sum(name).alias(name) for name in ("row_count", "total_bytes", "checksum"))
    )
    return file_stats.groupBy(*partition_cols).agg(
        count("*").alias("files"),
        F.sum("file_size").alias("size"),
        fingerprint.alias("content"),
    )


def compact(
    source: PartitionedTable,
    target: PartitionedTable,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact ``source`` into ``target``, which must not exist yet, validate the copy, and return per-partition stats.

    Each partition gets one file per ``target_file_bytes`` of source data. Rows are distributed by a hash
    of their source file name and row index, so a large partition is spread across tasks even if all its
    rows are identical, and task retries are deterministic. The source is not modified.
    """
    partition_cols = list(source.partition_by)
    source_df = source.read()
    source_stats = materialize(compute_partition_stats(source_df, partition_cols))

    file_counts = source_stats.select(
        *partition_cols, ceil_div(col("size"), target_file_bytes).alias("file_count")
    )
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    salted = join_lookup(
        source_df.withColumn("place", position_hash), file_counts, partition_cols
    )
    num_tasks = (
        source.spark.sparkContext.defaultParallelism
        + source_stats.agg(total("size")).first()[0] // target_file_bytes
    )
    repartitioned = salted.repartition(
        num_tasks, *partition_cols, pmod("place", "file_count")
    ).select(*source_df.columns)
    repartitioned.write.option("maxRecordsPerFile", 0).partitionBy(
        *partition_cols
    ).parquet(target.path)

    return compare_partition_stats(
        source_stats,
        materialize(compute_partition_stats(target.read(), partition_cols)),
        partition_cols,
    )


def compare_partition_stats(
    source_stats: DataFrame, target_stats: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Return row, byte and file counts per partition. Raise if the source and target differ in partitions or content."""
    fingerprint_counts = (
        source_stats.unionByName(target_stats)
        .groupBy(*partition_cols, "content")
        .count()
    )
    mismatch = (
        fingerprint_counts.filter(col("count") != 2).select(*partition_cols).first()
    )
    if mismatch:
        raise CompactionMismatchError(
            f"the copy differs from its source at {mismatch.asDict()}"
        )
    files_before = source_stats.select(
        *partition_cols, col("files").alias("files_before")
    )
    return join_null_safe(target_stats, files_before, partition_cols).select(
        *partition_cols,
        "content.row_count",
        "content.total_bytes",
        "files_before",
        col("files").alias("files_after"),
    )
