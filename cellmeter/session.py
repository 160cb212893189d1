"""Spark session helpers: recommended settings and the shared directory for intermediate data."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    # A byte total that overflows must fail the job rather than wrap around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sketches are small, so a task can hold one per antenna and day without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Each stream runs in a cloned session. These settings let the clones share generated code and keep it cached.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_RUN_ID = uuid.uuid4().hex


def build_session(
    app_name: str = "cellmeter", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. The master comes from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cellmeter-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_run_dir(spark: SparkSession) -> str:
    """Return this process's own subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/cellmeter-{_RUN_ID}"


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path under the run directory."""
    return f"{get_run_dir(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def estimate_max_tasks(stored_df: DataFrame, rows_per_task: int) -> int:
    """Estimate a stored table's maximum useful task count: one per ``rows_per_task`` rows, at least one per core."""
    return max(
        stored_df.sparkSession.sparkContext.defaultParallelism,
        2,
        stored_df.count() // rows_per_task,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the config to a new session and apply ``settings``, without affecting concurrent jobs in the original."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame so it is planned by another session in the same application."""
    view_name = f"cellmeter_{uuid.uuid4().hex}"
    rows.toDF(*rows.columns).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Concurrent jobs in the session also see the overrides. Use ``clone_session`` for any that are unsafe for them.
    """
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
