"""Sync the user dimension and its quota history with the change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellmeter.operators.users import (
    change_sort_key,
    get_latest_changes,
    build_quota_history,
)
from cellmeter.plans.provisioning import provision
from cellmeter.serving.store import ServingStore
from cellmeter.serving.tables import USER_VERSIONS, USERS
from cellmeter.session import materialize, new_temp_path
from cellmeter.sources.tables import Tables
from cellmeter.workspace import Workspace


def apply_user_changes(store: ServingStore, updates: DataFrame) -> None:
    """Merge one batch of inserts, updates and deletes into the user table.

    A version table tracks the latest change per id, including deletes, so an out-of-order change
    can't overwrite a newer one. It is written first, and a change matching the stored version is
    reapplied, so replaying a batch also recovers from a failure between the two writes.
    """
    store.create(USER_VERSIONS)
    applied_versions = store.read(USER_VERSIONS).select(
        "id", change_sort_key().alias("applied")
    )
    should_apply = col("applied").isNull() | (change_sort_key() >= col("applied"))
    changes = materialize(
        get_latest_changes(updates)
        .join(applied_versions, "id", "left")
        .filter(should_apply)
    )
    store.upsert(USER_VERSIONS, changes)
    store.upsert(
        USERS, changes.filter(~col("is_deleted")), deleted=changes.filter("is_deleted")
    )


def user_dimension_merge(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Load the stored users, apply the CDC feed in log order, and return the user table."""
    tables = Tables(spark, data_dir)
    store = Workspace.fresh(tables, "user_metadata").store
    provision(store, tables.user_metadata)

    min_id, max_id = tables.user_updates.agg(
        F.min("update_id"), F.max("update_id")
    ).first()
    if min_id is not None:
        batch_size = (max_id - min_id) // num_batches + 1
        for start in range(min_id, max_id + 1, batch_size):
            in_batch = col("update_id").between(
                start, min(start + batch_size - 1, max_id)
            )
            apply_user_changes(store, tables.user_updates.filter(in_batch))
    return store.read(USERS)


def user_quota_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's quota history as an SCD Type 2 table for point-in-time lookups."""
    tables = Tables(spark, data_dir)
    history = build_quota_history(tables.user_metadata, tables.user_updates)
    path = f"{new_temp_path(spark)}/quota_history"
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)
