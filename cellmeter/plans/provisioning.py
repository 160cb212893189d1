"""Idempotent provisioning of the serving tables."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.serving.store import ServingStore
from cellmeter.serving.tables import CORE_TABLES, USERS
from cellmeter.sources.tables import Tables
from cellmeter.workspace import Workspace


def provision(store: ServingStore, users: DataFrame) -> bool:
    """Create missing tables and seed the user table if it is empty. Return whether any users were loaded."""
    for table in CORE_TABLES:
        store.create(table)
    if not store.is_empty(USERS):
        return False
    store.append(USERS, users)
    return not store.is_empty(USERS)


def provision_user_dimension(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Provision an empty store ``runs`` times and return its user table, which is loaded only once."""
    tables = Tables(spark, data_dir)
    store = Workspace.fresh(tables, "user_metadata").store
    for _ in range(runs):
        provision(store, tables.user_metadata)
    return store.read(USERS)
