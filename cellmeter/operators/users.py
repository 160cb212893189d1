"""Process the change data capture (CDC) feed of the user dimension.

Delivery is at-least-once and out of order. A user's latest change is the one with the greatest
``changed_at``, with ties going to the highest ``update_id``. Changes with a null id are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from cellmeter.operators.events import filter_not_null
from cellmeter.operators.ordering import time_blocks, with_neighbours
from cellmeter.operators.quotas import user_quotas
from cellmeter.session import materialize


def change_sort_key() -> Column:
    """Return the sort key that orders changes from earliest to latest."""
    return struct("changed_at", "update_id")


def get_latest_changes(updates: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change for each combination of ``id`` and any ``extra_keys``."""
    keys = ["id", *extra_keys]
    payload = struct(*(name for name in updates.columns if name not in keys))
    latest = (
        filter_not_null(updates, "id")
        .groupBy(*keys)
        .agg(max_by(payload, change_sort_key()).alias("change"))
    )
    return latest.select(*keys, "change.*")


def get_closed_accounts(updates: DataFrame) -> DataFrame:
    """Return the ids whose latest change is a deletion."""
    return (
        get_latest_changes(updates.drop("name", "email", "quota"))
        .filter("is_deleted")
        .select("id")
    )


def build_quota_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period in which an account is open with the same quota.

    ``valid_from`` is inclusive, and null for the initial state. ``valid_to`` is exclusive, and null
    for the current period. Changes to only the name or email do not start a new period.
    """
    initial_states = user_quotas(users).select(
        "id", struct(lit(True).alias("open"), "quota").alias("state")
    )
    is_open = ~col("is_deleted")
    changes = get_latest_changes(updates.drop("name", "email"), "changed_at").select(
        "id",
        col("changed_at").alias("valid_from"),
        struct(is_open.alias("open"), when(is_open, col("quota")).alias("quota")).alias(
            "state"
        ),
    )

    def with_adjacent_versions(states: DataFrame, value_col: str) -> DataFrame:
        return with_neighbours(
            materialize(states),
            ["id"],
            ["valid_from"],
            [value_col],
            time_blocks("valid_from"),
        )

    states = with_adjacent_versions(
        initial_states.unionByName(changes, allowMissingColumns=True), "state"
    )
    transitions = states.filter(~col("state").eqNullSafe(col("previous.state"))).select(
        "id", "valid_from", "state"
    )
    return (
        with_adjacent_versions(transitions, "valid_from")
        .filter("state.open")
        .select(
            "id",
            "valid_from",
            col("following.valid_from").alias("valid_to"),
            "state.quota",
        )
    )
