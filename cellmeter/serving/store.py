"""The serving store interface and helpers shared by the JDBC and Parquet backends."""

import itertools
from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from cellmeter.functions.clock import HOUR, to_micros, slot
from cellmeter.operators.joins import join_null_safe
from cellmeter.serving.tables import ServingTable
from cellmeter.session import cached

# Hours since the epoch. None represents rows with a null timestamp.
Hours = Collection[int | None]


def collect_distinct_hours(df: DataFrame, time_column: Column | str) -> set[int | None]:
    """Collect the distinct epoch hours in ``df``. The result grows with the time span, not the row count."""
    return {hour for (hour,) in df.select(slot(time_column, HOUR)).distinct().collect()}


def group_consecutive_hours(hours: Hours) -> list[range]:
    """Group consecutive hours into ranges, ignoring None."""
    indexed_hours = enumerate(sorted(set(hours) - {None}))
    groups = (
        [hour for _, hour in group]
        for _, group in itertools.groupby(
            indexed_hours, key=lambda pair: pair[1] - pair[0]
        )
    )
    return [range(group[0], group[-1] + 1) for group in groups]


def in_hours(column: str, hours: Hours) -> Column:
    """Check whether a timestamp is in ``hours``, using ranges to allow predicate pushdown. Never evaluates to null."""

    def format_bound(micros: int) -> str:
        return f"timestamp_micros({min(max(micros, -(2**63)), 2**63 - 1)}L)"

    ranges = (
        f"`{column}` BETWEEN {format_bound(hour_range.start * to_micros(HOUR))} AND {format_bound(hour_range.stop * to_micros(HOUR) - 1)}"
        for hour_range in group_consecutive_hours(hours)
    )
    return expr(
        f"`{column}` IS {'NULL OR' if None in hours else 'NOT NULL AND'} ({' OR '.join(ranges) or 'false'})"
    )


def _in_hour_set(column: str, hours: set[int | None]) -> Column:
    """Like ``in_hours``, but for cached data: one set lookup per row, even for non-contiguous hours."""
    return when(col(column).isNull(), None in hours).otherwise(
        slot(column, HOUR).isin(hours - {None})
    )


def build_changeset(
    table: ServingTable, df: DataFrame, deleted: DataFrame | None
) -> DataFrame:
    """Union the rows to upsert (``stays`` = 1) with tombstones for the deleted keys (``stays`` = 0)."""
    upserts_df = df.select(*table.schema.names, lit(1).alias("stays"))
    if deleted is None:
        return upserts_df
    return upserts_df.unionByName(
        deleted.select(*table.key, lit(0).alias("stays")), allowMissingColumns=True
    )


class ServingStore(ABC):
    """Base class for serving table backends. Each table supports one writer at a time."""

    @abstractmethod
    def create(self, table: ServingTable) -> None:
        """Create the table if it does not exist."""

    @abstractmethod
    def read(self, table: ServingTable, hours: Hours | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given hours."""

    @abstractmethod
    def append(self, table: ServingTable, df: DataFrame) -> None:
        """Append rows without checking for duplicates."""

    @abstractmethod
    def upsert(
        self, table: ServingTable, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert rows, replacing all existing rows with the same key, and delete the keys in ``deleted``."""

    @abstractmethod
    def replace_hours(self, table: ServingTable, df: DataFrame, hours: Hours) -> None:
        """Overwrite the given hours with ``df``. All of its rows must fall within those hours."""

    def is_empty(self, table: ServingTable) -> bool:
        """Return whether the table has no rows."""
        return self.read(table).isEmpty()

    def unused_hours(self, table: ServingTable, hours: Hours) -> set[int | None]:
        """Return the subset of ``hours`` known to be empty without scanning any rows."""
        return set()

    def append_missing(self, table: ServingTable, df: DataFrame) -> None:
        """Append only the rows not already stored. This is idempotent, even after a partial write.

        Rows are matched by key or, if the table has no key, by all columns, respecting duplicate counts.
        Only the hours present in ``df`` are read, and rows in ``unused_hours`` skip the comparison.
        """
        if self.is_empty(table):
            self.append(table, df)
            return
        with cached(df.select(*table.schema.names)) as incoming_df:
            hours = (
                collect_distinct_hours(incoming_df, table.time_column)
                if table.time_column
                else None
            )
            if hours and (empty_hours := self.unused_hours(table, hours)):
                in_empty_hours = _in_hour_set(table.time_column, empty_hours)
                missing_df = self._missing(
                    table, incoming_df.filter(~in_empty_hours), hours - empty_hours
                )
                self.append(
                    table, incoming_df.filter(in_empty_hours).unionByName(missing_df)
                )
            else:
                self.append(table, self._missing(table, incoming_df, hours))

    def _missing(
        self, table: ServingTable, df: DataFrame, hours: Hours | None
    ) -> DataFrame:
        existing_df = self.read(table, hours)
        if table.key:
            return join_null_safe(df, existing_df.select(*table.key), table.key, "anti")
        return df.exceptAll(existing_df)
