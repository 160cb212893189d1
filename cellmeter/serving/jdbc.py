"""Serving tables in a relational database, such as PostgreSQL.

Spark's JDBC writer commits per task, so a failed job leaves a partial write and a retried task can
insert duplicates. To avoid this, tasks write to a staging table in parallel. Once its row count is
validated, a single database transaction applies the staged rows to the target table.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    expr,
    length,
    lit,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cellmeter.functions.clock import calendar_of
from cellmeter.serving.store import (
    Hours,
    ServingStore,
    build_changeset,
    group_consecutive_hours,
    collect_distinct_hours,
)
from cellmeter.serving.tables import ServingTable
from cellmeter.session import materialize

_DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}
# Java doesn't auto-discover JDBC drivers added with --jars, so the driver class must be set explicitly.
_DRIVER_CLASSES = {"jdbc:postgresql:": "org.postgresql.Driver"}
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcStore(ServingStore):
    """Serving store backed by the database at ``url``. Timestamps are stored as UTC without a time zone.

    ``options`` are passed to Spark's JDBC source and include the credentials. ``names`` maps table names
    to those of existing database tables. ``connections`` limits the number of concurrent read or write tasks.
    ``text_length`` makes string columns VARCHAR, for databases that cannot compare their long text type.
    No indexes are created; large tables should be indexed on their time column.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    text_length: int | None = None

    def spark_options(self) -> dict[str, str]:
        """Return the Spark JDBC options. The ``driver`` class is inferred from the URL unless set in ``options``."""
        driver_options = {
            "driver": driver
            for prefix, driver in _DRIVER_CLASSES.items()
            if self.url.startswith(prefix)
        }
        return {**_DEFAULT_OPTIONS, **driver_options, **self.options}

    def create(self, table: ServingTable) -> None:
        empty_df = self.spark.range(0).select(
            *(lit(None).cast(c.dataType).alias(c.name) for c in table.schema)
        )
        writer = self._writer(empty_df, self._name(table)).mode("ignore")
        if varchar_columns := self._varchar_columns(table.schema):
            column_types = ", ".join(
                f"`{name}` VARCHAR({self.text_length})" for name in varchar_columns
            )
            writer = writer.option("createTableColumnTypes", column_types)
        writer.save()

    def read(self, table: ServingTable, hours: Hours | None = None) -> DataFrame:
        time_predicate = (
            "1 = 1"
            if hours is None
            else _build_hours_predicate(table.time_column, hours)
        )
        id_predicates = _build_id_range_predicates(
            self.connections if "id" in table.schema.names else 1
        )
        raw_df = self.spark.read.jdbc(
            self.url,
            self._name(table),
            predicates=[
                f"({time_predicate}) AND ({id_predicate})"
                for id_predicate in id_predicates
            ],
            properties=self.spark_options(),
        )
        return raw_df.toDF(*(name.lower() for name in raw_df.columns)).select(
            *map(_from_jdbc_column, table.schema)
        )

    def append(self, table: ServingTable, df: DataFrame) -> None:
        with self._staged(materialize(df.select(*table.schema.names))) as staging_table:
            self._transact(self._insert(table, staging_table))

    def upsert(
        self, table: ServingTable, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        target_table = self._name(table)
        changes_df = materialize(build_changeset(table, df, deleted))
        # The null-safe key comparison can't use an index, so filter to the affected hours first.
        time_predicate = (
            _build_hours_predicate(
                table.time_column, collect_distinct_hours(changes_df, table.time_column)
            )
            if table.time_column
            else "1 = 1"
        )
        with self._staged(changes_df) as staging_table:
            key_predicate = " AND ".join(
                self._same_value(target_table, table.schema[column])
                for column in table.key
            )
            self._transact(
                f"DELETE FROM {target_table} WHERE ({time_predicate}) AND EXISTS (SELECT 1 FROM {staging_table} staged WHERE {key_predicate})",
                f'{self._insert(table, staging_table)} WHERE staged."stays" = 1',
            )

    def replace_hours(self, table: ServingTable, df: DataFrame, hours: Hours) -> None:
        with self._staged(materialize(df.select(*table.schema.names))) as staging_table:
            self._transact(
                f"DELETE FROM {self._name(table)} WHERE {_build_hours_predicate(table.time_column, hours)}",
                self._insert(table, staging_table),
            )

    def _name(self, table: ServingTable) -> str:
        return self.names.get(table.name, table.name)

    def _writer(self, df: DataFrame, table_name: str) -> DataFrameWriter:
        options = {**self.spark_options(), "url": self.url, "dbtable": table_name}
        jdbc_df = df.select(*map(_to_jdbc_column, df.schema))
        return (
            jdbc_df.write.format("jdbc")
            .option("numPartitions", self.connections)
            .options(**options)
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Stage a materialized DataFrame, validate the row count and yield the table name. Drop the table on exit."""
        df = self._refusing_long_text(df)
        expected_count = df.count()
        for _ in range(_MAX_STAGING_ATTEMPTS):
            staging_table = f"staged_{uuid.uuid4().hex}"
            self._writer(df.limit(0), staging_table).save()
            try:
                self._writer(df, staging_table).mode("append").save()
                if self._row_count(staging_table) == expected_count:
                    yield staging_table
                    return
            finally:
                self._transact(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"retried tasks doubled staged rows in each of {_MAX_STAGING_ATTEMPTS} attempts"
        )

    def _refusing_long_text(self, df: DataFrame) -> DataFrame:
        """Add assertions that fail on strings the database's VARCHAR cast would silently truncate."""
        for name in self._varchar_columns(df.schema):
            within_limit = zeroifnull(length(name)) <= self.text_length
            df = df.filter(
                assert_true(
                    within_limit, f"{name} is longer than {self.text_length} characters"
                ).isNull()
            )
        return df

    def _varchar_columns(self, columns: Iterable[StructField]) -> list[str]:
        return [
            column.name
            for column in columns
            if self.text_length and column.dataType == StringType()
        ]

    def _insert(self, table: ServingTable, staging_table: str) -> str:
        select_list = ", ".join(self._staged_value(column) for column in table.schema)
        return f"INSERT INTO {self._name(table)} ({_format_column_list(table.schema)}) SELECT {select_list} FROM {staging_table} staged"

    def _staged_value(self, column: StructField) -> str:
        if self._varchar_columns([column]):
            return f'CAST(staged."{column.name}" AS VARCHAR({self.text_length}))'
        return f'staged."{column.name}"'

    def _same_value(self, target_table: str, column: StructField) -> str:
        """Build an exact, null-safe comparison from plain equalities so the database can use a hash or merge join."""
        if column.dataType == StringType():
            # Some databases ignore trailing spaces in string comparisons, so compare lengths too.
            templates = ["COALESCE({}, '')", "COALESCE(LENGTH({}), -1)"]
        else:
            null_default = (
                _format_hour_literal(0) if column.dataType == TimestampType() else "0"
            )
            templates = [f"COALESCE({{}}, {null_default})", "({} IS NULL)"]
        target_expr = f'{target_table}."{column.name}"'
        staged_expr = self._staged_value(column)
        return " AND ".join(
            f"{template.format(target_expr)} = {template.format(staged_expr)}"
            for template in templates
        )

    @contextmanager
    def _statement(self) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _transact(self, *sql_statements: str) -> None:
        with self._statement() as statement:
            for sql in sql_statements:
                statement.executeUpdate(sql)

    def _row_count(self, table_name: str) -> int:
        with self._statement() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table_name}")
            result.next()
            return result.getLong(1)


def _to_jdbc_column(column: StructField) -> Column:
    if column.dataType != TimestampType():
        return col(column.name)
    return timestamp_add(
        "MICROSECOND", unix_micros(column.name), expr(_NTZ_EPOCH)
    ).alias(column.name)


def _from_jdbc_column(column: StructField) -> Column:
    if column.dataType != TimestampType():
        return col(column.name).cast(column.dataType).alias(column.name)
    return timestamp_micros(
        timestamp_diff("MICROSECOND", expr(_NTZ_EPOCH), column.name)
    ).alias(column.name)


def _format_column_list(schema: StructType) -> str:
    return ", ".join(f'"{name}"' for name in schema.names)


def _format_hour_literal(hour: int) -> str:
    return "CAST('{:04d}-{:02d}-{:02d} {:02d}:00:00' AS TIMESTAMP)".format(
        *calendar_of(hour)
    )


def _build_hours_predicate(column: str, hours: Hours) -> str:
    """Build a SQL predicate that merges consecutive hours into ranges, so it can use an index on the column."""
    conditions = [f'"{column}" IS NULL'] if None in hours else []
    for hour_range in group_consecutive_hours(hours):
        conditions.append(
            f'"{column}" >= {_format_hour_literal(hour_range.start)} AND "{column}" < {_format_hour_literal(hour_range.stop)}'
        )
    return " OR ".join(conditions) or "1 = 0"


def _build_id_range_predicates(num_partitions: int) -> list[str]:
    """Build partition predicates that match every row exactly once and distribute UUID-formatted ids evenly."""
    bounds = [
        f"'{i * 0x10000 // num_partitions:04x}'" for i in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f'"id" >= {low} AND "id" < {high}' for low, high in itertools.pairwise(bounds)
    ]
    return [
        f'"id" < {bounds[0]} OR "id" IS NULL',
        *inner_predicates,
        f'"id" >= {bounds[-1]}',
    ]
