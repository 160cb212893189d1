"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

TIME = pa.timestamp("us", "UTC")
TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()

MESSAGES_ARROW_SCHEMA = pa.schema(
    {
        "partition_id": LONG,
        "msg_offset": LONG,
        "received_at": TIME,
        "value": pa.binary(),
    }
)
EVENTS_ARROW_SCHEMA = pa.schema(
    {
        "timestamp": TIME,
        "id": TEXT,
        "antenna_id": TEXT,
        "bytes": LONG,
        "app": TEXT,
        "received_at": TIME,
    }
)
ARCHIVE_ARROW_SCHEMA = pa.schema(
    {
        "id": TEXT,
        "antenna_id": TEXT,
        "bytes": LONG,
        "app": TEXT,
        "year": INT,
        "month": INT,
        "day": INT,
        "hour": INT,
    }
)
USERS_ARROW_SCHEMA = pa.schema({"id": TEXT, "name": TEXT, "email": TEXT, "quota": LONG})
UPDATES_ARROW_SCHEMA = pa.schema(
    [
        ("update_id", LONG),
        ("changed_at", TIME),
        ("is_deleted", pa.bool_()),
        *USERS_ARROW_SCHEMA,
    ]
)
METRICS_ARROW_SCHEMA = pa.schema(
    {"timestamp": TIME, "id": TEXT, "value": LONG, "type": TEXT}
)
SITES_ARROW_SCHEMA = pa.schema(
    {
        "asset_id": LONG,
        "antenna_id": TEXT,
        "latitude": pa.float64(),
        "longitude": pa.float64(),
        "capacity_bytes": LONG,
    }
)

ARROW_SCHEMAS = {
    "device_messages": MESSAGES_ARROW_SCHEMA,
    "usage_events": EVENTS_ARROW_SCHEMA,
    "usage_archive": ARCHIVE_ARROW_SCHEMA,
    "user_metadata": USERS_ARROW_SCHEMA,
    "user_updates": UPDATES_ARROW_SCHEMA,
    "relay_events": EVENTS_ARROW_SCHEMA,
    "antenna_sites": SITES_ARROW_SCHEMA,
}


def at(text):
    """Parse an ISO string as a UTC datetime. The date defaults to 2024-01-01."""
    return datetime.fromisoformat(
        text if "-" in text else f"2024-01-01 {text}"
    ).replace(tzinfo=UTC)


def event(time, user="u", antenna="a", size=1, app="app", received=None):
    """Build an ``EVENTS_ARROW_SCHEMA`` row. ``received`` defaults to the event time."""
    return time and at(time), user, antenna, size, app, at(received or time)


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(pa.schema(schema), rows))


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    for name, schema in ARROW_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def to_arrow_utc(result):
    """Convert a DataFrame or Arrow table to an Arrow table with UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    utc_columns = [
        column.cast(TIME) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(utc_columns, table.column_names)


def collect_rows(result):
    return [tuple(row.values()) for row in to_arrow_utc(result).to_pylist()]


def assert_rows_equal(result, expected):
    """Assert that rows match in any order, including duplicate counts. Floats are compared approximately."""
    actual, expected = collect_rows(result), list(expected)
    if not any(isinstance(value, float) for row in expected for value in row):
        assert Counter(actual) == Counter(expected)
        return

    def non_float_key(row):
        non_floats = (value for value in row if not isinstance(value, float))
        return repr(
            [
                value.isoformat() if isinstance(value, datetime) else value
                for value in non_floats
            ]
        )

    def extract_floats(rows):
        return [
            value
            for row in sorted(rows, key=non_float_key)
            for value in row
            if isinstance(value, float)
        ]

    assert Counter(map(non_float_key, actual)) == Counter(map(non_float_key, expected))
    assert extract_floats(actual) == pytest.approx(extract_floats(expected), rel=1e-9)


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in ARROW_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return to_arrow_utc(conn.sql(statement).to_arrow_table())


def get_physical_plan(df):
    """Return the physical plan as text. After execution, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def sum_shuffle_metric(df, metric="shuffleRecordsWritten"):
    """Execute the DataFrame and sum a metric over its shuffles, excluding those that populate a cache."""

    def sum_subtree(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = node.metrics().apply(metric).value() if name == "Exchange" else 0
        return node_value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def list_data_files(directory):
    """Return the relative paths of all Parquet files under ``directory``."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }
