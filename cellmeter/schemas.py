"""Table schemas and the dimensions used to aggregate traffic."""

from collections.abc import Mapping

from pyspark.sql.types import StructType


def build_schema(**columns: str) -> StructType:
    """Build a schema of nullable columns from ``name="type"`` arguments."""
    schema = StructType()
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


TRAFFIC_FIELDS = {
    "id": "string",
    "antenna_id": "string",
    "bytes": "long",
    "app": "string",
}
EVENT_FIELDS = {"timestamp": "timestamp", **TRAFFIC_FIELDS}
USER_FIELDS = {"id": "string", "name": "string", "email": "string", "quota": "long"}
CALENDAR_COLUMNS = ("year", "month", "day", "hour")

MESSAGE_SCHEMA = build_schema(
    partition_id="long", msg_offset="long", received_at="timestamp", value="binary"
)
RECEIVED_EVENT_SCHEMA = build_schema(**EVENT_FIELDS, received_at="timestamp")
ARCHIVE_SCHEMA = build_schema(
    **TRAFFIC_FIELDS, **dict.fromkeys(CALENDAR_COLUMNS, "integer")
)
USER_SCHEMA = build_schema(**USER_FIELDS)
USER_UPDATE_SCHEMA = build_schema(
    update_id="long", changed_at="timestamp", is_deleted="boolean", **USER_FIELDS
)
ANTENNA_SITE_SCHEMA = build_schema(
    asset_id="long",
    antenna_id="string",
    latitude="double",
    longitude="double",
    capacity_bytes="long",
)

# Metrics are stored in long format: ``type`` identifies the dimension and ``id`` holds the dimension value.
METRIC_SCHEMA = build_schema(
    timestamp="timestamp", id="string", value="long", type="string"
)

# Maps a dimension name, as it appears in ``type``, to the column that holds its values.
Dimensions = Mapping[str, str]
BY_USER: Dimensions = {"user": "id"}
BY_ANTENNA: Dimensions = {"antenna": "antenna_id"}
BY_APP: Dimensions = {"app": "app"}
ALL_DIMENSIONS: Dimensions = {**BY_USER, **BY_ANTENNA, **BY_APP}

# Suffixes appended to the dimension name in ``type``: one for short windows, one for hourly or longer periods.
WINDOW_METRIC_SUFFIX = "_total_bytes"
PERIOD_METRIC_SUFFIX = "_bytes_total"
