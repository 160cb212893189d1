"""The long-running streaming job for a live source, with optional additional views."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cellmeter.functions.clock import timestamp_literal
from cellmeter.operators.events import decode_events
from cellmeter.serving.tables import WINDOW_METRICS
from cellmeter.sources.files import JsonStateFile
from cellmeter.sources.replay import Replay, split_by_date
from cellmeter.sources.tables import Tables
from cellmeter.streaming.alerts import start_quota_alerts
from cellmeter.streaming.antennas import start_audience_estimates, start_sliding_load
from cellmeter.streaming.clean_events import start_clean_events
from cellmeter.streaming.clock_guard import has_plausible_timestamp
from cellmeter.streaming.runs import Job, Queries, running, starting
from cellmeter.streaming.sinks import get_checkpoint_location
from cellmeter.streaming.usage import start_archive, start_window_totals
from cellmeter.streaming.users import start_sessions, start_user_status
from cellmeter.workspace import Workspace

SUBSCRIBE_AT = datetime(2024, 3, 11, 1, tzinfo=UTC)
_BACKLOG_DELIVERY_ID = -(2**31)

# Optional streams that run alongside the main job, keyed by the serving table each one maintains.
LIVE_VIEWS: dict[str, Job] = {
    "quota_alerts": start_quota_alerts,
    "user_sessions": start_sessions,
    "user_status": start_user_status,
    "antenna_load": start_sliding_load,
    "antenna_audience": start_audience_estimates,
    "clean_events": start_clean_events,
}


def subscribe_from_latest(
    messages: DataFrame, backlog: DataFrame, workspace: Workspace
) -> DataFrame:
    """Consume a file stream from the latest offsets, like a topic, skipping the ``backlog`` present at first start.

    Each topic partition's latest offset is saved in the workspace at that point, so a restart skips no new messages.
    """
    offsets_file = JsonStateFile(
        workspace.spark, get_checkpoint_location(workspace, "subscription")
    )
    if offsets_file.read() is None:
        offsets_file.write(
            backlog.groupBy("partition_id").agg(F.max("msg_offset")).collect()
        )
    predicates = (
        f"(partition_id != {partition} OR msg_offset > {offset})"
        for partition, offset in offsets_file.read()
    )
    return messages.filter(" AND ".join(predicates) or "true")


def start_live_job(
    messages: DataFrame,
    workspace: Workspace,
    views: Sequence[str] = (),
    alert_allowance: timedelta | None = None,
) -> Queries:
    """Start the window totals, the archive and the named views on a source such as ``Topic.stream``.

    The archive receives every event. The other queries only receive events with plausible timestamps, since one
    clock set years ahead would advance their watermarks and make them drop all later events. Quota alerts keep
    state for every hour unless ``alert_allowance`` limits the allowed lateness.
    """
    jobs = LIVE_VIEWS | {
        "quota_alerts": partial(start_quota_alerts, allowance=alert_allowance)
    }
    events = decode_events(messages)
    valid_events = events.filter(has_plausible_timestamp()).drop("value")
    with starting() as queries:
        queries += start_archive(events, workspace)
        for start_job in (start_window_totals, *(jobs[name] for name in views)):
            queries += start_job(valid_events, workspace)
    return queries


def live_topic_ingest(
    spark: SparkSession, data_dir: str, subscribe_at: datetime = SUBSCRIBE_AT
) -> DataFrame:
    """Simulate the live job without a broker and return the 5-minute totals it wrote.

    Messages received before ``subscribe_at`` are already in the source when the job subscribes from the latest
    offsets. The rest are then published day by day.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(tables, "device_messages")
    delivery_id = when(
        col("received_at") < timestamp_literal(subscribe_at), _BACKLOG_DELIVERY_ID
    ).otherwise(split_by_date())
    replay = Replay(tables.device_messages, delivery_id, workspace.path("replay"))
    replay.feed([], through=_BACKLOG_DELIVERY_ID)
    with running(
        start_live_job(
            subscribe_from_latest(replay.stream(), replay.published(), workspace),
            workspace,
        )
    ) as queries:
        replay.feed(queries)
    return workspace.store.read(WINDOW_METRICS)
