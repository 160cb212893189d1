"""Tests for performance and fault tolerance at scale: data skew, pruning, scan counts and task retries."""

import itertools
import random
import re
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, shiftright, spark_partition_id, when

from cellmeter.catalog import discover_jobs
from cellmeter.functions.clock import calendar_of
from cellmeter.functions.numbers import log_bucket
from cellmeter.operators.events import (
    decode_events,
    filter_to_hour,
    to_archive_rows,
    filter_not_null,
)
from cellmeter.operators.joins import (
    MIN_HOT_ROWS,
    find_hot_keys,
    join_lookup,
    split_by_hot_keys,
)
from cellmeter.operators.ordering import SUM, with_preceding_aggregates, with_neighbours
from cellmeter.operators.totals import totals_per_window
from cellmeter.reports.traffic import (
    _build_user_activity,
    compute_calendar_rollup,
    find_top_consumers,
    usage_calendar_rollup,
)
from cellmeter.schemas import BY_APP
from cellmeter.session import materialize, get_shared_dir
from cellmeter.sources.tables import Tables, stream_parquet
from cellmeter.sql_definitions import load_sql_definitions
from cellmeter.streaming.runs import await_queries
from cellmeter.streaming.usage import start_archive
from tests.awkward import generate_edge_case_tables
from tests.support import (
    ARCHIVE_ARROW_SCHEMA,
    LONG,
    TEXT,
    assert_rows_equal,
    at,
    list_data_files,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
    sum_shuffle_metric,
    write_tables,
)


@pytest.fixture
def tables(spark, data_dirs):
    return Tables(spark, data_dirs["awkward"])


@pytest.fixture(scope="module")
def gateway_dir(tmp_path_factory):
    """Write skewed tables in which one user is a hot key with activity in hundreds of hours."""
    rng = random.Random(2)
    tables = generate_edge_case_tables(seed=2)
    start = at("2024-03-06")
    times = [
        start + timedelta(seconds=rng.randrange(0, 200_000, 20))
        for _ in range(2 * MIN_HOT_ROWS)
    ]
    hours = [start + timedelta(hours=hour) for hour in rng.sample(range(600), 400)]
    tables["usage_events"] += [
        (time, "hot", rng.choice("abc"), rng.randint(-20, 24), "app", time)
        for time in times
    ]
    tables["usage_archive"] += [
        ("hot", "a", rng.randint(-50, 340), "app", *hour.timetuple()[:4])
        for hour in hours
    ]
    tables["usage_archive"] += [
        ("even", "a", rng.randint(98, 101), "app", *calendar_of(hour))
        for hour in range(700)
    ]
    tables["user_metadata"] += [("hot", None, None, 100), ("even", None, None, 100)]
    return write_tables(tmp_path_factory.mktemp("gateway"), **tables)


@pytest.mark.parametrize(
    "name", ["antenna_handovers", "quota_crossing_moment", "quota_rollover_balance"]
)
def test_hot_key_splitting_preserves_results(spark, gateway_dir, name):
    assert_rows_equal(
        discover_jobs()[name](spark, gateway_dir),
        collect_rows(run_sql(load_sql_definitions()[name], gateway_dir)),
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_lookup_above_broadcast_threshold_matches_broadcast_join(spark, how):
    keys = [None, "hot", "hot and unknown"] * (MIN_HOT_ROWS + 1) + [
        "cold",
        "",
        "unknown",
    ]
    df = make_df(spark, {"key": TEXT}, [(key,) for key in keys])
    lookup_df = make_df(
        spark,
        {"key": TEXT, "value": LONG},
        [(None, 1), ("hot", 2), ("cold", 3), ("", 4), ("unused", 5)],
    )
    assert_rows_equal(
        join_lookup(df, lookup_df, ["key"], how, broadcast_bytes=0),
        collect_rows(join_lookup(df, lookup_df, ["key"], how)),
    )
    assert_rows_equal(
        split_by_hot_keys(df, ["key"], find_hot_keys(df, ["key"]))[1],
        [(key,) for key in keys[-3:]],
    )


def test_with_neighbours_spans_bucket_boundaries(spark):
    positions = sorted(random.Random(0).sample(range(400), 100))
    df = make_df(
        spark, {"key": TEXT, "at": LONG}, itertools.product(["a", None], positions)
    )
    neighbours_df = with_neighbours(
        df, ["key"], ["at"], ["at"], [shiftright("at", 3), shiftright("at", 5)]
    )
    expected = list(
        zip([None, *positions], positions, [*positions[1:], None], strict=False)
    )
    assert_rows_equal(
        neighbours_df.select("previous.at", "at", "following.at").toDF(
            "before", "at", "after"
        ),
        expected * 2,
    )


def test_running_totals_are_exact_across_long_range(spark):
    values = sorted(
        {
            sign * (2**bits + offset)
            for sign in (1, -1)
            for bits in range(63)
            for offset in (-1, 0, 1)
        }
    )
    df = make_df(spark, {"value": LONG, "one": LONG}, [(value, 1) for value in values])
    ranked_df = with_preceding_aggregates(
        df, col("value"), log_bucket("value"), {"rank": (SUM, "one")}
    )
    assert_rows_equal(ranked_df.select("rank", "value"), enumerate(values))


def test_all_dimensions_share_one_scan_and_one_shuffle(tables):
    plan = get_physical_plan(totals_per_window(tables.usage_events))
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1 and "partial_sum" in plan
    )


def test_unused_columns_are_pruned(tables):
    plan = get_physical_plan(totals_per_window(tables.usage_events, BY_APP))
    assert "ReadSchema: struct<timestamp:timestamp,bytes:bigint,app:string>" in plan


def test_filters_on_decoded_fields_do_not_reparse_json(tables):
    decoded_df = decode_events(tables.device_messages)
    filtered_plan = get_physical_plan(
        filter_not_null(decoded_df, "timestamp", "id", "bytes")
    )
    assert filtered_plan.count("from_json(ArrayType") == 1
    assert filtered_plan.count("from_json(") == get_physical_plan(decoded_df).count(
        "from_json("
    )


def test_top_consumers_scans_once_and_limits_before_shuffle(tables):
    top_consumers_df = find_top_consumers(tables.usage_archive)
    top_consumers_df.collect()
    plan = get_physical_plan(top_consumers_df)
    assert re.search(r"WindowGroupLimit.*Partial", plan) and plan.count("FileScan") == 1


def test_rollup_shuffles_no_extra_user_rows_for_all_apps_total(spark):
    rows = [(f"user{i}", "a", 1, "app", 2024, 1, 1, 0) for i in range(1000)]
    assert (
        2 * len(rows)
        <= sum_shuffle_metric(
            compute_calendar_rollup(make_df(spark, ARCHIVE_ARROW_SCHEMA, rows))
        )
        < 3 * len(rows)
    )


def test_rollup_distributes_hot_key_across_partitions(spark):
    app_hours = itertools.product(range(MIN_HOT_ROWS // 20), range(24))
    rows = [("hot", "a", 1, f"app{app}", 2024, 1, 1, hour) for app, hour in app_hours]
    partition_ids_df = _build_user_activity(
        make_df(spark, ARCHIVE_ARROW_SCHEMA, rows)
    ).select(spark_partition_id(), "before")
    assert (
        max(
            Counter(
                partition_id for partition_id, _ in collect_rows(partition_ids_df)
            ).values()
        )
        < len(rows) / 4
    )


def test_rollup_handles_nulls_and_duplicates_for_hot_and_cold_keys(spark, tmp_path):
    hours = [
        (2024, 1, 31, 22),
        (2024, 1, 31, 23),
        (2024, 2, 1, 0),
        (2024, 2, 2, 0),
        (2024, 2, 30, 0),
        (None,) * 4,
    ]
    traffic = [(5, "app"), (-7, "App"), (None, ""), (3, None)]
    repeats_by_user = {
        "hot": MIN_HOT_ROWS // 20,
        None: MIN_HOT_ROWS // 20,
        "twice": 2,
        "": 1,
    }
    rows = [
        (user, "a", size, app, *hour)
        for user, hour, (size, app) in itertools.product(
            repeats_by_user, hours, traffic
        )
        for _ in range(repeats_by_user[user])
    ]
    data_dir = write_tables(
        tmp_path, usage_archive=[*rows, ("once", "a", None, None, *hours[2])]
    )
    expected = run_sql(load_sql_definitions()["usage_calendar_rollup"], data_dir)
    assert_rows_equal(usage_calendar_rollup(spark, data_dir), collect_rows(expected))


def test_reading_one_hour_prunes_other_partitions(spark, workspace):
    rows = [("u", "a", 1, "app", 2024, 1, 1, hour) for hour in (9, 10)]
    workspace.history.append(make_df(spark, ARCHIVE_ARROW_SCHEMA, rows))
    # Add a corrupt file so that the read fails unless this partition is pruned.
    Path(
        workspace.history.path, "year=2024/month=1/day=1/hour=9/broken.parquet"
    ).write_text("not Parquet at all")
    assert_rows_equal(filter_to_hour(workspace.history.read(), at("10:00")), rows[1:])
    assert_rows_equal(workspace.history.read([(2024, 1, 1, 10), (None,) * 4]), rows[1:])


def test_archive_splits_only_large_partitions_across_tasks(spark, workspace):
    workspace = replace(workspace, input_bytes=0)
    hour = when(col("id") % 1000 == 0, at("09:00")).otherwise(at("10:00"))
    event_columns = {
        "timestamp": hour,
        "antenna_id": lit("a"),
        "bytes": col("id"),
        "app": lit("app"),
    }
    events_df = (
        spark.range(0, 200_000, 1, 8)
        .withColumns(event_columns)
        .withColumn("id", sha2(F.hex("id"), 256))
    )
    events_df.write.parquet(workspace.path("events"))

    await_queries(
        start_archive(
            stream_parquet(spark, workspace.path("events"), events_df.schema),
            workspace.draining(),
        )
    )
    workspace.history.append(to_archive_rows(events_df))
    for table in (workspace.archive, workspace.history):
        file_counts = Counter(
            Path(file).parent.name for file in list_data_files(table.path)
        )
        assert file_counts["hour=9"] == 1 and file_counts["hour=10"] > 2


def test_task_retry_after_last_row_writes_no_duplicates(spark, tables, workspace):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost for the test")

    df = filter_to_hour(tables.usage_archive, at("2024-02-29 19:00"))
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    workspace.history.append(flaky_df.union(materialize(flaky_df)))
    assert_rows_equal(workspace.history.read(), collect_rows(df) * 2)


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
