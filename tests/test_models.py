"""Tests that the models beat simple baselines on holdout data, avoid data leakage and handle edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import col, dayofmonth, lit, mode

from cellmeter.functions.clock import DAY, hour_start_from_partitions, timestamp_literal
from cellmeter.models.anomalies import abnormal_user_detection, score_user_days
from cellmeter.models.app_classifier import accuracy, event_app_classifier, predict_apps
from cellmeter.models.breach_risk import (
    area_under_roc,
    breach_risk_model,
    score_breach_risk,
)
from cellmeter.models.load_forecast import (
    antenna_load_forecast,
    mean_squared_log_error,
    forecast_loads,
)
from cellmeter.models.segments import DAY_PARTS, segment_users, user_usage_segments
from cellmeter.operators import joins
from cellmeter.operators.quotas import hourly_usage
from cellmeter.session import materialize
from cellmeter.sources.tables import Tables
from tests.support import (
    ARCHIVE_ARROW_SCHEMA,
    EVENTS_ARROW_SCHEMA,
    USERS_ARROW_SCHEMA,
    assert_rows_equal,
    at,
    event,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
)

HOLDOUT_START = at("2024-03-02")
HOURLY_ARCHIVE_SQL = """(SELECT *, TRY(make_timestamp(year, month, day, hour, 0, 0)) AS hour_start FROM usage_archive
            WHERE hour BETWEEN 0 AND 23 AND hour_start IS NOT NULL)"""
parametrize_datasets = pytest.mark.parametrize("tables", ["realistic", "awkward"])


@pytest.fixture
def realistic(spark, data_dirs):
    return Tables(spark, data_dirs["realistic"])


def exclude_holdout(archive_df):
    return archive_df.where(
        hour_start_from_partitions() < timestamp_literal(HOLDOUT_START)
    )


@parametrize_datasets
def test_forecast_beats_antenna_weekly_mean_baseline(spark, data_dirs, tables):
    query = f"""
        WITH loads AS (SELECT antenna_id, hour_start, sum(greatest(bytes, 0)) AS bytes FROM {HOURLY_ARCHIVE_SQL} GROUP BY ALL)
        SELECT antenna_id, hour_start, CAST(coalesce(bytes, 0) AS BIGINT), weekly_mean
        FROM (SELECT antenna_id, sum(if(hour_start >= '2024-02-24', ln(1 + bytes), 0)) / 168 AS weekly_mean
              FROM loads WHERE hour_start < '2024-03-02' AND antenna_id IS NOT NULL GROUP BY antenna_id)
        CROSS JOIN range(TIMESTAMP '2024-03-02', TIMESTAMP '2024-03-04', INTERVAL 1 HOUR) AS hours(hour_start)
        LEFT JOIN loads USING (antenna_id, hour_start)"""
    expected = collect_rows(run_sql(query, data_dirs[tables]))
    forecasts_df = antenna_load_forecast(spark, data_dirs[tables])
    assert_rows_equal(
        forecasts_df.drop("forecast_bytes"), [row[:3] for row in expected]
    )

    actual, forecast = np.array([row[2:] for row in collect_rows(forecasts_df)]).T
    msle = np.mean((np.log1p(actual) - np.log1p(forecast)) ** 2)
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert mean_squared_log_error(forecasts_df) == pytest.approx(msle)
    assert msle < np.mean(
        [(np.log1p(load) - weekly_mean) ** 2 for *_, load, weekly_mean in expected]
    )


def test_forecast_ignores_holdout_data(realistic):
    def run_forecast(archive_df):
        return forecast_loads(archive_df, HOLDOUT_START).drop("actual_bytes")

    assert_rows_equal(
        run_forecast(exclude_holdout(realistic.usage_archive)),
        collect_rows(run_forecast(realistic.usage_archive)),
    )


def test_sparse_days_do_not_bias_forecast(spark):
    steady_rows = [
        ("u", "a", 1000, "app", 2024, 2, day, hour)
        for day in (27, 28, 29)
        for hour in range(24)
    ]
    sparse_rows = [("u", "a", 1, "app", 2024, 2, day, 0) for day in range(5, 25)]
    forecasts_df = forecast_loads(
        make_df(spark, ARCHIVE_ARROW_SCHEMA, steady_rows + sparse_rows),
        at("2024-03-01"),
        hours=3,
    )
    assert_rows_equal(forecasts_df.select("forecast_bytes"), [(1000.0,)] * 3)


@pytest.mark.parametrize("at_weekends", [20, 0])
def test_forecast_learns_low_weekend_traffic(spark, at_weekends):
    days = [at("2024-02-19") + day * DAY for day in range(14)]
    rows = [
        ("u", f"a{antenna}", 10**6, "app", day.year, day.month, day.day, hour)
        for day in days
        for antenna in range(50 if day.weekday() < 5 else at_weekends)
        for hour in range(8, 20)
    ]
    assert (
        mean_squared_log_error(
            forecast_loads(make_df(spark, ARCHIVE_ARROW_SCHEMA, rows), HOLDOUT_START)
        )
        < 0.01
    )


def test_old_breaches_increase_risk(spark):
    archive_df = make_df(
        spark, ARCHIVE_ARROW_SCHEMA, [("old", "a", 500, "app", 2024, 1, 20, 5)]
    )
    users_df = make_df(
        spark, USERS_ARROW_SCHEMA, [(user, None, None, 100) for user in ("old", "idle")]
    )
    risk_by_user = dict(
        collect_rows(
            score_breach_risk(hourly_usage(archive_df), users_df, HOLDOUT_START).select(
                "id", "risk"
            )
        )
    )
    assert risk_by_user["old"] > risk_by_user["idle"]


@parametrize_datasets
def test_breach_risk_returns_score_and_label_for_every_user_with_quota(
    spark, data_dirs, tables
):
    query = f"""
        SELECT id, quota, coalesce(max(usage) > quota, false)
        FROM (SELECT id, min(quota) AS quota FROM user_metadata WHERE id IS NOT NULL AND quota IS NOT NULL GROUP BY id)
        LEFT JOIN (SELECT id, sum(bytes) AS usage FROM {HOURLY_ARCHIVE_SQL}
                   WHERE hour_start >= '2024-03-02' AND hour_start < '2024-03-04' GROUP BY id, hour_start) USING (id)
        GROUP BY id, quota"""
    scores_df = breach_risk_model(spark, data_dirs[tables])
    assert_rows_equal(
        scores_df.drop("risk"), collect_rows(run_sql(query, data_dirs[tables]))
    )
    assert all(0 <= risk <= 1 for *_, risk in collect_rows(scores_df))


def test_breach_risk_ranks_holdout_breaches_without_leakage(realistic):
    scores_df = score_breach_risk(
        hourly_usage(realistic.usage_archive), realistic.user_metadata, HOLDOUT_START
    )
    breached, risk = map(
        np.array, zip(*collect_rows(scores_df.select("breached", "risk")), strict=True)
    )
    auc = np.mean(np.sign(risk[breached, None] - risk[~breached])) / 2 + 0.5
    assert auc > 0.8 and area_under_roc(scores_df) == pytest.approx(auc, abs=0.01)
    assert risk.mean() == pytest.approx(breached.mean(), abs=0.05)

    train_usage_df = hourly_usage(exclude_holdout(realistic.usage_archive))
    train_only_scores_df = score_breach_risk(
        train_usage_df, realistic.user_metadata, HOLDOUT_START
    )
    assert_rows_equal(
        train_only_scores_df.drop("breached"), collect_rows(scores_df.drop("breached"))
    )


def test_breach_risk_increases_with_quota_utilization_without_prior_breaches(spark):
    archive_df = make_df(
        spark,
        ARCHIVE_ARROW_SCHEMA,
        [
            ("close", "a", 99, "app", 2024, 3, 1, 5),
            ("far", "a", 9, "app", 2024, 3, 1, 5),
        ],
    )
    users_df = make_df(
        spark,
        USERS_ARROW_SCHEMA,
        [(user, None, None, 100) for user in ("close", "far", "idle")],
    )
    risk_by_user = dict(
        collect_rows(
            score_breach_risk(hourly_usage(archive_df), users_df, HOLDOUT_START).select(
                "id", "risk"
            )
        )
    )
    assert 1 > risk_by_user["close"] > risk_by_user["far"] > risk_by_user["idle"] > 0


@parametrize_datasets
def test_segments_have_low_variance_and_assign_users_to_nearest_centroid(
    spark, data_dirs, tables
):
    share_exprs = ", ".join(
        f"avg(CAST(hour // 6 = {day_part} AS INT))" for day_part in range(4)
    )
    query = f"SELECT id, {share_exprs} FROM usage_archive WHERE id IS NOT NULL AND hour BETWEEN 0 AND 23 GROUP BY id"
    segments_df = user_usage_segments(spark, data_dirs[tables])
    assert_rows_equal(
        segments_df.drop("segment"), collect_rows(run_sql(query, data_dirs[tables]))
    )

    users_pdf = segments_df.toArrow().to_pandas()
    features = users_pdf[list(DAY_PARTS)].to_numpy()
    centroids = users_pdf.groupby("segment")[list(DAY_PARTS)].mean()
    assigned_sq_dist = (
        (features - centroids.loc[users_pdf.segment].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert (
        set(users_pdf.segment) <= set(range(5))
        and np.mean(assigned_sq_dist <= nearest_sq_dist) >= 0.95
    )
    assert (
        assigned_sq_dist.sum() <= 0.35 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_slightly_different_usage_profiles_form_two_segments(spark):
    night_counts = {"a": 496, "b": 496, "c": 504}
    rows = [
        (user, *[None] * 6, 3 if i < night_count else 9)
        for user, night_count in night_counts.items()
        for i in range(1000)
    ]
    assert_rows_equal(
        segment_users(make_df(spark, ARCHIVE_ARROW_SCHEMA, rows)).select(
            "id", "segment"
        ),
        [("a", 1), ("b", 1), ("c", 0)],
    )


def test_identical_usage_profiles_form_one_segment(spark):
    archive_df = make_df(
        spark,
        ARCHIVE_ARROW_SCHEMA,
        [(user, None, None, None, None, None, None, 3) for user in "aab"],
    )
    assert_rows_equal(
        segment_users(archive_df).select("id", "segment"), [("a", 0), ("b", 0)]
    )


@parametrize_datasets
def test_classifier_predicts_known_app_for_every_holdout_event(
    spark, data_dirs, tables
):
    events = collect_rows(Tables(spark, data_dirs[tables]).usage_events)
    train_apps = {row[4] for row in events if row[5] < at("2024-03-09")} - {None}
    predictions_df = event_app_classifier(spark, data_dirs[tables])
    assert_rows_equal(
        predictions_df.drop("predicted_app"),
        [row for row in events if row[5] >= at("2024-03-09")],
    )
    assert {row[-1] for row in collect_rows(predictions_df)} <= train_apps


def test_classifier_beats_majority_class_baseline_without_label_leakage(realistic):
    is_train = col("received_at") < timestamp_literal(at("2024-03-09"))
    train_df = realistic.usage_events.where(is_train)
    holdout_df = realistic.usage_events.where(~is_train)
    predictions_df = predict_apps(train_df, holdout_df)
    baseline_df = holdout_df.withColumn(
        "predicted_app", lit(train_df.agg(mode("app")).first()[0])
    )
    assert accuracy(predictions_df) > 3 * accuracy(baseline_df)

    masked_predictions_df = predict_apps(
        train_df, holdout_df.withColumn("app", lit("hidden"))
    )
    assert_rows_equal(
        masked_predictions_df.drop("app"), collect_rows(predictions_df.drop("app"))
    )


def test_classifier_uses_bytes_and_antenna_in_addition_to_user(spark):
    train_rows = [event("10:00", "u", "home", 10, "chat")] * 20 + [
        event("10:00", "v", "stadium", 10, "scores")
    ] * 10
    train_rows += [event("10:00", "w", "home", 10**9, "video")] * 10
    cases = {
        ("u", "stadium", 10): "chat",
        (None, "stadium", 10): "scores",
        ("u", "home", 10**9): "video",
    }
    events_df = make_df(
        spark, EVENTS_ARROW_SCHEMA, [event("11:00", *case, app=None) for case in cases]
    )

    predictions_df = predict_apps(
        make_df(spark, EVENTS_ARROW_SCHEMA, train_rows), events_df
    ).select("id", "antenna_id", "bytes", "predicted_app")
    assert_rows_equal(predictions_df, [(*case, app) for case, app in cases.items()])
    assert_rows_equal(
        predict_apps(events_df, events_df).select("predicted_app"), [(None,)] * 3
    )


def test_classifier_plan_avoids_sorting_likelihoods_and_rescanning_events(
    spark, data_dirs, monkeypatch
):
    plan_lines = []

    def materialize_spy(df):
        plan_lines.extend(get_physical_plan(df).splitlines())
        return materialize(df)

    monkeypatch.setattr(joins, "materialize", materialize_spy)
    predictions_df = event_app_classifier(spark, data_dirs["awkward"])
    max_aggregates = [line for line in plan_lines if "partial_max" in line]
    assert max_aggregates and not any("likelihoods" in line for line in max_aggregates)
    assert "FileScan" not in get_physical_plan(predictions_df)


@parametrize_datasets
def test_anomaly_detection_scores_every_user_day_with_expected_features(
    spark, data_dirs, tables
):
    query = """
        WITH timed AS (
            SELECT *, abs(epoch("timestamp") - epoch(received_at)) <= 7 * 86400 AS believable,
                   make_timestamp(epoch_us(if(believable, "timestamp", received_at))) AS seen, seen::DATE AS day
            FROM usage_events WHERE id IS NOT NULL
        ), moves AS (
            SELECT id, day, seen, seen - lag(seen) OVER path AS took,
                   list_sort([antenna_id, lag(antenna_id) OVER path]) AS pair
            FROM timed WHERE antenna_id IS NOT NULL WINDOW path AS (PARTITION BY id ORDER BY seen, antenna_id)
            QUALIFY pair[1] <> pair[2] AND took <= INTERVAL 10 MINUTE
        ), jumps AS (
            SELECT id, day, count(DISTINCT date_trunc('minute', seen)) AS jump_minutes FROM moves
            WHERE took <= INTERVAL 1 MINUTE AND pair IN (SELECT pair FROM moves GROUP BY pair HAVING min(id) = max(id))
            GROUP BY ALL
        )
        SELECT id, day, CAST(coalesce(sum(bytes), 0) AS BIGINT), count(*), count(DISTINCT app),
               count(DISTINCT antenna_id), coalesce(max(jump_minutes), 0)
        FROM timed LEFT JOIN jumps USING (id, day)
        GROUP BY ALL"""
    scores_df = abnormal_user_detection(spark, data_dirs[tables])
    assert_rows_equal(
        scores_df.select(scores_df.columns[:7]),
        collect_rows(run_sql(query, data_dirs[tables])),
    )
    assert all(
        0 <= score < float("inf")
        for (score,) in collect_rows(scores_df.select("score"))
    )


def test_anomaly_detection_flags_injected_abuse_and_few_other_days(spark, realistic):
    # Two synthetic accounts with a week of normal usage, except for one day of cloning or bulk transfers.
    normal_events = [
        event(f"2024-03-{day:02} 10:{minute:02}", user, size=400_000)
        for user in ("cloned", "bulk")
        for day in range(4, 11)
        for minute in range(20)
    ]
    cloned_events = [
        event(f"2024-03-08 10:{minute:02}", "cloned", "far away", 400_000)
        for minute in range(20)
    ]
    injected_df = make_df(
        spark,
        EVENTS_ARROW_SCHEMA,
        [
            *normal_events,
            *cloned_events,
            event("2024-03-08 11:00", "bulk", size=10**12),
        ],
    )

    scores_df = score_user_days(
        realistic.usage_events.union(injected_df), realistic.user_metadata
    )
    flagged_df = scores_df.where("abnormal")
    detected_abuse_df = flagged_df.where(col("id").isin("cloned", "bulk")).select(
        "id", dayofmonth("usage_date"), "reason"
    )
    assert_rows_equal(
        detected_abuse_df, [("cloned", 8, "two_places"), ("bulk", 8, "volume")]
    )
    assert flagged_df.count() < 0.03 * scores_df.count()


def test_anomaly_detection_does_not_flag_steady_gateway_or_normal_handovers(
    spark, realistic
):
    # Synthetic accounts: a gateway whose first days contain only late events, and a user on a common route.
    gateway_events = [
        event(f"2024-03-{day:02} 10:00", "gateway", size=10**6)
        for day in range(1, 11)
        for _ in range(3000 if day > 3 else 1)
    ]
    commuter_events = [
        event(
            f"2024-03-{day:02} 10:{minute:02}",
            user,
            "ab"[minute % 2 if day == 8 else minute // 10],
        )
        for user in ("commuter", "colleague")
        for day in range(4, 11)
        for minute in range(20)
    ]
    events_df = realistic.usage_events.union(
        make_df(spark, EVENTS_ARROW_SCHEMA, gateway_events + commuter_events)
    )
    flagged_df = score_user_days(events_df, realistic.user_metadata).where("abnormal")
    assert flagged_df.where(col("id").isin("gateway", "commuter")).isEmpty()
