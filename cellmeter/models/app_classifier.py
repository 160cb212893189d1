"""Naive Bayes classifier that predicts an event's app, so that unlabelled traffic can be attributed.

An app's score is the user's event count for it, smoothed towards its share of all events, times
the likelihood of the event's size given the app. Unknown users fall back to the counts for the
event's antenna and time of day.

The argmax is exact without scoring every app for every event: the best app is either one that the
user has used, or the best one based on size alone.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    lit,
    log2,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from cellmeter.functions.clock import hour_of_day, timestamp_literal
from cellmeter.functions.numbers import floor_div
from cellmeter.operators.events import filter_not_null
from cellmeter.operators.joins import join_lookup
from cellmeter.session import materialize, estimate_max_tasks
from cellmeter.sources.tables import Tables

log = logging.getLogger(__name__)

# Positive sizes are bucketed by bit length. Non-positive sizes map to class 0 and nulls to the last class.
_SIZE_CLASSES = 66
_SIZE_SMOOTHING = 0.1
_PRIOR_EVENTS = 2.0
_EXAMPLES_PER_TASK = 250_000


def _with_features(events: DataFrame) -> DataFrame:
    size_class = when(col("bytes") > 0, floor(log2("bytes")) + 1).when(
        col("bytes") <= 0, 0
    )
    return events.withColumns(
        {
            "size_class": coalesce(size_class, lit(_SIZE_CLASSES - 1)).cast("int"),
            "day_part": floor_div(hour_of_day("timestamp"), 6),
        }
    )


def _build_app_profiles(examples: DataFrame) -> DataFrame:
    """Return one row per app with its smoothing ``prior`` and the ``likelihoods`` of all size classes."""
    counts = examples.groupBy("app", "size_class").count()
    size_histogram = map_from_entries(collect_list(struct("size_class", "count")))
    app_stats = materialize(
        counts.groupBy("app").agg(
            F.sum("count").alias("events"), size_histogram.alias("sizes")
        )
    )

    def compute_likelihood(size_class: Column) -> Column:
        class_count = zeroifnull(try_element_at("sizes", size_class))
        return (class_count + _SIZE_SMOOTHING) / (
            col("events") + _SIZE_SMOOTHING * _SIZE_CLASSES
        )

    return app_stats.select(
        "app",
        (
            _PRIOR_EVENTS * col("events") / app_stats.agg(F.sum("events")).first()[0]
        ).alias("prior"),
        transform(sequence(lit(0), lit(_SIZE_CLASSES - 1)), compute_likelihood).alias(
            "likelihoods"
        ),
    )


def _with_best_app(
    events: DataFrame, examples: DataFrame, profiles: DataFrame, keys: list[str]
) -> DataFrame:
    """Add ``best``: the top-scoring app among training examples with the same ``keys``, or null if there are none."""
    group_keys = [*keys, "size_class"]
    n_partitions = estimate_max_tasks(examples, _EXAMPLES_PER_TASK)
    counts = filter_not_null(examples, *keys).groupBy(*keys, "app").count()
    candidates = (
        events.select(*group_keys)
        .distinct()
        .repartition(n_partitions, *keys)
        .join(counts.repartition(n_partitions, *keys), keys)
    )
    score = (col("count") + col("prior")) * get("likelihoods", "size_class")
    # The argmax uses a sort-based aggregation, so drop the likelihood arrays first.
    scores = join_lookup(candidates, profiles, ["app"]).select(
        *group_keys, "app", score.alias("score")
    )
    return join_lookup(
        events,
        scores.groupBy(*group_keys).agg(_argmax_app(col("score")).alias("best")),
        group_keys,
    )


def _argmax_app(score: Column) -> Column:
    return F.max(struct(score.alias("score"), "app"))


def predict_apps(history: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``predicted_app`` to events, training on the ``history`` rows that have an app. Null if there are none."""
    examples = _with_features(filter_not_null(history, "app"))
    profiles = _build_app_profiles(examples)
    best_app_by_size = (
        profiles.select(
            "app", "prior", posexplode("likelihoods").alias("size_class", "likelihood")
        )
        .groupBy("size_class")
        .agg(_argmax_app(col("prior") * col("likelihood")).alias("by_size"))
    )
    # Materialize so that the join on user runs only once, however often the predictions are read.
    by_user = materialize(
        _with_best_app(_with_features(events), examples, profiles, ["id"])
    )
    unknown_user_events = by_user.filter(col("best").isNull()).drop("best")
    by_antenna = _with_best_app(
        unknown_user_events, examples, profiles, ["antenna_id", "day_part"]
    )
    # Safe to broadcast: there are only 66 size classes.
    scored = (
        filter_not_null(by_user, "best")
        .unionByName(by_antenna)
        .join(broadcast(best_app_by_size), "size_class", "left")
    )
    prediction = greatest("best", "by_size")
    return scored.select(*events.columns, prediction["app"].alias("predicted_app"))


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled events whose app was predicted correctly."""
    return predictions.agg(
        avg((col("app") == col("predicted_app")).cast("int"))
    ).first()[0]


def event_app_classifier(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: datetime = datetime(2024, 3, 9, tzinfo=UTC),
) -> DataFrame:
    """Predict apps for events received at or after ``training_cutoff`` and log the accuracy on the labelled ones."""
    events = Tables(spark, data_dir).usage_events
    is_training = col("received_at") < timestamp_literal(training_cutoff)
    predictions = predict_apps(events.filter(is_training), events.filter(~is_training))
    log.info("accuracy on the later events: %s", accuracy(predictions))
    return predictions
