"""Predict which users will exceed their quota soon, so that they can be warned.

The model is trained on point-in-time features at several past cutoffs, labelled with the breaches that
followed, and then applied to current features. With a single cutoff, one unusual evening would bias
every prediction. Features cover a user's full history with exponential time decay.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from cellmeter.functions.clock import DAY, timestamp_literal, to_micros, micros_between
from cellmeter.functions.numbers import clamp, total
from cellmeter.operators.events import filter_not_null
from cellmeter.operators.quotas import hourly_usage, user_quotas
from cellmeter.session import materialize
from cellmeter.sources.tables import Tables

log = logging.getLogger(__name__)

HORIZON_DAYS = 2
HALF_LIFE_DAYS = 7

# Offsets in days from the prediction time. Each is at least one horizon in the past, so its label is known.
TRAINING_CUTOFFS = (-2, -4, -6)


def _daily_quota_utilization(
    user_hours: DataFrame, quotas: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate quota utilization per user and ``day``, where day 0 starts at ``as_of``."""
    day_offset = floor(
        micros_between(timestamp_literal(as_of), "hour_start") / to_micros(DAY)
    )
    utilization = clamp(col("usage") / greatest("quota", lit(1)), 0.0, 10.0)
    return (
        user_hours.withColumn("day", day_offset)
        .filter(col("hour_start") < timestamp_literal(as_of + HORIZON_DAYS * DAY))
        .join(quotas, "id", "right")
        .groupBy("id", "quota", "day")
        .agg(
            count("usage").alias("active_hours"),
            count_if(col("usage") > col("quota")).alias("breaches"),
            # Near misses count as fractional breaches, which smooths the rate for users who rarely breach.
            F.sum(utilization**2 / (1 + utilization**2)).alias("near_breaches"),
            F.sum(least(utilization, lit(1.0))).alias("quotas_used"),
            F.max(utilization).alias("peak_strain"),
        )
    )


def _build_features_and_labels(
    user_days: DataFrame, cutoffs: Sequence[int], half_life_days: float
) -> DataFrame:
    """For each user and cutoff (``moment``), build features from all prior days and label whether a breach followed.

    Features are daily rates, so cutoffs with short and long histories are comparable. Each day contributes
    to the history length in proportion to its active user count, relative to a typical day.
    """
    user_days = user_days.withColumn("moment", explode(lit(list(cutoffs))))
    days_ago = col("moment") - col("day")
    decay = when(days_ago >= 1, 0.5 ** ((days_ago - 1) / half_life_days))
    has_breach = col("breaches") > 0

    active_users = user_days.filter(days_ago >= 1).groupBy("moment", "day").count()
    typical_count = F.sum(col("count") ** 2) / F.sum("count")
    history_lengths = active_users.groupBy("moment").agg(
        (F.sum(decay * col("count")) / typical_count).alias("history_days")
    )

    def compute_log_rate(metric: Column) -> Column:
        return F.log(total(decay * metric) / greatest("history_days", lit(1.0)) + 0.007)

    features = array(
        *map(
            compute_log_rate,
            (col("near_breaches"), col("quotas_used"), col("active_hours")),
        ),
        *map(compute_log_rate, (has_breach.cast("int"), lit(1))),
        F.log(zeroifnull(F.max(decay * col("peak_strain"))) + 0.05),
        zeroifnull(F.max(decay)),
    )
    breached = count_if(days_ago.between(1 - HORIZON_DAYS, 0) & has_breach) > 0
    return (
        user_days.join(broadcast(history_lengths), "moment", "left")
        .groupBy("id", "quota", "moment", "history_days")
        .agg(features.alias("habits"), breached.alias("breached"))
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over the ``habits`` feature array."""
    n_examples, n_positives = examples.agg(count("*"), count_if("breached")).first()
    if n_positives in (0, n_examples):
        # A classifier needs both classes, so fall back to extrapolating the near-breach rate over the horizon.
        return 1 - exp(-exp(col("habits")[0]) * HORIZON_DAYS)
    labelled = examples.withColumns(
        {"features": array_to_vector("habits"), "label": col("breached").cast("double")}
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5).fit(labelled)
    terms = (
        col("habits")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def score_breach_risk(
    user_hours: DataFrame,
    users: DataFrame,
    as_of: datetime,
    training_cutoffs: Sequence[int] = TRAINING_CUTOFFS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return the ``risk`` of a breach within the horizon, and the observed outcome, for every user with a quota.

    The classifier is trained on one example per user and cutoff, with cutoffs given in days from ``as_of``.
    Features use every prior hour, with a weight that halves every ``half_life_days``.
    """
    user_days = materialize(
        _daily_quota_utilization(
            user_hours, filter_not_null(user_quotas(users), "quota"), as_of
        )
    )
    examples = materialize(
        _build_features_and_labels(user_days, [0, *training_cutoffs], half_life_days)
    )
    risk = _fit_risk_model(
        filter_not_null(examples, "history_days").filter(col("moment") < 0)
    )
    return examples.filter(col("moment") == 0).select(
        "id", "quota", "breached", risk.alias("risk")
    )


def area_under_roc(scores: DataFrame) -> float:
    """Return the ROC AUC: the probability that a user who breached is ranked above one who did not."""
    labelled = scores.select("risk", col("breached").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)


def breach_risk_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 3, 2, tzinfo=UTC),
) -> DataFrame:
    """Predict each user's breach risk for the two days from ``as_of`` and log the ROC AUC on those held-out days."""
    tables = Tables(spark, data_dir)
    scores = score_breach_risk(
        hourly_usage(tables.usage_archive), tables.user_metadata, as_of
    )
    log.info(
        "area under the ROC curve on the held-out days: %s", area_under_roc(scores)
    )
    return scores
