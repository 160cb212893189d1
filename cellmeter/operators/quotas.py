"""Compare usage against quotas. Quotas are in bytes per hour; usage equal to the quota is not a breach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, min_by, when

from cellmeter.functions.clock import HOUR, MINUTE, floor_time, slot
from cellmeter.operators.events import with_hour_start, filter_not_null
from cellmeter.operators.joins import join_lookup
from cellmeter.operators.ordering import SUM, TICK, with_preceding_aggregates
from cellmeter.schemas import PERIOD_METRIC_SUFFIX
from cellmeter.session import materialize

USER_HOUR_KEYS = ["id", "hour_start"]

_USER_SPAN_KEYS = [*USER_HOUR_KEYS, "span"]
_SEARCH_SPAN = 5 * MINUTE


def find_breaches(hourly_metrics: DataFrame, users: DataFrame) -> DataFrame:
    """Build the quota report: one row for each hourly user total and matching user record whose quota it exceeds.

    The user dimension has no primary key, so a duplicated id can be reported more than once. Both
    sides feed directly into the join, which lets adaptive query execution split skewed ids.
    """
    breaches = (
        hourly_usage_from_metrics(hourly_metrics)
        .join(users, "id")
        .filter(col("usage") > col("quota"))
    )
    return breaches.select(
        "email", "usage", "quota", col("hour_start").alias("timestamp")
    )


def user_quotas(users: DataFrame) -> DataFrame:
    """Return the minimum ``quota`` per id, or null if all of the id's quotas are null."""
    return filter_not_null(users, "id").groupBy("id").agg(F.min("quota").alias("quota"))


def filter_billable_rows(archive: DataFrame) -> DataFrame:
    """Return archive rows that count against a quota: those with a non-null ``id``, ``bytes`` and ``hour_start``."""
    return with_hour_start(filter_not_null(archive, "id", "bytes"))


def filter_billable_events(events: DataFrame) -> DataFrame:
    """Return events that count against a quota, adding their billing hour as ``hour_start``."""
    return filter_not_null(events, "id", "timestamp", "bytes").withColumn(
        "hour_start", floor_time("timestamp", HOUR)
    )


def hourly_usage(archive: DataFrame) -> DataFrame:
    """Sum ``usage`` per ``id`` and ``hour_start``. With one row per user and hour, the result has no hot users."""
    return (
        filter_billable_rows(archive)
        .groupBy(*USER_HOUR_KEYS)
        .agg(F.sum("bytes").alias("usage"))
    )


def hourly_usage_from_metrics(hourly_metrics: DataFrame) -> DataFrame:
    """Derive the output of ``hourly_usage`` from hourly metric rows, avoiding a scan of the archive."""
    user_metrics = filter_not_null(hourly_metrics, "id", "value").filter(
        col("type") == f"user{PERIOD_METRIC_SUFFIX}"
    )
    return user_metrics.select(
        "id", col("timestamp").alias("hour_start"), col("value").alias("usage")
    )


def first_crossings(charges: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the first timestamp in each hour at which a user's running usage exceeds their quota.

    ``charges`` has ``id, hour_start, moment, bytes``; charges with the same ``moment`` are summed. If it
    holds only an hour's latest charges, a row with a null ``moment`` gives the hour's total, including them.
    Returns ``id, hour_start, quota, moment``, the running ``usage`` at that time, and the ``hour_total``.

    Negative corrections can bring usage back under quota, so the hourly total alone can miss a breach.
    Pre-aggregating by short time spans identifies where the first crossing can occur, and only those spans are sorted.
    """
    charges = charges.withColumn("span", slot("moment", _SEARCH_SPAN))
    candidates = _candidate_spans(charges, quotas)
    usage_deltas = materialize(
        join_lookup(charges, candidates, _USER_SPAN_KEYS, "inner")
        .groupBy(*candidates.columns, "moment")
        .agg(F.sum("bytes").alias("bytes"))
    )
    return (
        with_preceding_aggregates(
            usage_deltas,
            col("moment"),
            slot("moment", TICK),
            {"earlier": (SUM, "bytes")},
            _USER_SPAN_KEYS,
        )
        .withColumn("usage", col("opening") + col("earlier") + col("bytes"))
        .filter(col("usage") > col("quota"))
        .groupBy(*USER_HOUR_KEYS, "quota", "hour_total")
        .agg(F.min("moment").alias("moment"), min_by("usage", "moment").alias("usage"))
    )


def _candidate_spans(charges: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return spans where ``opening`` usage plus positive charges exceeds the quota, through the first to end above it."""
    span_totals = charges.groupBy(*_USER_SPAN_KEYS).agg(
        F.sum("bytes").alias("net"), F.sum(greatest("bytes", lit(0))).alias("rise")
    )

    hour_window = Window.partitionBy(*USER_HOUR_KEYS)
    running_window = hour_window.orderBy("span")
    is_charge = col("span").isNotNull()
    charged_bytes = F.sum(when(is_charge, col("net"))).over(hour_window)
    hourly_aggs = {
        "hour_total": coalesce(
            F.sum(when(~is_charge, col("net"))).over(hour_window), charged_bytes
        ),
        "charged": charged_bytes,
        "hour_rise": F.sum(when(is_charge, col("rise"))).over(hour_window),
    }
    prior_usage = col("hour_total") - col("charged")
    over_quota_span = when(col("closing") > col("quota"), col("span"))
    return (
        span_totals.join(quotas, "id")
        .withColumns(hourly_aggs)
        .filter(is_charge & (prior_usage + col("hour_rise") > col("quota")))
        .withColumn("closing", prior_usage + F.sum("net").over(running_window))
        .withColumn("opening", col("closing") - col("net"))
        .filter(col("opening") + col("rise") > col("quota"))
        .withColumn("first_above", F.min(over_quota_span).over(running_window))
        .filter(coalesce("first_above", "span") == col("span"))
        .select(*_USER_SPAN_KEYS, "quota", "opening", "hour_total")
    )
