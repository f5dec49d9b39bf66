"""Web-log operators: request flags, hourly and hour-of-day metrics, rollups, listings.

Distinct visitor counts are exact.  Spark plans them as an aggregation on
(group, ip) followed by one on group, so a single client sending a large
share of requests is combined map-side and never concentrates in one task.
Hourly rows are stored once and rolled up by summing counts; distinct
counts are never summed across hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ordering import with_position
from vitrine.sources.access_log import LOG_COLUMNS


def request_flags(logs: DataFrame) -> DataFrame:
    """Adds ``is_error`` (status >= 400) and ``is_mobile`` (agent contains 'Mobile', case-sensitive)."""
    return logs.select(
        *LOG_COLUMNS,
        (F.col("status") >= 400).alias("is_error"),
        F.col("user_agent").contains("Mobile").alias("is_mobile"),
    )


def hour_of_day_metrics(flagged: DataFrame) -> DataFrame:
    """Per hour of day (all dates merged), method and error state: requests, bytes, visitors."""
    return flagged.groupBy(
        F.hour("timestamp").alias("hour"), F.col("method"), F.col("is_error")
    ).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("bytes").alias("total_bytes"),
        F.count_distinct("ip").alias("unique_visitors"),
    )


def distinct_entries(logs: DataFrame) -> DataFrame:
    """Exact duplicate log entries removed (log lines have no key)."""
    return logs.select(*LOG_COLUMNS).distinct()


HOURLY_COLUMNS = [
    "timestamp",
    "year",
    "month",
    "day",
    "hour",
    "request_count",
    "error_count",
    "total_bytes",
    "unique_visitors",
]


def hourly_metrics(logs: DataFrame) -> DataFrame:
    """Per calendar hour (UTC): requests, errors, bytes and distinct visitors, with date parts."""
    hourly = logs.groupBy(F.date_trunc("hour", "timestamp").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col("status") >= 400).alias("error_count"),
        F.sum("bytes").alias("total_bytes"),
        F.count_distinct("ip").alias("unique_visitors"),
    )
    return hourly.select(
        "timestamp",
        F.year("timestamp").alias("year"),
        F.month("timestamp").alias("month"),
        F.dayofmonth("timestamp").alias("day"),
        F.hour("timestamp").alias("hour"),
        "request_count",
        "error_count",
        "total_bytes",
        "unique_visitors",
    )


def list_hours_newest(hourly: DataFrame) -> DataFrame:
    """Hourly rows newest first with their 1-based position."""
    cols = ["timestamp", "year", "month", "day", "hour", "request_count", "error_count", "total_bytes"]
    return with_position(hourly.select(*cols), [F.col("timestamp").desc_nulls_last()])


GRANULARITY_KEYS = {
    "hour": ["year", "month", "day", "hour"],
    "day": ["year", "month", "day"],
    "month": ["year", "month"],
}


def rollup(hourly: DataFrame, granularity: str = "hour") -> DataFrame:
    """Sum hourly rows to hour, day or month totals (unknown values mean month), ascending.

    ``ordinal`` is the 1-based place in ascending key order.
    """
    keys = GRANULARITY_KEYS.get(granularity, GRANULARITY_KEYS["month"])
    totals = hourly.groupBy(*keys).agg(
        F.sum("request_count").cast("bigint").alias("total_requests"),
        F.sum("error_count").cast("bigint").alias("total_errors"),
        F.sum("total_bytes").cast("bigint").alias("total_bytes"),
    )
    return with_position(totals, [F.col(k).asc_nulls_first() for k in keys], name="ordinal")


def totals_by_period(hourly: DataFrame) -> DataFrame:
    """Hour, day and month totals in one table; parts finer than the ``granularity`` are null."""
    parts = ["year", "month", "day", "hour"]
    each = F.explode(F.array(*[
        F.struct(
            F.lit(granularity).alias("granularity"),
            *[(F.col(part) if part in keys else F.lit(None).cast("int")).alias(part) for part in parts],
        )
        for granularity, keys in GRANULARITY_KEYS.items()
    ]))
    return (
        hourly.select(each.alias("period"), "request_count", "error_count", "total_bytes")
        .groupBy("period.granularity", *[f"period.{part}" for part in parts])
        .agg(
            F.sum("request_count").cast("bigint").alias("total_requests"),
            F.sum("error_count").cast("bigint").alias("total_errors"),
            F.sum("total_bytes").cast("bigint").alias("total_bytes"),
        )
    )


def mobile_share(flagged: DataFrame) -> DataFrame:
    """Per UTC day: requests, requests from mobile agents and their share in percent.

    Requests without a user agent count as not mobile.
    """
    daily = flagged.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.coalesce("is_mobile", F.lit(False))).alias("mobile_requests"),
    )
    return daily.select(
        "day",
        "request_count",
        "mobile_requests",
        (F.lit(100.0) * F.col("mobile_requests") / F.col("request_count")).alias("mobile_share"),
    )


def weblog_facets(hourly: DataFrame, year: int | None = None, month: int | None = None, day: int | None = None) -> DataFrame:
    """Hourly rows for a given year, month and day (each optional), as the admin list filters them."""
    cond = F.lit(True)
    for name, value in (("year", year), ("month", month), ("day", day)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(int(value)))
    return hourly.filter(cond).select(
        "timestamp", "year", "month", "day", "hour", "request_count", "error_count", "total_bytes"
    )


def traffic_anomalies(hourly: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Hours whose requests or errors lie more than ``deviations`` standard deviations from the mean of their hour of day.

    Hours without requests between the first and the last one count with zeros,
    so outages show.  An hour of day with fewer than two dates, or with equal
    values on all of them, has no anomalies.
    """
    span = hourly.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("timestamp"))
    value = lambda column: F.coalesce(column, F.lit(0))
    metrics = F.array(
        F.struct(F.lit("requests").alias("metric"), value("request_count").alias("value")),
        F.struct(F.lit("errors").alias("metric"), value("error_count").alias("value")),
    )
    hours = calendar.join(hourly, "timestamp", "left").select("timestamp", F.inline(metrics))
    hours = hours.withColumn("hour", F.hour("timestamp"))
    usual = hours.groupBy("metric", "hour").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    return (
        hours.join(usual.where("sd > 0"), ["metric", "hour"])
        .where(F.abs(F.col("value") - F.col("mean")) > deviations * F.col("sd"))
        .select("timestamp", "metric", "value", "mean", ((F.col("value") - F.col("mean")) / F.col("sd")).alias("z_score"))
    )
