"""Ad-click operators: redelivery removal, campaign metrics and the serving Campaign table.

One campaign can own a large share of clicks.  Every per-campaign
aggregate here is a plain hash aggregation (combined map-side) and exact
distinct users are planned on (campaign, user) first, so the hot campaign
is spread over many tasks before its final combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import money, rounded_ratio, whole_days_between
from vitrine.operators.dedup import keep_least
from vitrine.operators.ordering import with_position


def dedup_clicks(clicks: DataFrame) -> DataFrame:
    """First delivery of each click_id (earliest broker time, partition, offset).

    Rows without a click_id are undecodable messages and all pass through.
    """
    keyed = keep_least(clicks.filter(F.col("click_id").isNotNull()), "click_id", ["broker_time", "partition", "offset"])
    return keyed.unionByName(clicks.filter(F.col("click_id").isNull()))


def campaign_daily_metrics(clicks: DataFrame) -> DataFrame:
    """Per campaign and UTC day: clicks, cost at four decimals, distinct users, average cost.

    ``clicks`` needs ``campaign_id, event_time, user_id`` and the raw
    ``cost_per_click`` text, read here at four decimals.
    """
    cost4 = money("cost_per_click", scale=4, precision=18)
    base = clicks.filter(F.col("campaign_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "campaign_id",
        F.year("event_time").alias("year"),
        F.month("event_time").alias("month"),
        F.dayofmonth("event_time").alias("day"),
        "user_id",
        cost4.alias("cost4"),
    )
    agg = base.groupBy("campaign_id", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("total_clicks"),
        F.sum("cost4").cast("decimal(20,4)").alias("total_cost"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count("cost4").alias("_n"),
    )
    return agg.select(
        "campaign_id",
        "year",
        "month",
        "day",
        "total_clicks",
        "total_cost",
        "unique_users",
        rounded_ratio("total_cost", "_n", 4, total_scale=4).cast("decimal(14,4)").alias("avg_cpc"),
    )


def hourly_windows(clicks: DataFrame) -> DataFrame:
    """Exact one-hour tumbling window totals per campaign and cost band, every click counted."""
    base = clicks.filter(F.col("event_time").isNotNull()).select(
        F.date_trunc("hour", "event_time").alias("window_start"), "campaign_id", "cost_category", "cost", "user_id"
    )
    agg = base.groupBy("window_start", "campaign_id", "cost_category").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.sum("cost").cast("decimal(20,2)").alias("total_cost"),
        F.round(F.avg("cost"), 6).cast("decimal(14,6)").alias("avg_cost"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    return agg.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "campaign_id",
        "cost_category",
        "click_count",
        "total_cost",
        "avg_cost",
        "unique_users",
    )


def campaign_totals(clicks: DataFrame) -> DataFrame:
    """The serving Campaign table: clicks, cost, distinct users, first and last click."""
    base = clicks.filter(F.col("campaign_id").isNotNull() & F.col("event_time").isNotNull())
    return base.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total_clicks"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(20,2)").alias("total_cost"),
        F.count_distinct("user_id").alias("unique_users"),
        F.min("event_time").alias("start_date"),
        F.max("event_time").alias("end_date"),
    )


def campaign_performance(totals: DataFrame) -> DataFrame:
    """Clicks per unique user, cost per click (half even), total cost and whole-day duration."""
    return totals.select(*totals.columns, *_derived())


def _derived():
    ctr = F.when(
        F.col("unique_users") > 0, F.col("total_clicks").cast("double") / F.col("unique_users").cast("double")
    ).otherwise(F.lit(0.0))
    cpc = F.when(F.col("total_clicks") > 0, rounded_ratio("total_cost", "total_clicks", 2, half_even=True)).otherwise(
        F.lit(0)
    )
    return [
        ctr.alias("click_through_rate"),
        cpc.cast("decimal(12,2)").alias("cost_per_click"),
        whole_days_between("start_date", "end_date").alias("duration_days"),
    ]


def performance_report(totals: DataFrame) -> DataFrame:
    """Per campaign, the performance endpoint's view."""
    return campaign_performance(totals).select(
        "campaign_id", "click_through_rate", "cost_per_click", "total_cost", "duration_days"
    )


def list_campaigns_newest(totals: DataFrame) -> DataFrame:
    """Every campaign, newest start first (ties by id), with cost per click and duration."""
    rows = campaign_performance(totals).select(
        "campaign_id",
        "total_clicks",
        "total_cost",
        "unique_users",
        "start_date",
        "end_date",
        "cost_per_click",
        "duration_days",
    )
    return with_position(rows, [F.col("start_date").desc_nulls_last(), F.col("campaign_id").asc_nulls_last()])


def hour_of_day_profile(clicks: DataFrame) -> DataFrame:
    """Per campaign and hour of day (all dates merged): clicks, cost and distinct users.

    Shows when in the day each campaign draws its clicks; built from first
    deliveries, so redelivered messages are not counted twice.
    """
    base = clicks.filter(F.col("campaign_id").isNotNull() & F.col("hour_of_day").isNotNull())
    return base.groupBy("campaign_id", "hour_of_day").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.sum("cost").cast("decimal(20,2)").alias("total_cost"),
        F.count_distinct("user_id").alias("unique_users"),
    )
