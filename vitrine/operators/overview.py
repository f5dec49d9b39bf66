"""Views across the shop's feeds: sales, web traffic, advertising and social posts side by side.

Each feed is brought down to one row per key before it meets the others, so no
figure multiplies another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
PRODUCT_PAGE = r"/products/(0|[1-9][0-9]*)\z"


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)


def _product_of(url: str, whole: bool) -> Column:
    """The product whose page a path or address names; null for other pages."""
    return F.regexp_extract(url, ("^" if whole else "") + PRODUCT_PAGE, 1).try_cast("bigint")


def product_funnel(products: DataFrame, entries: DataFrame, clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per catalogue product: page views, visitors, ad clicks and their cost, purchases and revenue.

    ``entries`` are distinct log entries, ``clicks`` first deliveries with their
    ``page_url``, ``transactions`` the latest version of each.  A page view is a
    request without an error.  Products without activity have zeros; activity
    on unknown products is left out.
    """
    views = entries.where("status < 400").groupBy(_product_of("path", whole=True).alias("product_id")).agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("ip").alias("visitors")
    )
    ads = clicks.groupBy(_product_of("page_url", whole=False).alias("product_id")).agg(
        F.count(F.lit(1)).alias("ad_clicks"), _total("cost").alias("ad_cost")
    )
    sales = transactions.groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases"), _total("amount").alias("revenue"))
    out = products.select("product_id", "name", "category")
    for feed in (views, ads, sales):
        out = out.join(feed, "product_id", "left")
    counts = ["page_views", "visitors", "ad_clicks", "ad_cost", "purchases", "revenue"]
    return out.select(
        "product_id", "name", "category",
        *[F.coalesce(c, F.lit(0).cast(out.schema[c].dataType)).alias(c) for c in counts],
    )


def daily_overview(transactions: DataFrame, entries: DataFrame, clicks: DataFrame, posts: DataFrame) -> DataFrame:
    """Per UTC day: figures of all four feeds, with zeros where a feed has no rows.

    Rows without a time are left out.  ``avg_sentiment`` is null on days without
    scored posts.
    """
    feeds = [
        transactions.groupBy(F.to_date("transaction_date").alias("day")).agg(
            F.count(F.lit(1)).alias("transactions"), _total("amount").alias("revenue"),
            F.count_distinct("customer_id").alias("buyers"),
        ),
        entries.groupBy(F.to_date("timestamp").alias("day")).agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"),
            F.count_distinct("ip").alias("visitors"),
        ),
        clicks.groupBy(F.to_date("event_time").alias("day")).agg(
            F.count(F.lit(1)).alias("ad_clicks"), _total("cost").alias("ad_cost")
        ),
        posts.groupBy(F.to_date("timestamp").alias("day")).agg(
            F.count(F.lit(1)).alias("posts"), F.avg("sentiment_score").alias("avg_sentiment")
        ),
    ]
    kinds = {field.name: field.dataType for feed in feeds for field in feed.schema.fields if field.name != "day"}
    days = feeds[0]
    for feed in feeds[1:]:
        days = days.unionByName(feed, allowMissingColumns=True)
    # Each day has one row of each feed at most, so the greatest value is that feed's own.
    figures = {c: F.max(c) if c == "avg_sentiment" else F.coalesce(F.max(c), F.lit(0).cast(kind)) for c, kind in kinds.items()}
    return days.where("day IS NOT NULL").groupBy("day").agg(*[figure.alias(c) for c, figure in figures.items()])
