"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input Parquet
tables (``dump_lines``, ``access_lines``, ``post_files``,
``ad_click_messages``, ``purchases``, ``shoppers``, ``products``,
``access_audit``, ``group_members``, ``zone_grants``, ``incidents``,
``privacy_requests``) and returns its result as a DataFrame.  Jobs that land
a table replace it inside the session's shared checkpoint folder, under a path
that depends on the input folder only, and return what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import sinks
from vitrine.common import cut_lineage, fresh_dir, lake_dir, read_table
from vitrine.functions.columns import iso_instant
from vitrine.operators import (
    campaigns, feeds, governance, overview, posts, quality, recommendations, sentiment_model, sessions, transactions,
    weblogs,
)
from vitrine.plans import refresh, report
from vitrine.streaming import clicks as stream_clicks
from vitrine.sources import access_log, clicks, social_json, sql_dump

# ---------------------------------------------------------------- sources


def _land_raw(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Parse one feed once, land its table and quarantine, and return the table."""
    classified, reason, table, quarantine = refresh.classified_feed(
        feed,
        read_table(spark, root, "dump_lines"),
        read_table(spark, root, "access_lines"),
        read_table(spark, root, "post_files"),
    )
    path = os.path.join(lake_dir(spark, root, "raw"), feed)
    refresh.land_feed(classified, reason, table, quarantine, path)
    return sinks.read_landed(spark, path, sinks.ACCEPTED, table)


def ingest_sql_dump(spark: SparkSession, root: str) -> DataFrame:
    """Transactions tuples of the SQL dumps as typed rows; rejects go to quarantine."""
    return _land_raw(spark, root, "transactions")


def ingest_sql_dump_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers tuples of the SQL dumps as typed rows."""
    rows, _ = sql_dump.load_dump(read_table(spark, root, "dump_lines"), sql_dump.CUSTOMERS)
    return rows


def dump_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every customers or transactions tuple the dump loads reject, with a reason."""
    return sql_dump.dump_rejects(read_table(spark, root, "dump_lines"))


def web_logs(spark: SparkSession, root: str) -> DataFrame:
    """Access-log lines parsed to nine typed columns."""
    logs, _ = access_log.parse_access_log(read_table(spark, root, "access_lines"))
    return logs


def ingest_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Parsed access logs, landed in raw with malformed lines quarantined."""
    return _land_raw(spark, root, "web_logs")


def reject_malformed_logs(spark: SparkSession, root: str) -> DataFrame:
    """Access-log rows failing the grammar, with a reason."""
    _, rejects = access_log.parse_access_log(read_table(spark, root, "access_lines"))
    return rejects.select("source", "received_at", "line", "reason")


def social_posts(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per accepted post element."""
    rows, _ = social_json.parse_post_files(read_table(spark, root, "post_files"))
    return rows


def ingest_social_json(spark: SparkSession, root: str) -> DataFrame:
    """Posts unnested from the post files, landed in raw with rejects quarantined."""
    return _land_raw(spark, root, "posts")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per raw feed and reason: dump tuples, log lines, post files and elements."""
    dump = sql_dump.dump_rejects(read_table(spark, root, "dump_lines")).select(
        F.concat(F.lit("dump_"), F.col("table_name")).alias("dataset"), "reason"
    )
    logs = reject_malformed_logs(spark, root).select(F.lit("web_logs").alias("dataset"), "reason")
    _, post_rejects = social_json.parse_post_files(read_table(spark, root, "post_files"))
    post_rows = post_rejects.select(F.lit("posts").alias("dataset"), "reason")
    return dump.unionByName(logs).unionByName(post_rows).groupBy("dataset", "reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )


def decode_click_messages(spark: SparkSession, root: str) -> DataFrame:
    """Click messages decoded to seven text fields."""
    return clicks.decode_messages(read_table(spark, root, "ad_click_messages"))


def typed_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Decoded clicks with event time, cost, hour of day and cost band."""
    return clicks.typed_clicks(read_table(spark, root, "ad_click_messages"))


# ----------------------------------------------------------- transactions


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases").select(*transactions.RAW_COLUMNS)


def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with the flag at 100 and amount band, written as the silver table."""
    enriched = transactions.silver_transactions(_purchases(spark, root))
    return sinks.land(enriched, os.path.join(lake_dir(spark, root, "silver"), "transactions"))


def filter_transactions(spark: SparkSession, root: str) -> DataFrame:
    """February 2024 transactions of at least 100 (end day compared at midnight)."""
    return transactions.filter_transactions(
        _purchases(spark, root), start_date="2024-02-01", end_date="2024-02-29", min_amount="100"
    )


def lookup_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the smallest transaction id."""
    purchases = _purchases(spark, root)
    smallest = purchases.agg(F.min("transaction_id")).scalar()
    return purchases.filter(F.col("transaction_id") == smallest)


def transaction_facets(spark: SparkSession, root: str) -> DataFrame:
    """High-value transactions of the past 7 days as of 2024-03-31."""
    return transactions.transaction_facets(_purchases(spark, root), "2024-03-31", "past 7 days", True)


def search_ids(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose ids contain both '07919' and '1000'."""
    return transactions.search_ids(_purchases(spark, root), "07919 1000")


def drop_null_critical(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with identifier, customer, amount and date present."""
    return transactions.drop_null_critical(_purchases(spark, root))


def dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each transaction."""
    return transactions.dedup_transactions(_purchases(spark, root))


def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per customer totals over deduplicated transactions."""
    return transactions.customer_metrics(transactions.dedup_transactions(_purchases(spark, root)))


def transactions_with_customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The gold transactions table."""
    return transactions.transactions_with_customer_metrics(transactions.dedup_transactions(_purchases(spark, root)))


def transactions_with_customers(spark: SparkSession, root: str) -> DataFrame:
    """Transactions joined to their customers."""
    return transactions.transactions_with_customers(_purchases(spark, root), read_table(spark, root, "shoppers"))


def serving_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The serving Transaction table."""
    return transactions.serving_transactions(transactions.dedup_transactions(_purchases(spark, root)))


def list_transactions_newest(spark: SparkSession, root: str) -> DataFrame:
    """Serving transactions newest first, with positions."""
    return transactions.list_newest(serving_transactions(spark, root))


def paginate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Page 3 of the newest-first list, ten rows a page."""
    return transactions.paginate(serving_transactions(spark, root), 3, 10)


def transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total, count and mean amount of the first quarter of 2024 (end day at midnight)."""
    matching = transactions.filter_transactions(_purchases(spark, root), start_date="2024-01-01", end_date="2024-03-31")
    return transactions.transaction_summary(matching)


def export_transactions_json(spark: SparkSession, root: str) -> DataFrame:
    """Serving transactions written as JSON records; returns what was written."""
    path = fresh_dir(spark, "export-transactions")
    transactions.export_json(transactions.transactions_json(serving_transactions(spark, root)), path)
    written = spark.read.text(path)
    return written.select(F.get_json_object("value", "$.transaction_id").alias("transaction_id"), F.col("value").alias("json"))


# --------------------------------------------------------------- web logs


def log_request_flags(spark: SparkSession, root: str) -> DataFrame:
    """Parsed requests with error and mobile flags."""
    return weblogs.request_flags(web_logs(spark, root))


def log_hour_of_day_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The silver web-log table, written and read back."""
    metrics = weblogs.hour_of_day_metrics(weblogs.request_flags(web_logs(spark, root)))
    return sinks.land(metrics, os.path.join(lake_dir(spark, root, "silver"), "web_logs"))


def mobile_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of requests coming from mobile agents."""
    return weblogs.mobile_share(weblogs.request_flags(web_logs(spark, root)))


def distinct_log_entries(spark: SparkSession, root: str) -> DataFrame:
    """Parsed log entries with exact duplicates removed."""
    return weblogs.distinct_entries(web_logs(spark, root))


def log_hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar hour metrics over distinct log entries."""
    return weblogs.hourly_metrics(weblogs.distinct_entries(web_logs(spark, root)))


def list_weblog_hours_newest(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows newest first, with positions."""
    return weblogs.list_hours_newest(log_hourly_metrics(spark, root))


def lookup_weblog_hour(spark: SparkSession, root: str) -> DataFrame:
    """The web-log row of the latest calendar hour with requests."""
    hourly = log_hourly_metrics(spark, root)
    latest = web_logs(spark, root).agg(F.date_trunc("hour", F.max("timestamp"))).first()[0]
    return weblogs.weblog_facets(hourly.where(F.col("timestamp") == F.lit(latest)))


def weblog_facets(spark: SparkSession, root: str) -> DataFrame:
    """The hours of February 2024 with their requests, errors and bytes."""
    found = weblogs.weblog_facets(log_hourly_metrics(spark, root), year=2024, month=2)
    return found.select("timestamp", "request_count", "error_count", "total_bytes")


def weblog_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours with unusually many or few requests or errors for their hour of day, outages included."""
    return weblogs.traffic_anomalies(cut_lineage(log_hourly_metrics(spark, root)))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's requests grouped into visits, which end at a pause of more than 30 minutes."""
    return sessions.visitor_sessions(cut_lineage(distinct_log_entries(spark, root)))


def weblog_totals_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Requests, errors and bytes of every hour, day and month."""
    return weblogs.totals_by_period(log_hourly_metrics(spark, root))


def weblog_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows rolled up at granularity 'week', which means month."""
    return weblogs.rollup(log_hourly_metrics(spark, root), "week")


# ------------------------------------------------------------------ posts


def silver_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts with character length and tag count, written as the silver table."""
    return sinks.land(posts.silver_posts(social_posts(spark, root)), os.path.join(lake_dir(spark, root, "silver"), "posts"))


def dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post id."""
    return posts.dedup_posts(social_posts(spark, root))


def mask_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts with e-mail and IPv4 addresses masked in their text, written as a table for analysts."""
    masked = governance.mask_personal_data(social_posts(spark, root), "content")
    return sinks.land(masked, os.path.join(lake_dir(spark, root, "governed"), "masked_posts"))


def post_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Keyword sentiment per unique post."""
    return posts.post_sentiment(posts.dedup_posts(social_posts(spark, root)))


def advanced_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Model-based sentiment per unique post, learnt from the posts that people have rated."""
    return sentiment_model.model_sentiment(posts.dedup_posts(social_posts(spark, root)), read_table(spark, root, "post_labels"))


def gold_posts(spark: SparkSession, root: str) -> DataFrame:
    """The gold posts table."""
    return posts.gold_posts(posts.dedup_posts(social_posts(spark, root)))


# ------------------------------------------------------------- ad clicks


def _typed_with_cost_text(spark: SparkSession, root: str) -> DataFrame:
    decoded = clicks.decode_messages(read_table(spark, root, "ad_click_messages"))
    return clicks.type_clicks(decoded).select(*clicks.TYPED_COLUMNS, "cost_per_click")


def dedup_clicks(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each click."""
    return campaigns.dedup_clicks(typed_clicks(spark, root))


def campaign_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The gold advertising table."""
    return campaigns.campaign_daily_metrics(campaigns.dedup_clicks(_typed_with_cost_text(spark, root)))


def campaign_hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, cost and users per campaign and hour of day, from first deliveries."""
    return campaigns.hour_of_day_profile(campaigns.dedup_clicks(typed_clicks(spark, root)))


def campaign_hourly_windows(spark: SparkSession, root: str) -> DataFrame:
    """Exact hourly window totals over every click."""
    return campaigns.hourly_windows(typed_clicks(spark, root))


def campaign_totals(spark: SparkSession, root: str) -> DataFrame:
    """The serving Campaign table."""
    return campaigns.campaign_totals(campaigns.dedup_clicks(typed_clicks(spark, root)))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign performance figures."""
    return campaigns.performance_report(campaign_totals(spark, root))


def list_campaigns_newest(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns newest first, with positions."""
    return campaigns.list_campaigns_newest(campaign_totals(spark, root))


def search_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns whose identifier holds both 'cmp' and '01'."""
    found = transactions.search_ids(campaign_totals(spark, root), "CMP 01", fields=["campaign_id"])
    return found.select("campaign_id", "total_clicks", "total_cost", "unique_users")


def lookup_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Figures, cost per click and duration of the campaign 'cmp-0007'."""
    one = transactions.lookup_by_key(campaign_totals(spark, root), "campaign_id", "cmp-0007")
    return campaigns.list_campaigns_newest(one).drop("position")


# ------------------------------------------------------------- all feeds


def _first_clicks(spark: SparkSession, root: str) -> DataFrame:
    """First deliveries with their event time, cost and page."""
    decoded = clicks.decode_messages(read_table(spark, root, "ad_click_messages"))
    return campaigns.dedup_clicks(clicks.type_clicks(decoded).select(*clicks.TYPED_COLUMNS, "page_url"))


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Each product's way from page views and ad clicks to purchases."""
    return overview.product_funnel(
        read_table(spark, root, "products"), distinct_log_entries(spark, root), _first_clicks(spark, root),
        dedup_transactions(spark, root),
    )


def daily_business_overview(spark: SparkSession, root: str) -> DataFrame:
    """Sales, web traffic, advertising and posts per day, written as a gold table."""
    days = overview.daily_overview(
        dedup_transactions(spark, root), distinct_log_entries(spark, root), _first_clicks(spark, root), gold_posts(spark, root)
    )
    return sinks.land(days, os.path.join(lake_dir(spark, root, "gold"), "daily_overview"), sinks.ZONE_CODECS["gold"])


def feed_delays(spark: SparkSession, root: str) -> DataFrame:
    """Records per feed and day of arrival, and how long after their event time they arrived."""
    lines = access_log.classify_log_lines(read_table(spark, root, "access_lines"), apply_offset=True)
    files = social_json.classify_post_files(read_table(spark, root, "post_files")).where("file_reason IS NULL")
    elements = files.select("received_at", F.inline("doc.posts")).where("post_id IS NOT NULL")
    arrivals = (
        lines.where("reject_reason IS NULL").select(F.lit("web_logs").alias("feed"), F.col("received_at").alias("arrived"), F.col("timestamp").alias("happened"))
        .union(elements.select(F.lit("posts"), "received_at", iso_instant("timestamp")))
        .union(typed_clicks(spark, root).select(F.lit("ad_clicks"), "broker_time", "event_time"))
    )
    return feeds.feed_delays(arrivals)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten products per catalogue product that the same customers buy unusually often."""
    return recommendations.bought_together(dedup_transactions(spark, root), read_table(spark, root, "products"))


# ---------------------------------------------------------------- quality

QUALITY_AS_OF = "2024-04-01"


def _quality_inputs(spark: SparkSession, root: str):
    return (
        _purchases(spark, root),
        read_table(spark, root, "shoppers"),
        read_table(spark, root, "products"),
    )


def quality_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per transaction column."""
    return quality.missing_values(_purchases(spark, root))


def quality_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Transactions more than three standard deviations from the mean amount."""
    return quality.outliers(_purchases(spark, root))


def quality_numeric_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Range statistics of the amount."""
    return quality.numeric_ranges(_purchases(spark, root))


def quality_date_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Date span and future dates as of the report date."""
    return quality.date_consistency(_purchases(spark, root), QUALITY_AS_OF)


def quality_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate transactions by key and as whole rows."""
    return quality.duplicates(_purchases(spark, root))


def quality_format_errors(spark: SparkSession, root: str) -> DataFrame:
    """Format errors in transaction dates, click fields and customer e-mails."""
    return quality.format_errors(
        _purchases(spark, root), decode_click_messages(spark, root), read_table(spark, root, "shoppers")
    )


def validate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Per-row validation flags."""
    return quality.validate_transactions(_purchases(spark, root), read_table(spark, root, "shoppers"), QUALITY_AS_OF)


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plausible transactions."""
    return quality.clean_transactions(_purchases(spark, root), QUALITY_AS_OF)


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Integrity of the customer and product references."""
    return quality.referential_integrity(quality.with_reference_flags(*_quality_inputs(spark, root)))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with a missing or unknown reference."""
    return quality.orphan_references(quality.with_reference_flags(*_quality_inputs(spark, root)))


def quality_issue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Issue counts by category with severity."""
    return quality.issue_summary(_purchases(spark, root), QUALITY_AS_OF)


def quality_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores and their mean."""
    return quality.quality_kpis(*_quality_inputs(spark, root))


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily anomalies and score directions."""
    return quality.quality_trend(*_quality_inputs(spark, root))


def transaction_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The dated quality report, written as report tables; returns its items."""
    return report.transaction_quality_report(
        *_quality_inputs(spark, root),
        decode_click_messages(spark, root),
        QUALITY_AS_OF,
        lake_dir(spark, root, "quality"),
    )


# ------------------------------------------------------------- governance

GOVERNANCE_AS_OF = "2024-04-01 00:00:00"
# A made-up key for examples and checks only; real runs pass their own.
EXAMPLE_KEY = "0123456789abcdef0123456789abcdef"


def access_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Accesses per user, action and zone."""
    return governance.access_monitoring(read_table(spark, root, "access_audit"))


def access_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Share of accesses the permission matrix allows, per zone."""
    return governance.access_compliance(
        read_table(spark, root, "access_audit"),
        read_table(spark, root, "group_members"),
        read_table(spark, root, "zone_grants"),
    )


def security_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Monthly incident metrics."""
    return governance.security_metrics(read_table(spark, root, "incidents"))


def denied_access_report(spark: SparkSession, root: str) -> DataFrame:
    """Denied accesses per user, zone and action."""
    return governance.denied_accesses(read_table(spark, root, "access_audit"))


def open_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents still open at the report date, with their age in hours."""
    return governance.open_incidents(read_table(spark, root, "incidents"), GOVERNANCE_AS_OF)


def apply_retention(spark: SparkSession, root: str) -> DataFrame:
    """Access-log rows flagged as kept or expired; kept rows are written as a new version."""
    flagged = governance.apply_retention(read_table(spark, root, "access_audit"), "accessed_at", "access_logs", GOVERNANCE_AS_OF)
    sinks.overwrite(flagged.filter(~F.col("expired")).drop("expired"), os.path.join(lake_dir(spark, root, "governed"), "access_audit"))
    return flagged


def erase_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Transactions left after erasure; both cleaned tables are written beside their sources."""
    kept_customers, kept_transactions = governance.erase_subjects(
        read_table(spark, root, "privacy_requests"), read_table(spark, root, "shoppers"), _purchases(spark, root)
    )
    out = lake_dir(spark, root, "governed")
    sinks.overwrite(kept_customers, os.path.join(out, "shoppers"))
    return sinks.land(kept_transactions, os.path.join(out, "purchases"))


def export_subject_data(spark: SparkSession, root: str) -> DataFrame:
    """Record counts per export request; each request's records are written as JSON."""
    counts, customer_rows, transaction_rows = governance.export_subject_data(
        read_table(spark, root, "privacy_requests"), read_table(spark, root, "shoppers"), _purchases(spark, root)
    )
    out = fresh_dir(spark, "subject-export")
    customer_rows.write.mode("overwrite").partitionBy("request_id").json(os.path.join(out, "shoppers"))
    transaction_rows.write.mode("overwrite").partitionBy("request_id").json(os.path.join(out, "purchases"))
    return counts


def detect_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IPv4 values per scanned column."""
    return (
        governance.detect_personal_data(read_table(spark, root, "shoppers"), ["name", "email"], "shoppers")
        .unionByName(governance.detect_personal_data(read_table(spark, root, "access_lines"), ["line"], "access_lines"))
        .unionByName(governance.detect_personal_data(read_table(spark, root, "post_files"), ["body"], "post_files"))
    )


def encrypt_columns(spark: SparkSession, root: str) -> DataFrame:
    """Customer e-mails encrypted with AES-256 under the example key."""
    shoppers = read_table(spark, root, "shoppers").select("customer_id", "email")
    return governance.encrypt_column(shoppers, "email", EXAMPLE_KEY, out="email_encrypted").select(
        "customer_id", "email_encrypted"
    )


# -------------------------------------------------------------- zone jobs


def raw_ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Land the dump, post and log feeds in the raw zone; rows written and rejected per feed."""
    return refresh.raw_ingest_batch(
        spark,
        read_table(spark, root, "dump_lines"),
        read_table(spark, root, "access_lines"),
        read_table(spark, root, "post_files"),
        lake_dir(spark, root, "raw"),
    )


def silver_batch_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the silver transactions, web-log and posts tables; rows written per table."""
    return refresh.silver_batch_refresh(
        spark, _purchases(spark, root), web_logs(spark, root), social_posts(spark, root), lake_dir(spark, root, "silver")
    )


def bronze_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Promote the four raw feeds to bronze; row counts per table."""
    return refresh.bronze_refresh(
        spark,
        read_table(spark, root, "purchases"),
        read_table(spark, root, "access_lines"),
        read_table(spark, root, "post_files"),
        read_table(spark, root, "ad_click_messages"),
        lake_dir(spark, root, "bronze"),
    )


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build the gold and serving tables and register them as SQL views; rows per table."""
    return refresh.gold_refresh(
        spark,
        read_table(spark, root, "purchases"),
        web_logs(spark, root),
        social_posts(spark, root),
        read_table(spark, root, "ad_click_messages"),
        lake_dir(spark, root, "gold"),
    )


def partitioned_purchase_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write transactions partitioned by UTC day with the raw zone's codec; rows per partition."""
    path = os.path.join(lake_dir(spark, root, "raw"), "purchases_by_day")
    daily = _purchases(spark, root).withColumn("txn_day", F.to_date("transaction_date"))
    sinks.write_partitioned(daily, path, ["txn_day"], zone="raw")
    written = spark.read.schema(daily.schema).parquet(path)
    return written.groupBy("txn_day").agg(F.count(F.lit(1)).alias("row_count"))


def late_click_report(spark: SparkSession, root: str) -> DataFrame:
    """Clicks that arrived behind the streaming watermark."""
    return stream_clicks.late_clicks(typed_clicks(spark, root))
