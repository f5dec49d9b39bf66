"""Zone refreshes report the row counts of the jobs they are built from."""

from __future__ import annotations

import os

from vitrine import jobs


def test_bronze_counts_match_the_jobs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.dataset: r for r in jobs.bronze_refresh(spark, root).collect()}
    assert got["transactions"].rows_in == spark.read.parquet(f"{root}/purchases.parquet").count()
    assert got["transactions"].rows_written == jobs.dedup_transactions(spark, root).dropna(
        subset=["customer_id", "amount", "transaction_date"]
    ).count()
    assert got["web_logs"].rows_in == jobs.web_logs(spark, root).count()
    assert got["web_logs"].rows_written == jobs.distinct_log_entries(spark, root).count()
    assert got["posts"].rows_in == jobs.social_posts(spark, root).count()
    assert got["posts"].rows_written == jobs.dedup_posts(spark, root).count()
    assert got["clicks"].rows_in == jobs.decode_click_messages(spark, root).count()
    assert got["clicks"].rows_written == jobs.dedup_clicks(spark, root).count()


def test_gold_counts_match_the_jobs_and_views_exist(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.table_name: r.rows_written for r in jobs.gold_refresh(spark, root).collect()}
    assert got["gold_transactions"] == jobs.transactions_with_customer_metrics(spark, root).count()
    assert got["gold_web_logs"] == got["serving_web_logs"] == jobs.log_hourly_metrics(spark, root).count()
    assert got["gold_posts"] == jobs.gold_posts(spark, root).count()
    assert got["gold_advertising"] == jobs.campaign_daily_metrics(spark, root).count()
    assert got["serving_transactions"] == jobs.serving_transactions(spark, root).count()
    assert got["serving_campaigns"] == jobs.campaign_totals(spark, root).count()
    for name in got:
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").first().n == got[name]
