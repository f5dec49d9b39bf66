"""Physical plans have the shapes the jobs are designed for."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vitrine import jobs


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_date_filters_reach_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    text = plan_text(jobs.filter_transactions(spark, root))
    assert "PushedFilters: [IsNotNull(transaction_date)" in text
    assert "GreaterThanOrEqual(transaction_date" in text


def test_pages_are_top_k(spark, data_dir):
    text = plan_text(jobs.paginate_transactions(spark, os.path.join(data_dir, "sf0.01")))
    assert "TakeOrderedAndProject" in text


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.access_monitoring(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<user_id:string,action_type:string,data_zone:string,accessed_at:timestamp>" in text


def test_day_partitions_are_pruned(spark, data_dir):
    written = jobs.partitioned_purchase_sink(spark, os.path.join(data_dir, "sf0.01"))
    assert written.count() > 0
    # The job returns per-day counts read back from the written table; filtering
    # that table on its partition column prunes folders instead of reading them.
    source = written.sparkSession.read.parquet(written.inputFiles()[0].rsplit("/txn_day=", 1)[0])
    text = plan_text(source.filter(F.col("txn_day") == "2024-02-01"))
    assert "PartitionFilters: [isnotnull(txn_day" in text


@pytest.mark.parametrize(
    "name",
    ["ingest_sql_dump", "web_logs", "social_posts", "typed_clicks", "gold_posts", "campaign_daily_metrics",
     "quality_kpis", "access_compliance", "detect_personal_data", "late_click_report"],
)
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text
