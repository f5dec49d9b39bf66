"""Literal results on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import io
import os
import tarfile

from pyspark.sql import Observation
from pyspark.sql import functions as F

from vitrine import jobs, sinks
from vitrine.operators import governance, joins, quality, sentiment_model, weblogs
from vitrine.sources.clicks import land_click_files


def test_denied_accesses_merge_spellings(spark):
    at = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    audit = spark.createDataFrame(
        [("u", "READ", "Silver", at[0], "denied"), ("u", "read", " silver", at[1], " Denied "),
         ("u", "read", "silver", at[2], "granted"), ("v", None, "raw", at[2], None)],
        "user_id string, action_type string, data_zone string, accessed_at timestamp, status string",
    )
    assert [tuple(r) for r in governance.denied_accesses(audit).collect()] == [("u", "silver", "read", 2, at[1])]


def test_open_incidents(spark):
    day = lambda d: dt.datetime(2024, 3, d)
    rows = [(1, day(30), None, "p1", "a"), (2, day(30), day(31), None, "a"), (3, day(31), day(31) + dt.timedelta(days=9), None, "b")]
    incidents = spark.createDataFrame(
        rows, "incident_id long, incident_date timestamp, resolution_time timestamp, severity string, category string"
    )
    found = governance.open_incidents(incidents, "2024-03-31 12:00:00").collect()
    assert {(r.incident_id, r.severity, r.age_hours) for r in found} == {(1, "p1", 36.0), (3, None, 12.0)}


def test_totals_by_period(spark):
    hourly = spark.createDataFrame(
        [(2024, 1, 1, 5, 2, 1, 10), (2024, 1, 1, 6, 3, 0, 20), (2024, 1, 2, 5, 4, 0, 30)],
        "year int, month int, day int, hour int, request_count long, error_count long, total_bytes long",
    )
    found = {tuple(r)[:5]: tuple(r)[5:] for r in weblogs.totals_by_period(hourly).collect()}
    assert len(found) == 6
    assert found["day", 2024, 1, 1, None] == (5, 1, 30)
    assert found["month", 2024, 1, None, None] == (9, 1, 60)


def test_spread_join_keeps_every_row_once(spark):
    facts = spark.createDataFrame([(None, i) for i in range(9)] + [(1, i) for i in range(50)] + [(2, 0)] * 2, "k long, v long")
    dim = spark.createDataFrame([(1, "one"), (3, "three")], "k long, name string")
    found = joins.left_join_spread(facts, dim, "k").collect()
    assert sorted((r.k or 0, r.v, r.name) for r in found if r.name) == [(1, i, "one") for i in range(50)]
    assert len(found) == facts.count()


def test_spread_join_copies_no_rows_and_splits_hot_keys(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    facts = spark.range(0, 200_000, 1, 8).selectExpr("if(id % 10 < 8, 7, id % 1000) as k", "id as v")
    dim = spark.range(2000).selectExpr("cast(id % 1000 as int) as k").distinct().selectExpr("k", "k as n")
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = joins.left_join_spread(facts, dim, "k")
        tasks = joined.groupBy(F.spark_partition_id().alias("task")).count().collect()
        plan = joined._jdf.queryExecution().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "Generate" not in plan
    assert sum(r["count"] for r in tasks) == 200_000
    assert max(r["count"] for r in tasks) < 100_000


def test_reference_flags(spark):
    bought = spark.createDataFrame([(1, 7), (None, 7), (2, None), (1, 8)], "customer_id long, product_id long")
    customers = spark.createDataFrame([(1,), (1,)], "customer_id long")
    products = spark.createDataFrame([(7,)], "product_id long")
    found = quality.with_reference_flags(bought, customers, products).collect()
    flags = sorted((r.customer_id or 0, r.product_id or 0, r.customer_known, r.product_known) for r in found)
    assert flags == [(0, 7, False, True), (1, 7, True, True), (1, 8, True, False), (2, 0, False, False)]


def test_landing_writes_in_parallel_and_reads_back_empty_sides(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).select("id", F.lit(None).cast("string").alias("why"))
    for df, count in ((rows, 400), (rows.limit(0), 0)):
        path = str(tmp_path / f"landed-{count}")
        assert sinks.land_classified(df, path, "why", ["id"], ["id", "why"]) == (count, 0)
        assert sinks.read_landed(spark, path, sinks.ACCEPTED, ["id"]).count() == count
        assert sinks.read_landed(spark, path, sinks.REJECTED, ["id", "why"]).collect() == []
    files = sinks.read_landed(spark, str(tmp_path / "landed-400"), sinks.ACCEPTED, ["id"]).inputFiles()
    assert len(files) == 8


def test_partitioned_write_keeps_absent_days(spark, tmp_path):
    path = str(tmp_path / "days")
    days = lambda *rows: spark.createDataFrame(list(rows), "v long, day string")
    sinks.write_partitioned(days((1, "a"), (2, "b")), path, ["day"])
    sinks.write_partitioned(days((3, "b")), path, ["day"])
    assert {(r.v, r.day) for r in spark.read.parquet(path).collect()} == {(1, "a"), (3, "b")}


def test_sentiment_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    posts = spark.createDataFrame(
        [(str(i), text) for i, text in enumerate(["great good love", "bad terrible hate"] * 6)], "post_id string, content string"
    )
    labelled = posts.withColumn("label", F.col("content").contains("good").cast("double"))
    model = sentiment_model.train_sentiment_model(labelled)
    assert sentiment_model.score_posts(model, posts).count() == 12


def test_quality_report_looks_references_up_once(spark, data_dir, monkeypatch):
    lookups = []
    found = quality.with_reference_flags
    monkeypatch.setattr(quality, "with_reference_flags", lambda *tables: lookups.append(1) or found(*tables))
    items = jobs.transaction_quality_report(spark, os.path.join(data_dir, "sf0.001"))
    assert len(lookups) == 1
    assert items.where("section = 'kpis'").count() == 5


def test_packed_click_files_load_like_single_ones(spark, tmp_path):
    # Click files made up for the test.
    files = {"1.json": '{"click_id": "a",\n "ad_id": 7}', "more/2.json": '{"click_id": "b"}', "3.json": "no click", "4.json": ""}
    (tmp_path / "packed").mkdir()
    with tarfile.open(tmp_path / "packed" / "clicks.tar.gz", "w:gz") as archive:
        for name, text in files.items():
            member = tarfile.TarInfo(name)
            member.size = len(text)
            archive.addfile(member, io.BytesIO(text.encode()))
    (tmp_path / "single" / "more").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "single" / name.replace("more/", "")).write_text(text)
    loaded = {
        kind: sorted((r.click_id, r.ad_id, r.file_path[-6:]) for r in land_click_files(
            spark, str(tmp_path / kind), str(tmp_path / f"{kind}-raw"), packed=kind == "packed").collect())
        for kind in ("packed", "single")
    }
    assert loaded["packed"] == loaded["single"] == [("a", "7", "1.json"), ("b", None, "2.json")]
