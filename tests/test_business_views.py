"""Visits, anomalies, masking and joined views on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from vitrine.operators import governance, overview, sessions, weblogs

T0 = dt.datetime(2024, 1, 1, 23, 0)


def test_visits_equal_a_loop_per_visitor(spark):
    rng = random.Random(4)
    pauses = [0, 1, 60, 600, 1799, 1800, 1801, 4000, 50_000]
    rows = []
    for ip in ("10.0.0.1", "10.0.0.2", "10.0.0.3"):
        at = T0
        for _ in range(400 if ip.endswith("1") else 40):
            at += dt.timedelta(seconds=rng.choice(pauses))
            rows.append((ip, at, f"/{rng.randint(1, 4)}", rng.choice([200, 404]), rng.randint(0, 9)))
    want, last = defaultdict(list), {}
    for row in rows:
        if row[0] not in last or row[1] - last[row[0]][1] > dt.timedelta(minutes=30):
            start = row[1]
        last[row[0]] = row
        want[row[0], start].append(row)
    entries = spark.createDataFrame(rows, "ip string, timestamp timestamp, path string, status int, bytes long").repartition(5)
    found = sessions.visitor_sessions(entries).collect()
    assert {(r.ip, r.session_start): (r.session_end, r.requests, r.errors, r.pages, r.total_bytes) for r in found} == {
        key: (max(r[1] for r in v), len(v), sum(r[3] >= 400 for r in v), len({r[2] for r in v}), sum(r[4] for r in v))
        for key, v in want.items()
    }
    assert len(found) == len(want)


def test_outages_and_peaks_are_anomalies(spark):
    # Forty days of steady traffic, with one silent hour and one peak of errors.
    hours = [T0 + dt.timedelta(hours=i) for i in range(40 * 24)]
    rows = [(h, 100 + i % 7, 900 if i == 500 else i % 3) for i, h in enumerate(hours) if i != 300]
    hourly = spark.createDataFrame(rows, "timestamp timestamp, request_count long, error_count long")
    found = {(r.timestamp, r.metric): r for r in weblogs.traffic_anomalies(hourly).collect()}
    assert set(found) == {(hours[300], "requests"), (hours[500], "errors")}
    assert found[hours[300], "requests"].value == 0 and found[hours[300], "requests"].z_score < -3
    assert weblogs.traffic_anomalies(hourly.limit(0)).collect() == []


def test_masking_keeps_all_other_text(spark):
    # Made-up addresses.
    cases = {
        "write to a.b+c@shop.example, now": "write to [email], now",
        "élan@café.fr jürgen@x.de": "élan@café.fr [email]",
        "a@b.co1@c.de": "[email][email]", "a@b": "a@b", "a@b.c0m": "a@b.c0m", "@b.com": "@b.com",
        "10.0.0.1 and 256.1.1.1 and 1.2.3.4.5": "[ip] and 256.1.1.1 and 1.2.3.4.5",
        "v1.2.3.4.\n\t:010.1.1.255!": "v[ip].\n\t:[ip]!", "x@1.2.3.4": "x@[ip]", "🙂 1.2.3": "🙂 1.2.3", "": "",
    }
    rows = spark.createDataFrame([(t,) for t in [*cases, None]], "content string").withColumn("before", F.col("content"))
    once = governance.mask_personal_data(rows, "content")
    assert {r.before: r.content for r in once.collect()} == {**cases, None: None}
    again = governance.mask_personal_data(once.withColumn("once", F.col("content")), "content")
    assert again.where(~F.col("once").eqNullSafe(F.col("content"))).count() == 0


def test_masking_long_words_is_linear(spark):
    text = "a." * 200_000
    row = governance.mask_personal_data(spark.createDataFrame([(text + " b@c.de",)], "content string"), "content").first()
    assert row.content == text + " [email]"


def test_funnel_counts_each_feed_by_itself(spark):
    products = spark.createDataFrame([(7, "cup", None), (77, "mug", "kitchen")], "product_id long, name string, category string")
    entries = spark.createDataFrame(
        [("a", "/products/7", 200), ("a", "/products/7", 304), ("b", "/products/7", 404), ("b", "/products/07", 200), ("b", "/products/7/more", 200)],
        "ip string, path string, status int",
    )
    clicks = spark.createDataFrame(
        [("https://shop.example/products/7", 0.5), ("https://shop.example/products/7", None), ("https://shop.example/products/9", 1.0), (None, 1.0)],
        "page_url string, cost double",
    )
    sales = spark.createDataFrame([(7, 3.0), (7, -1.0), (7, None), (9, 5.0), (None, 5.0)], "product_id long, amount double")
    found = {r.product_id: tuple(map(float, r[3:])) for r in overview.product_funnel(products, entries, clicks, sales).collect()}
    assert found == {7: (2, 1, 2, 0.5, 3, 2.0), 77: (0, 0, 0, 0, 0, 0)}
