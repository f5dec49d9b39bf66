"""Arrival counts and delays per feed, on made-up rows and against the parsed feeds."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.operators.feeds import feed_delays

T0 = dt.datetime(2024, 1, 1)


def test_delays_equal_sorted_lists_and_silent_days_show(spark):
    rng = random.Random(8)
    rows = []
    for feed, days, n in (("a", [0, 1, 4], 700), ("b", [2], 3), ("c", [0], 1)):
        for day in days:
            for _ in range(n):
                arrived = T0 + dt.timedelta(days=day, seconds=rng.randint(0, 86399))
                late = None if feed == "c" else rng.choice([-5, 0.5, 60, 3600, 3601, rng.random() * 9000])
                rows.append((feed, arrived, None if late is None else arrived - dt.timedelta(seconds=late)))
    arrivals = spark.createDataFrame(rows + [("a", None, T0)], "feed string, arrived timestamp, happened timestamp")
    found = {(r.feed, (r.day - T0.date()).days): r for r in feed_delays(arrivals).collect()}
    assert set(found) == {("a", i) for i in range(5)} | {("b", 2), ("c", 0)}
    for (feed, day), r in found.items():
        of_day = [(a, h) for f, a, h in rows if f == feed and (a - T0).days == day]
        delays = sorted((a - h).total_seconds() for a, h in of_day if h)
        assert (r.records, r.late_records) == (len(of_day), sum(d > 3600 for d in delays))
        for value, rank in ((r.median_delay, 0.5), (r.p95_delay, 0.95)):
            assert (value is None) == (not delays)
            if delays:
                assert sum(d <= value for d in delays) >= (rank - 0.01) * len(delays)
                assert sum(d < value for d in delays) <= (rank + 0.01) * len(delays)


def test_every_parsed_record_is_counted(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        totals = {r.feed: r.n for r in jobs.feed_delays(spark, root).groupBy("feed").agg(F.sum("records").alias("n")).collect()}
        assert totals == {
            "web_logs": jobs.web_logs(spark, root).count(), "posts": jobs.social_posts(spark, root).count(),
            "ad_clicks": jobs.typed_clicks(spark, root).count(),
        }
