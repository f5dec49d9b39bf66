"""Group each visitor's requests into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def visitor_sessions(entries: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """One row per visit: an address's requests with at most ``pause`` between one and the next.

    A visit may cross midnight and has no longest duration.  Every request is in
    exactly one.

    One address may send a large share of all requests, so its rows are ordered
    day by day, never all in one task.  What a day needs from earlier ones, the
    last request and the last start of a visit, comes from a row per address and day.
    """
    rows = entries.withColumn("_day", F.to_date("timestamp"))
    day = ["ip", "_day"]
    earlier = Window.partitionBy("ip").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy(*day).agg(F.max("timestamp").alias("_last"))
    last = last.select(*day, F.max("_last").over(earlier).alias("_before"))

    in_day = Window.partitionBy(*day).orderBy("timestamp")
    before = F.coalesce(F.lag("timestamp").over(in_day), "_before")
    starts = before.isNull() | (F.col("timestamp") > before + F.expr(f"INTERVAL {pause}"))
    rows = rows.join(last, day).withColumn("_start", F.when(starts, F.col("timestamp")))

    open_visits = rows.groupBy(*day).agg(F.max("_start").alias("_started"))
    open_visits = open_visits.select(*day, F.max("_started").over(earlier).alias("_open"))
    so_far = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("_start", F.max("_start").over(so_far)).join(open_visits, day)
        .groupBy("ip", F.coalesce("_start", "_open").alias("session_start"))
        .agg(
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status") >= 400).alias("errors"),
            F.count_distinct("path").alias("pages"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
