"""How many records each feed delivers, and how late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranks of the reported delays are off by at most one in this many records.
RANK_ACCURACY = 1000


def feed_delays(arrivals: DataFrame, late_after: float = 3600.0) -> DataFrame:
    """Per feed and UTC day of arrival: records, late ones, and the median and 95th percentile of their delay in seconds.

    ``arrivals`` has ``feed, arrived, happened``.  Days without records between a
    feed's first and last one count with zeros, so a stalled source shows.  A
    record without event time counts, but has no delay.  Percentiles come from
    sketches that are merged before the shuffle, so a day may hold any number of
    records.
    """
    delay = (F.unix_micros("arrived") - F.unix_micros("happened")) / F.lit(1e6)
    known = arrivals.where("arrived IS NOT NULL").select("feed", F.to_date("arrived").alias("day"), delay.alias("delay"))
    ranks = F.percentile_approx("delay", [0.5, 0.95], RANK_ACCURACY)
    daily = known.groupBy("feed", "day").agg(
        F.count("*").alias("records"), F.count_if(F.col("delay") > late_after).alias("late_records"), ranks.alias("ranks")
    )
    daily = daily.groupBy("feed").agg(
        F.min("day").alias("first"), F.max("day").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("day", F.struct("records", "late_records", "ranks")))).alias("days"),
    )  # one entry per day
    each = daily.select("feed", "days", F.explode(F.sequence("first", "last")).alias("day"))
    found = F.col("days")[F.col("day")]
    return each.select(
        "feed", "day", F.coalesce(found["records"], F.lit(0)).alias("records"),
        F.coalesce(found["late_records"], F.lit(0)).alias("late_records"),
        F.get(found["ranks"], 0).alias("median_delay"), F.get(found["ranks"], 1).alias("p95_delay"),
    )
