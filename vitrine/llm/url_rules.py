"""Allow and block URLs by host and path rules, as a sorted sweep over nested intervals.

A rule covers all keys that begin with its own: its host from the top-level
domain down, then its path.  In sorted order these intervals nest, so the rules
open at a URL's place are the last rule before it and those around that one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; '' without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _key(labels: Column, path: Column) -> Column:
    """Host labels from the top-level domain down, a mark that sorts before any label, and the path."""
    return F.concat(F.array_join(labels, "."), F.lit("\u0001"), path)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(page_id, url, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the URL's path starts with its own; the longest wins, of
    equal ones the first by name.  Without a fitting rule ``rule`` is null and
    the verdict is ``default``.

    Every URL is looked up once for each domain that it lies in.  URLs are dealt
    out at random and the rules go to every group, so no host's URLs meet in one
    task and no list of rules has to fit in memory.
    """
    groups = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = rules.select(
        F.concat("host", "path").alias("rule"), "verdict",
        _key(F.reverse(F.split("host", "[.]")), F.col("path")).alias("key"),
    ).groupBy("key").agg(F.min_by(F.struct("rule", "verdict", "key"), "verdict").alias("own"))
    around = (  # each rule with all those around it, itself included
        named.select("key", F.explode(F.transform(
            F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", 1, n)
        )).alias("outer"))
        .join(named.select(F.col("key").alias("outer"), "own"), "outer")
        .groupBy("key").agg(F.collect_list("own").alias("open"))
    )
    urls = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.groupBy("page_id", "url", "host", "path").agg(F.count("*").alias("copies"))
    labels = F.reverse(F.split("host", "[.]"))
    keys = urls.withColumn("group", F.pmod(F.xxhash64("page_id", "url"), F.lit(groups))).withColumn(
        "key",
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, 1, n), F.col("path")))),
    )
    everywhere = around.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>")))
    swept = keys.unionByName(everywhere, allowMissingColumns=True).withColumn(
        "open", F.last("open", ignorenulls=True).over(
            Window.partitionBy("group").orderBy("key", F.col("open").isNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    )
    fitting = F.filter("open", lambda rule: F.col("key").startswith(rule["key"]))
    longest = F.array_max(F.transform(fitting, lambda rule: F.struct(F.length(rule["rule"]).alias("size"), rule.alias("own"))))
    return (
        swept.where("copies is not null").withColumn("best", longest)
        .groupBy("group", "page_id", "url", "host", "path").agg(F.max("best").alias("best"), F.max("copies").alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("page_id", "url", "host", "path", F.col("best.own.rule").alias("rule"),
                F.coalesce("best.own.verdict", F.lit(default)).alias("verdict"))
    )
