"""Zone refresh jobs: raw landing, silver, bronze and gold.

Each job reads its inputs once per table, replaces every output table in one
step (so reruns add nothing), and reports row counts gathered with
``Observation`` metrics during the write instead of a second pass.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine import sinks, versions
from vitrine.common import cut_lineage
from vitrine.operators.dedup import keep_greatest
from vitrine.operators import campaigns, posts, transactions, weblogs
from vitrine.sources import access_log, clicks, social_json, sql_dump


def run_side_by_side(tasks: dict, workers: int = 4) -> dict:
    """Run independent writes from a few driver threads and return their results by name.

    Spark runs jobs from several threads at once, so small stages of one
    table fill cores another table's stages leave idle.  The first failure
    is raised once every started write has finished.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def write_counted(df: DataFrame, path: str, codec: str = "snappy") -> int:
    """Write ``df`` over ``path`` and return the rows written, counted during the write."""
    obs = Observation()
    sinks.overwrite(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, codec)
    return int(obs.get["rows"])


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    # A handful of counts, one per table written; built from this small
    # local list, never from table data.
    return spark.createDataFrame(rows, schema)


RAW_FEEDS = ("transactions", "posts", "web_logs")


def classified_feed(name: str, dump_lines: DataFrame, access_lines: DataFrame, post_files: DataFrame):
    """``(classified rows, reason column, table columns, quarantine columns)`` of one raw feed."""
    if name == "transactions":
        tuples = sql_dump.dump_tuples(dump_lines, ["transactions"])
        classified = sql_dump.classify_table(tuples, sql_dump.TRANSACTIONS)
        table = ["dump_file", *[n for n, _ in sql_dump.TRANSACTIONS.columns]]
        return classified, "reason", table, ["dump_file", "table_name", "reason"]
    if name == "posts":
        classified = social_json.classify_posts(post_files)
        return classified, "reason", ["file_name", *social_json.POST_COLUMNS], ["file_name", "post_id", "reason"]
    if name == "web_logs":
        classified = access_log.classify_log_lines(access_lines)
        return classified, "reject_reason", access_log.LOG_COLUMNS, ["source", "received_at", "line", "reason"]
    raise ValueError(f"unknown raw feed {name!r}")


def land_feed(classified: DataFrame, reason: str, table: list[str], quarantine: list[str], path: str) -> tuple[int, int]:
    """Land one feed: the raw table and its quarantine, from a single parse."""
    if "reason" in quarantine and reason != "reason":
        classified = classified.withColumnRenamed(reason, "reason")
        reason = "reason"
    return sinks.land_classified(classified, path, reason, table, quarantine)


def raw_ingest_batch(
    spark: SparkSession, dump_lines: DataFrame, access_lines: DataFrame, post_files: DataFrame, raw_root: str
) -> DataFrame:
    """Land transactions, posts and web logs in raw, in that order; rejects go to quarantine.

    Each feed is parsed once: its accepted rows and its rejects, with a reason,
    land side by side in the table ``<raw_root>/<feed>`` (see
    ``sinks.read_landed``).  A failure in one feed stops the
    job before the later feeds.  Returns ``dataset, rows_written,
    rows_rejected`` per feed.
    """
    report: list[tuple] = []
    for name in RAW_FEEDS:
        classified, reason, table, quarantine = classified_feed(name, dump_lines, access_lines, post_files)
        written, rejected = land_feed(classified, reason, table, quarantine, os.path.join(raw_root, name))
        report.append((name, written, rejected))
    return _report(spark, report, "dataset string, rows_written bigint, rows_rejected bigint")


def silver_batch_refresh(
    spark: SparkSession, raw_transactions: DataFrame, web_logs: DataFrame, raw_posts: DataFrame, silver_root: str, as_of=None
) -> DataFrame:
    """Rebuild the silver transactions, hour-of-day web-log and posts tables."""
    tables = {
        "transactions": transactions.silver_transactions(raw_transactions, as_of),
        "web_logs": weblogs.hour_of_day_metrics(weblogs.request_flags(web_logs)),
        "posts": posts.silver_posts(raw_posts, as_of),
    }
    written = run_side_by_side(
        {name: (lambda df=df, name=name: write_counted(df, os.path.join(silver_root, name))) for name, df in tables.items()}
    )
    report = [(name, written[name]) for name in tables]
    return _report(spark, report, "dataset string, rows_written bigint")


def bronze_refresh(
    spark: SparkSession,
    purchases: DataFrame,
    access_lines: DataFrame,
    post_files: DataFrame,
    click_messages: DataFrame,
    bronze_root: str,
    load_time=None,
) -> DataFrame:
    """Promote raw feeds to bronze: validate, deduplicate, stamp source and load time.

    Rows failing validation go to ``<bronze_root>/quarantine/<dataset>`` with
    a reason.  Returns ``dataset, rows_in, rows_written, rows_quarantined``.
    """
    stamp = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")

    def promote(name: str, source: DataFrame, build, quarantined: DataFrame, observe_input: bool = True) -> None:
        """Write quarantine and kept rows; count the input while the kept rows are written.

        ``observe_input`` is off when ``build`` reads its input twice, in
        which case the input is counted on its own.
        """
        q = write_counted(quarantined, os.path.join(bronze_root, "quarantine", name))
        if observe_input:
            seen = Observation()
            kept = build(source.observe(seen, F.count(F.lit(1)).alias("n")))
        else:
            kept = build(source)
        written = write_counted(kept.withColumn("load_time", stamp), os.path.join(bronze_root, name))
        n_in = int(seen.get["n"]) if observe_input else source.count()
        return (name, n_in, written, q)

    tasks = {}

    # transactions: critical fields present, then the latest version per id.
    tx = purchases.select(*transactions.RAW_COLUMNS)
    missing = tx.filter(
        F.col("transaction_id").isNull() | F.col("customer_id").isNull() | F.col("amount").isNull() | F.col("transaction_date").isNull()
    ).withColumn("reason", F.lit("missing_critical_field"))
    tasks["transactions"] = lambda: promote(
        "transactions",
        tx,
        lambda src: transactions.dedup_transactions(transactions.drop_null_critical(src)).withColumn(
            "source", F.lit("shop_db.transactions")
        ),
        missing,
    )

    # web logs: parsed lines, exact duplicates removed, keeping the server name.
    classified = access_log.classify_log_lines(access_lines)
    parsed = classified.filter(F.col("reject_reason").isNull())
    bad_logs = classified.filter(F.col("reject_reason").isNotNull()).select(
        "source", "received_at", "line", F.col("reject_reason").alias("reason")
    )
    # An entry seen on several servers keeps one row; the smallest server name is recorded.
    tasks["web_logs"] = lambda: promote(
        "web_logs",
        parsed,
        lambda src: src.groupBy(*access_log.LOG_COLUMNS).agg(F.min("source").alias("source")),
        bad_logs,
    )

    # posts: one row per post id, keeping the source file of the survivor.
    accepted, rejected = social_json.parse_post_files(post_files)
    tasks["posts"] = lambda: promote(
        "posts",
        accepted,
        lambda src: keep_greatest(src, "post_id", ["likes", "file_name"]).withColumnRenamed("file_name", "source"),
        rejected,
    )

    # clicks: first delivery per click id, source is the topic partition.
    decoded = clicks.decode_messages(click_messages, ["topic", "partition", "offset", "broker_time"])
    typed = clicks.type_clicks(decoded)
    undecodable = typed.filter(F.col("click_id").isNull()).select(
        "topic", "partition", "offset", F.lit("undecodable_message").alias("reason")
    )
    tasks["clicks"] = lambda: promote(
        "clicks",
        typed,
        lambda src: campaigns.dedup_clicks(src).withColumn("source", F.concat_ws("/", "topic", F.col("partition").cast("string"))),
        undecodable,
        observe_input=False,
    )
    done = run_side_by_side(tasks)
    report = [done[name] for name in ("transactions", "web_logs", "posts", "clicks")]
    return _report(spark, report, "dataset string, rows_in bigint, rows_written bigint, rows_quarantined bigint")


# The key each gold or serving table is looked up by.
GOLD_SORT_KEYS = {
    "gold_transactions": "transaction_id",
    "gold_web_logs": "hour",
    "gold_posts": "post_id",
    "gold_advertising": "campaign_id",
    "serving_transactions": "transaction_id",
    "serving_web_logs": "hour",
    "serving_campaigns": "campaign_id",
}

GOLD_TABLES = (
    "gold_transactions",
    "gold_web_logs",
    "gold_posts",
    "gold_advertising",
    "serving_transactions",
    "serving_web_logs",
    "serving_campaigns",
)


def gold_refresh(
    spark: SparkSession,
    purchases: DataFrame,
    web_logs: DataFrame,
    raw_posts: DataFrame,
    click_messages: DataFrame,
    gold_root: str,
) -> DataFrame:
    """Build the gold and serving tables, partition date-keyed ones, and register SQL views.

    Returns ``table_name, rows_written``.
    """
    # Deduplicated transactions and first click deliveries each feed two
    # tables; checkpointing them in the shared folder runs each shuffle once.
    deduped = cut_lineage(transactions.dedup_transactions(purchases.select(*transactions.RAW_COLUMNS)))
    hourly = weblogs.hourly_metrics(weblogs.distinct_entries(web_logs))
    decoded = clicks.decode_messages(click_messages)
    typed = clicks.type_clicks(decoded).select(*clicks.TYPED_COLUMNS, "cost_per_click")
    first_clicks = cut_lineage(campaigns.dedup_clicks(typed))
    tables = {
        "gold_transactions": transactions.transactions_with_customer_metrics(deduped),
        "gold_web_logs": hourly,
        "gold_posts": posts.gold_posts(posts.dedup_posts(raw_posts)),
        "gold_advertising": campaigns.campaign_daily_metrics(first_clicks),
        "serving_transactions": transactions.serving_transactions(deduped),
        "serving_web_logs": hourly,
        "serving_campaigns": campaigns.campaign_totals(first_clicks),
    }
    def write(name: str, df: DataFrame) -> int:
        path = os.path.join(gold_root, name)
        obs = Observation()
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        # Rows sorted by the lookup key inside each file give tight row-group
        # statistics, so key lookups on the serving tables skip most of a file.
        key = GOLD_SORT_KEYS[name]
        if {"year", "month", "day"} <= set(df.columns):
            sinks.write_partitioned(observed, path, ["year", "month", "day"], zone="gold", sort_by=[key], only_present=False)
        else:
            sinks.overwrite(observed.sortWithinPartitions(key), path, sinks.ZONE_CODECS["gold"])
        return int(obs.get.get("rows") or 0)

    # The serving web-log table holds the same rows as the gold one; it is
    # copied from the written table afterwards rather than parsing the logs
    # a second time.
    first = {name: df for name, df in tables.items() if name != "serving_web_logs"}
    counts = run_side_by_side({name: (lambda name=name, df=df: write(name, df)) for name, df in first.items()})
    written = versions.read_current(spark, os.path.join(gold_root, "gold_web_logs"), hourly.schema)
    copy = written.select(*weblogs.HOURLY_COLUMNS)
    counts["serving_web_logs"] = write("serving_web_logs", copy)
    report = []
    for name in GOLD_TABLES:
        report.append((name, counts[name]))
        versions.read_current(spark, os.path.join(gold_root, name), tables[name].schema).createOrReplaceTempView(name)
    return _report(spark, report, "table_name string, rows_written bigint")
