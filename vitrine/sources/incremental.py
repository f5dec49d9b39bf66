"""Load log lines and post files as their files arrive, each exactly once.

A feed's folder is read as a file stream.  Its checkpoint names the files that
earlier runs took, so a run loads whatever has been added since, whenever its
rows say that they were received.  Every run parses the new rows once and
appends accepted rows and rejects to one table.  The sink keeps a list of the
files that belong to completed steps: readers see these only, and a run that
stops midway is finished by the next one without a gap or a repeat.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import sinks
from vitrine.sources import access_log, social_json

LINES = "source string, received_at timestamp, line string"
FILES = "file_name string, received_at timestamp, body string"
LOG_REJECTS = ["source", "received_at", "line", "reason"]
POST_REJECTS = ["file_name", "post_id", "reason"]


def _load(
    spark: SparkSession, arrivals: str, schema: str, classify: Callable[[DataFrame], DataFrame],
    table: Sequence[str], quarantine: Sequence[str], out_dir: str, name: str,
) -> int:
    """Append what has arrived in ``arrivals`` since the last run; returns the rows read."""
    rows = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(arrivals)
    query = (
        sinks.split_outcomes(classify(rows), "reason", table, quarantine)
        .writeStream.format("parquet").outputMode("append").partitionBy("outcome")
        .option("path", os.path.join(out_dir, name))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sum(step["numInputRows"] for step in query.recentProgress)


def load_new_lines(spark: SparkSession, arrivals: str, out_dir: str) -> int:
    """Parse the log lines in new Parquet files under ``arrivals`` into the table ``web_logs``."""
    classify = lambda rows: access_log.classify_log_lines(rows).withColumnRenamed("reject_reason", "reason")
    return _load(spark, arrivals, LINES, classify, access_log.LOG_COLUMNS, LOG_REJECTS, out_dir, "web_logs")


def load_new_posts(spark: SparkSession, arrivals: str, out_dir: str) -> int:
    """Parse the post files in new Parquet files under ``arrivals`` into the table ``posts``."""
    table = ["file_name", *social_json.POST_COLUMNS]
    return _load(spark, arrivals, FILES, social_json.classify_posts, table, POST_REJECTS, out_dir, "posts")


COLUMNS = {"web_logs": access_log.LOG_COLUMNS, "posts": ["file_name", *social_json.POST_COLUMNS]}
REJECT_COLUMNS = {"web_logs": LOG_REJECTS, "posts": POST_REJECTS}


def loaded_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All accepted rows of ``web_logs`` or ``posts`` so far."""
    rows = spark.read.parquet(os.path.join(out_dir, name))
    return rows.where(F.col("outcome") == sinks.ACCEPTED).select(*COLUMNS[name])


def rejected_rows(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All rejects of ``web_logs`` or ``posts`` so far, with their reasons."""
    rows = spark.read.parquet(os.path.join(out_dir, name))
    return rows.where(F.col("outcome") == sinks.REJECTED).select(*REJECT_COLUMNS[name])
