"""Incremental loads equal one full load, whatever arrives late and wherever a run stops."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrine.common import read_table
from vitrine.sources import access_log, incremental, social_json


def bag(df):
    return Counter(r[0] for r in df.select(F.to_json(F.struct("*"))).collect())


@pytest.fixture()
def feeds(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    return read_table(spark, root, "access_lines"), read_table(spark, root, "post_files")


def test_late_rows_are_loaded_once(spark, feeds, tmp_path):
    lines, files = feeds
    arrivals, out = str(tmp_path / "lines"), str(tmp_path / "raw")
    last = lines.agg(F.max("received_at")).first()[0]
    odd = F.pmod(F.xxhash64("line"), F.lit(3))
    lines.where(odd == 0).write.parquet(f"{arrivals}/1")
    assert incremental.load_new_lines(spark, arrivals, out) == lines.where(odd == 0).count()
    assert incremental.load_new_lines(spark, arrivals, out) == 0
    # Rows with times before, and exactly at, the last one that is loaded.
    lines.where(odd == 1).write.parquet(f"{arrivals}/2")
    lines.where(odd == 2).withColumn("received_at", F.lit(last)).write.parquet(f"{arrivals}/3")
    incremental.load_new_lines(spark, arrivals, out)
    logs, rejects = access_log.parse_access_log(lines)
    assert bag(incremental.loaded_table(spark, out, "web_logs")) == bag(logs)
    assert bag(incremental.rejected_rows(spark, out, "web_logs").select("source", "line", "reason")) == bag(
        rejects.select("source", "line", "reason")
    )


def test_a_run_that_stops_is_finished_by_the_next(spark, feeds, tmp_path, monkeypatch):
    _, files = feeds
    arrivals, out = str(tmp_path / "files"), str(tmp_path / "raw")
    half = F.pmod(F.xxhash64("file_name"), F.lit(2))
    files.where(half == 0).write.parquet(f"{arrivals}/1")
    incremental.load_new_posts(spark, arrivals, out)
    files.where(half == 1).repartition(4).write.parquet(f"{arrivals}/2")
    whole = social_json.classify_posts
    unlucky = files.where(half == 1).agg(F.max("file_name")).first()[0]
    stop = F.when(F.col("file_name") == unlucky, F.raise_error(F.lit("stopped")).cast("string")).otherwise(F.col("file_name"))
    with monkeypatch.context() as patch:
        patch.setattr(social_json, "classify_posts", lambda rows: whole(rows.withColumn("file_name", stop)))
        with pytest.raises(Exception, match="stopped"):
            incremental.load_new_posts(spark, arrivals, out)
    incremental.load_new_posts(spark, arrivals, out)
    posts, rejects = social_json.parse_post_files(files)
    assert bag(incremental.loaded_table(spark, out, "posts")) == bag(posts)
    assert bag(incremental.rejected_rows(spark, out, "posts")) == bag(rejects)
