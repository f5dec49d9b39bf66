"""Replacing tables: one current version after each run, and none lost to a run that stops."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrine import jobs, sinks, versions
from vitrine.common import lake_dir


def test_a_new_version_replaces_the_old_one(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        versions.current(spark, path)
    for n in range(1, 2 * versions.KEPT):
        old = versions.read_current(spark, path) if n > 1 else None
        sinks.overwrite(spark.range(n), path)
        assert versions.read_current(spark, path).count() == n
        assert old is None or old.count() == n - 1  # still open to whoever reads it
    assert len(glob.glob(f"{path}/version-*")) == versions.KEPT
    # A table may be made from its own earlier version.
    sinks.overwrite(versions.read_current(spark, path).withColumn("more", F.lit(1)), path)
    assert versions.read_current(spark, path).columns == ["id", "more"]


@pytest.mark.parametrize("partitioned", [False, True])
def test_a_run_that_stops_leaves_the_old_version(spark, tmp_path, partitioned):
    path = str(tmp_path / "table")
    rows = spark.range(0, 100, 1, 4).withColumn("day", F.col("id") % 3)

    def write(df):
        if partitioned:
            sinks.write_partitioned(df, path, ["day"], only_present=False)
        else:
            sinks.overwrite(df, path)

    write(rows)
    with pytest.raises(Exception, match="stopped"):
        write(rows.withColumn("id", F.when(F.col("id") == 99, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id"))))
    assert versions.read_current(spark, path).count() == 100
    write(rows.where("id < 7"))
    assert versions.read_current(spark, path).count() == 7


@pytest.mark.parametrize("job,table", [
    (jobs.ingest_sql_dump, "raw/transactions"), (jobs.ingest_social_json, "raw/posts"), (jobs.raw_ingest_batch, "raw/web_logs"),
    (jobs.silver_transactions, "silver/transactions"), (jobs.silver_batch_refresh, "silver/web_logs"),
    (jobs.bronze_refresh, "bronze/clicks"), (jobs.gold_refresh, "gold/gold_transactions"),
])
def test_landing_jobs_replace_their_tables(spark, data_dir, job, table):
    root = os.path.join(data_dir, "sf0.001")
    path = lake_dir(spark, root, table)
    stamps = {"load_time", "processing_date"}

    def run():
        job(spark, root)
        rows = versions.read_current(spark, path)
        return versions.latest(spark, path), Counter(map(tuple, rows.drop(*stamps).select(F.to_json(F.struct("*"))).collect()))

    (first, before), (second, after) = run(), run()
    assert second == first + 1
    assert before and after == before
