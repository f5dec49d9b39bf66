"""Every job with expected-result SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duck_rows, spark_rows
from vitrine import jobs
from vitrine.operators.sql import all_expected_sql

CASES = sorted(all_expected_sql().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, root)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(root, sql, cols)
    only_spark, only_sql = diff(got, want)
    assert got == want, f"{name} on {folder}: only in job {only_spark}; only in SQL {only_sql}"
