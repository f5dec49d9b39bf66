"""Tables that a rerun replaces in one step.

A table has a fixed path.  Each run writes a complete version into a folder
beside the one that readers use, and only then records its number.  Readers take
the highest recorded number, so they see the old rows until all new ones are
there, and a run that stops midway changes nothing for them.  The folders are
used in turn: a version stays readable until ``KEPT`` newer ones are started, and
old ones don't pile up.  One run at a time may replace a table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEPT = 3
NUMBERS = "_versions"

Result = TypeVar("Result")


def latest(spark: SparkSession, path: str) -> int | None:
    """The number of the table's current version, or None before the first one."""
    try:
        return spark.read.schema("version long").parquet(os.path.join(path, NUMBERS)).agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _folder(path: str, version: int) -> str:
    return os.path.join(path, f"version-{version % KEPT}")


def replace(spark: SparkSession, path: str, write: Callable[[str], Result]) -> Result:
    """Let ``write`` fill the folder that it is given, then make it the table's current version."""
    last = latest(spark, path)
    version = 0 if last is None else last + 1
    result = write(_folder(path, version))
    spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").parquet(os.path.join(path, NUMBERS))
    return result


def current(spark: SparkSession, path: str) -> str:
    """The folder of the current version."""
    version = latest(spark, path)
    if version is None:
        raise FileNotFoundError(f"{path} has no complete version")
    return _folder(path, version)


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The current version's rows."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current(spark, path))
