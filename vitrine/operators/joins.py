"""Joins of a large table with one row per key, safe for hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spread(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """``facts`` left-joined with ``dim``, which has at most one row per ``key``.

    Adaptive execution splits the rows of a hot key, null included, over several
    tasks, but only if the join shuffles both sides itself.  The hash beside the
    key makes it do so where ``dim`` was just grouped by the key.
    """
    kind = facts.schema[key].dataType
    hashed = F.xxhash64(F.col(key).cast(kind))
    return facts.withColumn("_hash", hashed).join(dim.withColumn("_hash", hashed), [key, "_hash"], "left").drop("_hash")
