"""Join tables that grow with the corpus, and fetch the rows that a list of keys names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of the table that is broadcast, at most.
SLOTS = 1 << 20


def shuffle_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` without a broadcast, however small ``right`` turns out to be.

    A broadcast goes through the driver, which keeps it and a thread for it for
    a while.  Operators of many joins would fill the driver's memory that way.
    """
    return left.join(right.hint("merge"), on, how)


def rows_with(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``table.join(wanted, key)``, moving little more of ``table`` than the wanted rows.

    The keys' hashes, cut to ``SLOTS`` values, are broadcast to filter the scan;
    that table is small for any number of keys.  The join itself follows.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    slots = wanted.select(slot.cast("int").alias("slot")).distinct()
    near = table.withColumn("slot", slot.cast("int")).join(F.broadcast(slots), "slot", "left_semi").drop("slot")
    return near.join(wanted, key)
