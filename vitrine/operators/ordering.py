"""Ordered listings, top-k pages and consecutive positions, without a single-task sort.

A global ``row_number()`` window moves every row into one task.  Positions
are instead assigned with a range-partitioned sort: each partition numbers
its own rows, a one-row-per-partition table of counts gives each partition's
starting offset, and the two are joined.  The counts table is bounded by the
number of partitions, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.common import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based ``name`` column giving each row's place in ``order``.

    ``order`` should be a total order (break ties with a key) so positions
    are reproducible.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright("_mid", _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.select(
        (F.col("_offset") + local + F.lit(1)).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )


def page(df: DataFrame, order: Sequence[Column], page_number: int, page_size: int = 10) -> DataFrame:
    """Rows of 1-based page ``page_number`` with their positions and ``total_count``.

    The page is a top-k (each task keeps at most ``page_number * page_size``
    rows); the total is a separate count folded in as a scalar subquery.
    """
    if not 1 <= page_size <= 100:
        raise ValueError("page_size must be between 1 and 100")
    if page_number < 1:
        raise ValueError("page numbers start at 1")
    skip = (page_number - 1) * page_size
    top = df.orderBy(*order).limit(skip + page_size)
    # The top-k is small (bounded by page_number * page_size), so a global
    # window over it is cheap.
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), *df.columns)
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    return ranked.filter(F.col("position") > skip).withColumn("total_count", total.cast("bigint"))
