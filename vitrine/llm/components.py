"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.common import cut_lineage
from vitrine.llm.lookup import shuffle_join


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its smallest node.

    Large-star and small-star steps in turn connect each node's neighbours to
    the smallest one, until nothing changes: a number of steps that grows with
    the logarithm of the component sizes.  A hub's links are only ever reduced
    to their minimum and joined with it, never gathered.  Each step is written
    to the shared checkpoint folder.  Links with a null end are ignored.
    """
    known = cut_lineage(_pairs(links.select(F.col(a).alias("u"), F.col(b).alias("v"))))
    state = _fingerprint(known)
    while state[0]:
        known = cut_lineage(_small_star(_large_star(known)))
        before, state = state, _fingerprint(known)
        if state == before:
            break
    roots = known.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return known.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _pairs(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return (
        links.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _large_star(known: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = known.unionByName(known.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _pairs(shuffle_join(both.where("v > u"), least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(known: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = known.groupBy("u").agg(F.min("v").alias("m"))
    moved = shuffle_join(known, least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _pairs(moved.unionByName(least.select("u", F.col("m").alias("v"))))


def _fingerprint(known: DataFrame) -> tuple:
    row = known.agg(
        F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    ).first()
    return tuple(row)
