"""Products that the same customers buy unusually often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.common import cut_lineage


def _surprise(both: Column, a: Column, b: Column, everyone: Column) -> Column:
    """The log-likelihood ratio of two products' buyers: 0 if they buy independently.

    ``a`` and ``b`` are taken in order of size, so that both directions give the same value.
    """
    more, fewer = F.greatest(a, b), F.least(a, b)
    groups = [
        (both, more * fewer), (more - both, more * (everyone - fewer)), (fewer - both, (everyone - more) * fewer),
        (everyone - more - fewer + both, (everyone - more) * (everyone - fewer)),
    ]
    term = lambda n, product: F.when(n > 0, n * F.log(n * everyone / product)).otherwise(0.0)
    return 2 * sum((term(n, product) for n, product in groups[1:]), term(*groups[0]))


def bought_together(transactions: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """Up to ``top`` recommendations per product, the strongest first, ties to the smaller identifier.

    Only products that share more customers than independent buying would give
    are recommended.  Each customer counts once per product, so a customer adds at
    most one row for each pair of catalogue products, however much they buy.
    Rows without customer, or of products outside the catalogue, are left out.
    """
    catalogue = products.select("product_id").distinct()
    bought = transactions.where("customer_id IS NOT NULL").select("customer_id", "product_id")
    bought = cut_lineage(bought.join(catalogue, "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count("*").cast("double").alias("buyers"))
    everyone = bought.agg(F.count_distinct("customer_id").cast("double").alias("everyone"))
    pairs = (
        bought.withColumnRenamed("product_id", "a").join(bought.withColumnRenamed("product_id", "b"), "customer_id")
        .where("a < b").groupBy("a", "b").agg(F.count("*").alias("common_buyers"))
    )
    counted = (
        pairs.join(buyers.toDF("a", "a_buyers"), "a").join(buyers.toDF("b", "b_buyers"), "b")
        .join(F.broadcast(everyone))  # one row
        .where(F.col("common_buyers") * F.col("everyone") > F.col("a_buyers") * F.col("b_buyers"))
    )
    strength = _surprise(F.col("common_buyers").cast("double"), F.col("a_buyers"), F.col("b_buyers"), F.col("everyone"))
    ways = F.inline(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("recommended_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("recommended_id")),
    ))
    both_ways = counted.select("a", "b", "common_buyers", strength.alias("strength")).select(ways, "common_buyers", "strength")
    strongest = Window.partitionBy("product_id").orderBy(F.desc("strength"), "recommended_id")
    return (
        both_ways.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= top)
        .select("product_id", "rank", "recommended_id", "common_buyers", "strength")
    )
