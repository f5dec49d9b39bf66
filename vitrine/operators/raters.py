"""Merge the labels of several human raters, who err and disagree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.common import cut_lineage

#: Made-up labels that every rater starts with, right ones and wrong ones: few real ones say little about a rater.
USUAL_RIGHT, USUAL_WRONG = 8.0, 2.0


def merged_labels(labels: DataFrame, item: str, rater: str, label: str, classes: Sequence[str], rounds: int = 5) -> DataFrame:
    """``(item, shares)``: for each labelled item, how likely each of ``classes`` is, adding up to 1.

    Expectation-maximisation over one error rate per rater: a label counts for
    more the more often its rater agrees with what all labels together suggest.
    Labels are compared trimmed and in lower case; others than ``classes``, and
    rows without item or rater, count for nothing.  A rater's repeated equal
    labels of one item count once.
    """
    given = F.lower(F.trim(label))
    votes = cut_lineage(
        labels.select(F.col(item).alias("item"), F.col(rater).alias("rater"), given.alias("label"))
        .where(F.col("label").isin(*classes) & F.col("item").isNotNull() & F.col("rater").isNotNull())
        .distinct()
    )
    usual = USUAL_RIGHT / (USUAL_RIGHT + USUAL_WRONG)
    raters = votes.select("rater").distinct().withColumn("right", F.lit(usual))
    wrong = (1 - F.col("right")) / (len(classes) - 1)
    evidence = [F.sum(F.log(F.when(F.col("label") == c, F.col("right")).otherwise(wrong))).alias(c) for c in classes]
    for step in range(rounds):
        summed = votes.join(raters, "rater").groupBy("item").agg(*evidence)
        most = F.greatest(*map(F.col, classes))
        likely = summed.select("item", *[F.exp(F.col(c) - most).alias(c) for c in classes])
        total = sum(map(F.col, classes))
        shares = likely.select("item", F.create_map(*[x for c in classes for x in (F.lit(c), F.col(c) / total)]).alias("shares"))
        if step < rounds - 1:
            agreed = F.sum(F.col("shares")[F.col("label")])
            right = (agreed + USUAL_RIGHT) / (F.count("*") + USUAL_RIGHT + USUAL_WRONG)
            raters = cut_lineage(votes.join(shares, "item").groupBy("rater").agg(right.alias("right")))
    return shares.withColumnRenamed("item", item)
