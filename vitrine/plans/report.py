"""The dated transactions data-quality report, written as report tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import sinks, versions
from vitrine.common import cut_lineage
from vitrine.operators import quality
from vitrine.plans.refresh import run_side_by_side


def _items(section: str, df: DataFrame, item_col: str, value_col: str) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.col(item_col).cast("string").alias("item"),
        F.col(value_col).cast("double").alias("value"),
    )


def transaction_quality_report(
    transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    decoded_clicks: DataFrame,
    as_of,
    out_dir: str,
) -> DataFrame:
    """Run the transaction checks, write every report table under ``out_dir``, return the items.

    Written tables (each under ``<out_dir>/as_of=<date>/``): ``items``,
    ``missing_values``, ``numeric_ranges``, ``trend``, and for manual review
    ``outliers`` and ``orphans``.
    """
    as_of_day = str(as_of)[:10]
    dated = os.path.join(out_dir, f"as_of={as_of_day}")
    # Five tables need the flags; looking them up once keeps one copy of the keys in memory, not five.
    flagged = cut_lineage(quality.with_reference_flags(transactions, customers, products))
    summary = quality.issue_summary(transactions, as_of)
    integrity = quality.referential_integrity(flagged)
    kpis = quality.kpis_of_flagged(flagged, transactions)
    dates = quality.date_consistency(transactions, as_of)
    # The format count is the transactions date check of quality_format_errors.
    del decoded_clicks
    overview = summary.limit(1).select(
        F.lit("overview").alias("section"), F.lit("total_records").alias("item"), F.col("total_records").cast("double").alias("value")
    )
    date_items = dates.select(
        F.inline(
            F.array(
                F.struct(F.lit("date_range_days").alias("item"), F.col("date_range_days").cast("double").alias("value")),
                F.struct(F.lit("future_dates").alias("item"), F.col("future_dates").cast("double").alias("value")),
            )
        )
    ).select(F.lit("dates").alias("section"), "item", "value")
    items = (
        overview.unionByName(_items("issues", summary, "category", "issue_count"))
        .unionByName(_items("integrity", integrity, "foreign_key", "integrity_percentage"))
        .unionByName(_items("kpis", kpis, "kpi", "value"))
        .unionByName(date_items)
    )
    tables = {
        "items": items,
        "missing_values": quality.missing_values(transactions),
        "numeric_ranges": quality.numeric_ranges(transactions),
        "trend": quality.trend_of_flagged(flagged, transactions),
        "outliers": quality.outliers(transactions),
        "orphans": quality.orphan_references(flagged),
    }
    run_side_by_side(
        {name: (lambda name=name, df=df: sinks.overwrite(df, os.path.join(dated, name))) for name, df in tables.items()}
    )
    return versions.read_current(transactions.sparkSession, os.path.join(dated, "items"))
