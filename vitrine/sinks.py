"""Writers for zone tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine import versions

# Parquet codec per zone: fast codecs where data is rewritten often,
# denser ones where it is kept long.
ZONE_CODECS = {"raw": "snappy", "bronze": "snappy", "silver": "snappy", "gold": "zstd", "archive": "zstd"}


def overwrite(df: DataFrame, path: str, codec: str = "snappy") -> None:
    """Replace the table at ``path`` in one step, so a rerun never adds rows."""
    versions.replace(
        df.sparkSession, path, lambda folder: df.write.mode("overwrite").option("compression", codec).parquet(folder)
    )


def land(df: DataFrame, path: str, codec: str = "snappy") -> DataFrame:
    """Replace the table at ``path`` and return it as read back."""
    overwrite(df, path, codec)
    return versions.read_current(df.sparkSession, path)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    zone: str = "silver",
    sort_by: Sequence[str] = (),
    only_present: bool = True,
) -> None:
    """Write ``df`` partitioned by ``by`` with the zone's codec.

    With ``only_present`` (the default) only the partitions the data holds
    are replaced and others are kept, for incremental loads; the partitions lie
    in ``path`` itself.  Without it the whole table is replaced in one step
    (see ``vitrine.versions``), for full rebuilds.  Rows are rebalanced by the
    partition columns first, so each task writes few files while several share
    a large partition, and optionally sorted within files for tighter
    row-group statistics.
    """
    out = df.hint("rebalance", *map(F.col, by))
    if sort_by:
        out = out.sortWithinPartitions(*by, *sort_by)
    writer = (
        out.write.mode("overwrite")
        # Set per write, not on the session, so concurrent writes cannot
        # change each other's mode.
        .option("partitionOverwriteMode", "dynamic" if only_present else "static")
        .option("compression", ZONE_CODECS.get(zone, "snappy"))
        .partitionBy(*by)
    )
    if only_present:
        writer.parquet(path)
    else:
        versions.replace(df.sparkSession, path, writer.parquet)


ACCEPTED = "accepted"
REJECTED = "rejected"


def split_outcomes(
    classified: DataFrame, reason_col: str, accepted_cols: Sequence[str], rejected_cols: Sequence[str]
) -> DataFrame:
    """Accepted rows and rejects side by side, told apart by ``outcome``; columns of the other side are null."""
    ok = F.col(reason_col).isNull()
    names = list(dict.fromkeys([*accepted_cols, *rejected_cols]))
    cols = []
    for c in names:
        src = F.col(reason_col) if c == "reason" and "reason" not in classified.columns else F.col(c)
        keep_on_accept = c in accepted_cols
        keep_on_reject = c in rejected_cols
        if keep_on_accept and keep_on_reject:
            cols.append(src.alias(c))
        elif keep_on_accept:
            cols.append(F.when(ok, src).alias(c))
        else:
            cols.append(F.when(~ok, src).alias(c))
    outcome = F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome")
    return classified.select(*cols, outcome)


def land_classified(
    classified: DataFrame,
    path: str,
    reason_col: str,
    accepted_cols: Sequence[str],
    rejected_cols: Sequence[str],
    codec: str = "snappy",
) -> tuple[int, int]:
    """Write accepted rows and rejects of one parse in a single pass.

    The new version of the table holds ``outcome=accepted`` (the table's columns)
    and ``outcome=rejected`` (the quarantine's columns, with the reason), so
    the feed is parsed once instead of once per output and both change together.  Every task writes
    its own rows.  A side without rows gets one empty file, which keeps its
    columns readable.  Returns the
    numbers of accepted and rejected rows, counted during the write.
    """
    ok = F.col("outcome") == ACCEPTED
    seen = Observation()
    out = split_outcomes(classified, reason_col, accepted_cols, rejected_cols).observe(
        seen, F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("rejected")
    )

    def write(folder: str) -> tuple[int, int]:
        out.write.mode("overwrite").option("compression", codec).partitionBy("outcome").parquet(folder)
        got = seen.get
        counts = {side: int(got.get(side) or 0) for side in (ACCEPTED, REJECTED)}
        for side, count in counts.items():
            if not count:
                empty = df_without_rows(out.drop("outcome"))
                empty.write.mode("overwrite").parquet(os.path.join(folder, f"outcome={side}"))
        return counts[ACCEPTED], counts[REJECTED]

    return versions.replace(classified.sparkSession, path, write)


def df_without_rows(df: DataFrame) -> DataFrame:
    """An empty table with the columns of ``df``."""
    return df.sparkSession.createDataFrame([], df.schema)


def read_landed(spark: SparkSession, path: str, outcome: str, columns: Sequence[str]) -> DataFrame:
    """One side of a table written by ``land_classified``."""
    return spark.read.parquet(os.path.join(versions.current(spark, path), f"outcome={outcome}")).select(*columns)
