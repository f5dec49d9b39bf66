"""Keep one row per key, choosing the survivor by an ordered preference.

Both operators are a ``max`` or ``min`` over a struct whose leading fields
are the preference columns.  Spark combines such aggregates map-side before
the shuffle, so a key with very many copies never gathers them in one task,
unlike ``row_number()`` over a window partitioned by the key.  Struct
comparison puts nulls lowest, field by field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keep(df: DataFrame, key: str | Sequence[str], preference: Sequence[str], pick) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    preference = list(preference)
    rest = [c for c in df.columns if c not in keys and c not in preference]
    chosen = pick(F.struct(*preference, *rest)).alias("_chosen")
    picked = df.groupBy(*keys).agg(chosen)
    return picked.select(*keys, *[F.col(f"_chosen.{c}").alias(c) for c in preference + rest]).select(*df.columns)


def keep_greatest(df: DataFrame, key: str | Sequence[str], preference: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``preference`` columns in turn, nulls lowest."""
    return _keep(df, key, preference, F.max)


def keep_least(df: DataFrame, key: str | Sequence[str], preference: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``preference`` columns in turn, nulls first."""
    return _keep(df, key, preference, F.min)
