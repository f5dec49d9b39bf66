"""Readers that turn raw feeds into typed tables, with rejects kept aside."""

from __future__ import annotations

from pyspark.sql import DataFrame


class RejectedInput(ValueError):
    """Raised by strict loads when a feed holds records that fail its format."""


def require_clean(rejects: DataFrame, feed: str, examples: int = 5) -> None:
    """Strict mode: fail the load when ``rejects`` holds any row.

    Only a handful of example rows are brought back, to name the problem.
    """
    sample = rejects.limit(examples).collect()
    if sample:
        raise RejectedInput(f"{feed}: records fail the format, for example {[r.asDict() for r in sample]}")
