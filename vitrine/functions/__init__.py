"""Column expressions shared by the jobs: bands, flags, parsers and codecs."""

from vitrine.functions.columns import (
    amount_band,
    cost_band,
    flag_above,
    iso_instant,
    iso_instant_or_date,
    money,
    rounded_ratio,
    sentiment_score,
    time_parts,
    utc_json_time,
    whole_days_between,
)

__all__ = [
    "amount_band",
    "cost_band",
    "flag_above",
    "iso_instant",
    "iso_instant_or_date",
    "money",
    "rounded_ratio",
    "sentiment_score",
    "time_parts",
    "utc_json_time",
    "whole_days_between",
]
