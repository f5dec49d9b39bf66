"""Column-level building blocks.

Every function here returns a Spark ``Column`` built from native
expressions, so it runs inside whole-stage code generation on the
executors and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants with a 'T' or space separator, seconds, an optional
# fraction and an optional 'Z' or +hh:mm offset.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"

# ISO-8601 as event producers send it: a date alone, or a date, 'T' and a
# time, with optional seconds, fraction and 'Z' or offset.
ISO_EVENT_TIME = (
    r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(value: Column | str, low_below, medium_below) -> Column:
    """'low' below the first bound, 'medium' below the second, else 'high'.

    A null value falls through to 'high', as the shop's reports always did.
    """
    v = _col(value)
    return (
        F.when(v < F.lit(low_below), F.lit("low"))
        .when(v < F.lit(medium_below), F.lit("medium"))
        .otherwise(F.lit("high"))
    )


def amount_band(amount: Column | str) -> Column:
    """Transaction amount band: low under 50, medium under 100, else high."""
    return band(amount, 50, 100)


def cost_band(cost: Column | str) -> Column:
    """Cost-per-click band: low under 0.30, medium under 0.70, else high."""
    return band(cost, F.lit(0.30).cast("decimal(10,2)"), F.lit(0.70).cast("decimal(10,2)"))


def flag_above(value: Column | str, threshold) -> Column:
    """True when ``value`` is strictly above ``threshold``; null counts as false."""
    return F.coalesce(_col(value) > F.lit(threshold), F.lit(False))


def money(text: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Text (or a number) read as a decimal, rounded half up to ``scale`` places.

    Unreadable text, or a value too large for the type, becomes null.
    """
    return _col(text).cast("string").try_cast(f"decimal({precision},{scale})")


def iso_instant(text: Column | str) -> Column:
    """ISO-8601 date and time to a UTC instant; other shapes give null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_TIME), F.try_to_timestamp(t))


def iso_instant_or_date(text: Column | str) -> Column:
    """ISO-8601 event time ('T' separator, or a date alone at its midnight)."""
    t = _col(text)
    return F.when(t.rlike(ISO_EVENT_TIME), F.try_to_timestamp(t))


def time_parts(ts: Column | str, prefix: str = "") -> list[Column]:
    """UTC year, month, day and hour of a timestamp, as int columns."""
    t = _col(ts)
    return [
        F.year(t).alias(f"{prefix}year"),
        F.month(t).alias(f"{prefix}month"),
        F.dayofmonth(t).alias(f"{prefix}day"),
        F.hour(t).alias(f"{prefix}hour"),
    ]


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down (may be negative)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def utc_json_time(ts: Column | str) -> Column:
    """'yyyy-MM-ddTHH:mm:ss', then '.ffffff' when there are microseconds, then 'Z'."""
    t = _col(ts)
    fraction = F.when(
        F.unix_micros(t) % F.lit(1_000_000) != 0,
        F.concat(F.lit("."), F.date_format(t, "SSSSSS")),
    ).otherwise(F.lit(""))
    return F.when(
        t.isNotNull(),
        F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z")),
    )


def letter_tokens(text: Column | str) -> Column:
    """Maximal runs of Unicode letters, each lower-cased."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(r"\p{L}+"), 0), lambda t: F.lower(t))


def sentiment_score(
    text: Column | str, positive: Iterable[str], negative: Iterable[str]
) -> Column:
    """Occurrences of positive words minus occurrences of negative words.

    Words are matched against lower-cased letter runs, so case and
    punctuation do not matter; null text gives a null score.
    """
    pos = F.array(*[F.lit(w.lower()) for w in positive])
    neg = F.array(*[F.lit(w.lower()) for w in negative])
    tokens = letter_tokens(text)
    score = F.size(F.filter(tokens, lambda t: F.array_contains(pos, t))) - F.size(
        F.filter(tokens, lambda t: F.array_contains(neg, t))
    )
    return F.when(_col(text).isNotNull(), score.cast("int"))



def rounded_ratio(
    total: Column | str, count: Column | str, scale: int, total_scale: int = 2, half_even: bool = False
) -> Column:
    """``total / count`` rounded to ``scale`` places, exactly.

    ``total`` is a decimal with at most ``total_scale`` places.  The quotient
    is formed on whole units with integer division, so no intermediate
    rounding can move a value onto or off a tie, however many rows the count
    covers.  Ties round half up (away from zero) or, with ``half_even``, to
    the even neighbour.  Returns null when ``count`` is zero or null.
    """
    whole = "decimal(38,0)"
    units = (_col(total) * F.lit(10**total_scale)).cast(whole)
    n = _col(count).cast(whole)
    if scale >= total_scale:
        num = (units * F.lit(10 ** (scale - total_scale))).cast(whole)
        den = n
    else:
        num = units
        den = (n * F.lit(10 ** (total_scale - scale))).cast(whole)
    mag = F.abs(num)
    quotient = F.call_function("div", mag, den).cast(whole)
    rem = (mag - quotient * den).cast(whole)
    if half_even:
        bump = (rem * 2 > den) | ((rem * 2 == den) & (quotient % 2 == 1))
    else:
        bump = rem * 2 >= den
    rounded = (quotient + F.when(bump, F.lit(1)).otherwise(F.lit(0))).cast(whole)
    signed = F.when(num < 0, -rounded).otherwise(rounded)
    return F.when(den > 0, (signed / F.lit(10**scale)).cast(f"decimal(38,{scale})"))
