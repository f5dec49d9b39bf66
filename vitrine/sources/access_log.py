"""Parse web server access-log lines in the combined format.

Accepted grammar, from the start of the line::

    IPv4 - - [dd/MMM/yyyy:HH:mm:ss +hhmm] "METHOD PATH PROTOCOL" STATUS BYTES "REFERER" "AGENT"

followed by anything.  The request must split on single spaces into exactly
three parts and the time must exist in the calendar; it is taken as written
(UTC) and the zone offset is ignored unless ``apply_offset`` is set.  Lines
failing a rule are returned as rejects with a reason rather than aborting the
load, and every input row lands on exactly one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_LINE = (
    r'^(\d+\.\d+\.\d+\.\d+) - - \[([^\] ]+) ([+-]\d{4})\] "(.*?)" (\d+) (\d+) "(.*?)" "(.*?)"'
)
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

LOG_COLUMNS = ["ip", "timestamp", "method", "path", "protocol", "status", "bytes", "referer", "user_agent"]


# Field separator for the one-pass rewrite; a line holding it takes the slower
# per-field path, so correctness never depends on it being absent.
SEP = "\u0001"
REWRITE = "".join(SEP + f"${i}" for i in range(1, 9))


def _fields(line):
    """The eight grammar groups of a line, or null when the line does not match.

    One regex pass rewrites a matching line into its groups joined by a
    separator; only when a group itself holds the separator are the groups
    extracted one by one.
    """
    rewritten = F.regexp_replace(line, LOG_LINE + "(?s:.*)$", REWRITE)
    matched = rewritten.startswith(SEP) & ~line.startswith(SEP)
    parts = F.split(F.substr(rewritten, F.lit(2)), SEP, -1)
    slow = F.array(*[F.regexp_extract(line, LOG_LINE, i) for i in range(1, 9)])
    return F.when(matched, F.when(F.size(parts) == 8, parts).otherwise(slow))


def classify_log_lines(lines: DataFrame, line_col: str = "line", apply_offset: bool = False) -> DataFrame:
    """Every input row with the nine parsed columns and a ``reject_reason``.

    ``reject_reason`` is null for accepted lines.
    """
    line = F.col(line_col)
    # The groups feed a dozen expressions and the reject filter.  Producing
    # them through a generator makes Spark evaluate the regex once per line
    # instead of inlining it into every use.
    staged = lines.select("*", F.explode(F.array(_fields(line))).alias("_g"))

    def grp(i: int):
        return F.get(F.col("_g"), i - 1)

    request = F.split(grp(4), " ", -1)
    ts = F.try_to_timestamp(grp(2), F.lit(LOG_TIME_FORMAT))
    if apply_offset:
        offset = grp(3)
        minutes = (
            F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 4, 2).cast("int")
        ) * F.when(F.substring(offset, 1, 1) == "-", -1).otherwise(1)
        ts = ts - F.make_dt_interval(F.lit(0), F.lit(0), minutes)
    parsed = staged.select(
        "*",
        grp(1).alias("ip"),
        ts.alias("timestamp"),
        F.when(F.size(request) == 3, request).alias("_request"),
        grp(5).try_cast("int").alias("status"),
        grp(6).try_cast("bigint").alias("bytes"),
        grp(7).alias("referer"),
        grp(8).alias("user_agent"),
    )
    reason = (
        F.when(F.trim(line) == "", F.lit("empty_line"))
        .when(F.col("_g").isNull(), F.lit("no_grammar_match"))
        .when(F.col("_request").isNull(), F.lit("request_not_three_parts"))
        .when(F.col("timestamp").isNull(), F.lit("invalid_time"))
        .when(F.col("status").isNull() | F.col("bytes").isNull(), F.lit("number_out_of_range"))
    )
    return parsed.select(
        *[c for c in lines.columns],
        "ip",
        "timestamp",
        F.get("_request", 0).alias("method"),
        F.get("_request", 1).alias("path"),
        F.get("_request", 2).alias("protocol"),
        "status",
        "bytes",
        "referer",
        "user_agent",
        reason.alias("reject_reason"),
    )


def parse_access_log(lines: DataFrame, apply_offset: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(logs, rejects)`` from access-log rows holding a ``line`` column.

    ``logs`` has the nine typed columns; ``rejects`` keeps the input columns
    plus ``reason``.
    """
    classified = classify_log_lines(lines, apply_offset=apply_offset)
    logs = classified.filter(F.col("reject_reason").isNull()).select(*LOG_COLUMNS)
    rejects = classified.filter(F.col("reject_reason").isNotNull()).select(
        *lines.columns, F.col("reject_reason").alias("reason")
    )
    return logs, rejects
