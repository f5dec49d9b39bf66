"""Data-quality checks for transactions: completeness, outliers, dates, duplicates,
formats, referential integrity, scores and daily trends.

Every check is one or two aggregations over the whole table.  Global
statistics (mean, standard deviation, row counts) are attached to rows as
scalar subqueries rather than cross joins, and dimension lookups are
semi-joins against distinct keys, so no check multiplies rows or gathers a
table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import iso_instant_or_date, money
from vitrine.operators.joins import left_join_spread
from vitrine.operators.transactions import RAW_COLUMNS, midnight

PLACEHOLDER_BEFORE = "2000-01-01"


def percent_half_up(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half up at ``scale`` places, in exact integer steps."""
    factor = 10 ** (scale + 2)
    units = F.call_function("div", part * F.lit(2 * factor) + whole, whole * 2)
    return (units.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})")


def missing_values(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Per column: ``missing_count`` and ``missing_percentage`` (half up, 0.00 when empty)."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    rows = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(columns)])
    )
    long = agg.select("_n", rows)
    pct = F.when(F.col("_n") > 0, percent_half_up(F.col("missing_count"), F.col("_n"))).otherwise(F.lit(0))
    return long.select("column_name", "missing_count", pct.cast("decimal(5,2)").alias("missing_percentage"))


def amount_stats(df: DataFrame, column: str = "amount") -> DataFrame:
    """One row: min, max, mean and sample standard deviation of the non-null values, as doubles."""
    v = F.col(column).cast("double")
    return df.agg(
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
        F.stddev_samp(v).alias("stddev_value"),
    )


def outliers(df: DataFrame, column: str = "amount", k: float = 3.0) -> DataFrame:
    """Rows more than ``k`` sample standard deviations from the mean, on both sides, with ``z_score``."""
    stats = amount_stats(df, column)
    mean = stats.select("mean_value").scalar()
    sd = stats.select("stddev_value").scalar()
    v = F.col(column).cast("double")
    flagged = df.withColumn("z_score", (v - mean) / sd)
    return flagged.filter(F.abs(v - mean) > F.lit(k) * sd)


def numeric_ranges(df: DataFrame, column: str = "amount") -> DataFrame:
    """Range statistics of one column with its outlier count."""
    count = outliers(df, column).agg(F.count(F.lit(1))).scalar()
    return amount_stats(df, column).select(
        F.lit(column).alias("column_name"),
        "min_value",
        "max_value",
        "mean_value",
        "stddev_value",
        count.cast("bigint").alias("outlier_count"),
    )


def date_consistency(df: DataFrame, as_of, column: str = "transaction_date") -> DataFrame:
    """Earliest and latest date, inclusive UTC day span and rows after ``as_of``."""
    ts = F.col(column)
    agg = df.agg(
        F.min(ts).alias("min_date"),
        F.max(ts).alias("max_date"),
        F.count_if(ts > F.lit(str(as_of)).cast("timestamp")).alias("future_dates"),
    )
    return agg.select(
        "min_date",
        "max_date",
        (F.datediff(F.to_date("max_date"), F.to_date("min_date")) + 1).cast("int").alias("date_range_days"),
        "future_dates",
    )


def duplicates(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows beyond the first per key value, and per whole row (nulls equal)."""
    by_key = df.groupBy(key).count().agg(F.sum(F.col("count") - 1)).scalar()
    by_row = df.groupBy(*df.columns).count().agg(F.sum(F.col("count") - 1)).scalar()
    return df.sparkSession.range(1).select(
        F.coalesce(by_key, F.lit(0)).cast("bigint").alias("duplicate_count"),
        F.coalesce(by_row, F.lit(0)).cast("bigint").alias("exact_duplicate_count"),
    )


# A usable e-mail: one '@', text before it, a dot inside the text after it,
# and no white space of any kind anywhere.
EMAIL_FORMAT = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def placeholder_date(column: str = "transaction_date") -> Column:
    """True for dates before 2000-01-01, which stand in for unknown dates."""
    return F.col(column) < midnight(PLACEHOLDER_BEFORE)


def _check(df: DataFrame, dataset: str, column: str, bad: Column) -> DataFrame:
    value = F.col(column)
    return df.agg(
        F.lit(dataset).alias("dataset"),
        F.lit(column).alias("column_name"),
        F.count(value).alias("checked"),
        F.count_if(value.isNotNull() & bad).alias("format_errors"),
    )


def format_errors(transactions: DataFrame, decoded_clicks: DataFrame, customers: DataFrame) -> DataFrame:
    """Per checked column: non-null values and those failing their declared format."""
    return (
        _check(transactions, "transactions", "transaction_date", placeholder_date())
        .unionByName(_check(decoded_clicks, "clicks", "timestamp", iso_instant_or_date("timestamp").isNull()))
        .unionByName(_check(decoded_clicks, "clicks", "cost_per_click", money("cost_per_click").isNull()))
        .unionByName(_check(customers, "shoppers", "email", ~F.col("email").rlike(EMAIL_FORMAT)))
    )


def _known(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def with_reference_flags(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``customer_known`` and ``product_known`` (false for null or unknown keys)."""
    out = left_join_spread(transactions, _known(customers, "customer_id", "customer_known"), "customer_id")
    out = left_join_spread(out, _known(products, "product_id", "product_known"), "product_id")
    return out.select(
        *transactions.columns,
        F.coalesce("customer_known", F.lit(False)).alias("customer_known"),
        F.coalesce("product_known", F.lit(False)).alias("product_known"),
    )


def validate_transactions(transactions: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Flags: plausible amount, date not after ``as_of``, existing customer, and all three."""
    known = _known(customers, "customer_id", "customer_valid")
    out = left_join_spread(transactions, known, "customer_id")
    amount_ok = F.coalesce((F.col("amount") > 0) & (F.col("amount") < 10000), F.lit(False))
    date_ok = F.coalesce(F.to_date("transaction_date") <= F.lit(str(as_of)[:10]).cast("date"), F.lit(False))
    cust_ok = F.coalesce(F.col("customer_valid"), F.lit(False))
    return out.select(
        *transactions.columns,
        amount_ok.alias("amount_valid"),
        date_ok.alias("date_valid"),
        cust_ok.alias("customer_valid"),
        (amount_ok & date_ok & cust_ok).alias("is_valid"),
    )


def clean_transactions(transactions: DataFrame, as_of) -> DataFrame:
    """Distinct rows with a positive amount, a customer and a date not after ``as_of``'s midnight."""
    cond = (
        (F.col("amount") > 0)
        & F.col("customer_id").isNotNull()
        & (F.col("transaction_date") <= midnight(str(as_of)[:10]))
    )
    return transactions.filter(cond).distinct()


FOREIGN_KEYS = (("customer_id", "customer_known"), ("product_id", "product_known"))


def referential_integrity(flagged: DataFrame) -> DataFrame:
    """Per foreign key: references, invalid references and integrity percentage."""
    agg = flagged.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(~F.col(flag)).alias(f"_bad_{fk}") for fk, flag in FOREIGN_KEYS],
    )
    rows = F.inline(
        F.array(
            *[F.struct(F.lit(fk).alias("foreign_key"), F.col(f"_bad_{fk}").alias("invalid_references")) for fk, _ in FOREIGN_KEYS]
        )
    )
    long = agg.select("_n", rows)
    pct = F.when(
        F.col("_n") > 0, percent_half_up(F.col("_n") - F.col("invalid_references"), F.col("_n"))
    ).otherwise(F.lit(100))
    return long.select(
        "foreign_key",
        F.col("_n").alias("total_references"),
        "invalid_references",
        pct.cast("decimal(5,2)").alias("integrity_percentage"),
    )


def orphan_references(flagged: DataFrame) -> DataFrame:
    """One row per transaction and foreign key whose value is null or unknown."""
    parts = [
        flagged.filter(~F.col(flag)).select(F.lit(fk).alias("foreign_key"), *RAW_COLUMNS) for fk, flag in FOREIGN_KEYS
    ]
    return parts[0].unionByName(parts[1])


def null_cells(columns: Sequence[str] = RAW_COLUMNS) -> Column:
    """Number of null cells in a row over ``columns``."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total


def issue_summary(transactions: DataFrame, as_of) -> DataFrame:
    """Rows, period covered and issue counts by category with severity."""
    outlier_count = outliers(transactions).agg(F.count(F.lit(1))).scalar()
    dup_count = duplicates(transactions).select("duplicate_count").scalar()
    agg = transactions.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.sum(null_cells()), F.lit(0)).alias("_missing"),
        F.count_if(placeholder_date()).alias("_format"),
        F.to_date(F.min("transaction_date")).alias("period_start"),
        F.to_date(F.max("transaction_date")).alias("period_end"),
    )
    categories = F.inline(
        F.array(
            F.struct(F.lit("missing_values").alias("category"), F.col("_missing").cast("bigint").alias("issue_count"), F.lit("medium").alias("severity")),
            F.struct(F.lit("anomalies").alias("category"), outlier_count.cast("bigint").alias("issue_count"), F.lit("high").alias("severity")),
            F.struct(F.lit("format_errors").alias("category"), F.col("_format").cast("bigint").alias("issue_count"), F.lit("low").alias("severity")),
            F.struct(F.lit("duplicates").alias("category"), dup_count.cast("bigint").alias("issue_count"), F.lit("high").alias("severity")),
        )
    )
    return agg.select(categories, "total_records", "period_start", "period_end").select(
        "category", "issue_count", "severity", "total_records", "period_start", "period_end"
    )


KPI_NAMES = ("completeness", "accuracy", "consistency", "validity")


def _score_tenths(issues: Column, n: Column) -> Column:
    """100 * (1 - issues / n) floored at 0, in tenths, rounded half up; 1000 when n is 0."""
    good = F.greatest(n - issues, F.lit(0))
    return F.when(n > 0, F.call_function("div", good * 2000 + n, n * 2)).otherwise(F.lit(1000))


def _overall_tenths(issue_cols: Sequence[Column], n: Column) -> Column:
    good = F.lit(0)
    for c in issue_cols:
        good = good + F.greatest(n - c, F.lit(0))
    return F.when(n > 0, F.call_function("div", good * 2000 + n * 4, n * 8)).otherwise(F.lit(1000))


def _tenths_to_decimal(tenths: Column) -> Column:
    return (tenths.cast("decimal(38,0)") / 10).cast("decimal(4,1)")


def issue_counts(flagged: DataFrame, outlier_flag: Column) -> list[Column]:
    """Aggregates behind the four scores: missing cells, outliers, worst foreign key, format errors."""
    return [
        F.coalesce(F.sum(null_cells()), F.lit(0)).cast("bigint").alias("missing"),
        F.count_if(outlier_flag).alias("anomalies"),
        F.greatest(F.count_if(~F.col("customer_known")), F.count_if(~F.col("product_known"))).alias("inconsistent"),
        F.count_if(F.coalesce(placeholder_date(), F.lit(False))).alias("invalid"),
        F.count(F.lit(1)).alias("n"),
    ]


def _outlier_flag(transactions: DataFrame, column: str = "amount", k: float = 3.0) -> Column:
    stats = amount_stats(transactions, column)
    mean = stats.select("mean_value").scalar()
    sd = stats.select("stddev_value").scalar()
    v = F.col(column).cast("double")
    return F.coalesce(F.abs(v - mean) > F.lit(k) * sd, F.lit(False))


def quality_kpis(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The four quality scores and their mean, each rounded half up to one decimal."""
    return kpis_of_flagged(with_reference_flags(transactions, customers, products), transactions)


def kpis_of_flagged(flagged: DataFrame, transactions: DataFrame) -> DataFrame:
    """``quality_kpis`` of ``transactions``, whose rows ``flagged`` has with their reference flags."""
    counts = flagged.agg(*issue_counts(flagged, _outlier_flag(transactions)))
    n = F.col("n")
    issue_cols = [F.col("missing"), F.col("anomalies"), F.col("inconsistent"), F.col("invalid")]
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias("kpi"), _tenths_to_decimal(_score_tenths(c, n)).alias("value"))
                for name, c in zip(KPI_NAMES, issue_cols)
            ],
            F.struct(F.lit("overall").alias("kpi"), _tenths_to_decimal(_overall_tenths(issue_cols, n)).alias("value")),
        )
    )
    return counts.select(rows)


def quality_trend(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per UTC day: anomaly count and the up, down or flat direction of each score.

    Outliers are judged against the whole table's mean and deviation.  The
    day-over-day comparison runs on the daily result, one row per day.
    """
    return trend_of_flagged(with_reference_flags(transactions, customers, products), transactions)


def trend_of_flagged(flagged: DataFrame, transactions: DataFrame) -> DataFrame:
    """``quality_trend`` of ``transactions``, whose rows ``flagged`` has with their reference flags."""
    dated = flagged.filter(F.col("transaction_date").isNotNull())
    daily = dated.groupBy(F.to_date("transaction_date").alias("day")).agg(
        *issue_counts(dated, _outlier_flag(transactions))
    )
    n = F.col("n")
    scored = daily.select(
        "day",
        F.col("anomalies").alias("anomaly_count"),
        *[
            _score_tenths(F.col(c), n).alias(name)
            for name, c in zip(KPI_NAMES, ["missing", "anomalies", "inconsistent", "invalid"])
        ],
    )
    by_day = Window.orderBy("day")

    def trend(name: str) -> Column:
        prev = F.lag(name).over(by_day)
        return (
            F.when(prev.isNull(), F.lit("flat"))
            .when(F.col(name) > prev, F.lit("up"))
            .when(F.col(name) < prev, F.lit("down"))
            .otherwise(F.lit("flat"))
            .alias(f"{name}_trend")
        )

    return scored.select("day", "anomaly_count", *[trend(k) for k in KPI_NAMES])
