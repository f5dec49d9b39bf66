"""Transaction operators: enrichment, filters, deduplication, metrics and serving views.

Inputs use the raw transaction columns ``transaction_id, customer_id,
amount, transaction_date, product_id``.  Skewed customers (a guest-checkout
account can own a large share of rows) are handled by aggregating before any
join and leaving the join to adaptive execution, which splits hot partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import amount_band, flag_above, rounded_ratio, time_parts, utc_json_time
from vitrine.operators.dedup import keep_greatest
from vitrine.operators.joins import left_join_spread
from vitrine.operators.ordering import page, with_position

RAW_COLUMNS = ["transaction_id", "customer_id", "amount", "transaction_date", "product_id"]

# The high-value threshold differs by layer: the silver batch flags amounts
# over 100, while the specified gold table and the serving API use 1000.
SILVER_HIGH_VALUE = 100
SERVING_HIGH_VALUE = 1000


def _stamp(as_of) -> Column:
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def _given(value) -> bool:
    return value is not None and value != ""


def midnight(day) -> Column:
    """Midnight UTC of a date given as a ``date`` or 'yyyy-MM-dd' text."""
    return F.to_timestamp(F.lit(str(day)))


def silver_transactions(transactions: DataFrame, as_of=None) -> DataFrame:
    """Adds ``is_high_value`` (over 100), ``amount_category`` and ``processing_date``."""
    return transactions.select(
        *RAW_COLUMNS,
        flag_above("amount", SILVER_HIGH_VALUE).alias("is_high_value"),
        amount_band("amount").alias("amount_category"),
        _stamp(as_of).alias("processing_date"),
    )


def filter_transactions(
    transactions: DataFrame,
    start_date=None,
    end_date=None,
    customer_id=None,
    min_amount=None,
    whole_end_day: bool = False,
) -> DataFrame:
    """Rows matching every given filter; empty-string parameters count as absent.

    ``end_date`` is compared as that day's midnight, so of the end day only
    midnight itself passes, as the serving list always behaved; with
    ``whole_end_day`` every time of the end day passes.
    """
    cond = F.lit(True)
    if _given(start_date):
        cond = cond & (F.col("transaction_date") >= midnight(start_date))
    if _given(end_date) and whole_end_day:
        next_day = _dt.date.fromisoformat(str(end_date)[:10]) + _dt.timedelta(days=1)
        cond = cond & (F.col("transaction_date") < midnight(next_day))
    elif _given(end_date):
        cond = cond & (F.col("transaction_date") <= midnight(end_date))
    if _given(customer_id):
        key_type = transactions.schema["customer_id"].dataType.simpleString()
        cond = cond & (F.col("customer_id") == F.lit(str(customer_id)).try_cast(key_type))
    if _given(min_amount):
        cond = cond & (F.col("amount") >= F.lit(str(min_amount)).try_cast("decimal(20,2)"))
    # A null comparison drops the row like false; leaving the predicate bare
    # lets it reach the Parquet scan as a pushed filter.
    return transactions.filter(cond)


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value``; a missing value gives no rows."""
    key_type = df.schema[key].dataType.simpleString()
    return df.filter(F.col(key) == F.lit(value).cast(key_type))


PERIODS = ("today", "past_7_days", "this_month", "this_year")


def period_bounds(as_of, period: str) -> tuple[Column, Column]:
    """Half-open ``[start, end)`` of a relative period around ``as_of`` (UTC midnights)."""
    day = _dt.date.fromisoformat(str(as_of)[:10])
    key = period.strip().lower().replace(" ", "_")
    if key == "today":
        start, end = day, day + _dt.timedelta(days=1)
    elif key == "past_7_days":
        start, end = day - _dt.timedelta(days=7), day + _dt.timedelta(days=1)
    elif key == "this_month":
        start = day.replace(day=1)
        end = (start + _dt.timedelta(days=32)).replace(day=1)
    elif key == "this_year":
        start, end = day.replace(month=1, day=1), day.replace(year=day.year + 1, month=1, day=1)
    else:
        raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
    return midnight(start), midnight(end)


def transaction_facets(transactions: DataFrame, as_of, period: str, high_value: bool | None) -> DataFrame:
    """Rows in a relative date period with the given high-value flag (over 1000)."""
    start, end = period_bounds(as_of, period)
    flagged = transactions.select(
        "transaction_id",
        "customer_id",
        "amount",
        "transaction_date",
        flag_above("amount", SERVING_HIGH_VALUE).alias("is_high_value"),
    )
    cond = (F.col("transaction_date") >= start) & (F.col("transaction_date") < end)
    if high_value is not None:
        cond = cond & (F.col("is_high_value") == F.lit(bool(high_value)))
    return flagged.filter(cond)


def search_ids(df: DataFrame, search: str, fields=("transaction_id", "customer_id")) -> DataFrame:
    """Rows where every whitespace-separated term is a case-insensitive substring of some field."""
    cond = F.lit(True)
    for term in (search or "").split():
        hit = F.lit(False)
        for f in fields:
            hit = hit | F.coalesce(F.lower(F.col(f).cast("string")).contains(F.lit(term.lower())), F.lit(False))
        cond = cond & hit
    return df.filter(cond)


CRITICAL_COLUMNS = ("transaction_id", "customer_id", "amount", "transaction_date")


def drop_null_critical(df: DataFrame, columns=CRITICAL_COLUMNS) -> DataFrame:
    """Rows with every critical column present."""
    return df.dropna(how="any", subset=list(columns))


def dedup_transactions(transactions: DataFrame) -> DataFrame:
    """One row per transaction_id: latest date, then larger amount, customer, product."""
    return keep_greatest(
        transactions.select(*RAW_COLUMNS),
        "transaction_id",
        ["transaction_date", "amount", "customer_id", "product_id"],
    )


def customer_metrics(transactions: DataFrame) -> DataFrame:
    """Per customer: ``total_spent``, ``transaction_count``, ``avg_transaction_value`` (half up)."""
    return (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("amount").cast("decimal(20,2)").alias("total_spent"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("_s"),
            F.count("amount").alias("_n"),
        )
        .select(
            "customer_id",
            "total_spent",
            "transaction_count",
            rounded_ratio("_s", "_n", 2).cast("decimal(14,2)").alias("avg_transaction_value"),
        )
    )


def transactions_with_customer_metrics(deduped: DataFrame) -> DataFrame:
    """Each transaction with date parts, the flag at 1000 and its customer's totals.

    The per-customer totals are aggregated first and joined back, rather
    than computed with a window, and the join spreads a hot customer's rows,
    so these are never gathered in a single task.
    """
    metrics = customer_metrics(deduped)
    joined = left_join_spread(deduped, metrics, "customer_id")
    return joined.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        "amount",
        "transaction_date",
        *time_parts("transaction_date"),
        flag_above("amount", SERVING_HIGH_VALUE).alias("is_high_value"),
        "total_spent",
        "transaction_count",
        "avg_transaction_value",
    )


def transactions_with_customers(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Each transaction with its customer's name, e-mail and registration date."""
    dim = customers.select("customer_id", "name", "email", "registration_date").dropDuplicates(["customer_id"])
    return left_join_spread(transactions.select(*RAW_COLUMNS), dim, "customer_id").select(
        *RAW_COLUMNS, "name", "email", "registration_date"
    )


def serving_transactions(deduped: DataFrame) -> DataFrame:
    """The serving Transaction table: text ids, required fields present, flag at 1000."""
    return deduped.filter(
        F.col("customer_id").isNotNull() & F.col("amount").isNotNull() & F.col("transaction_date").isNotNull()
    ).select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        "amount",
        "transaction_date",
        flag_above("amount", SERVING_HIGH_VALUE).alias("is_high_value"),
    )


def newest_first() -> list[Column]:
    """Newest transaction first; ties by transaction id ascending."""
    return [F.col("transaction_date").desc_nulls_last(), F.col("transaction_id").asc_nulls_last()]


def list_newest(serving: DataFrame) -> DataFrame:
    """Every serving transaction with its 1-based place, newest first, ties by id."""
    return with_position(serving, newest_first())


def paginate(serving: DataFrame, page_number: int, page_size: int = 10) -> DataFrame:
    """One page of the newest-first list with the total row count."""
    return page(serving, newest_first(), page_number, page_size)


def transaction_summary(filtered: DataFrame) -> DataFrame:
    """One row: ``total_amount``, ``transaction_count``, ``avg_amount`` (half even); zeros when empty."""
    agg = filtered.agg(
        F.sum("amount").alias("s"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.count("amount").alias("n"),
    )
    avg = rounded_ratio("s", "n", 2, half_even=True)
    return agg.select(
        F.coalesce(F.col("s"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
        "transaction_count",
        F.coalesce(avg, F.lit(0)).cast("decimal(14,2)").alias("avg_amount"),
    )


def transactions_json(serving: DataFrame) -> DataFrame:
    """``transaction_id`` and its JSON record: decimals as text, UTC times ending in Z."""
    record = F.to_json(
        F.struct(
            F.col("transaction_id"),
            F.col("customer_id"),
            F.col("amount").cast("string").alias("amount"),
            utc_json_time("transaction_date").alias("transaction_date"),
            F.col("is_high_value"),
        )
    )
    return serving.select("transaction_id", record.alias("json"))


def export_json(records: DataFrame, path: str) -> None:
    """Write the ``json`` column as JSON-lines text files under ``path``."""
    records.select("json").write.mode("overwrite").text(path)
