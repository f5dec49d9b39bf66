"""Governance jobs: access monitoring and compliance, incident metrics, retention,
erasure and export of data subjects, personal-data detection and column encryption.

Hot accounts (a service account may own a large share of the access log)
only ever meet aggregations, combined map-side, or joins against small
distinct-key tables that adaptive execution either broadcasts after
measuring them or splits when skewed.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import left_join_spread

# Retention period per zone, in months (days for the short raw periods).
RETENTION = {
    "raw": ("days", 90),
    "bronze": ("days", 90),
    "silver": ("months", 12),
    "gold": ("months", 36),
    "archive": ("months", 84),
    "access_logs": ("months", 12),
}


def access_monitoring(audit: DataFrame) -> DataFrame:
    """Per user, action and zone as stored: access count and latest access."""
    return audit.groupBy("user_id", "action_type", "data_zone").agg(
        F.count(F.lit(1)).alias("access_count"), F.max("accessed_at").alias("last_access")
    )


def _norm(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def access_compliance(audit: DataFrame, members: DataFrame, grants: DataFrame) -> DataFrame:
    """Per zone: accesses, those the group permission matrix allows, and the allowed share.

    Accesses are counted per user, zone and action before they meet the
    matrix, so a busy account is one row of each kind there.
    """
    allowed = (
        members.select("user_id", "group_name")
        .join(grants.select("group_name", _norm("data_zone").alias("zone"), _norm("action_type").alias("action")), "group_name")
        .select(
            F.col("user_id").alias("_user"), F.col("zone").alias("_zone"), F.col("action").alias("_action")
        )
        .distinct()
        .withColumn("_allowed", F.lit(True))
    )
    rows = audit.groupBy("user_id", _norm("data_zone").alias("zone"), _norm("action_type").alias("action")).agg(
        F.count(F.lit(1)).alias("n")
    )
    matched = rows.join(
        allowed,
        (F.col("user_id") == F.col("_user")) & (F.col("zone") == F.col("_zone")) & (F.col("action") == F.col("_action")),
        "left",
    )
    agg = matched.groupBy(F.col("zone").alias("data_zone")).agg(
        F.sum("n").alias("total_accesses"),
        F.coalesce(F.sum(F.when(F.col("_allowed"), F.col("n"))), F.lit(0)).alias("allowed_accesses"),
    )
    return agg.select(
        "data_zone",
        "total_accesses",
        "allowed_accesses",
        (F.lit(100.0) * F.col("allowed_accesses") / F.col("total_accesses")).alias("compliance_rate"),
    )


MICROS_PER_HOUR = 3_600_000_000.0


def _hours(later: str, earlier: str) -> Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(MICROS_PER_HOUR)


def security_metrics(incidents: DataFrame) -> DataFrame:
    """Per incident month: count, mean resolution and detection hours, and P1 count."""
    return incidents.groupBy(F.date_trunc("month", "incident_date").alias("month")).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.avg(_hours("resolution_time", "detection_time")).alias("avg_resolution_time_hours"),
        F.avg(_hours("detection_time", "incident_date")).alias("avg_detection_time_hours"),
        F.count_if(F.col("severity") == "P1").alias("p1_incidents"),
    )


def denied_accesses(audit: DataFrame) -> DataFrame:
    """Per user, zone and action, whatever their case and spacing: denied accesses and the latest one."""
    return (
        audit.where(_norm("status") == "denied")
        .groupBy("user_id", _norm("data_zone").alias("data_zone"), _norm("action_type").alias("action_type"))
        .agg(F.count(F.lit(1)).alias("denied_count"), F.max("accessed_at").alias("last_denied"))
    )


def open_incidents(incidents: DataFrame, as_of) -> DataFrame:
    """Incidents that began by ``as_of`` (UTC) and were not resolved by then, with their age in hours."""
    then = F.to_timestamp(F.lit(str(as_of)))
    still = F.col("resolution_time").isNull() | (F.col("resolution_time") > then)
    return incidents.where((F.col("incident_date") <= then) & still).select(
        "incident_id", "incident_date", "severity", "category",
        ((F.unix_micros(then) - F.unix_micros("incident_date")) / F.lit(MICROS_PER_HOUR)).alias("age_hours"),
    )


def retention_cutoff(zone: str, as_of) -> _dt.datetime:
    """The instant before which rows of ``zone`` have expired, as of ``as_of``."""
    unit, amount = RETENTION[zone]
    start = _dt.datetime.fromisoformat(str(as_of))
    if unit == "days":
        return start - _dt.timedelta(days=amount)
    months = start.year * 12 + (start.month - 1) - amount
    year, month0 = divmod(months, 12)
    day = min(start.day, calendar.monthrange(year, month0 + 1)[1])
    return start.replace(year=year, month=month0 + 1, day=day)


def apply_retention(df: DataFrame, ts_column: str, zone: str, as_of) -> DataFrame:
    """Every row with ``expired``: true when older than the zone's retention period."""
    cutoff = F.lit(retention_cutoff(zone, as_of).isoformat(sep=" ")).cast("timestamp")
    return df.withColumn("expired", F.col(ts_column) < cutoff)


def requests_of(requests: DataFrame, kind: str) -> DataFrame:
    """Requests of one type (trimmed, case-insensitive)."""
    return requests.filter(_norm("request_type") == kind)


def subjects(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """``(request_id, customer_id)`` for every customer a request names, by id or by e-mail."""
    by_id = requests.filter(F.col("customer_id").isNotNull()).select("request_id", "customer_id")
    by_email = (
        requests.filter(F.col("email").isNotNull())
        .select("request_id", _norm("email").alias("_email"))
        .join(
            customers.filter(F.col("email").isNotNull()).select("customer_id", _norm("email").alias("_email")),
            "_email",
        )
        .select("request_id", "customer_id")
    )
    return by_id.unionByName(by_email).distinct()


def erase_subjects(requests: DataFrame, customers: DataFrame, transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(customers, transactions)`` without the customers who asked for erasure.

    The transactions of one customer, and those without any, are spread over several tasks.
    """
    erased = subjects(requests_of(requests, "erasure"), customers).select("customer_id").distinct()
    marked = left_join_spread(transactions, erased.withColumn("_erased", F.lit(True)), "customer_id")
    return (
        customers.join(erased, "customer_id", "left_anti").select(*customers.columns),
        marked.where(F.col("_erased").isNull()).select(*transactions.columns),
    )


def export_subject_data(
    requests: DataFrame, customers: DataFrame, transactions: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per export request: its customers' rows and transactions, and record counts.

    Returns ``(counts, customer_rows, transaction_rows)``; the row tables
    carry ``request_id`` so they can be written per request.
    """
    exports = requests_of(requests, "export")
    subj = subjects(exports, customers)
    customer_rows = subj.join(customers.distinct(), "customer_id").select("request_id", *customers.columns)
    transaction_rows = subj.join(transactions, "customer_id").select("request_id", *transactions.columns)
    datasets = F.explode(F.array(F.lit("shoppers"), F.lit("purchases"))).alias("dataset")
    counts = (
        customer_rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("n")).withColumn("dataset", F.lit("shoppers"))
    ).unionByName(
        transaction_rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("n")).withColumn("dataset", F.lit("purchases"))
    )
    result = (
        exports.select("request_id", datasets)
        .join(counts, ["request_id", "dataset"], "left")
        .select("request_id", "dataset", F.coalesce("n", F.lit(0)).cast("bigint").alias("record_count"))
    )
    return result, customer_rows, transaction_rows


# Personal-data patterns.  E-mail: letters, digits or ._%+- before '@', then a
# domain ending in a dot and two or more letters.  The match may only start
# where a run of local-part characters starts, which finds the same addresses
# but keeps the scan linear on long words.  IPv4: four numbers of 0 to 255
# separated by dots, not touching another digit or dot.
EMAIL_PATTERN = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
IPV4_PATTERN = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?![0-9.])"


# What is masked: addresses whose local part has letters of any script, and
# IPv4 addresses that no digit or further number touches.  An address may follow
# another one directly.
MASKED_EMAIL = r"(?:\G|(?<![\p{L}0-9._%+-]))[\p{L}0-9._%+-]++@[A-Za-z0-9.-]*\.[A-Za-z]{2,}"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
MASKED_IPV4 = rf"(?<![0-9])(?<![0-9]\.){OCTET}(?:\.{OCTET}){{3}}(?![0-9])(?!\.[0-9])"


def mask_personal_data(df: DataFrame, column: str) -> DataFrame:
    """``df`` with every e-mail address in ``column`` replaced by ``[email]``, then every IPv4 address by ``[ip]``.

    All other text stays as it is, and masking again changes nothing.
    """
    masked = F.regexp_replace(F.regexp_replace(column, MASKED_EMAIL, "[email]"), MASKED_IPV4, "[ip]")
    return df.withColumn(column, masked)


def detect_personal_data(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Per column: values scanned and values holding an e-mail or IPv4 address."""
    agg = df.agg(
        *[
            F.struct(
                F.lit(f"{table}.{c}").alias("column"),
                F.count(c).alias("scanned"),
                F.count_if(F.col(c).rlike(EMAIL_PATTERN)).alias("with_email"),
                F.count_if(F.col(c).rlike(IPV4_PATTERN)).alias("with_ipv4"),
            ).alias(f"_{i}")
            for i, c in enumerate(columns)
        ]
    )
    return agg.select(F.inline(F.array(*[F.col(f"_{i}") for i in range(len(columns))])))


def encrypt_column(df: DataFrame, column: str, key: str | bytes, out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) ``column`` encrypted with AES-256-GCM under ``key``."""
    key_bytes = key.encode("ascii") if isinstance(key, str) else key
    if len(key_bytes) != 32:
        raise ValueError("AES-256 needs a 32-byte key")
    enc = F.aes_encrypt(F.col(column).cast("binary"), F.lit(key_bytes), F.lit("GCM"))
    return df.withColumn(out or column, enc)


def decrypt_column(df: DataFrame, column: str, key: str | bytes, out: str | None = None) -> DataFrame:
    """Decrypt an AES-256-GCM column back to UTF-8 text."""
    key_bytes = key.encode("ascii") if isinstance(key, str) else key
    dec = F.aes_decrypt(F.col(column), F.lit(key_bytes), F.lit("GCM")).cast("string")
    return df.withColumn(out or column, dec)


def rekey_column(df: DataFrame, column: str, old_key: str | bytes, new_key: str | bytes) -> DataFrame:
    """Decrypt under ``old_key`` and encrypt again under ``new_key``, in one pass."""
    old = old_key.encode("ascii") if isinstance(old_key, str) else old_key
    new = new_key.encode("ascii") if isinstance(new_key, str) else new_key
    plain = F.aes_decrypt(F.col(column), F.lit(old), F.lit("GCM"))
    return df.withColumn(column, F.aes_encrypt(plain, F.lit(new), F.lit("GCM")))
