"""Decode and type ad-click messages.

Messages carry UTF-8 JSON objects with seven text fields.  Values that are
null, empty or not a JSON object decode to a row of nulls, which is kept so
that message counts reconcile with the topic.  Typing parses the event time,
turns the cost into money and derives the hour and cost band.
"""

from __future__ import annotations

import io
import tarfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import cost_band, iso_instant_or_date, money
from vitrine.functions.json import whole_json

CLICK_FIELDS = ["click_id", "ad_id", "user_id", "timestamp", "page_url", "campaign_id", "cost_per_click"]
CLICK_SCHEMA = ", ".join(f"{c}: string" for c in CLICK_FIELDS)


def decode_click_json(text: Column) -> Column:
    """JSON text to a struct of the seven click fields (null unless all of it is one object)."""
    return whole_json(text, CLICK_SCHEMA)


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per message: the ``keep`` columns plus the seven decoded fields."""
    keep = keep if keep is not None else ["partition", "offset", "broker_time"]
    click = decode_click_json(F.col("value").cast("string")).alias("c")
    return messages.select(*keep, click).select(
        *keep, *[F.col(f"c.{f}").alias(f) for f in CLICK_FIELDS]
    )


def type_clicks(decoded: DataFrame) -> DataFrame:
    """Adds ``event_time``, ``cost``, ``cost_category`` and ``hour_of_day``."""
    event_time = iso_instant_or_date(F.col("timestamp"))
    cost = money(F.col("cost_per_click"))
    return decoded.withColumn("event_time", event_time).withColumn("cost", cost).withColumn(
        "cost_category", cost_band(F.col("cost"))
    ).withColumn("hour_of_day", F.hour("event_time"))


TYPED_COLUMNS = [
    "partition",
    "offset",
    "broker_time",
    "click_id",
    "ad_id",
    "user_id",
    "campaign_id",
    "event_time",
    "cost",
    "cost_category",
    "hour_of_day",
]


def typed_clicks(messages: DataFrame) -> DataFrame:
    """Decoded and typed clicks, keyed by ``(partition, offset)``."""
    return type_clicks(decode_messages(messages)).select(*TYPED_COLUMNS)


def packed_files(spark, path: str) -> DataFrame:
    """The files inside the tar archives under ``path``, plain or compressed: ``value`` and ``file_path``.

    Listing and opening millions of small files takes longer than reading them,
    so feeds of that size come packed.  One task reads an archive at a time,
    which must fit its memory.
    """

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                with tarfile.open(fileobj=io.BytesIO(content.as_py())) as members:
                    files = [(f"{archive}/{m.name}", members.extractfile(m).read()) for m in members if m.isfile()]
                names, values = zip(*files) if files else ((), ())
                yield pa.record_batch([pa.array(values, pa.binary()), pa.array(names, pa.string())], ["value", "file_path"])

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(unpack, "value binary, file_path string").withColumn("value", F.col("value").cast("string"))


def classify_click_files(spark, path: str, packed: bool = False) -> tuple[DataFrame, list[str]]:
    """Every click file read whole, with its seven fields and a ``reason`` (null for JSON objects).

    Returns the rows and the partition columns found in the folder layout.
    """
    if packed:
        files = packed_files(spark, path)
    else:
        files = spark.read.text(path, wholetext=True).withColumn("file_path", F.col("_metadata.file_path"))
    extra = [c for c in files.columns if c not in ("value", "file_path")]
    click = decode_click_json(F.col("value")).alias("c")
    parsed = files.select(*extra, "file_path", click)
    classified = parsed.select(
        *extra,
        "file_path",
        *[F.col(f"c.{f}").alias(f) for f in CLICK_FIELDS],
        F.when(F.col("c").isNull(), F.lit("not_a_json_object")).alias("reason"),
    )
    return classified, extra


def read_click_files(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Bulk-load click files, each holding one JSON object (single- or multi-line).

    Every file is read whole into one row, so a pretty-printed object is
    parsed as a unit; files are spread over tasks like any other input.
    Partition columns found in the folder layout are kept.  Returns
    ``(clicks, rejects)`` where rejects name files whose content is not a
    JSON object.
    """
    classified, extra = classify_click_files(spark, path)
    clicks = classified.filter(F.col("reason").isNull()).select(*extra, "file_path", *CLICK_FIELDS)
    rejects = classified.filter(F.col("reason").isNotNull()).select(*extra, "file_path", "reason")
    return clicks, rejects


def land_click_files(spark, path: str, out_dir: str, packed: bool = False) -> DataFrame:
    """Load click files and quarantine the others by name, reading the files once.

    With ``packed`` the files lie in tar archives under ``path``.

    Clicks land in ``<out_dir>/outcome=accepted`` and files whose content is
    not a JSON object in ``<out_dir>/outcome=rejected`` with a reason.
    Returns the landed clicks.
    """
    from vitrine import sinks

    classified, extra = classify_click_files(spark, path, packed)
    table = [*extra, "file_path", *CLICK_FIELDS]
    sinks.land_classified(classified, out_dir, "reason", table, [*extra, "file_path", "reason"])
    return sinks.read_landed(spark, out_dir, sinks.ACCEPTED, table)
