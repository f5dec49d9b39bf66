"""Prepare a training corpus: filter, deduplicate, decontaminate and encode documents.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it
keeps, with the columns of ``docs``; the last one returns their token ids.
``run`` writes every stage's result as Parquet and hands it on.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.common import cut_lineage, fresh_dir, read_table
from vitrine.llm import bpe, decontaminate, language, ngram_join, toxicity
from vitrine.llm.queries import TOXIC_SCORE, held_out


def _where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The rows of ``docs`` whose judged copy meets ``condition``; no column of theirs is touched."""
    plain = docs.toDF(*[c if c in ("doc_id", "text", "lang") else f"_{i}" for i, c in enumerate(docs.columns)])
    return judge(plain).where(condition).select(*plain.columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches ``TOXIC_SCORE``."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    return _where(docs, lambda d: toxicity.score(d, labels, ~held_out(3, 1)), F.col("score") < TOXIC_SCORE)


def drop_undetermined_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: no letters, or so many languages that none has a third of the text."""
    known = ~held_out(4, 2)
    return _where(docs, lambda d: language.identify(d, known), F.col("score") >= 1 / 3)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, a key for each row, written so that it stays the same."""
    folder = fresh_dir(spark, "numbered-documents")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of five-word shingles, the one with the smallest identifier.

    Identifiers may be null or repeated, so rows are told apart by a key that is
    written with them.
    """
    rows = _numbered(spark, docs)
    groups = ngram_join.near_duplicates(
        rows.select(F.col("__row").alias("doc_id"), "text"), shingle_words=5, percent=80
    )
    others = groups.where("component_id != doc_id").select(F.col("doc_id").alias("__row"), "component_id")
    roots = others.select(F.col("component_id").alias("__row"), "component_id").distinct()
    members = cut_lineage(others.unionByName(roots))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "__row")
    kept = (
        rows.select("__row", order.alias("order")).join(members, "__row")
        .groupBy("component_id").agg(F.min("order").alias("first")).select("first.__row")
    )
    dropped = members.select("__row").join(kept, "__row", "left_anti")
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers, names or units.

    Identifiers may be null or repeated, so rows are told apart by a key.
    """
    rows = _numbered(spark, docs)
    texts = rows.select(F.col("__row").alias("doc_id"), "text")
    found = decontaminate.contaminated(texts, read_table(spark, sf_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("__row")).distinct(), "__row", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs.select("doc_id", "text", "lang", "source"), tokenizer).select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
