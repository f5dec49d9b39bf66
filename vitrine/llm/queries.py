"""Ready-to-run corpus jobs: each takes a session and the folder of input tables."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.common import cut_lineage, fresh_dir, read_table
from vitrine.llm import bpe, decontaminate, fingerprints, html_text, language, toxicity, training_order, url_rules
from vitrine.llm.ngram_join import near_duplicates
from vitrine.llm.part_codes import encode_vectors
from vitrine.llm.shards import split_by_bytes


#: Documents with this score or more count as toxic.
TOXIC_SCORE = 0.7


def held_out(folds: int, fold: int) -> Column:
    """Is the CRC-32 of a document's identifier, as text, ``fold`` modulo ``folds``?  Models don't learn from these."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity with a classifier learnt from two thirds of the labelled documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tested = held_out(3, 1)
    scored = toxicity.score(docs, read_table(spark, root, "labels").select("doc_id", "toxic"), ~tested)
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select(
        "doc_id", tested.alias("held_out"), "score", predicted.alias("predicted"), "evidence"
    )


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents and write their sequences in a keyed random order, as shards of fixed stride."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_dir(spark, "training-shards")
    training_order.write_shards(read_table(spark, root, "documents"), tokenizer, end_token=50256, key=2024, folder=folder)
    return training_order.read_shards(spark, folder)


def compared_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document, its copy with another last quarter, and compare it with that and the next one."""

    def compare(texts: list[str], following: list[str]) -> list[pa.Array]:
        changed = list(map(fingerprints.edited, texts, following))
        own, other, after = map(fingerprints.fingerprints, (texts, changed, following))
        written = lambda found: pa.array([x.astype(">u4").tobytes().hex() for x in found])
        return [
            pa.array(map(len, texts), pa.int64()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in changed]),
            written(own), written(other),
            pa.array(map(fingerprints.likeness, own, other), pa.float64()),
            pa.array(map(fingerprints.likeness, own, after), pa.float64()),
        ]

    return fingerprints.with_neighbour(
        read_table(spark, root, "documents"), compare,
        "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
        "near_next double",
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


#: Rules as (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read_table(spark, root, "pages"), rules)


def byte_pair_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary in ``TOKENIZER_DIR``, decode it, and digest both."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.decode_ids(bpe.encode_texts(docs, tokenizer).drop("text"), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """List the documents that hold a benchmark item, also with other numbers, names or units."""
    return decontaminate.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with models learnt from three quarters of the labelled documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    tested = held_out(4, 2)
    return language.identify(docs, ~tested).select(
        "doc_id", tested.alias("held_out"), "lang_pred", "score", "languages"
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 85 % of their four-word shingles, directly or through others."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=4, percent=85)


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Compress every embedding to eight bytes and add up the errors of each label."""
    coded, books = encode_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    coded = cut_lineage(coded)
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


#: Shards of the document table.
SHARDS = 40


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Cut the documents into ``SHARDS`` shards of nearly equal size in bytes."""
    return split_by_bytes(read_table(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
