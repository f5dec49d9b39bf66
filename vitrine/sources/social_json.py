"""Unnest social-media post files of the form ``{"posts": [...]}``.

Each file body is one JSON document.  Files that are not valid JSON, or
whose top-level object has no ``posts`` array, are rejected whole; elements
without a ``post_id``, or that are no object, are rejected one by one; every
other element becomes a typed row.  Parsing runs in the JVM (``from_json`` with
partial results), element by element, so one bad field nulls only that field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.json import whole_json

POST_FIELDS = (
    "post_id string, user_id string, content string, timestamp string, "
    "likes int, tags array<string>, platform string"
)
POST_COLUMNS = ["post_id", "user_id", "content", "timestamp", "likes", "tags", "platform"]


def classify_post_files(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Input rows plus ``doc`` (the parsed document) and ``file_reason``."""
    elements = whole_json(F.col(body_col), "posts: array<string>")
    posts = F.transform("doc.posts", lambda e: F.from_json(F.when(e.startswith("{"), e), POST_FIELDS))
    reason = F.when(F.col("doc").isNull(), F.lit("not_a_json_object")).when(
        F.col("doc.posts").isNull(), F.lit("no_posts_array")
    )
    return (
        files.withColumn("doc", elements)
        .withColumn("file_reason", reason)
        .withColumn("doc", F.struct(posts.alias("posts")))
    )


def parse_post_files(files: DataFrame, name_col: str = "file_name") -> tuple[DataFrame, DataFrame]:
    """``(posts, rejects)``.

    ``posts``: ``file_name`` and the seven post columns, one row per accepted
    element.  ``rejects``: ``file_name, post_id, reason``, one row per
    rejected file (``post_id`` null) or rejected element.
    """
    classified = classify_post_files(files)
    good_files = classified.filter(F.col("file_reason").isNull())
    elements = good_files.select(F.col(name_col).alias("file_name"), F.inline("doc.posts"))
    posts = elements.filter(F.col("post_id").isNotNull()).select("file_name", *POST_COLUMNS)
    bad_elements = elements.filter(F.col("post_id").isNull()).select(
        "file_name", F.col("post_id"), F.lit("missing_post_id").alias("reason")
    )
    bad_files = classified.filter(F.col("file_reason").isNotNull()).select(
        F.col(name_col).alias("file_name"),
        F.lit(None).cast("string").alias("post_id"),
        F.col("file_reason").alias("reason"),
    )
    return posts, bad_files.unionByName(bad_elements)


def classify_posts(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """One pass over the files: one row per post element, rejected element or rejected file.

    Columns: ``file_name``, the seven post columns and ``reason`` (null for
    accepted posts).  A valid file with an empty ``posts`` array gives no row.
    """
    classified = classify_post_files(files)
    exploded = classified.select(
        F.col(name_col).alias("file_name"), "file_reason", F.posexplode_outer("doc.posts").alias("_pos", "_post")
    )
    reason = (
        F.when(F.col("file_reason").isNotNull(), F.col("file_reason"))
        .when(F.col("_post.post_id").isNull(), F.lit("missing_post_id"))
    )
    kept = exploded.filter(F.col("file_reason").isNotNull() | F.col("_pos").isNotNull())
    return kept.select("file_name", *[F.col(f"_post.{c}").alias(c) for c in POST_COLUMNS], reason.alias("reason"))
