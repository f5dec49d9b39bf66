"""Social post operators: enrichment, deduplication, keyword sentiment and the gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import iso_instant, sentiment_score, time_parts
from vitrine.operators.dedup import keep_greatest
from vitrine.sources.social_json import POST_COLUMNS

# Default keyword lists for the sentiment score.
POSITIVE_WORDS = ("great", "love", "excellent", "happy", "perfect", "amazing", "good")
NEGATIVE_WORDS = ("awful", "bad", "broken", "late", "terrible", "hate", "poor")


def silver_posts(posts: DataFrame, as_of=None) -> DataFrame:
    """Adds ``content_length`` (characters), ``hashtag_count`` (-1 without tags) and ``processing_date``."""
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return posts.select(
        *posts.columns,
        F.length("content").alias("content_length"),
        F.coalesce(F.size("tags"), F.lit(-1)).alias("hashtag_count"),
        stamp.alias("processing_date"),
    )


def dedup_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id: the copy with most likes (null lowest), then the greatest file name."""
    best = keep_greatest(posts.select("file_name", *POST_COLUMNS), "post_id", ["likes", "file_name"])
    return best.select(*POST_COLUMNS)


def post_sentiment(posts: DataFrame, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> DataFrame:
    """Per post: positive minus negative keyword occurrences in its content."""
    return posts.select("post_id", sentiment_score("content", positive, negative).alias("sentiment_score"))


def gold_posts(posts: DataFrame, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> DataFrame:
    """The gold posts table: parsed UTC time, date parts, tag count, length and sentiment."""
    ts = iso_instant("timestamp")
    return posts.select(
        "post_id",
        "user_id",
        "content",
        ts.alias("timestamp"),
        *time_parts(ts),
        F.coalesce(F.size("tags"), F.lit(0)).alias("tag_count"),
        F.length("content").alias("content_length"),
        sentiment_score("content", positive, negative).alias("sentiment_score"),
    )
