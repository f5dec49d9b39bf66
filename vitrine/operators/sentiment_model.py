"""Model-based sentiment for posts, trained with Spark MLlib.

Keyword counts say nothing about posts that use none of the listed words.
This model learns the weights of words and emoji from posts that people have
rated, and then scores every post as a probability of being positive.  Raters
disagree and err, so their labels are merged first; a post on which they are
unsure counts partly as positive and partly as negative.  Where nobody has rated
any post, the sign of the keyword score stands in.  Tokenizing, hashing, IDF and
logistic regression all run as distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.common import cut_lineage, fresh_dir
from vitrine.functions.columns import sentiment_score
from vitrine.operators.posts import NEGATIVE_WORDS, POSITIVE_WORDS
from vitrine.operators.raters import merged_labels

NUM_FEATURES = 1 << 16


def weak_labels(posts: DataFrame, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> DataFrame:
    """Posts with a non-zero keyword score, labelled 1.0 (positive) or 0.0 (negative)."""
    scored = posts.select("post_id", "content", sentiment_score("content", positive, negative).alias("keyword_score"))
    return scored.filter(F.col("keyword_score") != 0).withColumn(
        "label", (F.col("keyword_score") > 0).cast("double")
    )


def rated_labels(posts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated posts once as positive (1.0) and once as negative (0.0), each with its ``weight``; neutral ones count half for both.

    ``ratings`` has ``post_id, rater, sentiment``.
    """
    merged = merged_labels(ratings, "post_id", "rater", "sentiment", ["positive", "neutral", "negative"])
    share = F.col("shares")["positive"] + F.col("shares")["neutral"] / 2
    sides = F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), share.alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - share).alias("weight"))
    ))
    return posts.select("post_id", "content").join(merged, "post_id").select("post_id", "content", sides)


def sentiment_pipeline(num_features: int = NUM_FEATURES, reg_param: float = 0.01, max_iter: int = 20) -> Pipeline:
    """Words and emoji, hashed term frequencies, IDF weights and a logistic regression."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\p{L}+|\p{So}", gaps=False, toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg_param, maxIter=max_iter),
        ]
    )


def _with_text(posts: DataFrame) -> DataFrame:
    return posts.withColumn("text", F.coalesce(F.col("content"), F.lit("")))


def train_sentiment_model(labelled: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on posts with ``content``, a 0/1 ``label`` and optionally its ``weight``.

    The fitted model is saved in the shared folder and loaded again: a fresh one
    holds its training summary and with it the session, which can't be sent to tasks.
    """
    if "weight" not in labelled.columns:
        labelled = labelled.withColumn("weight", F.lit(1.0))
    folder = fresh_dir(labelled.sparkSession, "sentiment-model")
    sentiment_pipeline(**params).fit(_with_text(labelled)).write().save(folder)
    return PipelineModel.load(folder)


def score_posts(model: PipelineModel, posts: DataFrame, positive_at: float = 0.6, negative_at: float = 0.4) -> DataFrame:
    """Per post: ``positive_probability`` and a ``sentiment_label`` (null for posts without content)."""
    scored = model.transform(_with_text(posts))
    p = vector_to_array("probability")[1]
    has_text = F.col("content").isNotNull()
    label = (
        F.when(p >= positive_at, F.lit("positive"))
        .when(p <= negative_at, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
    return scored.select(
        "post_id",
        F.when(has_text, p).alias("positive_probability"),
        F.when(has_text, label).alias("sentiment_label"),
    )


def model_sentiment(
    posts: DataFrame, ratings: DataFrame, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS, **params
) -> DataFrame:
    """Train on the rated posts and score every post.

    The post texts are checkpointed once in the shared folder, since fitting
    IDF, fitting the regression and scoring each read them again.
    """
    posts = cut_lineage(posts.select("post_id", "content"))
    labelled = cut_lineage(rated_labels(posts, ratings))
    if labelled.isEmpty():
        labelled = weak_labels(posts, positive, negative)
    model = train_sentiment_model(labelled, **params)
    keyword = posts.select("post_id", sentiment_score("content", positive, negative).alias("keyword_score"))
    return score_posts(model, posts).join(keyword, "post_id")
