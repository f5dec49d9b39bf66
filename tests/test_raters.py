"""Merging of human labels, and the sentiment model learnt from them."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.common import cut_lineage, read_table
from vitrine.operators import sentiment_model
from vitrine.operators.posts import dedup_posts
from vitrine.operators.raters import merged_labels

CLASSES = ["positive", "neutral", "negative"]


def test_careful_raters_outweigh_careless_ones(spark):
    # Made-up ratings: two careful raters, and three who all guess.
    rng = random.Random(5)
    truth = {f"p{i}": rng.choice(CLASSES) for i in range(300)}
    rows = []
    for item, right in truth.items():
        for rater in ("careful", "exact"):
            rows.append((item, rater, right if rng.random() < 0.95 else rng.choice(CLASSES)))
        rows += [(item, f"guess {k}", rng.choice(CLASSES)) for k in range(3)]
    odd = [("p0", "careful", None), ("p0", "exact", "unsure"), (None, "exact", "neutral"), ("x", None, "neutral"), ("y", "new", " Positive ")]
    ratings = spark.createDataFrame(rows + odd + rows[:9], "item string, rater string, label string")
    found = {r["item"]: r.shares for r in merged_labels(ratings, "item", "rater", "label", CLASSES).collect()}
    assert set(found) == set(truth) | {"y"}
    assert all(abs(sum(shares.values()) - 1) < 1e-9 for shares in found.values())
    assert max(found["y"], key=found["y"].get) == "positive"
    votes = {item: [label for i, _, label in rows if i == item] for item in truth}
    by_majority = sum(max(CLASSES, key=votes[i].count) == right for i, right in truth.items())
    merged = sum(max(found[i], key=found[i].get) == right for i, right in truth.items())
    assert merged >= 0.93 * len(truth) and merged > by_majority


def test_model_agrees_with_held_out_ratings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    posts = cut_lineage(dedup_posts(jobs.social_posts(spark, root)).select("post_id", "content"))
    labelled = cut_lineage(sentiment_model.rated_labels(posts, read_table(spark, root, "post_labels")))
    held_out = F.crc32(F.col("post_id").cast("binary")) % 4 == 0
    model = sentiment_model.train_sentiment_model(labelled.where(~held_out))
    clear = labelled.where(held_out & (F.col("weight") > 0.7))
    scored = sentiment_model.score_posts(model, clear).join(clear.select("post_id", "label"), "post_id").collect()
    right = sum((r.positive_probability >= 0.5) == (r.label == 1.0) for r in scored if r.positive_probability is not None)
    assert right / len(scored) >= 0.9


def test_without_ratings_keywords_stand_in(spark):
    rows = [(str(i), text) for i, text in enumerate(["great love", "awful bad", "great box", "bad box", None] * 3)]
    posts = spark.createDataFrame(rows, "post_id string, content string")
    none = spark.createDataFrame([], "post_id string, rater string, sentiment string")
    found = {r.post_id: r.sentiment_label for r in sentiment_model.model_sentiment(posts, none).collect()}
    assert (found["0"], found["1"], found["4"]) == ("positive", "negative", None)
