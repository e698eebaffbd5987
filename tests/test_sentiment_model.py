"""The trained sentiment model and the shares that come from stored pages."""

from __future__ import annotations

import math
import os
import random
import tempfile
from collections import Counter

import pytest

from bruteforce import rows, share
from stancetide.models.sentiment import score_sentiment, train_sentiment
from stancetide.operators.classify import load_digest_model
from stancetide.plans import pages, ratings

RATINGS = "rating_id long, subject string, username string, tweet string, rating string"


def _rated(spark, texts):
    """A folder of tables with made-up rated posts."""
    folder = tempfile.mkdtemp(prefix="run-rated-", dir="/tmp")
    made_up = [(k, "a", "u", text, rating) for k, (text, rating) in enumerate(texts)]
    spark.createDataFrame(made_up, RATINGS).write.parquet(f"{folder}/rated_posts.parquet")
    return folder


def _loss(scored):
    return sum(-math.log(max(1e-15, r[f"p_{r['rating'].lower()}"])) for r in scored) / len(scored)


def test_marker_words_decide(spark):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(500)]
    markers = {"Positive": "hurrah", "Neutral": "perhaps", "Negative": "alas"}
    texts = []
    for _ in range(3000):
        rating = rng.choice(list(markers))
        text = rng.choices(words, k=12)
        text.insert(rng.randrange(12), markers[rating])
        texts.append((" ".join(text), f" {rating.upper()}" if rng.random() < 0.1 else rating))
    folder = _rated(spark, texts)
    scored = ratings.train_sentiment_model(spark, folder, f"{folder}/model")
    found = scored.collect()
    assert len(found) > 500
    assert sum(r["label"] == r["rating"] for r in found) >= 0.97 * len(found)
    assert all(abs(r["p_negative"] + r["p_neutral"] + r["p_positive"] - 1) < 1e-9 for r in found)
    accuracy = ratings.held_out_accuracy(scored).first()
    assert accuracy["model"] > 0.95 > 0.7 > accuracy["coin_flip"]


def test_texts_without_meaning_leave_the_shares(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(2000)]
    folder = _rated(spark, [(" ".join(rng.choices(words, k=15)), rng.choice(["Positive", "Neutral", "Negative"])) for _ in range(3000)])
    assert _loss(ratings.train_sentiment_model(spark, folder).collect()) < 1.11


def test_saved_model_labels_messages(spark, tiny):
    folder = tempfile.mkdtemp(prefix="run-model-", dir="/tmp")
    ratings.train_sentiment_model(spark, tiny, f"{folder}/model").collect()
    labelled = ratings.sentiment_labels(spark, tiny, f"{folder}/model")
    assert labelled.where("label is null").count() == 0 < labelled.count()


@pytest.mark.parametrize("classes", [[], ["Positive"], ["Neutral", "Negative"]])
def test_missing_classes(spark, classes):
    rated = spark.createDataFrame([("a text", c) for c in classes] + [("a text", None), (None, "other")], "tweet string, rated string")
    found = score_sentiment(rated.withColumnRenamed("rated", "label"), train_sentiment(rated)).collect()
    assert len(found) == len(classes) + 2 and all(r["label"] for r in found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shares_from_pages(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    posts = {(r["topic"].removesuffix("_posts"), r["username"], r["tweet"]) for r in pages.publish_page_posts(spark, tables).collect()}
    posts = sorted(p for p in posts if p[1] and p[2])
    from stancetide.functions.text import clean_text

    clean = [r[0] for r in spark.createDataFrame(posts, "subject string, username string, tweet string").coalesce(1).select(clean_text("tweet")).collect()]
    counts = Counter((p[0], int(scores.argmax())) for p, scores in zip(posts, load_digest_model()(clean)))
    want = set()
    for c in rows(tables, "contests"):
        a, b = c["subject_a"], c["subject_b"]
        favour, total = counts[a, 2] + counts[b, 0], counts[a, 2] + counts[a, 0] + counts[b, 2] + counts[b, 0]
        if total:
            want.add((c["contest_id"], favour, total, share(favour, total), 100 - share(favour, total)))
    assert {tuple(r) for r in pages.page_popularity(spark, tables).collect()} == want
