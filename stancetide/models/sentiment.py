"""A three-class sentiment model of posts, trained with Spark's own estimators.

Words of a text are hashed to features of a multinomial logistic regression.
Its L1 penalty follows the number of rated posts: a word gets a weight only if
it tells more about the rating than chance would among so many words.  Where
texts say nothing, the model answers with the classes' shares.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancetide.functions.labels import LABELS, argmax_label

WORD_FEATURES = 1 << 14


def train_sentiment(rated: DataFrame, text: str = "tweet", label: str = "rated") -> PipelineModel:
    """Fit the model on rows whose ``label`` is one of the three classes; null texts count as empty.

    Every class has one empty text added, so a class without a rated post, or
    an empty table, still gives a model.
    """
    classes = F.array(*[F.lit(x) for x in LABELS])
    known = rated.select(F.coalesce(text, F.lit("")).alias("text"), (F.array_position(classes, F.col(label)) - 1).cast("double").alias("class"))
    known = known.where(F.col("class") >= 0)
    each = rated.sparkSession.range(len(LABELS)).select(F.lit("").alias("text"), F.col("id").cast("double").alias("class"))
    rows = known.count() + len(LABELS)
    penalty = 0.5 * math.sqrt(2 * math.log(WORD_FEATURES) / rows)
    steps = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}_]+", minTokenLength=1),
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="class", family="multinomial", regParam=penalty, elasticNetParam=1.0, maxIter=60),
    ]
    return Pipeline(stages=steps).fit(known.unionByName(each))


def save_sentiment(model: PipelineModel, path: str) -> None:
    """Save the model below a new folder on shared storage."""
    model.save(path)


def load_sentiment(path: str) -> PipelineModel:
    """A model that :func:`save_sentiment` wrote."""
    return PipelineModel.load(path)


def score_sentiment(posts: DataFrame, model: PipelineModel, text: str = "tweet") -> DataFrame:
    """Add ``p_negative``, ``p_neutral``, ``p_positive`` and ``label`` to every row; a null text counts as empty."""
    columns = [c for c in posts.columns if c not in ("p_negative", "p_neutral", "p_positive", "label")]
    kept = posts.select(F.struct(*columns).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    p = F.col("p")
    names: list[Column] = [p[k].alias(f"p_{x.lower()}") for k, x in enumerate(LABELS)]
    found = model.transform(kept).select("row.*", vector_to_array("probability").alias("p"))
    return found.select(*columns, *names, argmax_label(p, LABELS).alias("label"))
